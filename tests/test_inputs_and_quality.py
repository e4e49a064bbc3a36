"""Loading and checking inputs, and the service's offline quality."""

import pytest
from pyspark.sql import functions as F

from reelrank import session
from reelrank.plans import jobs, service
from reelrank.sources.tables import read_csv_table, read_table

from small_tables import write_tables

# Made up for the test: odd but valid CSV text.
MOVIES_CSV = ('name,id,description,year,staff,date_publication,genres,countries\n'
              '" A, ""b"" ",1,"line one\r\nline \\two\n","2020-01-01","[1, 2]",,"",nan\n'
              'NULL,2,,,,,,\n')


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("small")))


def test_csv_text_is_kept(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(MOVIES_CSV.encode())
    loaded = jobs.import_csv_files(spark, str(tmp_path), ("movies",))
    rows = read_table(spark, loaded, "movies").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, ' A, "b" ', "2020-01-01", "line one\r\nline \\two\n", "[1, 2]", None, None, "nan"),
        (2, "NULL", None, None, None, None, None, None)]


def test_faults_are_counted_once_per_column(spark, small):
    got = {(r["table_name"], r["column_name"]): (r["missing"], r["unreadable"], r["unknown_ids"])
           for r in jobs.validate_inputs(spark, small).collect()}
    assert len(got) == 9
    assert {k: v for k, v in got.items() if any(v)} == {
        ("watch_log", "movie_id"): (0, 0, 1), ("movies", "date_publication"): (1, 0, 0),
        ("movies", "staff"): (0, 1, 0), ("movies", "genres"): (0, 0, 1),
        ("movies", "countries"): (1, 0, 0), ("candidates", "movie_id"): (1, 0, 0)}


def test_shuffles_start_with_partitions_in_proportion_to_the_log(spark, small, monkeypatch):
    expected = jobs.top_repeat_pairs(spark, small).collect()
    assert spark.conf.get(session.FIRST_PARTITIONS_KEY) == "8"
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 1)
    assert jobs.top_repeat_pairs(spark, small).collect() == expected
    assert spark.conf.get(session.FIRST_PARTITIONS_KEY) == "10"


def test_item_features_by_hand(spark, small):
    rows = {r["movie_id"]: r for r in jobs.build_item_features(spark, small).collect()}
    got = [(rows[i]["watched_in_all_time"], rows[i]["popularity_rank"],
            rows[i]["watch_ts_median_diff"], rows[i]["director"]) for i in (1, 2, 3, 4)]
    assert got == [(4, 1, 6, "cy roe"), (3, 2, 1, "unknown"), (0, 0, 0, "unknown"),
                   (2, 3, 42, "cy roe, di fox")]


def test_one_class_fails_clearly(spark, small):
    with pytest.raises(ValueError, match="both classes"):
        service.recommend_from_log(spark, small)


def test_service_without_candidate_table(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    lists = service.recommend_from_log(spark, data_dir)
    log = read_table(spark, data_dir, "watch_log")
    users = log.select("user_id").where("user_id is not null").distinct()
    assert lists.count() == users.count() == lists.join(users, "user_id").count()
    assert lists.where(F.size("movie_ids") > 20).isEmpty()
    assert lists.where(F.size("movie_ids") != F.size(F.array_distinct("movie_ids"))).isEmpty()
    served = lists.select("user_id", "source", F.explode("movie_ids").alias("movie_id"))
    assert served.join(log, ["user_id", "movie_id"], "left_semi").isEmpty()
    assert {r["source"] for r in lists.select("source").distinct().collect()} == {"model", "popular"}


def test_factor_recall_of_all_movies_is_equal(spark, data_root):
    rows = service.factor_recall_at_k(spark, f"{data_root}/sf0.001", k=10_000,
                                      settings=((64, 2, 1.0), (4, 2, 10.0))).collect()
    assert rows[0]["users"] == rows[1]["users"] > 0
    assert rows[0]["recall_at_k"] == pytest.approx(rows[1]["recall_at_k"])
    assert 0 < rows[0]["recall_at_k"] <= 1


def test_a_log_in_one_csv_file_is_read_by_several_tasks(spark, tmp_path):
    # Made-up viewings, every tenth without a duration.
    lines = [f'"{i}","2023-05-01T10:00:00.000Z","{i % 7}","{i % 5}","{i if i % 10 else ""}"' for i in range(1000)]
    (tmp_path / "watch_log.csv").write_text("\n".join(["id,datetime,user_id,movie_id,duration", *lines, ""]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        log = read_csv_table(spark, str(tmp_path / "watch_log.csv"), "watch_log")
        assert log.rdd.getNumPartitions() > 4
        rows = log.select("id", "user_id", "movie_id", "duration").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, rows)) == [(i, i % 7, i % 5, float(i) if i % 10 else None) for i in range(1000)]
