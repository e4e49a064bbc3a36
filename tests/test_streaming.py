"""Streams over several arriving files, with resent copies, late rows and a restart."""

import glob
import os

import pytest

from reelrank.operators import events as E
from reelrank.plans import streams
from reelrank.streaming import watch_stream as WS

from small_tables import LOG, write_tables


def landing(folder, batches):
    """Write each batch of log rows as its own arriving file."""
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        scratch = write_tables(f"{folder}_tmp{i}", log=rows)
        pq.write_table(pq.read_table(f"{scratch}/watch_log.parquet"), f"{folder}/part{i:03d}.parquet")


# Rows 1-10 of the small log, split over arrival files; a resent copy of row
# 3 arrives later, and row 11 is late (old time, new id).  Made up for the test.
LATE = (11, "2023-05-20 08:00:00", 30, 2, 300.0)
FIRST = [LOG[:4], LOG[4:8], LOG[8:] + [LOG[2]]]
SECOND = [[LOG[2], LOG[5], LATE]]


def test_ingest_survives_restart_without_duplicates(spark, scratch):
    src = f"{scratch}/landing"
    landing(src, FIRST)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    WS.start_ingest(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(table).count() == 10
    landing(src + "_more", SECOND)
    os.replace(f"{src}_more/part000.parquet", f"{src}/part100.parquet")
    WS.start_ingest(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    ids = sorted(r["id"] for r in spark.read.parquet(table).select("id").collect())
    assert ids == list(range(1, 12))


def test_counts_and_pool_match_batch(spark, scratch):
    src = f"{scratch}/landing"
    landing(src, FIRST + SECOND)
    counts_dir, ckpt = f"{scratch}/counts", f"{scratch}/ck1"
    WS.start_item_watch_counts(spark, src, counts_dir, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    got = {r["movie_id"]: r["views"] for r in WS.latest_version(spark, counts_dir).collect()}
    assert got == {4: 2, 1: 4, 2: 4, 99: 1}
    day_dir, pool_dir, ck2, ck3 = (f"{scratch}/days", f"{scratch}/pool", f"{scratch}/ck2",
                                   f"{scratch}/ck3")
    WS.start_daily_volume(spark, src, day_dir, ck2, max_files_per_trigger=1).awaitTermination()
    days = {str(r["day"]): (r["views"], r["users"])
            for r in WS.daily_volume(spark, day_dir).collect()}
    assert days["2023-05-20"] == (1, 1) and days["2023-06-11"] == (1, 1) and len(days) == 11
    WS.start_popular_pool(spark, src, f"{scratch}/pc", pool_dir, ck3, 30, 20,
                          max_files_per_trigger=1).awaitTermination()
    pool = [r["movie_id"] for r in WS.latest_version(spark, pool_dir).orderBy("rank").collect()]
    assert pool == [1, 2, 99]


def test_batches_emit_and_write_only_the_days_they_touch(spark, scratch):
    src, table, ckpt = f"{scratch}/landing", f"{scratch}/days", f"{scratch}/ck"
    landing(src, FIRST)
    WS.start_daily_volume(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    before = WS.daily_volume(spark, table).collect()
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/**/*.parquet", recursive=True)}
    # A late row on a day of its own, a second viewing on 2023-06-12, and copies of old rows.
    landing(src + "_more", [SECOND[0] + [(12, "2023-06-12 20:00:00", 10, 1, 5.0)]])
    os.replace(f"{src}_more/part000.parquet", f"{src}/part100.parquet")
    WS.start_daily_volume(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    emitted = [{str(r["day"]): (r["views"], r["users"]) for r in d.collect()}
               for i in range(10) if (d := WS.updated_days(spark, table, i)) is not None]
    assert emitted[-1] == {"2023-05-20": (1, 1), "2023-06-12": (2, 1)}
    assert all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    new = {f for f in glob.glob(f"{table}/pairs/**/*.parquet", recursive=True) if f not in files}
    assert {f.split("day=")[1][:10] for f in new} == {"2023-05-20", "2023-06-12"}
    assert WS.daily_volume(spark, table).count() == len(before) + 1


def test_user_feature_upserts_end_equal_to_batch(spark, scratch):
    src = f"{scratch}/landing"
    landing(src, FIRST + SECOND)
    log_dir, users_dir, ckpt = f"{scratch}/log", f"{scratch}/users", f"{scratch}/ck"
    WS.start_user_feature_upserts(spark, src, log_dir, users_dir, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    got = {r["user_id"]: r.asDict() for r in WS.stored_user_features(spark, users_dir).collect()}
    full = WS.all_versions(spark, log_dir)
    assert full.count() == 11
    want = {r["user_id"]: r.asDict()
            for r in E.user_features(E.event_features(full, E.newest_micros(full))).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["stream_ingest_watch_log", "stream_item_watch_counts",
                                 "stream_daily_watch_volume", "stream_popular_items",
                                 "upsert_user_features"])
def test_a_log_of_several_files_gives_the_rows_of_one_file(spark, scratch, job):
    one = write_tables(f"{scratch}/one")
    landing(f"{scratch}/many/watch_log.parquet", FIRST)
    whole, parts = (sorted(map(tuple, getattr(streams, job)(spark, d).collect()))
                    for d in (one, f"{scratch}/many"))
    assert whole and parts == whole
