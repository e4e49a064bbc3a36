"""Hand-made tables with answers worked out by hand from each job's definition."""

import pytest

from reelrank.plans import jobs

from small_tables import write_tables


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("small")))


def by_key(df, key="movie_id"):
    return {r[key]: r for r in df.collect()}


def test_event_features(spark, small):
    rows = by_key(jobs.build_event_features(spark, small), "id")
    assert [rows[i]["watched_pct"] for i in range(1, 11)] == \
        [0.25, 0.5, 0.12, 1.0, 0.0, 1.0, 0.62, 1.0, 1.0, 0.0]
    assert [rows[i]["recency"] for i in range(1, 11)] == [41, 30, 8, 7, 6, 5, 4, 3, 0, 0]
    assert [rows[i]["weekday"] for i in range(1, 11)] == [0, 5, 5, 6, 0, 1, 2, 3, 6, 0]
    assert rows[4]["is_weekend"] and not rows[5]["is_weekend"]
    assert rows[9]["date_weight"] == 1.0


def test_release_and_publication(spark, small):
    rel = by_key(jobs.release_features(spark, small))
    assert [rel[i]["release_novelty"] for i in (1, 2, 3, 4)] == [1, 2, 6, 5]
    pub = by_key(jobs.publication_parts(spark, small))
    got = [(pub[i]["year_publication"], pub[i]["month_publication"],
            pub[i]["release_day_of_week"]) for i in (1, 2, 3, 4)]
    assert got == [(2023, 1, 0), (0, 0, None), (2023, 3, 6), (2022, 3, 1)]


def test_text_and_people(spark, small):
    desc = by_key(jobs.normalize_description(spark, small))
    assert [desc[i]["description"] for i in (1, 2, 3, 4)] == ["кот пёс", "beta 1980", "кот", "море"]
    actors = by_key(jobs.item_actors(spark, small))
    assert [actors[i]["actors"] for i in (1, 2, 3, 4)] == ["ann lee bo oneil", "ann lee", "", ""]
    directors = by_key(jobs.item_directors(spark, small))
    assert [directors[i]["director"] for i in (1, 2, 3, 4)] == \
        ["cy roe", "unknown", "unknown", "cy roe, di fox"]
    names = by_key(jobs.item_genre_names(spark, small))
    assert [names[i]["genres_name"] for i in (1, 2, 3, 4)] == \
        ["drama scifi", "scifi drama", "drama", "drama"]


def test_frequencies(spark, small):
    g = by_key(jobs.genre_frequency(spark, small))
    assert [(g[i]["genres_min"], g[i]["genres_max"], g[i]["genres_med"]) for i in (1, 2, 3, 4)] \
        == [(2, 4, 3.0), (2, 4, 3.0), (4, 4, 4.0), (1, 4, 2.5)]
    raw = by_key(jobs.genre_frequency_raw_tokens(spark, small))
    assert [(raw[i]["genres_min"], raw[i]["genres_max"], raw[i]["genres_med"])
            for i in (1, 2, 3, 4)] == [(1, 2, 1.5), (1, 1, 1.0), (1, 1, 1.0), (1, 2, 1.5)]
    c = by_key(jobs.country_frequency(spark, small))
    assert [c[i]["countries_max"] for i in (1, 2, 3, 4)] == [3, 3, 1, 3]


def test_watch_statistics(spark, small):
    counts = by_key(jobs.item_watch_counts(spark, small))
    assert [counts[i]["watched_in_all_time"] for i in (1, 2, 3, 4)] == [4, 3, 0, 2]
    ranks = by_key(jobs.popularity_rank(spark, small))
    assert [ranks[i]["popularity_rank"] for i in (1, 2, 3, 4)] == [1, 2, 0, 3]
    timing = by_key(jobs.item_watch_timing(spark, small))
    got = [(timing[i]["watch_ts_quantile_95_diff"], timing[i]["watch_ts_median_diff"],
            round(timing[i]["watch_ts_std"], 6)) for i in (1, 2, 3, 4)]
    assert got == [(4, 6, 2.217356), (0, 1, 3.785939), (0, 0, 0.0), (30, 42, 8.485281)]


def test_popularity_and_fallback(spark, small):
    pool = jobs.popular_items(spark, small).orderBy("rank").collect()
    assert [r["movie_id"] for r in pool] == [1, 2, 99]
    lists = {r["user_id"]: r["movie_ids"] for r in jobs.recommend_popular_unseen(spark, small).collect()}
    assert lists == {10: [99], 20: [99], 30: [2, 99], 40: [1, 2], 50: [1, 2, 99]}
    warm = [r["user_id"] for r in jobs.warm_users(spark, small).collect()]
    assert warm == [10]


def test_coverage_and_labels(spark, small):
    cov = {r["category"]: r["movies"] for r in jobs.catalog_coverage(spark, small).collect()}
    assert cov == {"both": 3, "log_only": 1, "catalog_only": 1}
    pos = jobs.positive_pairs(spark, small).collect()
    assert sorted((r["user_id"], r["movie_id"], r["event_id"]) for r in pos) == \
        [(10, 2, 9), (10, 2, 10)]
    neg = jobs.negative_pairs(spark, small).collect()
    assert sorted((r["user_id"], r["movie_id"]) for r in neg) == [(10, 3), (20, 4)]


def test_last_events_share_a_movie(spark, small):
    rows = [r for r in jobs.last_events(spark, small).collect() if r["user_id"] == 10]
    assert sorted((r["position"], r["id"], r["movie_id"]) for r in rows) == [(1, 10, 2), (2, 9, 2)]


def test_anchor_similarity_as_coded(spark, small):
    rows = [r for r in jobs.anchor_similarity(spark, small).collect() if r["user_id"] == 10]
    assert len(rows) == 2
    for r in rows:
        assert r["movie_id"] == 2
        assert r["cosine_similarity_second_last"] == pytest.approx(1.0)
        assert 0.0 < r["cosine_similarity_last"] < 1.0


def test_candidate_rank_export(spark, small):
    got = {r["user_id"]: r["movie_ids"] for r in jobs.recommend_by_candidate_rank(spark, small).collect()}
    assert got == {10: "[2, 3]", 20: "[4]", 30: "[2, 99]", 40: "[1, 2]"}


def test_clean_catalog_repairs(spark, small):
    rows = by_key(jobs.clean_catalog(spark, small, delete_ids=[3], fixes={"Beta": "1981-01-01"}),
                  "id")
    assert sorted(rows) == [1, 2, 4]
    assert rows[2]["year"] == "1981-01-01" and rows[1]["year"] == "1979-12-31"
