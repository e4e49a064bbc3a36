"""Every deterministic job equals its reference SQL run by DuckDB."""

import pytest

from reelrank.functions.text import default_stopwords
from reelrank.operators import (candidates, events, items, profiling
                                )
from reelrank.plans import jobs, streams
from reelrank.sources.tables import SCHEMAS
from reelrank.testing import diff, duckdb_connection, duckdb_rows, same_rows, spark_rows

_TEXTS_SQL = items.combined_text_sql(default_stopwords())

CASES = {
    "release_features": (jobs.release_features, items.RELEASE_FEATURES_SQL),
    "publication_parts": (jobs.publication_parts, items.PUBLICATION_PARTS_SQL),
    "normalize_description": (jobs.normalize_description,
                              items.normalize_description_sql(default_stopwords())),
    "item_actors": (jobs.item_actors, items.ITEM_ACTORS_SQL),
    "item_directors": (jobs.item_directors, items.ITEM_DIRECTORS_SQL),
    "item_genre_names": (jobs.item_genre_names, items.ITEM_GENRE_NAMES_SQL),
    "genre_frequency": (jobs.genre_frequency, items.GENRE_FREQUENCY_SQL),
    "genre_frequency_raw_tokens": (jobs.genre_frequency_raw_tokens,
                                   items.GENRE_FREQUENCY_RAW_TOKENS_SQL),
    "country_frequency": (jobs.country_frequency, items.COUNTRY_FREQUENCY_SQL),
    "ingest_watch_log": (jobs.ingest_watch_log, events.CLEAN_LOG_SQL),
    "build_event_features": (jobs.build_event_features, events.EVENT_FEATURES_SQL),
    "build_user_features": (jobs.build_user_features, events.USER_FEATURES_SQL),
    "watched_pct_fixed": (jobs.watched_pct_fixed, events.WATCHED_PCT_FIXED_SQL),
    "warm_users": (jobs.warm_users, events.WARM_USERS_SQL),
    "warm_events": (jobs.warm_events, events.WARM_EVENTS_SQL),
    "user_histories": (jobs.user_histories, events.USER_HISTORIES_SQL),
    "repeat_watch_counts": (jobs.repeat_watch_counts, events.REPEAT_WATCH_COUNTS_SQL),
    "last_events": (jobs.last_events, events.LAST_EVENTS_SQL),
    "log_date_range": (jobs.log_date_range, events.LOG_DATE_RANGE_SQL),
    "item_watch_counts": (jobs.item_watch_counts, items.ITEM_WATCH_COUNTS_SQL),
    "item_daily_watches": (jobs.item_daily_watches, items.ITEM_DAILY_WATCHES_SQL),
    "item_watch_timing": (jobs.item_watch_timing, items.ITEM_WATCH_TIMING_SQL),
    "popularity_rank": (jobs.popularity_rank, items.POPULARITY_RANK_SQL),
    "genre_popularity": (jobs.genre_popularity, items.GENRE_POPULARITY_SQL),
    "load_candidates": (jobs.load_candidates, candidates.LOAD_CANDIDATES_SQL),
    "dedupe_candidates": (jobs.dedupe_candidates, candidates.DEDUPE_CANDIDATES_SQL),
    "candidate_top_k": (jobs.candidate_top_k, candidates.CANDIDATE_TOP_K_SQL),
    "candidate_lists": (jobs.candidate_lists, candidates.CANDIDATE_LISTS_SQL),
    "positive_pairs": (jobs.positive_pairs, candidates.POSITIVE_PAIRS_SQL),
    "negative_pairs": (jobs.negative_pairs, candidates.NEGATIVE_PAIRS_SQL),
    "time_split_labels": (jobs.time_split_labels, candidates.TIME_SPLIT_LABELS_SQL),
    "parse_catalog": (jobs.parse_catalog, items.PARSE_CATALOG_SQL),
    "combined_text": (jobs.combined_text, _TEXTS_SQL),
    "clean_catalog": (jobs.clean_catalog, items.CLEAN_CATALOG_SQL),
    "top_repeat_pairs": (jobs.top_repeat_pairs, profiling.TOP_REPEAT_PAIRS_SQL),
    "top_titles": (jobs.top_titles, profiling.TOP_TITLES_SQL),
    "column_profile": (jobs.column_profile, profiling.column_profile_sql(
        {t: [f.name for f in schema.fields] for t, schema in SCHEMAS.items()})),
    "distinct_counts": (jobs.distinct_counts, profiling.distinct_counts_sql(
        {t: [f.name for f in SCHEMAS[t].fields] for t in ("watch_log", "movies")})),
    "value_frequencies": (jobs.value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    "publication_calendar": (jobs.publication_calendar, profiling.PUBLICATION_CALENDAR_SQL),
    "duplicate_log_ids": (jobs.duplicate_log_ids, profiling.DUPLICATE_LOG_IDS_SQL),
    "duplicate_movies": (jobs.duplicate_movies, profiling.DUPLICATE_MOVIES_SQL),
    "duplicate_audit": (jobs.duplicate_audit, profiling.DUPLICATE_AUDIT_SQL),
    "candidate_coverage": (jobs.candidate_coverage, candidates.CANDIDATE_COVERAGE_SQL),
    "duration_histogram": (jobs.duration_histogram, profiling.DURATION_HISTOGRAM_SQL),
    "watched_pct_histogram": (jobs.watched_pct_histogram, profiling.WATCHED_PCT_HISTOGRAM_SQL),
    "time_histogram": (jobs.time_histogram, profiling.TIME_HISTOGRAM_SQL),
    "sorted_preview": (jobs.sorted_preview, profiling.SORTED_PREVIEW_SQL),
    "catalog_coverage": (jobs.catalog_coverage, profiling.CATALOG_COVERAGE_SQL),
    "out_of_range_rows": (jobs.out_of_range_rows, profiling.OUT_OF_RANGE_ROWS_SQL),
    "missing_value_rows": (jobs.missing_value_rows, profiling.MISSING_VALUE_ROWS_SQL),
    "stream_ingest_watch_log": (streams.stream_ingest_watch_log, events.CLEAN_LOG_SQL),
    "stream_item_watch_counts": (streams.stream_item_watch_counts,
                                 streams.STREAM_ITEM_WATCH_COUNTS_SQL),
    "stream_daily_watch_volume": (streams.stream_daily_watch_volume,
                                  streams.STREAM_DAILY_WATCH_VOLUME_SQL),
    "upsert_user_features": (streams.upsert_user_features, events.USER_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job, sql = CASES[name]
    got_cols, got = spark_rows(job(spark, data_dir))
    con = duckdb_connection(data_dir)
    want_cols, want = duckdb_rows(con, sql)
    assert got_cols == want_cols
    assert same_rows(got, want), diff(got, want)
