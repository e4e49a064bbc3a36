"""Streaming jobs run to completion over the log file of a data folder.

Each job starts its stream with an ``availableNow`` trigger over the data
folder (only the log is picked up, one file or a folder of them), waits until everything
present has been processed, and returns the resulting table.  Output, state and
checkpoint folders are fresh folders under the work root; restarting a job
on the same folders resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import configure, fresh_location
from reelrank.sources.tables import table_path
from reelrank.streaming import watch_stream as WS


# Reference SQL (DuckDB dialect) for the state each stream reaches after the
# whole log has arrived; the other streams end equal to their batch jobs.
STREAM_ITEM_WATCH_COUNTS_SQL = """
SELECT movie_id, count(DISTINCT id) FILTER (WHERE user_id IS NOT NULL) AS views
FROM watch_log WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

STREAM_DAILY_WATCH_VOLUME_SQL = """
SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, count(DISTINCT id) AS views,
       count(DISTINCT user_id) AS users
FROM watch_log WHERE datetime IS NOT NULL GROUP BY 1
"""


def _dirs(spark: SparkSession, name: str, *parts: str) -> list[str]:
    base = fresh_location(spark, name)
    return [f"{base}/{p}" for p in parts]


def log_files(data_dir: str) -> str:
    """The log of a data folder as a pattern: a plain stream path must be a folder."""
    folder, name = table_path(data_dir, "watch_log").rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def stream_ingest_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    table, ckpt = _dirs(spark, "stream_ingest", "table", "checkpoint")
    WS.start_ingest(spark, log_files(data_dir), table, ckpt).awaitTermination()
    return spark.read.parquet(table)


def stream_item_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    table, ckpt = _dirs(spark, "stream_item_counts", "table", "checkpoint")
    WS.start_item_watch_counts(spark, log_files(data_dir), table, ckpt).awaitTermination()
    return WS.latest_version(spark, table).select("movie_id", F.col("views").cast("long"))


def stream_daily_watch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    table, ckpt = _dirs(spark, "stream_daily_volume", "table", "checkpoint")
    WS.start_daily_volume(spark, log_files(data_dir), table, ckpt).awaitTermination()
    return WS.daily_volume(spark, table)


def stream_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    counts, pool, ckpt = _dirs(spark, "stream_popular", "counts", "pool", "checkpoint")
    WS.start_popular_pool(spark, log_files(data_dir), counts, pool, ckpt, 30, 20).awaitTermination()
    return WS.latest_version(spark, pool)


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    log, users, ckpt = _dirs(spark, "user_feature_upserts", "log", "users", "checkpoint")
    WS.start_user_feature_upserts(spark, log_files(data_dir), log, users, ckpt).awaitTermination()
    return WS.stored_user_features(spark, users)
