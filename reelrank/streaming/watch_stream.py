"""Structured Streaming jobs over the arriving watch log.

Arriving log files are read as a file stream with the explicit log schema.
Resent copies are dropped with streaming deduplication keyed by ``id``; its
state lives in the state store (RocksDB when the session has no other
provider configured) and in the checkpoint, so a copy arriving in a later
batch, or after a restart, never produces a second row.

Keyed result tables are kept as versioned Parquet folders: every micro-batch
writes ``v=<batch id>.<attempt>`` holding the full table after that batch.  A batch
that is replayed after a failure finds its folder already complete and
skips the write, so each batch lands exactly once.  Readers take the newest
complete version.  Old versions are left for the operator's retention
policy; this code never deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import events as E
from reelrank.sources.tables import WATCH_LOG_SCHEMA, nan_to_null

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DONE = "_SUCCESS"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large deduplication state on local disk instead of the JVM heap.

    Only applied when the session has not chosen a provider itself.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB)


def log_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The watch log as a stream of Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(WATCH_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Arriving rows with NaN durations as NULL and resent copies dropped."""
    return stream.withColumn("duration", nan_to_null("duration")).dropDuplicates(["id"])


# ------------------------------------------------------- versioned tables

def _complete_children(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Complete ``v=<batch>.<attempt>`` folders by batch id, via the Hadoop FileSystem API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE)):
            batch = int(name[2:].split(".")[0])
            out.setdefault(batch, status.getPath().toString())
    return out


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    done = _complete_children(spark, table_dir)
    if not done:
        return None
    return spark.read.parquet(done[max(done)])


def all_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Union of every complete part of an append-only table, or None."""
    done = _complete_children(spark, table_dir)
    if not done:
        return None
    parts = [done[b] for b in sorted(done)]
    return spark.read.option("basePath", table_dir).parquet(*parts).drop("v")


def write_version(df: DataFrame, table_dir: str, batch_id: int,
                  partition_by: tuple[str, ...] = ()) -> bool:
    """Write one version unless that batch already landed; True if written.

    Each attempt writes a new uniquely named folder; a folder left partial
    by a failed attempt has no success marker and is ignored by readers.
    """
    if batch_id in _complete_children(df.sparkSession, table_dir):
        return False
    target = f"{table_dir.rstrip('/')}/v={batch_id}.{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return True


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame, keys: list[str],
           batch_id: int) -> None:
    """Replace (or insert) the rows of ``updates`` by key in a versioned table."""
    current = latest_version(spark, table_dir)
    if current is None:
        write_version(updates, table_dir, batch_id)
        return
    # Used twice; without this the batch's aggregation would run twice.
    updates = updates.persist()
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    kept = current.join(updates.select(*keys), cond, "left_anti")
    write_version(kept.unionByName(updates), table_dir, batch_id)
    updates.unpersist()


# ------------------------------------------------------------- the jobs

def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 file_glob: str | None = None, once: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append distinct arriving log rows to the typed log table (exactly once)."""
    use_rocksdb_state(spark)
    rows = distinct_arrivals(log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(table_dir)


def start_item_watch_counts(spark: SparkSession, source_dir: str, table_dir: str,
                            checkpoint_dir: str, file_glob: str | None = None,
                            once: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running all-time views per movie (distinct ids with a user), upserted per batch."""
    use_rocksdb_state(spark)
    rows = distinct_arrivals(log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    counts = (rows.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
              .agg(F.count(F.when(F.col("user_id").isNotNull(), F.lit(1))).alias("views")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table_dir, batch, ["movie_id"], batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def start_daily_volume(spark: SparkSession, source_dir: str, table_dir: str,
                       checkpoint_dir: str, file_glob: str | None = None, once: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Views and distinct users per UTC day; late rows count on their own day.

    The stream keeps counts per (day, user) - distinct counts are not
    incremental.  Every batch appends the changed pairs, one folder per day, and
    then the new figures of the days it touched; files of other days are neither
    read nor written.  No watermark drops late rows.
    """
    use_rocksdb_state(spark)
    rows = distinct_arrivals(log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    pairs = (rows.where(F.col("datetime").isNotNull())
             .groupBy(F.to_date("datetime").alias("day"), "user_id")
             .agg(F.count(F.lit(1)).alias("views")))
    pairs_dir, days_dir = f"{table_dir}/pairs", f"{table_dir}/days"

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_version(batch.hint("rebalance", "day"), pairs_dir, batch_id, ("day",))
        added = s.read.parquet(_complete_children(s, pairs_dir)[batch_id])
        if added.isEmpty():
            return
        touched = [r["day"] for r in added.select("day").distinct().collect()]
        # A pair's count only grows, so its largest one is the newest.
        known = (all_versions(s, pairs_dir).where(F.col("day").isin(touched))
                 .groupBy("day", "user_id").agg(F.max("views").alias("views")))
        figures = known.groupBy("day").agg(F.sum("views").cast("long").alias("views"),
                                           F.count("user_id").cast("long").alias("users"))
        write_version(figures, days_dir, batch_id)

    writer = (pairs.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def updated_days(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """Figures of the days that one batch touched, or None if it touched none."""
    path = _complete_children(spark, f"{table_dir}/days").get(batch_id)
    return None if path is None else spark.read.parquet(path)


def daily_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest views and distinct users of every day; both only grow."""
    figures = all_versions(spark, f"{table_dir}/days")
    if figures is None:
        return spark.createDataFrame([], "day date, views long, users long")
    return figures.groupBy("day").agg(F.max("views").alias("views"), F.max("users").alias("users"))


def start_popular_pool(spark: SparkSession, source_dir: str, counts_dir: str, pool_dir: str,
                       checkpoint_dir: str, days: int = 30, k: int = 20,
                       file_glob: str | None = None, once: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the trailing-window popular pool current as rows arrive.

    The stream keeps per (movie, UTC day, at-midnight) counts and the latest
    time seen; after each batch the changed counts are upserted and the pool
    is recomputed from that table (its size is movies x days, independent of
    the number of events) and published as a new version.
    """
    use_rocksdb_state(spark)
    rows = distinct_arrivals(log_stream(spark, source_dir, file_glob, max_files_per_trigger))
    timed = rows.where(F.col("datetime").isNotNull())
    day_counts = (timed.groupBy(
        "movie_id", F.to_date("datetime").alias("day"),
        (F.col("datetime") == F.date_trunc("day", "datetime")).alias("at_midnight"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("datetime").alias("latest")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        upsert(s, counts_dir, batch, ["movie_id", "day", "at_midnight"], batch_id)
        table = latest_version(s, counts_dir)
        write_version(pool_from_day_counts(table, days, k), pool_dir, batch_id)

    writer = (day_counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def pool_from_day_counts(table: DataFrame, days: int, k: int) -> DataFrame:
    """Top ``k`` movies strictly after UTC midnight of the newest day minus ``days``."""
    from pyspark.sql import Window
    newest_day = table.select(F.to_date(F.max("latest"))).scalar()
    cutoff_day = F.date_sub(newest_day, days)
    inside = ((F.col("day") > cutoff_day)
              | ((F.col("day") == cutoff_day) & ~F.col("at_midnight")))
    counts = (table.where(inside & F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(F.sum("n").cast("long").alias("watches")))
    order = [F.desc("watches"), F.asc("movie_id")]
    top = counts.orderBy(*order).limit(k)
    # At most k rows: ranking them is one tiny task.
    return top.select("movie_id", "watches",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def upsert_user_features(spark: SparkSession, batch: DataFrame, log_dir: str, users_dir: str,
                         batch_id: int) -> None:
    """Merge one batch of log rows into the stored log and the user feature table.

    New distinct rows are appended to the stored log as one part per batch.
    Users with new rows get features recomputed over all their rows; when
    the newest time or the mean duration moves, every user's recency,
    decay weight and share watched change, so all users are recomputed.  The result is a new version of the user
    table.
    """
    if batch_id in _complete_children(spark, users_dir):
        return
    fresh = batch.withColumn("duration", nan_to_null("duration")).dropDuplicates(["id"])
    stored = all_versions(spark, log_dir)
    if stored is not None and batch_id not in _complete_children(spark, log_dir):
        fresh = fresh.join(stored.select("id"), "id", "left_anti").select(*fresh.columns)
    write_version(fresh, log_dir, batch_id)
    log = all_versions(spark, log_dir)
    stats = log.agg(F.max(F.unix_micros("datetime")).alias("as_of"),
                    F.avg("duration").alias("mean_duration")).first()
    newest = stats["as_of"]
    previous = latest_version(spark, users_dir)
    before = (previous.select("as_of", "mean_duration").first()
              if previous is not None else None)
    moved = before is None or (before["as_of"], before["mean_duration"]) != \
        (stats["as_of"], stats["mean_duration"])
    if moved:
        # Recency, decay weight and the share watched (relative to the mean
        # duration) change for every user when the newest time or the mean moves.
        table = E.user_features(E.event_features(log, newest))
    else:
        added = _complete_children(spark, log_dir)[batch_id]
        touched = (spark.read.parquet(added).select("user_id")
                   .where(F.col("user_id").isNotNull()).distinct())
        redo = E.user_features(E.event_features(log, newest).join(touched, "user_id", "left_semi"))
        keep = previous.drop("as_of", "mean_duration").join(touched, "user_id", "left_anti")
        table = keep.unionByName(redo)
    write_version(table.withColumn("as_of", F.lit(newest).cast("long"))
                  .withColumn("mean_duration", F.lit(stats["mean_duration"]).cast("double")),
                  users_dir, batch_id)


def start_user_feature_upserts(spark: SparkSession, source_dir: str, log_dir: str,
                               users_dir: str, checkpoint_dir: str,
                               file_glob: str | None = None, once: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the user feature table current as log batches arrive."""
    stream = log_stream(spark, source_dir, file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_user_features(batch.sparkSession, batch, log_dir, users_dir, batch_id)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stored_user_features(spark: SparkSession, users_dir: str) -> DataFrame | None:
    table = latest_version(spark, users_dir)
    return None if table is None else table.drop("as_of", "mean_duration")
