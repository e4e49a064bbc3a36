"""Watch-log operators: cleaning, event and user features, warm users.

The raw log holds resent copies (same id, all columns equal), NaN
durations, late rows and heavy users.  :func:`clean_log` collapses copies
with one shuffle keyed by ``id`` (uniformly spread, so never skewed) and
turns NaN into NULL.  Because copies are identical, callers may filter and
project *before* collapsing: that keeps predicates and column pruning in
the Parquet scan.

Aggregations keyed by user or movie run as partial (map-side) aggregates,
so a movie with a tenth of all rows or a shared account with a hundredth
adds only one pre-aggregated row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.calendar import MICROS_PER_DAY, newest_micros
from reelrank.sources.tables import nan_to_null

LOG_COLUMNS = ["id", "datetime", "user_id", "movie_id", "duration"]


def clean_log(raw: DataFrame) -> DataFrame:
    """One row per distinct event id, NaN durations as NULL.

    Idempotent, and independent of input order because copies are equal.
    """
    cols = raw.columns
    return (raw.withColumn("duration", nan_to_null("duration"))
               .dropDuplicates(["id"]).select(*cols))


def distinct_events(raw: DataFrame, *cols: str) -> DataFrame:
    """Collapse copies of a narrowed log (``id`` plus ``cols``).

    Project and filter first, then call this: copies agree on every column,
    so collapsing after a filter gives the same rows as before it.
    """
    keep = ["id"] + [c for c in cols if c != "id"]
    return raw.select(*keep).dropDuplicates(["id"])


def event_features(log: DataFrame, newest: int | None = None, tz: str = "UTC") -> DataFrame:
    """Per-event features of a cleaned log (one row per id).

    ``watched_pct``: duration over the mean non-null duration, rounded to two
    places with halves to even, capped at 1, 0 when undefined.  ``weekday``
    (Monday 0), ``is_weekend``, ``recency`` (whole days before the newest
    event) and ``date_weight`` = 1 / (recency + 1), all NULL without a time.
    ``weekday`` and ``is_weekend`` are read on the wall clock of time zone
    ``tz`` (an IANA name such as ``Europe/Moscow``); recency counts elapsed
    days and does not depend on it.
    """
    mean = log.select(F.avg("duration")).scalar()
    newest_us = F.lit(newest) if newest is not None else \
        log.select(F.max(F.unix_micros("datetime"))).scalar()
    ratio = F.try_divide(F.col("duration"), mean)
    pct = F.least(F.coalesce(F.rint(ratio * 100) / 100, F.lit(0.0)), F.lit(1.0))
    local = F.col("datetime") if tz == "UTC" else F.from_utc_timestamp("datetime", tz)
    weekday = F.weekday(local)
    recency = F.floor((newest_us - F.unix_micros("datetime")) / F.lit(MICROS_PER_DAY)).cast("int")
    return (log.withColumn("watched_pct", pct)
               .withColumn("weekday", weekday)
               .withColumn("is_weekend", weekday >= 5)
               .withColumn("recency", recency)
               .withColumn("date_weight", 1.0 / (F.col("recency") + 1)))


def user_features(events: DataFrame) -> DataFrame:
    """Per-user profile from :func:`event_features` rows, in one aggregate."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.avg("watched_pct").alias("avg_watched_pct"),
                 F.count(F.lit(1)).alias("total_watched"),
                 F.avg("duration").alias("average_duration"),
                 F.max("recency").alias("max_recency"),
                 F.avg("date_weight").alias("average_date_weight"),
                 F.avg(F.when(F.col("datetime").isNotNull(),
                              F.col("is_weekend").cast("double"))).alias("weekend_activity")))


USER_FEATURES = ["avg_watched_pct", "total_watched", "average_duration",
                 "max_recency", "average_date_weight", "weekend_activity"]


def warm_users(log: DataFrame, min_items: int = 3) -> DataFrame:
    """Users with at least ``min_items`` distinct non-null movies.

    Copies do not change a distinct count, so the raw log can be used.
    """
    return (log.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("movie_id").alias("n_items"))
            .where(F.col("n_items") >= min_items))


def warm_events(log: DataFrame, warm: DataFrame) -> DataFrame:
    """Events (cleaned log) of warm users; a semi join, split when skewed."""
    return log.join(warm.select("user_id"), "user_id", "left_semi").select(*log.columns)


def user_histories(log: DataFrame) -> DataFrame:
    """Each user's non-null movies in arrival (id) order, repeats kept.

    A user whose rows all lack a movie has an empty list.

    The list of one user is built by one task: its size is the user's event
    count, which is inherent in the result.
    """
    watched = F.when(F.col("movie_id").isNotNull(), F.struct("id", "movie_id"))
    return (log.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(watched)).alias("h"))
            .select("user_id",
                    F.transform("h", lambda s: s["movie_id"]).alias("movie_ids"),
                    F.size("h").alias("n_events")))


def repeat_watch_counts(log: DataFrame) -> DataFrame:
    """Views per (user, movie) pair of a cleaned log."""
    return (log.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("views")))


def last_events(log: DataFrame, n: int = 2) -> DataFrame:
    """Each user's ``n`` latest events (by time, then larger id).

    The row-number filter is planned as a partial per-group limit before the
    shuffle, so a heavy user sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("datetime"), F.desc("id"))
    return (log.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("user_id", F.col("position").cast("int").alias("position"),
                    "id", "movie_id", "datetime"))


def watched_pct_fixed(log: DataFrame, length: float = 5400.0) -> DataFrame:
    """Share of a fixed nominal length watched; above 1 becomes 1, no lower cap."""
    r = F.rint(F.col("duration") / F.lit(float(length)) * 100) / 100
    return log.select("id", F.when(r > 1, F.lit(1.0)).otherwise(r).alias("watched_pct"))


# Registers of a day's summary: 2**14 keep estimates within about 2% nearly always.
SKETCH_BITS = 14


def viewer_sketches(log: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct viewers of every UTC date.

    Built per task and merged, so a busy date or account is no burden; copies of a row
    change nothing.  New days are added by appending their summaries.
    """
    return (log.where(F.col("datetime").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(F.to_date("datetime").alias("day"))
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("viewers")))


def active_users(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct viewers of the days up to each date, from day summaries alone.

    Every date from the first to the last has a row.  A summary is sent to the dates that
    it counts for and merged there: at most one month of summaries per date.
    """
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    sent = sketches.select("day", "viewers", reach).select(
        F.date_add("day", F.col("age")).alias("day"), "age", "viewers")
    counted = sent.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("viewers")))).alias(f"users_{n}")
        for n in spans])
    return days.join(counted, "day", "left").select(
        "day", *[F.coalesce(f"users_{n}", F.lit(0)).cast("long").alias(f"users_{n}") for n in spans])


def log_date_range(log: DataFrame) -> DataFrame:
    """First and last UTC calendar day of the log and the days spanned."""
    r = log.agg(F.to_date(F.min("datetime")).alias("first_date"),
                F.to_date(F.max("datetime")).alias("last_date"))
    return r.withColumn("n_days", (F.datediff("last_date", "first_date") + 1).cast("int"))


def recent_cutoff_micros(newest: int, days: int) -> int:
    """UTC midnight at the start of the newest day, minus ``days`` days."""
    return (newest // MICROS_PER_DAY - days) * MICROS_PER_DAY


def in_window(cutoff_micros: int, col: str = "datetime") -> Column:
    """Rows strictly after a cutoff instant (a literal, so it reaches the scan)."""
    return F.col(col) > F.timestamp_micros(F.lit(cutoff_micros))



# Reference SQL (DuckDB dialect) stating what the event-level jobs return.

CLEAN_LOG_SQL = """
SELECT DISTINCT id, datetime, user_id, movie_id,
       CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration
FROM watch_log
"""

EVENT_FEATURES_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """),
s AS (SELECT avg(duration) AS mean, max(epoch_us(datetime)) AS newest FROM log)
SELECT id, datetime, user_id, movie_id, duration,
       least(coalesce(round_even(duration / nullif(mean, 0) * 100, 0) / 100, 0.0), 1.0)
         AS watched_pct,
       CAST(isodow(timezone('UTC', datetime)) - 1 AS INTEGER) AS weekday,
       isodow(timezone('UTC', datetime)) >= 6 AS is_weekend,
       CAST((newest - epoch_us(datetime)) // 86400000000 AS INTEGER) AS recency,
       1.0 / ((newest - epoch_us(datetime)) // 86400000000 + 1) AS date_weight
FROM log, s
"""

USER_FEATURES_SQL = """
WITH ev AS (""" + EVENT_FEATURES_SQL + """)
SELECT user_id, avg(watched_pct) AS avg_watched_pct, count(*) AS total_watched,
       avg(duration) AS average_duration, max(recency) AS max_recency,
       avg(date_weight) AS average_date_weight,
       avg(CASE WHEN datetime IS NOT NULL THEN CAST(is_weekend AS DOUBLE) END) AS weekend_activity
FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
"""

WATCHED_PCT_FIXED_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """)
SELECT id, CASE WHEN round_even(duration / 5400.0 * 100, 0) / 100 > 1 THEN 1.0
                ELSE round_even(duration / 5400.0 * 100, 0) / 100 END AS watched_pct
FROM log
"""

WARM_USERS_SQL = """
SELECT user_id, count(DISTINCT movie_id) AS n_items FROM watch_log
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT movie_id) >= 3
"""

WARM_EVENTS_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """)
SELECT * FROM log WHERE user_id IN (SELECT user_id FROM (""" + WARM_USERS_SQL + """))
"""

USER_HISTORIES_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """)
SELECT user_id, coalesce(list(movie_id ORDER BY id) FILTER (WHERE movie_id IS NOT NULL), []) AS movie_ids,
       CAST(count(movie_id) AS INTEGER) AS n_events
FROM log WHERE user_id IS NOT NULL GROUP BY user_id
"""

REPEAT_WATCH_COUNTS_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """)
SELECT user_id, movie_id, count(*) AS views FROM log
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id
"""

LAST_EVENTS_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY datetime DESC, id DESC) AS INTEGER)
         AS position,
       id, movie_id, datetime
FROM log WHERE user_id IS NOT NULL AND datetime IS NOT NULL
QUALIFY position <= 2
"""

LOG_DATE_RANGE_SQL = """
SELECT CAST(timezone('UTC', min(datetime)) AS DATE) AS first_date,
       CAST(timezone('UTC', max(datetime)) AS DATE) AS last_date,
       CAST(CAST(timezone('UTC', max(datetime)) AS DATE)
            - CAST(timezone('UTC', min(datetime)) AS DATE) + 1 AS INTEGER) AS n_days
FROM watch_log
"""
