"""Candidate tables and training labels.

Candidates are a pluggable table ``(user_id, movie_id, rank)``: either
loaded from an external ranker or generated by the factor model.  Labels
pair candidates with the log; sampling and splitting use seeded hashes of
row keys, so the chosen rows depend only on the seed and the data, never on
partitioning, and exact counts come from bucketed global positions rather
than a single-task sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import first_in_random_order
from reelrank.operators.events import recent_cutoff_micros

LOAD_CANDIDATES_SQL = """
SELECT user_id, CAST(movie_id AS BIGINT) AS movie_id, rank_sasrec AS rank
FROM candidates WHERE movie_id IS NOT NULL
"""

DEDUPE_CANDIDATES_SQL = """
SELECT user_id, CAST(movie_id AS BIGINT) AS movie_id, min(rank_sasrec) AS rank
FROM candidates WHERE movie_id IS NOT NULL GROUP BY ALL
"""

CANDIDATE_TOP_K_SQL = """
WITH d AS (""" + DEDUPE_CANDIDATES_SQL + """)
SELECT user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank, movie_id) AS INTEGER) AS position
FROM d QUALIFY position <= 20
"""

CANDIDATE_LISTS_SQL = """
WITH t AS (""" + CANDIDATE_TOP_K_SQL + """)
SELECT user_id, list(movie_id ORDER BY position) AS movie_ids FROM t GROUP BY user_id
"""

_WARM_EVENTS_CTE = """
log AS (SELECT DISTINCT id, datetime, user_id, movie_id, duration FROM watch_log),
warm AS (SELECT user_id FROM watch_log WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
         GROUP BY user_id HAVING count(DISTINCT movie_id) >= 3),
we AS (SELECT * FROM log WHERE user_id IN (SELECT user_id FROM warm)),
d AS (""" + DEDUPE_CANDIDATES_SQL + """)
"""

POSITIVE_PAIRS_SQL = "WITH" + _WARM_EVENTS_CTE + """
SELECT d.user_id, d.movie_id, d.rank, we.id AS event_id, 1 AS target
FROM d JOIN we ON d.user_id = we.user_id AND d.movie_id = we.movie_id
"""

NEGATIVE_PAIRS_SQL = "WITH" + _WARM_EVENTS_CTE + """
SELECT d.user_id, d.movie_id, d.rank, 0 AS target FROM d
WHERE NOT EXISTS (SELECT 1 FROM we WHERE we.user_id = d.user_id AND we.movie_id = d.movie_id)
"""

TIME_SPLIT_LABELS_SQL = """
WITH log AS (SELECT DISTINCT id, datetime, user_id, movie_id FROM watch_log),
cut AS (SELECT (max(epoch_us(datetime)) // 86400000000 - 14) * 86400000000 AS c FROM watch_log),
d AS (""" + DEDUPE_CANDIDATES_SQL + """),
before AS (SELECT DISTINCT user_id FROM log, cut WHERE epoch_us(datetime) < c),
after AS (SELECT DISTINCT user_id, movie_id FROM log, cut WHERE epoch_us(datetime) >= c)
SELECT d.user_id, d.movie_id, d.rank,
       CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS target
FROM d JOIN before b ON d.user_id = b.user_id
LEFT JOIN after a ON a.user_id = d.user_id AND a.movie_id = d.movie_id
"""


CANDIDATE_COVERAGE_SQL = """
WITH lists AS (SELECT user_id, count(DISTINCT movie_id) AS n FROM candidates
               WHERE movie_id IS NOT NULL GROUP BY user_id),
names AS (SELECT unnest(['log', 'target', 'candidate']) AS population),
u AS (SELECT 'log' AS population, user_id FROM watch_log WHERE user_id IS NOT NULL
      UNION SELECT 'target', user_id FROM target_users
      UNION SELECT 'candidate', user_id FROM candidates)
SELECT names.population, count(u.user_id) AS users, count(lists.n) AS with_list,
       count(lists.n) / nullif(count(u.user_id), 0) AS share,
       count(*) FILTER (WHERE lists.n < 20) AS short_lists
FROM names LEFT JOIN u USING (population) LEFT JOIN lists ON lists.user_id = u.user_id
GROUP BY names.population
"""


def candidate_coverage(cands: DataFrame, populations: dict[str, DataFrame],
                       k: int = 20) -> DataFrame:
    """Per population: its users, those with a candidate list, and lists shorter than ``k``."""
    lists = cands.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n"))
    rows = None
    for name, users in populations.items():
        own = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        row = own.join(lists, "user_id", "left").agg(
            F.count(F.lit(1)).alias("users"), F.count("n").alias("with_list"),
            F.count_if(F.col("n") < k).alias("short_lists"))
        row = row.select(F.lit(name).alias("population"), "users", "with_list",
                         F.try_divide("with_list", "users").alias("share"), "short_lists")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def load_candidates(raw: DataFrame, rank_col: str = "rank_sasrec") -> DataFrame:
    """Rows with a movie; float ids become integers and the rank column is ``rank``."""
    return (raw.where(F.col("movie_id").isNotNull())
            .select("user_id", F.col("movie_id").cast("bigint").alias("movie_id"),
                    F.col(rank_col).cast("int").alias("rank")))


def dedupe_candidates(cands: DataFrame) -> DataFrame:
    """One row per (user, movie) with its best (smallest) rank."""
    return cands.groupBy("user_id", "movie_id").agg(F.min("rank").alias("rank"))


def candidate_top_k(cands: DataFrame, k: int = 20) -> DataFrame:
    """Each user's best ``k`` pairs by rank then movie id, numbered 1..k."""
    w = Window.partitionBy("user_id").orderBy("rank", "movie_id")
    return (cands.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k).select("user_id", "movie_id", "position"))


def collect_ranked(rows: DataFrame, pos_col: str = "position",
                   out_col: str = "movie_ids") -> DataFrame:
    """Ranked rows (user_id, movie_id, position) to one ordered list per user."""
    return (rows.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(pos_col, "movie_id"))).alias("_l"))
            .select("user_id", F.transform("_l", lambda s: s["movie_id"]).alias(out_col)))


def explode_ranked(lists: DataFrame, list_col: str = "movie_ids") -> DataFrame:
    """One list per user to ranked rows (user_id, movie_id, rank from 1)."""
    return lists.select("user_id", F.posexplode(list_col).alias("pos", "movie_id")) \
        .select("user_id", "movie_id", (F.col("pos") + 1).cast("int").alias("rank"))


def positive_pairs(cands: DataFrame, warm_ev: DataFrame) -> DataFrame:
    """Candidate pairs watched by a warm user: one row per watch event, target 1."""
    ev = warm_ev.select("user_id", "movie_id", F.col("id").alias("event_id"))
    return (cands.join(ev, ["user_id", "movie_id"])
            .select("user_id", "movie_id", "rank", "event_id", F.lit(1).alias("target")))


def negative_pairs(cands: DataFrame, warm_ev: DataFrame) -> DataFrame:
    """Candidate pairs without a warm event, target 0."""
    ev = warm_ev.select("user_id", "movie_id")
    return (cands.join(ev, ["user_id", "movie_id"], "left_anti")
            .select("user_id", "movie_id", "rank", F.lit(0).alias("target")))


def balance_negatives(pos: DataFrame, neg: DataFrame, ratio: float = 1.0,
                      seed: int = 42) -> DataFrame:
    """Exactly min(#neg, floor(ratio * #pos)) negatives, uniformly at random by seed."""
    m = int(math.floor(ratio * pos.count()))
    flagged = first_in_random_order(neg, m, seed, ["user_id", "movie_id"])
    return flagged.where("picked").drop("picked")


def split_by_user(users: DataFrame, eval_share: float = 0.2, seed: int = 1) -> DataFrame:
    """``eval`` for exactly ceil(eval_share * n) users chosen by seed, ``train`` for the rest."""
    n = users.count()
    m = int(math.ceil(eval_share * n - 1e-9))
    flagged = first_in_random_order(users.select("user_id"), m, seed, ["user_id"])
    return flagged.select("user_id", F.when(F.col("picked"), F.lit("eval"))
                          .otherwise(F.lit("train")).alias("split"))


def labelled_pairs(pos: DataFrame, neg_sampled: DataFrame, split: DataFrame) -> DataFrame:
    """Positives plus sampled negatives of users in ``split``, tagged with the split."""
    rows = pos.select("user_id", "movie_id", "rank", "target") \
        .unionByName(neg_sampled.select("user_id", "movie_id", "rank", "target"))
    return rows.join(split, "user_id").select("user_id", "movie_id", "rank", "target", "split")


def time_split_labels(cands: DataFrame, log: DataFrame, newest: int,
                      holdout_days: int = 14) -> DataFrame:
    """Leak-free labels: 1 when the pair was watched at or after the cutoff.

    Only users with at least one event before the cutoff take part.  Copies of log rows
    change nothing, so the raw log can be used.
    """
    cut = F.timestamp_micros(F.lit(recent_cutoff_micros(newest, holdout_days)))
    timed = log.where(F.col("datetime").isNotNull() & F.col("user_id").isNotNull())
    before = timed.where(F.col("datetime") < cut).select("user_id").distinct()
    after = (timed.where(F.col("datetime") >= cut).select("user_id", "movie_id").distinct()
             .withColumn("target", F.lit(1)))
    return (cands.join(before, "user_id", "left_semi")
            .join(after, ["user_id", "movie_id"], "left")
            .select("user_id", "movie_id", "rank",
                    F.coalesce("target", F.lit(0)).alias("target")))


def shuffle_rows(df: DataFrame, seed: int, key_cols: list[str]) -> DataFrame:
    """Rows in a seeded random order (for export; models do not need it).

    The order key is a hash of the row's key columns and the seed, so the
    order is reproducible; a range-partitioned sort keeps it distributed.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return df.withColumn("shuffle_key", h).orderBy("shuffle_key", *key_cols)
