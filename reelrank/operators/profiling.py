"""Data profiling and audits: column profiles, duplicates, coverage, histograms.

Each audit is one or two aggregates over whole tables.  Column profiles are
a single pass computing every column's count at once; histograms bin values
with arithmetic and aggregate by bin, then fill empty bins from a generated
bin range; duplicate audits count group sizes with a partitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.calendar import parse_date_text
from reelrank.operators.events import CLEAN_LOG_SQL, EVENT_FEATURES_SQL, REPEAT_WATCH_COUNTS_SQL
from reelrank.operators.items import (
    ITEM_DIRECTORS_SQL, PUBLICATION_PARTS_SQL, RELEASE_FEATURES_SQL, publication_parts,
    release_features)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and each column's SQL type and non-null count, per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}")
                          for i, c in enumerate(df.columns)])
        meta = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  F.lit(i + 1).alias("position"),
                                  F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                  F.col(f"__nn_{i}").alias("non_null"))
                         for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
                                   F.inline(meta)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("position").cast("int"),
                      "data_type", F.col("row_count").cast("long"), F.col("non_null").cast("long"))


def distinct_counts(tables: dict[str, DataFrame], approx: bool = False,
                    rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column (exact, or HyperLogLog++ estimates)."""
    parts = []
    for name, df in tables.items():
        fn = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
        agg = df.agg(*[fn(F.col(f"`{c}`")).alias(f"__d_{i}") for i, c in enumerate(df.columns)])
        meta = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  F.col(f"__d_{i}").cast("long").alias("n_distinct"))
                         for i, c in enumerate(df.columns)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline(meta)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(df: DataFrame, cols: list[str], top: int = 40) -> DataFrame:
    """Most frequent non-null values of text columns, ranked per column.

    One aggregate over (column, value) after unpivoting; each column's top
    list is a per-group limit planned before the shuffle.
    """
    melted = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("string").alias("value"))
                                           for c in cols])).alias("kv")).select("kv.*")
    counts = (melted.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top))


def publication_calendar(movies: DataFrame) -> DataFrame:
    """Movies per publication (year, month) over the full grid of seen years and months."""
    parts = publication_parts(movies)
    counts = parts.groupBy("year_publication", "month_publication").agg(
        F.count(F.lit(1)).alias("movies"))
    years = parts.select("year_publication").distinct()
    # The month axis holds at most 13 values (0 for missing, 1..12): a
    # bounded list, expanded per year as a literal array.
    months = sorted(r[0] for r in parts.select("month_publication").distinct().collect())
    grid = years.select("year_publication", F.explode(
        F.array(*[F.lit(m) for m in months]).cast("array<int>")).alias("month_publication"))
    return (grid.join(counts, ["year_publication", "month_publication"], "left")
            .select("year_publication", "month_publication",
                    F.coalesce("movies", F.lit(0)).cast("long").alias("movies")))


def duplicate_groups(df: DataFrame, keys: list[str], size_col: str = "copies") -> DataFrame:
    """Every row whose key group has two or more rows, with the group size.

    NULL keys group together with NULLs.  The group size is a partial count
    per key joined back, so a large group never has to fit in one window.
    """
    keyed = df.withColumn("__k", F.struct(*[F.col(k) for k in keys]))
    sizes = keyed.groupBy("__k").agg(F.count(F.lit(1)).alias(size_col)) \
        .where(F.col(size_col) > 1)
    return keyed.join(sizes, keyed["__k"].eqNullSafe(sizes["__k"])) \
        .drop(sizes["__k"]).drop("__k")


def duplicate_log_ids(raw_log: DataFrame) -> DataFrame:
    """All stored rows of the log whose id occurs more than once."""
    return duplicate_groups(raw_log, ["id"], "copies").select(
        "id", "datetime", "user_id", "movie_id", "duration", "copies")


def duplicate_movies(movies: DataFrame, directors: DataFrame) -> DataFrame:
    """Movies sharing name, countries, genres (raw text) and director with another."""
    m = movies.select(F.col("id").alias("movie_id"), "name", "countries", "genres") \
        .join(directors, "movie_id", "left")
    return duplicate_groups(m, ["name", "countries", "genres", "director"], "group_size") \
        .select("movie_id", "name", "group_size")


#: Columns by which catalog movies are checked for duplicates.
MOVIE_KEYS = {"movie_id": ["movie_id"], "name": ["name"],
              "name_genres": ["name", "countries", "genres", "director"],
              "name_year": ["name", "countries", "release_year", "director"]}

DUPLICATE_AUDIT_SQL = f"""
WITH m AS (SELECT m.id, m.name, m.countries, m.genres, d.director, r.release_year
           FROM movies m LEFT JOIN ({ITEM_DIRECTORS_SQL}) d ON d.movie_id = m.id
           LEFT JOIN ({RELEASE_FEATURES_SQL}) r ON r.movie_id = m.id),
g AS (SELECT 'movie_id' AS key_name, count(*) AS n FROM m GROUP BY id
      UNION ALL SELECT 'name', count(*) FROM m GROUP BY name
      UNION ALL SELECT 'name_genres', count(*) FROM m GROUP BY name, countries, genres, director
      UNION ALL SELECT 'name_year', count(*) FROM m GROUP BY name, countries, release_year, director
      UNION ALL SELECT 'log_id', count(*) FROM watch_log GROUP BY id)
SELECT key_name, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS duplicate_groups
FROM g GROUP BY key_name
"""


def count_duplicates(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row: how many rows share all ``keys`` with another row (NULLs are equal)."""
    n = F.col("n")
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(n), F.lit(0)).alias("total_rows"),
                 F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).alias("duplicate_rows"),
                 F.count_if(n > 1).alias("duplicate_groups"))
            .select(F.lit(name).alias("key_name"), "*"))


def duplicate_audit(raw_log: DataFrame, movies: DataFrame, directors: DataFrame) -> DataFrame:
    """Duplicate counts of the log's ids and of every key in ``MOVIE_KEYS``."""
    named = (movies.withColumnRenamed("id", "movie_id")
             .withColumn("release_year", F.year(parse_date_text("year")))
             .join(directors, "movie_id", "left"))
    out = count_duplicates(raw_log, "log_id", ["id"])
    for name, keys in MOVIE_KEYS.items():
        out = out.unionByName(count_duplicates(named, name, keys))
    return out


def equal_width_bin(v, lo: float, width: float, bins: int):
    """1-based bin of ``v`` where bin i holds ``lo+(i-1)*width <= v < lo+i*width``.

    Dividing by the width can land one bin off when ``v`` sits on an edge
    (0.29 / 0.01 is 28.999...), so the quotient's guess is checked against
    the two edges computed exactly as the definition states and moved by
    one when needed.  Values at the top (``v`` = ``lo+bins*width``) go to
    the last bin.
    """
    guess = F.floor((v - F.lit(lo)) / F.lit(width)) + 1
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = F.lit(lo) + guess * F.lit(width)
    exact = (F.when(v < lower, guess - 1)
              .when(v >= upper, guess + 1)
              .otherwise(guess))
    return F.least(F.greatest(exact, F.lit(1)), F.lit(bins)).cast("int")


def numeric_histogram(spark: SparkSession, values: DataFrame, col: str, bins: int,
                      lo: float, hi: float) -> DataFrame:
    """Counts in ``bins`` equal bins over [lo, hi]; hi falls in the last bin.

    Values outside the range (and NULLs) drop; empty bins report 0.
    """
    width = (hi - lo) / bins
    v = F.col(col)
    b = equal_width_bin(v, lo, width, bins)
    counts = (values.where(v.isNotNull() & ~F.isnan(v) & (v >= lo) & (v <= hi))
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def time_histogram(spark: SparkSession, log: DataFrame, bins: int = 500) -> DataFrame:
    """Events in ``bins`` equal time bins between the first and last timestamp."""
    t = F.unix_micros("datetime")
    bounds = log.agg(F.min(t).alias("lo"), F.max(t).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("timestamp").alias("bin_start"),
                           F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    if width > 0:
        b = equal_width_bin(t, lo, width, bins)
    else:
        b = F.lit(bins)
    counts = (log.where(F.col("datetime").isNotNull())
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    start = F.timestamp_micros(F.floor(F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width))
                               .cast("long"))
    return (grid.join(counts, "bin", "left")
            .select("bin", start.alias("bin_start"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def sorted_preview(movies: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` catalog rows by name (binary order, NULLs last), then id."""
    top = movies.orderBy(F.asc_nulls_last("name"), F.asc("id")).limit(n)
    w = Window.orderBy(F.asc_nulls_last("name"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "name", "year")


def catalog_coverage(raw_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct movie ids in both tables, only in the log, only in the catalog."""
    in_log = raw_log.where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("mid")).distinct().withColumn("l", F.lit(True))
    in_cat = movies.select(F.col("id").alias("mid")).distinct().withColumn("c", F.lit(True))
    both = in_log.join(in_cat, "mid", "full_outer")
    agg = both.agg(F.count_if(F.col("l") & F.col("c")).alias("both"),
                   F.count_if(F.col("l") & F.col("c").isNull()).alias("log_only"),
                   F.count_if(F.col("c") & F.col("l").isNull()).alias("catalog_only"),
                   F.count(F.lit(1)).alias("total"))
    rows = F.array(*[F.struct(F.lit(k).alias("category"), F.col(k).alias("movies"))
                     for k in ("both", "log_only", "catalog_only")])
    return agg.select(F.inline(rows), "total").select(
        "category", F.col("movies").cast("long"),
        (F.lit(100.0) * F.col("movies") / F.col("total")).alias("pct"))


def out_of_range_rows(log: DataFrame, movies: DataFrame, max_duration: float = 20000.0,
                      min_year: int = 1924) -> DataFrame:
    """Suspect values: durations above ``max_duration`` and release years below ``min_year``."""
    long_views = log.where(F.col("duration") > max_duration).select(
        F.lit("watch_log").alias("table_name"), "id", F.col("duration").alias("value"))
    old = release_features(movies).where(F.col("release_year") < min_year).select(
        F.lit("movies").alias("table_name"), F.col("movie_id").alias("id"),
        F.col("release_year").cast("double").alias("value"))
    return long_views.unionByName(old)


def missing_value_rows(movies: DataFrame, cols: tuple[str, ...] = ("year", "countries",
                                                                  "description")) -> DataFrame:
    """One row per movie and listed column that is NULL (empty text is not missing)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("miss"))
                      for c in cols])
    return (movies.select(F.col("id").alias("movie_id"), F.inline(pairs))
            .where("miss").select("movie_id", "column_name"))


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most repeated (user, movie) pairs, ties by smaller ids."""
    order = [F.desc("views"), F.asc("user_id"), F.asc("movie_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select("user_id", "movie_id", "views",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def top_titles(log: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """Most-viewed catalog movies (log-only ids dropped before the cut) with names."""
    views = (log.where(F.col("movie_id").isNotNull())
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("views")))
    named = views.join(movies.select(F.col("id").alias("movie_id"), "name"), "movie_id")
    order = [F.desc("views"), F.asc("movie_id")]
    top = named.orderBy(*order).limit(k)
    return top.select("movie_id", "name", "views",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


# Reference SQL (DuckDB dialect) stating what the audits return.

# Spark SQL type names of the DuckDB types the service tables are stored with.
_SPARK_TYPE_NAMES = {"BIGINT": "bigint", "VARCHAR": "string", "DOUBLE": "double",
                     "INTEGER": "int", "TIMESTAMP WITH TIME ZONE": "timestamp",
                     "TIMESTAMP": "timestamp"}


def column_profile_sql(tables: dict[str, list[str]]) -> str:
    """Reference SQL for :func:`column_profile` over tables with the given columns."""
    types = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _SPARK_TYPE_NAMES.items())
    parts = []
    for name, cols in tables.items():
        for i, c in enumerate(cols):
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
                f"(SELECT CASE data_type {types} ELSE lower(data_type) END "
                f" FROM information_schema.columns WHERE table_name = '{name}' "
                f" AND column_name = '{c}') AS data_type, "
                f"count(*) AS row_count, count(\"{c}\") AS non_null FROM {name}")
    return ("SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type, "
            "CAST(row_count AS BIGINT) AS row_count, CAST(non_null AS BIGINT) AS non_null FROM ("
            + "\nUNION ALL\n".join(parts) + ")")


def distinct_counts_sql(tables: dict[str, list[str]]) -> str:
    """Reference SQL for :func:`distinct_counts` (exact) over the given columns."""
    parts = [f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
             f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS n_distinct FROM {name}"
             for name, cols in tables.items() for c in cols]
    return "\nUNION ALL\n".join(parts)


TOP_REPEAT_PAIRS_SQL = """
WITH c AS (""" + REPEAT_WATCH_COUNTS_SQL + """)
SELECT user_id, movie_id, views,
       CAST(row_number() OVER (ORDER BY views DESC, user_id, movie_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

TOP_TITLES_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """),
v AS (SELECT movie_id, count(*) AS views FROM log WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT v.movie_id, m.name, v.views,
       CAST(row_number() OVER (ORDER BY v.views DESC, v.movie_id) AS INTEGER) AS rank
FROM v JOIN movies m ON m.id = v.movie_id QUALIFY rank <= 100
"""

VALUE_FREQUENCIES_SQL = """
WITH kv AS (SELECT 'year' AS column_name, year AS value FROM movies
            UNION ALL SELECT 'genres', genres FROM movies
            UNION ALL SELECT 'countries', countries FROM movies),
c AS (SELECT column_name, value, count(*) AS n FROM kv WHERE value IS NOT NULL
      GROUP BY column_name, value)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c QUALIFY rank <= 40
"""

PUBLICATION_CALENDAR_SQL = """
WITH p AS (""" + PUBLICATION_PARTS_SQL + """),
y AS (SELECT DISTINCT year_publication FROM p),
mo AS (SELECT DISTINCT month_publication FROM p),
c AS (SELECT year_publication, month_publication, count(*) AS n FROM p
      GROUP BY year_publication, month_publication)
SELECT y.year_publication, mo.month_publication, CAST(coalesce(c.n, 0) AS BIGINT) AS movies
FROM y CROSS JOIN mo
LEFT JOIN c ON c.year_publication = y.year_publication AND c.month_publication = mo.month_publication
"""

DUPLICATE_LOG_IDS_SQL = """
SELECT id, datetime, user_id, movie_id, duration, count(*) OVER (PARTITION BY id) AS copies
FROM watch_log QUALIFY copies > 1
"""

DUPLICATE_MOVIES_SQL = """
WITH d AS (""" + ITEM_DIRECTORS_SQL + """),
m AS (SELECT mv.id AS movie_id, mv.name, mv.countries, mv.genres, d.director
      FROM movies mv LEFT JOIN d ON d.movie_id = mv.id)
SELECT movie_id, name, count(*) OVER (PARTITION BY name, countries, genres, director) AS group_size
FROM m QUALIFY group_size > 1
"""


def _histogram_sql(values_sql: str, bins: int, lo: float, hi: float) -> str:
    """Bins defined by comparisons: lo+(i-1)*w <= v < lo+i*w, and v = hi in the last bin."""
    return f"""
WITH v AS ({values_sql}),
grid AS (SELECT CAST(range AS INTEGER) AS bin,
                {lo!r} + (range - 1) * (({hi!r} - {lo!r}) / {bins}) AS lower,
                {lo!r} + range * (({hi!r} - {lo!r}) / {bins}) AS upper
         FROM range(1, {bins + 1})),
hit AS (SELECT grid.bin, count(*) AS n FROM v JOIN grid
        ON (v.x >= grid.lower AND v.x < grid.upper) OR (v.x = {hi!r} AND grid.bin = {bins})
        WHERE v.x >= {lo!r} AND v.x <= {hi!r} GROUP BY grid.bin)
SELECT grid.bin, CAST(grid.lower AS DOUBLE) AS lower, CAST(grid.upper AS DOUBLE) AS upper,
       CAST(coalesce(hit.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN hit ON hit.bin = grid.bin
"""


DURATION_HISTOGRAM_SQL = _histogram_sql(
    "SELECT duration AS x FROM (" + CLEAN_LOG_SQL + ") WHERE duration IS NOT NULL",
    100, 0.0, 20000.0)

WATCHED_PCT_HISTOGRAM_SQL = _histogram_sql(
    "SELECT watched_pct AS x FROM (" + EVENT_FEATURES_SQL + ") WHERE watched_pct IS NOT NULL",
    100, 0.0, 1.0)

TIME_HISTOGRAM_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """),
b AS (SELECT min(epoch_us(datetime)) AS lo, max(epoch_us(datetime)) AS hi FROM log),
grid AS (SELECT CAST(range AS INTEGER) AS bin,
                b.lo + (range - 1) * ((b.hi - b.lo) / 500.0) AS lower,
                b.lo + range * ((b.hi - b.lo) / 500.0) AS upper
         FROM range(1, 501), b),
hit AS (SELECT grid.bin, count(*) AS n FROM log, b, grid
        WHERE log.datetime IS NOT NULL
          AND ((epoch_us(log.datetime) >= grid.lower AND epoch_us(log.datetime) < grid.upper)
               OR (epoch_us(log.datetime) = b.hi AND grid.bin = 500))
        GROUP BY grid.bin)
SELECT grid.bin, make_timestamp(CAST(floor(grid.lower) AS BIGINT)) AS bin_start,
       CAST(coalesce(hit.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN hit ON hit.bin = grid.bin
"""

SORTED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS INTEGER) AS position,
       id, name, year
FROM movies QUALIFY position <= 5
"""

CATALOG_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT movie_id AS mid FROM watch_log WHERE movie_id IS NOT NULL),
c AS (SELECT DISTINCT id AS mid FROM movies),
b AS (SELECT l.mid AS lm, c.mid AS cm FROM l FULL OUTER JOIN c ON l.mid = c.mid),
s AS (SELECT count(*) FILTER (WHERE lm IS NOT NULL AND cm IS NOT NULL) AS n_both,
             count(*) FILTER (WHERE cm IS NULL) AS n_log,
             count(*) FILTER (WHERE lm IS NULL) AS n_cat, count(*) AS total FROM b)
SELECT 'both' AS category, CAST(n_both AS BIGINT) AS movies, 100.0 * n_both / total AS pct FROM s
UNION ALL SELECT 'log_only', CAST(n_log AS BIGINT), 100.0 * n_log / total FROM s
UNION ALL SELECT 'catalog_only', CAST(n_cat AS BIGINT), 100.0 * n_cat / total FROM s
"""

OUT_OF_RANGE_ROWS_SQL = """
WITH log AS (""" + CLEAN_LOG_SQL + """),
r AS (""" + RELEASE_FEATURES_SQL + """)
SELECT 'watch_log' AS table_name, id, duration AS value FROM log WHERE duration > 20000
UNION ALL
SELECT 'movies', movie_id, CAST(release_year AS DOUBLE) FROM r WHERE release_year < 1924
"""

MISSING_VALUE_ROWS_SQL = """
SELECT id AS movie_id, 'year' AS column_name FROM movies WHERE year IS NULL
UNION ALL SELECT id, 'countries' FROM movies WHERE countries IS NULL
UNION ALL SELECT id, 'description' FROM movies WHERE description IS NULL
"""
