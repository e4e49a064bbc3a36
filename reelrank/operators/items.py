"""Catalog and item operators: parsing, text, people, genres, watch statistics.

The catalog arrives with dates and id lists kept as text.  It is parsed once
(:func:`parse_catalog`) into typed columns; every later operator works on
arrays with built-in higher-order functions, and dimension lookups are
joins.  Per-item watch statistics first aggregate the log by
(movie, day-of-year) or movie, so a movie holding a tenth of all rows is
reduced map-side before any shuffle, and per-movie windows then run over
at most 366 rows per movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.calendar import novelty_bucket, parse_date_text
from reelrank.functions.ordering import global_position
from reelrank.functions.text import (
    ACTOR_JUNK, delete_chars, normalize_text, parse_id_list, split_raw_tokens,
    strip_punctuation,
)
from reelrank.sources.sinks import store_table
from reelrank.sources.tables import with_file_order

ITEM_FEATURES = [
    "movie_id", "watch_ts_quantile_95_diff", "watch_ts_median_diff", "watch_ts_std",
    "watched_in_all_time", "name", "year", "description", "countries", "release_novelty",
    "actors", "director", "genres_name", "year_publication", "month_publication",
    "release_day_of_week", "genres_min", "genres_max", "genres_med", "countries_max",
    "popularity_rank", "avg_popularity_rank_genre", "total_movies_genre",
]


# ---------------------------------------------------------------- parsing

def parse_catalog(movies: DataFrame) -> DataFrame:
    """Typed catalog: dates parsed, id lists as ``array<bigint>`` (never NULL)."""
    return movies.select(
        F.col("id").alias("movie_id"),
        "name",
        parse_date_text("year").alias("release_date"),
        "description",
        parse_date_text("date_publication").alias("publication_date"),
        parse_id_list("staff").alias("staff_ids"),
        parse_id_list("genres").alias("genre_ids"),
        parse_id_list("countries").alias("country_ids"),
    )


def release_features(movies: DataFrame) -> DataFrame:
    """Release year (from ``YYYY-MM-DD`` text only) and its novelty bucket 1..6."""
    year = F.year(parse_date_text("year"))
    return movies.select(F.col("id").alias("movie_id"),
                         year.cast("int").alias("release_year"),
                         novelty_bucket(year).cast("int").alias("release_novelty"))


def publication_parts(movies: DataFrame) -> DataFrame:
    """Publication year and month (0 when missing) and weekday (Monday 0, NULL when missing)."""
    d = parse_date_text("date_publication")
    return movies.select(F.col("id").alias("movie_id"),
                         F.coalesce(F.year(d), F.lit(0)).cast("int").alias("year_publication"),
                         F.coalesce(F.month(d), F.lit(0)).cast("int").alias("month_publication"),
                         F.weekday(d).cast("int").alias("release_day_of_week"))


def normalize_description(movies: DataFrame, stopwords) -> DataFrame:
    """Cleaned description; a missing one is replaced by name and release year."""
    year = F.year(parse_date_text("year")).cast("string")
    source = F.coalesce(F.col("description"), F.concat_ws(" ", F.col("name"), year))
    return movies.select(F.col("id").alias("movie_id"),
                         normalize_text(source, stopwords).alias("description"))


# ------------------------------------------------------------------ people

def item_people(movies: DataFrame, staff: DataFrame) -> DataFrame:
    """Actors and directors of every movie, from one join of staff ids to staff.

    ``actors``: actor names in ascending staff id, lower-cased, joined with
    comma and space, then quotes, square brackets and commas deleted (empty
    when none).  ``director``: the same for directors without deletion,
    ``unknown`` when none.  A repeated id counts once.
    """
    ids = movies.select(F.col("id").alias("movie_id"),
                        F.explode(F.array_distinct(parse_id_list("staff"))).alias("staff_id"))
    people = staff.select(F.col("id").alias("staff_id"), "name", "role")
    per_movie = (ids.join(people, "staff_id")
                 .groupBy("movie_id")
                 .agg(F.sort_array(F.collect_list(F.when(
                          F.col("role") == "actor", F.struct("staff_id", "name")))).alias("a"),
                      F.sort_array(F.collect_list(F.when(
                          F.col("role") == "director", F.struct("staff_id", "name")))).alias("d")))
    joined = movies.select(F.col("id").alias("movie_id")).join(per_movie, "movie_id", "left")
    actor_text = F.array_join(F.transform("a", lambda s: F.lower(s["name"])), ", ")
    director_text = F.array_join(F.transform("d", lambda s: F.lower(s["name"])), ", ")
    return joined.select(
        "movie_id",
        F.coalesce(delete_chars(actor_text, ACTOR_JUNK), F.lit("")).alias("actors"),
        F.when(F.size("d") > 0, director_text).otherwise(F.lit("unknown")).alias("director"))


def item_actors(movies: DataFrame, staff: DataFrame) -> DataFrame:
    return item_people(movies, staff).select("movie_id", "actors")


def item_directors(movies: DataFrame, staff: DataFrame) -> DataFrame:
    return item_people(movies, staff).select("movie_id", "director")


# ------------------------------------------------------------------ genres

def genre_dimension(genres: DataFrame) -> DataFrame:
    """One name per genre id; where an id repeats, the later file row wins.

    The genre table is a fixed-size dimension (tens of rows).
    """
    ordered = with_file_order(genres)
    w = Window.partitionBy("id").orderBy(F.desc("file_order"))
    return (ordered.withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select(F.col("id").alias("genre_id"), "name"))


def item_genre_names(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre names in list order (repeats kept, unknown ids dropped), cleaned."""
    dim = F.broadcast(genre_dimension(genres))
    pos = movies.select(F.col("id").alias("movie_id"),
                        F.posexplode(parse_id_list("genres")).alias("pos", "genre_id"))
    named = (pos.join(dim, "genre_id")
             .groupBy("movie_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("g")))
    text = F.array_join(F.transform("g", lambda s: strip_punctuation(F.lower(s["name"]))), " ")
    return (movies.select(F.col("id").alias("movie_id")).join(named, "movie_id", "left")
            .select("movie_id", F.coalesce(text, F.lit("")).alias("genres_name")))


def _token_frequency(tokens: DataFrame) -> DataFrame:
    """(movie_id, token) rows -> per-row catalog-wide token count."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return tokens.join(counts, "token")


def _min_max_median(movies: DataFrame, tokens: DataFrame) -> DataFrame:
    stats = (_token_frequency(tokens).groupBy("movie_id")
             .agg(F.min("n").alias("genres_min"), F.max("n").alias("genres_max"),
                  F.median("n").alias("genres_med")))
    return (movies.select(F.col("id").alias("movie_id")).join(stats, "movie_id", "left")
            .select("movie_id",
                    F.coalesce("genres_min", F.lit(0)).cast("long").alias("genres_min"),
                    F.coalesce("genres_max", F.lit(0)).cast("long").alias("genres_max"),
                    F.coalesce("genres_med", F.lit(0.0)).cast("double").alias("genres_med")))


def genre_frequency(movies: DataFrame) -> DataFrame:
    """Smallest, largest and median catalog count of each movie's parsed genre ids."""
    tokens = movies.select(F.col("id").alias("movie_id"),
                           F.explode(parse_id_list("genres")).alias("token"))
    return _min_max_median(movies, tokens)


def genre_frequency_raw_tokens(movies: DataFrame) -> DataFrame:
    """The same over the raw genre text split on comma-space (unparsed tokens)."""
    tokens = movies.select(F.col("id").alias("movie_id"),
                           F.explode(split_raw_tokens("genres")).alias("token"))
    return _min_max_median(movies, tokens)


def country_frequency(movies: DataFrame) -> DataFrame:
    """Largest catalog count over each movie's country ids (NULL text is the token ``none``)."""
    toks = F.when(F.col("countries").isNull(), F.array(F.lit("none"))) \
            .otherwise(F.transform(parse_id_list("countries"), lambda x: x.cast("string")))
    tokens = movies.select(F.col("id").alias("movie_id"), F.explode(toks).alias("token"))
    stats = _token_frequency(tokens).groupBy("movie_id").agg(F.max("n").alias("countries_max"))
    return (movies.select(F.col("id").alias("movie_id")).join(stats, "movie_id", "left")
            .select("movie_id", F.coalesce("countries_max", F.lit(0)).cast("long")
                    .alias("countries_max")))


def combined_text(movies: DataFrame, staff: DataFrame, genres: DataFrame,
                  stopwords) -> DataFrame:
    """Genre names, actors, director and cleaned description joined by spaces."""
    parts = (item_genre_names(movies, genres)
             .join(item_people(movies, staff), "movie_id")
             .join(normalize_description(movies, stopwords), "movie_id"))
    return combined_text_of(parts)


def combined_text_of(parts: DataFrame) -> DataFrame:
    """Join the genres_name, actors, director and description columns of ``parts``.

    ``parts`` may be the item feature table, which already holds the four
    cleaned texts, so content vectors need not clean the catalog again.
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(""))
                              for c in ("genres_name", "actors", "director", "description")])
    return parts.select("movie_id", text.alias("combined_text"))


# --------------------------------------------------------- watch statistics

def _catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("id").alias("movie_id"))


def item_watch_counts(log: DataFrame, movies: DataFrame) -> DataFrame:
    """All-time events with a user, per catalog movie (0 when none)."""
    return _watch_counts(movie_days(log), movies)


def _watch_counts(days: DataFrame, movies: DataFrame) -> DataFrame:
    counts = days.groupBy("movie_id").agg(F.sum("with_user").alias("n"))
    return (_catalog_ids(movies).join(counts, "movie_id", "left")
            .select("movie_id", F.coalesce("n", F.lit(0)).cast("long").alias("watched_in_all_time")))


def item_daily_watches(log: DataFrame, movies: DataFrame, newest: int, days: int = 7) -> DataFrame:
    """Events per catalog movie on each of the last ``days`` UTC calendar days."""
    last_day = F.to_date(F.timestamp_micros(F.lit(newest)))
    first_day = F.date_sub(last_day, days - 1)
    counts = (log.where(F.col("movie_id").isNotNull()
                        & (F.col("datetime") >= F.to_timestamp(first_day)))
              .withColumn("days_ago", F.datediff(last_day, F.to_date("datetime")))
              .where(F.col("days_ago").between(0, days - 1))
              .groupBy("movie_id", "days_ago").agg(F.count(F.lit(1)).alias("watches")))
    grid = _catalog_ids(movies).select(
        "movie_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("days_ago"))
    return (grid.join(counts, ["movie_id", "days_ago"], "left")
            .select("movie_id", F.col("days_ago").cast("int"),
                    F.coalesce("watches", F.lit(0)).cast("long").alias("watches")))


# Day axes for viewing-timing features: day of the year (wraps at New Year,
# so differences across it can be negative) or days since 1970-01-01.
DAY_AXES = ("day_of_year", "epoch_day")


def _day_number(c: Column, axis: str) -> Column:
    if axis == "day_of_year":
        return F.dayofyear(c)
    if axis == "epoch_day":
        return F.unix_date(F.to_date(c))
    raise ValueError(f"axis must be one of {DAY_AXES}, got {axis!r}")


def movie_days(log: DataFrame, axis: str = "day_of_year") -> DataFrame:
    """Events, events with a user and first row id per movie and day (NULL: undated).

    All watch statistics of a movie follow from this small table.
    """
    return (log.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id", _day_number(F.col("datetime"), axis).alias("doy"))
            .agg(F.count(F.lit(1)).alias("c"), F.count("user_id").alias("with_user"),
                 F.min("id").alias("first_id")))


def item_watch_timing(log: DataFrame, movies: DataFrame, newest: int,
                      axis: str = "day_of_year") -> DataFrame:
    """Exact nearest-rank day quantiles and spread of each movie's events.

    q_p is the value at sorted 0-based position rint(p * (n - 1)), found as
    the first day whose running count exceeds that position.  The standard
    deviation is the sample one, from the same per-day counts.  ``axis``
    numbers the days by day of year (the feature as trained) or by days
    since the epoch, which keeps differences non-negative across New Year.
    """
    return _watch_timing(movie_days(log, axis), movies, newest, axis)


def _watch_timing(days: DataFrame, movies: DataFrame, newest: int,
                  axis: str = "day_of_year") -> DataFrame:
    w_all = Window.partitionBy("movie_id")
    w_run = w_all.orderBy("doy").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (days.where(F.col("doy").isNotNull()).withColumn("n", F.sum("c").over(w_all))
             .withColumn("cum", F.sum("c").over(w_run))
             .withColumn("mean", F.sum(F.col("c") * F.col("doy")).over(w_all) / F.col("n")))
    pos95 = F.rint(F.lit(0.95) * (F.col("n") - 1))
    pos50 = F.rint(F.lit(0.5) * (F.col("n") - 1))
    stats = d.groupBy("movie_id").agg(
        F.min(F.when(F.col("cum") > pos95, F.col("doy"))).alias("q95"),
        F.min(F.when(F.col("cum") > pos50, F.col("doy"))).alias("q50"),
        F.sqrt(F.try_divide(F.sum(F.col("c") * (F.col("doy") - F.col("mean")) ** 2),
                            F.first("n") - 1)).alias("std"))
    return _timing_output(movies, stats, newest, axis)


def approx_watch_timing(log: DataFrame, movies: DataFrame, newest: int,
                        accuracy: int = 10000) -> DataFrame:
    """As :func:`item_watch_timing` with mergeable approximate quantiles.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    the cost does not depend on how skewed a movie is; rank error is at most
    n / ``accuracy``.
    """
    rows = (log.where(F.col("movie_id").isNotNull() & F.col("datetime").isNotNull())
            .select("movie_id", F.dayofyear("datetime").alias("doy")))
    stats = rows.groupBy("movie_id").agg(
        F.percentile_approx("doy", [0.95, 0.5], accuracy).alias("q"),
        F.stddev_samp("doy").alias("std"))
    stats = stats.select("movie_id", F.col("q")[0].alias("q95"), F.col("q")[1].alias("q50"), "std")
    return _timing_output(movies, stats, newest)


def _timing_output(movies: DataFrame, stats: DataFrame, newest: int,
                   axis: str = "day_of_year") -> DataFrame:
    last_doy = _day_number(F.timestamp_micros(F.lit(newest)), axis)
    return (_catalog_ids(movies).join(stats, "movie_id", "left")
            .select("movie_id",
                    F.coalesce(last_doy - F.col("q95"), F.lit(0)).cast("int")
                    .alias("watch_ts_quantile_95_diff"),
                    F.coalesce(last_doy - F.col("q50"), F.lit(0)).cast("int")
                    .alias("watch_ts_median_diff"),
                    F.coalesce(F.nanvl("std", F.lit(None).cast("double")), F.lit(0.0))
                    .cast("double").alias("watch_ts_std")))


def popularity_rank(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Unique rank by all-time events (ties: smaller first row id); 0 when unwatched.

    Every logged movie takes a rank, in the catalog or not.  Ranks are
    computed with bucketed global positions, never in one task.
    """
    return _popularity_rank(movie_days(log), movies)


def _popularity_rank(days: DataFrame, movies: DataFrame) -> DataFrame:
    counts = days.groupBy("movie_id").agg(F.sum("c").alias("n"),
                                          F.min("first_id").alias("first_id"))
    key = -F.col("n").cast("double") + F.col("first_id").cast("double") / F.lit(2.0 ** 63)
    ranked = global_position(counts, [F.desc("n"), F.asc("first_id"), F.asc("movie_id")], key,
                             col="popularity_rank")
    return (_catalog_ids(movies).join(ranked.select("movie_id", "popularity_rank"),
                                      "movie_id", "left")
            .select("movie_id", F.coalesce("popularity_rank", F.lit(0)).cast("int")
                    .alias("popularity_rank")))


def genre_popularity(pop_rank: DataFrame, genre_freq: DataFrame) -> DataFrame:
    """Mean popularity rank and movie count per ``genres_min`` value, on every movie."""
    per_movie = pop_rank.join(genre_freq.select("movie_id", "genres_min"), "movie_id")
    groups = per_movie.groupBy("genres_min").agg(
        F.avg("popularity_rank").alias("avg_popularity_rank_genre"),
        F.count(F.lit(1)).alias("total_movies_genre"))
    return per_movie.join(groups, "genres_min").select(
        "movie_id", "genres_min", "avg_popularity_rank_genre", "total_movies_genre")


# ---------------------------------------------------------------- repairs

def clean_catalog(movies: DataFrame, delete_ids: list[int] | None = None,
                  fixes: dict[str, str] | None = None) -> DataFrame:
    """Remove listed movie ids and overwrite ``year`` for exactly matching names.

    Both lists are hand-maintained and small; the fixes become a broadcast
    lookup table and deletions an anti join on a literal id list.
    """
    out = movies
    if delete_ids:
        out = out.where(~F.col("id").isin(list(delete_ids)))
    if fixes:
        spark = movies.sparkSession
        table = spark.createDataFrame(list(fixes.items()), "fix_name string, fix_year string")
        out = (out.join(F.broadcast(table), out["name"] == table["fix_name"], "left")
               .withColumn("year", F.coalesce(F.col("fix_year"), F.col("year")))
               .drop("fix_name", "fix_year"))
    return out.select(*movies.columns)


# ------------------------------------------------------------ whole table

def category_values(movies: DataFrame, staff: DataFrame, genres: DataFrame) -> DataFrame:
    """The categorical attributes of every catalog movie."""
    catalog = movies.select(F.col("id").alias("movie_id"), F.lower("name").alias("name"), "countries")
    return (catalog.join(release_features(movies).select(
                "movie_id", F.col("release_year").alias("year")), "movie_id")
            .join(item_genre_names(movies, genres), "movie_id")
            .join(item_people(movies, staff), "movie_id")
            .join(publication_parts(movies), "movie_id"))


def item_features(log: DataFrame, movies: DataFrame, staff: DataFrame, genres: DataFrame,
                  newest: int, stopwords) -> DataFrame:
    """The 23-column item feature table, one row per catalog movie.

    The log is read once, into a stored table of days per movie.
    """
    days = store_table(movie_days(log), "movie_days")
    rel = release_features(movies)
    genre_freq = genre_frequency(movies)
    pop = _popularity_rank(days, movies)
    catalog = movies.select(
        F.col("id").alias("movie_id"),
        F.lower("name").alias("name"),
        F.lower(F.coalesce("countries", F.lit("None"))).alias("countries"))
    table = (_watch_timing(days, movies, newest)
             .join(_watch_counts(days, movies), "movie_id")
             .join(catalog, "movie_id")
             .join(rel, "movie_id")
             .join(normalize_description(movies, stopwords), "movie_id")
             .join(item_people(movies, staff), "movie_id")
             .join(item_genre_names(movies, genres), "movie_id")
             .join(publication_parts(movies), "movie_id")
             .join(genre_freq, "movie_id")
             .join(country_frequency(movies), "movie_id")
             .join(pop, "movie_id")
             .join(genre_popularity(pop, genre_freq).drop("genres_min"), "movie_id"))
    return table.withColumnRenamed("release_year", "year").select(*ITEM_FEATURES)


# Reference SQL (DuckDB dialect) stating what the catalog and item jobs return.

def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _sql_ids(col: str) -> str:
    """SQL expression parsing an id-list text column like :func:`parse_id_list`."""
    from reelrank.functions.text import ID_LIST_BODY
    return (f"(CASE WHEN regexp_full_match({col}, {_sql_literal(ID_LIST_BODY)}) THEN "
            f"list_transform(regexp_extract_all({col}, '-?[0-9]+'), lambda v: TRY_CAST(v AS BIGINT)) "
            f"ELSE CAST([] AS BIGINT[]) END)")


def _sql_date(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)")


RELEASE_FEATURES_SQL = f"""
WITH y AS (SELECT id AS movie_id, CAST(year({_sql_date('year')}) AS INTEGER) AS ry FROM movies)
SELECT movie_id, ry AS release_year,
       CAST(CASE WHEN ry IS NOT NULL THEN 1 + CAST(ry >= 1980 AS INTEGER)
            + CAST(ry >= 1990 AS INTEGER) + CAST(ry >= 2000 AS INTEGER)
            + CAST(ry >= 2010 AS INTEGER) + CAST(ry >= 2020 AS INTEGER) END AS INTEGER)
         AS release_novelty
FROM y
"""

PUBLICATION_PARTS_SQL = f"""
WITH p AS (SELECT id AS movie_id, {_sql_date('date_publication')} AS d FROM movies)
SELECT movie_id, CAST(coalesce(year(d), 0) AS INTEGER) AS year_publication,
       CAST(coalesce(month(d), 0) AS INTEGER) AS month_publication,
       CAST(isodow(d) - 1 AS INTEGER) AS release_day_of_week
FROM p
"""


def normalize_description_sql(stopwords) -> str:
    """Reference SQL for :func:`normalize_description` with a given stop list."""
    stop = "[" + ", ".join(_sql_literal(w) for w in stopwords) + "]"
    return f"""
WITH src AS (
  SELECT id AS movie_id,
         coalesce(description,
                  concat_ws(' ', name, CAST(year({_sql_date('year')}) AS VARCHAR))) AS t
  FROM movies)
SELECT movie_id,
       array_to_string(list_filter(
         list_transform(regexp_split_to_array(t, '\\s+'),
                        lambda x: lower(regexp_replace(x, '[[:punct:]]', '', 'g'))),
         lambda x: x <> '' AND NOT list_contains({stop}, x)), ' ') AS description
FROM src
"""


_PEOPLE_CTE = f"""
ids AS (SELECT DISTINCT movie_id, sid FROM
        (SELECT id AS movie_id, unnest({_sql_ids('staff')}) AS sid FROM movies)),
p AS (SELECT ids.movie_id,
             string_agg(lower(s.name), ', ' ORDER BY s.id) FILTER (WHERE s.role = 'actor') AS a,
             string_agg(lower(s.name), ', ' ORDER BY s.id) FILTER (WHERE s.role = 'director') AS d
      FROM ids JOIN staff s ON s.id = ids.sid GROUP BY ids.movie_id)
"""

ITEM_ACTORS_SQL = "WITH" + _PEOPLE_CTE + """
SELECT m.id AS movie_id, coalesce(regexp_replace(p.a, '[''"\\[\\],]', '', 'g'), '') AS actors
FROM movies m LEFT JOIN p ON p.movie_id = m.id
"""

ITEM_DIRECTORS_SQL = "WITH" + _PEOPLE_CTE + """
SELECT m.id AS movie_id, coalesce(p.d, 'unknown') AS director
FROM movies m LEFT JOIN p ON p.movie_id = m.id
"""

ITEM_GENRE_NAMES_SQL = f"""
WITH g AS (SELECT id, name FROM (SELECT id, name, row_number() OVER () AS file_row FROM genres)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_row DESC) = 1),
e AS (SELECT id AS movie_id, unnest({_sql_ids('genres')}) AS gid,
             generate_subscripts({_sql_ids('genres')}, 1) AS pos FROM movies),
n AS (SELECT e.movie_id,
             string_agg(regexp_replace(lower(g.name), '[[:punct:]]', '', 'g'), ' ' ORDER BY e.pos)
               AS genres_name
      FROM e JOIN g ON g.id = e.gid GROUP BY e.movie_id)
SELECT m.id AS movie_id, coalesce(n.genres_name, '') AS genres_name
FROM movies m LEFT JOIN n ON n.movie_id = m.id
"""


def _frequency_sql(token_expr: str) -> str:
    return f"""
WITH t AS (SELECT id AS movie_id, unnest({token_expr}) AS tok FROM movies),
c AS (SELECT tok, count(*) AS n FROM t GROUP BY tok),
s AS (SELECT t.movie_id, min(n) AS mn, max(n) AS mx, median(n) AS md
      FROM t JOIN c USING (tok) GROUP BY t.movie_id)
SELECT m.id AS movie_id, CAST(coalesce(mn, 0) AS BIGINT) AS genres_min,
       CAST(coalesce(mx, 0) AS BIGINT) AS genres_max,
       CAST(coalesce(md, 0.0) AS DOUBLE) AS genres_med
FROM movies m LEFT JOIN s ON s.movie_id = m.id
"""


GENRE_FREQUENCY_SQL = _frequency_sql(_sql_ids("genres"))

GENRE_FREQUENCY_RAW_TOKENS_SQL = _frequency_sql("string_split(genres, ', ')")

COUNTRY_FREQUENCY_SQL = f"""
WITH t AS (SELECT id AS movie_id,
                  unnest(CASE WHEN countries IS NULL THEN ['none']
                         ELSE list_transform({_sql_ids('countries')}, lambda x: CAST(x AS VARCHAR))
                         END) AS tok FROM movies),
c AS (SELECT tok, count(*) AS n FROM t GROUP BY tok),
s AS (SELECT t.movie_id, max(n) AS mx FROM t JOIN c USING (tok) GROUP BY t.movie_id)
SELECT m.id AS movie_id, CAST(coalesce(mx, 0) AS BIGINT) AS countries_max
FROM movies m LEFT JOIN s ON s.movie_id = m.id
"""

_CLEAN_LOG = """
log AS (SELECT DISTINCT id, datetime, user_id, movie_id,
               CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration
        FROM watch_log)
"""

ITEM_WATCH_COUNTS_SQL = "WITH" + _CLEAN_LOG + """,
c AS (SELECT movie_id, count(*) AS n FROM log
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id)
SELECT m.id AS movie_id, CAST(coalesce(c.n, 0) AS BIGINT) AS watched_in_all_time
FROM movies m LEFT JOIN c ON c.movie_id = m.id
"""

ITEM_DAILY_WATCHES_SQL = "WITH" + _CLEAN_LOG + """,
last AS (SELECT CAST(timezone('UTC', max(datetime)) AS DATE) AS d FROM watch_log),
c AS (SELECT movie_id, days_ago, count(*) AS n
      FROM (SELECT movie_id,
                   CAST(last.d - CAST(timezone('UTC', datetime) AS DATE) AS INTEGER) AS days_ago
            FROM log, last WHERE movie_id IS NOT NULL AND datetime IS NOT NULL)
      WHERE days_ago BETWEEN 0 AND 6 GROUP BY movie_id, days_ago),
grid AS (SELECT m.id AS movie_id, CAST(r.range AS INTEGER) AS days_ago
         FROM movies m, range(0, 7) r)
SELECT grid.movie_id, grid.days_ago, CAST(coalesce(c.n, 0) AS BIGINT) AS watches
FROM grid LEFT JOIN c ON c.movie_id = grid.movie_id AND c.days_ago = grid.days_ago
"""

ITEM_WATCH_TIMING_SQL = "WITH" + _CLEAN_LOG + """,
last AS (SELECT dayofyear(timezone('UTC', max(datetime))) AS d FROM watch_log),
v AS (SELECT movie_id, list_sort(list(dayofyear(timezone('UTC', datetime)))) AS days,
             stddev_samp(dayofyear(timezone('UTC', datetime))) AS sd
      FROM log WHERE movie_id IS NOT NULL AND datetime IS NOT NULL GROUP BY movie_id)
SELECT m.id AS movie_id,
       CAST(coalesce(last.d - v.days[CAST(round_even(0.95 * (len(v.days) - 1), 0) AS BIGINT) + 1], 0)
            AS INTEGER) AS watch_ts_quantile_95_diff,
       CAST(coalesce(last.d - v.days[CAST(round_even(0.5 * (len(v.days) - 1), 0) AS BIGINT) + 1], 0)
            AS INTEGER) AS watch_ts_median_diff,
       CAST(coalesce(v.sd, 0.0) AS DOUBLE) AS watch_ts_std
FROM movies m CROSS JOIN last LEFT JOIN v ON v.movie_id = m.id
"""

POPULARITY_RANK_SQL = "WITH" + _CLEAN_LOG + """,
r AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, min(id)) AS pr
      FROM log WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT m.id AS movie_id, CAST(coalesce(r.pr, 0) AS INTEGER) AS popularity_rank
FROM movies m LEFT JOIN r ON r.movie_id = m.id
"""

GENRE_POPULARITY_SQL = """
WITH pr AS (""" + POPULARITY_RANK_SQL + """),
gf AS (""" + GENRE_FREQUENCY_SQL + """),
j AS (SELECT pr.movie_id, gf.genres_min, pr.popularity_rank FROM pr JOIN gf USING (movie_id))
SELECT movie_id, genres_min,
       avg(popularity_rank) OVER (PARTITION BY genres_min) AS avg_popularity_rank_genre,
       count(*) OVER (PARTITION BY genres_min) AS total_movies_genre
FROM j
"""

PARSE_CATALOG_SQL = f"""
SELECT id AS movie_id, name, {_sql_date('year')} AS release_date, description,
       {_sql_date('date_publication')} AS publication_date,
       {_sql_ids('staff')} AS staff_ids, {_sql_ids('genres')} AS genre_ids,
       {_sql_ids('countries')} AS country_ids
FROM movies
"""


def combined_text_sql(stopwords) -> str:
    """Reference SQL for :func:`combined_text` with a given stop list."""
    return f"""
WITH g AS ({ITEM_GENRE_NAMES_SQL}),
a AS ({ITEM_ACTORS_SQL}),
d AS ({ITEM_DIRECTORS_SQL}),
n AS ({normalize_description_sql(stopwords)})
SELECT m.id AS movie_id,
       concat_ws(' ', coalesce(g.genres_name, ''), coalesce(a.actors, ''),
                 coalesce(d.director, ''), coalesce(n.description, '')) AS combined_text
FROM movies m
LEFT JOIN g ON g.movie_id = m.id LEFT JOIN a ON a.movie_id = m.id
LEFT JOIN d ON d.movie_id = m.id LEFT JOIN n ON n.movie_id = m.id
"""


# With no deletions and no year fixes the repaired catalog is the catalog itself.
CLEAN_CATALOG_SQL = """
SELECT id, name, year, description, staff, date_publication, genres, countries FROM movies
"""
