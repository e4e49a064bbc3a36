"""Input tables: explicit schemas and readers.

The service keeps seven tables: the raw watch log, the movie catalog, its
staff, genre and country dimensions, externally ranked candidates and the
users who asked for recommendations.  Every reader applies an explicit
schema (no inference), so a column that changes type upstream fails at read
time instead of silently corrupting features.

Tables are read from Parquet by default; CSV with a header (the format the
catalog is often delivered in) is loaded with :func:`read_csv_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATCH_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("datetime", T.TimestampType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("duration", T.DoubleType(), True),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("year", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("staff", T.StringType(), True),
    T.StructField("date_publication", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
    T.StructField("countries", T.StringType(), True),
])

STAFF_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("role", T.StringType(), True),
])

GENRES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.DoubleType(), True),
    T.StructField("rank_sasrec", T.IntegerType(), False),
])

TARGET_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
])

SCHEMAS = {
    "watch_log": WATCH_LOG_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "staff": STAFF_SCHEMA,
    "genres": GENRES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "candidates": CANDIDATES_SCHEMA,
    "target_users": TARGET_USERS_SCHEMA,
}

TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (one Parquet file each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service tables from Parquet with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one service table from CSV with a header, typed by its schema.

    Columns are found by their header name.  Quoted fields may hold commas, line
    breaks and doubled quotes; an empty field, quoted or not, is NULL.  Files with text
    cannot be split across tasks, so load them once and work on the typed table.  Tables
    of numbers and times alone, such as the log, have one row per line and are split.
    """
    text = any(isinstance(f.dataType, T.StringType) for f in SCHEMAS[name].fields)
    rows = (spark.read.option("header", True).option("multiLine", text).option("lineSep", "\n")
            .option("escape", '"').option("nullValue", "").csv(path))
    return rows.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[name].fields])


def with_file_order(df: DataFrame, col: str = "file_order") -> DataFrame:
    """Add a sortable position of each row in its source files.

    Some dimension files resolve repeated keys by position ("the later row
    wins").  The hidden ``_metadata`` columns give file path and row index,
    so the order survives however the scan is split into tasks.
    """
    return df.withColumn(
        col, F.struct(F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.row_index").alias("row")))


def nan_to_null(col: str | F.Column) -> F.Column:
    """A double column with NaN turned into NULL (missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
