"""Writers: persisted feature tables, candidate tables, labelled sets, exports.

Every writer goes to a caller-given folder (or a fresh one under the work
root) and returns the table read back from storage.  Reading back cuts the
lineage, so later stages restart from the written files when an executor is
lost instead of recomputing the whole upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelrank.session import fresh_location


def store_table(df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None,
                fmt: str = "parquet", compression: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return it read back from storage.

    ``path`` defaults to a fresh unique folder under the work root; an
    existing folder is never overwritten.  ``compression`` replaces the session's codec.
    """
    spark = df.sparkSession
    target = path or fresh_location(spark, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return spark.read.format(fmt).load(target)


def list_as_text(col: str) -> F.Column:
    """Render an id list as text: ``[a, b]``; an empty list is ``[]``."""
    return F.concat(F.lit("["), F.array_join(F.col(col), ", "), F.lit("]"))


def export_list_csv(df: DataFrame, name: str, key: str = "user_id",
                    list_col: str = "movie_ids", path: str | None = None) -> str:
    """Write a headerless CSV of ``key`` and the list rendered as text.

    CSV has no array type, so a list column is rendered with
    :func:`list_as_text`; a column that is already text is written as is.
    Returns the folder written.
    """
    spark = df.sparkSession
    target = path or fresh_location(spark, name)
    rendered = (list_as_text(list_col)
                if not isinstance(df.schema[list_col].dataType, StringType)
                else F.col(list_col))
    (df.select(F.col(key), rendered.alias(list_col))
       .write.mode("errorifexists").option("header", False).csv(target))
    return target

