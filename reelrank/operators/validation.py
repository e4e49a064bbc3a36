"""Checks of the input tables before a service run.

A value can be missing, unreadable (text that is no date or no id list) or name an
id that the table it points to lacks.  Faulty rows are returned whole, so that they
can be set aside and repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.calendar import parse_date_text
from reelrank.functions.text import is_id_list, parse_id_list

#: Checked columns: table, column, form of its text, table that its ids point to.
CHECKS = [
    ("watch_log", "datetime", None, None),
    ("watch_log", "user_id", None, None),
    ("watch_log", "movie_id", None, "movies"),
    ("movies", "year", "date", None),
    ("movies", "date_publication", "date", None),
    ("movies", "staff", "ids", "staff"),
    ("movies", "genres", "ids", "genres"),
    ("movies", "countries", "ids", "countries"),
    ("candidates", "movie_id", None, "movies"),
]


def faulty_rows(rows: DataFrame, column: str, form: str | None = None,
                known: DataFrame | None = None) -> DataFrame:
    """Rows (as JSON) whose ``column`` has a fault, with the fault's name.

    ``known`` has the ids that values may name.  Each distinct value is looked up
    once, so a frequent one costs no more than a rare one.
    """
    value, row = F.col(column), F.to_json(F.struct(*rows.columns)).alias("row")
    readable = F.lit(True)
    if form == "date":
        readable = parse_date_text(value).isNotNull()
    elif form == "ids":
        readable = is_id_list(value)
    fault = F.when(value.isNull(), "missing").when(~readable, "unreadable")
    faulty = rows.where(fault.isNotNull()).select(fault.alias("fault"), row)
    if known is None:
        return faulty
    ids = parse_id_list(value) if form == "ids" else F.array(value)
    unknown = (rows.select(column).where(value.isNotNull()).distinct()
               .select(column, F.explode(ids).alias("__id"))
               .join(known.select(F.col("id").alias("__id")), "__id", "left_anti")
               .select(column).distinct())
    return faulty.unionByName(rows.join(unknown, column, "left_semi")
                              .select(F.lit("unknown_ids").alias("fault"), row))


def all_faulty_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Faulty rows of every column in ``CHECKS``; a row appears once per faulty column."""
    out = None
    for table, column, form, target in CHECKS:
        found = faulty_rows(tables[table], column, form, tables.get(target)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "fault", "row")
        out = found if out is None else out.unionByName(found)
    return out


def count_faults(faulty: DataFrame) -> DataFrame:
    """Faults per checked column, 0 where there are none."""
    checked = faulty.sparkSession.createDataFrame(
        [(table, column) for table, column, _, _ in CHECKS], "table_name string, column_name string")
    keys = ["table_name", "column_name"]
    kinds = ["missing", "unreadable", "unknown_ids"]
    counts = faulty.groupBy(*keys).agg(*[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
    return checked.join(counts, keys, "left").fillna(0, kinds)
