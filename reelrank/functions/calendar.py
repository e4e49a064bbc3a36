"""Date and time column functions.

Timestamps are instants; calendar parts are taken in the session time zone,
which the package pins to UTC.  "Now" is always the newest log timestamp,
never the wall clock, so reruns over the same data give the same features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text accepted as a calendar date: four-digit year, two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Left-closed edges of the release-novelty buckets 1..6.
NOVELTY_EDGES = (1980, 1990, 2000, 2010, 2020)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else (or an invalid day) is NULL."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(DATE_TEXT), parsed)


def novelty_bucket(year: str | Column, edges=NOVELTY_EDGES) -> Column:
    """1 plus the number of edges at most ``year``; NULL stays NULL."""
    y = _col(year)
    total = F.lit(1)
    for edge in edges:
        total = total + (y >= F.lit(edge)).cast("int")
    return F.when(y.isNotNull(), total)


def newest_micros(log: DataFrame, col: str = "datetime") -> int | None:
    """Latest non-null timestamp of a table, as epoch microseconds.

    One scan of a single column with a partial aggregate; the value is used
    as a literal so that window filters derived from it are pushed into the
    Parquet scan and skip row groups outside the window.
    """
    return log.select(F.max(F.unix_micros(F.col(col)))).first()[0]


def micros_to_ts(micros: int) -> Column:
    """A timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def day_start_minus(micros: int, days: int) -> int:
    """Epoch microseconds of UTC midnight at the start of the given instant's day, minus ``days``."""
    return (micros // MICROS_PER_DAY - days) * MICROS_PER_DAY


def whole_days_between(earlier: Column, later_micros: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to an instant (23:00 to 01:00 is 0)."""
    return F.floor((later_micros - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("int")
