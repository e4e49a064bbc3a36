"""A set of 64-bit keys as a bitmap of fixed size, small enough for every task.

A key that was never added may share a mark with one that was; whoever asks must only gain
work by that, not wrong results.  The more keys, the more often it happens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 26


class Marks:
    """A mark for the top bits of every ``key``, which must be spread evenly over them."""

    def __init__(self, keys: DataFrame, bits: int = MARK_BITS):
        cell = F.shiftrightunsigned("key", 64 - bits)
        place = F.expr(f"cast(shiftrightunsigned(key, {64 - bits}) & 63 as int)")
        found = keys.groupBy(F.shiftright(cell, 6).alias("at")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("marks")).toPandas()
        marks = np.zeros(1 << bits - 6, dtype=np.int64)
        marks[found["at"]] = found["marks"]
        self.sent = keys.sparkSession.sparkContext.broadcast(marks.view(np.uint8))
        self.unused = np.uint64(64 - bits)

    def have(self, keys: np.ndarray) -> np.ndarray:
        cell = keys >> self.unused
        return (self.sent.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).view(bool)
