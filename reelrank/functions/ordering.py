"""Global positions without a single-partition window.

Several jobs need the exact global position of each row under a total
order: dense ids in first-seen order, sorted category codes, a seeded
random sample of exactly m rows, an exact 80/20 user split.  A window
without ``partitionBy`` would move every row into one task.  Instead:

1. Map each row to a bucket that never decreases along the order: the top
   bits of a hash, an equal-width id range, or a numeric key cut at
   approximate quantiles (one small job returning at most ``buckets``
   numbers to the driver).
2. Count rows per bucket and turn the counts into running offsets (a table
   of at most ``buckets`` rows, broadcast by a proven size bound).
3. Number rows inside each bucket with a window partitioned by bucket and
   add the bucket's offset.

Buckets only coarsen the order, so positions stay exact whatever the
quantile sketch returns; each bucket is sorted by its own task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__order_key"
_BUCKET = "__order_bucket"
_BEFORE = "__rows_before"


def global_position(df: DataFrame, order: list[Column], key: Column | None = None,
                    col: str = "position", buckets: int = 64,
                    rel_error: float = 0.01, bucket: Column | None = None) -> DataFrame:
    """Add ``col``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it on a unique key).  Give either
    ``bucket``, an integer expression that never decreases along ``order``
    and needs no look at the data (hash bits, an id range), or ``key``, a
    non-null numeric expression that never decreases along ``order``, which
    is cut at approximate quantiles.
    """
    if bucket is not None:
        bucketed = df.withColumn(_BUCKET, bucket)
    else:
        keyed = df.withColumn(_KEY, key.cast("double"))
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted({q for q in keyed.approxQuantile(_KEY, probs, rel_error)
                       if q is not None and not math.isnan(q)})
        expr = F.lit(0)
        if cuts:
            # Binary search over the sorted cut points: the number of cuts at
            # or below the key, as nested CASE expressions (generated code,
            # log2(buckets) comparisons per row).
            expr = _bucket_expr(F.col(_KEY), cuts)
        bucketed = keyed.withColumn(_BUCKET, expr)
    sizes = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(F.sum("n").over(Window.orderBy(_BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_BEFORE))
    within = Window.partitionBy(_BUCKET).orderBy(*order)
    return (bucketed.join(F.broadcast(offsets), _BUCKET)
            .withColumn(col, (F.col(_BEFORE) + F.row_number().over(within)).cast("long"))
            .drop(_KEY, _BUCKET, _BEFORE))


def _bucket_expr(key: Column, cuts: list[float], lo: int = 0, hi: int | None = None) -> Column:
    """Number of cut points <= key, by binary search over ``cuts[lo:hi]``."""
    if hi is None:
        hi = len(cuts)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key >= F.lit(cuts[mid]), _bucket_expr(key, cuts, mid + 1, hi)) \
            .otherwise(_bucket_expr(key, cuts, lo, mid))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the key columns and a seed: a reproducible random order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def first_in_random_order(df: DataFrame, n: int, seed: int, key_cols: list[str],
                          col: str = "picked", hash_bits: int = 10) -> DataFrame:
    """Flag exactly ``min(n, rows)`` rows chosen uniformly at random by seed.

    The choice depends only on the seed and each row's key values, never on
    partitioning or row order.  ``key_cols`` must identify rows uniquely.
    """
    h = seeded_hash(seed, *key_cols)
    # The top bits of a uniform hash are an order-preserving, evenly filled
    # bucket: 2^bits buckets, no sampling pass needed.
    ranked = global_position(df.withColumn("__h", h),
                             [F.col("__h")] + [F.col(c) for c in key_cols],
                             col="__pos", bucket=F.shiftright(F.col("__h"), 64 - hash_bits))
    return ranked.withColumn(col, F.col("__pos") <= F.lit(n)).drop("__h", "__pos")


def binary_prefix_key(c: str | Column, nbytes: int = 6) -> Column:
    """A double that never decreases with binary string order (first bytes)."""
    text = F.col(c) if isinstance(c, str) else c
    hexed = F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, nbytes)), 2 * nbytes, "0")
    return F.conv(hexed, 16, 10).cast("double")
