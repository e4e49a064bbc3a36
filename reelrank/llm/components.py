"""Connected components of a link table, without gathering links anywhere.

Every round replaces links by links to smaller ids: each document's larger
neighbours are linked to its smallest neighbour, then its smaller ones are.  The
links of a component become a star around its smallest id after a number of
rounds that grows with the logarithm of its size.  Rounds are written as tables,
so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.sinks import store_table


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to its smallest one."""
    if larger:
        links = links.union(links.select("small", "large")).toDF("a", "b")
    else:
        links = links.toDF("a", "b")
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("large"), F.col("low").alias("small"))
    else:
        moved = (moved.select(F.col("b").alias("large"), F.col("low").alias("small"))
                 .union(smallest.select("a", "low")))
    return moved.where("large > small").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has two id columns; direction, repeats and self-links don't matter.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("large"), F.least(a, b).alias("small"))
    stars = store_table(stars.where("large > small").distinct(), "component_links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("large", "small").cast("decimal(38,0)"))
                          ).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("large").alias("node"), F.col("small").alias("component"))
        before = state
        stars = store_table(_to_smallest(_to_smallest(stars, True), False), "component_links")
