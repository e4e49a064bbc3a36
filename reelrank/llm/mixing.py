"""Mix sources to target weights by capped water-filling.

A mixture of a given total size shares its words among the sources by weight.
A source can be repeated only up to a maximum number of epochs: where its share
is above that, the source stops there and the excess goes to the others by
weight, until no source is above its limit.

Inside a source, every document is taken a whole number of times; what is still
missing is a fractional repetition: documents in a seeded random order until the
target is met, the last of them only in part.  The mixture therefore meets each
target to the word, and a rerun takes the same words.

Only DataFrame functions run here.  Document sizes are counted in the scan; the
random order is cut into buckets by hash, so a source that holds most rows is
spread over many tasks, and the whole decision about a source is one row (how
often, up to which place in the order, how many words of the last document).

Nulls and odd rows: a null text has size 0; null sources form one source, last
in order; rows that share a ``doc_id`` share their place in the random order, so
together they count as one place; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.sinks import store_table

WORD = "[^\\x20\\x09-\\x0D]+"
ORDER_BITS = 12
SMALL_PLAN = 100_000


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _order(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_epochs: float) -> DataFrame:
    """Target words of each source from a table (source, source_size).

    The weights repeat over the sources in code-point order, null last.  With
    limit c and weight w per source, the water level is the largest
    (budget - limits of the fuller sources) / (weights of the others) over all
    cuts of the sources ordered by c / w; a target is min(c, w * level).
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("__fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(named) - 1) % len(weights) + 1)
    return (sizes.withColumn("__weight", weight)
            .withColumn("__limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("__fill", F.col("__limit") / F.col("__weight"))
            .withColumn("__fuller", F.sum("__limit").over(
                filled.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                - F.col("__limit"))
            .withColumn("__rest", F.sum("__weight").over(
                filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("__budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("__level", F.max((F.col("__budget") - F.col("__fuller"))
                                         / F.col("__rest")).over(everything))
            .select("source", "source_size",
                    F.least("__limit", F.col("__weight") * F.col("__level")).alias("target")))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """One row per source: its target and where its fractional repetition ends.

    ``sized`` has doc_id, source and size.  ``epochs`` is the number of whole
    repetitions; documents before (``cut_order``, ``cut_id``) in the seeded order
    are taken once more, and ``cut_words`` words of the document at the cut.
    """
    bucket = F.shiftright("__order", 64 - ORDER_BITS)
    placed = (sized.withColumn("__order", _order(seed))
              .groupBy("source", bucket.alias("__bucket"), "__order", "doc_id")
              .agg(F.sum("size").alias("__size")))
    buckets = placed.groupBy("source", "__bucket").agg(F.sum("__size").alias("__words"))
    running = (Window.partitionBy("source").orderBy("__bucket")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("__words").alias("source_size")),
                             weights, share, max_epochs)
    targets = (targets
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                   F.round("target") / F.col("source_size"))).otherwise(0).cast("long"))
               .withColumn("__missing", F.round("target").cast("long")
                           - F.col("epochs") * F.col("source_size")))
    targets = targets.withColumnRenamed("source", "__source")
    same = F.col("source").eqNullSafe(F.col("__source"))
    at_cut = (buckets.withColumn("__before", F.sum("__words").over(running) - F.col("__words"))
              .join(targets.select("__source", "__missing"), same)
              .where((F.col("__before") <= F.col("__missing"))
                     & (F.col("__missing") < F.col("__before") + F.col("__words")))
              .select(F.col("source").alias("__source"), F.col("__bucket").alias("__cut_bucket"),
                      "__before", "__missing"))
    inside = (Window.partitionBy("source").orderBy("__order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = (placed.join(at_cut, same & (F.col("__bucket") == F.col("__cut_bucket")))
            .withColumn("__start", F.col("__before") + F.sum("__size").over(inside)
                        - F.col("__size"))
            .where((F.col("__start") <= F.col("__missing"))
                   & (F.col("__missing") < F.col("__start") + F.col("__size")))
            .select(F.col("source").alias("__cut_source"), F.col("__order").alias("cut_order"),
                    F.col("doc_id").alias("cut_id"),
                    (F.col("__missing") - F.col("__start")).alias("cut_words")))
    return (targets.join(cuts, F.col("__source").eqNullSafe(F.col("__cut_source")), "left")
            .select("__source", "source_size", "target", "epochs", "cut_order", "cut_id",
                    "cut_words"))


def apply_plan(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """Add source_size, target, epochs and ``part`` (words of the last repetition).

    The plan has a row per source.  Up to ``SMALL_PLAN`` of them are sent to every
    task, so a source that holds most documents stays where it lies; beyond that the
    join shuffles.
    """
    plan = store_table(plan, "mixing_plan")
    if plan.count() <= SMALL_PLAN:
        plan = F.broadcast(plan)
    order = _order(seed)
    at_cut = (order == F.col("cut_order")) & F.col("doc_id").eqNullSafe(F.col("cut_id"))
    before = (order < F.col("cut_order")) | ((order == F.col("cut_order"))
                                             & (F.col("doc_id") < F.col("cut_id")))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("part", F.when(at_cut, F.least("cut_words", "size"))
                        .when(before, F.col("size")).otherwise(F.lit(0)).cast("long"))
            .drop("__source", "cut_order", "cut_id", "cut_words"))


def mix_sizes(docs: DataFrame, **settings) -> DataFrame:
    """Per document: size, source_size, target and ``taken`` words, repeats counted.

    The text is read once; ids, sources and sizes are written as a small table
    from which the plan and the result are made.
    """
    seed = settings.get("seed", 11)
    sized = store_table(docs.select("doc_id", "source", word_count("text").alias("size")),
                        "mixing_sizes")
    return (apply_plan(sized, mixing_plan(sized, **settings), seed)
            .withColumn("taken", F.col("epochs") * F.col("size") + F.col("part")))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each document as often as the plan takes it.

    Returns the columns of ``docs``.  A document's last repetition may be its
    first words only, joined by single spaces (one such document per source).  Documents that the
    mixture does not take are absent.
    """
    seed = settings.get("seed", 11)
    rows = docs.select("doc_id", "source", "text", word_count("text").alias("size"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    plan = mixing_plan(store_table(rows.select("doc_id", "source", "size"), "mixing_sizes"),
                       **settings)
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1),
                                       F.col("part").cast("int")), " ")
    copies = F.array_repeat(F.lit(False), F.col("epochs").cast("int"))
    taken = apply_plan(rows, plan, seed).withColumn("last", F.explode(F.when(
        F.col("part") > 0, F.array_append(copies, F.lit(True))).otherwise(copies)))
    cut = F.col("last") & (F.col("part") < F.col("size"))
    return taken.select(F.when(cut, F.col("row").withField("text", first_words))
                        .otherwise(F.col("row")).alias("row")).select("row.*")
