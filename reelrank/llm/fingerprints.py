"""Document fingerprints by consistent weighted sampling.

A text is a bag of words; a word weighs the root of its count.  For every word
two gamma-distributed numbers and a uniform one follow from its hash alone, and
with the weight they give the word a level and a score (the smaller, the better).
Words are dealt to slots by hash, and each slot keeps the word and level with the
smallest score.  Two texts keep the same in a slot with a chance equal to their
generalised Jaccard similarity, the sum of the smaller weights over the sum of
the larger.  One evaluation per distinct word fills all slots.

Only DataFrame functions run here.  Texts are shuffled once, by ranges of doc_id;
words are counted and sampled where their text lies.  To compare every document
with the next lower doc_id, each range also gets the first document of the range
below.

Nulls and odd rows: a null or wordless text has an empty fingerprint, which is
alike (1) to another empty one only; rows that share a doc_id follow each other in
the order of their text's hash; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 128
RANGE_ROWS = 1024
#: Up to so many ranges their first documents are found by a broadcast of the ids.
SMALL_RANGES = 500_000
#: Ranges follow the row counts of so many stretches of doc_id.
STRETCHES = 256
GAP = "[\\x20\\x09-\\x0D]+"


def _uniform(word: str, k: int) -> Column:
    """A number in (0, 1) from the word's hash, another for every k."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(k), word), 11) + 0.5) * 2.0 ** -53


def sample_slots(texts: DataFrame, keys: list[str], text: str = "text",
                 slots: int = SLOTS) -> DataFrame:
    """Add ``samples``: sorted numbers, each a slot (high bits) and what it keeps.

    ``keys`` identify a text; texts without words are absent from the result.
    """
    words = (texts.select(*keys, F.explode(F.split(text, GAP)).alias("__text"))
             .where("__text != ''").select(*keys, F.xxhash64("__text").alias("__word")))
    counted = words.groupBy(*keys, "__word").agg(F.count(F.lit(1)).alias("__times"))
    shape = -F.log(_uniform("__word", 1) * _uniform("__word", 2))
    size = -F.log(_uniform("__word", 3) * _uniform("__word", 4))
    drawn = (counted.withColumn("__shape", shape).withColumn("__shift", _uniform("__word", 5))
             .withColumn("__level", F.floor(F.log("__times") / 2 / F.col("__shape")
                                            + F.col("__shift")))
             .withColumn("__score", F.log(size) - F.col("__shape")
                         * (F.col("__level") - F.col("__shift") + 1)))
    # One number per word, so that the smallest is found by hash aggregation: the
    # score in fixed point above 24 bits that stand for the word and its level.
    ranked = F.shiftleft(F.floor((F.least(F.greatest("__score", F.lit(-500)), F.lit(500)) + 500)
                                 * 2 ** 29).cast("long"), 24) + F.shiftrightunsigned(
                                     F.xxhash64("__word", "__level"), 40)
    best = drawn.groupBy(*keys, F.pmod("__word", F.lit(slots)).alias("__slot")).agg(
        F.min(ranked).alias("__best"))
    code = F.col("__best").bitwiseAND(F.lit((1 << 24) - 1))
    return best.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.shiftleft("__slot", 24) + code)).alias("samples"))


def likeness(a: str, b: str) -> Column:
    """Share of slots, filled in either fingerprint, that keep the same."""
    a, b = (F.coalesce(F.col(x), F.array().cast("array<bigint>")) for x in (a, b))
    same = F.size(F.array_intersect(a, b))
    slot = [F.transform(x, lambda v: F.shiftright(v, 24)) for x in (a, b)]
    either = F.size(F.array_union(*slot))
    return F.when(either == 0, F.lit(1.0)).otherwise(same / either)


def as_text(samples: str) -> Column:
    return F.coalesce(F.array_join(F.transform(samples, lambda v: F.lower(F.hex(v))), " "), F.lit(""))


def _at(numbers: list[float], place: str) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in numbers]), F.col(place) + 1)


def _edges_up_to(value: Column, edges: list[float]) -> Column:
    """How many of the sorted edges are not above the value, by halving."""
    if not edges:
        return F.lit(0)
    half = len(edges) // 2
    return F.when(value >= edges[half], _edges_up_to(value, edges[half + 1:]) + half + 1).otherwise(
        _edges_up_to(value, edges[:half]))


def in_ranges(docs: DataFrame, rows: int = RANGE_ROWS) -> DataFrame:
    """Deal documents to ranges of doc_id, each with the next lower one as a guest.

    Adds ``range``, ``guest`` and ``place`` (order by falling doc_id, guest last).
    The range below the lowest is the highest.
    """
    n = docs.count()
    parts = max(1, min(STRETCHES, n // rows))
    edges = sorted(set(docs.approxQuantile(
        "doc_id", [i / parts for i in range(parts + 1)], 0.1 / parts))) or [0.0]
    # Stretches hold about as many rows each; inside one, ranges have equal widths.
    per_stretch = max(1, n // parts // rows)
    widths = [max(1.0, (b - a) / per_stretch) for a, b in zip(edges, edges[1:] + edges[-1:])]
    # Doubles never reverse the order of ids, and their differences cannot overflow.
    at = F.col("doc_id").cast("double")
    dealt = docs.withColumn("__stretch", F.greatest(_edges_up_to(at, edges) - 1, F.lit(0)))
    inside = (at - _at(edges, "__stretch")) / _at(widths, "__stretch")
    step = F.floor(F.least(F.greatest(inside, F.lit(0.0)), F.lit(float(per_stretch))))
    # A range that is never null lets both uses of the dealt texts share one shuffle.
    dealt = dealt.withColumn("range", F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(
        F.coalesce(F.col("__stretch") * (per_stretch + 1) + step, F.lit(-1))).cast("long")).drop("__stretch")
    heads = dealt.groupBy("range").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy("range")
    top = F.max_by("head", "range").over(Window.partitionBy())
    guests = heads.select(F.col("range").alias("to"), F.when(F.lag("range").over(order).isNull(), top)
                          .otherwise(F.lag("head").over(order)).alias("head"))
    if len(edges) * (per_stretch + 1) < SMALL_RANGES:
        guests = F.broadcast(guests)
    visiting = (dealt.drop("range").join(guests, F.col("doc_id").eqNullSafe(F.col("head")))
                .drop("head").withColumnRenamed("to", "range"))
    both = dealt.withColumn("guest", F.lit(False)).unionByName(
        visiting.withColumn("guest", F.lit(True)))
    place = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(),
                                                F.xxhash64("text"))
    return both.withColumn("place", F.row_number().over(place)).withColumn(
        "next_text", F.lead("text").over(place))


def fingerprint_documents(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Fingerprint each text and its edited form, and compare with the next document.

    The edited text ends in the beginning of the next document (falling doc_id,
    the first after the last) instead of its own last third.
    """
    texts = in_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    part = F.floor(F.length("text") / 3).cast("int")
    texts = texts.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - part),
        F.substring("next_text", F.lit(1), part)))
    keys = ["range", "place"]
    forms = texts.select("range", F.posexplode(F.array("text", "edited")).alias("changed", "text"),
                         "place")
    found = sample_slots(forms.select("range", (F.col("place") * 2 + F.col("changed")).alias("form"),
                                      "text"), ["range", "form"], slots=slots)
    changed = F.col("form") % 2 == 1
    found = found.groupBy("range", F.shiftright("form", 1).alias("place")).agg(
        F.first(F.when(~changed, F.col("samples")), True).alias("samples"),
        F.first(F.when(changed, F.col("samples")), True).alias("edited_samples"))
    about = texts.select(*keys, "doc_id", "guest", F.length("text").cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"))
    after = Window.partitionBy("range").orderBy("place")
    return (about.join(found, keys, "left")
            .withColumn("next_samples", F.lead("samples").over(after)).where("not guest")
            .select("doc_id", "n_chars", "edited_sha256", as_text("samples").alias("fingerprint"),
                    as_text("edited_samples").alias("edited_fingerprint"),
                    likeness("samples", "edited_samples").alias("near_edited"),
                    likeness("samples", "next_samples").alias("near_next")))
