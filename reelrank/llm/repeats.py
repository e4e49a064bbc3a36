"""Passages of a fixed length that occur more than once in a corpus.

A text is a sequence of units (bytes or words).  A rolling hash runs over short
grams of units, and the smallest gram inside a window of ``width`` units is the
window's trigger.  Equal windows have equal triggers at the same place, and
consecutive windows mostly share one, so triggers cut a text into a few phrases:
the stretch that the windows of one trigger span.

* The parse of the corpus is the list of phrases, a few numbers for hundreds of
  units.  A phrase that occurs twice is repeated as a whole; nothing else is looked
  at there.
* The dictionary holds every distinct phrase once.  Only phrases that share their
  trigger with a different phrase can hold further equal windows.  Either these
  windows are put in order next to each other, and neighbours that are equal are
  repeats; or the phrases of a few triggers make up a shard with an FM-index, which
  is searched backwards from the end of every window.

Phrases of a trigger that very many different ones share never meet in one task.  A bitmap
of fixed size tells every task these triggers; their windows are hashed where the texts
lie, counted by hash, which adds up before the shuffle, and the counts are joined back.
Windows are equal when their 64-bit hashes are, or in an index when the 32-bit codes of
all their units are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.fmindex import FMIndex
from reelrank.llm.marks import Marks
from reelrank.llm.textblocks import TextBlock, map_text, repeated, span_hashes, window_hashes
from reelrank.sources.sinks import store_table

PHRASES_PER_GROUP = 2000
#: Bytes of unit codes in one index, unless a single group of triggers has more.
SHARD_BYTES = 1 << 21
_PLACE = np.uint64((1 << 28) - 1)

Units = Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]


def phrases(codes: np.ndarray, bounds: np.ndarray, width: int,
            gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, text and trigger hash of every phrase."""
    grams = window_hashes(codes, gram)
    span = width - gram + 1
    starts = np.arange(max(0, len(codes) - width + 1))
    text = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + width <= bounds[text + 1]
    if not inside.any():
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    # Smallest gram of each window, found by doubling; ties go to the leftmost.
    low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(starts)], low[span - reach:][:len(starts)])
    starts, text, at = starts[inside], text[inside], (low[inside] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last], text[first], grams[at[first]]


def parse(docs: DataFrame, units: Units, width: int, gram: int) -> DataFrame:
    """Phrases of all texts: doc_id, start, n (windows), trigger and phrase hash."""
    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        codes, bounds = units(block)
        first, last, text, trigger = phrases(codes, bounds, width, gram)
        whole = span_hashes(codes, first, last + width) if len(first) else trigger
        return pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id").take(pa.array(text)),
            "start": pa.array(first - bounds[text], pa.int32()),
            "n": pa.array(last - first + 1, pa.int32()),
            "trigger": pa.array(trigger.view(np.int64)), "phrase": pa.array(whole.view(np.int64))})

    return map_text(docs.select("doc_id", "text"), work,
                    "doc_id long, start int, n int, trigger long, phrase long")


def join_texts(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join texts with a table that has a row per doc_id and grows with the corpus.

    Joins of one query that are written alike share a single shuffle of the texts.
    """
    found = found.withColumnRenamed("doc_id", "__found").hint("merge")
    return texts.join(found, texts["doc_id"].eqNullSafe(found["__found"]), how).drop("__found")


def shards(groups: pa.ListArray) -> Iterator[pa.StructArray]:
    """Phrases of neighbouring groups, together near ``SHARD_BYTES``."""
    members = groups.flatten()
    size = np.append(0, np.cumsum(pc.binary_length(members.field("codes")).to_numpy(), dtype=np.int64))
    ends = np.cumsum(pc.list_value_length(groups).to_numpy())
    cuts = ends[np.flatnonzero(np.diff(size[ends] // SHARD_BYTES, append=-1))]
    for lo, hi in zip([0, *cuts], cuts):
        yield members.slice(lo, hi - lo)


def search_shard(members: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and step of every window that a document with a smaller id has too."""
    doc = members.field("doc_id").to_numpy()
    codes = np.frombuffer(b"".join(members.field("codes").to_pylist()), dtype="<u4")
    size = pc.binary_length(members.field("codes")).to_numpy() // 4
    index = FMIndex(codes, np.append(0, np.cumsum(size)), doc)
    n = size - width + 1
    entry = np.repeat(np.arange(len(doc)), n)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
    length, owner = index.matching_statistics(index.starts[entry] + step + width - 1, width)
    again = (length == width) & (owner < doc[entry])
    return entry[again], step[again]


def order_windows(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and step of every window whose hash another one has too."""
    keys = np.frombuffer(b"".join(members.field("codes").to_pylist()), dtype=np.uint64)
    n = pc.binary_length(members.field("codes")).to_numpy() // 8
    entry = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
    again = repeated(keys) & (members.field("times").to_numpy()[entry] == 1)
    return entry[again], step[again]


def spans_of(members: pa.StructArray, entry: np.ndarray, step: np.ndarray, width: int) -> pa.RecordBatch:
    """Stretches that consecutive windows of a phrase cover."""
    place = members.field("start").to_numpy()[entry] + step
    new = np.ones(len(place) + 1, dtype=bool)
    new[1:-1] = (np.diff(place) != 1) | (np.diff(entry) != 0)
    cut = np.flatnonzero(new)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(members.field("doc_id").to_numpy()[entry[cut[:-1]]], pa.int64()),
        "first": members.field("start").take(pa.array(entry[cut[:-1]])),
        "start": pa.array(place[cut[:-1]], pa.int32()),
        "end": pa.array(place[cut[1:] - 1] + width, pa.int32())})


def with_texts(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Texts that hold the place of a dictionary entry, with a list of these entries."""
    placed = entries.select(F.col("at.doc_id").alias("doc_id"), F.struct(
        F.col("at.start").alias("start"), "n", "times",
        F.pmod("trigger", F.lit(1 << 20)).alias("group")).alias("entry"))
    return join_texts(docs.select("doc_id", "text"),
                      placed.groupBy("doc_id").agg(F.collect_list("entry").alias("entries")), "inner")


def spread(trigger):
    """The low bits of a trigger on top: the high ones are small, as triggers are minima."""
    return trigger << np.uint64(36) if isinstance(trigger, np.ndarray) else F.shiftleft(trigger, 36)


def count_windows(docs: DataFrame, triggers: DataFrame, units: Units, width: int, gram: int,
                  later_only: bool) -> DataFrame:
    """Stretches (doc_id, start, end) of equal windows in phrases of the given triggers."""
    marks = Marks(triggers.select(spread(F.col("trigger")).alias("key")))

    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch | None:
        codes, bounds = units(block)
        first, last, text, trigger = phrases(codes, bounds, width, gram)
        chosen = marks.have(spread(trigger))
        if not chosen.any():
            return None
        first, text, n = first[chosen], text[chosen], (last - first)[chosen] + 1
        ends = np.cumsum(n)
        at = np.repeat(first - ends + n, n) + np.arange(ends[-1])
        keys = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                        pa.array(window_hashes(codes, width)[at].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(text)), pa.array(first - bounds[text], pa.int32()), keys],
            ["doc_id", "first", "keys"])

    windows = store_table(map_text(docs.select("doc_id", "text"), work,
                                   "doc_id long, first int, keys array<long>"), "repeats_windows")
    windows = windows.select("doc_id", "first", F.posexplode("keys").alias("step", "key"))
    seen = (windows.groupBy("key").agg(F.count(F.lit(1)).alias("uses"), F.min("doc_id").alias("low"))
            .where("uses > 1"))
    run = F.col("step") - F.row_number().over(Window.partitionBy("doc_id", "first").orderBy("step"))
    return (windows.join(seen, "key").where("doc_id > low" if later_only else "true")
            .withColumn("run", run).groupBy("doc_id", "first", "run")
            .agg((F.col("first") + F.min("step")).alias("start"),
                 (F.col("first") + F.max("step") + width).alias("end")).select("doc_id", "start", "end"))


def repeated_spans(docs: DataFrame, units: Units, width: int, gram: int,
                   later_only: bool) -> DataFrame:
    """(doc_id, spans): stretches covered by windows that occur elsewhere too.

    With ``later_only`` an occurrence counts only in documents with a larger
    doc_id than another that holds it, so the first document keeps the passage;
    else every occurrence counts, also inside one document.  The first kind searches
    indexes, the second orders windows.  A span is a start and an end in units; spans
    may overlap.
    """
    parsed = store_table(parse(docs, units, width, gram), "repeats_parse")
    distinct = parsed.groupBy("trigger", "phrase", "n").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start")).alias("at"))
    shared = distinct.groupBy("trigger").agg(F.count(F.lit(1)).alias("variants"),
                                             F.sum("times").alias("uses")).where("uses > 1")
    entries = store_table(distinct.join(shared.hint("merge"), "trigger"), "repeats_dictionary")
    known = entries.where("times > 1").select("trigger", "phrase", "n", F.col("at.doc_id").alias("low"),
                                              F.col("at.start").alias("first"))
    places = parsed.join(known.hint("merge"), ["trigger", "phrase", "n"])
    whole = (places.where("doc_id > low" if later_only else "true")
             .select("doc_id", "start", (F.col("start") + F.col("n") + width - 1).alias("end")))

    def windows(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch | None:
        codes, bounds = units(block)
        keys = codes if later_only else window_hashes(codes, width)
        kind, more = ("<u4", width - 1) if later_only else ("<u8", 0)
        out = {k: [] for k in _KINDS}
        for doc, at, found in zip(rows.column("doc_id").to_pylist(), bounds,
                                  rows.column("entries").to_pylist()):
            for e in found:
                own = keys[at + e["start"]:][:e["n"] + more].astype(kind).tobytes()
                for k, v in zip(out, (e["group"], doc, e["start"], e["times"], own)):
                    out[k].append(v)
        return pa.RecordBatch.from_pydict(
            {k: pa.array(v, _KINDS[k]) for k, v in out.items()})

    def compare(batches):
        for rows in batches:
            if later_only:
                for members in shards(rows.column("members")):
                    yield spans_of(members, *search_shard(members, width), width)
            else:
                for group in rows.column("members"):
                    yield spans_of(group.values, *order_windows(group.values), width)

    few = F.col("variants") <= PHRASES_PER_GROUP
    opened = map_text(with_texts(docs, entries.where(few & (F.col("variants") > 1))), windows,
                      "group long, doc_id long, start int, times long, codes binary")
    members = F.collect_list(F.struct("doc_id", "start", "times", "codes"))
    partly = (opened.groupBy("group").agg(members.alias("members"))
              .mapInArrow(compare, "doc_id long, first int, start int, end int"))
    if later_only:
        # One place stands for its phrase; the same document may hold the phrase again.
        again = places.where("doc_id = low and start > first").select(
            F.col("doc_id").alias("low"), F.col("first").alias("at"), (F.col("start") - F.col("first")).alias("shift"))
        again = again.groupBy("low", "at").agg(F.collect_list("shift").alias("shifts"))
        partly = (partly.join(again, (F.col("doc_id") == F.col("low")) & (F.col("first") == F.col("at")), "left")
                  .withColumn("shift", F.explode(F.concat(F.array(F.lit(0)), F.coalesce(
                      "shifts", F.array().cast("array<int>")))))
                  .select("doc_id", (F.col("start") + F.col("shift")).alias("start"),
                          (F.col("end") + F.col("shift")).alias("end")))
    found = whole.union(partly.select("doc_id", "start", "end"))
    crowded = entries.where(~few).select("trigger").distinct()
    if not crowded.isEmpty():
        found = found.union(count_windows(docs, crowded, units, width, gram, later_only))
    return (found.groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


_KINDS = {"group": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "times": pa.int64(),
          "codes": pa.binary()}


def span_flags(rows: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Flags of the units of a block that lie in any of the rows' spans."""
    spans = rows.column("spans")
    flat = spans.flatten()
    text = np.repeat(np.arange(len(bounds) - 1), [len(x) if x.is_valid else 0 for x in spans])
    start, end = (flat.field(c).to_numpy() + bounds[text] for c in ("start", "end"))
    n = bounds[-1]
    edge = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0
