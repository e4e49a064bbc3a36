"""Phrases of two to five words that belong together, mined per language.

Every word opens one window: itself and the words after it, up to five, padded with nulls
where its piece of text ends.  Only these longest windows are counted.  A phrase of k words
is the start of exactly one window wherever it occurs, so Spark's ROLLUP over the word
columns adds the counts of all shorter phrases up, and no text is taken apart once per
length.

A phrase can only be frequent if all its words, neighbouring pairs and triples are.  Two
short passes count these by hash and mark the frequent ones in bitmaps of fixed size, pairs
first, then triples of frequent pairs; windows end where one is rare.  Words that share a
mark by chance only lengthen some windows, so the counts of frequent phrases are exact.

A phrase's score compares its count with what its two parts would give by chance, at the
cut where they explain it best.  Phrases that never occur outside a longer one are dropped.

Nulls and odd rows: a null or empty text has no words; a null language is ``und``; repeated
rows count once per row; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.marks import Marks
from reelrank.llm.textblocks import TextBlock, Words, map_text, mix, span_hashes
from reelrank.sources.sinks import store_table

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
UNKNOWN = "und"
BLOCK_BYTES = 4 << 20
SALTS = 64
# Word totals of so many languages are sent to every task; more are joined by key.
SENT_LANGUAGES = 10_000

_BREAK = 0x0A
# Lower case, and every character that ends a piece of text as one of them.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK

WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Pieces:
    """Words of a block with their language, number per distinct word, and pair links."""

    def __init__(self, rows: pa.RecordBatch, block: TextBlock):
        data = _PLAIN[block.data]
        self.words = Words(data, block.offsets)
        langs = rows.column("lang").fill_null(UNKNOWN).dictionary_encode()
        self.langs = langs.dictionary
        lang, text = langs.indices.to_numpy(), self.words.text_of()
        self.lang = lang[text]
        names = np.array([hash_text(x) for x in self.langs.to_pylist()], dtype=np.uint64)
        self.keys = mix(self.words.hashes() ^ names[self.lang])
        piece = np.cumsum(data == _BREAK, dtype=np.int32)[self.words.starts]
        self.linked = np.zeros(len(self.words), dtype=bool)
        self.linked[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        self.pairs = np.zeros(len(self.words), dtype=np.uint64)
        self.pairs[:-1] = mix(self.keys[:-1] * np.uint64(3) + self.keys[1:])
        self.triples = self.pairs[:-1] ^ mix(self.pairs[1:])


def hash_text(text: str) -> int:
    """A 64-bit hash of a short text, the same in every process."""
    data = np.frombuffer(text.encode() or b"\0", dtype=np.uint8)
    return int(span_hashes(data.astype(np.uint64) + np.uint64(1), np.array([0]), np.array([len(data)]))[0])


def frequent_keys(docs: DataFrame, least: int, keys_of) -> Marks:
    """Marks of the keys that ``keys_of`` finds ``least`` times or more in all pieces of text."""
    def count(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        keys, n = np.unique(keys_of(Pieces(rows, block)), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))],
                                          ["key", "n"])

    counted = map_text(docs, count, "key long, n int", max_bytes=BLOCK_BYTES)
    return Marks(counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_parts(docs: DataFrame, least: int) -> tuple[Marks, Marks]:
    """Marks of frequent words and pairs, and of frequent triples."""
    short = frequent_keys(docs, least, lambda p: np.concatenate([p.keys, p.pairs[p.linked]]))

    def triples(pieces: Pieces) -> np.ndarray:
        linked = pieces.linked & short.have(pieces.pairs)
        return pieces.triples[np.flatnonzero(linked[:-1] & linked[1:])]

    return short, frequent_keys(docs, least, triples)


def longest_windows(docs: DataFrame, short: Marks, triples: Marks) -> DataFrame:
    """Distinct windows per block: lang, w1 to w5 and their count ``n``.

    Rare words open a window without words, so that all windows together count all words.
    """
    def windows(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        pieces = Pieces(rows, block)
        words, n = pieces.words, len(pieces.words)
        going = short.have(pieces.keys)
        linked = pieces.linked & short.have(pieces.pairs)
        longer = linked.copy()
        longer[1:] &= linked[:-1] & triples.have(pieces.triples)
        # Columns of word positions, one past the last word where the window has ended.
        at = np.arange(n, dtype=np.int32)
        columns, key = [np.where(going, at, np.int32(n))], np.where(going, pieces.keys, pieces.lang.astype(np.uint64))
        for k in range(1, LONGEST):
            going = going & (linked if k == 1 else longer)[np.minimum(at + k - 1, n - 1)]
            columns.append(np.where(going, at + np.int32(k), np.int32(n)))
            key = np.where(going, mix(key * np.uint64(3) + pieces.keys[np.minimum(at + k, n - 1)]), key)
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        used, place = np.unique(np.concatenate([c[first] for c in columns]), return_inverse=True)
        texts = [words.data[words.starts[i]:words.ends[i]].tobytes() if i < n else None for i in used]
        spelled = pa.array(texts, pa.binary()).cast(pa.string()).take(pa.array(place))
        size = len(first)
        return pa.RecordBatch.from_arrays(
            [pieces.langs.take(pa.array(pieces.lang[first])),
             *[spelled.slice(k * size, size) for k in range(LONGEST)], pa.array(count)],
            ["lang", *WORDS, "n"])

    return map_text(docs, windows, "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n long",
                    max_bytes=BLOCK_BYTES)


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to five words that occur ``least`` times: lang, words, length k, count ``f``.

    The row of length 0 counts all words of a language.
    """
    windows = longest_windows(docs, *frequent_parts(docs, least)).groupBy("lang", *WORDS).agg(
        F.sum("n").alias("n"))
    level = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    counted = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), level.alias("k"))
    # A window that ended before its k-th word holds no phrase of k words.
    words = F.array_compact(F.array(*WORDS))
    return (counted.where("k = 0 or k > 0 and f >= %d" % least).select("lang", words.alias("words"), "k", "f")
            .where(F.size("words") == F.col("k")))


def _part(first, size) -> F.Column:
    return F.array_join(F.slice("words", first, size), " ")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Candidates with count ``a`` and, at their weakest cut, ``l``, ``r`` and ``score``."""
    totals = phrases.where("k = 0").select("lang", F.col("f").alias("n"))
    # A join by language would put all phrases of a language into one task.
    if totals.count() <= SENT_LANGUAGES:
        totals = F.broadcast(totals)
    counts = phrases.where("k > 0").select("lang", _part(F.lit(1), F.col("k")).alias("part"), "f")
    cuts = phrases.where("k > 1").select(
        "lang", "words", "k", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    halves = cuts.select("*", _part(F.lit(1), F.col("cut")).alias("left"),
                         _part(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("right"))
    both = (halves.join(counts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "anlr"}
    score = F.expr(f"1000 * {exact['a']} * {exact['n']} div ({exact['l']} * {exact['r']})")
    return both.groupBy("lang", "words", "k", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select(
        "lang", "words", "k", "a", "best.l", "best.r", "n", "best.score")


def drop_covered(scored: DataFrame) -> DataFrame:
    """Drop phrases that lie inside a longer one with the same count."""
    inside = F.expr("""flatten(transform(sequence(2, k - 1), size ->
        transform(sequence(1, k - size + 1), at -> array_join(slice(words, at, size), ' '))))""")
    longer = scored.where("k > 2").select("lang", F.explode(inside).alias("phrase"), "a")
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("__longer"))
    named = scored.withColumn("phrase", F.array_join("words", " "))
    return (named.join(covered, ["lang", "phrase"], "left")
            .where(F.col("__longer").isNull() | (F.col("__longer") < F.col("a"))).drop("__longer"))


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of every language, ranked by score."""
    docs = docs.select("lang", "text")
    phrases = store_table(count_phrases(docs, least), "phrases")
    scored = store_table(score_phrases(phrases), "scored_phrases")
    found = drop_covered(scored)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are first ranked in parts, so no task sorts all of them.
    part = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    for keys in (["lang", part], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))) \
            .where(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
