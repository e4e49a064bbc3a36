"""Quality rules: a trained text classifier behind plain repetition rules.

Logistic regression over hashed words and byte 4-grams learns from labelled rows
what low quality and what toxic text looks like.  Margins of a held-back fifth of
the sample are turned into probabilities, and a text is kept when its
probabilities pass fixed thresholds.  Texts are scored in Arrow batches, whole;
the same pass counts words, symbols and repeated lines and windows.

Nulls and odd rows: a null text has no words and fails the base rules; rows with
a null label do not teach; without rows of both kinds a model accepts every text;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import linear
from reelrank.llm.textblocks import (TextBlock, byte_codes, covered, map_text, mix, repeated,
                                     span_hashes, sums)

GRAMS = (4,)
SAMPLE_PER_LABEL = 1500
MIN_QUALITY = 0.5
MAX_TOXICITY = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines and words.

    ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside a window of five words that occurs at least
    twice in the text.
    """
    words = block.find_words()
    characters = (block.data & 0xC0) != 0x80
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    ends = np.append(starts[1:], len(block.data))
    starts, ends = starts[starts < ends], ends[starts < ends]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    closed = block.data[ends - 1] == 10
    with_word = sums(words.filled, np.stack([starts, ends], 1).ravel())[::2] > 0
    starts, ends, text = starts[with_word], (ends - closed)[with_word], text[with_word]
    lines = span_hashes(byte_codes(block.data), starts, ends) + mix(text.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    again = np.ones(len(lines), dtype=np.int64)
    again[first] = 0
    at, keys = words.windows(5)
    twice = repeated(keys + mix(words.text_of()[at].astype(np.uint64)))
    inside = covered(len(words), at[twice], 5)
    return {"n_words": words.counts, "word_chars": block.per_text(characters & words.filled),
            "n_symbols": block.per_text(_SYMBOL[block.data]),
            "n_dup_lines": np.bincount(text, again, block.n).astype(np.int64),
            "n_repeat_words": sums(inside, words.first)}


class Judge:
    """Calibrated classifier of one label; ``weights`` is None if it cannot learn."""

    def __init__(self, sample: linear.Sample, truth: np.ndarray):
        self.weights = None
        if truth.all() or not truth.any():
            return
        rows = np.arange(len(truth))
        held = rows % 5 == 4
        weights, bias = linear.fit(sample.take(rows[~held]), truth[~held])
        margin = sample.take(rows[held]).scores(weights, bias)
        self.slope, self.shift = linear.calibrate(margin, truth[held])
        self.weights, self.bias = weights.astype(np.float32), bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def fit_judges(docs: DataFrame, labels: DataFrame,
               per_label: int = SAMPLE_PER_LABEL) -> tuple[Judge, Judge]:
    """Classifiers of good quality and of toxicity from at most ``per_label`` rows
    of each combination of the two labels."""
    known = (labels.where("quality is not null").select(
        "doc_id", (F.col("quality") * 2 + F.coalesce("toxic", F.lit(0))).cast("int").alias("kind")))
    chosen = linear.sample_rows(known, "kind", per_label, seed=3)
    sample = linear.Sample(docs.select("doc_id", "text").join(chosen, "doc_id"), "kind", GRAMS, True)
    kinds = sample.labels.astype(np.int64)
    return Judge(sample, kinds >= 2), Judge(sample, kinds % 2 == 1)


def judge_documents(docs: DataFrame, judges: tuple[Judge, Judge],
                    min_quality: float = MIN_QUALITY, max_toxicity: float = MAX_TOXICITY,
                    keep_columns: bool = False) -> DataFrame:
    """Score every text; with ``keep_columns`` only kept rows come back, unchanged.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated five-word windows.  ``kept``: base passed, quality at least
    ``min_quality`` and toxicity below ``max_toxicity``.
    """
    able = [j for j in judges if j.weights is not None]
    weights = np.stack([j.weights for j in able], 1) if able else None

    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        out = text_statistics(block)
        chance = dict(zip(judges, (np.ones(block.n), np.zeros(block.n))))
        if able:
            found = linear.margins(block, weights, np.array([j.bias for j in able]), GRAMS, True)
            chance |= {j: j.probability(found[:, k]) for k, j in enumerate(able)}
        out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"]
                                                      > 20 * out["n_words"])
        out["quality"], out["toxicity"] = (chance[j] for j in judges)
        out["kept"] = (~out["base_failed"] & (out["quality"] >= min_quality)
                       & (out["toxicity"] < max_toxicity))
        if keep_columns:
            return rows.filter(pa.array(out["kept"]))
        return pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id")}
                                          | {k: pa.array(v) for k, v in out.items()})

    if keep_columns:
        return map_text(docs, work, docs.schema)
    return map_text(docs.select("doc_id", "text"), work,
                    f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, word_chars long, "
                    "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
                    "quality double, toxicity double, kept boolean")
