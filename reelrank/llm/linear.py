"""Linear models over hashed n-grams of whole texts.

A text's features are the shares of its words and of its overlapping byte
n-grams that fall into each hash bucket, so a score is a mean of weights and
does not drift with text length.  Scoring looks weights up for a whole block of
texts at once.  Models are fitted from a bounded sample of labelled rows whose
sparse features are computed by the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.textblocks import TextBlock, map_text, sums

BITS = 17
BUCKETS = 1 << BITS
SCALE = 30.0


def _gram_buckets(data: np.ndarray, width: int) -> np.ndarray:
    """Hash bucket of the ``width`` bytes (at most 4) that start at each byte."""
    code = np.full(max(0, len(data) - width + 1), width, dtype=np.uint32)
    for i in range(width):
        code = code * np.uint32(0x9E3779B1) + data[i:i + len(code)]
    return (code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)


def features(block: TextBlock, grams: tuple[int, ...], words: bool):
    """Yield (buckets, first, last): feature places and each text's range in them.

    Letters are lower-cased for A to Z.  Each kind of feature has its own part of
    the weights: kind k uses buckets from k * BUCKETS.
    """
    found = block.find_words(lower=True)
    for k, width in enumerate(grams):
        places = _gram_buckets(found.data, width)
        first = np.minimum(block.offsets[:-1], len(places))
        last = np.maximum(block.offsets[1:] - width + 1, first)
        yield k * BUCKETS + places.astype(np.int64), first, last
    if words:
        places = (found.hashes() >> np.uint64(64 - BITS)).astype(np.int64)
        yield len(grams) * BUCKETS + places, found.first[:-1], found.first[1:]


def margins(block: TextBlock, weights: np.ndarray, bias: np.ndarray, grams: tuple[int, ...],
            words: bool) -> np.ndarray:
    """Score of every text under every model (one weight column per model)."""
    out = np.tile(bias, (block.n, 1))
    for places, first, last in features(block, grams, words):
        share = SCALE / np.maximum(last - first, 1)
        bounds = np.stack([first, last], axis=1).ravel()
        for m in range(weights.shape[1]):
            out[:, m] += sums(weights[:, m][places], bounds)[::2] * share
    return out


def sample_rows(labelled: DataFrame, label: str, per_label: int, seed: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a seeded hash of doc_id.

    The sample is bounded, so joins with it broadcast it and leave texts in place.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    return F.broadcast(labelled.withColumn("__nth", F.row_number().over(order))
                       .where(F.col("__nth") <= per_label).drop("__nth"))


class Sample:
    """Sparse features of the sampled rows: row ``i`` has entries at[i]:at[i + 1]."""

    def __init__(self, rows: DataFrame, label: str, grams: tuple[int, ...], words: bool):
        def sparse(batch: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
            text, column, value = [], [], []
            for places, first, last in features(block, grams, words):
                for i, (lo, hi) in enumerate(zip(first, last)):
                    buckets, times = np.unique(places[lo:hi], return_counts=True)
                    text.append(np.full(len(buckets), i))
                    column.append(buckets)
                    value.append(times * (SCALE / max(hi - lo, 1)))
            order = np.argsort(np.concatenate(text), kind="stable")
            at = np.searchsorted(np.concatenate(text)[order], np.arange(block.n + 1))
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column(label),
                "columns": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(
                    np.concatenate(column)[order].astype(np.int32))),
                "values": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(
                    np.concatenate(value)[order].astype(np.float32)))})

        kind = dict(rows.dtypes)[label]
        found = map_text(rows.select(F.col("doc_id").cast("long"), label, "text"), sparse,
                         f"doc_id long, label {kind}, columns array<int>, values array<float>")
        table = found.toArrow().sort_by("doc_id").combine_chunks()
        self.labels = np.array(table["label"].to_pylist(), dtype=object)
        lists = [table[c].combine_chunks() for c in ("columns", "values")]
        flat = [(x.chunk(0) if isinstance(x, pa.ChunkedArray) else x).flatten() for x in lists]
        self.columns, self.values = (x.to_numpy(zero_copy_only=False) for x in flat)
        sizes = [len(x) for x in table["columns"].to_pylist()] if len(table) else []
        self.at = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
        self.width = BUCKETS * (len(grams) + words)

    def take(self, rows: np.ndarray) -> "Sample":
        """The given rows (sorted indices) as a sample of their own."""
        part = object.__new__(Sample)
        keep = np.zeros(len(self.labels), dtype=bool)
        keep[rows] = True
        entries = np.repeat(keep, np.diff(self.at))
        part.labels, part.width = self.labels[keep], self.width
        part.columns, part.values = self.columns[entries], self.values[entries]
        part.at = np.concatenate([[0], np.cumsum(np.diff(self.at)[keep])]).astype(np.int64)
        return part

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return sums(weights[self.columns] * self.values, self.at) + bias

    def centroid(self) -> np.ndarray:
        return np.bincount(self.columns, self.values, self.width) / max(len(self.labels), 1)


def fit(sample: Sample, truth: np.ndarray, loss: str = "logistic", penalty: float = 1e-4,
        steps: int = 80, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier for ``truth`` (True or False).

    ``loss`` is "logistic" (logistic regression) or "hinge" (squared hinge, a
    linear support vector machine).  Both classes weigh the same in total.  Each
    step moves every weight by its gradient over the root of its gradients' sum
    of squares.
    """
    sign = np.where(truth, 1.0, -1.0)
    share = np.where(truth, 0.5 / max(truth.sum(), 1), 0.5 / max((~truth).sum(), 1))
    weights, bias = np.zeros(sample.width), 0.0
    seen, seen_bias = np.full(sample.width, 1e-12), 1e-12
    rows = np.repeat(np.arange(len(truth)), np.diff(sample.at))
    for _ in range(steps):
        margin = sign * sample.scores(weights, bias)
        slope = (-1 / (1 + np.exp(np.clip(margin, -50, 50))) if loss == "logistic"
                 else -2 * np.maximum(0, 1 - margin)) * sign * share
        gradient = np.bincount(sample.columns, slope[rows] * sample.values, sample.width)
        gradient += penalty * weights
        seen += gradient ** 2
        seen_bias += slope.sum() ** 2
        weights -= rate * gradient / np.sqrt(seen)
        bias -= rate * slope.sum() / np.sqrt(seen_bias)
    return weights, bias


def calibrate(margin: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins of unseen rows into probabilities.

    Logistic regression on the margin with targets drawn in from 0 and 1, by
    Newton steps; classes weigh the same.  Without both classes: (1, 0).
    """
    if truth.all() or not truth.any():
        return 1.0, 0.0
    up, down = truth.sum(), (~truth).sum()
    target = np.where(truth, (up + 1) / (up + 2), 1 / (down + 2))
    share = np.where(truth, 0.5 / up, 0.5 / down)
    x = np.stack([margin, np.ones_like(margin)], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        slope = x.T @ (share * (p - target)) + 1e-6 * line
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(line[0]), float(line[1])
