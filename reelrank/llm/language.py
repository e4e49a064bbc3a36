"""Language identification in two steps: family first, then the language in it.

Languages whose average letter patterns are alike form a family.  A linear
support vector machine per family tells the families apart; within a family, one
machine for every pair of languages votes with its margin.  Features are hashed
byte 2- and 4-grams of the whole text.

Training takes a bounded number of rows per language.  Only texts and their
language are learned from; a prediction sees nothing but the text.

Nulls and odd rows: a text that is null or has no letter is ``und`` with score 0,
and so is every text when there is nothing to learn from; an empty table gives an
empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import linear
from reelrank.llm.textblocks import TextBlock, map_text

GRAMS = (2, 4)
SAMPLE_PER_LANGUAGE = 800
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def families(centres: np.ndarray) -> list[list[int]]:
    """Group languages by the likeness of their average features.

    The two groups with the most alike members are joined until no more groups
    are left than the root of the number of languages, rounded up.
    """
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    like = unit @ unit.T
    groups = [[i] for i in range(len(centres))]
    while len(groups) > np.ceil(np.sqrt(len(centres))):
        a, b = max(combinations(range(len(groups)), 2),
                   key=lambda p: like[np.ix_(groups[p[0]], groups[p[1]])].mean())
        groups[a] += groups.pop(b)
    return groups


class LanguageModel:
    """Family machines, pair machines within families, and their weights."""

    def __init__(self, sample: linear.Sample):
        self.names = sorted(set(sample.labels))
        code = np.array([self.names.index(x) for x in sample.labels], dtype=np.int64)
        rows = np.arange(len(code))
        self.families = families(np.stack([sample.take(rows[code == k]).centroid()
                                           for k in range(len(self.names))])) if self.names else []
        self.pairs = [p for group in self.families for p in combinations(group, 2)]
        machines = []
        if len(self.families) > 1:
            machines = [linear.fit(sample, np.isin(code, group), "hinge")
                        for group in self.families]
        for a, b in self.pairs:
            two = (code == a) | (code == b)
            machines.append(linear.fit(sample.take(rows[two]), code[two] == a, "hinge"))
        self.weights = (np.stack([w for w, _ in machines], 1).astype(np.float32)
                        if machines else np.zeros((sample.width, 0), dtype=np.float32))
        self.bias = np.array([b for _, b in machines])

    def predict(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of each text and a score from 0 to 1."""
        margin = linear.margins(block, self.weights, self.bias, GRAMS, False)
        n = len(self.families) if len(self.families) > 1 else 0
        family = margin[:, :n].argmax(1) if n else np.zeros(block.n, dtype=np.int64)
        sure = 1 / (1 + np.exp(-2 * np.clip(margin[:, :n].max(1), -20, 20))) if n else np.ones(block.n)
        votes = np.full((block.n, len(self.names)), -np.inf)
        for k, group in enumerate(self.families):
            votes[np.ix_(family == k, group)] = 0
        for k, (a, b) in enumerate(self.pairs):
            share = np.tanh(margin[:, n + k])
            votes[:, a] += share
            votes[:, b] -= share
        best = votes.argmax(1)
        size = np.array([len(g) for g in self.families])[family]
        won = np.where(size > 1, (votes.max(1) / np.maximum(size - 1, 1) + 1) / 2, 1.0)
        return best, np.clip(sure * won, 0, 1)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` rows of each non-null ``lang``."""
    known = docs.where("lang is not null and text is not null")
    chosen = linear.sample_rows(known.select("doc_id", "lang"), "lang", per_language, seed=5)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")
    return LanguageModel(linear.Sample(rows, "lang", GRAMS, False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text."""
    names = np.array(model.names + [UNKNOWN], dtype=object)

    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        lettered = block.per_text(_LETTER[block.data]) > 0
        for i in np.flatnonzero(~lettered):
            text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
            lettered[i] = any(c.isalpha() for c in text)
        best, score = (model.predict(block) if model.names
                       else (np.zeros(block.n, dtype=np.int64), np.zeros(block.n)))
        known = lettered & bool(model.names)
        return pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id"),
            "lang_pred": pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
            "score": pa.array(np.where(known, score, 0.0))})

    return map_text(docs.select("doc_id", "text"), work,
                    f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def in_fold(divisor: int, fold: int) -> F.Column:
    """Whether crc32 of the doc_id's text leaves the remainder ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == fold,
                      F.lit(False))
