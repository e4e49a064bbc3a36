"""Remove passages that repeat across a corpus, by bytes or by words.

Nulls and odd rows: a null text is empty and texts shorter than a passage are
kept as they are; rows that share a doc_id must share their text (copies of a row
count as other places of the same passage when every occurrence is removed); an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.repeats import join_texts, repeated_spans, span_flags
from reelrank.llm.textblocks import TextBlock, byte_codes, joined_words, map_text, sums

BYTES, BYTE_GRAM = 400, 64
WORDS, WORD_GRAM = 50, 8


def _bytes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    return byte_codes(block.data), block.offsets


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    words = block.find_words()
    return words.hashes(), words.first


def drop_repeated_bytes(docs: DataFrame, width: int = BYTES) -> DataFrame:
    """Drop every byte inside a ``width``-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the
    remaining bytes (which may split a character).
    """
    spans = repeated_spans(docs, _bytes, width, BYTE_GRAM, later_only=False)

    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        gone = span_flags(rows, block.offsets)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = block.offsets[:-1][np.diff(block.offsets) > 0]
        opens[inner] = gone[inner]
        kept = [block.data[a:b][~gone[a:b]].tobytes()
                for a, b in zip(block.offsets, block.offsets[1:])]
        return pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id"), "n_bytes": np.diff(block.offsets),
            "n_removed": block.per_text(gone), "n_spans": block.per_text(opens),
            "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
            "kept": pa.array(kept, pa.binary())})

    return map_text(join_texts(docs.select("doc_id", "text"), spans, "left"), work,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                    "kept binary")


def drop_repeated_words(docs: DataFrame, width: int = WORDS, measure: bool = False) -> DataFrame:
    """Drop every word inside a ``width``-word passage that a smaller doc_id has.

    Returns ``docs`` with the remaining words, joined by single spaces, as
    ``text``; texts that lose nothing stay as they are.  With ``measure`` it returns
    doc_id, n_words, n_removed and kept_sha256 of the joined words instead.
    """
    # Plain column names keep extra columns of any name apart from our own.
    plain = docs.toDF(*[n if n in ("doc_id", "text") else f"_{i}" for i, n in enumerate(docs.columns)])
    plain = plain.select("doc_id", "text") if measure else plain
    names = plain.columns
    spans = repeated_spans(docs, _words, width, WORD_GRAM, later_only=True)

    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        words = block.find_words()
        gone = span_flags(rows, words.first)
        removed = sums(gone, words.first)
        if measure:
            return pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_words": words.counts, "n_removed": removed,
                "kept_sha256": [hashlib.sha256(joined_words(words, ~gone, i)).hexdigest()
                                for i in range(block.n)]})
        texts = rows.column("text").to_pylist()
        for i in np.flatnonzero(removed):
            texts[i] = joined_words(words, ~gone, i).decode("utf-8", "replace")
        return pa.RecordBatch.from_pydict({n: rows.column(n) for n in names}
                                          | {"text": pa.array(texts, pa.string())})

    schema = ("doc_id long, n_words long, n_removed long, kept_sha256 string" if measure
              else ", ".join(f"{n} {t}" for n, t in plain.dtypes))
    found = map_text(join_texts(plain, spans, "left"), work, schema)
    return found if measure else found.toDF(*docs.columns)
