"""Array views of text batches: words, hashes and per-document sums.

Operators that need Python read the text column as Arrow batches.  A batch is
cut into blocks of a few megabytes (a longer single text is a block of its
own), so the working memory of a task does not follow the batch size.  Inside
a block all texts lie in one UTF-8 byte array with document offsets, and words,
windows and hashes are computed for the whole block at once.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return; a null text counts as empty.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
HASHED_WORDS = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}
_SHIPPED: dict[str, str] = {}


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, "TextBlock"]]:
    """Cut record batches into rows whose texts together stay near ``max_bytes``."""
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(sizes)]):
            if hi > lo:
                own = texts.slice(lo, hi - lo).cast(pa.large_string())
                yield batch.slice(lo, hi - lo), TextBlock(pc.fill_null(own, ""))


def ship_package(df: DataFrame) -> None:
    """Send this package to the executors once per application.

    Python workers import it there, so jobs also run where it is installed on
    the machine that starts them alone.
    """
    context, package = df.sparkSession.sparkContext, Path(__file__).parents[1]
    if _SHIPPED.get("to") != context.applicationId:
        target = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
        with zipfile.ZipFile(target, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        context.addPyFile(target)
        _SHIPPED["to"] = context.applicationId


def map_text(df: DataFrame, work: Callable[[pa.RecordBatch, "TextBlock"], pa.RecordBatch | None],
             schema: str, column: str = "text", max_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``work`` to every block of ``df``; it returns a record batch or None."""
    def run(batches):
        for rows, block in blocks(batches, column, max_bytes):
            out = work(rows, block)
            if out is not None and out.num_rows:
                yield out
    ship_package(df)
    return df.mapInArrow(run, schema)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0..n-1 of the hash base (or of its inverse) modulo 2**64."""
    base = _ODD_INVERSE if inverse else _ODD
    have = _POWERS.get(inverse)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES // 2), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[inverse] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit keys over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``codes[start:end]``, equal for equal content."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes)), out=total[1:])
    h = (total[ends] - total[starts]) * powers(len(codes) + 1, inverse=True)[starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive codes (one value per start)."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return span_hashes(codes, starts, starts + width)


class TextBlock:
    """Texts of one block: ``data`` (bytes) and ``offsets`` (one more than texts)."""

    def __init__(self, texts: pa.Array):
        _, offsets, data = texts.buffers()
        where = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.n = len(texts)
        self.offsets = where - where[0]
        self.data = (np.frombuffer(data, dtype=np.uint8)[where[0]:where[-1]] if where[-1] > where[0]
                     else np.zeros(0, dtype=np.uint8))

    def find_words(self, lower: bool = False) -> "Words":
        return Words(_LOWER[self.data] if lower else self.data, self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value over each text."""
        return sums(flags, self.offsets)


class Words:
    """Word spans of a block; ``first`` holds each text's first word position."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        filled = ~_SPACE[data]
        after_gap = np.ones(len(data), dtype=bool)
        after_gap[1:] = ~filled[:-1]
        before_gap = np.ones(len(data), dtype=bool)
        before_gap[:-1] = ~filled[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        after_gap[inner] = True
        before_gap[inner - 1] = True
        self.filled = filled
        self.starts = np.flatnonzero(filled & after_gap)
        self.ends = np.flatnonzero(filled & before_gap) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash of each word, for a run of words at a time: hashing takes 40 bytes per byte of text."""
        out = np.zeros(len(self), dtype=np.uint64)
        for lo in range(0, len(self), HASHED_WORDS):
            starts, ends = self.starts[lo:lo + HASHED_WORDS], self.ends[lo:lo + HASHED_WORDS]
            codes = _BYTE_CODES[self.data[starts[0]:ends[-1]]]
            out[lo:lo + HASHED_WORDS] = span_hashes(codes, starts - starts[0], ends - starts[0])
        return out

    def windows(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window of ``width`` words inside one text."""
        hashes = self.hashes() if hashes is None else hashes
        keys = window_hashes(hashes, width)
        ends = np.repeat(self.first[1:], self.counts)[:len(keys)]
        starts = np.flatnonzero(np.arange(len(keys)) + width <= ends)
        return starts, keys[starts]


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code per byte, the input of ``span_hashes``."""
    return _BYTE_CODES[data]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return np.diff(total[bounds])


def covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Flags of the positions inside ``[start, start + width)`` of any start."""
    opened = np.bincount(starts, minlength=n + 1)
    closed = np.bincount(starts + width, minlength=n + 1)
    return np.cumsum(opened[:n] - closed[:n]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def joined_words(words: Words, keep: np.ndarray, text: int) -> bytes:
    """The kept words of one text, joined by single spaces."""
    lo, hi = words.first[text], words.first[text + 1]
    data = words.data
    spans = zip(words.starts[lo:hi][keep[lo:hi]], words.ends[lo:hi][keep[lo:hi]])
    return b" ".join([data[a:b].tobytes() for a, b in spans])
