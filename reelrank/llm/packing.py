"""Best-fit packing of tokenized documents into fixed-length sequences.

Every document becomes its token ids plus an end id.  Documents longer than a
sequence are cut into full pieces and one shorter rest.  Pieces are packed
best-fit decreasing: longest first, each into the fullest open sequence that
still has room.

Pieces of equal length are interchangeable, so the packing is decided on the
number of pieces per length alone: at most ``capacity`` numbers, whatever the
size of the corpus.  A segment tree over the remaining capacities finds the
tightest open sequence in logarithmic time, and a run of equal pieces fills a
run of equally full sequences in one step.  The outcome, a few thousand runs,
tells for the n-th piece of a length its sequence and offset.  Pieces are
numbered per length by running counts in each task plus the counts of earlier
tasks, so no task sees all pieces of a length.

Nulls and odd rows: a null or empty text is a piece with only the end id;
repeated rows are packed once per row; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.textblocks import TextBlock, Words, map_text, sums
from reelrank.sources.sinks import store_table

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 700_000
BLOCK_BYTES = 2 << 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UNCERTAIN = np.zeros(256, dtype=bool)
_UNCERTAIN[[ord("'"), 0xC2, *range(0xC4, 256)]] = True


class WordTokenizer:
    """Token ids of whole texts, computed once per distinct word.

    Right for vocabularies that ignore letter case and whose tokens never cross
    white space or the border of a letter run (an apostrophe's short forms
    excepted): a text's ids are then the ids of its runs in order.  The cache is
    emptied when it is full.
    """

    SEPARATOR = " \x01 "

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.border = self._ids(self.SEPARATOR)
        self._reset()

    def _reset(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.array([self.end_id], dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.lengths = np.ones(1, dtype=np.int64)

    def _ids(self, text: str) -> np.ndarray:
        coded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(coded[0].ids, dtype=np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many at a time with a separator between them."""
        plain = [w for w in words if b"\x01" not in w]
        for group in [plain[i:i + 5000] for i in range(0, len(plain), 5000)]:
            ids = self._ids(self.SEPARATOR.join([str(w, "utf-8", "replace") for w in group]))
            border = ids == self.border[0]
            ends = np.append(np.flatnonzero(border), len(ids)) - np.arange(len(group))
            self._store(group, ids[~border], np.diff(ends, prepend=0))
        for word in words if len(plain) < len(words) else []:
            if b"\x01" in word:
                ids = self._ids(str(word, "utf-8", "replace"))
                self._store([word], ids, np.array([len(ids)]))

    def _store(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.lengths), len(self.lengths) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, an end id after each text, and each text's bounds."""
        special = b"<|" in block.data.tobytes()
        words = block.find_words(lower=not special)
        runs = _letter_runs(words, special)
        first = np.searchsorted(runs, block.offsets)
        # A run with the white space after it has the run's ids, and such spans lie
        # side by side, so Arrow reads them in place.
        spans = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(runs),
            [None, pa.py_buffer(np.append(runs, len(block.data)).astype(np.int64)),
             pa.py_buffer(np.ascontiguousarray(words.data))])
        coded = spans.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self._reset()
        index = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(index < 0)
        words_new = [distinct[i] for i in new]
        self._learn(words_new)
        index[new] = [self.known[w] for w in words_new]
        per_run = np.insert(index[coded.indices.to_numpy()], first[1:], 0)  # 0: end id
        lengths = self.lengths[per_run]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[per_run] - ends + lengths, lengths)
                       + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends[first[1:] + np.arange(block.n)]])


@lru_cache(1)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The tokenizer of this process; what it learned serves all of its tasks."""
    return WordTokenizer(path, end_id)


def _letter_runs(words: Words, special: bool) -> np.ndarray:
    """Starts of words and, inside plain words, of runs of letters and of others.

    Plain words hold no apostrophe, no special token and, beyond ASCII, only
    letters from U+00C0 to U+00FF.
    """
    data, letter = words.data, _LETTER[words.data]
    change = np.zeros(len(data), dtype=bool)
    change[1:] = (letter[1:] != letter[:-1]) & words.filled[1:] & words.filled[:-1]
    odd = _UNCERTAIN[data]
    odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    if special:
        odd |= data == ord("|")
    at = np.flatnonzero(change)
    word = np.searchsorted(words.starts, at, side="right") - 1
    plain = sums(odd, np.stack([words.starts, words.ends], 1).ravel())[::2] == 0
    change[:] = False
    change[words.starts] = True
    change[at[plain[word]]] = True
    return np.flatnonzero(change)


class CapacityTree:
    """Open sequences by remaining capacity, under a tree that finds the tightest fit.

    A leaf is one remaining capacity and holds runs (first sequence, how many);
    an inner node tells whether any leaf below it holds a run.
    """

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, first: int, count: int) -> None:
        if count and remaining:
            self.runs[remaining].append((first, count))
            node = self.width + remaining
            while node and not self.filled[node]:
                self.filled[node] = 1
                node >>= 1

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return the run (remaining, first, count) that fits most tightly."""
        node = self.width + length
        if not self.filled[node]:
            # Up to the nearest filled right neighbour, then down its left edge.
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        remaining = node - self.width
        first, count = self.runs[remaining].pop()
        if not self.runs[remaining]:
            self.filled[node] = 0
            while node > 1:
                node >>= 1
                self.filled[node] = self.filled[2 * node] | self.filled[2 * node + 1]
        return remaining, first, count


def best_fit_runs(pieces: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing on piece counts per length.

    Rows (length, first piece, first sequence, pieces per sequence, offset), in
    order of falling length and rising piece number: piece k of a length lies in
    the last row at or before k, in sequence first + (k - start) // per.
    """
    tree, rows, used = CapacityTree(capacity), [], 0
    for length in sorted(pieces, reverse=True):
        placed, total = 0, pieces[length]
        while placed < total:
            run = tree.take(length)
            if run is None:
                per = capacity // length
                remaining, first, count = capacity, used, -(-(total - placed) // per)
                used += count
            else:
                remaining, first, count = run
                per = remaining // length
            rows.append((length, placed, first, per, capacity - remaining))
            full, rest = divmod(min(total - placed, count * per), per)
            tree.add(remaining - per * length, first, full)
            if rest:
                tree.add(remaining - rest * length, first + full, 1)
            tree.add(remaining, first + full + bool(rest), count - full - bool(rest))
            placed += full * per + rest
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``.

    Columns doc_id, piece, start, length, ids_crc32, the piece's ``task`` and its
    number ``nth`` among the task's pieces of that length; with ``keep_ids`` also
    the ids.
    """
    state: dict = {}

    def pieces(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        task = TaskContext.get().partitionId()
        if state.get("task") != task:
            state.update(task=task, seen=np.zeros(capacity + 1, dtype=np.int64))
        ids, bounds = word_tokenizer(tokenizer_path, end_id).encode(block)
        sizes = np.diff(bounds)
        per_text = -(-sizes // capacity)
        text = np.repeat(np.arange(block.n), per_text)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        start = piece * capacity
        length = np.minimum(sizes[text] - start, capacity)
        at = bounds[text] + start
        checks = [zlib.crc32(ids[a:a + n]) for a, n in zip(at, length)]
        order = np.argsort(length, kind="stable")
        ranked = length[order]
        groups = np.searchsorted(ranked, ranked)
        nth = np.empty(len(text), dtype=np.int64)
        nth[order] = np.arange(len(text)) - groups + state["seen"][ranked]
        state["seen"] += np.bincount(length, minlength=capacity + 1)
        columns = {"doc_id": rows.column("doc_id").take(pa.array(text)),
                   "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                   "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()),
                   "task": pa.array(np.full(len(text), task), pa.int32()), "nth": pa.array(nth)}
        if keep_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, bounds[-1]), pa.int32()),
                                                      pa.array(ids.astype(np.int32)))
        return pa.RecordBatch.from_pydict(columns)

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
              + (", ids array<int>" if keep_ids else ""))
    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), pieces, schema,
                    max_bytes=BLOCK_BYTES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document: adds ``sequence_id`` and ``offset``."""
    pieces = store_table(token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids),
                         "packing_pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("__n"))
    totals = {r["length"]: r["n"] for r in
              per_task.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    runs = best_fit_runs(totals, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = per_task.select("length", "task", (F.sum("__n").over(earlier)
                                                - F.col("__n")).alias("__before"))
    keys = (capacity - runs[:, 0] << 48) + runs[:, 1]

    def place(batches):
        for rows in batches:
            length = rows.column("length").to_numpy()
            nth = rows.column("nth").to_numpy()
            _, start, first, per, offset = runs[np.searchsorted(
                keys, (capacity - length << 48) + nth, side="right") - 1].T
            step, within = np.divmod(nth - start, per)
            yield pa.RecordBatch.from_arrays(
                [c for n, c in zip(rows.schema.names, rows.columns) if n != "nth"]
                + [pa.array(first + step), pa.array(offset + within * length)],
                [n for n in rows.schema.names if n != "nth"] + ["sequence_id", "offset"])

    numbered = (pieces.join(before, ["length", "task"])
                .withColumn("nth", F.col("nth") + F.col("__before")).drop("__before", "task"))
    schema = ", ".join(f"{n} {t}" for n, t in numbered.dtypes if n != "nth")
    return numbered.mapInArrow(place, schema + ", sequence_id long, offset long")
