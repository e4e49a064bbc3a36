"""Score texts with a language model that mixes context predictors bit by bit.

A text is a string of symbols: the commonest bytes have one of 64 symbols each,
the others share one.  A symbol is six binary decisions.  For each decision four
predictors, which know the last symbol, the last two, the last three and the word
so far (the longer ones by hash), give the chance of a one as counted in the
training texts.  Their log-odds are added up with weights into one chance.  A set of
weights per decision gates the mixture, and every text refines its own set as it is
read: after each stretch, twice as long as the one before, the weights move along
the coding error's gradient.

A word can also be told whole: by its frequency in the training texts, by how often it
came before in the same text, or by how often it followed the same word there.  A second
gate mixes these chances with that of the word spelled by the bit predictors; every text
moves it as it is read, towards what has done best so far.  The log-probability of a
text is the sum over its words, the gaps between them and its end.

Beside it stands the plain unigram model with add-one smoothing.  Word counts are
gathered over all training texts: blocks of texts send their distinct words, split
by hash, to the tasks that add them up, and get the totals back.

Nulls and odd rows: a null or empty text has one token, its end; without training
texts every predictor is undecided; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.textblocks import TextBlock, blocks, map_text, mix, ship_package, sums
from reelrank.sources.sinks import store_table

SLOTS = (1 << 6, 1 << 12, 1 << 15, 1 << 16)
SLICE = 1 << 18
#: Starting weight of each predictor, step of their refinement, symbols before the first.
FIRST_WEIGHTS, RATE, STRETCH = (0.0, 0.1, 0.3, 0.5), 0.25, 64
SCORE_BYTES = 1 << 18
COUNT_BYTES = 1 << 19
END = np.uint64(0x5851F42D4C957F2D)
#: What can follow a word: a white-space byte or the text's end.
TEXT_END = 256
GAPS = [0x20, *range(0x09, 0x0E), TEXT_END]


def symbol_table(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol of every byte (0 is a text's end), the log-chance of rarer bytes and that
    of each gap after a word.

    Counted over all given texts; letters A to Z count as a to z.
    """
    def count(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        seen = np.bincount(block.find_words(lower=True).data, minlength=256)
        return pa.RecordBatch.from_pydict({"byte": np.arange(TEXT_END + 1, dtype=np.int32),
                                           "n": np.append(seen, block.n)})

    found = map_text(docs, count, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    seen = np.zeros(TEXT_END + 1)
    for row in found.collect():
        seen[row["byte"]] = row["n"]
    gaps = np.zeros(TEXT_END + 1)
    gaps[GAPS] = np.log((seen[GAPS] + 1) / (seen[GAPS] + 1).sum())
    order = np.argsort(-seen[:TEXT_END], kind="stable")
    symbols = np.full(256, 63, dtype=np.uint8)
    symbols[order[:62]] = np.arange(1, 63)
    rest = np.zeros(256)
    rest[order[62:]] = np.log((seen[order[62:]] + 1) / (seen[order[62:]] + 1).sum())
    return symbols, rest, gaps


def symbols_of(block: TextBlock, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, symbols with an end after each text, and text bounds."""
    data = block.find_words(lower=True).data
    marked = np.insert(table[data], block.offsets[1:], 0)
    return data, marked, block.offsets + np.arange(block.n + 1)


def contexts(symbols: np.ndarray, space: int) -> list[np.ndarray]:
    """What each predictor knows at every symbol, as a slot of its table."""
    before = [np.concatenate([np.zeros(k, dtype=np.int64), symbols[:-k or None]])[:len(symbols)]
              for k in (1, 2, 3)]
    pair = before[0] | before[1] << 6
    triple = (pair | before[2] << 12) * 0x9E3779B1 >> 5 & SLOTS[2] - 1
    ends = (symbols == space) | (symbols == 0)
    word_start = np.maximum.accumulate(np.where(np.append(True, ends[:-1]), np.arange(len(symbols)), 0))
    total = np.append(0, np.cumsum(mix(symbols.astype(np.uint64) + np.uint64(1)).astype(np.int64)))
    # The word so far: its letters' sum, its length and its last two letters.
    length = np.arange(len(symbols)) - word_start
    word = ((total[:-1] - total[word_start]) ^ pair * 0x2545F491 ^ length * 0x9E3779B1) * 0x5851F42D
    return [before[0], pair, triple, (word ^ word >> 29) & SLOTS[3] - 1]


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes; most are zero, so they shrink well."""
    return zlib.compress(counts.astype("<u4").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype="<u4").astype(np.int64)


def count_contexts(docs: DataFrame, table: np.ndarray) -> list[np.ndarray]:
    """How often each symbol follows each context slot, over all given texts.

    A task sends its counts in slices of fixed size; slices are added up in two
    steps, so no task gets those of all others.
    """
    space = int(table[32])

    def count(batches):
        seen = [np.zeros(n * 64, dtype=np.uint32) for n in SLOTS]
        for _, block in blocks(batches, max_bytes=COUNT_BYTES):
            _, symbols, _ = symbols_of(block, table)
            for own, slot in zip(seen, contexts(symbols, space)):
                own += np.bincount(slot << 6 | symbols, minlength=len(own)).astype(np.uint32)
        flat = np.concatenate(seen)
        task = TaskContext.get().partitionId()
        for k in range(0, len(flat), SLICE):
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([k // SLICE], pa.int32()), "task": pa.array([task], pa.int32()),
                "counts": pa.array([_packed(flat[k:k + SLICE])], pa.binary())})

    def add(batches):
        for rows in batches:
            for part, group in zip(rows.column("slice"), rows.column("all")):
                total = sum(_unpacked(c.as_py()) for c in group.values)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([part.as_py()], pa.int32()),
                    "counts": pa.array([_packed(np.minimum(total, 2**32 - 1))], pa.binary())})

    ship_package(docs)
    sent = docs.select("text").mapInArrow(count, "slice int, task int, counts binary")
    some = sent.groupBy("slice", F.floor(F.sqrt("task")).alias("some")).agg(
        F.collect_list("counts").alias("all")).mapInArrow(add, "slice int, counts binary")
    total = some.groupBy("slice").agg(F.collect_list("counts").alias("all")).mapInArrow(
        add, "slice int, counts binary")
    flat = np.zeros(sum(SLOTS) * 64, dtype=np.int64)
    for row in total.toLocalIterator():
        own = _unpacked(row["counts"])
        flat[row["slice"] * SLICE:][:len(own)] = own
    return np.split(flat, np.cumsum([n * 64 for n in SLOTS])[:-1])


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of a one at each decision (heap order) of every slot."""
    nodes = counts.reshape(-1, 64).astype(np.float32)
    out = np.zeros_like(nodes)
    for depth in range(5, -1, -1):
        zero, one = nodes[:, 0::2], nodes[:, 1::2]
        out[:, 1 << depth:2 << depth] = np.log((one + 0.4) / (zero + 0.4))
        nodes = zero + one
    return out.ravel()


def symbol_scores(block: TextBlock, table: np.ndarray, rest: np.ndarray,
                  odds: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of every symbol of a block, ends included."""
    data, symbols, bounds = symbols_of(block, table)
    known = [(slot << 6).astype(np.int32) for slot in contexts(symbols, int(table[32]))]
    text = np.repeat(np.arange(block.n), np.diff(bounds))
    stretch = np.log2((np.arange(len(symbols)) - bounds[text]) / STRETCH + 1).astype(np.int64)
    order = np.argsort(stretch, kind="stable")
    cuts = np.searchsorted(stretch[order], np.arange(stretch.max() + 2))
    weights = np.tile(np.float32(FIRST_WEIGHTS)[:, None], (6, 1, block.n))
    out = np.insert(rest[data], block.offsets[1:], 0)
    for lo, hi in zip(cuts, cuts[1:]):
        at = order[lo:hi]
        owner, own = text[at], symbols[at].astype(np.int64)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        texts, size = owner[first], np.diff(np.append(first, len(at)))
        slots = [k[at] for k in known]
        chance = np.ones(len(at))
        for depth in range(6):
            node = (1 << depth) | own >> (6 - depth)
            sign = ((own >> (5 - depth) & 1) * 2 - 1).astype(np.float32)
            inputs = [o[slot + node] for o, slot in zip(odds, slots)]
            mixed = sum(x * np.repeat(w[texts], size) for x, w in zip(inputs, weights[depth]))
            miss = 1 / (1 + np.exp(np.clip(sign * mixed, -30, 30)))
            chance *= np.maximum(1 - miss, 1e-7)
            miss *= sign
            for x, w in zip(inputs, weights[depth]):
                w[texts] += RATE * np.add.reduceat(miss * x, first) / size
        out[at] += np.log(chance)
    return out


def spelled_words(block: TextBlock, model: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Natural log-probability of every word spelled out (0 for an end) and of the rest.

    A word includes that it ends; which gap follows, any more gaps, and what rounding
    takes from the words are each text's rest.
    """
    table, rest, gaps, odds = model
    total = np.append(0, np.cumsum(symbol_scores(block, table, rest, odds)))
    words = block.find_words(lower=True)
    text = words.text_of()
    marked = np.insert(words.data.astype(np.int16), block.offsets[1:], TEXT_END)
    gap = gaps[marked[words.ends + text]]
    spelled = total[words.ends + text + 1] - total[words.starts + text] - gap
    spelled = np.maximum(spelled, -6e4).astype("<f2")
    whole = np.diff(total[block.offsets + np.arange(block.n + 1)])
    return (np.insert(spelled, words.first[1:], 0),
            whole - sums(spelled.astype(np.float64), words.first))


def times_before(keys: np.ndarray) -> np.ndarray:
    """How often each key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    place = np.arange(len(keys))
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def mixed_scores(spelled: np.ndarray, words: np.ndarray, frequency: np.ndarray,
                 bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of every text from its words, spelled or told whole.

    ``words`` numbers the distinct words of the block, and ``frequency`` is each word's
    share of the training texts.  The last word of a text is its end and costs nothing.
    """
    start = np.repeat(bounds[:-1], np.diff(bounds))
    place = np.arange(len(words)) - start
    distinct = int(words.max()) + 1
    own = start * distinct + words
    seen = times_before(own)
    after = np.append(0, own[:-1])
    follows = np.where(place > 0, times_before(after * distinct + words)
                       / (1 + np.append(0, seen[:-1])), 0)
    # Chances relative to the largest one, so that long words do not vanish.
    told = np.array([frequency, seen / (1 + place), follows])
    scale = np.maximum(spelled, np.log(np.maximum(told.max(axis=0), 1e-300)))
    chances = [np.exp(spelled - scale), *(told * np.exp(np.minimum(-scale, 700)))]
    total, mixed = sum(chances), np.zeros(len(words))
    for chance in chances:
        better = np.append(0, np.cumsum(chance / total))
        mixed += (1 + better[:-1] - better[start]) * chance
    mixed = np.log(mixed / (len(chances) + place)) + scale
    mixed[bounds[1:] - 1] = 0
    return sums(mixed, bounds)


def score_words(docs: DataFrame, model: tuple) -> DataFrame:
    """Token counts, unigram score and model score of every text.

    ``docs`` has doc_id, text and ``held_out``; the others' words are counted.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = {"block": 0}

    def collect(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        spelled, rest = map(np.concatenate, zip(*(
            spelled_words(part, model) for _, part in blocks([rows], max_bytes=SCORE_BYTES))))
        words = block.find_words(lower=True)
        keys = np.insert(words.hashes(), words.first[1:], END)
        bounds = words.first + np.arange(block.n + 1)
        learn = np.repeat(~rows.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds))
        distinct, index = np.unique(keys, return_inverse=True)
        times = np.bincount(index, learn, len(distinct)).astype("<u4")
        cuts = np.searchsorted(distinct, np.array(
            [(k << 64) // parts for k in range(parts)], dtype=np.uint64)).tolist() + [len(distinct)]
        state["block"] += 1
        name = TaskContext.get().taskAttemptId() << 24 | state["block"]
        sent = [{"part": k, "keys": distinct[a:b].tobytes(), "times": times[a:b].tobytes()}
                for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return pa.RecordBatch.from_pydict({
            "block": pa.array([name]), "doc_id": pa.array([rows.column("doc_id").to_pylist()],
                                                          pa.list_(pa.int64())),
            "held_out": pa.array([rows.column("held_out").to_pylist()], pa.list_(pa.bool_())),
            "size": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
            "n_bytes": pa.array([np.diff(block.offsets)], pa.list_(pa.int64())),
            "spelled": pa.array([spelled.tobytes()], pa.binary()),
            "rest": pa.array([rest], pa.list_(pa.float64())),
            "index": pa.array([index.astype("<u4" if len(distinct) >> 16 else "<u2").tobytes()],
                              pa.binary()),
            "sent": pa.array([sent], pa.list_(pa.struct(
                [("part", pa.int32()), ("keys", pa.binary()), ("times", pa.binary())])))})

    def total(batches):
        for rows in batches:
            for part, group in zip(rows.column("part"), rows.column("all")):
                field = group.values.field
                keys = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in field("keys")]
                times = np.frombuffer(b"".join(field("times").to_pylist()), dtype="<u4")
                _, index = np.unique(np.concatenate(keys), return_inverse=True)
                counts = np.bincount(index, times)
                back = np.split(counts[index].astype("<i8"), np.cumsum([len(k) for k in keys])[:-1])
                n = len(back)
                yield pa.RecordBatch.from_pydict({
                    "block": field("block"), "part": pa.array([part.as_py()] * n, pa.int32()),
                    "counts": pa.array([b.tobytes() for b in back], pa.binary()),
                    "tokens": pa.array([int(counts.sum())] + [0] * (n - 1), pa.int64()),
                    "words": pa.array([int((counts > 0).sum())] + [0] * (n - 1), pa.int64())})

    read = store_table(map_text(docs, collect, "block long, doc_id array<long>, held_out array<boolean>, "
                                "size array<long>, n_bytes array<long>, spelled binary, rest array<double>, "
                                "index binary, sent array<struct<part:int,keys:binary,"
                                "times:binary>>"), "lm_words", compression="zstd")
    members = F.collect_list(F.struct("block", "sent.keys", "sent.times"))
    counted = store_table(
        read.select("block", F.explode("sent").alias("sent")).groupBy(F.col("sent.part").alias("part"))
        .agg(members.alias("all"))
        .mapInArrow(total, "block long, part int, counts binary, tokens long, words long"), "lm_counts")
    tokens, known = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("words")).first())

    def score(batches):
        for rows in batches:
            for docs_of, held_out, size, n_bytes, spelled, rest, index, back in zip(*(
                    rows.column(c) for c in ("doc_id", "held_out", "size", "n_bytes", "spelled",
                                             "rest", "index", "back"))):
                back = sorted(back.as_py(), key=lambda x: x["part"])
                counts = np.frombuffer(b"".join(x["counts"] for x in back), dtype="<i8")
                size = size.values.to_numpy()
                wide = "<u4" if len(counts) >> 16 else "<u2"
                words = np.frombuffer(index.as_buffer(), dtype=wide).astype(np.int64)
                own = counts[words]
                bounds = np.append(0, np.cumsum(size))
                spelled = np.frombuffer(spelled.as_buffer(), dtype="<f2").astype(np.float64)
                found = (mixed_scores(spelled, words, own / max(tokens, 1), bounds)
                         + rest.values.to_numpy()) / np.log(10)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": docs_of.values, "held_out": held_out.values, "score": found,
                    "bits_per_byte": -found * np.log2(10) / np.maximum(n_bytes.values.to_numpy(), 1),
                    "n_tokens": size, "n_known": sums(own > 0, bounds),
                    "train_tokens": np.full(len(size), tokens),
                    "base_score": sums(np.log10(own + 1.0), bounds)
                    - size * np.log10(tokens + known + 1.0)})

    back = counted.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("back"))
    return read.drop("sent").join(back, "block").mapInArrow(
        score, "doc_id long, held_out boolean, score double, bits_per_byte double, "
               "n_tokens long, n_known long, train_tokens long, base_score double")


def score_documents(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """Token counts, unigram score and model score (log10) of every text.

    Texts where ``held_out`` is true are scored but not learned from.  Every row has
    its own score, also where a doc_id repeats or is missing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    learned = docs.where(~F.col("held_out"))
    table, rest, gaps = symbol_table(learned)
    odds = [log_odds(c) for c in count_contexts(learned, table)]
    return score_words(docs, (table, rest, gaps, odds))
