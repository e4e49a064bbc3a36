"""Near-duplicate groups by MinHash bands and sequential Bayesian verification.

A text's set holds its distinct word shingles, letters lower-cased.  Texts with
the same set are one class from the start, so thousands of copies are one row in
all that follows.  Classes whose signatures agree in a band of hashes become
candidates.

Instead of all pairs of a band's bucket, each member is first compared with the
bucket's centre, the class that falls into the most crowded buckets.  Links found
so join almost all of a group of near copies.  Members that are still apart from
others of their bucket are then compared with all of them, in blocks of
signatures, so no link is lost, and only linked pairs leave a block.

A comparison reads the signatures batch by batch.  After each batch it drops the
pair if, given the agreements so far, the similarity reaches the threshold with
no more than the chosen miss probability.  Survivors are verified on their full
sets.

Nulls and odd rows: a null text and a text without words have an empty set and
are linked with nothing; a text with fewer words than a shingle is one shingle;
repeated ids are one document with several rows; an empty table gives an empty
result.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.textblocks import TextBlock, map_text, mix, ship_package, span_hashes, sums
from reelrank.sources.sinks import store_table

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-6
CHUNK = 512

_KEYS = np.random.default_rng(17).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and each text's bounds in them."""
    words = block.find_words(lower=True)
    hashes = words.hashes()
    at, keys = words.windows(width, hashes)
    text = words.text_of()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        first = words.first[short]
        text = np.append(text, short)
        keys = np.append(keys, span_hashes(hashes, first, first + words.counts[short]))
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    text, keys = text[new], keys[new]
    return keys, np.searchsorted(text, np.arange(block.n + 1))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the whole set, and its MinHash signature."""
    def work(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        keys, bounds = shingle_sets(block, width)
        sizes = np.diff(bounds)
        signs = np.full((block.n, HASHES), 0, dtype=np.uint32)
        full = np.flatnonzero(sizes)
        if len(full):
            for k in range(HASHES):
                hashed = ((keys ^ (keys >> np.uint64(32))) * _KEYS[k]) >> np.uint64(32)
                signs[full, k] = np.minimum.reduceat(hashed.astype(np.uint32), bounds[full])
        totals = [sums(part.view(np.int64), bounds) for part in (mix(keys), mix(keys + _KEYS[0]))]
        flat = signs.astype("<u4").tobytes()
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, totals),
             pa.array([flat[i:i + 4 * HASHES] for i in range(0, len(flat), 4 * HASHES)],
                      pa.binary())], ["doc_id", "n_shingles", "key_a", "key_b", "signature"])

    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), work,
                    "doc_id long, n_shingles long, key_a long, key_b long, signature binary")


def least_agreements(threshold: float, miss: float = MISS) -> dict[int, int]:
    """Agreements needed after each batch of hashes for a pair to stay a candidate.

    With any similarity equally likely beforehand, the chance that it reaches
    ``threshold`` after m agreements in n hashes is that of at most m successes in
    n + 1 trials with success chance ``threshold``.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i)
                   for i in range(m + 1))
    return {n: next(m for m in range(n + 1) if chance(m, n) > miss)
            for n in range(BATCH, HASHES + 1, BATCH)}


def passing(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Indices of the signature pairs (rows of ``a`` and ``b``) that are not dropped."""
    left, agreed, start = np.arange(len(a)), np.zeros(len(a), dtype=np.int64), 0
    for n, least in needed.items():
        agreed = agreed + (a[left, start:n] == b[left, start:n]).sum(1)
        left, agreed, start = left[agreed >= least], agreed[agreed >= least], n
    return left


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, HASHES)


def candidate_sets(members: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(id, keys): the full shingle set of every class that has a candidate.

    Candidates grow with the corpus, so the join shuffles at every size.
    """
    def sets(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        keys, bounds = shingle_sets(block, width)
        return pa.RecordBatch.from_pydict({
            "id": rows.column("id"), "keys": pa.array(
                [keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    ids = members.select("id").distinct().hint("merge")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id")
    return map_text(texts.dropDuplicates(["id"]), sets, "id long, keys binary")


def centre_links(members: DataFrame, signs: DataFrame, sets: DataFrame, needed: dict[int, int],
                 percent: int) -> DataFrame:
    """Linked pairs of a bucket's centre and another member."""
    def prune(batches):
        for rows in batches:
            keep = passing(_matrix(rows.column("sign_a")), _matrix(rows.column("sign_b")), needed)
            yield rows.take(pa.array(keep)).select(["a", "b"])

    def verify(batches):
        for rows in batches:
            keep = []
            for i, (a, b) in enumerate(zip(rows.column("keys_a"), rows.column("keys_b"))):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                shared = (a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum()
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    keep.append(i)
            yield rows.take(pa.array(keep, pa.int64())).select(["a", "b"])

    crowd = members.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n"))
    busy = members.join(crowd, ["band", "hash"])
    fame = busy.groupBy("id").agg(F.sum("n").alias("fame"))
    centres = busy.join(fame, "id").groupBy("band", "hash").agg(
        F.min_by("id", F.struct(-F.col("fame"), F.col("id"))).alias("a"))
    pairs = (busy.join(centres, ["band", "hash"]).where("id != a")
             .select("a", F.col("id").alias("b")).distinct())
    side = [signs.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                         F.col("signature").alias(f"sign_{x}")) for x in "ab"]
    alike = (pairs.join(side[0], "a").join(side[1], "b")
             .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    left = store_table(alike.mapInArrow(prune, "a long, b long"), "neardup_pairs")
    return (left.join(sets.toDF("b", "keys_b"), "b").join(sets.toDF("a", "keys_a"), "a")
            .mapInArrow(verify, "a long, b long"))


def remaining_links(members: DataFrame, signs: DataFrame, sets: DataFrame, groups: DataFrame,
                    needed: dict[int, int], percent: int) -> DataFrame:
    """Linked pairs in different groups of one bucket.

    In each bucket the members outside its largest group are compared with all
    others, chunk by chunk; a chunk is a bounded number of signatures.  The
    members of pairs that pass meet once more with their full sets.  A pair
    counts in the first band that its signatures share.
    """
    grouped = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    parts = grouped.groupBy("band", "hash", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("band", "hash").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"),
        F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_rows = (grouped.join(mixed, ["band", "hash"]).join(signs, "id")
                 .withColumn("chunk", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / CHUNK))))
    row = F.struct("id", "component", "n_shingles", "signature")
    chunks = open_rows.groupBy("band", "hash", "chunk").agg(F.collect_list(row).alias("others"))
    apart = (open_rows.where("component != main").groupBy("band", "hash", "chunk")
             .agg(F.collect_list(row).alias("apart")).withColumnRenamed("chunk", "of"))

    def prune(batches):
        for rows in batches:
            for block, band, left, right in zip(*(rows.column(c) for c in
                                                  ("block", "band", "apart", "others"))):
                (ida, ca, na, sa), (idb, cb, nb, sb) = (
                    (*(x.values.field(c).to_numpy() for c in ("id", "component", "n_shingles")),
                     _matrix(x.values.field("signature"))) for x in (left, right))
                i, j = np.nonzero((ca[:, None] != cb) & (100 * np.minimum(na[:, None], nb)
                                                         >= percent * np.maximum(na[:, None], nb)))
                keep = passing(sa[i], sb[j], needed)
                i, j, before = i[keep], j[keep], ROWS * band.as_py()
                seen = (sa[i, :before] == sb[j, :before]).reshape(len(i), band.as_py(), ROWS).all(2).any(1)
                i, j = np.unique(i[~seen]), np.unique(j[~seen])
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(i) + len(j), block.as_py()),
                    "id": np.concatenate([ida[i], idb[j]]),
                    "component": np.concatenate([ca[i], cb[j]]),
                    "apart": np.arange(len(i) + len(j)) < len(i)})

    def verify(batches):
        for rows in batches:
            for members in rows.column("members"):
                ids, component, apart = (members.values.field(c).to_numpy(zero_copy_only=False)
                                         for c in ("id", "component", "apart"))
                keys = [np.frombuffer(k.as_buffer(), dtype=np.uint64)
                        for k in members.values.field("keys")]
                size = np.array([len(k) for k in keys])
                bounds = np.append(0, np.cumsum(size))
                _, place = np.unique(np.concatenate(keys), return_inverse=True)
                found = [np.zeros((2, 0), dtype=np.int64)]
                for i in np.flatnonzero(apart):
                    has = np.zeros(place.max() + 1, dtype=np.int64)
                    has[place[bounds[i]:bounds[i + 1]]] = 1
                    shared = sums(has[place], bounds)
                    linked = ids[(100 * shared >= percent * (size + size[i] - shared))
                                 & (component != component[i])]
                    found.append(np.stack([np.full(len(linked), ids[i]), linked]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.hstack(found)], ["a", "b"])

    met = apart.join(chunks, ["band", "hash"]).select(
        F.xxhash64("band", "hash", "of", "chunk").alias("block"), "band", "apart", "others")
    near = store_table(met.mapInArrow(prune, "block long, id long, component long, apart boolean"),
                       "neardup_blocks")
    return (near.join(sets, "id").groupBy("block")
            .agg(F.collect_list(F.struct("id", "component", "apart", "keys")).alias("members"))
            .mapInArrow(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable by links."""
    ship_package(docs)
    needed = least_agreements(percent / 100)
    signed = store_table(signatures(docs, width), "neardup_signatures")
    same_set = ["n_shingles", "key_a", "key_b"]
    classes = (signed.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    signs = store_table(classes, "neardup_classes")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.struct(
        k.alias("band"), F.xxhash64(F.substring("signature", k * 4 * ROWS + 1, F.lit(4 * ROWS)))
        .alias("hash")))
    every = signs.select("id", F.inline(bands))
    shared = every.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store_table(every.join(shared.drop("n"), ["band", "hash"]), "neardup_buckets")
    sets = store_table(candidate_sets(members, docs, width), "neardup_sets")
    links = store_table(centre_links(members, signs, sets, needed, percent), "neardup_links")
    more = remaining_links(members, signs, sets, components(links), needed, percent)
    groups = components(links.union(more))
    lead = signs.drop("signature").join(groups.withColumnRenamed("node", "id"), "id", "left") \
                .withColumn("component", F.coalesce("component", "id")).drop("id")
    filled = signed.drop("signature").where("n_shingles > 0").join(lead, same_set)
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles",
                                                  F.col("doc_id").alias("component_id"))
    return filled.select("doc_id", "n_shingles", F.col("component").alias("component_id")) \
                 .unionByName(empty)
