"""Phrase mining, whitening and token files against brute force on small made-up tables."""

import glob
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard

from reelrank.llm import phrases, tokenfiles, whitening

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_phrases(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6)
                          for i in range(len(words) - k + 1))
    found = []
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in frequent.items():
        covered = any(other == lang and len(longer) > len(words) and b >= a
                      and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                      for (other, longer), b in frequent.items())
        if not covered:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                     counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min(cuts)
            found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    out = []
    for lang in totals:
        own = sorted((r for r in found if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(lang, i, *r[1:]) for i, r in enumerate(own[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_brute_force(spark, top):
    rng = random.Random(8)
    words = ["Der", "hund", "läuft", "a", "B", "née", "x\xa0y", "z"]
    rows = [(None, "en"), ("", None), (" \n.", "de"), ("a a a a a a a", "en"), ("solo", None)]
    rows += [("".join(rng.choice(words) + rng.choice([" "] * 9 + [", ", "\t", "\x0b", ".\n"])
                      for _ in range(rng.randint(1, 60))), rng.choice(["en", "de", None]))
             for _ in range(120)]
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (t, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string, n int").repartition(3)
    found = phrases.mine_phrases(docs, least=6, top=top).collect()
    assert sorted(tuple(r) for r in found) == brute_phrases(rows, 6, top)


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    n, a, left, right = 10 ** 13 + 7, 10 ** 11 + 3, 10 ** 11 + 9, 10 ** 12 + 1
    rows = [("en", [], 0, n), ("en", ["a"], 1, left), ("en", ["b"], 1, right), ("en", ["a", "b"], 2, a)]
    found = phrases.score_phrases(spark.createDataFrame(rows, "lang string, words array<string>, k int, f long"))
    assert found.first()["score"] == 1000 * a * n // (left * right)


def test_eigenvalues_are_found_and_numbered():
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    for values in (np.arange(12.0, 0, -1), np.array([5, 5, 5, 2, 1, 1, 0.5, 0, 0, 0, 0, 0.0]),
                   np.array([1e6, 1.0001, 1, 1e-3] + [0] * 8)):
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert whitening.count_above(matrix, 0.9) == (values > 0.9).sum()
        found, vectors = whitening.leading_components(matrix, 8)
        wanted = values[:8][values[:8] > 1e-9]
        assert found == pytest.approx(wanted, rel=1e-6)
        assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-9
        assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-9 * values[0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)) * 0.2).astype(np.float32)
    odd = [None, [], [1.0] * 9 + [None], [1.0] * 9 + [float("nan")], [float("-inf")] * 10, [0.5] * 3]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(good)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    rows += [(5, good[5].tolist(), 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4)
    found = whitening.whiten_vectors(vectors).collect()
    x = np.floor(np.vstack([good, good[5:6]]).astype(np.float64) * 1024).astype(np.int64) + 100_000
    ids, n = [*range(300), 5], len(x)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 8 * n and {r["vec_id"] for r in found} == set(ids)
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for i, v in zip(ids, x)}
    assert all(r["deviation"] == deviation[r["vec_id"]] and r["n"] == n for r in found)
    for k in range(8):
        own = {r["vec_id"]: r["whitened"] for r in found if r["component"] == k + 1}
        wanted = dict(zip(ids, centred @ axes[:, k] / np.sqrt(values[k])))
        sign = np.sign(own[0] * wanted[0])
        assert all(own[i] == pytest.approx(sign * wanted[i], abs=1e-8) for i in own)
    assert {round(r["explained"] * values.sum() / values[r["component"] - 1], 9) for r in found} == {1}
    assert max(r["identity_error"] for r in found) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten_vectors(vectors).count() == 0
    assert whitening.whiten_vectors(vectors.where("vec_id > 5")).count() == 0


@pytest.fixture(scope="module")
def token_table(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(50)] + ["Über,", "don't", "<|x"]
    texts = [None, "", "One", " ".join(rng.choices(words, k=20000))]
    texts += [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(300)]
    ids = [None] + rng.sample(range(-500, 10 ** 12), len(texts) - 2) + [10 ** 15]
    rows = list(zip(ids, texts, texts)) + [(ids[7], texts[7], None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, frame string").repartition(5)


def test_token_files_round_trip(spark, scratch, token_table):
    from tokenizers import Tokenizer
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(tokenizer)
    rows, docs = token_table
    path = tokenfiles.write_token_files(docs, tokenizer, path=scratch + "/ids", file_bytes=2000)
    wanted, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1e9 if r[0] is None else r[0]):
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = [tuple(r) for r in tokenfiles.token_index(spark, path).orderBy("start").collect()]
    assert found == wanted
    few = [r[0] for r in rows[5:8]]
    some = tokenfiles.read_token_files(spark, path, doc_ids=few).collect()
    assert sorted(r["doc_id"] for r in some) == sorted(few + [few[2]])
    assert {r["ids"][-1] for r in some} == {2}
    files = [f for f in glob.glob(path + "/part-*") if os.path.getsize(f)]
    assert len(files) > 5
    # Any zstandard reader unpacks a file to the plain ids, and damage is noticed.
    plain = sum(len(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read())
                for f in files)
    assert plain == 4 * start
    content = bytearray(open(files[0], "rb").read())
    file = tokenfiles.TokenFile(memoryview(bytes(content)))
    content[int(file.at[1]) - 1] ^= 255
    with pytest.raises((ValueError, zstandard.ZstdError)):
        tokenfiles.TokenFile(memoryview(bytes(content))).document(0)
    assert struct.unpack("<I", content[-4:]) == (tokenfiles.LAST_MAGIC,)


def test_empty_tables_give_empty_results(spark, token_table):
    none = token_table[1].where("false")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert tokenfiles.token_index(spark, tokenfiles.write_token_files(none, tokenizer)).count() == 0
    assert phrases.mine_phrases(none.selectExpr("text", "text as lang")).count() == 0
