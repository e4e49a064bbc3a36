"""Corpus operators against brute force on small tables.

All texts are made up for these tests; some are odd on purpose (null, empty,
one word, repeated rows, clashing column names).
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import (fingerprints, language, lmscore, mixing, neardup, packing, quality,
                          quotations, queries, repeats, substrings)
from reelrank.llm.textblocks import TextBlock, byte_codes, span_hashes
from reelrank.sources.sinks import store_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = "word_bpe_49k.json"


def prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["Über,", "don't", "x<|y", "été"]
    base = prose(rng, words, 300)
    shared = prose(rng, words, 80)
    out = [None, "", " \n\t", "One", base, base, base.upper(), prose(rng, words, 5000)]
    for k in range(12):
        edited = base.split(" ")
        for _ in range(k):
            edited[rng.randrange(300)] = rng.choice(words)
        out.append(" ".join(edited))
        out.append(prose(rng, words, 40) + " " + shared + "\n" + prose(rng, words, 30))
    out.append("ab " * 300)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, "
                                       "spans string").repartition(3)


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coder = Tokenizer.from_file(path)
    found = [r.asDict() for r in packing.pack_documents(docs, path, capacity=256, keep_ids=True).collect()]
    for i, text in enumerate(texts):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == ids
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    by_sequence = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == by_sequence.get(r["sequence_id"], 0)
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 256


def test_packing_is_best_fit_decreasing():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(500)]
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room[room.index(min(fits))] -= n
        else:
            room.append(50 - n)
    runs = packing.best_fit_runs(Counter(lengths), 50)
    filled = Counter()
    for n, total in Counter(lengths).items():
        own = runs[runs[:, 0] == n]
        for k in range(total):
            _, start, first, per, _ = own[own[:, 1] <= k][-1]
            filled[first + (k - start) // per] += n
    assert sorted(50 - v for v in filled.values()) == sorted(room)


def test_mixing_meets_targets(docs, texts):
    rows = mixing.mix_sizes(docs.drop("size")).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(
        1.5 * sum(sizes.values()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"] or "")) for r in mixed.collect()) == sum(
        r["taken"] for r in rows)


def test_near_duplicates_equal_all_pairs(docs, texts):
    lower = [WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in lower]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in neardup.near_duplicates(docs, width=2).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


def test_repeated_words_and_bytes(docs, texts):
    words, first = [WORD.findall(t or "") for t in texts], {}
    seen = Counter((t or "").encode()[i:i + 400] for t in texts
                   for i in range(len((t or "").encode()) - 399))
    by_words = {r["doc_id"]: r for r in substrings.drop_repeated_words(docs, measure=True).collect()}
    by_bytes = {r["doc_id"]: r for r in substrings.drop_repeated_bytes(docs).collect()}
    for d, (own, text) in enumerate(zip(words, texts)):
        gone = set()
        for i in range(len(own) - 49):
            if first.setdefault(tuple(own[i:i + 50]), d) < d:
                gone.update(range(i, i + 50))
        assert by_words[d]["n_removed"] == len(gone)
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 399):
            if seen[data[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        assert bytes(by_bytes[d]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
    assert substrings.drop_repeated_words(docs).columns == docs.columns


def test_triggers_of_many_phrases_send_one_row_per_phrase(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = prose(rng, words, 60)
    rows = [(i, " ".join([prose(rng, words, 60), passage, prose(rng, words, 60)])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stored = {}

    def store(df, name):
        stored[name] = store_table(df, name)
        return stored[name]

    monkeypatch.setattr(repeats, "PHRASES_PER_GROUP", 4)
    monkeypatch.setattr(repeats, "store_table", store)
    by_words = {r["doc_id"]: r["n_removed"] for r in substrings.drop_repeated_words(docs, measure=True).collect()}
    first = {}
    for i, text in rows:
        own = text.split(" ")
        gone = {k for at in range(len(own) - 49) if first.setdefault(tuple(own[at:at + 50]), i) < i
                for k in range(at, at + 50)}
        assert by_words[i] == len(gone)
    many = stored["repeats_dictionary"].where("variants > 4").count()
    assert 0 < many == stored["repeats_windows"].count()
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    for r in substrings.drop_repeated_bytes(docs, width=200).collect():
        text = rows[r["doc_id"]][1]
        gone = {k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(i, i + 200)}
        assert r["n_removed"] == len(gone) > 0
    assert stored["repeats_windows"].count() > 0


def test_passage_repeated_inside_a_later_document(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    passage = prose(rng, words, 60)
    twice = " ".join([prose(rng, words, 70), passage, prose(rng, words, 70)])
    docs = spark.createDataFrame([(1, prose(rng, words, 30) + " " + passage + " " + prose(rng, words, 30)),
                                  (2, twice + " " + twice)], "doc_id long, text string")
    found = {r["doc_id"]: r["n_removed"] for r in substrings.drop_repeated_words(docs, measure=True).collect()}
    assert found == {1: 0, 2: 120}


def test_quality_statistics_and_verdict(spark):
    rng = random.Random(2)
    good, junk = [f"good{i}" for i in range(60)], [f"junk{i} |" for i in range(60)]
    rows = [(i, prose(rng, junk if i % 3 == 0 else good, 60), int(i % 3 != 0)) for i in range(300)]
    rows += [(900, None, None), (901, "a b\na b\n\na b # c d e f g h", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "quality", F.lit(0).alias("toxic"))
    found = {r["doc_id"]: r for r in quality.judge_documents(
        docs, quality.fit_judges(docs, labels)).collect()}
    right = [found[i]["kept"] == bool(q) for i, _, q in rows[:300] if i % 2]
    assert np.mean(right) > 0.95
    odd = found[901]
    assert (odd["n_words"], odd["n_symbols"], odd["n_dup_lines"]) == (13, 1, 1)
    assert found[900]["base_failed"] and not found[900]["kept"]


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    parts = {"en": ["th", "ing", "er"], "de": ["sch", "ung", "er"], "fr": ["eau", "ou", "é"],
             "es": ["ción", "os", "é"]}
    rows = [(i, " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(40)), name)
            for i in range(400) for name in [list(parts)[i % 4]]] + [(900, "12 !", None), (901, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = language.in_fold(4, 2)
    model = language.fit_languages(docs.where(~held_out))
    found = {r["doc_id"]: r for r in language.identify_languages(docs.where(held_out | F.expr(
        "doc_id >= 900")), model).collect()}
    assert np.mean([found[i]["lang_pred"] == n for i, _, n in rows[:400] if i in found]) > 0.95
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"


def test_fingerprint_likeness_follows_weighted_jaccard(docs, texts):
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[4]["fingerprint"] == found[5]["fingerprint"]
    assert found[5]["near_next"] == 1.0 and found[0]["fingerprint"] == ""
    for i in (7, 9, 11):
        assert 0.3 < found[i]["near_edited"] < 0.75


def test_scores_prefer_text_like_the_corpus(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta"]
    rows = [(i, prose(rng, words, 50)) for i in range(200)] + [(900, "qzx vkj wqy " * 16), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in lmscore.score_documents(docs, F.expr("doc_id % 7 = 2 or doc_id = 900")
                                                             ).collect()}
    assert found[2]["bits_per_byte"] < 1 < found[900]["bits_per_byte"]
    assert found[2]["n_tokens"] == found[2]["n_known"] == 51 and found[901]["n_tokens"] == 1


def test_scores_of_rows_without_or_with_the_same_id(spark):
    rows = [(None, "alpha beta"), (None, "gamma"), (1, "delta"), (1, "delta"), (2, "alpha")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lmscore.score_documents(docs, F.lit(False)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 2), (0, 3), (1, 2), (1, 2), (2, 2)]


def test_long_threads_keep_their_depth(spark):
    # Made-up mails: 21 messages that each quote the one before, and a short thread.
    mails = [(i, f"Part {i}" + (f"\n> Part {i - 1}" if i else "")) for i in range(21)]
    mails += [(30, "Lunch?"), (31, "Sure\n> Lunch?")]
    found = {r["message_id"]: (r["conversation_id"], r["depth"]) for r in quotations.thread_messages(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert found == {i: (0, i) for i in range(21)} | {30: (30, 0), 31: (30, 1)}


def test_quotations_become_threads(spark):
    # Made-up mails: 2 answers 1, 3 answers 2 and repeats its quotation, 4 quotes nobody.
    mails = [(1, "Shall we meet?\nAt noon?"), (2, "Yes.\n> Shall we meet?\n> At  noon?"),
             (3, "Fine\n> yes.\n>> Shall we meet?"), (4, "> unknown words\nHello"), (5, None)]
    found = {r["message_id"]: r for r in quotations.thread_messages(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert [found[i]["reply_to"] for i in range(1, 6)] == [None, 1, 2, None, None]
    assert [found[i]["conversation_id"] for i in range(1, 6)] == [1, 1, 1, 4, 5]
    assert found[3]["depth"] == 2 and found[2]["text"] == "Yes."


def test_equal_answers_stay_in_their_conversations(spark, monkeypatch):
    # Made-up mails: "Yes." answers two questions, and a copy of the first exchange follows later.
    mails = [(1, "Tea?"), (2, "Yes.\n> Tea?"), (3, "Rain?"), (4, "Yes.\n> Rain?"),
             (5, "With milk?\n> Yes.\n>> Tea?"), (6, "Take a coat\n> Yes.\n>> Rain?"),
             (7, "Tea?"), (8, "Yes.\n> Tea?"), (9, "Sugar?\n> Yes.\n>> Tea?"), (10, "Good\n> yes.")]
    messages = spark.createDataFrame(mails, "message_id long, text string")
    for bits in (12, 1):
        monkeypatch.setattr(quotations, "RANGE_BITS", bits)
        found = {r["message_id"]: r["reply_to"] for r in quotations.thread_messages(messages).collect()}
        assert [found[i] for i in range(1, 11)] == [None, 1, None, 3, 2, 4, None, 7, 8, 8]


def test_deep_quotations_tell_conversations_apart(spark):
    # Made-up mails: two conversations that differ in their first message only.
    def conversation(first, question):
        said = [question, "Yes.", "Sure?", "Yes, sure.", "Fine."]
        return [(first + i, "\n".join([said[i]] + [">" * k + " " + said[i - k] for k in range(1, i + 1)]))
                for i in range(5)]

    mails = conversation(1, "Tea?") + conversation(11, "Rain?") + [
        (20, "Bye\n> Fine.\n>> Yes, sure.\n>>> Sure?\n>>>> Yes.\n>>>>> Tea?"),
        (21, "Bye\n> Sure?\n>> Yes.\n>>> Tea?"), (22, "\n".join(">" * k + " deep" for k in range(1, 300)))]
    found = {r["message_id"]: r["reply_to"] for r in quotations.thread_messages(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert found == {i: i - 1 if i not in (1, 11) else None for i in [*range(1, 6), *range(11, 16)]} | {
        20: 5, 21: 3, 22: None}


def test_far_off_ids_leave_ranges_even(spark):
    ids = [*range(3000), *range(10 ** 9, 10 ** 9 + 1000), 2 ** 63 - 1, -2 ** 63]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids] + [(None, "none")], "doc_id long, text string")
    dealt = fingerprints.in_ranges(docs, rows=100)
    assert dealt.where("not guest").count() == len(ids) + 1
    assert dealt.where("not guest").groupBy("range").count().agg(F.max("count")).first()[0] <= 200
    after = {r["doc_id"]: r["next_text"] for r in dealt.where("not guest").collect()}
    down = sorted(ids, reverse=True)
    assert after == {a: f"text {b}" for a, b in zip(down, down[1:])} | {
        down[-1]: "none", None: f"text {down[0]}"}


@pytest.mark.parametrize("work", [
    lambda d: mixing.mix_documents(d), lambda d: neardup.near_duplicates(d),
    lambda d: substrings.drop_repeated_words(d), lambda d: substrings.drop_repeated_bytes(d),
    lambda d: fingerprints.fingerprint_documents(d),
    lambda d: quotations.thread_messages(d.withColumnRenamed("doc_id", "message_id")),
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)),
    lambda d: lmscore.score_documents(d, F.lit(False)),
    lambda d: language.identify_languages(d, language.fit_languages(d.withColumn("lang", F.lit("en")))),
])
def test_empty_tables_give_empty_results(docs, work):
    assert work(docs.where("doc_id < 0")).count() == 0


def test_texts_without_repeated_bytes_are_returned(spark, scratch):
    rng = random.Random(6)
    shared, own = ["".join(rng.choices("abcdefgh ", k=n)) for n in (600, 300)]
    rows = [(1, shared + own), (2, own[::-1] + shared), (3, "é" * 10), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.drop_repeated_bytes(spark, scratch).collect()}
    assert {d: r["text"] for d, r in found.items()} == {1: own, 2: own[::-1], 3: "é" * 10, 4: ""}
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in found.values())


def test_hashing_words_takes_little_memory():
    text = "one three " * 200_000
    words = TextBlock(pa.array([text, "", "z" * 10_000], pa.large_string())).find_words()
    expected = span_hashes(byte_codes(words.data), words.starts, words.ends)
    tracemalloc.start()
    got = words.hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got == expected).all()
    assert peak < 8 * len(text)
