"""The pipeline as a chain: every stage works on what the one before kept."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from reelrank.sources.sinks import store_table


def test_stages_build_on_each_other(spark, monkeypatch, scratch):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    # Made-up odd rows: no text, an empty text, and a copy of every fifth document.
    odd = docs.where("doc_id < 2").withColumn("text", F.when(F.col("doc_id") == 1, "")).withColumn(
        "doc_id", F.col("doc_id") + 10 ** 6)
    copies = docs.where("doc_id % 5 = 0").withColumn("doc_id", F.col("doc_id") + 2 * 10 ** 6)
    docs.unionByName(odd).unionByName(copies).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    kept = {}

    def store(df, name):
        kept[name] = store_table(df, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "store_table", store)
    packed = corpus_pipeline.run(spark, scratch)
    tables = list(kept.values())
    assert list(kept) == [name.replace(" ", "_") for name, _ in corpus_pipeline.STAGES]
    assert all(t.columns == docs.columns for t in tables[:-1])
    ids = [{r[0] for r in t.select("doc_id").collect()} for t in tables]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:])) and ids[-1] == ids[-2] != set()
    assert any(i >= 2 * 10 ** 6 for i in ids[0]) and not any(i >= 10 ** 6 for i in ids[1])
    places = {}
    for r in packed.collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 4096
