"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and works on what the stage before kept;
``run`` writes each result as Parquet and reads it back for the next one, so a lost
executor never sets the pipeline back by more than a stage.

Documents without text, or with an empty one, leave with the first stage; of repeated
texts the one with the smallest doc_id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import mixing, neardup, packing, quality, substrings
from reelrank.llm.queries import documents, tokenizer_path
from reelrank.sources.sinks import store_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judges = quality.fit_judges(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge_documents(docs, judges, keep_columns=True)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    groups = neardup.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop passages that an earlier document has, and documents left without text."""
    kept = substrings.drop_repeated_words(docs).where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share."""
    mixed = mixing.mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
