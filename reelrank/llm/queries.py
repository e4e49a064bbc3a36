"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (fingerprints, language, lmscore, mixing, neardup, packing, phrases,
                          quality, substrings, tokenfiles, whitening)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_path()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture by source weight takes of every document."""
    return mixing.mix_sizes(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document, learned from the labelled ones."""
    docs = documents(spark, data_dir)
    judges = quality.fit_judges(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge_documents(docs, judges)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = documents(spark, data_dir)
    held_out = language.in_fold(4, 2)
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, on two-word shingles."""
    found = neardup.near_duplicates(documents(spark, data_dir), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edit and a neighbour."""
    return fingerprints.fingerprint_documents(documents(spark, data_dir))


def drop_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that repeat."""
    found = substrings.drop_repeated_bytes(documents(spark, data_dir))
    # A cut can split a character; its stray bytes are replaced in the text.
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def drop_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return substrings.drop_repeated_words(documents(spark, data_dir), measure=True)


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six of seven folds."""
    return lmscore.score_documents(documents(spark, data_dir), language.in_fold(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight leading principal components, scaled to variance one."""
    return whitening.whiten_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list where each lies, read back from the files."""
    return tokenfiles.token_index(spark, tokenfiles.write_token_files(
        documents(spark, data_dir), tokenizer_path()))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of every language."""
    return phrases.mine_phrases(documents(spark, data_dir))
