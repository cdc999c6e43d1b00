"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept.  All but the last
return documents with their columns; the last returns token ids as checksums
with their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.llm import byte_bpe, exact_dedup, line_crf, mixing, ngram_join
from parcelyard.llm.queries import tokenizer
from parcelyard.llm.tables import saved


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the line classifier rejects; without labels of both kinds, there is none, and all stay."""
    chain = line_crf.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs if chain is None else line_crf.keep_good(docs, chain)


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most of their shingles."""
    return ngram_join.keep_one(docs, words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or cut sources to their target weights."""
    return mixing.Mixture(docs).documents()


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return byte_bpe.encode_and_decode(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("byte-level tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents under ``source_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, source_dir)
