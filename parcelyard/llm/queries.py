"""Corpus jobs by name: each reads tables under a folder and returns a DataFrame.

Tokenizer files lie in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.llm import (
    alignment, byte_bpe, exact_dedup, hilbert, line_crf, mixing, ngram_join, passage_dedup, quality_rules, token_counts, token_orc, whitening, window_sort,
)
from parcelyard.session import new_run_folder


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and quality-rule verdict of every document."""
    return quality_rules.apply_rules(documents(spark, source_dir))


def curve_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a curve over language, source and length."""
    shards = hilbert.assign_shards(documents(spark, source_dir), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.Mixture(documents(spark, source_dir)).taken()


def linked_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its component of texts that share 85% of their four-word shingles."""
    return ngram_join.similar_texts(documents(spark, source_dir), words=4, percent=85)


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token ids of every document and their way back, as checksums."""
    return byte_bpe.encode_and_decode(documents(spark, source_dir), tokenizer("byte_bpe_multi_50k.tiktoken"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that share passages with others, and which copies to remove."""
    return passage_dedup.repeated_passages(documents(spark, source_dir))


def piece_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per document for the SentencePiece model, and which exceed 4,096."""
    return token_counts.count_tokens(documents(spark, source_dir), tokenizer("piece_bpe_32k.model"), limit=4096)


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document from a field over its lines."""
    docs = documents(spark, source_dir)
    chain = line_crf.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return line_crf.score(docs, chain, threshold=0.7)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all token ids as ORC and report each document's place from the files."""
    path = new_run_folder(spark, "token_files")
    token_orc.write_token_ids(documents(spark, source_dir), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_orc.read_positions(spark, path)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact_dedup.find_copies(documents(spark, source_dir))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones."""
    return whitening.whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"), count=4)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model line up in every document."""
    aligned = alignment.Alignment(documents(spark, source_dir), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    return aligned.documents().withColumnRenamed("groups", "groups_sha256")


def without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document that strings of 50 bytes from earlier documents cover, and a checksum of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, part: total + part["stop"] - part["start"])
    return window_sort.without_repeats(documents(spark, source_dir), length=50).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
