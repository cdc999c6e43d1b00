"""Token ids of a corpus as ORC files.

Rows lie in ascending ``doc_id`` order.  ORC stores the ids as run-length
encoded integers in stripes that are read in parallel; row indexes and a
Bloom filter on ``doc_id`` let a reader skip stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelyard.llm.pretokens import PieceIds
from parcelyard.llm.textarrays import Texts, slices

SLICE_CHARS = 2_000_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tuple[Tokenizer, list[str], PieceIds]:
    tokenizer = Tokenizer.from_str(definition)

    def encode(words: list[str]) -> list[list[int]]:
        ids = []
        for k in range(0, len(words), 2000):  # the library's results are large, so only a few are held
            ids += [x.ids for x in tokenizer.encode_batch_fast(words[k:k + 2000], add_special_tokens=False)]
        return ids

    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()], PieceIds(encode)


def _rows(definition: str, part: Texts) -> list[np.ndarray]:
    """The ids of each text."""
    tokenizer, special, pieces = _tokenizer(definition)
    rows = pieces.encode(part)
    for s in special:  # the library cuts these out before it splits
        if s in part.text:
            for k, (a, b) in enumerate(zip(part.offsets, part.offsets[1:])):
                if s in part.text[a:b]:
                    rows[k] = np.array(tokenizer.encode(part.text[a:b], add_special_tokens=False).ids, dtype=np.int32)
    return rows


def _encode(definition: str, end_id: int, texts: pa.Array) -> pa.Array:
    """Ids of each text with the end id."""
    end = np.array([end_id], dtype=np.int32)
    rows = [np.concatenate([row, end]) for _, part in slices(texts, SLICE_CHARS) for row in _rows(definition, part)]
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], pa.int32()))


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every ``text`` and write ``doc_id`` and ``ids`` as ORC under ``path``.

    Byte-level tokenisers of the tokenizers library are supported; their
    special strings inside a text are handled as the library does by default.
    ``end_id`` closes each document.  Null texts count as empty, and rows with
    a null ``doc_id`` come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                rows = batch.slice(k, 1000)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], _encode(definition, end_id, pc.fill_null(rows["text"], ""))], names=["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Texts are ordered before they are encoded: the order then needs no second run of the tokeniser.
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, "doc_id bigint, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.compress", "ZSTD").orc(path))


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus's sequence of ids, from its files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["file"], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "file", "n_tokens", "ids_crc32"])

    stored = spark.read.schema("doc_id bigint, ids array<int>").orc(path)
    rows = stored.select("doc_id", "ids", F.col("_metadata.file_name").alias("file")).mapInArrow(
        measure, "doc_id bigint, file string, n_tokens bigint, ids_crc32 bigint")
    # Each file holds one range of ids, so the ids before a file follow from one total per file.
    earlier = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens"))
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("n_tokens").over(within)).join(files, "file")
    return rows.select("doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
