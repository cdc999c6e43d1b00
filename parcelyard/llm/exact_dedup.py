"""Exact duplicates by an exchange of compressed fingerprints.

Each slice of the input sends its sorted fingerprints, Golomb coded, to the
owners of their ranges and learns which of them occur elsewhere.  Only rows
with such a fingerprint are then grouped by their text itself, so equality
rests on bytes and unique texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.golomb import found_elsewhere, joined_bits, slot_bits, slot_of
from parcelyard.llm.tables import saved




def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch: ids and digests of its texts, and their distinct fingerprints."""
    for number, batch in enumerate(batches):
        texts = pc.ascii_lower(pc.fill_null(batch["text"], ""))
        digests = b"".join(hashlib.sha256(x.as_buffer()).digest() for x in texts)
        prints, counts = np.unique(np.frombuffer(digests, dtype=np.uint64)[::4], return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "sender": [f"{TaskContext.get().partitionId()}-{number}"],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "digests": [digests],
            "prints": [prints.tobytes()],
            "repeated": [np.packbits(counts > 1).tobytes()],
            "n_prints": pa.array([len(prints)], pa.int64()),
        }, schema=_SENDER_ARROW)


_SENDER_ARROW = pa.schema([("sender", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("digests", pa.binary()),
                           ("prints", pa.binary()), ("repeated", pa.binary()), ("n_prints", pa.int64())])
_SENDER = ("sender string, doc_ids array<bigint>, digests binary, prints binary, repeated binary, n_prints bigint")


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Back to one row per text, with the verdict of the exchange."""
    for batch in batches:
        for ids, digests, prints, repeated, answers in zip(
                batch["doc_ids"], batch["digests"], batch["prints"], batch["repeated"], batch["answers"]):
            prints = np.frombuffer(prints, dtype=np.uint64)
            shared = np.unpackbits(np.frombuffer(repeated, dtype=np.uint8))[:len(prints)].astype(bool) | joined_bits(answers)
            own = np.frombuffer(digests, dtype=np.uint64)[::4]
            text = digests.hex()
            yield pd.DataFrame({
                "doc_id": pd.array(list(ids), dtype="Int64"),
                "text_sha256": [text[k:k + 64] for k in range(0, len(text), 64)],
                "suspect": shared[np.searchsorted(prints, own)],
            })


def find_copies(docs: DataFrame) -> DataFrame:
    """Group rows whose ``text`` is equal after lower-casing A-Z.

    Needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256`` of
    the lower-cased text.

    - A null text counts as an empty one, and empty texts are copies of each other.
    - Rows that repeat a ``doc_id`` count separately in ``group_size`` and
      share one verdict.
    - A null ``doc_id`` is kept only where its whole group has none.
    - An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    senders = saved(docs.mapInArrow(_fingerprints, _SENDER), "fingerprints")
    answers = found_elsewhere(senders)
    rows = saved(senders.join(answers, "sender", "left").mapInPandas(
        _rows, "doc_id bigint, text_sha256 string, suspect boolean"), "rows")

    suspects = slot_bits(rows.where("suspect").select("doc_id"), "doc_id")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(suspects).astype(bool)
        for batch in batches:
            chosen = batch.filter(pa.array(bits[batch["slot"].to_numpy(zero_copy_only=False)]))
            yield pa.RecordBatch.from_arrays(
                [chosen["doc_id"], pc.ascii_lower(pc.fill_null(chosen["text"], ""))], names=["doc_id", "text"])

    # Equal texts meet here as grouping keys, combined in each task before the shuffle.
    groups = (docs.withColumn("slot", slot_of("doc_id")).mapInArrow(marked, "doc_id bigint, text string")
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    copies = rows.where("suspect").join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), "text_sha256")
    single = rows.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256")
    return copies.unionByName(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The largest ``doc_id`` stays, as in ``find_copies``.  Rows are told apart
    by a number of their own, so ids may repeat or be null.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = find_copies(rows.select(F.col("_row").alias("doc_id"), "text")).where("group_size > 1")
    copies = saved(groups.select(F.col("doc_id").alias("_row"), "keep_id").join(rows.select("_row", "doc_id"), "_row"), "copies")
    kept = copies.groupBy("keep_id").agg(F.max(F.struct("doc_id", "_row")).alias("best")).select(F.col("best._row").alias("_row"))
    return rows.join(copies.join(kept, "_row", "left_anti"), "_row", "left_anti").drop("_row")
