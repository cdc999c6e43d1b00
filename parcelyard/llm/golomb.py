"""Golomb-Rice coding of sorted fingerprints, and their exchange between partitions.

Rows that hold many fingerprints each ask which of them also occur in other
rows.  Every row sends its distinct fingerprints, sorted and compressed, to
the owners of their value ranges.  An owner answers with one bit per
fingerprint.  A fingerprint goes out once per row however often it occurs
there, so a very frequent one burdens no owner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.textarrays import release_memory

PER_OWNER = 2_000_000


def encode(values: np.ndarray) -> tuple[int, bytes]:
    """Compress sorted distinct 64-bit values; returns (remainder bits, data).

    Gaps are split into a unary quotient and a remainder of fixed width near
    the mean gap, kept in two consecutive streams.
    """
    if not len(values):
        return 0, b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1]) // len(values)).bit_length()
    width = min(63, max(0, width - 1))
    ones = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    unary[ones] = 1
    bits = np.empty((len(values), width), dtype=np.uint8)
    for k in range(width):
        bits[:, k] = (gaps >> np.uint64(k)) & np.uint64(1)
    return width, np.packbits(unary).tobytes() + np.packbits(bits.ravel()).tobytes()


def decode(count: int, width: int, data: bytes) -> np.ndarray:
    """Inverse of ``encode`` for ``count`` values."""
    if not count:
        return np.zeros(0, dtype=np.uint64)
    tail = (count * width + 7) // 8
    raw = np.frombuffer(data, dtype=np.uint8)
    ones = np.flatnonzero(np.unpackbits(raw[:len(raw) - tail]))[:count]
    gaps = (np.diff(ones, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(raw[len(raw) - tail:])[:count * width].reshape(count, width)
    for k in range(width):
        gaps |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64)


def found_elsewhere(senders: DataFrame, per_owner: int = PER_OWNER) -> DataFrame:
    """Which fingerprints of each row occur in other rows too.

    ``senders`` is a written table with ``sender`` (unique text), ``prints``
    (sorted distinct 64-bit integers as bytes) and ``n_prints``.  Returns
    ``sender`` and ``answers``, an array of (owner, bits) whose bits, in owner
    order, follow the order of ``prints``.  Rows without fingerprints get no
    answer.
    """
    total = senders.agg(F.sum("n_prints")).first()[0] or 0
    owners = max(1, -(-total // per_owner))
    edges = np.array([(k << 64) // owners for k in range(1, owners)], dtype=np.uint64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sender, data in zip(batch["sender"], batch["prints"]):
                prints = np.frombuffer(data, dtype=np.uint64)
                cuts = [0, *np.searchsorted(prints, edges).tolist(), len(prints)]
                out = []
                for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        low = edges[owner - 1] if owner else np.uint64(0)
                        out.append((owner, sender, b - a, *encode(prints[a:b] - low)))
                yield pd.DataFrame(out, columns=["owner", "sender", "n", "width", "data"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        lists = [decode(n, w, d) for n, w, d in zip(messages["n"], messages["width"], messages["data"])]
        every = np.concatenate(lists)
        every.sort()
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        bits = []
        for prints in lists:
            at = np.searchsorted(shared, prints)
            at[at == len(shared)] = 0
            hit = shared[at] == prints if len(shared) else np.zeros(len(prints), dtype=bool)
            bits.append(np.packbits(hit).tobytes())
        del lists, every, shared, prints, at, hit
        release_memory()
        return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "n": messages["n"], "bits": bits})

    sent = senders.select("sender", "prints").mapInPandas(send, "owner int, sender string, n int, width int, data binary")
    replies = sent.groupBy("owner").applyInPandas(answer, "sender string, owner int, n int, bits binary")
    return replies.groupBy("sender").agg(F.array_sort(F.collect_list(F.struct("owner", "n", "bits"))).alias("answers"))


def joined_bits(answers: list) -> np.ndarray:
    """The answers to one row as one boolean array in the order of its fingerprints."""
    if answers is None or not len(answers):
        return np.zeros(0, dtype=bool)
    return np.concatenate([np.unpackbits(np.frombuffer(x["bits"], dtype=np.uint8))[:x["n"]] for x in answers]).astype(bool)


SLOTS = 1 << 23


def slot_bits(ids: DataFrame, column: str, slots: int = SLOTS, hashed: bool = True) -> np.ndarray:
    """A bit set of fixed size (1 MB by default) that holds a hash of every id.

    It lets a later scan pass over most other rows early.  Some of them pass
    it, so what follows must still compare ids or texts.
    Without ``hashed`` the column holds the places themselves.
    """
    slot = (slot_of(column, slots) if hashed else F.col(column)) + 1  # Spark's bitmap functions count from 1
    parts = (ids.select(slot.alias("slot"))
             .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    out = np.zeros(slots, dtype=bool)
    for part in parts:
        bits = np.unpackbits(np.frombuffer(bytes(part["bits"]), dtype=np.uint8), bitorder="little")
        first = (part["bucket"] - 1) * len(bits)
        out[first:first + len(bits)] |= bits[:max(0, slots - first)].astype(bool)
    return np.packbits(out)


def slot_of(column: str, slots: int = SLOTS) -> Column:
    """Place of an id in the bit set, from 0."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(slots))
