"""Byte-level BPE: encode texts by ranked merges, and decode ids again.

Each distinct word is split into bytes, and the adjacent pair of lowest rank
is merged until no pair has a rank.  The rank map travels with the job, so
texts are encoded where they are read and never shuffled.  Decoding joins the
bytes of every id.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.pretokens import PieceIds
from parcelyard.llm.textarrays import slices

SLICE_CHARS = 500_000
LONG_WORD = 64
STEP_WORDS = 50_000
NO_RANK = np.iinfo(np.int32).max


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word of any length: the first pair of lowest rank is merged, again and again."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[word[k:k + 2]], k, k + 2) for k in range(size - 1) if word[k:k + 2] in ranks]
    heapq.heapify(pairs)
    alive = [True] * size

    def offer(k: int) -> None:
        if k >= 0 and end[k] < size and (rank := ranks.get(word[k:end[end[k]]])) is not None:
            heapq.heappush(pairs, (rank, k, end[end[k]]))

    while pairs:
        _, k, stop = heapq.heappop(pairs)
        if not alive[k] or end[k] == size or end[end[k]] != stop:
            continue  # one of the two has been merged meanwhile
        alive[end[k]] = False
        end[k] = stop
        if stop < size:
            before[stop] = k
        offer(k)
        offer(before[k])
    return [ranks[word[k:end[k]]] for k in range(size) if alive[k]]


class WordMerger:
    """The merges of ``merge_word`` for many words at once.

    Every step merges one pair in each word that still has one, so the number
    of steps is that of the longest word.  Words over ``LONG_WORD`` bytes are
    merged one by one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)], dtype=np.int32)
        pairs = {ranks[piece[:k]] << 32 | ranks[piece[k:]]: rank for piece, rank in ranks.items()
                 for k in range(1, len(piece)) if piece[:k] in ranks and piece[k:] in ranks}
        order = sorted(pairs)
        self.pairs = np.array([*order, np.iinfo(np.int64).max])
        self.merged = np.array([*map(pairs.get, order), NO_RANK], dtype=np.int32)

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        ids = [[self.ranks[w]] if w in self.ranks else merge_word(w, self.ranks) if len(w) > LONG_WORD else None for w in words]
        short = [k for k, found in enumerate(ids) if found is None]
        for first in range(0, len(short), STEP_WORDS):
            part = short[first:first + STEP_WORDS]
            for k, found in zip(part, self._merge([words[k] for k in part])):
                ids[k] = found
        return ids

    def _rank(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that start at these places."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at].astype(np.int64) << 32 | ids[after]
        found = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[found] == pair) & (word[at] == word[after]) & (after > at), self.merged[found], NO_RANK)

    def _merge(self, words: list[bytes]) -> list[list[int]]:
        ids = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        rank = self._rank(ids, word, np.arange(len(ids)))
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            left = least < NO_RANK
            done.append((word[~left], ids[~left]))
            ids, word, rank, least = ids[left], word[left], rank[left], least[left]
            lowest = np.flatnonzero(rank == least)
            at = lowest[np.diff(word[lowest], prepend=-1) > 0]
            ids[at] = rank[at]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            ids, word, rank = ids[kept], word[kept], rank[kept]
            at = at - np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self._rank(ids, word, changed)
        word, ids = (np.concatenate(column) for column in zip(*done))
        flat = ids[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    """Rank of every piece, from lines of base64 text and rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=1)
def _coder(rank_file: bytes) -> PieceIds:
    """The encoder of words."""
    merge = WordMerger(_ranks(rank_file))
    return PieceIds(lambda words: merge([w.encode() for w in words]))


@lru_cache(maxsize=1)
def _pieces(rank_file: bytes) -> list[bytes]:
    """The bytes of every id, which is all that decoding needs."""
    ranks = _ranks(rank_file)
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return pieces


def _read(rank_file: str) -> bytes:
    """The file's content, read where the job is built and sent to the executors."""
    with open(rank_file, "rb") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    words = _coder(content)
    for batch in batches:
        for first, part in slices(pc.fill_null(batch["text"], ""), SLICE_CHARS):
            rows = words.encode(part)
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(part)), ids], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(content)
    for batch in batches:
        ends = batch["ids"].offsets.to_numpy()
        ids = batch["ids"].values.to_numpy(zero_copy_only=False).astype("<u4")
        rows = [ids[a:b] for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([len(r) for r in rows], pa.int64()),
            pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in rows], pa.string()),
            pa.array([b"".join([pieces[i] for i in r.tolist()]) for r in rows], pa.binary())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded"])


DECODED = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded binary"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every ``text``; a null text has none."""
    content = _read(rank_file)
    return _texts(docs).mapInArrow(lambda batches: _encoded(batches, content), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded``, the bytes that the ids stand for."""
    content = _read(rank_file)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, content), DECODED)


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every ``text`` and decode its ids again, in one pass.

    Returns ``doc_id``, ``n_tokens`` and the SHA-256 of the packed ids and of
    the decoded bytes.  Null texts count as empty; other columns are ignored.
    Repeated rows are coded like any other, and an empty table gives an empty
    result.
    """
    content = _read(rank_file)
    coded = _texts(docs).mapInArrow(lambda batches: _decoded(_encoded(batches, content), content), DECODED)
    return coded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
