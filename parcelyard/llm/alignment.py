"""Align the tokens of two tokenisers over a corpus.

Both cut the same bytes, so places where tokens of both end divide a text into
groups, and tokens within a group belong together.  Rows are grouped by their
full text, each distinct text is tokenised and aligned once, and its pairs
count once for every copy.

Neither tokeniser merges across a place where both start anew at a space.
Parts between such places repeat often, and each is aligned once per task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelyard.llm.pretokens import byte_level_starts, distinct, space_led_starts
from parcelyard.llm.tables import saved
from parcelyard.llm.textarrays import Texts, places, slices

SPACE = "▁"
KEPT_PARTS = 150_000
SLICE_CHARS = 1_000_000


def _byte_signs() -> dict[int, int]:
    """The byte behind each sign of a byte-level vocabulary: visible Latin-1 signs stand for themselves, signs from 256 on for the rest in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {256 + k: b for k, b in enumerate(rest)}


class _Parts:
    """Aligned parts of texts: tokens on both sides, groups as text, and linked id pairs and their numbers as bytes."""

    def __init__(self, a_definition: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
        self.a = Tokenizer.from_str(a_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        signs = _byte_signs()
        self.a_bytes = [self._level(self.a.id_to_token(k), signs) for k in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace(SPACE, " ").encode()
                        for k in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(x) for x in side], dtype=np.int64) for side in (self.a_bytes, self.b_bytes))
        # Every id as text, within a list and at its end.
        self.a_text, self.b_text = ([np.array([f"{k}{mark}" for k in range(len(side))], dtype=object) for mark in marks]
                                    for side, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")))
        # The model drops a text's first space, so one at the end is taken from behind a word.
        self.last_space = self.b.encode("a ")[len(self.b.encode("a")):]
        self.known: dict[str, tuple | None] = {}

    @staticmethod
    def _level(token: str | None, signs: dict[int, int]) -> bytes:
        return bytes(signs[ord(c)] for c in token) if token and all(ord(c) in signs for c in token) else b""

    def learn(self, parts: list[str]) -> None:
        """Align new parts; one that a tokeniser doesn't give back byte for byte gets None."""
        if len(self.known) > KEPT_PARTS:  # parts that came up again are likely to do so once more
            self.known = {p: self.known[p] for p in parts if p in self.known}
        new = [p for p in parts if p not in self.known]
        for k in range(0, len(new), 5000):  # the libraries' results are large
            some = new[k:k + 5000]
            left = [x.ids for x in self.a.encode_batch_fast(some, add_special_tokens=False)]
            right = [self.last_space if p == " " else ids for p, ids in zip(some, self.b.encode([p[1:] for p in some], num_threads=1))]
            fine = self._exact(some, left, right)
            self.known.update((p, None) for p, ok in zip(some, fine) if not ok)
            rows = [row for row, ok in zip(zip(some, left, right), fine) if ok]
            if rows:
                self._align(*zip(*rows))

    def _exact(self, parts: list[str], left: list[list[int]], right: list[list[int]]) -> list[bool]:
        """Which parts both sides give back byte for byte."""
        whole = [part.encode() for part in parts]
        fine = [True] * len(parts)
        for side, known in ((left, self.a_bytes), (right, self.b_bytes)):
            given = [b"".join([known[x] for x in ids]) for ids in side]
            if given != whole:
                fine = [ok and x == y for ok, x, y in zip(fine, given, whole)]
        return fine

    def _align(self, parts: tuple[str], left: tuple[list[int]], right: tuple[list[int]]) -> None:
        """Cut all parts at once where tokens of both sides end."""
        n_a, n_b = (np.array([len(x) for x in side]) for side in (left, right))
        a, b = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in (left, right))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        # A group's text is its A tokens, then its B tokens.
        words = np.empty(len(a) + len(b), dtype=object)
        for ids, group, text, at in ((a, a_group, self.a_text, np.searchsorted(b_group, a_group)),
                                     (b, b_group, self.b_text, np.searchsorted(a_group, b_group, side="right"))):
            last = np.append(group[1:] != group[:-1], True)
            words[at + np.arange(len(ids))] = np.where(last, text[1][ids], text[0][ids])
        words = words.tolist()
        # Ids that a group repeats are paired once, with their number.
        (x, x_times), (y, y_times) = (np.unique(group << 32 | ids, return_counts=True) for group, ids in ((a_group, a), (b_group, b)))
        partners = np.bincount(y >> 32, minlength=len(cuts))
        size = partners[x >> 32]
        other = places((np.cumsum(partners) - partners)[x >> 32], size)
        pairs = (np.repeat((x & 0xFFFFFFFF) << 32, size) | y[other] & 0xFFFFFFFF).tobytes()
        times = (np.repeat(x_times, size) * y_times[other]).tobytes()
        part_end = np.searchsorted(cuts, a_end[np.cumsum(n_a) - 1]) + 1  # groups up to the end of each part
        pair_end = (8 * np.searchsorted(np.repeat(x >> 32, size), part_end)).tolist()  # eight bytes each
        word_end, n_groups = np.cumsum(n_a + n_b).tolist(), np.diff(part_end, prepend=0).tolist()
        rows = zip(parts, n_a.tolist(), n_b.tolist(), n_groups, [0, *word_end], word_end, [0, *pair_end], pair_end)
        for part, i, j, groups, w, w_end, p, p_end in rows:
            self.known[part] = (i, j, groups, "".join(words[w:w_end])[:-1], pairs[p:p_end], times[p:p_end])


@lru_cache(maxsize=1)
def _parts(a_definition: str, b_model: bytes) -> _Parts:
    return _Parts(a_definition, b_model)


_NONE = (0, 0, 0, "", b"", b"")

_BLOCK = pa.schema([
    ("block", pa.string()), ("keys", pa.list_(pa.string())), ("groups", pa.list_(pa.string())), ("counts", pa.binary()),
    ("parts", pa.binary()), ("bounds", pa.binary()), ("which", pa.binary()), ("times", pa.binary()), ("sizes", pa.binary()),
    ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))])
_BLOCK_SQL = ("block string, keys array<string>, groups array<string>, counts binary, parts binary, bounds binary, which binary, "
              "times binary, sizes binary, pairs array<bigint>, documents array<bigint>")


def _narrow(x: np.ndarray) -> bytes:
    """Whole numbers in two bytes each where they fit, else in four, behind a sign that says which."""
    return b"2" + x.astype("<u2").tobytes() if not len(x) or x.max() < 1 << 16 else b"4" + x.astype("<u4").tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data[1:], dtype="<u" + chr(data[0])).astype(np.int64)


def _within(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds])


def _aligned(part: Texts, copies: np.ndarray, known: _Parts, whole_groups: bool) -> dict:
    """One slice of distinct texts, each with a space before it."""
    starts = np.intersect1d(byte_level_starts(part), space_led_starts(part), assume_unique=True)
    words, number = distinct(part, starts)
    known.learn(words)
    found = [known.known[w] for w in words]
    fine = np.array([f is not None for f in found])
    found = [f or _NONE for f in found]
    bounds = np.searchsorted(starts, part.offsets)
    good = _within(~fine[number], bounds) == 0
    counts = np.stack([np.where(good, _within(np.array([f[k] for f in found], dtype=np.int64)[number], bounds), 0) for k in range(3)])
    texts, keys, groups = [f[3] for f in found], [], []
    for ok, a, b, first, last in zip(good.tolist(), bounds.tolist(), bounds[1:].tolist(), part.offsets.tolist(), part.offsets[1:].tolist()):
        keys.append(hashlib.sha256(part.text[first + 1:last].encode()).hexdigest())
        joined = ";".join([texts[k] for k in number[a:b].tolist()]) if ok else ""
        groups.append(joined if whole_groups or not joined else hashlib.sha256(joined.encode()).hexdigest())
    # Parts of texts without tokens count for nothing.
    text = np.repeat(np.arange(len(part)), np.diff(bounds))
    number, text = number[good[text]], text[good[text]]
    bounds = np.searchsorted(text, np.arange(len(part) + 1))
    size = np.array([len(f[4]) for f in found], dtype=np.int64) // 8
    flat = np.frombuffer(b"".join([f[4] for f in found]), dtype=np.int64)
    pairs, which = np.unique(flat, return_inverse=True)
    # Each text holds a pair once, however often it occurs there.
    once = np.unique(text * len(words) + number)
    holder, held = once // max(len(words), 1), once % max(len(words), 1)
    begin = np.cumsum(size) - size
    holds = np.unique(np.repeat(holder, size[held]) * max(len(pairs), 1) + which[places(begin[held], size[held])])
    documents = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(documents, holds % max(len(pairs), 1), copies[holds // max(len(pairs), 1)])
    return {"keys": [keys], "groups": [groups], "counts": [counts.tobytes()], "parts": [_narrow(number)], "bounds": [bounds.astype(np.int64).tobytes()],
            "which": [_narrow(which)], "times": [b"".join([f[5] for f in found])],
            "sizes": [_narrow(size)], "pairs": [pairs], "documents": [documents]}


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back to one row per distinct text, once the corpus has counted its pairs."""
    for batch in batches:
        for row in batch.to_pylist():
            which, times, sizes = _wide(row["which"]), np.frombuffer(row["times"], dtype=np.int64), _wide(row["sizes"])
            number, bounds = _wide(row["parts"]), np.frombuffer(row["bounds"], dtype=np.int64)
            total, best = (np.zeros(len(row["pairs"]), dtype=np.int64) for _ in range(2))
            # Pairs that only texts without tokens hold have no total.
            at = np.searchsorted(np.array(row["pairs"], dtype=np.int64), row["known_pairs"] or [])
            total[at], best[at] = row["totals"] or [], row["best"] or []
            ends = np.concatenate([[0], np.cumsum(sizes)])
            n_links, n_best, count_sum = (_within(_within(times * x[which] if x is not None else times, ends)[number], bounds) for x in (None, best, total))
            n_a, n_b, n_groups = np.frombuffer(row["counts"], dtype=np.int64).reshape(3, -1)
            yield pa.RecordBatch.from_pydict({"key": row["keys"], "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "n_best": n_best,
                                              "count_sum": count_sum, "groups": row["groups"]})


class Alignment:
    """Tokens of a byte-level BPE (A) linked with those of a SentencePiece model (B).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A reads
    the text behind one space, as B does by itself; strings of special tokens
    are plain text.  Null and empty texts have no tokens, nor do texts that
    either tokeniser doesn't give back byte for byte.  Repeated rows count as
    documents of their own.  An empty table gives empty results.

    ``whole_groups`` keeps each text's groups, such as ``1,2|7;3|8,9``, instead
    of their SHA-256.
    """

    def __init__(self, docs: DataFrame, a_file: str, b_file: str, whole_groups: bool = False):
        with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
            definition, model = a.read(), b.read()
        self.docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        # Equal texts are combined in each task before they are shuffled.
        texts = self.docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, done = _parts(definition, model), 0
            for batch in batches:
                led = pc.binary_join_element_wise(" ", batch["text"], "")
                copies = batch["copies"].to_numpy(zero_copy_only=False)
                for first, part in slices(led, SLICE_CHARS):
                    row = _aligned(part, copies[first:first + len(part)], known, whole_groups)
                    yield pa.RecordBatch.from_pydict({"block": [f"{TaskContext.get().partitionId()}-{done}"]} | row, schema=_BLOCK)
                    done += 1

        self.blocks = saved(texts.mapInArrow(align, _BLOCK_SQL), "aligned")
        # Each block names each of its pairs once, so a frequent pair is no hot key.
        self.held = self.blocks.select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p")).select(
            "block", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents")).where("documents > 0")
        self.totals = saved(self.held.groupBy("pair").agg(F.sum("documents").alias("documents")), "pairs")

    def pairs(self) -> DataFrame:
        """``a``, ``b`` and the number of ``documents`` that hold these ids linked; ``best`` marks each ``a``'s most frequent ``b``, ties included."""
        a = F.shiftright("pair", 32)
        top = self.totals.groupBy(a.alias("a")).agg(F.max("documents").alias("top"))
        return self.totals.withColumn("a", a).join(top, "a").select(
            "pair", "a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents", (F.col("documents") == F.col("top")).alias("best"))

    def documents(self) -> DataFrame:
        """Per row ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, how many links are their A token's
        most frequent (``n_best``), the documents behind all links (``count_sum``) and ``groups``."""
        known = self.held.select("block", "pair").join(self.pairs().select("pair", "documents", "best"), "pair").groupBy("block").agg(
            F.array_sort(F.collect_list(F.struct("pair", "documents", "best"))).alias("k")).select(
            "block", F.col("k.pair").alias("known_pairs"), F.col("k.documents").alias("totals"), F.col("k.best").alias("best"))
        counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        measures = saved(self.blocks.drop("documents").join(known, "block", "left").mapInArrow(
            _measured, "key string, " + ", ".join(f"{c} bigint" for c in counts) + ", groups string"), "measures")
        rows = self.docs.select("doc_id", F.sha2("text", 256).alias("key"))
        return rows.join(measures, "key", "left").select(
            "doc_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.coalesce("groups", F.lit("")).alias("groups"))
