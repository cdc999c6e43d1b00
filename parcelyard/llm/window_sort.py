"""Find and remove byte strings that repeat across documents.

Suffixes are sorted only as deep as the threshold, most significant digit
first.  Groups that are still equal at that depth are exactly the repeated
windows.

Three passes keep all but few suffixes out of the sort:

1. Neighbouring windows that share their least ``GRAM``-byte string form a cell.
   This string is the first digit.  Where no other text has it, the cell drops out.
2. Cells with a common first digit meet in one task.  Equal cells are settled at once.
3. The windows of the others are sorted by eight bytes at a time, and those
   that stand alone in a group leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.golomb import slot_bits
from parcelyard.llm.tables import saved
from parcelyard.llm.textarrays import hash_spans, places

GRAM = 16
SLICE_BYTES = 1_000_000
BUCKET_CELLS = 100_000
HOT_CELLS = 1_000_000
MOST_SLOTS = 1 << 27


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings, and where each string starts."""
    column = pa.concat_arrays([column.cast(pa.large_binary())])
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - width + reach], x[width - reach:])


def cells(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``length`` bytes that share their least ``GRAM``-byte string.

    Returns each run's text, first window, number of windows and the hash of that string.
    """
    size = np.maximum(np.diff(offsets) - length + 1, 0)
    windows = places(offsets[:-1], size)
    if not len(windows):
        return windows, windows, windows, np.zeros(0, np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    least = _least(hash_spans(data, at, at + GRAM), length - GRAM + 1)[windows]
    text = np.repeat(np.arange(len(size)), size)
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], windows[first], np.diff(first, append=len(windows)), least[first]


def _first_digits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first digit of each cell, from its bytes."""
    at = np.arange(len(data) - GRAM + 1)
    hashes = np.append(hash_spans(data, at, at + GRAM), np.uint64(0))
    return np.minimum.reduceat(hashes, np.stack([offsets[:-1], offsets[1:] - GRAM + 1], axis=1).ravel())[::2]


def _slices(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Cells of about ``SLICE_BYTES`` at a time, with their texts' rows in the batch."""
    upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + SLICE_BYTES, side="right")))
        data, offsets = _flat(batch["text"].slice(first, last - first))
        yield first, data, offsets, *cells(data, offsets, length)
        first = last


def _sort_windows(least_doc: np.ndarray, digit: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells and places of the windows that a smaller document has too, among cells that all differ."""
    size = np.diff(offsets) - length + 1
    at, cell = places(offsets[:-1], size), np.repeat(np.arange(len(size)), size)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | padded[k:k + len(data)]
    group, smallest = digit[cell], least_doc[cell]
    for depth in [*range(0, length - 7, 8), length - 8]:
        value = eight[at + depth]
        order = np.lexsort((value, group))
        at, cell, group, value = at[order], cell[order], group[order], value[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        first = np.flatnonzero(new)
        if not len(first):
            break
        doc, number = least_doc[cell], np.cumsum(new) - 1
        low, high = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
        stays = (low < high)[number]
        at, cell, group, smallest = at[stays], cell[stays], number[stays], low[number][stays]
    removed = least_doc[cell] > smallest
    return cell[removed], at[removed] - offsets[cell[removed]]


def _settle(length: int):
    """Parts to remove from the cells of one bucket."""
    def settle(table: pa.Table) -> pa.Table:
        doc, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
        codes = table["data"].combine_chunks().dictionary_encode()
        if isinstance(codes, pa.ChunkedArray):
            codes = codes.combine_chunks()
        which = codes.indices.to_numpy()
        data, offsets = _flat(codes.dictionary)
        order = np.lexsort((doc, which))
        owner = order[np.flatnonzero(np.diff(which[order], prepend=-1))]
        copy = np.flatnonzero(doc > doc[owner][which])
        rank = np.unique(_first_digits(data, offsets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(rank[2][rank[1]] > 1)
        size = np.diff(offsets)
        part = places(offsets[:-1][shared], size[shared])
        cell, at = _sort_windows(doc[owner][shared], rank[1][shared], data[part], np.concatenate([[0], np.cumsum(size[shared])]), length)
        # A window of a cell goes from every document with this cell, but copies go as a whole anyway.
        same = np.flatnonzero(doc == doc[owner][which])
        same = same[np.argsort(which[same], kind="stable")]
        begin, end = (np.searchsorted(which[same], shared[cell], side=s) for s in ("left", "right"))
        holder = same[places(begin, end - begin)]
        start = np.concatenate([place[copy], place[holder] + np.repeat(at, end - begin)])
        stop = np.concatenate([place[copy] + size[which[copy]], place[holder] + np.repeat(at, end - begin) + length])
        row = np.concatenate([copy, holder])
        # Overlapping parts of a cell become one.
        order = np.lexsort((start, row))
        row, start, stop = row[order], start[order], stop[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] > stop[:-1])
        first = np.flatnonzero(new)
        return pa.table({"doc_id": doc[row[first]], "print": table["print"].to_numpy()[row[first]], "start": start[first],
                         "stop": stop[np.append(first[1:], len(row)) - 1] if len(first) else stop})
    return settle


def repeated_parts(docs: DataFrame, length: int = 50, hot_cells: int = HOT_CELLS) -> DataFrame:
    """``doc_id``, ``print`` (a hash of the text), ``start`` and ``stop`` of byte strings that a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id``, ``text`` and ``print``.  Parts may overlap.
    """
    if length < GRAM + 8:
        raise ValueError(f"strings of under {GRAM + 8} bytes are not supported")
    docs = docs.where("doc_id is not null and text is not null")

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, text, _, _, least in _slices(batch, length):
                once = np.unique(np.stack([least, text.astype(np.uint64)]), axis=1)[0] if len(text) else least
                yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64))], names=["digit"])

    twice = saved(docs.select("text").mapInArrow(digits, "digit bigint").groupBy("digit").agg(F.count("*").alias("n")).where("n > 1"), "digits")
    distinct, total = twice.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Only a sieve before the shuffle: cells that pass it by chance find no copy later.
    slots = min(MOST_SLOTS, 1 << max(20, int(16 * distinct).bit_length()))
    marked = slot_bits(twice.select(F.col("digit").bitwiseAND(slots - 1).alias("slot")), "slot", slots, hashed=False)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets, text, first, count, least in _slices(batch, length):
                slot = (least & np.uint64(slots - 1)).astype(np.int64)
                chosen = np.flatnonzero(marked[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                text, first, count, least = text[chosen], first[chosen], count[chosen], least[chosen]
                size = count + length - 1
                strings = pa.Array.from_buffers(pa.binary(), len(size), [
                    None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.py_buffer(data[places(first, size)])])
                row = pa.array(text + begin)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(row), batch["print"].take(row), pa.array(first - offsets[text]), pa.array(least.view(np.int64)), strings],
                    names=["doc_id", "print", "place", "digit", "data"])

    found = docs.select("doc_id", "text", "print").mapInArrow(shared, "doc_id bigint, print bigint, place bigint, digit bigint, data binary")
    schema = "doc_id bigint, print bigint, start bigint, stop bigint"
    hot = twice.where(F.col("n") > hot_cells).select("digit")
    frequent = None
    if not hot.isEmpty():
        # Too many cells for one task: their windows are grouped as rows, combined in each task before the shuffle.
        frequent = found.join(hot, "digit", "left_semi").select("doc_id", "print", "place", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.length("data") - length + 1), lambda k: F.substring("data", k, F.lit(length)))).alias("k", "window"))
        least = frequent.groupBy("window").agg(F.min("doc_id").alias("least"))
        frequent = frequent.join(least, "window").where("doc_id > least").select(
            "doc_id", "print", (F.col("place") + F.col("k")).alias("start"), (F.col("place") + F.col("k") + length).alias("stop"))
        found = found.join(hot, "digit", "left_anti")
    buckets = max(1, -(-int(total) // BUCKET_CELLS))
    found = found.select("doc_id", "print", "place", "data", F.pmod(F.xxhash64("digit"), F.lit(buckets)).cast("int").alias("bucket"))
    parts = found.groupBy("bucket").applyInArrow(_settle(length), schema)
    return parts if frequent is None else parts.unionByName(frequent)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``removed`` (an array of ``start``
    and ``stop``, without overlaps) and ``kept``, the remaining bytes.

    - Strings are judged on the texts as they come, not on what is left of them.
    - A null text counts as an empty one.
    - A row without ``doc_id`` is neither smaller nor larger than others, so it stays whole.
    - Rows that repeat a ``doc_id`` remove nothing from each other.
    - An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("print"))
    parts = repeated_parts(docs, length).groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flat(pc.fill_null(batch["text"], ""))
            lists = pc.fill_null(batch["parts"], [])
            text = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
            flat = lists.flatten()
            step = np.zeros(len(data) + 1, dtype=np.int32)
            for name, sign in (("start", 1), ("stop", -1)):
                np.add.at(step, offsets[text] + flat.field(name).to_numpy(), sign)
            gone = np.cumsum(step[:-1]) > 0
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            ends = gone.copy()
            ends[:-1] &= ~gone[1:]
            border = offsets[1:-1]
            border = border[(border > 0) & (border < len(data))]
            edge[border], ends[border - 1] = gone[border], gone[border - 1]
            start, stop = np.flatnonzero(edge), np.flatnonzero(ends) + 1
            owner = np.searchsorted(offsets, start, side="right") - 1
            removed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(start, offsets), pa.int32()),
                pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(stop - offsets[owner])], names=["start", "stop"]))
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(offsets)), removed, kept.cast(pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(parts, ["doc_id", "print"], "left").select("doc_id", "text", "parts").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary")
