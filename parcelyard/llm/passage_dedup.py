"""Passages that repeat across documents.

Two kinds of passages are looked for.  Lines of a text are compared as a whole,
and an exact search finds all whose shingles are similar.  Besides, every run of
``RUN`` words that occurs twice counts, wherever it stands in its line, so longer
copies are found from their first word to their last.

Runs are compared by the hash of all their words.  Only runs whose least
``SEED``-word shingle occurs twice can be equal, and the others are never
shuffled.  Neighbouring runs with the same least shingle travel as one cell.
Where all cells with a shingle are equal, they are settled as a whole; only the
others are taken apart into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.llm.golomb import slot_bits
from parcelyard.llm.ngram_join import SLICE_CHARS, similar_texts
from parcelyard.llm.tables import removed_afterwards, saved
from parcelyard.llm.textarrays import Texts, Words, hash_spans, slices

LEAST_WORDS = 8
RUN = 25
SEED = 8
SHINGLE = 5
SLOTS = 1 << 25


def lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each line with at least ``LEAST_WORDS``."""
    breaks = np.flatnonzero((texts.code >= 10) & (texts.code <= 13))
    start = np.diff(np.searchsorted(breaks, words.starts), prepend=-1) != 0
    inner = words.bounds[:-1]
    start[inner[inner < len(start)]] = True
    first = np.flatnonzero(start)
    count = np.diff(first, append=len(start))
    return first[count >= LEAST_WORDS], count[count >= LEAST_WORDS]


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours; ``x`` has at least that many."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - width + reach], x[width - reach:])


def runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all ``RUN``-word runs within a text, the least shingle of each, and all such shingles.

    A shingle comes once for each place where it is the least of a run, so
    two equal runs always give theirs twice.
    """
    h = words.hashes
    if len(h) < RUN:
        return np.zeros(0, np.int64), h[:0], h[:0]
    at = np.arange(len(h) - SEED + 1)
    shingles = hash_spans(h, at, at + SEED)
    width = RUN - SEED + 1
    least = _least(shingles, width)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = text[:len(least)] == text[RUN - 1:]
    edge = np.zeros(width - 1, dtype=np.uint64)
    highest = ~_least(~np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), width)
    first = np.flatnonzero(inside)
    return first, least[first], shingles[shingles == highest]


def repeated_passages(docs: DataFrame, similarity: float = 0.8, least_words: int = 8) -> DataFrame:
    """Documents that share passages with others, with the places of these.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document with at least ``least_words`` repeated words: ``doc_id``,
    ``repeated_words``, ``removed_words`` and ``passages``, an array of
    (first word, number of words, ``component``, ``kept``) without overlaps.
    The first copy in the smallest ``doc_id`` is kept; the others are to be
    removed.  Where a line and a run overlap, the line decides.

    Null and empty texts have no passages, nor do rows with a null ``doc_id``.
    A passage that repeats within one document counts too, and rows that
    repeat a ``doc_id`` are documents of their own.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    with removed_afterwards(spark):
        with removed_afterwards(spark):  # the search's own tables go before places are written
            groups = saved(similar_texts(_line_texts(docs), SHINGLE, round(100 * similarity)).where("component_id <> doc_id").select(
                F.col("doc_id").alias("node"), F.col("component_id").alias("component")).distinct(), "similar_lines", keep=True)
        places = saved(_places(docs), "places")
        found = saved(_joined_runs(places.where("not line")).withColumn("line", F.lit(False)).unionByName(
            _repeated_lines(places.where("line"), groups).withColumn("line", F.lit(True))), "found", keep=True)
    passages = found.groupBy("row", "doc_id").agg(F.collect_list(F.struct("first", "words", "component", "kept", "line")).alias("found"))
    return passages.select("doc_id", "found").mapInArrow(
        _without_overlaps, "doc_id bigint, repeated_words bigint, removed_words bigint, "
        "passages array<struct<first:int,words:int,component:bigint,kept:boolean>>").where(F.col("repeated_words") >= least_words)


def _places(docs: DataFrame) -> DataFrame:
    """All lines, and cells of the runs that may occur twice, with a hash ``node`` of their words.

    A cell has the hashes of its ``runs`` and the ``seed`` they share.
    ``row`` numbers the documents; it holds only for the table this is written to.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch["text"], SLICE_CHARS):
                yield pa.RecordBatch.from_arrays([pa.array(runs(part.words(lower=True))[2].view(np.int64))], names=["seed"])

    twice = docs.select("text").mapInArrow(seeds, "seed bigint").groupBy("seed").count().where("count > 1")
    # Only a sieve before the shuffle: runs that pass it by chance find no copy later.
    marked = slot_bits(twice.select(F.col("seed").bitwiseAND(SLOTS - 1).alias("slot")), "slot", SLOTS, hashed=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin, part in slices(batch["text"], SLICE_CHARS):
                words = part.words(lower=True)
                line, count = lines(part, words)
                run, least, _ = runs(words)
                slot = (least & np.uint64(SLOTS - 1)).astype(np.int64)
                passed = (marked[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)  # unpacked, the bits would take 32 MB in each worker
                run, least = run[passed], least[passed]
                cell = np.flatnonzero((np.diff(run, prepend=-2) != 1) | np.append(True, least[1:] != least[:-1])[:len(run)])
                size = np.diff(cell, append=len(run))
                first, count = np.concatenate([line, run[cell]]), np.concatenate([count, size + RUN - 1])
                text = np.searchsorted(words.bounds, first, side="right") - 1
                ends = np.concatenate([np.zeros(len(line) + 1, np.int64), np.cumsum(size)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(len(first)) < len(line)), pa.array(text + begin + done), batch["doc_id"].take(pa.array(text + begin)),
                    pa.array(first - words.bounds[text], pa.int32()), pa.array(count, pa.int32()),
                    pa.array(hash_spans(words.hashes, first, first + count).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(len(line), np.uint64), least[cell]]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hash_spans(words.hashes, run, run + RUN).view(np.int64)))],
                    names=["line", "row", "doc_id", "first", "words", "node", "seed", "runs"])
            done += len(batch)

    return docs.mapInArrow(cut, "line boolean, row bigint, doc_id bigint, first int, words int, node bigint, seed bigint, runs array<bigint>")


def _repeated_lines(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines that are equal or similar to others; ``groups`` has the ``component`` of similar ones."""
    place = F.struct("doc_id", "row", "first")
    # Equal lines are counted as one before they meet similar ones, and lines that occur once are never joined.
    kinds = saved(lines.select("node", place.alias("keep")).unionByName(groups, allowMissingColumns=True).groupBy("node").agg(
        F.coalesce(F.max("component"), "node").alias("component"), F.count("keep").alias("n"), F.min("keep").alias("keep")), "line_kinds")
    copies = kinds.groupBy("component").agg(F.sum("n").alias("n"), F.min("keep").alias("keep")).where("n > 1").drop("n")
    copies = kinds.select("node", "component").join(copies, "component")
    return lines.join(copies, "node").select("row", "doc_id", "first", "words", "component", (place == F.col("keep")).alias("kept"))


def _kept_runs(cells: DataFrame) -> DataFrame:
    """For each different cell, the stretches of its runs that occur twice.

    Returns the cell's ``node``, the place ``at`` of the stretch in it, its
    number of runs ``size``, the hash of the first, ``component``, and where
    the kept copy is: its document ``source`` and first word ``from``.
    """
    with removed_afterwards(cells.sparkSession):
        kinds = saved(cells.groupBy("seed", "node").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "first")).alias("keep"), F.first("runs").alias("runs")), "cells")
        seeds = kinds.groupBy("seed").agg(
            ((F.count("*") > 1) | F.max(F.size(F.array_distinct("runs")) < F.size("runs"))).alias("mixed"))
        kinds = saved(kinds.join(seeds, "seed").where("mixed or n > 1"), "repeated_cells", keep=True)
    whole = kinds.where("not mixed").select(
        "node", F.lit(0).alias("at"), F.size("runs").cast("bigint").alias("size"), F.col("runs")[0].alias("component"),
        F.col("keep.row").alias("source"), F.col("keep.first").alias("from"))
    parts = kinds.where("mixed").select("node", "n", "keep", F.posexplode("runs").alias("at", "run"))
    copies = parts.groupBy("run").agg(F.sum("n").alias("n"), F.min(F.struct(
        "keep.doc_id", "keep.row", (F.col("keep.first") + F.col("at")).alias("first"))).alias("kept")).where("n > 1")
    parts = parts.select("node", "at", "run").join(copies, "run").select(
        "node", "at", "run", F.col("kept.row").alias("source"), F.col("kept.first").alias("from"))
    shift = F.col("from") - F.col("at")
    step = F.col("at") - F.row_number().over(Window.partitionBy("node", "source", shift).orderBy("at"))
    stretches = parts.withColumn("shift", shift).withColumn("step", step).groupBy("node", "source", "shift", "step").agg(
        F.min("at").alias("at"), F.count("*").alias("size"), F.min_by("run", "at").alias("component"), F.min("from").alias("from"))
    return whole.unionByName(stretches.drop("shift", "step"))


def _joined_runs(cells: DataFrame) -> DataFrame:
    """Neighbouring runs joined where their kept copies are neighbours too.

    Kept runs that join into one passage give it, and all copies of its
    parts, one ``component``.
    """
    with removed_afterwards(cells.sparkSession):  # each table goes as soon as the next one is there
        kept_runs = saved(_kept_runs(cells), "kept_runs", keep=True)
    runs = cells.select("row", "doc_id", "node", F.col("first").alias("begin")).join(kept_runs, "node").withColumn(
        "first", F.col("begin") + F.col("at")).withColumn("shift", F.col("from") - F.col("first"))
    alike = Window.partitionBy("row", "source", "shift").orderBy("first")
    step = F.col("first") + F.col("size") - F.sum("size").over(alike)
    passages = saved(runs.withColumn("step", step).groupBy("row", "doc_id", "source", "shift", "step").agg(
        F.min("first").alias("first"), (F.sum("size") + RUN - 1).cast("int").alias("words"),
        F.min_by("component", "first").alias("component")), "joined_runs")
    passages = passages.withColumn("from", F.col("first") + F.col("shift"))
    kept = (F.col("source") == F.col("row")) & (F.col("shift") == 0)
    sources = passages.where(kept).select(
        "source", F.col("first").alias("low"), (F.col("first") + F.col("words")).alias("high"), F.col("component").alias("whole"))
    return passages.withColumn("kept", kept).join(sources, "source").where("from >= low and from + words <= high").select(
        "row", "doc_id", "first", "words", F.col("whole").alias("component"), "kept")


def _without_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each word to one passage: to a line first, then to a copy to remove, then to one that is kept."""
    for batch in batches:
        found = batch["found"].flatten()
        first, words, component, kept, line = (found.field(k).to_numpy(zero_copy_only=False) for k in range(5))
        doc = np.repeat(np.arange(len(batch)), batch["found"].value_lengths().to_numpy())
        size = np.zeros(len(batch), dtype=np.int64)
        np.maximum.at(size, doc, first + words)
        begin = np.cumsum(size + 1) - size - 1  # a free word between documents
        owner = np.full(int((size + 1).sum()), -1)
        low = begin[doc] + first
        for k in np.lexsort((words, first, ~kept, line)).tolist():
            owner[low[k]:low[k] + words[k]] = k
        at = np.flatnonzero(np.diff(owner, prepend=-1))
        count = np.diff(at, append=len(owner))
        at, count = at[owner[at] >= 0], count[owner[at] >= 0]
        which = owner[at]
        ends = np.cumsum(np.bincount(doc[which], minlength=len(batch)))
        total, removed = (np.bincount(doc[which], x, len(batch)).astype(np.int64) for x in (count, np.where(kept[which], 0, count)))
        passages = pa.StructArray.from_arrays([
            pa.array(at - begin[doc[which]], pa.int32()), pa.array(count, pa.int32()), pa.array(component[which]), pa.array(kept[which])],
            names=["first", "words", "component", "kept"])
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(total), pa.array(removed), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), passages)],
            names=["doc_id", "repeated_words", "removed_words", "passages"])


def _line_texts(docs: DataFrame) -> DataFrame:
    """All lines as texts of their own, with their ``node`` as ``doc_id``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch["text"], SLICE_CHARS):
                words = part.words(lower=True)
                first, count = lines(part, words)
                spans = zip(words.starts[first].tolist(), words.ends[first + count - 1].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(hash_spans(words.hashes, first, first + count).view(np.int64)),
                    pa.array([part.text[a:b] for a, b in spans], pa.string())], names=["doc_id", "text"])

    return docs.select("text").mapInArrow(cut, "doc_id bigint, text string")
