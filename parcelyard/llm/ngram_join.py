"""Similarity join of texts on their word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Linked sets share so many shingles that three steps suffice:

1. Slices of the corpus ask each other which of their shingles occur
   elsewhere.  A text with too few such shingles can't link and drops out.
2. The others are ordered into an inverted index.  Texts that meet on one of
   their short lists form a family, and only members of a family can link.
3. Within a family, a T-occurrence search finds all links: short lists are
   merged by counting, long ones are only probed for what the merge left.

Texts with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.llm.components import connected_components
from parcelyard.llm.golomb import found_elsewhere, joined_bits, slot_bits, slot_of
from parcelyard.llm.tables import removed_afterwards, saved
from parcelyard.llm.textarrays import mix, release_memory, shingle_sets, slices

SLICE_CHARS = 250_000  # Python workers keep much of the memory that a slice once took
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000
SPARE = 25  # one shingle in so many is looked up beyond the fewest that must be
FAMILY_SPARE = 4  # the same when families are formed, where it lets frequent shingles be set aside


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set of this size shares with any set it links to."""
    return -(-size * percent // 100)


def _set_key(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)]).tobytes()


_SENDER = pa.schema([("sender", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("keys", pa.binary()),
                     ("which", pa.binary()), ("taken", pa.binary()), ("prints", pa.binary()), ("repeated", pa.binary()), ("n_prints", pa.int64())])
_SENDER_SQL = ("sender string, doc_ids array<bigint>, sizes binary, keys binary, which binary, taken binary, prints binary, "
               "repeated binary, n_prints bigint")


def _senders(words: int, percent: int):
    """One row per batch with the lowest shingles of each text.

    Sets that share T shingles share k of them within the lowest
    (size - T + k) of each, so these are all that must be compared.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            sizes, keys, low = [], [], []
            for _, part in slices(batch["text"], SLICE_CHARS):
                for shingles in shingle_sets(part, words):
                    n = len(shingles)
                    sizes.append(n)
                    keys.append(_set_key(shingles))
                    low.append(shingles[:n - least_overlap(n, percent) + 1 + n // SPARE] if n else shingles)
            taken = np.array([len(x) for x in low], dtype=np.int32)
            prints, which, counts = np.unique(np.concatenate(low or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "sender": [f"{TaskContext.get().partitionId()}-{number}"], "doc_ids": [batch["doc_id"].to_pylist()],
                "sizes": [np.array(sizes, dtype=np.int64).tobytes()], "keys": [b"".join(keys)],
                "which": [which.astype(np.int32).tobytes()], "taken": [taken.tobytes()], "prints": [prints.tobytes()],
                "repeated": [np.packbits(counts > 1).tobytes()], "n_prints": [len(prints)]}, schema=_SENDER)
    return send


def _texts(percent: int):
    """Back to one row per text: its set's size and key, and whether it may link."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shared = np.unpackbits(np.frombuffer(row.repeated, dtype=np.uint8))[:row.n_prints].astype(bool) | joined_bits(row.answers)
                sizes, taken = np.frombuffer(row.sizes, dtype=np.int64), np.frombuffer(row.taken, dtype=np.int32)
                hits = np.concatenate([[0], np.cumsum(shared[np.frombuffer(row.which, dtype=np.int32)])])
                hits = np.diff(hits[np.concatenate([[0], np.cumsum(taken)])])
                # The other set may be smaller, and then looks up fewer spare shingles.
                need = 1 + least_overlap(sizes, percent) // SPARE
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), dtype="Int64"), "n_shingles": sizes,
                    "set_key": [row.keys[k:k + 16] for k in range(0, len(row.keys), 16)], "suspect": (sizes > 0) & (hits >= need)})
    return rows


def search(sets: list[np.ndarray], queries: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets numbered ``queries`` and all others, as a spanning forest.

    For each query the lists of its shingles are sorted by length.  A set that
    shares T shingles with it lies on at least T - L of them when the L
    longest are set aside; those are then probed by binary search for the
    candidates alone.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.lexsort((owner, every))
    owner, every = owner[order], every[order]
    values, begin, length = np.unique(every, return_index=True, return_counts=True)
    size = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    links = []
    for q in queries.tolist():
        lists = np.searchsorted(values, sets[q])
        lists = lists[np.argsort(length[lists], kind="stable")]
        least = int(least_overlap(size[q], percent))
        aside = min(least - 1, int(least / (0.1 * np.log2(length[lists[-1]] + 1) + 1)), 32)
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        count = length[short]
        upto = np.cumsum(count)
        met = np.bincount(owner[np.repeat(begin[short] - upto + count, count) + np.arange(upto[-1])], minlength=len(sets))
        found = np.flatnonzero(met >= least - aside)
        total = met[found]
        for k in long.tolist():
            members = owner[begin[k]:begin[k] + length[k]]
            at = np.minimum(np.searchsorted(members, found), len(members) - 1)
            total = total + (members[at] == found)
        linked = found[100 * total >= percent * (size[q] + size[found] - total)]
        other, first = np.unique(group[linked], return_index=True)
        if len(other) > 1:
            links += [(q, int(linked[k])) for g, k in zip(other, first) if g != group[q]]
            group[np.isin(group, other)] = other[0]
    return links


def _link(percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("asks", ascending=False).drop_duplicates(["node", "tag"])
        sets = [x.view(np.uint64) for x in rows["shingles"]]
        node = rows["node"].to_numpy()
        links = search(sets, np.flatnonzero(rows["asks"].to_numpy()), percent)
        release_memory()
        return pd.DataFrame([(node[a], node[b]) for a, b in links], columns=["u", "v"], dtype="int64")
    return link


def _families(sets: DataFrame, percent: int, spare: int) -> DataFrame:
    """``node``, ``family`` and its number of ``blocks`` for texts that meet on a short list.

    Linked sets share T shingles, and so at least k within the lowest
    (size - T + k) of each.  Only these are counted, and each set may then set
    aside its k - 1 most frequent ones: the rarest of the k stays in both.
    k - 1 is one ``spare``-th of T; with 1, all shingles are counted.
    """
    least = F.ceil(F.col("n") * percent / 100)
    looked_up = F.least("n", F.col("n") - least + 1 + F.floor(F.col("n") / spare))
    aside = F.least(least - 1, F.floor(least / spare))
    postings = sets.select("node", "tag", F.col("n").cast("int").alias("n"), F.explode(F.slice("shingles", 1, looked_up.cast("int"))).alias("h"))
    same = Window.partitionBy("h")
    shared = postings.select("*", F.count("*").over(same).alias("df"), F.min("node").over(same).alias("pivot")).where("df > 1")
    # Half a hash breaks ties; those that remain share a rank, which only keeps more.
    shared = shared.select("node", "tag", "n", "pivot", "df", F.shiftright("h", 32).cast("int").alias("tie"))
    text = Window.partitionBy("node", "tag")
    alone = looked_up - F.count("*").over(text)
    rank = F.rank().over(text.orderBy("df", "tie"))
    edges = shared.select("node", "pivot", (rank + alone <= looked_up - aside).alias("short")).where("short").select(
        F.col("node").alias("u"), F.col("pivot").alias("v"))
    families = saved(connected_components(edges).withColumnRenamed("component", "family"), "families")
    blocks = sets.select("node", "n").join(families, "node").groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    return saved(families.join(blocks, "family"), "sized_families")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Enough links to connect what is linked, found family by family.

    ``members`` are the sets with the ``family`` and ``blocks`` of each.

    A large family is formed anew with all shingles counted, which mostly
    breaks it up.  What stays large is split into blocks.  Its texts are first
    compared with one block.  Most then hang together, and only texts outside
    the family's largest component are compared with all blocks.
    """
    large = members.where("blocks > 1").drop("family", "blocks")
    if not large.isEmpty():
        smaller = saved(large.join(_families(large, percent, 1), "node"), "smaller_families")
        members = members.where("blocks = 1").unionByName(smaller)
    small = members.where("blocks = 1").agg(F.count("*"), F.sum("n")).first()
    shared = max(1, -(-small[0] // BLOCK_TEXTS), -(-(small[1] or 0) // BLOCK_SHINGLES))
    rows = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    own = F.array("block")
    kept = ["family", "node", "tag", "shingles"]
    first = (rows.select(*kept, "block", "blocks", F.explode(F.when(F.col("block") == 0, everywhere).otherwise(own)).alias("part"))
             .withColumn("asks", F.col("block") == F.col("part")))
    # Many small families are searched at once; texts of different ones don't link.
    alone = F.col("blocks") > 1
    first = first.select("node", "tag", "shingles", "asks", F.when(alone, F.col("part")).otherwise(-1).alias("part"),
                         F.when(alone, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(shared))).alias("family"))
    schema = "u bigint, v bigint"
    links = saved(first.groupBy("family", "part").applyInPandas(_link(percent), schema), "links")
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links
    joined = connected_components(links)
    large = large.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = large.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    large = saved(large.join(sizes, "family").withColumn("rest", F.col("component") != F.col("main")), "large")
    asking = large.where("rest").select(*kept, F.explode(everywhere).alias("part"), "block", F.lit(True).alias("asks"))
    # Each block of texts outside the main component meets each block of the family.
    asked_by = large.where("rest").select("family", F.col("block").alias("by")).distinct()
    asked = large.select(*kept, F.col("block").alias("part"), F.lit(False).alias("asks")).join(asked_by, "family").select(
        *kept, "part", F.col("by").alias("block"), "asks")
    second = asking.unionByName(asked).groupBy("family", "part", "block").applyInPandas(_link(percent), schema)
    return links.union(saved(second, "more_links"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of at least ``percent``.

    Sets are the distinct ``words``-word shingles with A-Z in lower case; a
    text with fewer words is one shingle.  Needs ``doc_id`` and ``text``;
    other columns are ignored.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.

    - A null text or one without words has an empty set and no links.
    - Rows that repeat a ``doc_id`` count as linked.
    - A row with a null ``doc_id`` takes the component of its copies, if any.
    - An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    with removed_afterwards(spark):
        senders = saved(docs.mapInArrow(_senders(words, percent), _SENDER_SQL), "low_shingles")
        rows = saved(senders.drop("prints").join(found_elsewhere(senders), "sender", "left").mapInPandas(
            _texts(percent), "doc_id bigint, n_shingles bigint, set_key binary, suspect boolean"), "texts", keep=True)
    classes = rows.where("suspect").groupBy("set_key").agg(F.min("doc_id").alias("node")).where("node is not null")
    # The tag tells different sets under one doc_id apart.
    classes = saved(classes.withColumn("tag", F.row_number().over(Window.partitionBy("node").orderBy("set_key"))), "classes")
    chosen = slot_bits(classes, "node")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(chosen).astype(bool)
        sent = set()
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch["slot"].to_numpy(zero_copy_only=False)]))
            for first, part in slices(batch["text"], SLICE_CHARS):
                ids = batch["doc_id"].slice(first, len(part)).to_pylist()
                rows = {(i, _set_key(x)): x for i, x in zip(ids, shingle_sets(part, words))}
                rows = {row: x for row, x in rows.items() if row not in sent}  # repeated rows go out once a task
                sent.update(rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _ in rows], pa.int64()), pa.array([key for _, key in rows], pa.binary()),
                    pa.array([len(x) for x in rows.values()], pa.int64()),
                    pa.array([x.view(np.int64) for x in rows.values()], pa.list_(pa.int64()))], names=["doc_id", "set_key", "n", "shingles"])

    found = docs.withColumn("slot", slot_of("doc_id")).mapInArrow(
        full_sets, "doc_id bigint, set_key binary, n bigint, shingles array<bigint>")
    sets = found.join(classes, "set_key").where("doc_id = node").select("node", "tag", "n", "shingles")
    # Sets are the bulk of what is written, so each copy goes as soon as the next one is there.
    with removed_afterwards(spark):
        with removed_afterwards(spark):
            sets = saved(sets, "sets")
            members = saved(sets.join(_families(sets, percent, FAMILY_SPARE), "node"), "members", keep=True)
        joined = saved(connected_components(_links(members, percent)), "components", keep=True)
    classes = classes.join(joined, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    alone = rows.where("not suspect").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = rows.where("suspect").join(classes, "set_key", "left").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(alone)


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component of similar texts, with all its columns.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    with removed_afterwards(docs.sparkSession):  # the search's own tables are larger than the texts
        found = similar_texts(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
        dropped = saved(found.where("component_id <> doc_id").select(F.col("doc_id").alias("_row")), "dropped", keep=True)
    return rows.join(dropped, "_row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
