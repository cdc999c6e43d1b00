"""Shards along a Hilbert curve over metadata columns.

Each dimension is cut into bins that hold about equally many rows, and rows
are ordered by their bin's place on the Hilbert curve.  Runs of that order
become shards.  Neighbours on the curve are close in every dimension, so a
shard covers a narrow range of each column and filters on any of them skip
most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.llm.tables import saved

BITS = 4
DIMENSIONS = ("lang", "source", "n_chars")


def _as_number(docs: DataFrame, name: str) -> Column:
    """A number in the column's own order; text goes by its first seven bytes."""
    if docs.schema[name].dataType.typeName() == "string":
        head = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def hilbert_index(bins: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by ``bits``-bit coordinates.

    The usual walk from the highest bit down: each step swaps or inverts the
    lower bits of the first coordinate, then the result is Gray-decoded and
    its bits are interleaved.
    """
    n = len(bins)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        low = q - 1
        swap = x[0].bitwiseXOR(x[i]).bitwiseAND(low)
        inverted = x[i].bitwiseAND(q) != 0
        return F.transform(x, lambda v, k: F.when(inverted, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((k == 0) | (k == i), F.when(i == 0, v).otherwise(v.bitwiseXOR(swap))).otherwise(v))

    turned = F.aggregate(steps, F.array(*[b.cast("int") for b in bins]), turn)
    # The curve's bits from the top: each is the exclusive or of all coordinate bits up to it.
    places = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
    set_bits = F.transform(F.array(turned), lambda x: F.transform(places, lambda p: x[p["i"]].bitwiseAND(p["q"]) != 0))[0]
    start = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(False).alias("bit"))
    return F.aggregate(set_bits, start, lambda done, bit: F.struct(
        (done["index"] * 2 + (done["bit"] != bit).cast("bigint")).alias("index"), (done["bit"] != bit).alias("bit")))["index"]


def assign_shards(docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """Cut ``docs`` into ``shards`` runs along the curve, with row counts at most one apart.

    Needs ``doc_id``, ``text`` and the dimensions (numbers or text).  Returns
    one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    1), ``text_crc32``, ``curve``, ``shard`` and ``slot``, the row's place in
    its shard.  Rows of one cell follow in order of their text's checksum, so
    equal texts lie together where their metadata agree.

    A null text counts as empty, and nulls of a dimension form its lowest bin.
    An empty table gives an empty result.
    """
    numbers = {f"d{k}": _as_number(docs, name) for k, name in enumerate(dimensions)}
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), *[c.alias(n) for n, c in numbers.items()]), "keys")
    parts = [k / (1 << bits) for k in range(1, 1 << bits)]
    edges = rows.agg(*[F.percentile_approx(n, parts, 10_000).alias(n) for n in numbers]).first()

    def bin_of(name: str) -> Column:
        cuts = edges[name] or []
        return reduce(lambda total, cut: total + (F.coalesce(F.col(name), F.lit(float("-inf"))) > cut).cast("int"), cuts, F.lit(0))

    keyed = rows.select("doc_id", "size", "text_crc32", hilbert_index([bin_of(n) for n in numbers], bits).alias("curve"))
    order = ["curve", "text_crc32", "doc_id"]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = saved(ranged, "ordered")
    # The upper bits of ``at`` number the sorted partition, the lower 33 the row in it.
    part = F.shiftright("at", 33)
    totals = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    placed = ordered.withColumn("part", part).join(totals, "part").withColumn("rank", rank)
    placed = placed.withColumn("shard", F.floor(F.col("rank") * shards / F.col("all")).cast("int"))
    first = F.ceil(F.col("shard") * F.col("all") / shards)
    return placed.select("doc_id", "size", "text_crc32", "curve", "shard", (F.col("rank") - first).cast("bigint").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, dimensions: tuple[str, ...] = DIMENSIONS) -> None:
    """Write ``docs`` as Parquet, one folder per shard, each file sorted along the curve.

    Rows that repeat a ``doc_id`` go where one of them belongs.
    """
    places = assign_shards(docs, shards, dimensions).select(F.col("doc_id").alias("_doc_id"), "shard", "slot").dropDuplicates(["_doc_id"])
    (docs.join(places, docs["doc_id"].eqNullSafe(places["_doc_id"])).drop("_doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))
