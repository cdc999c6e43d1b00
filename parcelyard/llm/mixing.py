"""Mix sources to target weights.

The words of each source form one stream, packed into blocks of fixed length.
Each source gets as many slots of the output as its target asks for, and
multinomial draws spread them over the output shards.  A slot's number within
its source maps to a block through a pseudorandom permutation of the block
numbers, so a source is passed over once in full before any block repeats.
Blocks and slots then meet in a join on (source, block number).

All steps are DataFrame operations.  Streams are numbered in buckets, so a
source that holds most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 128
LEAST_BLOCKS = 64  # small sources get shorter blocks, so that whole blocks come near any target
SHARD_SLOTS = 4096
BUCKET = 4_000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Target words per source from a table of ``source`` and ``size``.

    Sources take ``weights`` in turn, by code point with null last, and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size, and the excess goes to the others by weight until none is above.
    One row per source: ``source``, ``source_no``, ``rows``, ``source_size``,
    ``target``.
    """
    every = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    table = table.withColumn("source_no", number)
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
    table = table.withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in order of cap / weight.  The words a unit of
    # weight gets once all earlier sources have stopped peaks where no further
    # source stops, and that is the common level.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    table = table.withColumn("level", left / open_weight)
    target = F.least(F.col("weight") * F.max("level").over(every), F.col("cap"))
    return table.select("source", "source_no", "rows", "source_size", target.cast("double").alias("target"))


def _numbered(table: DataFrame, count: str, name: str) -> DataFrame:
    """Rows 0 to ``count`` - 1 for each row of a small table, made in even pieces."""
    piece = 1 << 16
    pieces = (table.where(F.col(count) > 0)
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count) - 1) / piece))))
              .repartition("source_no", "piece"))
    last = F.least(F.col(count), (F.col("piece") + 1) * piece) - 1
    return pieces.withColumn(name, F.explode(F.sequence(F.col("piece") * piece, last))).drop("piece")


class Mixture:
    """The mix of ``docs``, which needs ``doc_id``, ``source`` and ``text``.

    A null text has no words.  A null source is a source of its own.  Rows
    that repeat a ``doc_id`` are separate stretches of their stream.  An empty
    table gives an empty mix.  Equal input gives the same mix again.
    """

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
                 block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = SEED):
        self.columns = docs.columns
        # Ids may repeat or be null, so a number of its own leads from each piece back to its row.
        self.docs = docs = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
        self.shard_slots, self.seed = shard_slots, seed
        size = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))).cast("bigint")
        sizes = saved(docs.select("_row", "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("print")), "sizes")
        length = F.greatest(F.least(F.lit(block_words), F.floor(F.col("source_size") / LEAST_BLOCKS)), F.lit(1))
        blocks = F.ceil(F.col("source_size") / length)
        quota = F.coalesce(F.round(F.col("target") * blocks / F.nullif("source_size", F.lit(0))), F.lit(0))
        self.sources = saved(source_targets(sizes, weights, share, most).select(
            "*", length.alias("block_words"), blocks.alias("blocks"), quota.cast("bigint").alias("slots")), "sources")
        self.stretches = saved(self._stretches(sizes), "stretches")

    def _stretches(self, sizes: DataFrame) -> DataFrame:
        """Each row's place in the word stream of its source."""
        rows = sizes.join(self.sources, sizes["source"].eqNullSafe(self.sources["source"])).select(
            "_row", "doc_id", sizes["source"], "size", "print", "source_no", "source_size", "target", "block_words",
            F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("rows") / BUCKET)).alias("bucket"))
        totals = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
        earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
        within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size", "print", "_row").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("upto", F.sum("size").over(within))
        return rows.join(totals, ["source_no", "bucket"]).select(
            "_row", "doc_id", "source", "source_no", "size", "source_size", "target", "block_words",
            (F.col("offset") + F.col("upto") - F.col("size")).alias("start"))

    def slots(self) -> DataFrame:
        """The output's slots: ``shard``, ``source_no``, ``slot``, ``pass`` and ``block``."""
        total = self.sources.agg(F.sum("slots")).first()[0] or 0
        shards = max(1, -(-total // self.shard_slots))
        sources = self.sources.select("source_no", "blocks", "slots")
        # A random order of the blocks, drawn in groups of bounded size.  Group
        # and rank number the same places as the blocks themselves.
        groups = F.ceil(F.col("blocks") / BUCKET)
        order = Window.partitionBy("source_no", "group").orderBy(F.xxhash64(F.lit(self.seed), "source_no", "block"), "block")
        places = (_numbered(sources, "blocks", "block").withColumn("group", F.col("block") % groups)
                  .select("source_no", "block", ((F.row_number().over(order) - 1) * groups + F.col("group")).alias("place")))
        draws = _numbered(sources, "slots", "slot").select(
            "source_no", "slot", F.floor(F.col("slot") / F.col("blocks")).alias("pass"),
            (F.col("slot") % F.col("blocks")).alias("place"),
            F.pmod(F.xxhash64(F.lit(self.seed + 1), "source_no", "slot"), F.lit(shards)).alias("shard"))
        # Both sides grow with the corpus, though their plans start from the small source table.
        return draws.join(places.hint("merge"), ["source_no", "place"]).select("shard", "source_no", "slot", "pass", "block")

    def pieces(self) -> DataFrame:
        """What each slot holds: its ``block``'s parts of documents.

        ``_row``, ``source_no`` and ``start`` name a document's stretch;
        ``first`` and ``words`` give the part of it.
        """
        length, end = F.col("block_words"), F.col("start") + F.col("size")
        parts = (self.stretches.where("size > 0")
                 .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))))
                 .withColumn("low", F.greatest("start", F.col("block") * length))
                 .select("_row", "source_no", "start", "block", (F.col("low") - F.col("start")).alias("first"),
                         (F.least(end, (F.col("block") + 1) * length) - F.col("low")).alias("words")))
        return parts.join(self.slots().hint("merge"), ["source_no", "block"])

    def taken(self) -> DataFrame:
        """Per input row the words that the mix takes, repeats counted."""
        taken = self.pieces().groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
        rows = self.stretches.withColumn("at", F.when(F.col("size") > 0, F.col("start")))
        return rows.join(taken.withColumnRenamed("start", "at"), ["source_no", "at"], "left").select(
            "doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))

    def documents(self) -> DataFrame:
        """The mixed corpus with the columns of ``docs``.

        A document comes once for each pass that takes some of it, with the
        words of that pass; ``n_chars``, where present, follows the text.
        Rows that repeat a ``doc_id`` or have none are documents of their own.
        """
        docs = self.docs
        parts = (self.pieces().groupBy("source_no", "start", "_row", "pass")
                 .agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias("_parts"), F.sum("words").alias("_words"))
                 .join(self.stretches.select("source_no", "start", "size").where("size > 0"), ["source_no", "start"])
                 .select("_row", "_parts", (F.col("_words") == F.col("size")).alias("_whole")))
        # A word with the blanks after it, so that parts keep the text's own spacing.
        cut = ("array_join(flatten(transform(array(regexp_extract_all(text, '" + WORD.replace("\\", "\\\\")
               + "[\\\\x20\\\\x09-\\\\x0D]*', 0)), w -> flatten(transform(_parts, p -> slice(w, int(p.first) + 1, int(p.words)))))), '')")
        text = F.when(F.col("_whole"), F.col("text")).otherwise(F.expr(cut))
        mixed = docs.join(parts, "_row").withColumn("text", text)
        if "n_chars" in docs.columns:
            mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        return mixed.select(*[F.col(f"`{c}`") for c in self.columns])
