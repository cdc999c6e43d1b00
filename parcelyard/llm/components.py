"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    ``edges`` has whole numbers ``u`` and ``v``, in any direction and with
    repeats; loops are fine.  Returns ``node`` and ``component`` for every
    node that an edge names.

    Each round links the larger neighbours of every node to its smallest
    neighbour, then the node itself and its smaller ones to the smallest of
    these, until every component is a star.  Rounds grow with the logarithm of
    the longest path, and each shuffles the links twice.
    """
    every = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    links = every.where("u > v")
    node = Window.partitionBy("u")
    while True:
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        both = both.repartition("u").distinct().withColumn("m", F.least(F.min("v").over(node), "u"))
        large = both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"), (F.col("m") < F.col("u")).alias("moved"))
        large = large.repartition("u").groupBy("u", "v").agg(F.max("moved").alias("moved")).withColumn("m", F.min("v").over(node))
        # The row of the smallest neighbour links the node itself, the others link theirs.
        least_one = F.col("v") == F.col("m")
        links = saved(large.select(F.when(least_one, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"),
                                   (F.col("moved") | ~least_one).alias("moved")), "links")
        if not links.agg(F.max("moved")).first()[0]:
            break
    ends = links.select("u", "v").union(every.select("v", "v"))
    return ends.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
