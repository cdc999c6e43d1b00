"""Orders with a known zone, for dispatch.

Unlike the order fact, which keeps every order, dispatch takes only orders
whose zone is certain, and must never see one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import normalize_zip


class DoubledOrders(ValueError):
    """A lookup has two answers for one key, so a join would double orders."""


def _refuse_doubles(rows: DataFrame, key: str, what: str) -> None:
    """Raise if distinct ``rows`` hold a ``key`` twice."""
    doubled = rows.groupBy(key).count().where("count > 1")
    some = [r[0] for r in doubled.orderBy(key).limit(5).collect()]
    if some:
        raise DoubledOrders(f"{what}: {doubled.count()} values of {key}, such as {', '.join(map(str, some))}")


def zone_orders(spark: SparkSession, orders: DataFrame, customers: DataFrame, zip_zones: DataFrame, zones: DataFrame, out_path: str) -> DataFrame:
    """One row per order whose customer's zip has a zone, with the zone's state.

    Writes the orders under ``out_path/orders``, the number of ``returned`` and
    ``dropped`` orders and of mapped zones that ``zones`` lacks under
    ``out_path/counts``, and these zones under ``out_path/unknown_zones``.

    Raises ``DoubledOrders``, before anything is written, if a customer has two
    different rows or a zip two zones.
    """
    people = customers.distinct()
    zips = zip_zones.select(normalize_zip("zip_code_prefix").alias("zip"), "zone_id").where("zip is not null").distinct()
    _refuse_doubles(people, "customer_id", "customers with two different rows")
    _refuse_doubles(zips, "zip", "zips in two zones")
    known = zones.select("zone_id", F.col("dominant_state").alias("state")).dropDuplicates(["zone_id"])
    unknown = zips.select("zone_id").where("zone_id is not null").distinct().join(known, "zone_id", "left_anti")
    unknown.coalesce(1).write.parquet(f"{out_path}/unknown_zones")

    seen = Observation()
    zoned = (orders.select("order_id", "customer_id").distinct()
             .join(people.select("customer_id", normalize_zip("customer_zip_code_prefix").alias("zip")), "customer_id", "left")
             .join(zips, "zip", "left")
             .observe(seen, F.count_if(F.col("zone_id").isNotNull()).alias("returned"), F.count_if(F.col("zone_id").isNull()).alias("dropped")))
    zoned.where("zone_id is not null").join(known, "zone_id", "left").select("order_id", "customer_id", "zone_id", "state").write.parquet(f"{out_path}/orders")
    counts = [(k, int(seen.get[k])) for k in ("returned", "dropped")] + [("unknown_zones", spark.read.parquet(f"{out_path}/unknown_zones").count())]
    spark.createDataFrame(counts, "what string, row_count bigint").coalesce(1).write.parquet(f"{out_path}/counts")
    return spark.read.parquet(f"{out_path}/orders")
