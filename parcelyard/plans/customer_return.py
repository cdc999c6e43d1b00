"""Whether customers come back, by how their first order went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import safe_ratio


def repeat_purchase_after_late_delivery(orders: DataFrame, customers: DataFrame, days: int = 180) -> DataFrame:
    """Share of customers who buy again within ``days`` of their first delivery, for late and punctual first orders.

    ``orders`` and ``customers`` are staged.  A person may have several
    customer ids.  Only people whose first delivery lies at least ``days``
    before the latest purchase count, so all are followed equally long.
    Orders placed while the first one was still on its way are no return.
    """
    followed = F.make_dt_interval(F.lit(days))
    owned = orders.join(customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"]), "customer_id").select(
        F.col("customer_unique_id").alias("person"), "order_id", "purchase_ts", "delivered_ts", "estimated_ts")
    first = owned.groupBy("person").agg(F.min(F.struct("purchase_ts", "order_id", "delivered_ts", "estimated_ts")).alias("first"))
    latest = orders.agg(F.max("purchase_ts").alias("_latest"))  # one row
    first = first.crossJoin(F.broadcast(latest)).where(F.col("first.delivered_ts") + followed <= F.col("_latest")).select(
        "person", F.col("first.order_id").alias("_first"), F.col("first.delivered_ts").alias("_arrived"),
        (F.col("first.delivered_ts") > F.col("first.estimated_ts")).alias("first_order_late"))
    again = owned.select("person", "order_id", "purchase_ts").join(first.select("person", "_first", "_arrived"), "person").where(
        (F.col("order_id") != F.col("_first")) & (F.col("purchase_ts") > F.col("_arrived")) & (F.col("purchase_ts") <= F.col("_arrived") + followed))
    rows = first.join(again.select("person", F.lit(True).alias("_returned")).distinct(), "person", "left")
    return rows.groupBy("first_order_late").agg(F.count("*").alias("customers"), F.count("_returned").alias("returning_customers")).withColumn(
        "return_rate", safe_ratio("returning_customers", "customers"))
