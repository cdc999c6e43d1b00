"""Failed attempts by reason: the bridge between orders and reasons, and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import month_label, safe_ratio, surrogate_key
from parcelyard.operators.lifecycle import seconds_between
from parcelyard.plans.dimensions import FAILED_REASON_IDS, FAILED_REASONS


def _judged(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Failed attempts with a reason, and why one can't be bridged (``left_out``)."""
    failed = attempts.where("attempt_status = 'failed' and failed_reason_id is not null")
    known = orders.select(F.col("order_id").alias("_order")).distinct()
    return failed.join(known, F.col("order_id") == F.col("_order"), "left").withColumn(
        "left_out", F.when(~F.col("failed_reason_id").isin(*FAILED_REASON_IDS), F.lit("unknown reason")).when(F.col("_order").isNull(), F.lit("unknown order")))


def order_reason_bridge(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order and reason it failed for, with the number and the times of these attempts.

    ``attempts`` are staged, one row each.  Attempts with an unknown reason or
    order are left out, so both sides of the bridge always resolve.
    """
    return (_judged(attempts, orders).where("left_out is null").groupBy("order_id", "failed_reason_id")
            .agg(F.count("*").alias("failed_attempts"), F.min("attempt_timestamp").alias("first_failed_at"), F.max("attempt_timestamp").alias("last_failed_at"))
            .select("order_id", "failed_reason_id", surrogate_key("failed_reason_id").alias("failed_reason_key"),
                    "failed_attempts", "first_failed_at", "last_failed_at"))


def left_out_attempts(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """How many failed attempts the bridge leaves out, per cause."""
    return _judged(attempts, orders).where("left_out is not null").groupBy(F.col("left_out").alias("cause")).agg(F.count("*").alias("failed_attempts"))


def reason_report(spark: SparkSession, bridge: DataFrame) -> DataFrame:
    """Per reason its failed attempts, affected orders, orders it hit again, and its share of all failures."""
    counts = bridge.groupBy("failed_reason_id").agg(
        F.sum("failed_attempts").alias("failed_attempts"), F.count("*").alias("orders_affected"), F.count_if(F.col("failed_attempts") > 1).alias("repeat_orders"))
    reasons = spark.createDataFrame([r[:2] for r in FAILED_REASONS], "failed_reason_id string, failed_reason_category string")
    rows = reasons.join(counts, "failed_reason_id", "left").fillna(0)
    every = F.sum("failed_attempts").over(Window.partitionBy())  # nine rows
    return rows.select("failed_reason_id", "failed_reason_category", "failed_attempts", "orders_affected", "repeat_orders",
                       safe_ratio("failed_attempts", every).alias("share_of_failures"))


def driver_scorecard(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per driver and month the orders handled and delivered, failed attempts, and how punctual deliveries were.

    ``orders`` are staged.  Delivered orders that it lacks count only as handled and delivered.
    """
    month = ["driver_id", "attempt_month"]
    # One row per driver, month and order, so that distinct orders are plain counts.
    per_order = (attempts.where("driver_id is not null").groupBy("driver_id", month_label("attempt_timestamp").alias("attempt_month"), "order_id")
                 .agg(F.count_if(F.col("attempt_status") == "failed").alias("failed"),
                      F.coalesce(F.bool_or(F.col("attempt_status") == "success"), F.lit(False)).alias("delivered")))
    times = orders.select("order_id", "delivered_ts", "estimated_ts", (seconds_between("carrier_ts", "delivered_ts") / 86400.0).alias("days"))
    rows = per_order.join(times, "order_id", "left")
    timed = F.col("delivered") & F.col("delivered_ts").isNotNull()
    return rows.groupBy(*month).agg(
        F.count("order_id").alias("orders_handled"), F.count_if("delivered").alias("orders_delivered"), F.sum("failed").alias("failed_attempts"),
        safe_ratio(F.count_if(timed & (F.col("delivered_ts") <= F.col("estimated_ts"))), F.count_if(timed)).alias("on_time_rate"),
        F.avg(F.when(F.col("delivered"), F.col("days"))).alias("avg_delivery_days"))


def late_delivery_causes(orders: DataFrame, items: DataFrame, start: str = "2017-01-01", end: str = "2018-09-01") -> DataFrame:
    """Late orders per purchase month, by who lost the time: the seller before hand-over or the last mile after it."""
    late = orders.where((F.col("purchase_ts") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("purchase_ts") < F.lit(end).cast("timestamp_ntz")) & (F.col("delivered_ts") > F.col("estimated_ts")))
    limits = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("limit"))
    cause = (F.when(F.col("carrier_ts").isNull() | F.col("limit").isNull(), F.lit("unknown"))
             .when(F.col("carrier_ts") > F.col("limit"), F.lit("seller_handover")).otherwise(F.lit("last_mile")))
    rows = late.join(limits, "order_id", "left").groupBy(month_label("purchase_ts").alias("order_month"), cause.alias("cause")).agg(
        F.count("*").alias("late_orders"), F.avg(seconds_between("estimated_ts", "delivered_ts") / 86400.0).alias("avg_days_late"))
    every = F.sum("late_orders").over(Window.partitionBy("order_month"))
    return rows.select("order_month", "cause", "late_orders", safe_ratio("late_orders", every).alias("share_of_late"), "avg_days_late")
