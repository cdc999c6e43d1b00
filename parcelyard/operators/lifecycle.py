"""Order lifecycle steps: zone lookup, masking, durations, labels, flags, totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.operators.joins import bounded_broadcast

MONEY = "decimal(18,2)"


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def with_durations(orders: DataFrame) -> DataFrame:
    """Signed, NULL-propagating durations in hours or days."""
    return orders.withColumns({
        "approval_lag_hours": seconds_between("purchase_ts", "approved_ts") / F.lit(3600.0),
        "carrier_lag_days": seconds_between("approved_ts", "carrier_ts") / F.lit(86400.0),
        "total_fulfillment_days": seconds_between("purchase_ts", "delivered_ts") / F.lit(86400.0),
        "last_mile_delivery_days": seconds_between("carrier_ts", "delivered_ts") / F.lit(86400.0),
        "estimated_delivery_delay_days":
            seconds_between("estimated_ts", "delivered_ts") / F.lit(86400.0),
    })


def last_mile_quality(carrier: Column, delivered: Column, days: Column) -> Column:
    return (F.when(carrier.isNull() | delivered.isNull(), F.lit("missing_timestamp"))
            .when(days < 0, F.lit("negative_duration"))
            .when(days == 0, F.lit("zero_duration"))
            .otherwise(F.lit("valid")))


def with_duration_quality(orders: DataFrame) -> DataFrame:
    return orders.withColumn("last_mile_duration_quality", last_mile_quality(
        F.col("carrier_ts"), F.col("delivered_ts"), F.col("last_mile_delivery_days")))


def with_outcome_flags(orders: DataFrame) -> DataFrame:
    """Breach (NULL if undelivered), eligible, successful and unresolved flags."""
    delivered = F.col("delivered_ts")
    eligible = F.col("carrier_ts").isNotNull()
    status = F.col("order_status")
    return orders.withColumns({
        "estimated_delivery_breach_flag":
            F.when(delivered.isNotNull(), delivered > F.col("estimated_ts")),
        "is_eligible_flag": eligible,
        "is_successful_flag": eligible & (status == "delivered") & delivered.isNotNull(),
        "is_unresolved_outcome_flag":
            eligible & ~status.isin("delivered", "canceled", "unavailable"),
    })


def mask_after(orders: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Rewind delivered orders to how they looked at ``cutoff``.

    Carrier and delivery times after the cutoff become NULL; the status
    becomes ``processing`` if the carrier time was masked, else ``shipped`` if
    the delivery time was.  Every rule sees the original values (one
    ``withColumns``).  No cutoff means no change.
    """
    if cutoff is None:
        return orders.withColumn("is_demo_masked_flag", F.lit(False))
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")  # as text, so no time zone moves it
    is_delivered = F.col("order_status") == "delivered"
    carrier_masked = is_delivered & (F.col("carrier_ts") > cut)
    delivered_masked = is_delivered & (F.col("delivered_ts") > cut)
    carrier_masked = F.coalesce(carrier_masked, F.lit(False))
    delivered_masked = F.coalesce(delivered_masked, F.lit(False))
    return orders.withColumns({
        "carrier_ts": F.when(carrier_masked, F.lit(None)).otherwise(F.col("carrier_ts")),
        "delivered_ts": F.when(delivered_masked, F.lit(None)).otherwise(F.col("delivered_ts")),
        "order_status": (F.when(carrier_masked, F.lit("processing"))
                         .when(delivered_masked, F.lit("shipped"))
                         .otherwise(F.col("order_status"))),
        "is_demo_masked_flag": carrier_masked | delivered_masked,
    })


def order_totals(items: DataFrame) -> DataFrame:
    """Per order present in the (distinct) item lines: exact price and freight sums, line count."""
    return (items.groupBy("order_id")
            .agg(F.sum(F.col("price").cast(MONEY)).cast(MONEY).alias("total_price"),
                 F.sum(F.col("freight_value").cast(MONEY)).cast(MONEY).alias("total_freight"),
                 F.count(F.lit(1)).alias("item_count")))


def attach_zone(orders: DataFrame, customer_zips: DataFrame, zip_lookup: DataFrame,
                max_zip_rows: int = 2_000_000) -> DataFrame:
    """Left joins order -> customer -> zip -> zone; unmapped orders keep a NULL zone.

    The zip map is bounded by the number of postal prefixes, so it is
    broadcast behind a row-count check; beyond the bound it is shuffled.
    """
    zips = bounded_broadcast(zip_lookup, max_zip_rows)
    return (orders.join(customer_zips, "customer_id", "left")
            .join(zips, "zip", "left")
            .drop("zip"))
