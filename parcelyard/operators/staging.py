"""Staging: typed, de-duplicated and normalised landed rows.

Landed tables carry exact repeats.  Where the landing contract says that rows
equal in the key are copies, repeats are dropped on the key alone: the
shuffle is keyed on a single short column instead of every column, and the
aggregate keeps one of the identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import nan_to_null, normalize_zip

ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")


def stage_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order with short milestone names."""
    return (shop_orders.dropDuplicates(["order_id"])
            .select(
                "order_id", "customer_id", "order_status",
                F.col("order_purchase_timestamp").alias("purchase_ts"),
                F.col("order_approved_at").alias("approved_ts"),
                F.col("order_delivered_carrier_date").alias("carrier_ts"),
                F.col("order_delivered_customer_date").alias("delivered_ts"),
                F.col("order_estimated_delivery_date").alias("estimated_ts"),
            ))


def stage_customers(customers: DataFrame) -> DataFrame:
    """One row per distinct customer row, zip prefix restored to five characters."""
    return (customers.distinct()
            .select("customer_id", "customer_unique_id",
                    normalize_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
                    "customer_city", "customer_state"))


def customer_zips(customers: DataFrame) -> DataFrame:
    """customer_id -> normalised zip, one row per customer."""
    return (customers.dropDuplicates(["customer_id"])
            .select("customer_id", normalize_zip("customer_zip_code_prefix").alias("zip")))


def stage_items(order_items: DataFrame) -> DataFrame:
    """Distinct item lines (rows equal in (order_id, order_item_id) are copies)."""
    return order_items.dropDuplicates(["order_id", "order_item_id"])


def stage_attempts(delivery_attempts: DataFrame) -> DataFrame:
    """Distinct attempts (rows equal in attempt_id are copies)."""
    return delivery_attempts.dropDuplicates(["attempt_id"])


def stage_geolocation(geolocation: DataFrame) -> DataFrame:
    """One representative point per normalised zip prefix.

    The lowest (lat, lng) wins, then the lowest city and state.  Written as a
    min over a struct, so the map side pre-aggregates and a zip with millions
    of repeated points never lands in one task.
    """
    best = F.min(F.struct("geolocation_lat", "geolocation_lng",
                          "geolocation_city", "geolocation_state")).alias("p")
    return (geolocation
            .select(normalize_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                    "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")
            .where(F.col("zip_code_prefix").isNotNull())
            .groupBy("zip_code_prefix").agg(best)
            .select("zip_code_prefix", "p.geolocation_lat", "p.geolocation_lng",
                    "p.geolocation_city", "p.geolocation_state"))


def dedupe_weather(weather_daily: DataFrame) -> DataFrame:
    """Staged weather: one row per (zone_id, weather_date), the latest load winning.

    NaN readings become NULL first.  The greatest ``loaded_at`` wins; among
    rows with that load time the greatest readings (NULL lowest) win.  This is
    a max over a struct, so it pre-aggregates on the map side, is idempotent
    and does not depend on row order.
    """
    readings = ["temp_avg_c", "temp_min_c", "temp_max_c", "precipitation_mm"]
    cleaned = weather_daily.select(
        "zone_id", F.to_date("date").alias("weather_date"), "loaded_at", "source",
        *[nan_to_null(c).alias(c) for c in readings])
    winner = F.max(F.struct("loaded_at", *readings, "source")).alias("w")
    return (cleaned.groupBy("zone_id", "weather_date").agg(winner)
            .select("zone_id", "weather_date",
                    *[F.col(f"w.{c}").alias(c) for c in readings],
                    F.col("w.source").alias("source"), F.col("w.loaded_at").alias("loaded_at")))


def zip_zone_lookup(zip_zones: DataFrame) -> DataFrame:
    """Normalised zip -> zone map, one row per zip.

    NULL zips are dropped and repeated pairs count once.  A zip that maps to
    two zones makes the job fail when the map is evaluated.
    """
    pairs = (zip_zones.select(normalize_zip("zip_code_prefix").alias("zip"), "zone_id")
             .where(F.col("zip").isNotNull()))
    return (pairs.groupBy("zip")
            .agg(F.min("zone_id").alias("zone_id"), F.max("zone_id").alias("_zmax"))
            .select("zip", fail_if(F.col("zone_id") != F.col("_zmax"),
                                   F.concat(F.lit("zip maps to two zones: "), F.col("zip")),
                                   F.col("zone_id")).alias("zone_id")))


def fail_if(condition: Column, message: Column, value: Column) -> Column:
    """``value``, or a failed job with ``message`` where ``condition`` holds."""
    return F.when(condition, F.raise_error(message)).otherwise(value)
