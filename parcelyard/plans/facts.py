"""Fact builders: order lifecycle (accumulating snapshot), delivery attempts
(transaction) and driver daily KPIs (periodic snapshot), plus the
incremental order merge and retry-risk scoring.

Keys that are pure functions of natural keys (date keys, weather and driver
keys) are computed instead of joined; a dimension is joined only when the
key must be NULL for a member it lacks (zones).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import (
    date_key, date_key_within, safe_ratio, surrogate_key,
)
from parcelyard.operators.joins import bounded_broadcast, expand_over_calendar, point_in_time_join
from parcelyard.operators.lifecycle import (
    attach_zone, mask_after, order_totals, with_duration_quality, with_durations,
    with_outcome_flags,
)
from parcelyard.plans.calendar import DEFAULT_CALENDAR, CalendarSettings
from parcelyard.plans.dimensions import FAILED_REASON_IDS, MAX_ZONE_DAY_ROWS, MAX_ZONE_ROWS

LIFECYCLE_COLUMNS = [
    "order_id", "customer_id", "zone_id", "order_status", "purchase_ts", "approved_ts",
    "carrier_ts", "delivered_ts", "estimated_ts", "approval_lag_hours", "carrier_lag_days",
    "total_fulfillment_days", "last_mile_delivery_days", "estimated_delivery_delay_days",
    "last_mile_duration_quality", "estimated_delivery_breach_flag", "is_eligible_flag",
    "is_successful_flag", "is_unresolved_outcome_flag", "total_price", "total_freight",
    "item_count", "delivery_severity",
]

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "customer_zone_key", "purchase_date_key", "approved_date_key",
    "carrier_date_key", "delivered_date_key", "estimated_delivery_date_key",
    "delivery_weather_key", "order_status", "is_demo_masked_flag", "approval_lag_hours",
    "carrier_lag_days", "total_fulfillment_days", "last_mile_delivery_days",
    "estimated_delivery_delay_days", "last_mile_duration_quality",
    "estimated_delivery_breach_flag", "is_eligible_flag", "is_successful_flag",
    "is_unresolved_outcome_flag", "total_price", "total_freight", "item_count",
]


def order_lifecycle(orders: DataFrame, customer_zips: DataFrame, zip_lookup: DataFrame,
                    items: DataFrame, dim_weather: DataFrame,
                    cutoff: dt.datetime | None = None) -> DataFrame:
    """One row per order: zone, milestones, durations, label, flags, totals, delivery weather.

    ``orders`` and ``items`` are staged (one row per order / item line).
    Masking (``cutoff``) comes before every measure.  Item totals are
    aggregated and joined first, while the staged orders are still
    hash-partitioned by order_id, so that join adds no exchange; only then
    are orders shuffled by customer for the zone.  The delivery day's
    severity comes from a size-checked broadcast of the zone-day weather, so
    orders are not reshuffled by zone and day.
    """
    o = orders.join(order_totals(items), "order_id", "left")
    o = attach_zone(o, customer_zips, zip_lookup)
    o = mask_after(o, cutoff)
    o = with_outcome_flags(with_duration_quality(with_durations(o)))
    sev = bounded_broadcast(
        dim_weather.select("zone_id", F.col("weather_date").alias("_delivery_date"),
                           F.col("weather_severity_bucket").alias("delivery_severity")),
        MAX_ZONE_DAY_ROWS)
    o = (o.withColumn("_delivery_date", F.to_date("delivered_ts"))
         .join(sev, ["zone_id", "_delivery_date"], "left"))
    return o.select(*LIFECYCLE_COLUMNS, "is_demo_masked_flag")


def fact_order_lifecycle(lifecycle: DataFrame, dim_zone: DataFrame,
                         cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """The order fact: role-playing date keys, zone and weather keys; never drops an order."""
    zkeys = bounded_broadcast(dim_zone.select("zone_id", F.col("zone_key").alias("customer_zone_key")),
                              MAX_ZONE_ROWS)
    roles = {"purchase_date_key": "purchase_ts", "approved_date_key": "approved_ts",
             "carrier_date_key": "carrier_ts", "delivered_date_key": "delivered_ts",
             "estimated_delivery_date_key": "estimated_ts"}
    weather_key = F.when(F.col("delivery_severity").isNotNull(),
                         surrogate_key("zone_id", F.to_date("delivered_ts")))
    return (lifecycle.join(zkeys, "zone_id", "left")
            .withColumns({k: date_key_within(v, cal.start, cal.end) for k, v in roles.items()})
            .withColumn("delivery_weather_key", weather_key)
            .select(*FACT_ORDER_COLUMNS))


def merge_order_fact(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``state`` on order_id; returns the next state.

    New orders are inserted; a stored row with no delivered_date_key and a
    status other than canceled or unavailable is replaced; every other
    stored row is frozen.  Nothing is deleted.  One full outer join on
    order_id; the ``merge_action`` column tells what happened to each row.
    """
    s = state.select(F.col("order_id").alias("_sid"), F.struct(*FACT_ORDER_COLUMNS).alias("_s"))
    b = batch.select(F.col("order_id").alias("_bid"), F.struct(*FACT_ORDER_COLUMNS).alias("_b"))
    j = s.join(b, F.col("_sid") == F.col("_bid"), "full")
    stored_open = (F.col("_s.delivered_date_key").isNull()
                   & ~F.coalesce(F.col("_s.order_status").isin("canceled", "unavailable"), F.lit(False)))
    action = (F.when(F.col("_sid").isNull(), F.lit("inserted"))
              .when(F.col("_bid").isNull(), F.lit("kept"))
              .when(stored_open, F.lit("refreshed"))
              .otherwise(F.lit("frozen")))
    chosen = F.when(action.isin("inserted", "refreshed"), F.col("_b")).otherwise(F.col("_s"))
    return j.select(chosen.alias("_r"), action.alias("merge_action")).select("_r.*", "merge_action")


def with_attempt_flags(attempts: DataFrame) -> DataFrame:
    """First/final flags and the order's attempt count.

    The per-order figures are an aggregate (combined map-side, one row per
    order) joined back null-safely, rather than a window: a window holds all
    of an order's attempts in one task, while AQE can split a hot order's
    attempts across tasks in the join.  Attempts without an order count
    together, as one group.
    """
    per_order = attempts.groupBy(F.col("order_id").alias("_oid")).agg(
        F.max("attempt_number").alias("_max_no"),
        F.count(F.lit(1)).alias("total_attempts_for_order"))
    return (attempts.join(per_order, attempts["order_id"].eqNullSafe(per_order["_oid"]), "left")
            .select(*attempts.columns,
                    (F.col("attempt_number") == 1).alias("is_first_attempt_flag"),
                    (F.col("attempt_number") == F.col("_max_no")).alias("is_final_attempt_flag"),
                    "total_attempts_for_order"))


def enrich_attempts(attempts: DataFrame, versions: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Attempts with flags, the driver version valid that day, the day's weather and home-zone flag."""
    a = with_attempt_flags(attempts).withColumn("attempt_date", F.to_date("attempt_timestamp"))
    v = versions.select("driver_id", F.col("version_number").alias("driver_version_number"),
                        "row_effective_date", "row_end_date", F.col("home_zone_id").alias("_home"))
    a = point_in_time_join(a, v, "driver_id", "attempt_date", "row_effective_date", "row_end_date")
    sev = bounded_broadcast(
        dim_weather.select("zone_id", F.col("weather_date").alias("attempt_date"), "weather_severity_bucket"),
        MAX_ZONE_DAY_ROWS)
    a = a.join(sev, ["zone_id", "attempt_date"], "left")
    home = F.when(F.col("driver_version_number").isNotNull(), F.col("zone_id") == F.col("_home"))
    return a.select(
        "attempt_id", "order_id", "driver_id", "zone_id", "attempt_number", "attempt_timestamp",
        "attempt_date", "attempt_status", "failed_reason_id", "is_first_attempt_flag",
        "is_final_attempt_flag", "total_attempts_for_order", "driver_version_number",
        "weather_severity_bucket", home.alias("is_home_zone_driver_flag"))


def fact_delivery_attempts(enriched: DataFrame, dim_zone: DataFrame,
                           cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """The attempt transaction fact with date, zone, driver, weather and reason keys."""
    zkeys = bounded_broadcast(dim_zone.select("zone_id", "zone_key"), MAX_ZONE_ROWS)
    driver_key = F.when(F.col("driver_version_number").isNotNull(),
                        surrogate_key(surrogate_key("driver_id", "driver_version_number")))
    weather_key = F.when(F.col("weather_severity_bucket").isNotNull(),
                         surrogate_key("zone_id", "attempt_date"))
    reason_key = F.when(F.col("failed_reason_id").isin(*FAILED_REASON_IDS),
                        surrogate_key("failed_reason_id"))
    return (enriched.join(zkeys, "zone_id", "left")
            .select("attempt_id", "order_id", "attempt_number", "attempt_timestamp",
                    F.col("attempt_status").alias("attempt_outcome"),
                    date_key_within("attempt_date", cal.start, cal.end).alias("attempt_date_key"),
                    "zone_key", driver_key.alias("driver_key"), weather_key.alias("weather_key"),
                    reason_key.alias("failed_reason_key"), "is_first_attempt_flag",
                    "is_final_attempt_flag", "is_home_zone_driver_flag"))


def driver_day_totals(enriched: DataFrame) -> DataFrame:
    """Per (driver, version, day): attempts, successes, failures and distinct zones."""
    return (enriched.where(F.col("driver_version_number").isNotNull())
            .groupBy("driver_id", F.col("driver_version_number").alias("version_number"),
                     F.col("attempt_date").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("total_attempts"),
                 F.count_if(F.col("attempt_status") == "success").alias("successful_attempts"),
                 F.count_if(F.col("attempt_status") == "failed").alias("failed_attempts"),
                 F.count_distinct("zone_id").alias("zones_covered_count")))


def driver_daily(versions: DataFrame, enriched: DataFrame,
                 cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Dense version-by-day grid over the calendar; idle days have zero counts."""
    grid = expand_over_calendar(versions.select("driver_id", "version_number",
                                                "row_effective_date", "row_end_date"),
                                "row_effective_date", "row_end_date", cal.start, cal.end)
    totals = driver_day_totals(enriched)
    counts = ["total_attempts", "successful_attempts", "failed_attempts", "zones_covered_count"]
    return (grid.select("driver_id", "version_number", "activity_date")
            .join(totals, ["driver_id", "version_number", "activity_date"], "left")
            .fillna(0, subset=counts)
            .withColumn("success_rate", safe_ratio("successful_attempts", "total_attempts"))
            .withColumn("is_active_day", F.col("total_attempts") > 0)
            .select("driver_id", "version_number", "activity_date", *counts,
                    "success_rate", "is_active_day"))


def fact_driver_daily(daily: DataFrame) -> DataFrame:
    """The periodic-snapshot driver KPI fact keyed by driver version and date."""
    return daily.select(
        surrogate_key(surrogate_key("driver_id", "version_number")).alias("driver_key"),
        "driver_id", "version_number", date_key("activity_date").alias("date_key"),
        "total_attempts", "successful_attempts", "failed_attempts", "success_rate",
        "zones_covered_count", "is_active_day")


def retry_risk_scores(lifecycle: DataFrame, heavy_rain: DataFrame, calendar_risk: DataFrame,
                      zone_risk: DataFrame | None = None, default_zone_risk: float = 0.10,
                      base: float = 0.05, per_day_late: float = 0.15, rain_bonus: float = 0.20,
                      cap: float = 0.85) -> DataFrame:
    """Retry risk of each successful order with a zone, from its delivery day.

    ``min(cap, base + per_day_late * whole days late + zone risk + rain bonus
    + calendar bonus)``.  No random draws.  ``zone_risk`` is an optional
    (zone_id, zone_risk) table; zones it lacks get the default.
    """
    o = (lifecycle.where(F.col("is_successful_flag") & F.col("zone_id").isNotNull())
         .select("order_id", "zone_id", F.to_date("delivered_ts").alias("delivery_date"),
                 F.greatest(F.lit(0), F.floor("estimated_delivery_delay_days")).cast("int")
                 .alias("days_late")))
    # Heavy-rain zone-days are a subset of the zone-day weather, so they are
    # broadcast behind the same bound and the orders are not reshuffled.
    rain = bounded_broadcast(heavy_rain.select("zone_id", F.col("weather_date").alias("delivery_date"),
                                               F.lit(True).alias("heavy_rain")), MAX_ZONE_DAY_ROWS)
    cal = F.broadcast(calendar_risk.select(F.col("calendar_date").alias("delivery_date"),
                                           "calendar_bonus"))
    o = (o.join(rain, ["zone_id", "delivery_date"], "left").join(cal, "delivery_date", "left")
         .withColumn("heavy_rain", F.coalesce("heavy_rain", F.lit(False)))
         .withColumn("calendar_bonus", F.coalesce("calendar_bonus", F.lit(0.0))))
    if zone_risk is not None:
        o = o.join(bounded_broadcast(zone_risk, MAX_ZONE_ROWS), "zone_id", "left")
        zr = F.coalesce("zone_risk", F.lit(default_zone_risk))
    else:
        zr = F.lit(default_zone_risk)
    risk = F.least(F.lit(cap), F.lit(base) + F.lit(per_day_late) * F.col("days_late") + zr
                   + F.when(F.col("heavy_rain"), F.lit(rain_bonus)).otherwise(F.lit(0.0))
                   + F.col("calendar_bonus"))
    return o.select("order_id", "zone_id", "delivery_date", "days_late", "heavy_rain",
                    "calendar_bonus", risk.alias("retry_risk"))
