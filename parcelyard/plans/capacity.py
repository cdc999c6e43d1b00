"""Reports for planning dispatch capacity: when orders run late, which drivers
leave their home zone, how far they drive between stops, and how the calendar and the weather affect first attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import TIER_3, date_key_within, day_of_week_sunday0, haversine_km, safe_ratio
from parcelyard.operators.joins import bounded_broadcast
from parcelyard.plans.calendar import DEFAULT_CALENDAR, CalendarSettings


def breach_rate_by_weekday(orders: DataFrame, cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Orders, deliveries and late deliveries per purchase weekday (Sunday 0) and hour.

    Covers purchases of the clean window.  A delivery at the estimated time is
    not late, and one outside the calendar's dates does not count as delivered.
    """
    day = F.to_date("purchase_ts")
    delivered = date_key_within("delivered_ts", cal.start, cal.end).isNotNull()
    return (orders.where((day >= F.lit(cal.clean_start)) & (day < F.lit(cal.clean_end)))
            .groupBy(day_of_week_sunday0("purchase_ts").alias("day_of_week"), F.hour("purchase_ts").alias("purchase_hour"))
            .agg(F.count("*").alias("total_orders"), F.count_if(delivered).alias("delivered_orders"),
                 F.count_if(delivered & (F.col("delivered_ts") > F.col("estimated_ts"))).alias("breached_orders"))
            .withColumn("breach_rate", safe_ratio("breached_orders", "delivered_orders")))


def driver_out_of_zone_share(enriched: DataFrame) -> DataFrame:
    """Share of attempts outside the driver's home zone of that day, per driver and month.

    Attempts without a driver version valid that day are left out.
    """
    return (enriched.where("driver_version_number is not null")
            .groupBy("driver_id", F.date_format("attempt_date", "yyyy-MM").alias("attempt_month"))
            .agg(F.count("*").alias("total_attempts"),
                 F.count_if(~F.col("is_home_zone_driver_flag")).alias("out_of_zone_attempts"))
            .withColumn("out_of_zone_share", safe_ratio("out_of_zone_attempts", "total_attempts")))


def first_attempt_by_calendar_tier(enriched: DataFrame, calendar_risk: DataFrame) -> DataFrame:
    """First-attempt success per calendar tier of the day and weather severity.

    Days that are neither holiday nor campaign are neutral.  Attempts without
    weather are left out.  The rate is over all orders with an attempt in the group.
    """
    tiers = calendar_risk.select(F.col("calendar_date").alias("attempt_date"), "effective_tier")
    first = F.col("is_first_attempt_flag")
    return (enriched.where("weather_severity_bucket is not null").join(tiers, "attempt_date", "left")
            .groupBy(F.coalesce("effective_tier", F.lit(TIER_3)).alias("calendar_tier"), "weather_severity_bucket")
            .agg(F.count_distinct("order_id").alias("total_orders"), F.count_if(first).alias("first_attempts"),
                 F.count_if(first & (F.col("attempt_status") == "success")).alias("first_attempt_successes"))
            .withColumn("first_attempt_success_rate", safe_ratio("first_attempt_successes", "total_orders")))


def driver_daily_distance(attempts: DataFrame, orders: DataFrame, customer_zips: DataFrame, zip_points: DataFrame,
                          max_zip_rows: int = 2_000_000) -> DataFrame:
    """Stops of each driver's day and the kilometres between them, in the order of the attempts.

    A stop lies at the point of its customer's zip.  Stops without a known
    point count as stops, but are passed over on the way.  The distance is 0
    with one located stop and NULL with none.  Ways to and from a depot don't
    count.
    """
    points = bounded_broadcast(zip_points.select(F.col("zip_code_prefix").alias("zip"), F.struct("geolocation_lat", "geolocation_lng").alias("at")), max_zip_rows)
    stops = (attempts.where("driver_id is not null").select("driver_id", F.to_date("attempt_timestamp").alias("work_date"), "attempt_timestamp", "attempt_id", "order_id")
             .join(orders.select("order_id", "customer_id"), "order_id", "left").join(customer_zips, "customer_id", "left").join(points, "zip", "left"))
    earlier = Window.partitionBy("driver_id", "work_date").orderBy("attempt_timestamp", "attempt_id").rowsBetween(Window.unboundedPreceding, -1)
    way = stops.withColumn("_from", F.last("at", ignorenulls=True).over(earlier))
    km = haversine_km("_from.geolocation_lat", "_from.geolocation_lng", "at.geolocation_lat", "at.geolocation_lng")
    return way.groupBy("driver_id", "work_date").agg(
        F.count("*").alias("stops"), F.count("at").alias("located_stops"),
        F.when(F.count("at") > 0, F.coalesce(F.sum(km), F.lit(0.0))).alias("distance_km"))
