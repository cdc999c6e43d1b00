"""Workforce and weather profiles, and table metadata summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.operators.history import latest_snapshot


def workforce_vs_demand(lifecycle: DataFrame, snapshots: DataFrame, k: int = 10) -> DataFrame:
    """For the busiest zones: orders, demand share and drivers based there (latest snapshot)."""
    orders = (lifecycle.where(F.col("zone_id").isNotNull())
              .groupBy("zone_id").agg(F.count(F.lit(1)).alias("order_count")))
    total = orders.agg(F.sum("order_count").alias("_total"))
    drivers = (latest_snapshot(snapshots).groupBy("zone_id")
               .agg(F.count_distinct("driver_id").alias("driver_count")))
    top = orders.orderBy(F.col("order_count").desc(), "zone_id").limit(k)
    return (top.crossJoin(total).join(drivers, "zone_id", "left")
            .select("zone_id", "order_count", (F.col("order_count") / F.col("_total")).alias("demand_share"),
                    F.coalesce("driver_count", F.lit(0)).cast("bigint").alias("driver_count"))
            .orderBy(F.col("order_count").desc(), "zone_id"))


def vehicle_mix(snapshots: DataFrame) -> DataFrame:
    """Drivers per vehicle type in the latest snapshot, with their share."""
    latest = latest_snapshot(snapshots)
    total = latest.agg(F.count_distinct("driver_id").alias("_total"))
    return (latest.groupBy("vehicle_type").agg(F.count_distinct("driver_id").alias("driver_count"))
            .crossJoin(total)
            .select("vehicle_type", "driver_count", (F.col("driver_count") / F.col("_total")).alias("driver_share"))
            .orderBy(F.col("driver_count").desc(), "vehicle_type"))


def hires_per_month(snapshots: DataFrame) -> DataFrame:
    """Drivers hired per month, each driver once with its hire date in its latest snapshot."""
    per_driver = snapshots.groupBy("driver_id").agg(F.max_by("hire_date", "snapshot_at").alias("hire_date"))
    return (per_driver.groupBy(F.date_format("hire_date", "yyyy-MM").alias("hire_month"))
            .agg(F.count(F.lit(1)).alias("hires")).orderBy("hire_month"))


def pivot_by_zone(weather: DataFrame, zones: list[str], measure: str = "temp_avg_c") -> DataFrame:
    """Date-by-zone matrix of the daily mean of ``measure`` for the listed zones.

    The zone list is passed to ``pivot`` so Spark needs no extra pass to find it.
    """
    return (weather.where(F.col("zone_id").isin(*zones))
            .groupBy("weather_date").pivot("zone_id", zones).agg(F.avg(measure))
            .orderBy("weather_date"))


def daily_from_hourly(hourly: DataFrame, hour: int = 15) -> DataFrame:
    """Per zone, site and day: max and min temperature, total rain, rain at ``hour`` and the number of hours read.

    ``hourly`` has ``zone_id``, ``site``, ``observed_at``, ``temperature_c``
    and ``precipitation_mm``.  Repeated readings of an hour count once.
    """
    return (hourly.dropDuplicates(["zone_id", "site", "observed_at"]).groupBy("zone_id", "site", F.to_date("observed_at").alias("day"))
            .agg(F.max("temperature_c").alias("temp_max_c"), F.min("temperature_c").alias("temp_min_c"),
                 F.sum("precipitation_mm").alias("rain_total_mm"),
                 F.max(F.when(F.hour("observed_at") == hour, F.col("precipitation_mm"))).alias("rain_at_hour_mm"),
                 F.count("*").alias("hours_read")))


def compare_with_centre(daily: DataFrame, centre: str = "center") -> DataFrame:
    """Daily figures of every site, with how far its highest temperature and its rain are from those at the zone's centre."""
    of_centre = daily.where(F.col("site") == centre).select(
        "zone_id", "day", F.col("temp_max_c").alias("_temp"), F.col("rain_total_mm").alias("_rain"))
    return daily.join(of_centre, ["zone_id", "day"], "left").select(
        *daily.columns, (F.col("temp_max_c") - F.col("_temp")).alias("temp_max_off_centre_c"), (F.col("rain_total_mm") - F.col("_rain")).alias("rain_off_centre_mm"))


def column_metadata(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, ordinal_position, column_name, data_type) of each table's schema."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, ordinal_position int, column_name string, data_type string")


def describe_columns(columns: DataFrame) -> DataFrame:
    """Per table: column count and ``name (type)`` joined in ordinal order."""
    entries = F.sort_array(F.collect_list(F.struct(
        "ordinal_position", F.concat("column_name", F.lit(" ("), "data_type", F.lit(")")).alias("e"))))
    return (columns.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("column_count"), entries.alias("_entries"))
            .select("table_name", "column_count",
                    F.array_join(F.transform("_entries", lambda x: x["e"]), ", ").alias("columns"))
            .orderBy("table_name"))
