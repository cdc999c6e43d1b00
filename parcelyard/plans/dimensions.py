"""Dimension builders: zone, weather, driver and failure reason.

The date dimension lives in ``plans.calendar`` with the holiday and event
seeds it depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import date_key, surrogate_key
from parcelyard.operators.joins import bounded_broadcast

# Zones are hexagonal cells of one country, so the zone table is bounded by
# geography (about 10^5 cells at the finest zoning in use); broadcasting it
# is safe up to this many rows and falls back to a shuffle beyond.
MAX_ZONE_ROWS = 2_000_000

# Weather has one row per zone and day, so it grows with geography and the
# calendar, never with orders or attempts (about 5.4 million rows for every
# zone over two years).  Fact rows look up their day's severity through a
# broadcast of (zone, day, severity) up to this many rows, which keeps the
# facts' own partitioning; beyond it the lookup shuffles.
MAX_ZONE_DAY_ROWS = 10_000_000

SEVERITY_ORDER = ("High", "Medium", "Low")

# Failure-reason catalogue: id, category and description (FR01-04 customer,
# FR05-07 operations, FR08-09 external; FR09 is severe weather).
FAILED_REASONS = [
    ("FR01", "customer", "Nobody was there to take the parcel"),
    ("FR02", "customer", "The customer could not be reached by phone"),
    ("FR03", "customer", "The address is wrong or incomplete"),
    ("FR04", "customer", "The customer no longer wanted the order"),
    ("FR05", "operations", "The route had more stops than the day allowed"),
    ("FR06", "operations", "The parcel was damaged or lost on the way"),
    ("FR07", "operations", "The vehicle broke down"),
    ("FR08", "external", "The road to the address was closed"),
    ("FR09", "external", "Severe weather stopped the delivery"),
]
FAILED_REASON_IDS = tuple(r[0] for r in FAILED_REASONS)
SEVERE_WEATHER_REASON = "FR09"


def build_dim_zone(zones: DataFrame) -> DataFrame:
    """Zone dimension: surrogate key and a label ``<state>-<rank>``.

    The rank is the 1-based position of zone_id within its state in
    code-point order, padded to four digits and never cut.  The window is
    partitioned by state; zones are bounded by geography, so a big state is
    still a small partition.
    """
    w = Window.partitionBy("dominant_state").orderBy("zone_id")
    return zones.select(
        surrogate_key("zone_id").alias("zone_key"),
        "zone_id", "centroid_lat", "centroid_lng", "point_count", "dominant_state",
        F.concat(F.col("dominant_state"), F.lit("-"),
                 F.format_string("%04d", F.row_number().over(w))).alias("zone_label"))


def zone_weather_percentiles(weather: DataFrame) -> DataFrame:
    """Per zone: observation count and exact p90/p95 of mean temperature and rain.

    ``percentile`` is exact (linear interpolation), not approximate.  Its
    buffer holds one zone's days, which the calendar bounds to a few
    thousand values however large the data grows.
    """
    temp = F.percentile("temp_avg_c", [0.9, 0.95])
    rain = F.percentile("precipitation_mm", [0.9, 0.95])
    return (weather.groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("n_observations"), temp.alias("_t"), rain.alias("_r"))
            .select("zone_id", "n_observations",
                    F.col("_t")[0].alias("temp_p90"), F.col("_t")[1].alias("temp_p95"),
                    F.col("_r")[0].alias("rain_p90"), F.col("_r")[1].alias("rain_p95")))


def with_zone_percentiles(weather: DataFrame) -> DataFrame:
    """Staged weather with its zone's observation count and percentiles on every row.

    A window over the zone instead of an aggregate joined back: staged
    weather has one row per zone and day, so a zone's window holds at most
    one row per calendar day, even for the busiest zone.
    """
    w = Window.partitionBy("zone_id")
    temp = F.percentile("temp_avg_c", [0.9, 0.95]).over(w)
    rain = F.percentile("precipitation_mm", [0.9, 0.95]).over(w)
    return (weather.withColumns({"n_observations": F.count(F.lit(1)).over(w), "_t": temp, "_r": rain})
            .withColumns({"temp_p90": F.col("_t")[0], "temp_p95": F.col("_t")[1],
                          "rain_p90": F.col("_r")[0], "rain_p95": F.col("_r")[1]})
            .drop("_t", "_r"))


def severity_bucket() -> F.Column:
    """Severity of a zone-day against its zone's own percentiles."""
    def ge(a, b):
        return F.coalesce(F.col(a) >= F.col(b), F.lit(False))
    high = ge("temp_avg_c", "temp_p95") | ge("precipitation_mm", "rain_p95")
    medium = ge("temp_avg_c", "temp_p90") | ge("precipitation_mm", "rain_p90")
    return (F.when(F.col("n_observations") < 30, F.lit("Unknown"))
            .when(high, F.lit("High")).when(medium, F.lit("Medium")).otherwise(F.lit("Low")))


def build_dim_weather(weather: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """One row per staged zone-day with readings, observation count and severity.

    Percentiles come from a window over the zone; the zone key comes from
    the zone dimension (NULL for a zone it lacks), broadcast behind a size
    check since zones are bounded by geography.
    """
    zkeys = bounded_broadcast(dim_zone.select("zone_id", "zone_key"), MAX_ZONE_ROWS)
    return (with_zone_percentiles(weather).join(zkeys, "zone_id", "left")
            .select(surrogate_key("zone_id", "weather_date").alias("weather_key"),
                    "zone_key", date_key("weather_date").alias("date_key"),
                    "zone_id", "weather_date", "temp_avg_c", "temp_max_c", "temp_min_c",
                    "precipitation_mm", "n_observations",
                    severity_bucket().alias("weather_severity_bucket")))


def heavy_rain_days(weather: DataFrame, mm: float = 20.0) -> DataFrame:
    """Zone-days with rain strictly above ``mm`` (NULL is never heavy)."""
    return (weather.where(F.col("precipitation_mm") > F.lit(mm))
            .select("zone_id", "weather_date", "precipitation_mm"))


def build_dim_driver(versions: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Driver versions with a driver key and the home zone's key."""
    zkeys = bounded_broadcast(
        dim_zone.select(F.col("zone_id").alias("home_zone_id"), F.col("zone_key").alias("home_zone_key")),
        MAX_ZONE_ROWS)
    return (versions.join(zkeys, "home_zone_id", "left")
            .select(surrogate_key("driver_version_id").alias("driver_key"),
                    "driver_version_id", "driver_id", "driver_name", "vehicle_type",
                    "home_zone_id", "home_zone_key", "hire_date", "driver_status",
                    "version_number", "row_effective_date", "row_end_date", "is_current"))


def build_dim_failed_reason(spark: SparkSession) -> DataFrame:
    """The static failure-reason catalogue with a surrogate key."""
    rows = spark.createDataFrame(
        FAILED_REASONS, "failed_reason_id string, failed_reason_category string, failed_reason_desc string")
    return rows.select(surrogate_key("failed_reason_id").alias("failed_reason_key"),
                       "failed_reason_id", "failed_reason_category", "failed_reason_desc")


def referenced_keys(*refs: DataFrame) -> DataFrame:
    """Distinct union of non-NULL (zone_id, weather_date) references."""
    out = None
    for r in refs:
        r = r.select("zone_id", "weather_date").where(
            F.col("zone_id").isNotNull() & F.col("weather_date").isNotNull())
        out = r if out is None else out.unionByName(r)
    return out.distinct()


def prune_dimension(dim: DataFrame, refs: DataFrame, keys=("zone_id", "weather_date")) -> DataFrame:
    """Rows of ``dim`` that some reference points at (a left-semi join)."""
    return dim.join(refs, list(keys), "left_semi").select(*dim.columns)
