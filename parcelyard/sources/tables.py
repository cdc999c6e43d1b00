"""Reading landed tables.

Every landed table is a Parquet dataset named after the table under one
source folder.  Reads are lazy: Catalyst prunes columns and pushes filters
into the scan, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landing-table schemas, as extracted (before staging).
TS = T.TimestampNTZType()
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", TS),
        T.StructField("order_approved_at", TS),
        T.StructField("order_delivered_carrier_date", TS),
        T.StructField("order_delivered_customer_date", TS),
        T.StructField("order_estimated_delivery_date", TS),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", TS),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]),
    "geolocation": T.StructType([
        T.StructField("geolocation_zip_code_prefix", T.StringType()),
        T.StructField("geolocation_lat", T.DoubleType()),
        T.StructField("geolocation_lng", T.DoubleType()),
        T.StructField("geolocation_city", T.StringType()),
        T.StructField("geolocation_state", T.StringType()),
    ]),
    "zones": T.StructType([
        T.StructField("zone_id", T.StringType()),
        T.StructField("centroid_lat", T.DoubleType()),
        T.StructField("centroid_lng", T.DoubleType()),
        T.StructField("point_count", T.LongType()),
        T.StructField("dominant_state", T.StringType()),
    ]),
    "zip_zones": T.StructType([
        T.StructField("zip_code_prefix", T.StringType()),
        T.StructField("zone_id", T.StringType()),
    ]),
    "driver_snapshots": T.StructType([
        T.StructField("snapshot_at", TS),
        T.StructField("driver_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("hire_date", TS),
        T.StructField("status", T.StringType()),
    ]),
    "delivery_attempts": T.StructType([
        T.StructField("attempt_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("attempt_timestamp", TS),
        T.StructField("attempt_status", T.StringType()),
        T.StructField("failed_reason_id", T.StringType()),
    ]),
    "weather_daily": T.StructType([
        T.StructField("date", TS),
        T.StructField("zone_id", T.StringType()),
        T.StructField("temp_avg_c", T.DoubleType()),
        T.StructField("temp_min_c", T.DoubleType()),
        T.StructField("temp_max_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", TS),
    ]),
    "weather_responses": T.StructType([
        T.StructField("request_id", T.StringType()),
        T.StructField("zone_ids", T.ArrayType(T.StringType())),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", TS),
    ]),
    "holiday_responses": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", TS),
    ]),
    "weather_hourly": T.StructType([
        T.StructField("zone_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("observed_at", TS),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
    ]),
    "landed_files": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", TS),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content_base64", T.StringType()),
    ]),
    "campaign_ranges": T.StructType([
        T.StructField("event_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table by name; an unknown name is an error."""
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.parquet(table_path(source_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table, or a typed empty frame while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    path = table_path(source_dir, name)
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_table_or_empty(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landing table, or a typed empty frame when it has not been landed yet."""
    if table_exists(spark, source_dir, name):
        return read_table(spark, source_dir, name)
    return spark.createDataFrame([], SOURCE_SCHEMAS[name])
