"""Stored API responses: classification and flattening.

Weather and holiday responses are landed as raw text bodies.  Everything
here parses them on the executors with Spark's JSON and VARIANT functions;
no body passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETRYABLE_STATUS = (429, 500, 502, 503, 504)
WEATHER_SOURCE = "open-meteo"
# Daily arrays of a weather response, and the landing column each one fills.
DAILY_ARRAYS = (
    ("time", "date"),
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("temperature_2m_mean", "temp_avg_c"),
    ("precipitation_sum", "precipitation_mm"),
)
_DAILY_TYPE = ("struct<time: array<string>, temperature_2m_max: array<double>, "
               "temperature_2m_min: array<double>, temperature_2m_mean: array<double>, "
               "precipitation_sum: array<double>>")
_EMPTY_JSON = ("{}", "[]", "null", "false", "0", '""')


def payload_verdict(status: Column, body: Column, required_key: str | None) -> Column:
    """First failing check of a stored response, or ``ok``.

    ``bad_status`` (not 200), ``invalid_json`` (does not parse, blank
    included), ``empty_body`` (parses to {}, [], null, false, 0 or ""),
    ``missing_key`` (an object lacking ``required_key``).
    """
    v = F.try_parse_json(body)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    verdict = (F.when(status != 200, F.lit("bad_status"))
               .when(v.isNull(), F.lit("invalid_json"))
               .when(F.to_json(v).isin(*_EMPTY_JSON), F.lit("empty_body")))
    if required_key:
        lacks = F.try_variant_get(v, f"$.{required_key}", "variant").isNull()
        verdict = verdict.when(is_object & lacks, F.lit("missing_key"))
    return verdict.otherwise(F.lit("ok"))


def check_weather_payloads(responses: DataFrame) -> DataFrame:
    """One verdict per stored weather response, and whether a failure is worth retrying."""
    verdict = payload_verdict(F.col("status_code"), F.col("body"), "daily")
    return (responses.select("request_id", "status_code", verdict.alias("verdict"))
            .withColumn("retryable", (F.col("verdict") == "bad_status")
                        & F.col("status_code").isin(*RETRYABLE_STATUS)))


def _elements(body: Column) -> Column:
    """The body as an array of ``{daily: ...}`` elements; one object counts as an array of one."""
    v = F.try_parse_json(body)
    elem_type = f"struct<daily: {_DAILY_TYPE}>"
    as_array = F.try_variant_get(v, "$", f"array<{elem_type}>")
    as_object = F.array(F.try_variant_get(v, "$", elem_type))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), as_object).otherwise(as_array)


def _has_daily_flags(body: Column) -> Column:
    """Per element: does it carry a ``daily`` key (NULL value or not)."""
    v = F.try_parse_json(body)
    arr = F.try_variant_get(v, "$", "array<variant>")
    one = F.array(v)
    items = F.when(F.schema_of_variant(v).startswith("OBJECT"), one).otherwise(arr)
    return F.transform(items, lambda e: F.try_variant_get(e, "$.daily", "variant").isNotNull())


def flatten_weather_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted responses as zone-day rows, plus the rejected batches with a reason.

    Element ``i`` of a body belongs to ``zone_ids[i]``; position ``j`` of its
    parallel daily arrays is one day.  A batch is rejected whole when the
    element count differs from the zone list, an element lacks ``daily``,
    an element's daily arrays differ in length, or a date can't be read.
    """
    ok = responses.where(payload_verdict(F.col("status_code"), F.col("body"), "daily") == "ok")
    parsed = ok.select("request_id", "zone_ids", "fetched_at",
                       _elements(F.col("body")).alias("elements"),
                       _has_daily_flags(F.col("body")).alias("has_daily"))
    lengths_differ = F.exists("elements", lambda e: F.size(F.array_distinct(F.array(
        *[F.coalesce(F.size(e["daily"][src]), F.lit(-1)) for src, _ in DAILY_ARRAYS]))) != 1)
    bad_dates = F.exists("elements", lambda e: F.exists(
        e["daily"]["time"], lambda day: day.isNotNull() & day.try_cast("date").isNull()))
    reason = (F.when(F.col("elements").isNull(), F.lit("unparseable_body"))
              .when(F.size("elements") != F.size("zone_ids"), F.lit("length_mismatch"))
              .when(F.exists("has_daily", lambda h: ~h) | F.exists("elements", lambda e: e["daily"].isNull()),
                    F.lit("missing_daily"))
              .when(lengths_differ, F.lit("daily_length_mismatch"))
              .when(bad_dates, F.lit("bad_date")))
    tagged = parsed.withColumn("reject_reason", reason)
    rejected = tagged.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "zone_ids", "fetched_at", "reject_reason")
    accepted = tagged.where(F.col("reject_reason").isNull())
    per_zone = accepted.select(
        "request_id", "fetched_at",
        F.inline(F.arrays_zip(F.col("zone_ids").alias("zone_id"),
                              F.col("elements").alias("element"))))
    daily = per_zone.select(
        "request_id", "fetched_at", "zone_id",
        F.inline(F.arrays_zip(*[F.col("element.daily")[src].alias(dst) for src, dst in DAILY_ARRAYS])))
    rows = daily.select(
        "request_id", "zone_id", F.col("date").try_cast("date").alias("date"),
        "temp_avg_c", "temp_min_c", "temp_max_c", "precipitation_mm",
        F.lit(WEATHER_SOURCE).alias("source"), "fetched_at")
    return rows, rejected


_HOLIDAY_TYPE = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("localName", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("countryCode", T.StringType()),
]))


def flatten_holiday_responses(responses: DataFrame, start: dt.date | None = None,
                              end: dt.date | None = None) -> DataFrame:
    """Public holidays as rows from stored yearly responses.

    A response is usable when its status is 200 and its body is a JSON
    array; per (year, country) only the latest usable response counts.  A
    date that can't be read becomes NULL, which the calendar's contract reports.
    """
    v = F.try_parse_json("body")
    usable = responses.where((F.col("status_code") == 200)
                             & F.schema_of_variant(v).startswith("ARRAY"))
    w = Window.partitionBy("year", "country_code").orderBy(F.col("fetched_at").desc())
    latest = usable.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    rows = (latest.select(F.inline(F.from_json("body", _HOLIDAY_TYPE)))
            .select(F.col("date").try_cast("date").alias("holiday_date"),
                    F.col("localName").alias("local_name"), "name",
                    F.col("countryCode").alias("country_code"))
            .distinct())
    if start is not None:
        rows = rows.where(F.col("holiday_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("holiday_date") <= F.lit(end))
    return rows
