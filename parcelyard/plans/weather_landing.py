"""The weather landing job: check, flatten, validate and append stored responses.

Zones already landed are skipped, so a rerun appends nothing and a run
stopped part-way resumes where it left off: the only state is the landing
table itself (no local checkpoint file).  Responses that failed with a
retryable status are kept aside for a later run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.operators.joins import bounded_broadcast
from parcelyard.plans.contracts import WEATHER_CONTRACT
from parcelyard.sources import payloads
from parcelyard.sources.sinks import record_event

LANDING_COLUMNS = ["date", "zone_id", "temp_avg_c", "temp_min_c", "temp_max_c", "precipitation_mm",
                   "source", "loaded_at"]
MAX_ZONE_ROWS = 2_000_000


def pending_batches(zones: DataFrame, landed: DataFrame, size: int = 10,
                    max_batches: int | None = None) -> DataFrame:
    """Zones without landed weather, in request batches of ``size`` with aligned coordinates.

    Pending zones are numbered in zone_id order (one ordered window over the
    pending list, which the zone table bounds).  ``complete`` is true on
    every row when the cap leaves no pending zone out.
    """
    landed_zones = landed.select("zone_id").distinct()
    pending = zones.select("zone_id", "centroid_lat", "centroid_lng").join(landed_zones, "zone_id", "left_anti")
    w = Window.orderBy("zone_id")
    numbered = pending.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "batch_no", (F.floor(F.col("_i") / size) + 1).cast("int"))
    batches = (numbered.groupBy("batch_no")
               .agg(F.sort_array(F.collect_list(F.struct("zone_id", "centroid_lat", "centroid_lng"))).alias("_z"))
               .select("batch_no", F.col("_z.zone_id").alias("zone_ids"),
                       F.col("_z.centroid_lat").alias("latitudes"), F.col("_z.centroid_lng").alias("longitudes")))
    total = batches.agg(F.count(F.lit(1)).alias("_total"))
    out = batches.crossJoin(total)
    if max_batches is not None:
        out = out.where(F.col("batch_no") <= max_batches)
        complete = F.col("_total") <= F.lit(max_batches)
    else:
        complete = F.lit(True)
    return out.withColumn("complete", complete).drop("_total").orderBy("batch_no")


def weather_contract_breaks(rows: DataFrame) -> F.Column:
    """True where a landing row breaks the weather contract's value ranges."""
    bad = F.lit(False)
    for rule in WEATHER_CONTRACT.columns:
        if rule.min_value is None and rule.max_value is None:
            continue
        c = F.col(rule.name)
        if rule.min_value is not None:
            bad = bad | F.coalesce(c < rule.min_value, F.lit(False))
        if rule.max_value is not None:
            bad = bad | F.coalesce(c > rule.max_value, F.lit(False))
    return bad


def land_candidates(responses: DataFrame, landed: DataFrame, zones: DataFrame,
                    loaded_at: dt.datetime, landed_days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejected batches with a reason).

    Candidates are flattened rows for known zones with nothing in ``landed``,
    less the zone-days in ``landed_days``.  Per (zone, date) the latest fetch
    wins (ties: the greater request id).  A batch with any row outside the
    contract ranges is rejected whole, also when that row's zone has landed.
    """
    rows, rejected = payloads.flatten_weather_responses(responses)
    known = bounded_broadcast(zones.select("zone_id").distinct(), MAX_ZONE_ROWS)
    landed_zones = landed.select("zone_id").distinct()
    cands = rows.join(known, "zone_id", "left_semi").join(landed_zones, "zone_id", "left_anti")
    if landed_days is not None:
        days = landed_days.select("zone_id", F.col("date").cast("date").alias("date"))
        cands = cands.join(days, ["zone_id", "date"], "left_anti")
    bad_batches = (rows.where(weather_contract_breaks(rows)).select("request_id").distinct()
                   .withColumn("reject_reason", F.lit("contract_violation")))
    good = cands.join(bad_batches.select("request_id"), "request_id", "left_anti")
    w = Window.partitionBy("zone_id", "date").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc())
    winners = good.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    out = winners.select(F.col("date").cast("timestamp_ntz").alias("date"), "zone_id", "temp_avg_c",
                         "temp_min_c", "temp_max_c", "precipitation_mm", "source",
                         F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))
    rejects = (rejected.select("request_id", "reject_reason")
               .unionByName(bad_batches.select("request_id", "reject_reason")))
    return out, rejects


def land_weather(spark: SparkSession, responses: DataFrame, landed: DataFrame, zones: DataFrame,
                 landing_path: str, side_dir: str, loaded_at: dt.datetime | None = None,
                 landed_days: DataFrame | None = None) -> DataFrame:
    """Run the landing job; returns the rows this run appended.

    ``landed`` is what the landing table already holds (it may include rows
    appended by earlier runs under ``landing_path``); its zones are skipped.
    Zones in ``landed_days`` are still open: only the days there are skipped,
    so that later responses can add the others.  Writes retryable
    failures and rejected batches under ``side_dir`` and records the run.
    """
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    side_dir = side_dir.rstrip("/")
    verdicts = payloads.check_weather_payloads(responses)
    verdicts.where("retryable").write.mode("overwrite").parquet(f"{side_dir}/retry")
    rows, rejects = land_candidates(responses, landed, zones, loaded_at, landed_days)
    rejects.write.mode("overwrite").parquet(f"{side_dir}/rejected")
    run_id = f"weather-{loaded_at:%Y%m%d%H%M%S}"
    record_event(spark, f"{side_dir}/run_log", run_id, "open-meteo", "weather_daily", "start", "running")
    batch_path = f"{side_dir}/appended"
    rows.select(*LANDING_COLUMNS).write.mode("overwrite").parquet(batch_path)
    appended = spark.read.parquet(batch_path)
    n = appended.count()
    if n:
        appended.write.mode("append").parquet(landing_path)
    record_event(spark, f"{side_dir}/run_log", run_id, "open-meteo", "weather_daily", "end", "success", n)
    return appended
