import datetime as dt
import json
import os

from pyspark.sql import functions as F

from parcelyard.plans.weather_landing import land_weather, pending_batches
from parcelyard.streaming.weather_stream import start_weather_landing

T = dt.datetime
RESP = "request_id string, zone_ids array<string>, status_code int, body string, fetched_at timestamp_ntz"


def body(zone_count, t0=20.0, rain=1.0):
    # Made-up weather payload for the test.
    one = {"daily": {"time": ["2017-01-01", "2017-01-02"], "temperature_2m_max": [t0 + 5, t0 + 6],
                     "temperature_2m_min": [t0 - 5, t0 - 4], "temperature_2m_mean": [t0, t0 + 1],
                     "precipitation_sum": [rain, None]}}
    return json.dumps([one] * zone_count)


def inputs(spark):
    zones = spark.createDataFrame([("ZA", -23.0, -46.0), ("ZB", -22.0, -45.0), ("ZC", -21.0, -44.0), ("ZD", -20.0, -43.0)],
                                  "zone_id string, centroid_lat double, centroid_lng double")
    landed = spark.createDataFrame([(T(2017, 1, 1), "ZD")], "date timestamp_ntz, zone_id string")
    responses = spark.createDataFrame([
        ("r1", ["ZA", "ZB"], 200, body(2), T(2018, 1, 1)),
        ("r2", ["ZA"], 200, body(1, 22.0), T(2018, 1, 2)),
        ("r3", ["ZC"], 200, body(1, 80.0), T(2018, 1, 1)),
        ("r4", ["ZC"], 429, "slow down", T(2018, 1, 1)),
        ("r5", ["ZX"], 200, body(1), T(2018, 1, 1)),
        ("r6", ["ZD"], 200, body(1), T(2018, 1, 1)),
    ], RESP)
    return zones, landed, responses


def test_landing_appends_new_zone_days_once(spark, scratch):
    zones, landed, responses = inputs(spark)
    landing = os.path.join(scratch, "weather_daily")
    rows = land_weather(spark, responses, landed.select("zone_id"), zones, landing, os.path.join(scratch, "s1"))
    got = {(r.zone_id, r.date.date()): r.temp_avg_c for r in rows.collect()}
    assert got == {("ZA", dt.date(2017, 1, 1)): 22.0, ("ZA", dt.date(2017, 1, 2)): 23.0,
                   ("ZB", dt.date(2017, 1, 1)): 20.0, ("ZB", dt.date(2017, 1, 2)): 21.0}
    assert spark.read.parquet(os.path.join(scratch, "s1", "retry")).count() == 1
    rejected = {r.request_id for r in spark.read.parquet(os.path.join(scratch, "s1", "rejected")).collect()}
    assert rejected == {"r3"}
    now_landed = landed.select("zone_id").unionByName(spark.read.parquet(landing).select("zone_id"))
    again = land_weather(spark, responses, now_landed, zones, landing, os.path.join(scratch, "s2"))
    assert again.count() == 0 and spark.read.parquet(landing).count() == 4


def test_pending_batches(spark):
    zones = spark.createDataFrame([(f"Z{i:02d}", float(i), float(-i)) for i in range(23)],
                                  "zone_id string, centroid_lat double, centroid_lng double")
    landed = spark.createDataFrame([("Z05",)], "zone_id string")
    rows = pending_batches(zones, landed).collect()
    assert [len(r.zone_ids) for r in rows] == [10, 10, 2] and all(r.complete for r in rows)
    assert rows[0].zone_ids[:5] == ["Z00", "Z01", "Z02", "Z03", "Z04"] and rows[0].zone_ids[5] == "Z06"
    assert rows[0].latitudes[5] == 6.0
    capped = pending_batches(zones, landed, max_batches=2).collect()
    assert len(capped) == 2 and not any(r.complete for r in capped)


def test_streaming_landing_resumes(spark, scratch):
    zones, landed, responses = inputs(spark)
    src = os.path.join(scratch, "responses")
    responses.where("request_id in ('r1', 'r4')").write.parquet(src)
    landed_dir = os.path.join(scratch, "landed")
    landed.write.parquet(landed_dir)
    landing = os.path.join(scratch, "weather_daily")
    ckpt = os.path.join(scratch, "ckpt")
    q = start_weather_landing(spark, src, landing, [landed_dir], zones, ckpt, os.path.join(scratch, "side"))
    q.awaitTermination(120)
    assert spark.read.parquet(landing).count() == 4
    responses.where("request_id in ('r2', 'r6')").write.mode("append").parquet(src)
    q = start_weather_landing(spark, src, landing, [landed_dir], zones, ckpt, os.path.join(scratch, "side"))
    q.awaitTermination(120)
    assert spark.read.parquet(landing).count() == 4


def test_stream_lands_a_zone_whose_days_arrive_apart(spark, scratch):
    zones, landed, responses = inputs(spark)
    later = responses.where("request_id = 'r1'").withColumn("body", F.regexp_replace("body", "2017-01-", "2017-02-"))
    src, landed_dir, landing = (os.path.join(scratch, name) for name in ("responses", "landed", "weather_daily"))
    landed.write.parquet(landed_dir)
    for batch in (responses.where("request_id = 'r1'"), later):
        batch.write.mode("append").parquet(src)
        start_weather_landing(spark, src, landing, [landed_dir], zones, os.path.join(scratch, "ckpt"),
                              os.path.join(scratch, "side")).awaitTermination(120)
    got = spark.read.parquet(landing)
    assert got.count() == 8 and got.select("zone_id", "date").distinct().count() == 8


def test_one_bad_row_or_date_rejects_only_its_batch(spark, scratch):
    zones, landed, _ = inputs(spark)
    # Made-up payloads: r1 has an impossible temperature in a landed zone, r2 an impossible date.
    hot = json.dumps(json.loads(body(1)) + json.loads(body(1, 80.0)))
    responses = spark.createDataFrame([
        ("r1", ["ZA", "ZD"], 200, hot, T(2018, 1, 1)),
        ("r2", ["ZB"], 200, body(1).replace("2017-01-02", "2017-13-01"), T(2018, 1, 1)),
        ("r3", ["ZC"], 200, body(1), T(2018, 1, 1)),
    ], RESP)
    rows = land_weather(spark, responses, landed.select("zone_id"), zones, os.path.join(scratch, "weather_daily"), os.path.join(scratch, "side"))
    assert {r.zone_id for r in rows.collect()} == {"ZC"} and rows.count() == 2
    rejected = {(r.request_id, r.reject_reason) for r in spark.read.parquet(os.path.join(scratch, "side", "rejected")).collect()}
    assert rejected == {("r1", "contract_violation"), ("r2", "bad_date")}
