"""Joins after a reload, the masking cutoff's time zone and early successes."""

import datetime as dt
import time

from parcelyard.operators.joins import bounded_broadcast
from parcelyard.operators.lifecycle import mask_after
from parcelyard.plans.quality import audit_attempts


def test_join_reads_a_reloaded_table(spark, scratch):
    path = f"{scratch}/zones"
    keys = spark.range(10)
    for rows in (3, 7):
        spark.range(rows).write.mode("overwrite").parquet(path)
        assert keys.join(bounded_broadcast(spark.read.parquet(path), 100), "id").count() == rows


def test_cutoff_ignores_the_machines_time_zone(spark, monkeypatch):
    rows = spark.sql("""select 'delivered' order_status, timestamp_ntz'2018-05-31 10:00:00' carrier_ts,
                        timestamp_ntz'2018-05-31 20:00:00' delivered_ts""")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        assert not mask_after(rows, dt.datetime(2018, 6, 1)).first().is_demo_masked_flag
    finally:
        monkeypatch.undo()
        time.tzset()


def test_success_before_the_last_attempt_is_a_violation(spark):
    attempts = spark.sql("""select concat('o_', n) attempt_id, 'o' order_id, 'd' driver_id, 'z' zone_id, n attempt_number,
        timestamp_ntz'2018-01-01 00:00:00' + make_dt_interval(n) attempt_timestamp, 'success' attempt_status,
        cast(null as string) failed_reason_id from values (1), (2) as t(n)""")
    orders = spark.sql("""select 'o' order_id, 'z' zone_id, timestamp_ntz'2018-01-01 00:00:00' carrier_ts,
        timestamp_ntz'2018-01-03 00:00:00' delivered_ts""")
    roster = spark.sql("select 'd' driver_id, timestamp_ntz'2017-01-01 00:00:00' hire_date, 'active' status")
    rain = spark.sql("select 'z' zone_id, date'2018-01-01' weather_date")
    counts = {r.rule: r.violations for r in audit_attempts(attempts, orders, roster, rain).collect()}
    assert counts["success_not_last"] == 1
