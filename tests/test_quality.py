import datetime as dt

from parcelyard.plans.quality import (
    audit_attempts, check_attempts_against_orders, check_calendar_coverage, check_zip_map,
    orphan_foreign_keys, reconcile_layers,
)

T = dt.datetime
D = dt.date


def test_zip_map_conflict_and_unknown_zone(spark):
    m = spark.createDataFrame([("01000", "A"), ("1000", "B"), ("02000", "Q"), ("02000", "Q"), (None, "A")],
                              "zip_code_prefix string, zone_id string")
    zones = spark.createDataFrame([("A",), ("B",)], "zone_id string")
    got = sorted(map(tuple, check_zip_map(m, zones).collect()))
    assert got == [("01000", "A", "conflict", "error"), ("01000", "B", "conflict", "error"),
                   ("02000", "Q", "unknown_zone", "warn")]
    clean = spark.createDataFrame([("01000", "A")], "zip_code_prefix string, zone_id string")
    assert check_zip_map(clean, zones).count() == 0


def test_orphans_counted_per_value(spark):
    tables = {
        "child": spark.createDataFrame([("a",), ("x",), ("x",), (None,), ("Y",)], "k string"),
        "parent": spark.createDataFrame([("a",), ("y",)], "k string"),
    }
    got = sorted(map(tuple, orphan_foreign_keys(tables, (("child", "k", "parent", "k"),)).collect()))
    assert got == [("child.k -> parent.k", "Y", 1), ("child.k -> parent.k", "x", 2)]


def test_attempts_against_orders(spark):
    enriched = spark.createDataFrame([
        ("a1", "o1", "success", True, T(2017, 1, 5)),
        ("a2", "o2", "failed", True, T(2017, 1, 1)),
        ("a3", "o3", "success", True, T(2017, 1, 9)),
        ("a4", "zz", "success", True, T(2017, 1, 9)),
    ], "attempt_id string, order_id string, attempt_status string, is_final_attempt_flag boolean, attempt_timestamp timestamp_ntz")
    lifecycle = spark.createDataFrame([("o1", True, T(2017, 1, 2)), ("o2", True, T(2017, 1, 2)), ("o3", False, T(2017, 1, 2))],
                                      "order_id string, is_successful_flag boolean, carrier_ts timestamp_ntz")
    got = sorted((r.attempt_id, r.issue) for r in check_attempts_against_orders(enriched, lifecycle).collect())
    assert got == [("a2", "before_carrier"), ("a2", "final_outcome_mismatch"), ("a3", "final_outcome_mismatch")]


def test_calendar_coverage_spots_missing_day(spark):
    versions = spark.createDataFrame([("D1", 1, D(2018, 12, 30), D(9999, 12, 31)), ("D2", 1, D(2019, 2, 1), D(9999, 12, 31))],
                                     "driver_id string, version_number int, row_effective_date date, row_end_date date")
    daily = spark.createDataFrame([("D1", 1, D(2018, 12, 30))], "driver_id string, version_number int, activity_date date")
    got = [tuple(r) for r in check_calendar_coverage(versions, daily).collect()]
    assert got == [("D1", 1, 2, 1)]


def test_reconcile_treats_empty_sums_as_zero(spark):
    fa = spark.createDataFrame([], "attempt_id string")
    en = spark.createDataFrame([], "attempt_id string, driver_version_number int, attempt_status string")
    fd = spark.createDataFrame([], "total_attempts long, successful_attempts long")
    dd = spark.createDataFrame([], "x int")
    rows = {r.check_name: r for r in reconcile_layers(fa, en, fd, dd).collect()}
    assert all(r.matches for r in rows.values()) and rows["daily_attempts"].left_value == 0


def test_audit_attempts_catches_planted_faults(spark):
    attempts = spark.createDataFrame([
        ("o1_1", "o1", "D1", "Z1", 1, T(2017, 1, 3), "failed", "FR01"),
        ("o1_2", "o1", "D1", "Z1", 2, T(2017, 1, 5), "success", None),
        ("o2_1", "o2", "D2", "Z1", 1, T(2017, 1, 3), "success", "FR02"),
        ("o2_3", "o2", "D2", "Z2", 3, T(2017, 1, 2), "failed", None),
        ("o3_1", "o3", None, "Z1", 1, T(2017, 1, 1), "failed", "FR09"),
        ("o3_1", "o3", None, "Z1", 1, T(2017, 1, 1), "failed", "FR09"),
        ("o9_1", "o9", "D9", "Z1", 1, T(2017, 1, 3), "maybe", "FR77"),
    ], "attempt_id string, order_id string, driver_id string, zone_id string, attempt_number int, "
       "attempt_timestamp timestamp_ntz, attempt_status string, failed_reason_id string")
    lifecycle = spark.createDataFrame([
        ("o1", "Z1", T(2017, 1, 2), T(2017, 1, 5)), ("o2", "Z1", T(2017, 1, 2), T(2017, 1, 9)),
        ("o3", "Z1", T(2017, 1, 2), None)],
        "order_id string, zone_id string, carrier_ts timestamp_ntz, delivered_ts timestamp_ntz")
    roster = spark.createDataFrame([("D1", T(2016, 1, 1), "active"), ("D2", T(2017, 1, 4), "inactive")],
                                   "driver_id string, hire_date timestamp_ntz, status string")
    rain = spark.createDataFrame([], "zone_id string, weather_date date, precipitation_mm double")
    got = {r.rule: r.violations for r in audit_attempts(attempts, lifecycle, roster, rain).collect()}
    assert len(got) == 19
    assert got["duplicate_attempt_id"] == 2 and got["invalid_status"] == 1 and got["unknown_reason"] == 1
    assert got["failed_without_reason"] == 1 and got["success_with_reason"] == 1
    assert got["fr09_without_heavy_rain"] == 2 and got["order_missing"] == 1 and got["zone_mismatch"] == 1
    assert got["success_time_mismatch"] == 1 and got["driver_missing"] == 1 and got["driver_not_hired"] == 2
    assert got["driver_inactive"] == 2 and got["no_driver"] == 2 and got["at_or_before_carrier"] == 3
    assert got["numbers_not_contiguous"] == 2 and got["times_not_rising"] == 2
    assert got["success_not_last"] == 1 and got["final_outcome_mismatch"] == 1
