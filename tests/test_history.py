import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelyard.operators.history import apply_snapshot, driver_versions, history_from_snapshots
from parcelyard.plans.quality import check_scd2_versions

SCHEMA = ("snapshot_at timestamp_ntz, driver_id string, full_name string, vehicle_type string, "
          "zone_id string, hire_date timestamp_ntz, status string")
T = dt.datetime


def snaps(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def roster():
    # Made-up drivers: D1 changes vehicle, then name only, then status; D2 vanishes; D3 repeats rows.
    h = T(2016, 1, 5)
    return [
        (T(2016, 9, 1, 2), "D1", "Ana", "car", "Z1", h, "active"),
        (T(2017, 6, 30, 2), "D1", "ANA", "van", "Z1", h, "active"),
        (T(2018, 1, 1, 2), "D1", " Ana", "van", "Z1", h, "active"),
        (T(2018, 9, 3, 2), "D1", "Ana", "van", "Z1", h, "inactive"),
        (T(2016, 9, 1, 2), "D2", "Bo", "bicycle", None, T(2016, 8, 1), "active"),
        (T(2017, 6, 30, 2), "D3", "Cy", "car", "Z2", T(2017, 3, 1), "active"),
        (T(2017, 6, 30, 2), "D3", "Cy", "car", "Z2", T(2017, 3, 1), "active"),
        (T(2018, 9, 3, 2), "D3", "Cy", "car", "Z2", T(2017, 3, 1), "active"),
    ]


def test_bulk_history(spark):
    hist = history_from_snapshots(snaps(spark, roster()))
    rows = {(r.driver_id, r.valid_from): r for r in hist.collect()}
    assert len(rows) == 5
    first = rows[("D1", T(2016, 9, 1, 2))]
    assert first.vehicle_type == "car" and first.valid_to == T(2017, 6, 30, 2)
    second = rows[("D1", T(2017, 6, 30, 2))]
    assert second.full_name == "ANA" and second.valid_to == T(2018, 9, 3, 2)
    assert rows[("D2", T(2016, 9, 1, 2))].valid_to is None
    assert rows[("D3", T(2017, 6, 30, 2))].valid_to is None


def test_fold_equals_bulk_and_is_idempotent(spark):
    all_rows = snaps(spark, roster())
    history = spark.createDataFrame([], "driver_id string, full_name string, vehicle_type string, zone_id string, "
                                        "hire_date timestamp_ntz, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for ts in sorted({r[0] for r in roster()}):
        snap = all_rows.where(F.col("snapshot_at") == F.lit(ts))
        history = apply_snapshot(history, snap)
        again = apply_snapshot(history, snap)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, history.collect()))
    bulk = history_from_snapshots(all_rows)
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, bulk.select(*history.columns).collect()))


def test_versions_tile_days(spark):
    v = driver_versions(history_from_snapshots(snaps(spark, roster()))).orderBy("driver_id", "version_number")
    rows = [r for r in v.collect() if r.driver_id == "D1"]
    assert [r.version_number for r in rows] == [1, 2, 3]
    assert rows[0].row_effective_date == dt.date(2016, 1, 5)
    assert rows[0].row_end_date == dt.date(2017, 6, 29)
    assert rows[1].row_effective_date == dt.date(2017, 6, 30)
    assert rows[2].row_end_date == dt.date(9999, 12, 31) and rows[2].is_current
    assert check_scd2_versions(v).count() == 0


def test_same_day_versions_keep_the_later(spark):
    rows = [(T(2017, 1, 1, 1), "D9", "N", "car", "Z", T(2016, 1, 1), "active"),
            (T(2017, 2, 1, 1), "D9", "N", "van", "Z", T(2016, 1, 1), "active"),
            (T(2017, 2, 1, 9), "D9", "N", "bicycle", "Z", T(2016, 1, 1), "active")]
    v = driver_versions(history_from_snapshots(snaps(spark, rows))).orderBy("version_number").collect()
    assert [r.vehicle_type for r in v] == ["car", "bicycle"]
    assert v[0].row_end_date == dt.date(2017, 1, 31)


def test_two_rows_for_one_driver_in_a_snapshot_fail(spark):
    rows = [(T(2017, 1, 1), "D1", "A", "car", "Z", T(2016, 1, 1), "active"),
            (T(2017, 1, 1), "D1", "A", "van", "Z", T(2016, 1, 1), "active")]
    with pytest.raises(Exception, match="twice"):
        history_from_snapshots(snaps(spark, rows)).collect()


def test_scd2_check_finds_planted_overlap(spark):
    v = spark.createDataFrame(
        [("D1", 1, dt.date(2017, 1, 1), dt.date(2017, 6, 30), False),
         ("D1", 2, dt.date(2017, 6, 1), dt.date(9999, 12, 31), True),
         ("D2", 1, dt.date(2017, 1, 1), dt.date(9999, 12, 31), True),
         ("D2", 2, dt.date(2018, 1, 1), dt.date(9999, 12, 31), True)],
        "driver_id string, version_number int, row_effective_date date, row_end_date date, is_current boolean")
    got = sorted((r.driver_id, r.issue, r.version_a, r.version_b, r.current_count)
                 for r in check_scd2_versions(v).collect())
    assert got == [("D1", "overlap", 1, 2, None), ("D2", "current_count", None, None, 2),
                   ("D2", "overlap", 1, 2, None)]
