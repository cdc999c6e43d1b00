"""Backlog, volumes, returning customers and driver distances against results worked out by hand; all rows are made up for the tests."""

import datetime as dt

import pytest

from parcelyard.plans.capacity import driver_daily_distance
from parcelyard.plans.customer_return import repeat_purchase_after_late_delivery
from parcelyard.plans.monitoring import daily_volumes, order_backlog

T, D = dt.datetime, dt.date
ORDERS = ("order_id string, customer_id string, order_status string, purchase_ts timestamp_ntz, approved_ts timestamp_ntz, "
          "carrier_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz")


def test_backlog_follows_an_order_through_its_stages(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", T(2018, 12, 1, 23, 59), T(2018, 12, 2), T(2018, 12, 3, 5), T(2018, 12, 5, 1), T(2018, 12, 4)),
        ("o2", "c2", "shipped", T(2018, 12, 30), None, T(2018, 12, 31), None, T(2019, 1, 9)),   # still open at the calendar's end
        ("o3", "c1", "delivered", T(2018, 12, 1), T(2018, 12, 1), None, None, T(2018, 12, 4)),  # ended, nobody knows when
        ("o4", "c1", "delivered", T(2018, 12, 7, 8), None, None, T(2018, 12, 7, 9), T(2018, 12, 9)),  # gone by midnight
        ("o5", "c1", "delivered", T(2018, 12, 9), None, T(2018, 12, 8), T(2018, 12, 6), T(2018, 12, 9)),  # delivered before it was bought
    ], ORDERS)
    zips = spark.createDataFrame([("c1", "01000"), ("c2", None)], "customer_id string, zip string")
    zones = spark.createDataFrame([("01000", "Z1")], "zip string, zone_id string")
    assert {tuple(r) for r in order_backlog(orders, zips, zones).collect()} == {
        (D(2018, 12, 1), "Z1", 1, 1, 0, 0, 0), (D(2018, 12, 2), "Z1", 1, 0, 1, 0, 0), (D(2018, 12, 3), "Z1", 1, 0, 0, 1, 0),
        (D(2018, 12, 4), "Z1", 1, 0, 0, 1, 1), (D(2018, 12, 30), None, 1, 1, 0, 0, 0), (D(2018, 12, 31), None, 1, 0, 0, 1, 0)}
    assert order_backlog(orders.limit(0), zips, zones).count() == 0


def test_volumes_are_judged_by_the_same_weekday(spark):
    start = D(2017, 1, 1)
    per_day = {n: 4 for n in range(60)} | {57: 2, 58: 1, 59: 9, 7: 0, 0: 4}
    rows = [(start + dt.timedelta(n),) for n, k in per_day.items() for _ in range(k)] + [(D(2015, 12, 31),), (None,)]
    days = spark.createDataFrame(rows, "day date")
    got = {r.day: (r.row_count, r.expected_rows, r.status) for r in daily_volumes({"t": days, "none": days.limit(0)}).collect()}
    assert len(got) == 60 and sum(v[0] for v in got.values()) == sum(per_day.values())
    at = [got[start + dt.timedelta(n)] for n in (7, 55, 56, 57, 58, 59)]
    assert at == [(0, None, "unknown"), (4, None, "unknown"), (4, 4.0, "normal"), (2, 4.0, "normal"), (1, 4.0, "low"), (9, 4.0, "high")]


def test_only_purchases_after_the_first_delivery_are_returns(spark):
    def order(i, customer, bought, arrived, due=T(2017, 1, 10)):
        return (i, customer, "delivered", bought, None, None, arrived, due)
    orders = spark.createDataFrame([
        order("a1", "a", T(2017, 1, 1), T(2017, 1, 10)), order("a2", "a'", T(2017, 7, 9), None),            # 180 days later to the second
        order("b1", "b", T(2017, 1, 1), T(2017, 1, 11)), order("b2", "b", T(2017, 1, 5), T(2017, 1, 9)),    # bought while waiting
        order("c1", "c", T(2017, 1, 1), T(2017, 1, 12)), order("c2", "c", T(2017, 7, 12), None),            # too late
        order("d1", "d", T(2017, 8, 1), T(2017, 8, 2)), order("x1", "unknown", T(2018, 1, 28), None),       # not followed for long enough
        order("e1", "e", T(2017, 1, 2), None), order("e2", "e", T(2017, 2, 1), T(2017, 2, 2)),              # first order never arrived
    ], ORDERS)
    people = spark.createDataFrame([(c, c[0]) for c in ("a", "a'", "b", "c", "d", "e")] + [("a", "a")], "customer_id string, customer_unique_id string")
    got = {tuple(r) for r in repeat_purchase_after_late_delivery(orders, people).collect()}
    assert got == {(False, 1, 1, 1.0), (True, 2, 0, 0.0)}


def test_distance_passes_over_stops_without_a_point(spark):
    attempts = spark.createDataFrame([
        ("a3", "far", "D1", T(2018, 1, 1, 9)), ("a1", "near", "D1", T(2018, 1, 1, 8)), ("a2", "lost", "D1", T(2018, 1, 1, 8)),
        ("a4", "near", "D1", T(2018, 1, 2, 8)), ("a5", "lost", "D2", T(2018, 1, 1)), ("a6", "near", None, T(2018, 1, 1)),
    ], "attempt_id string, order_id string, driver_id string, attempt_timestamp timestamp_ntz")
    orders = spark.createDataFrame([("near", "c1"), ("far", "c2")], "order_id string, customer_id string")
    zips = spark.createDataFrame([("c1", "1"), ("c2", "2")], "customer_id string, zip string")
    points = spark.createDataFrame([("1", 0.0, -50.0), ("2", 1.0, -50.0)], "zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    got = {(r[0], r[1].day): tuple(r[2:]) for r in driver_daily_distance(attempts, orders, zips, points).collect()}
    assert got.keys() == {("D1", 1), ("D1", 2), ("D2", 1)}
    assert got["D1", 1] == (3, 2, pytest.approx(111.19, abs=0.01))  # one degree of latitude
    assert got["D1", 2] == (1, 1, 0.0) and got["D2", 1] == (1, 0, None)
