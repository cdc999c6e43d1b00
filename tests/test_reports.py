"""Reports against results worked out by hand; all rows are made up for the tests."""

import datetime as dt

import pytest

from parcelyard.plans import reports

ORDER = ("order_id string, customer_zone_key string, purchase_date_key int, delivered_date_key int, estimated_delivery_breach_flag boolean, order_status string, "
         "is_eligible_flag boolean, is_successful_flag boolean, last_mile_delivery_days double, estimated_delivery_delay_days double, "
         "total_fulfillment_days double, delivery_weather_key string")
ATTEMPT = "order_id string, attempt_outcome string, is_first_attempt_flag boolean, zone_key string, weather_key string, driver_key string, attempt_date_key int"
DAILY = "driver_key string, driver_id string, total_attempts bigint, successful_attempts bigint, zones_covered_count bigint, is_active_day boolean"


def arrived(zone, late, bought=20170601, day=20170610, days=(1.0, 2.0, 5.0), weather=None):
    return (zone, bought, day, late, "delivered", True, True, *days, weather)


def open_order(zone, status, eligible, bought=20170501):
    return (zone, bought, None, None, status, eligible, False, 99.0, 99.0, 99.0, None)


def facts(spark, rows):
    return spark.createDataFrame([(f"o{i}", *r) for i, r in enumerate(rows)], ORDER)


def listed(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("ka", "A", "SP", "SP-1"), ("kb", "B", "SP", "SP-2"), ("kc", "C", "RJ", "RJ-1")],
                                 "zone_key string, zone_id string, dominant_state string, zone_label string")


@pytest.fixture(scope="module")
def weather(spark):
    return spark.createDataFrame([("wh", "High"), ("wm", "Medium"), ("wl", "Low"), ("wx", "Unknown")], "weather_key string, weather_severity_bucket string")


def test_order_kpis_and_trend_cover_the_clean_window(spark):
    fact = facts(spark, [
        arrived("ka", True, 20170101), arrived("ka", False, 20180831, 20180905, (2.0, -4.0, 8.0)), open_order("ka", "canceled", False),
        open_order(None, "shipped", True), arrived("ka", True, 20180901), arrived("ka", True, 20161231)])
    assert listed(reports.order_kpis(fact)) == [(4, 66.67, 50.0, 1.5, -1.0, 6.5, 25.0)]
    assert listed(reports.monthly_trend(fact)) == [
        ("2017-01", 1, 100.0, 100.0, 1.0, 2.0, 5.0), ("2017-05", 2, 0.0, None, None, None, None), ("2018-08", 1, 100.0, 0.0, 2.0, -4.0, 8.0)]
    assert listed(reports.order_kpis(fact.limit(0))) == [(0, None, None, None, None, None, None)]


def test_zone_reports_need_enough_orders_and_break_ties_by_name(spark, zones):
    half = [True, False] * 15
    fact = facts(spark, [arrived("kb", late) for late in half] + [arrived("ka", late) for late in half] + [arrived("kc", True)] * 29
                 + [open_order("kc", "shipped", True)] * 5 + [arrived(None, True)] * 30)
    assert listed(reports.zone_kpis(fact, zones)) == [(None, None, 30, 100.0, 1.0), ("A", "SP", 30, 50.0, 1.0), ("B", "SP", 30, 50.0, 1.0)]
    assert len(listed(reports.zone_kpis(fact, zones, k=2))) == 2


def test_hotspots_and_quarters_count_only_delivered_orders(spark, zones):
    fact = facts(spark, [arrived("ka", n < 10) for n in range(60)] + [arrived("kb", n < 10) for n in range(51)] + [arrived("kc", True)] * 50
                 + [open_order("kc", "shipped", True)] * 60)
    assert listed(reports.breach_hotspots(fact, zones)) == [("SP-2", "SP", 51, 10, 10 / 51), ("SP-1", "SP", 60, 10, 10 / 60)]
    spring = facts(spark, [arrived("ka", n < 1, day=20170331) for n in range(101)] + [arrived("kb", True, day=20170401)] * 100
                   + [arrived("kc", n < 1, day=20170101) for n in range(101)] + [arrived("ka", True, day=20161231)] * 101 + [arrived(None, True)] * 101)
    assert listed(reports.breach_by_state_quarter(spring, zones)) == [("RJ", 2017, 1, 101, 1 / 101), ("SP", 2017, 1, 101, 1 / 101)]


def test_attempt_reports(spark, zones, weather):
    fact = spark.createDataFrame([
        ("o1", "failed", True, "ka", "wh", None, None), ("o1", "success", False, "ka", "wh", None, None), ("o2", "success", True, "ka", "wl", None, None),
        ("o3", "failed", True, "kc", "wh", None, None), ("o4", "success", True, None, "wh", None, None), ("o4", "returned", False, "ka", None, None, None)], ATTEMPT)
    assert listed(reports.attempt_kpis(fact)) == [(6, 0.5, 1.5, 2 / 6)]
    assert listed(reports.attempt_kpis(fact.limit(0))) == [(0, None, None, None)]
    assert listed(reports.failure_by_weather_state(fact, zones, weather)) == [("High", "RJ", 1, 1.0), ("High", "SP", 2, 0.5), ("Low", "SP", 1, 0.0)]
    many = spark.createDataFrame([(f"{zone}{n}", "success" if n else "failed", True, zone, "wh", None, None) for zone, orders in (("ka", 51), ("kb", 51), ("kc", 50))
                                  for n in range(orders)] + [("kc0", "failed", False, "kc", "wh", None, None)] * 9, ATTEMPT)
    assert listed(reports.worst_first_attempt(many, zones, weather)) == [("SP-1", "High", 51, 50 / 51), ("SP-2", "High", 51, 50 / 51)]


def test_driver_reports(spark):
    daily = spark.createDataFrame([
        ("k1", "D1", 100, 50, 3, True), ("k2", "D1", 1, 0, 2, True), ("k2", "D1", 0, 0, 0, False), ("k3", "D2", 100, 0, 1, True), ("k4", "D3", 0, 0, 0, False),
        ("k5", "D0", 101, 50, 1, True)], DAILY)
    assert listed(reports.driver_kpis(daily)) == [(100 / 302, 4 / 5)]
    assert listed(reports.worst_drivers(daily)) == [("D0", 101, 50 / 101, 1.0), ("D1", 101, 50 / 101, 2.5)]


def test_drill_downs(spark, zones, weather):
    fact = facts(spark, [arrived("ka", late, weather=w) for late, w in ((True, "wl"), (False, "wh"), (True, "wh"), (False, "wx"), (False, "wm"), (True, None))]
                 + [arrived("kb", True, weather="wh"), open_order("ka", "shipped", True)])
    assert listed(reports.zone_weather_drilldown(fact, zones, weather, "SP-1")) == [
        ("High", 2, 1, 0.5), ("Medium", 1, 0, 0.0), ("Low", 1, 1, 1.0), ("Unknown", 1, 0, 0.0)]
    attempts = spark.createDataFrame([
        ("o1", "failed", True, "kb", "wh", "v1", 20180101), ("o2", "success", True, "kb", "wh", "v1", 20180101), ("o3", "success", True, "ka", "wl", "v2", 20180102),
        ("o4", "failed", True, "ka", "wh", "v1", 20180101), ("o5", "failed", True, "ka", "wh", "other", 20180102)], ATTEMPT)
    drivers = spark.createDataFrame([("v1", "D1"), ("v2", "D1"), ("other", "D2")], "driver_key string, driver_id string")
    first, second = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    dates = spark.createDataFrame([(20180101, first), (20180102, second)], "date_key int, full_date date")
    assert listed(reports.driver_drilldown(attempts, zones, weather, drivers, dates, "D1")) == [
        (second, "SP-1", "Low", 1, 0, 0.0), (first, "SP-1", "High", 1, 1, 1.0), (first, "SP-2", "High", 2, 1, 0.5)]
