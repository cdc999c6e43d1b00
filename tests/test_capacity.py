"""Capacity reports against results worked out by hand; all rows are made up for the tests."""

import datetime as dt

from parcelyard.plans import capacity

T = dt.datetime


def test_breach_rate_by_weekday(spark):
    late, due = T(2017, 1, 9, 0, 0, 1), T(2017, 1, 9)
    orders = spark.createDataFrame([
        (T(2017, 1, 1, 5, 59), late, due),          # a Sunday
        (T(2017, 1, 8, 5, 0), due, due),            # on time to the second
        (T(2017, 1, 8, 5, 0), None, due),
        (T(2017, 1, 7, 23, 0), T(2019, 1, 1), due),  # delivered outside the calendar
        (T(2016, 12, 31, 23, 59), late, due), (T(2018, 9, 1), late, due),
    ], "purchase_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz")
    got = {tuple(r) for r in capacity.breach_rate_by_weekday(orders).collect()}
    assert got == {(0, 5, 3, 2, 1, 0.5), (6, 23, 1, 0, 0, None)}


ENRICHED = ("order_id string, driver_id string, attempt_date date, attempt_status string, is_first_attempt_flag boolean, "
            "driver_version_number int, weather_severity_bucket string, is_home_zone_driver_flag boolean")


def test_driver_share_and_calendar_tiers(spark):
    day, feast = dt.date(2017, 3, 31), dt.date(2017, 4, 1)
    attempts = spark.createDataFrame([
        ("o1", "D1", day, "failed", True, 1, "Normal", True),
        ("o1", "D1", day, "success", False, 1, "Normal", False),
        ("o2", "D1", day, "success", True, 2, "Normal", False),
        ("o3", "D1", feast, "success", True, 2, "Severe", True),
        ("o4", "D2", feast, "success", True, None, None, None),
    ], ENRICHED)
    shares = {tuple(r) for r in capacity.driver_out_of_zone_share(attempts).collect()}
    assert shares == {("D1", "2017-03", 3, 2, 2 / 3), ("D1", "2017-04", 1, 0, 0.0)}
    risk = spark.createDataFrame([(feast, "Tier_1_High")], "calendar_date date, effective_tier string")
    tiers = {tuple(r) for r in capacity.first_attempt_by_calendar_tier(attempts, risk).collect()}
    assert tiers == {("Tier_3_Neutral", "Normal", 2, 2, 1, 0.5), ("Tier_1_High", "Severe", 1, 1, 1, 1.0)}
