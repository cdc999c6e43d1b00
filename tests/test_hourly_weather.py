"""Daily figures from hourly readings made up for the test."""

import datetime as dt

from parcelyard.plans.profiles import compare_with_centre, daily_from_hourly


def test_sites_are_compared_with_the_centre(spark):
    def at(day, hour):
        return dt.datetime(2018, 1, day, hour)

    rows = [("Z", "center", at(1, 0), 20.0, 1.0), ("Z", "center", at(1, 15), 30.0, 2.0), ("Z", "center", at(1, 15), 30.0, 2.0),
            ("Z", "edge_1", at(1, 15), 28.0, None), ("Z", "edge_1", at(1, 16), None, 4.0), ("Z", "edge_1", at(2, 3), 25.0, 0.0)]
    hourly = spark.createDataFrame(rows, "zone_id string, site string, observed_at timestamp_ntz, temperature_c double, precipitation_mm double")
    got = {(r.site, r.day.day): tuple(r)[3:] for r in compare_with_centre(daily_from_hourly(hourly)).collect()}
    assert got == {("center", 1): (30.0, 20.0, 3.0, 2.0, 2, 0.0, 0.0), ("edge_1", 1): (28.0, 28.0, 4.0, None, 2, -2.0, 1.0),
                   ("edge_1", 2): (25.0, 25.0, 0.0, None, 1, None, None)}
