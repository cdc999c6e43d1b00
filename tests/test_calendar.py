import datetime as dt

import pytest

from parcelyard.plans.calendar import (
    build_event_calendar, calendar_risk_by_day, centered_mean, event_impact, pre_event_peak,
)

D = dt.date


def test_centered_mean_counts_rows_not_days(spark):
    days = [(D(2017, 1, i), i) for i in (1, 2, 3, 5, 6, 7, 8, 9)]
    df = spark.createDataFrame(days, "order_date date, order_count long")
    got = {r.order_date: r.centered_mean_7 for r in centered_mean(df).collect()}
    assert got[D(2017, 1, 1)] is None and got[D(2017, 1, 3)] is None
    assert got[D(2017, 1, 5)] == pytest.approx((1 + 2 + 3 + 5 + 6 + 7 + 8) / 7)
    assert got[D(2017, 1, 6)] == pytest.approx((2 + 3 + 5 + 6 + 7 + 8 + 9) / 7)
    assert got[D(2017, 1, 7)] is None


def test_pre_event_peak_earliest_maximum(spark):
    start = D(2017, 3, 1)
    daily = [(start - dt.timedelta(days=k), 10) for k in range(30, -3, -1)]
    daily = [(d, 100 if d in (start - dt.timedelta(days=10), start - dt.timedelta(days=8)) else c) for d, c in daily]
    df = spark.createDataFrame(daily, "order_date date, order_count long")
    camp = spark.createDataFrame([("Spring", start, D(2017, 3, 5)), ("Never", D(2030, 1, 1), D(2030, 1, 2))],
                                 "event_name string, start_date date, end_date date")
    rows = pre_event_peak(df, camp).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.event_name == "Spring" and r.peak_offset_days == -11 and r.peak_date == start - dt.timedelta(days=11)


def test_event_calendar_fails_on_overlap(spark):
    impact = spark.createDataFrame([], "kind string, name string, impact_tier string")
    ok = spark.createDataFrame([("A", D(2017, 1, 1), D(2017, 1, 3)), ("B", D(2017, 1, 4), D(2017, 1, 4))],
                               "event_name string, start_date date, end_date date")
    cal = build_event_calendar(ok, impact)
    assert cal.count() == 4 and {r.commercial_event_tier for r in cal.collect()} == {"Tier_3_Neutral"}
    bad = spark.createDataFrame([("A", D(2017, 1, 1), D(2017, 1, 3)), ("B", D(2017, 1, 3), D(2017, 1, 4))],
                                "event_name string, start_date date, end_date date")
    with pytest.raises(Exception, match="overlap"):
        build_event_calendar(bad, impact).collect()


def test_event_impact_lift_and_tiers(spark):
    days = [(D(2017, 2, i), 10) for i in range(1, 21)] + [(D(2017, 2, 21), 20), (D(2017, 2, 22), 5)]
    daily = spark.createDataFrame(days, "order_date date, order_count long")
    hol = spark.createDataFrame([(D(2017, 2, 22), "Quiet Day", "Quiet", "BR"), (D(2016, 2, 22), "Quiet Day", "Quiet", "BR"),
                                 (D(2019, 5, 1), "Far Day", "Far", "BR")],
                                "holiday_date date, local_name string, name string, country_code string")
    camp = spark.createDataFrame([("Boost", D(2017, 2, 21), D(2017, 2, 21)), ("Empty", D(2019, 1, 1), D(2019, 1, 2))],
                                 "event_name string, start_date date, end_date date")
    out = {(r.kind, r.name): r for r in event_impact(daily, hol, camp).collect()}
    assert out[("event", "Boost")].baseline == 10.0 and out[("event", "Boost")].lift_pct == 100.0
    assert out[("event", "Boost")].impact_tier == "Tier_1_Mega_Boost"
    assert out[("holiday", "Quiet Day")].lift_pct == -50.0 and out[("holiday", "Quiet Day")].impact_tier == "Tier_4_Mild_Drop"
    far = out[("holiday", "Far Day")]
    assert far.day_count == 0 and far.lift_pct is None and far.impact_tier == "Tier_3_Neutral"
    assert out[("event", "Empty")].impact_tier == "Tier_3_Neutral"


def test_event_tier_overrides_holiday_tier(spark):
    hol = spark.createDataFrame([(D(2017, 1, 1), "BR", "A", "A", "Tier_1_Mega_Boost"),
                                 (D(2017, 1, 2), "BR", "B", "B", "Tier_2_High_Boost"),
                                 (D(2017, 1, 2), "BR", "C", "C", "Tier_1_Mega_Boost")],
                                "holiday_date date, country_code string, local_name string, name string, holiday_impact_tier string")
    ev = spark.createDataFrame([(D(2017, 1, 1), "E", "Tier_3_Neutral")],
                               "event_date date, commercial_event_name string, commercial_event_tier string")
    got = {r.calendar_date: (r.effective_tier, r.calendar_bonus) for r in calendar_risk_by_day(hol, ev).collect()}
    assert got == {D(2017, 1, 1): ("Tier_3_Neutral", 0.0), D(2017, 1, 2): ("Tier_1_Mega_Boost", 0.30)}
