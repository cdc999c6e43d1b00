"""Predictions judged on what happened after the cutoff, and on rows made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelyard import queries
from parcelyard.operators import staging
from parcelyard.operators.lifecycle import attach_zone
from parcelyard.plans.demand_forecast import forecast_zone_orders, special_days, zone_day_counts
from parcelyard.plans.late_risk import known_at_purchase, learn_late_risk, score_late_risk
from parcelyard.plans.warehouse import Warehouse
from parcelyard.sources.tables import SOURCE_SCHEMAS, read_table

T = dt.datetime


def test_late_orders_score_higher_and_the_mean_is_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = {r.order_id: r.late_probability for r in queries.predict_late_delivery(spark, folder).collect()}
    orders = staging.stage_orders(read_table(spark, folder, "shop_orders")).where("purchase_ts >= '2018-05-01' and purchase_ts < '2018-09-01'")
    outcome = {r.order_id: r.late for r in orders.select("order_id", (F.col("delivered_ts") > F.col("estimated_ts")).alias("late")).collect()}
    assert scores.keys() == outcome.keys() and all(0 <= p <= 1 for p in scores.values())
    late, punctual = ([scores[o] for o, was in outcome.items() if was is wanted] for wanted in (True, False))
    assert len(late) >= 100
    higher = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert higher / (len(late) * len(punctual)) > 0.8
    assert sum(late + punctual) / len(late + punctual) == pytest.approx(len(late) / len(late + punctual), abs=0.03)


def test_scores_ignore_what_happens_later_and_orders_without_items_or_customer_get_one(spark):
    def orders(arrived):
        rows = [(f"o{i}", "c", T(2018, 1, 1 + i % 9), T(2018, 1, 20 + i % 4), T(2018, 1, 20 + i % 7)) for i in range(40)]
        return spark.createDataFrame(rows + [("new", None, T(2018, 5, 1), arrived, T(2018, 5, 9))],
                                     "order_id string, customer_id string, purchase_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz")
    people = spark.createDataFrame([("c", "SP"), ("c", "SP")], "customer_id string, customer_state string")
    items = spark.createDataFrame([], SOURCE_SCHEMAS["order_items"])
    got = []
    for arrived in (None, T(2018, 6, 1)):
        known = known_at_purchase(orders(arrived), people, items)
        got += score_late_risk(known, learn_late_risk(known, T(2018, 5, 1)), T(2018, 5, 1), T(2018, 9, 1)).collect()
    assert [r.order_id for r in got] == ["new", "new"] and got[0].late_probability == pytest.approx(got[1].late_probability, abs=1e-9)
    with pytest.raises(ValueError, match="needed to learn from"):
        learn_late_risk(known, T(2017, 1, 1))


def test_forecast_is_near_what_came(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    forecast = queries.forecast_zone_orders(spark, folder).collect()
    days, zones = Counter(), Counter()
    for r in forecast:
        days[r.order_date] += r.expected_orders
        zones[r.zone_id] += r.expected_orders
    assert len(days) == 28 and len(forecast) == 28 * len(zones)
    wh = Warehouse(spark, folder)
    came = attach_zone(wh.orders, wh.customer_zips, wh.zip_lookup).where("purchase_ts >= '2018-06-01' and purchase_ts < '2018-06-29'")
    total = 0
    for r in came.groupBy("zone_id", F.to_date("purchase_ts").alias("day")).count().where("zone_id is not null").collect():
        if r.zone_id in zones:
            days[r.day] -= r[2]
            zones[r.zone_id] -= r[2]
            total += r[2]
    assert sum(map(abs, days.values())) < 0.15 * total and sum(map(abs, zones.values())) < 0.15 * total


def test_forecast_repeats_weekdays_and_campaigns(spark):
    cutoff, first = dt.date(2018, 1, 1), dt.date(2017, 1, 1)
    orders = []
    for n in range(365):
        day = first + dt.timedelta(n)
        usual = 20 if day.isoweekday() < 6 else 10
        count = usual * 3 if dt.date(2017, 6, 5) <= day <= dt.date(2017, 6, 9) else usual
        orders += [("Z1" if i % 10 else "Z2", dt.datetime.combine(day, dt.time(23))) for i in range(count)]
    later = [("Z3", T(2018, 1, 1)), (None, T(2017, 5, 5))]
    schema = "zone_id string, purchase_ts timestamp_ntz"
    campaigns = spark.createDataFrame([("Sale_2017", dt.date(2017, 6, 5), dt.date(2017, 6, 9)), ("Sale_2018", dt.date(2018, 1, 3), dt.date(2018, 1, 3))],
                                      "event_name string, start_date date, end_date date")
    holidays = spark.createDataFrame([(dt.date(2018, 1, 4), "Never seen before")], "holiday_date date, local_name string")
    special = special_days(holidays, campaigns)
    got = {(r[0], r[1].day): r[2] for r in forecast_zone_orders(zone_day_counts(spark.createDataFrame(orders + later, schema), cutoff), special, cutoff).collect()}
    assert len(got) == 56 and {z for z, _ in got} == {"Z1", "Z2"}
    total = {d: got["Z1", d] + got["Z2", d] for d in (2, 3, 4, 6)}
    assert total[2] == pytest.approx(20, rel=0.02) and total[4] == pytest.approx(20, rel=0.02) and total[6] == pytest.approx(10, rel=0.02)
    assert total[3] == pytest.approx(20 * (300 + 20) / (100 + 20), rel=0.05)
    assert got["Z2", 2] == pytest.approx(total[2] / 10, rel=0.02)
    assert forecast_zone_orders(zone_day_counts(spark.createDataFrame([], schema), cutoff), special, cutoff).count() == 0
