import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelyard.operators.lifecycle import mask_after, order_totals, with_duration_quality, with_durations, with_outcome_flags
from parcelyard.operators.staging import dedupe_weather, stage_orders, zip_zone_lookup
from parcelyard.plans.facts import FACT_ORDER_COLUMNS, merge_order_fact

T = dt.datetime
ORDER_SCHEMA = ("order_id string, customer_id string, order_status string, purchase_ts timestamp_ntz, "
                "approved_ts timestamp_ntz, carrier_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz")


def measured(df):
    return with_outcome_flags(with_duration_quality(with_durations(df)))


def test_durations_labels_and_flags(spark):
    rows = [
        ("ok", "c", "delivered", T(2017, 1, 1), T(2017, 1, 1, 6), T(2017, 1, 2), T(2017, 1, 5, 12), T(2017, 1, 5)),
        ("neg", "c", "delivered", T(2017, 1, 1), T(2017, 1, 1), T(2017, 1, 3), T(2017, 1, 2), T(2017, 1, 9)),
        ("zero", "c", "delivered", T(2017, 1, 1), None, T(2017, 1, 3), T(2017, 1, 3), T(2017, 1, 9)),
        ("nodeliv", "c", "delivered", T(2017, 1, 1), None, T(2017, 1, 3), None, T(2017, 1, 9)),
        ("open", "c", "shipped", T(2017, 1, 1), None, T(2017, 1, 3), None, T(2017, 1, 9)),
        ("cancel", "c", "canceled", T(2017, 1, 1), None, None, None, T(2017, 1, 9)),
    ]
    out = {r.order_id: r for r in measured(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert out["ok"].approval_lag_hours == 6.0 and out["ok"].last_mile_delivery_days == 3.5
    assert out["ok"].estimated_delivery_breach_flag is True  # noon on a midnight promise is late
    assert out["ok"].last_mile_duration_quality == "valid"
    assert out["neg"].last_mile_duration_quality == "negative_duration" and out["neg"].last_mile_delivery_days == -1.0
    assert out["zero"].last_mile_duration_quality == "zero_duration" and out["zero"].carrier_lag_days is None
    assert out["nodeliv"].last_mile_duration_quality == "missing_timestamp"
    assert out["nodeliv"].is_successful_flag is False and out["nodeliv"].estimated_delivery_breach_flag is None
    assert out["open"].is_unresolved_outcome_flag is True and out["cancel"].is_eligible_flag is False


def test_masking_sees_original_values(spark):
    cut = T(2018, 6, 1)
    rows = [
        ("a", "c", "delivered", T(2018, 5, 1), None, T(2018, 6, 2), T(2018, 6, 5), T(2018, 6, 9)),
        ("b", "c", "delivered", T(2018, 5, 1), None, T(2018, 5, 20), T(2018, 6, 5), T(2018, 6, 9)),
        ("c", "c", "delivered", T(2018, 5, 1), None, T(2018, 6, 2), T(2018, 5, 30), T(2018, 6, 9)),
        ("d", "c", "shipped", T(2018, 5, 1), None, T(2018, 6, 2), None, T(2018, 6, 9)),
        ("e", "c", "delivered", T(2018, 5, 1), None, T(2018, 5, 2), T(2018, 5, 5), T(2018, 6, 9)),
    ]
    out = {r.order_id: r for r in mask_after(spark.createDataFrame(rows, ORDER_SCHEMA), cut).collect()}
    assert (out["a"].order_status, out["a"].carrier_ts, out["a"].delivered_ts, out["a"].is_demo_masked_flag) == \
        ("processing", None, None, True)
    assert (out["b"].order_status, out["b"].delivered_ts) == ("shipped", None)
    assert (out["c"].order_status, out["c"].carrier_ts, out["c"].delivered_ts) == ("processing", None, T(2018, 5, 30))
    assert out["d"].is_demo_masked_flag is False and out["d"].carrier_ts == T(2018, 6, 2)
    assert out["e"].is_demo_masked_flag is False
    unmasked = mask_after(spark.createDataFrame(rows, ORDER_SCHEMA), None).collect()
    assert all(r.is_demo_masked_flag is False for r in unmasked)


def _fact(spark, rows):
    cols = {c: None for c in FACT_ORDER_COLUMNS}
    data = []
    for order_id, status, delivered_key, masked in rows:
        d = dict(cols)
        d.update(order_id=order_id, order_status=status, delivered_date_key=delivered_key, is_demo_masked_flag=masked)
        data.append(d)
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("order_id", "string"), ("customer_id", "string"), ("customer_zone_key", "string"), ("purchase_date_key", "int"),
        ("approved_date_key", "int"), ("carrier_date_key", "int"), ("delivered_date_key", "int"),
        ("estimated_delivery_date_key", "int"), ("delivery_weather_key", "string"), ("order_status", "string"),
        ("is_demo_masked_flag", "boolean"), ("approval_lag_hours", "double"), ("carrier_lag_days", "double"),
        ("total_fulfillment_days", "double"), ("last_mile_delivery_days", "double"),
        ("estimated_delivery_delay_days", "double"), ("last_mile_duration_quality", "string"),
        ("estimated_delivery_breach_flag", "boolean"), ("is_eligible_flag", "boolean"), ("is_successful_flag", "boolean"),
        ("is_unresolved_outcome_flag", "boolean"), ("total_price", "decimal(18,2)"), ("total_freight", "decimal(18,2)"),
        ("item_count", "bigint")])
    return spark.createDataFrame([tuple(d[c] for c in FACT_ORDER_COLUMNS) for d in data], schema)


def test_merge_inserts_refreshes_freezes_and_is_idempotent(spark):
    state = _fact(spark, [("open", "processing", None, True), ("done", "delivered", 20180501, False),
                          ("gone", "canceled", None, False), ("only_state", "shipped", None, False)])
    batch = _fact(spark, [("open", "delivered", 20180605, False), ("done", "delivered", 20180509, False),
                          ("gone", "delivered", 20180609, False), ("new", "created", None, False)])
    merged = merge_order_fact(state, batch)
    out = {r.order_id: r for r in merged.collect()}
    assert out["open"].merge_action == "refreshed" and out["open"].delivered_date_key == 20180605
    assert out["done"].merge_action == "frozen" and out["done"].delivered_date_key == 20180501
    assert out["gone"].merge_action == "frozen" and out["gone"].order_status == "canceled"
    assert out["new"].merge_action == "inserted"
    assert out["only_state"].merge_action == "kept"
    next_state = merged.drop("merge_action")
    again = merge_order_fact(next_state, batch).drop("merge_action")
    assert sorted(again.collect(), key=lambda r: r.order_id) == sorted(next_state.collect(), key=lambda r: r.order_id)


def test_order_totals_exact_decimals(spark):
    items = spark.createDataFrame([("o1", 1, 0.1, 0.2), ("o1", 2, 0.2, 0.0), ("o2", 1, 10.0, 1.15)],
                                  "order_id string, order_item_id int, price double, freight_value double")
    out = {r.order_id: r for r in order_totals(items).collect()}
    assert str(out["o1"].total_price) == "0.30" and out["o1"].item_count == 2
    assert str(out["o2"].total_freight) == "1.15"


def test_stage_orders_drops_repeats(spark):
    rows = [("o1", "c1", "delivered", T(2017, 1, 1), None, None, None, T(2017, 1, 9))] * 3
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                               "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                               "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                               "order_estimated_delivery_date timestamp_ntz")
    assert stage_orders(df).count() == 1


def test_weather_dedupe_latest_load_then_greatest_reading(spark):
    nan = float("nan")
    rows = [
        (T(2017, 1, 1), "Z", 20.0, 15.0, 25.0, 1.0, "open-meteo", T(2017, 2, 1)),
        (T(2017, 1, 1), "Z", 21.0, 15.0, 25.0, 1.0, "open-meteo", T(2017, 3, 1)),
        (T(2017, 1, 1), "Z", None, 15.0, 25.0, 9.0, "open-meteo", T(2017, 3, 1)),
        (T(2017, 1, 2), "Z", 19.0, 15.0, 25.0, nan, "open-meteo", T(2017, 2, 1)),
        (T(2017, 1, 2), "Z", 19.0, 15.0, 25.0, nan, "open-meteo", T(2017, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "date timestamp_ntz, zone_id string, temp_avg_c double, temp_min_c double, "
                                     "temp_max_c double, precipitation_mm double, source string, loaded_at timestamp_ntz")
    out = {r.weather_date: r for r in dedupe_weather(df).collect()}
    assert out[dt.date(2017, 1, 1)].temp_avg_c == 21.0
    assert out[dt.date(2017, 1, 2)].precipitation_mm is None
    twice = dedupe_weather(dedupe_weather(df).withColumn("date", F.col("weather_date").cast("timestamp_ntz")))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, dedupe_weather(df).collect()))


def test_zip_in_two_zones_fails_the_job(spark):
    m = spark.createDataFrame([("01000", "A"), ("1000", "B"), ("02000", "A"), (None, "C")],
                              "zip_code_prefix string, zone_id string")
    with pytest.raises(Exception, match="two zones"):
        zip_zone_lookup(m).collect()
    ok = spark.createDataFrame([("01000", "A"), ("1000.0", "A"), (None, "C")], "zip_code_prefix string, zone_id string")
    assert [tuple(r) for r in zip_zone_lookup(ok).collect()] == [("01000", "A")]


def test_attempt_flags_match_a_brute_force_count(spark):
    from collections import defaultdict

    from parcelyard.plans.facts import with_attempt_flags
    rows = [("a1", "o1", 1), ("a2", "o1", 2), ("a3", "o1", 3), ("a4", "o2", 1),
            ("a5", "o3", 1), ("a6", "o3", 1),          # a repeated attempt number
            ("a7", None, 1), ("a8", None, 2)]         # attempts whose order is missing
    df = spark.createDataFrame(rows, "attempt_id string, order_id string, attempt_number int")
    groups = defaultdict(list)
    for _, o, n in rows:
        groups[o].append(n)
    got = {r.attempt_id: r for r in with_attempt_flags(df).collect()}
    assert len(got) == len(rows)
    for a, o, n in rows:
        r = got[a]
        assert r.is_first_attempt_flag == (n == 1)
        assert r.is_final_attempt_flag == (n == max(groups[o]))
        assert r.total_attempts_for_order == len(groups[o])
