"""Incremental loads equal a full build, and a repeat changes nothing."""

import datetime as dt
from collections import Counter

import pytest

from parcelyard import queries
from parcelyard.operators.history import HISTORY_COLUMNS, history_from_snapshots, snapshot_changes
from parcelyard.plans.dispatch_orders import DoubledOrders, zone_orders
from parcelyard.plans.incremental import fill_weather_keys, late_weather, merge_attempts
from parcelyard.plans.text_ingestion import ingest_text_extracts
from parcelyard.sources.tables import SOURCE_SCHEMAS
from parcelyard.streaming.attempt_stream import landed_attempts, start_attempt_landing

T = dt.datetime
FACT = "attempt_id string, order_id string, attempt_number int, is_final_attempt_flag boolean"


def rows(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


def test_only_orders_of_the_batch_get_another_final_attempt(spark):
    state = spark.createDataFrame([("a1", "a", 1, False), ("a2", "a", 2, True), ("b1", "b", 1, True), ("c2", "c", 2, True), ("n1", None, 1, True)], FACT)
    batch = spark.createDataFrame([("a3", "a", 3, True), ("c1", "c", 1, True), ("d1", "d", 1, True), ("b1", "b", 1, True), ("n2", None, 2, True)], FACT)
    merged = merge_attempts(state, batch)
    assert {(r.attempt_id, r.is_final_attempt_flag, r.load_action) for r in merged.collect()} == {
        ("a1", False, "kept"), ("a2", False, "refreshed"), ("a3", True, "inserted"), ("b1", True, "kept"), ("c1", False, "inserted"),
        ("c2", True, "kept"), ("d1", True, "inserted"), ("n1", False, "refreshed"), ("n2", True, "inserted")}
    assert {r.load_action for r in merge_attempts(merged.drop("load_action"), batch).collect()} == {"kept"}


def test_merged_attempts_equal_a_full_build(spark, sf001):
    merged = queries.merge_delivery_attempts(spark, sf001)
    assert {r[0] for r in merged.select("load_action").distinct().collect()} >= {"inserted", "kept"}
    assert rows(merged.drop("load_action")) == rows(queries.build_fact_delivery_attempts(spark, sf001))


def test_updated_history_equals_a_replay(spark, sf001):
    updated = queries.update_driver_history(spark, sf001)
    assert rows(updated.drop("change")) == rows(queries.build_driver_history(spark, sf001).select(*HISTORY_COLUMNS))


def test_first_and_repeated_snapshot(spark):
    schema = SOURCE_SCHEMAS["driver_snapshots"]
    first = spark.createDataFrame([(T(2018, 1, 1), "D1", "A", "car", "Z", T(2017, 1, 1), "active")] * 2, schema)
    opened = snapshot_changes(history_from_snapshots(first.limit(0)), first)
    assert [r.change for r in opened.collect()] == ["opened"]
    assert [r.change for r in snapshot_changes(opened.drop("change"), first).collect()] == ["kept"]
    clash = first.union(spark.createDataFrame([(T(2018, 1, 1), "D1", "A", "van", "Z", T(2017, 1, 1), "active")], schema))
    with pytest.raises(Exception, match="driver listed twice"):
        snapshot_changes(opened.drop("change"), clash).collect()


def test_late_weather_fills_keys_once(spark):
    weather = "zone_id string, weather_date date, temp_avg_c double, precipitation_mm double, weather_severity_bucket string"
    before = spark.createDataFrame([("Z1", dt.date(2018, 1, 1), 20.0, 0.0, "Low")], weather)
    after = before.union(spark.createDataFrame([("Z1", dt.date(2018, 1, 2), None, 9.0, "High")], weather))
    orders = spark.createDataFrame([("a", "Z1", T(2018, 1, 1, 5)), ("b", "Z1", T(2018, 1, 2, 5)), ("c", None, T(2018, 1, 2)), ("d", "Z1", None)],
                                   "order_id string, zone_id string, delivered_ts timestamp_ntz")
    filled = late_weather(orders, before, after)
    assert [tuple(r) for r in filled.collect()] == [("b", "Z1", dt.date(2018, 1, 2), None, 9.0, "High")]
    fact = spark.createDataFrame([("a", "key a"), ("b", None), ("c", None)], "order_id string, delivery_weather_key string")
    new = {r.order_id: r.delivery_weather_key for r in fill_weather_keys(fact, filled).collect()}
    assert new["a"] == "key a" and new["b"] and new["c"] is None
    assert late_weather(orders, after, after).count() == 0


def _attempts():
    """Made-up attempts: two good ones, and one for each rule."""
    zone, t = "Z" * 15, T(2018, 1, 1)
    return [("g1", "a", "D", zone, 1, t, "success", None), ("g2", "a", "D", zone, 1, t, "failed", "FR01"), ("b1", "a", None, "Z", 0, t, "lost", "FR01"),
            ("b2", "a", "D", zone, 1, t, "failed", None), ("b3", None, "D", None, None, None, None, None)]


def test_any_split_and_a_restart_land_the_same_attempts(spark, scratch):
    schema = SOURCE_SCHEMAS["delivery_attempts"]
    want = {"g1": [], "g2": [], "b1": ["driver_missing", "zone_length", "attempt_number", "status", "reason"], "b2": ["reason"],
            "b3": ["zone_length", "attempt_number", "status"]}
    for name, order in (("one", [_attempts() * 2]), ("many", [[r] for r in _attempts()[::-1] + _attempts()])):
        folder, out = f"{scratch}/{name}/in", f"{scratch}/{name}/out"
        for k, part in enumerate(order):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
            if k in (0, 4, len(order) - 1):  # started anew each time
                start_attempt_landing(spark, folder, out, f"{out}/progress", files_per_batch=2).awaitTermination()
        got = landed_attempts(spark, out).collect()
        assert len(got) == 5 and {r.attempt_id: r.failed_rules for r in got} == want
        assert all(r.accepted == (not r.failed_rules) for r in got)


def test_conflicting_lookups_stop_dispatch_before_anything_is_written(spark, scratch):
    orders = spark.createDataFrame([("a", "c1"), ("a", "c1"), ("b", "c2"), ("c", "gone")], "order_id string, customer_id string")
    people = spark.createDataFrame([("c1", "1001.0"), ("c1", "1001.0"), ("c2", None)], "customer_id string, customer_zip_code_prefix string")
    zips = spark.createDataFrame([("01001", "Z1"), ("1001", "Z1"), (None, "Z2")], "zip_code_prefix string, zone_id string")
    zones = spark.createDataFrame([("Z2", "SP")], "zone_id string, dominant_state string")
    assert [tuple(r) for r in zone_orders(spark, orders, people, zips, zones, f"{scratch}/fine").collect()] == [("a", "c1", "Z1", None)]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/fine/counts").collect()} == {("returned", 1), ("dropped", 2), ("unknown_zones", 1)}
    two_zones = zips.union(spark.createDataFrame([(" 1001", "Z2")], zips.schema))
    two_people = people.union(spark.createDataFrame([("c1", "2002")], people.schema))
    for k, (p, z) in enumerate(((people, two_zones), (two_people, zips))):
        with pytest.raises(DoubledOrders):
            zone_orders(spark, orders, p, z, zones, f"{scratch}/bad{k}")
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            spark.read.parquet(f"{scratch}/bad{k}/orders")


def test_text_extracts_report_what_does_not_convert(spark, scratch):
    with open(f"{scratch}/made_up.csv", "w") as file:
        file.write('customer_id,customer_unique_id,zip,city,state\n" c,1 ",u,01001,"São ""P""",SP\n')
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    with open(f"{scratch}/items.csv", "w") as file:
        file.write(header + "a,1,p,s,2018-01-01 00:00:00,1.5,0\na,two,p,s,2018-13-01 00:00:00,,0\n")
    import os
    for name, table in (("made_up", "customers"), ("items", "order_items")):
        os.makedirs(f"{scratch}/in/{table}")
        os.link(f"{scratch}/{name}.csv", f"{scratch}/in/{table}/{name}.csv")
    report = ingest_text_extracts(spark, f"{scratch}/in", f"{scratch}/out", {"customers": ("customer_id",), "order_items": ("order_id", "order_item_id")})
    failed = {(r.table_name, r.column_name): (r.filled_values, r.cast_failures) for r in report.collect() if not r.table_accepted}
    assert len(failed) == 7 and failed["order_items", "order_item_id"] == (2, 1) and failed["order_items", "price"] == (1, 0)
    values = {(r.column_name, r.original, r.row_key) for r in spark.read.parquet(f"{scratch}/out/failed_values").collect()}
    key = '{"order_id":"a","order_item_id":"two"}'
    assert values == {("order_item_id", "two", key), ("shipping_limit_date", "2018-13-01 00:00:00", key)}
    assert tuple(spark.read.parquet(f"{scratch}/out/staged/customers").first()) == (" c,1 ", "u", "01001", 'São "P"', "SP")
