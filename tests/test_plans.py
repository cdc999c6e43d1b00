"""Plan shape: pushdown and pruning reach the scans, no Python UDFs, no cartesian products."""

import contextlib
import io

from parcelyard import queries


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_reports_prune_columns_and_avoid_python(spark, sf001):
    plan = plan_text(queries.order_kpis(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The order scan reads only the columns the report needs; no item column but the sums' inputs.
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string" in plan
    assert "shipping_limit_date" not in plan and "product_id" not in plan


def test_point_in_time_join_is_an_equi_join(spark, sf001):
    plan = plan_text(queries.enrich_delivery_attempts(spark, sf001))
    assert "NestedLoopJoin" not in plan


def test_attempt_flags_use_an_aggregate_not_a_window_by_order(spark, sf001):
    from parcelyard.plans.facts import with_attempt_flags
    from parcelyard.sources.tables import read_table
    plan = plan_text(with_attempt_flags(read_table(spark, sf001, "delivery_attempts")))
    assert "Window" not in plan and "HashAggregate" in plan


def test_facts_look_up_weather_without_reshuffling_by_zone_and_day(spark, sf001):
    import re

    from parcelyard.plans.warehouse import Warehouse
    # With automatic broadcasts off, only the explicit size-checked broadcast can avoid the shuffle.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(spark, sf001)
        orders = plan_text(wh.lifecycle)
        attempts = plan_text(wh.enriched_attempts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"hashpartitioning\(zone_id#\d+, _delivery_date", orders)
    assert not re.search(r"hashpartitioning\(zone_id#\d+, attempt_date", attempts)


def test_item_totals_join_orders_without_another_shuffle_by_order(spark, sf001):
    import re

    from parcelyard.plans.warehouse import Warehouse
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(Warehouse(spark, sf001).lifecycle)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One shuffle by order for the order dedupe and one for the item totals; none after the zone join.
    assert len(re.findall(r"hashpartitioning\(order_id#\d+, \d+\)", plan)) == 2
