import os

from pyspark.sql import functions as F
from parcelyard.plans.quality import declarative_checks
from parcelyard.plans.warehouse import WAREHOUSE_TABLES, Warehouse, build_warehouse
from parcelyard.sources.tables import read_table


def landed_copy(spark, src, dst, broken_customer=False):
    for name in ("shop_orders", "customers", "order_items"):
        df = read_table(spark, src, name)
        if name == "customers" and broken_customer:
            # A made-up customer with a three-letter state and a repeated id, to break the contract.
            first = df.limit(1).withColumn("customer_state", F.lit("SPX"))
            df = df.unionByName(first)
        df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def test_warehouse_writes_every_table_and_declared_tests_see_a_planted_fault(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, src, out_dir=f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in build_warehouse(wh).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    lazy = Warehouse(spark, src)
    assert counts["fact_order_lifecycle"] == lazy.fact_order_lifecycle.count()
    assert counts["fact_order_lifecycle"] == read_table(spark, src, "shop_orders").select("order_id").distinct().count()
    assert counts["fact_delivery_attempts"] == lazy.fact_delivery_attempts.count()
    for name in WAREHOUSE_TABLES:
        assert os.path.isdir(os.path.join(wh.out_dir.replace("file:", ""), name))
    tables = {"dim_zone": wh.dim_zone, "fact_order_lifecycle": wh.fact_order_lifecycle}
    clean = {(r.test_name, r.violations) for r in declarative_checks(tables).collect()}
    # A made-up copy of one zone row, so the zone key is no longer unique.
    dup = wh.dim_zone.unionByName(wh.dim_zone.limit(1))
    broken = {r.test_name: r for r in declarative_checks({**tables, "dim_zone": dup}).collect()}
    grew = [n for n, v in clean if broken[n].violations > v]
    assert grew and all(broken[n].table_name == "dim_zone" for n in grew)
    assert all(broken[n].status in ("fail", "warn") for n in grew)


def test_data_tests_write_each_check_and_summarise_it(spark, data_root, scratch):
    import pytest

    from parcelyard.plans.warehouse import DataTestFailure, data_checks, run_data_tests
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"), out_dir=f"{scratch}/wh")
    out = f"{scratch}/checks"
    summary = {r.check_name: r for r in run_data_tests(wh, out, fail_on_error=False).collect()}
    assert set(summary) == set(data_checks(wh))
    for name, r in summary.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert written.count() == r.violations and r.passed == (r.violations == 0)
        assert r.severity in ("error", "warn")
    failing = [n for n, r in summary.items() if r.severity == "error" and r.violations > 0]
    if failing:
        with pytest.raises(DataTestFailure):
            run_data_tests(wh, f"{scratch}/checks_strict")
        assert os.path.isdir(f"{scratch}/checks_strict/_summary")
    else:
        assert run_data_tests(wh, f"{scratch}/checks_strict").count() == len(summary)
