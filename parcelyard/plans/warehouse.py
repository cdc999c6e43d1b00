"""The warehouse: landed tables in, staged inputs, dimensions and facts out.

``Warehouse`` wires the builders together.  Each table is a lazily built
DataFrame, built once per instance.  With an output folder, the tables
that several others reuse (the order lifecycle, the enriched attempts,
the dimensions) are written once and read back, which cuts lineage and
keeps every downstream plan short; without one, every table stays a lazy
plan that Catalyst optimises end to end (column pruning reaches the scans).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelyard.operators import history, staging
from parcelyard.plans import calendar as calplan
from parcelyard.plans import dimensions as dims
from parcelyard.plans import facts
from parcelyard.sources import payloads
from parcelyard.sources.tables import read_table


class Warehouse:
    """Builds the star schema from the landed tables under ``source_dir``.

    ``out_dir``: when given, reused tables are written there (Parquet) and
    read back.  ``cutoff``: rewinds delivered orders to that time in the
    order lifecycle (for demonstrating incremental refresh).
    """

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 cal: calplan.CalendarSettings = calplan.DEFAULT_CALENDAR,
                 cutoff: dt.datetime | None = None, heavy_rain_mm: float = 20.0):
        self.spark = spark
        self.source_dir = source_dir
        self.out_dir = out_dir.rstrip("/") if out_dir else None
        self.cal = cal
        self.cutoff = cutoff
        self.heavy_rain_mm = heavy_rain_mm
        self.written: dict[str, str] = {}

    # -- plumbing -----------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under the output folder and read it back (no-op without one)."""
        if not self.out_dir:
            return df
        path = f"{self.out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.written[name] = path
        return self.spark.read.parquet(path)

    # -- staged inputs ------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("shop_orders"))

    @cached_property
    def customer_zips(self) -> DataFrame:
        return staging.customer_zips(self.raw("customers"))

    @cached_property
    def zip_lookup(self) -> DataFrame:
        return staging.zip_zone_lookup(self.raw("zip_zones"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_items(self.raw("order_items"))

    @cached_property
    def attempts(self) -> DataFrame:
        return staging.stage_attempts(self.raw("delivery_attempts"))

    @cached_property
    def weather(self) -> DataFrame:
        return staging.dedupe_weather(self.raw("weather_daily"))

    @cached_property
    def holidays(self) -> DataFrame:
        return payloads.flatten_holiday_responses(self.raw("holiday_responses"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.raw("campaign_ranges")

    @cached_property
    def zones(self) -> DataFrame:
        return self.raw("zones")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.raw("driver_snapshots")

    # -- calendar -----------------------------------------------------------
    @cached_property
    def daily_orders(self) -> DataFrame:
        return calplan.daily_order_counts(self.raw("shop_orders"))

    @cached_property
    def impact(self) -> DataFrame:
        return calplan.event_impact(self.daily_orders, self.holidays, self.campaigns, self.cal)

    @cached_property
    def holiday_calendar(self) -> DataFrame:
        return self.materialize("holiday_calendar",
                                calplan.build_holiday_calendar(self.holidays, self.impact))

    @cached_property
    def event_calendar(self) -> DataFrame:
        return self.materialize("event_calendar",
                                calplan.build_event_calendar(self.campaigns, self.impact))

    @cached_property
    def calendar_risk(self) -> DataFrame:
        return calplan.calendar_risk_by_day(self.holiday_calendar, self.event_calendar)

    # -- dimensions -----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self.materialize("dim_date", calplan.build_dim_date(
            self.spark, self.holiday_calendar, self.event_calendar, self.cal))

    @cached_property
    def dim_zone(self) -> DataFrame:
        return self.materialize("dim_zone", dims.build_dim_zone(self.zones))

    @cached_property
    def dim_weather(self) -> DataFrame:
        return self.materialize("dim_weather", dims.build_dim_weather(self.weather, self.dim_zone))

    @cached_property
    def heavy_rain(self) -> DataFrame:
        return dims.heavy_rain_days(self.weather, self.heavy_rain_mm)

    @cached_property
    def driver_history(self) -> DataFrame:
        return self.materialize("driver_history", history.history_from_snapshots(self.snapshots))

    @cached_property
    def driver_versions(self) -> DataFrame:
        return history.driver_versions(self.driver_history)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return self.materialize("dim_driver", dims.build_dim_driver(self.driver_versions, self.dim_zone))

    @cached_property
    def dim_failed_reason(self) -> DataFrame:
        return self.materialize("dim_failed_reason", dims.build_dim_failed_reason(self.spark))

    # -- facts ----------------------------------------------------------------
    @cached_property
    def lifecycle(self) -> DataFrame:
        return self.materialize("order_lifecycle", facts.order_lifecycle(
            self.orders, self.customer_zips, self.zip_lookup, self.items, self.dim_weather,
            self.cutoff))

    @cached_property
    def fact_order_lifecycle(self) -> DataFrame:
        return self.materialize("fact_order_lifecycle",
                                facts.fact_order_lifecycle(self.lifecycle, self.dim_zone, self.cal))

    @cached_property
    def enriched_attempts(self) -> DataFrame:
        return self.materialize("enriched_attempts", facts.enrich_attempts(
            self.attempts, self.driver_versions, self.dim_weather))

    @cached_property
    def fact_delivery_attempts(self) -> DataFrame:
        return self.materialize("fact_delivery_attempts", facts.fact_delivery_attempts(
            self.enriched_attempts, self.dim_zone, self.cal))

    @cached_property
    def driver_daily(self) -> DataFrame:
        return facts.driver_daily(self.driver_versions, self.enriched_attempts, self.cal)

    @cached_property
    def fact_driver_daily(self) -> DataFrame:
        return self.materialize("fact_driver_daily_kpi", facts.fact_driver_daily(self.driver_daily))

    @cached_property
    def weather_refs(self) -> DataFrame:
        orders = self.lifecycle.select("zone_id", F.to_date("delivered_ts").alias("weather_date"))
        attempts = self.enriched_attempts.select("zone_id", F.col("attempt_date").alias("weather_date"))
        return dims.referenced_keys(orders, attempts)

    @cached_property
    def dim_weather_for_bi(self) -> DataFrame:
        return self.materialize("dim_weather_for_bi",
                                dims.prune_dimension(self.dim_weather, self.weather_refs))

    @cached_property
    def retry_risk(self) -> DataFrame:
        return facts.retry_risk_scores(self.lifecycle, self.heavy_rain, self.calendar_risk)


WAREHOUSE_TABLES = ("dim_date", "dim_zone", "dim_weather", "dim_weather_for_bi", "dim_driver",
                    "dim_failed_reason", "fact_order_lifecycle", "fact_delivery_attempts",
                    "fact_driver_daily_kpi")


def build_warehouse(wh: Warehouse) -> DataFrame:
    """Write every dimension before the facts that use it, then the facts.

    Returns one row per table written with its row count (counted from the
    written files).  Needs a warehouse with an output folder.
    """
    if not wh.out_dir:
        raise ValueError("build_warehouse needs an output folder")
    order = [("dim_date", lambda: wh.dim_date), ("dim_zone", lambda: wh.dim_zone),
             ("dim_weather", lambda: wh.dim_weather), ("dim_driver", lambda: wh.dim_driver),
             ("dim_failed_reason", lambda: wh.dim_failed_reason),
             ("fact_order_lifecycle", lambda: wh.fact_order_lifecycle),
             ("fact_delivery_attempts", lambda: wh.fact_delivery_attempts),
             ("fact_driver_daily_kpi", lambda: wh.fact_driver_daily),
             ("dim_weather_for_bi", lambda: wh.dim_weather_for_bi)]
    counts = [(name, build().count()) for name, build in order]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def data_checks(wh: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    """The post-build checks: name -> (severity, violating rows)."""
    from parcelyard.plans import quality as q
    tables = {name: wh.raw(name) for name in ("shop_orders", "customers", "order_items",
                                              "delivery_attempts", "driver_snapshots", "zip_zones",
                                              "weather_daily", "zones")}
    recon = q.reconcile_layers(wh.fact_delivery_attempts, wh.enriched_attempts,
                               wh.fact_driver_daily, wh.driver_daily)
    return {
        "check_zip_map": ("error", q.check_zip_map(wh.raw("zip_zones"), wh.zones)),
        "check_lifecycle_flags": ("error", q.check_lifecycle_flags(wh.lifecycle)),
        "check_duration_quality": ("error", q.check_duration_quality(wh.lifecycle)),
        "check_terminal_resolved": ("error", q.check_terminal_resolved(wh.fact_order_lifecycle)),
        "check_attempts_against_orders": ("error", q.check_attempts_against_orders(
            wh.enriched_attempts, wh.lifecycle)),
        "check_driver_eligibility": ("error", q.check_driver_eligibility(
            wh.enriched_attempts, wh.driver_versions)),
        "check_scd2_versions": ("error", q.check_scd2_versions(wh.driver_versions)),
        "check_calendar_coverage": ("error", q.check_calendar_coverage(
            wh.driver_versions, wh.driver_daily, wh.cal)),
        "orphan_foreign_keys": ("warn", q.orphan_foreign_keys(tables)),
        "reconcile_layers": ("error", recon.where(~F.col("matches"))),
    }


class DataTestFailure(RuntimeError):
    """An error-level data check found violations."""


def run_data_tests(wh: Warehouse, out_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Run every check, write its violating rows under ``out_dir``, return the summary.

    With ``fail_on_error`` the run raises ``DataTestFailure`` after writing
    everything when an error-level check has violations.
    """
    rows = []
    for name, (severity, violations) in data_checks(wh).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        # The row count is observed while the rows are written, in the same pass.
        obs = Observation(f"check_{name}")
        (violations.withColumn("severity_of_check", F.lit(severity))
         .observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path))
        n = int(obs.get["n"])
        rows.append((name, severity, n, n == 0))
    summary = wh.spark.createDataFrame(
        rows, "check_name string, severity string, violations bigint, passed boolean")
    summary.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_summary")
    failed = [r[0] for r in rows if r[1] == "error" and r[2] > 0]
    if fail_on_error and failed:
        raise DataTestFailure(f"error-level checks failed: {', '.join(failed)}")
    return wh.spark.read.parquet(f"{out_dir.rstrip('/')}/_summary")
