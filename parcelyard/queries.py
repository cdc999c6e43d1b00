"""Named jobs.  Each takes ``(spark, source_dir)``, reads the landed tables
under ``source_dir`` and returns a DataFrame.

Jobs that publish a table (seeds, dimensions, facts, check reports) write it
under a fresh run folder of the shared checkpoint directory and return what
was written, read back.  Everything else returns a lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.operators import staging
from parcelyard.plans import calendar as calplan
from parcelyard.plans import dimensions as dims
from parcelyard.plans import capacity, facts, reports
from parcelyard.plans.warehouse import Warehouse
from parcelyard.session import new_run_folder
from parcelyard.sources import payloads
from parcelyard.sources.tables import read_table

DEMO_CUTOFF = dt.datetime(2018, 6, 1, 0, 0, 0)
EXAMPLE_ZONE_LABEL = "SP-0001"
EXAMPLE_DRIVER_ID = "DRV0000001"


def _lazy(spark: SparkSession, source_dir: str, **kw) -> Warehouse:
    return Warehouse(spark, source_dir, **kw)


def _written(spark: SparkSession, source_dir: str, job: str, **kw) -> Warehouse:
    return Warehouse(spark, source_dir, out_dir=new_run_folder(spark, job), **kw)


# -- calendar impact --------------------------------------------------------

def daily_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per purchase date."""
    return _lazy(spark, source_dir).daily_orders


def event_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand lift and impact tier of each campaign and each holiday name."""
    return _lazy(spark, source_dir).impact


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the 2016-2018 date dimension."""
    return _written(spark, source_dir, "dim_date").dim_date


def day_type_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order statistics for event days, holidays and normal days."""
    wh = _lazy(spark, source_dir)
    return calplan.day_type_stats(calplan.label_days(wh.daily_orders, wh.holidays, wh.campaigns))


def centered_daily_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-row centred moving mean of daily order counts."""
    return calplan.centered_mean(_lazy(spark, source_dir).daily_orders)


def pre_event_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak smoothed demand day in the two weeks before each campaign."""
    wh = _lazy(spark, source_dir)
    return calplan.pre_event_peak(wh.daily_orders, wh.campaigns)


def calendar_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday dates that are also campaign days (warning list)."""
    wh = _lazy(spark, source_dir)
    return calplan.calendar_overlap(wh.holidays, wh.campaigns)


def calendar_risk_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective calendar tier per date and the retry-risk bonus it adds."""
    return _lazy(spark, source_dir).calendar_risk


def flatten_holiday_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public holidays as rows from the stored yearly responses."""
    return _lazy(spark, source_dir).holidays


# -- weather ------------------------------------------------------------------

def dedupe_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged weather: one row per zone-day, latest load winning."""
    return _lazy(spark, source_dir).weather


def zone_weather_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact per-zone percentiles of temperature and rain."""
    return dims.zone_weather_percentiles(_lazy(spark, source_dir).weather)


def build_dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the weather dimension."""
    return _written(spark, source_dir, "dim_weather").dim_weather


def heavy_rain_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-days with more than 20 mm of rain."""
    return _lazy(spark, source_dir).heavy_rain


# -- zones and drivers ----------------------------------------------------------

def build_dim_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write (overwrite) the zone dimension."""
    return _written(spark, source_dir, "dim_zone").dim_zone


def build_driver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the type-2 driver history replayed from all snapshots."""
    return _written(spark, source_dir, "driver_history").driver_history


def driver_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered, non-overlapping driver versions."""
    return _lazy(spark, source_dir).driver_versions


def build_dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the driver dimension."""
    return _written(spark, source_dir, "dim_driver").dim_driver


# -- facts --------------------------------------------------------------------------

def build_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order lifecycle once for reuse."""
    return _written(spark, source_dir, "order_lifecycle").lifecycle.drop("is_demo_masked_flag")


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: exact price and freight totals and line count."""
    from parcelyard.operators.lifecycle import order_totals as totals
    return totals(_lazy(spark, source_dir).items)


def build_fact_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the accumulating-snapshot order fact."""
    return _written(spark, source_dir, "fact_order_lifecycle").fact_order_lifecycle


def masked_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order lifecycle rewound to the demonstration cutoff."""
    lc = _lazy(spark, source_dir, cutoff=DEMO_CUTOFF).lifecycle
    return lc.select("order_id", "order_status", "carrier_ts", "delivered_ts", "is_demo_masked_flag",
                     "last_mile_delivery_days", "last_mile_duration_quality",
                     "estimated_delivery_breach_flag", "is_eligible_flag", "is_successful_flag",
                     "is_unresolved_outcome_flag", "delivery_severity")


def merge_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the full order fact into the one built at the cutoff; write the next state."""
    from parcelyard.plans.incremental import merge_and_write
    state = _written(spark, source_dir, "fact_order_lifecycle_masked", cutoff=DEMO_CUTOFF)
    batch = _lazy(spark, source_dir)
    out = new_run_folder(spark, "fact_order_lifecycle_next")
    merged, _ = merge_and_write(spark, state.fact_order_lifecycle, batch.fact_order_lifecycle, out)
    return merged.select("order_id", "delivered_date_key", "carrier_date_key", "order_status",
                         "is_demo_masked_flag", "last_mile_duration_quality", "is_successful_flag",
                         "estimated_delivery_breach_flag")


def backfill_delivery_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land late weather, then give stored orders the delivery-day weather they lacked; returns these orders."""
    from parcelyard.plans.incremental import fill_weather_keys, late_weather
    out = new_run_folder(spark, "late_weather")
    wh = _written(spark, source_dir, "before_late_weather")
    fact = wh.fact_order_lifecycle
    landed = wh.raw("weather_daily").unionByName(land_weather_responses(spark, source_dir))
    dims.build_dim_weather(staging.dedupe_weather(landed), wh.dim_zone).write.parquet(f"{out}/dim_weather")
    late_weather(wh.lifecycle, wh.dim_weather, spark.read.parquet(f"{out}/dim_weather")).write.parquet(f"{out}/filled_orders")
    filled = spark.read.parquet(f"{out}/filled_orders")
    fill_weather_keys(fact, filled).write.parquet(f"{out}/fact_order_lifecycle")
    return filled


def merge_delivery_attempts(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEMO_CUTOFF) -> DataFrame:
    """Add the attempts from ``cutoff`` on to the attempt fact of those before; write the next state."""
    from parcelyard.plans.incremental import merge_attempts, write_next_state
    wh = _written(spark, source_dir, "attempts_before_cutoff")
    early = F.coalesce(F.col("attempt_timestamp") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))

    def fact(attempts: DataFrame) -> DataFrame:
        return facts.fact_delivery_attempts(facts.enrich_attempts(attempts, wh.driver_versions, wh.dim_weather), wh.dim_zone, wh.cal)

    state = wh.materialize("fact_delivery_attempts", fact(wh.attempts.where(early)))
    merged = merge_attempts(state, fact(wh.attempts.where(~early)))
    return write_next_state(spark, merged, "load_action", ("inserted", "refreshed", "kept"), new_run_folder(spark, "fact_delivery_attempts_next"))[0]


def update_driver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the newest roster snapshot to the history of all earlier ones; write the next state."""
    from parcelyard.operators.history import history_from_snapshots, snapshot_changes
    from parcelyard.plans.incremental import write_next_state
    wh = _written(spark, source_dir, "driver_history_before")
    latest = wh.snapshots.agg(F.max("snapshot_at")).first()[0]
    stored = wh.materialize("driver_history", history_from_snapshots(wh.snapshots.where(F.col("snapshot_at") < F.lit(latest))))
    changed = snapshot_changes(stored, wh.snapshots.where(F.col("snapshot_at") == F.lit(latest)))
    return write_next_state(spark, changed, "change", ("opened", "closed", "kept"), new_run_folder(spark, "driver_history_next"))[0]


def stream_delivery_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the attempts into a landing and a quarantine table; returns each attempt's verdict."""
    from parcelyard.sources.tables import table_path
    from parcelyard.streaming.attempt_stream import landed_attempts, start_attempt_landing
    out = new_run_folder(spark, "attempt_stream")
    start_attempt_landing(spark, table_path(source_dir, "delivery_attempts"), out, f"{out}/progress").awaitTermination()
    return landed_attempts(spark, out).select("attempt_id", "order_id", "accepted", "failed_rules")


def zone_orders_for_dispatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the orders that have a zone; customers or zips with two answers fail the job."""
    from parcelyard.plans.dispatch_orders import zone_orders
    return zone_orders(spark, *_landed(spark, source_dir, ("shop_orders", "customers", "zip_zones", "zones")).values(), new_run_folder(spark, "dispatch_orders"))


def build_order_failed_reason_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bridge between orders and the reasons they failed for, and what it leaves out."""
    from parcelyard.plans.failures import left_out_attempts, order_reason_bridge
    wh = _written(spark, source_dir, "order_failed_reason")
    wh.materialize("left_out", left_out_attempts(wh.attempts, wh.raw("shop_orders")))
    return wh.materialize("bridge", order_reason_bridge(wh.attempts, wh.raw("shop_orders")))


def failure_reason_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each failure reason occurs, and how often it strikes the same order again."""
    from parcelyard.plans.failures import order_reason_bridge, reason_report
    wh = _lazy(spark, source_dir)
    return reason_report(spark, order_reason_bridge(wh.attempts, wh.raw("shop_orders")))


def driver_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, failures and punctuality of every driver."""
    from parcelyard.plans.failures import driver_scorecard as scorecard
    wh = _lazy(spark, source_dir)
    return scorecard(wh.attempts, wh.orders)


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late orders per purchase month, by late hand-over or time lost after it."""
    from parcelyard.plans.failures import late_delivery_causes as causes
    wh = _lazy(spark, source_dir)
    return causes(wh.orders, wh.items)


def build_fact_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily backlog fact: open orders per zone, by stage, and overdue ones."""
    from parcelyard.plans.monitoring import order_backlog
    wh = _written(spark, source_dir, "fact_order_backlog")
    return wh.materialize("fact_order_backlog", order_backlog(wh.orders, wh.customer_zips, wh.zip_lookup, wh.cal))


def monitor_daily_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a landed table holds far fewer or far more rows than in the weeks before."""
    from parcelyard.plans.monitoring import daily_volumes
    dated = {"shop_orders": "order_purchase_timestamp", "delivery_attempts": "attempt_timestamp", "weather_daily": "date"}
    return daily_volumes({t: read_table(spark, source_dir, t).select(F.to_date(c)) for t, c in dated.items()})


def repeat_purchase_after_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers who buy again, for late and for punctual first orders."""
    from parcelyard.plans.customer_return import repeat_purchase_after_late_delivery as returns
    wh = _lazy(spark, source_dir)
    return returns(wh.orders, wh.raw("customers"))


def predict_late_delivery(spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2018, 5, 1),
                          end: dt.datetime = dt.datetime(2018, 9, 1)) -> DataFrame:
    """Learn from orders delivered before ``cutoff``, save the model, and score the orders placed from then on."""
    from pyspark.ml import PipelineModel
    from parcelyard.plans.late_risk import known_at_purchase, learn_late_risk, score_late_risk
    wh = _lazy(spark, source_dir)
    known = known_at_purchase(wh.orders, wh.raw("customers"), wh.items)
    path = f"{new_run_folder(spark, 'late_risk')}/model"
    learn_late_risk(known, cutoff).write().save(path)
    return score_late_risk(known, PipelineModel.load(path), cutoff, end)


def forecast_zone_orders(spark: SparkSession, source_dir: str, cutoff: dt.date = DEMO_CUTOFF.date()) -> DataFrame:
    """Expected orders of each zone for each of the 28 days from ``cutoff`` on."""
    from parcelyard.operators.lifecycle import attach_zone
    from parcelyard.plans import demand_forecast as demand
    wh = _written(spark, source_dir, "demand_forecast")
    counts = wh.materialize("zone_day_orders", demand.zone_day_counts(attach_zone(wh.orders, wh.customer_zips, wh.zip_lookup), cutoff))
    return demand.forecast_zone_orders(counts, demand.special_days(wh.holidays, wh.campaigns), cutoff)


def daily_from_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily temperatures and rain of every measuring site, beside those of its zone's centre."""
    from parcelyard.plans.profiles import compare_with_centre, daily_from_hourly as rollup
    return compare_with_centre(rollup(read_table(spark, source_dir, "weather_hourly")))


def audit_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """One verdict per landed file: wrong extension, zero bytes, bad UTF-8 or blank header."""
    from parcelyard.sources.files import file_verdicts
    return file_verdicts(read_table(spark, source_dir, "landed_files").select(
        F.col("file_path").alias("path"), F.col("size_bytes").alias("length"), F.unbase64("content_base64").alias("content")))


def enrich_delivery_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched attempts once for reuse."""
    return _written(spark, source_dir, "enriched_attempts").enriched_attempts


def build_fact_delivery_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the attempt transaction fact."""
    return _written(spark, source_dir, "fact_delivery_attempts").fact_delivery_attempts


def driver_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense driver-version by day activity grid."""
    return _lazy(spark, source_dir).driver_daily


def build_fact_driver_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the driver daily KPI fact."""
    return _written(spark, source_dir, "fact_driver_daily_kpi").fact_driver_daily


def build_dim_weather_for_bi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the weather dimension pruned to referenced zone-days."""
    return _written(spark, source_dir, "dim_weather_for_bi").dim_weather_for_bi


def retry_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retry risk of each successful order on its delivery day."""
    return _lazy(spark, source_dir).retry_risk


# -- reports --------------------------------------------------------------------------

def order_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline order KPIs over the clean purchase window."""
    return reports.order_kpis(_lazy(spark, source_dir).fact_order_lifecycle)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per purchase month over the clean window."""
    return reports.monthly_trend(_lazy(spark, source_dir).fact_order_lifecycle)


def zone_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 zones with the worst breach rate."""
    wh = _lazy(spark, source_dir)
    return reports.zone_kpis(wh.fact_order_lifecycle, wh.dim_zone)


def attempt_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt volume, first-attempt success, attempts per order, failure rate."""
    return reports.attempt_kpis(_lazy(spark, source_dir).fact_delivery_attempts)


def driver_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver success rate and active-version share."""
    return reports.driver_kpis(_lazy(spark, source_dir).fact_driver_daily)


def breach_by_state_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-quarters with the highest breach rate."""
    wh = _lazy(spark, source_dir)
    return reports.breach_by_state_quarter(wh.fact_order_lifecycle, wh.dim_zone)


def failure_by_weather_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt failure rate per weather severity and state."""
    wh = _lazy(spark, source_dir)
    return reports.failure_by_weather_state(wh.fact_delivery_attempts, wh.dim_zone, wh.dim_weather)


def worst_first_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone and weather combinations with the lowest first-attempt success."""
    wh = _lazy(spark, source_dir)
    return reports.worst_first_attempt(wh.fact_delivery_attempts, wh.dim_zone, wh.dim_weather)


def breach_rate_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery rate per purchase weekday and hour."""
    return capacity.breach_rate_by_weekday(_lazy(spark, source_dir).orders)


def driver_out_of_zone_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each driver's monthly attempts outside the home zone."""
    return capacity.driver_out_of_zone_share(_lazy(spark, source_dir).enriched_attempts)


def first_attempt_by_calendar_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-attempt success per calendar tier and weather severity."""
    wh = _lazy(spark, source_dir)
    return capacity.first_attempt_by_calendar_tier(wh.enriched_attempts, wh.calendar_risk)


def worst_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers with the lowest success rate among those with a real workload."""
    return reports.worst_drivers(_lazy(spark, source_dir).fact_driver_daily)


def breach_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones with the most late deliveries."""
    wh = _lazy(spark, source_dir)
    return reports.breach_hotspots(wh.fact_order_lifecycle, wh.dim_zone)


def zone_weather_drilldown(spark: SparkSession, source_dir: str,
                           zone_label: str = EXAMPLE_ZONE_LABEL) -> DataFrame:
    """One zone's delivered orders and breaches per delivery-day severity."""
    wh = _lazy(spark, source_dir)
    return reports.zone_weather_drilldown(wh.fact_order_lifecycle, wh.dim_zone, wh.dim_weather,
                                          zone_label)


def driver_drilldown(spark: SparkSession, source_dir: str,
                     driver_id: str = EXAMPLE_DRIVER_ID) -> DataFrame:
    """One driver's attempts and failures per day, zone and severity."""
    wh = _lazy(spark, source_dir)
    return reports.driver_drilldown(wh.fact_delivery_attempts, wh.dim_zone, wh.dim_weather,
                                    wh.dim_driver, wh.dim_date, driver_id)


# -- staging and payloads ------------------------------------------------------------

def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with five-character zip prefixes."""
    return staging.stage_customers(read_table(spark, source_dir, "customers"))


def stage_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One representative point per normalised zip prefix."""
    return staging.stage_geolocation(read_table(spark, source_dir, "geolocation"))


def check_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and retryability of every stored weather response."""
    return payloads.check_weather_payloads(read_table(spark, source_dir, "weather_responses"))


def flatten_weather_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-day rows from accepted weather responses (rejects written aside)."""
    rows, rejected = payloads.flatten_weather_responses(
        read_table(spark, source_dir, "weather_responses"))
    rejected.write.mode("overwrite").parquet(new_run_folder(spark, "weather_rejects"))
    return rows


# -- data checks ------------------------------------------------------------------------

def _landed(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def check_zip_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip-to-zone map conflicts (error) and unknown zones (warning)."""
    from parcelyard.plans import quality
    return quality.check_zip_map(read_table(spark, source_dir, "zip_zones"),
                                 read_table(spark, source_dir, "zones"))


def check_lifecycle_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose outcome flags contradict each other."""
    from parcelyard.plans import quality
    return quality.check_lifecycle_flags(_lazy(spark, source_dir).lifecycle)


def check_duration_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose last-mile label disagrees with the duration or the timestamps."""
    from parcelyard.plans import quality
    return quality.check_duration_quality(_lazy(spark, source_dir).lifecycle)


def check_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of orders whose milestones run backwards, against zero."""
    from parcelyard.plans import quality
    return quality.check_chronology(_lazy(spark, source_dir).lifecycle)


def known_anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of known data limitations in the order fact (no pinned expectation)."""
    from parcelyard.plans import quality
    return quality.known_anomaly_counts(_lazy(spark, source_dir).fact_order_lifecycle)


def check_no_masking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the merged fact that still carry demonstration masking."""
    from parcelyard.plans import quality
    merged = merge_order_lifecycle(spark, source_dir)
    return quality.check_no_masking(merged)


def check_terminal_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful delivered orders lacking a milestone date key."""
    from parcelyard.plans import quality
    return quality.check_terminal_resolved(_lazy(spark, source_dir).fact_order_lifecycle)


def check_attempts_against_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts that disagree with their order."""
    from parcelyard.plans import quality
    wh = _lazy(spark, source_dir)
    return quality.check_attempts_against_orders(wh.enriched_attempts, wh.lifecycle)


def check_driver_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts whose matched driver version was inactive or not yet hired."""
    from parcelyard.plans import quality
    wh = _lazy(spark, source_dir)
    return quality.check_driver_eligibility(wh.enriched_attempts, wh.driver_versions)


def check_scd2_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver histories that break type-2 rules."""
    from parcelyard.plans import quality
    return quality.check_scd2_versions(_lazy(spark, source_dir).driver_versions)


def check_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver versions whose daily rows do not cover their clipped range."""
    from parcelyard.plans import quality
    wh = _lazy(spark, source_dir)
    return quality.check_calendar_coverage(wh.driver_versions, wh.driver_daily, wh.cal)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and sums that must agree between layers of the attempt and driver marts."""
    from parcelyard.plans import quality
    wh = _lazy(spark, source_dir)
    return quality.reconcile_layers(wh.fact_delivery_attempts, wh.enriched_attempts,
                                    wh.fact_driver_daily, wh.driver_daily)


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign key values with no parent row, per declared relationship."""
    from parcelyard.plans import quality
    names = {n for rel in quality.RELATIONSHIPS for n in (rel[0], rel[2])}
    return quality.orphan_foreign_keys(_landed(spark, source_dir, names))


def audit_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attempt table against seventeen hard rules and two soft counts."""
    from parcelyard.operators.history import latest_snapshot
    from parcelyard.plans import quality
    wh = _lazy(spark, source_dir)
    return quality.audit_attempts(wh.raw("delivery_attempts"), wh.lifecycle,
                                  latest_snapshot(wh.snapshots), wh.heavy_rain)


def declarative_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse's declared column tests with severities and violation counts."""
    from parcelyard.plans import quality
    wh = _written(spark, source_dir, "declarative_checks")
    tables = {"dim_date": wh.dim_date, "dim_zone": wh.dim_zone, "dim_weather": wh.dim_weather,
              "dim_driver": wh.dim_driver, "dim_failed_reason": wh.dim_failed_reason,
              "fact_order_lifecycle": wh.fact_order_lifecycle,
              "fact_delivery_attempts": wh.fact_delivery_attempts,
              "fact_driver_daily_kpi": wh.fact_driver_daily}
    return quality.declarative_checks(tables)


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, run every data check and write each check's violations.

    Returns the per-check summary.  The library job
    (``plans.warehouse.run_data_tests``) raises after writing when an
    error-level check fails; this report-only entry keeps the summary as
    its result so a failing run can still be inspected.
    """
    from parcelyard.plans.warehouse import run_data_tests as run
    wh = _written(spark, source_dir, "warehouse")
    return run(wh, new_run_folder(spark, "data_tests"), fail_on_error=False)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full warehouse build followed by the data tests; one row per table written."""
    from parcelyard.plans.warehouse import build_warehouse as build
    from parcelyard.plans.warehouse import run_data_tests as run
    wh = _written(spark, source_dir, "warehouse")
    counts = build(wh)
    counts.write.mode("overwrite").parquet(f"{wh.out_dir}/_table_counts")
    run(wh, f"{wh.out_dir}/_data_tests", fail_on_error=False)
    return spark.read.parquet(f"{wh.out_dir}/_table_counts")


# -- ingestion ---------------------------------------------------------------------------


def pending_weather_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones without landed weather in request batches of ten."""
    from parcelyard.plans.weather_landing import pending_batches
    return pending_batches(read_table(spark, source_dir, "zones"), read_table(spark, source_dir, "weather_daily"))


def land_weather_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the stored weather responses for zones not landed yet; returns the appended rows."""
    from parcelyard.plans.weather_landing import land_weather
    run = new_run_folder(spark, "weather_landing")
    return land_weather(spark, read_table(spark, source_dir, "weather_responses"),
                        read_table(spark, source_dir, "weather_daily"), read_table(spark, source_dir, "zones"),
                        f"{run}/weather_daily", f"{run}/side")


def export_staged_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write staged customers as a header CSV folder (overwrite) and read it back typed."""
    from parcelyard.sources.files import read_csv, write_csv
    from parcelyard.sources.tables import SOURCE_SCHEMAS
    path = f"{new_run_folder(spark, 'export')}/customers_csv"
    write_csv(staging.stage_customers(read_table(spark, source_dir, "customers")), path)
    return read_csv(spark, path, SOURCE_SCHEMAS["customers"])


# -- zoning --------------------------------------------------------------------------


# -- dispatch and profiles ----------------------------------------------------------------


def workforce_vs_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """For the ten busiest zones: orders, demand share and drivers based there."""
    from parcelyard.plans.profiles import workforce_vs_demand as profile
    wh = _lazy(spark, source_dir)
    return profile(wh.lifecycle, wh.snapshots)


def vehicle_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers per vehicle type in the current roster."""
    from parcelyard.plans.profiles import vehicle_mix as mix
    return mix(read_table(spark, source_dir, "driver_snapshots"))


def hires_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers hired per month."""
    from parcelyard.plans.profiles import hires_per_month as hires
    return hires(read_table(spark, source_dir, "driver_snapshots"))


def weather_pivot_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date-by-zone matrix of mean daily temperature for every zone of the zone table."""
    from parcelyard.plans.profiles import pivot_by_zone
    wh = _lazy(spark, source_dir)
    zone_ids = sorted(r.zone_id for r in wh.zones.select("zone_id").distinct().collect())
    return pivot_by_zone(wh.weather, zone_ids)


def describe_table_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed table: column count and 'name (type)' list in ordinal order."""
    from parcelyard.plans.profiles import column_metadata, describe_columns
    from parcelyard.sources.tables import SOURCE_SCHEMAS
    tables = {n: read_table(spark, source_dir, n) for n in SOURCE_SCHEMAS}
    return describe_columns(column_metadata(spark, tables))
