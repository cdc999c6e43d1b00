"""Data-quality and reconciliation checks.

Each check returns its violating rows; an empty result means the check
passes.  Checks are plain DataFrame plans over the warehouse tables, so a
test run after a build reads the written tables and never rebuilds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import normalize_zip
from parcelyard.operators.joins import bounded_broadcast
from parcelyard.operators.lifecycle import last_mile_quality, seconds_between
from parcelyard.plans.calendar import DEFAULT_CALENDAR, CalendarSettings
from parcelyard.plans.dimensions import FAILED_REASON_IDS, MAX_ZONE_DAY_ROWS, MAX_ZONE_ROWS, SEVERE_WEATHER_REASON


def check_zip_map(zip_zones: DataFrame, zones: DataFrame) -> DataFrame:
    """Zips in two zones (error) and zones missing from the zone table (warning)."""
    pairs = (zip_zones.select(normalize_zip("zip_code_prefix").alias("zip_code_prefix"), "zone_id")
             .where(F.col("zip_code_prefix").isNotNull()).distinct())
    multi = (pairs.groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").select("zip_code_prefix"))
    conflict = (pairs.join(multi, "zip_code_prefix", "left_semi")
                .withColumns({"issue": F.lit("conflict"), "severity": F.lit("error")}))
    known = bounded_broadcast(zones.select("zone_id").distinct(), MAX_ZONE_ROWS)
    unknown = (pairs.join(known, "zone_id", "left_anti")
               .withColumns({"issue": F.lit("unknown_zone"), "severity": F.lit("warn")}))
    cols = ["zip_code_prefix", "zone_id", "issue", "severity"]
    return conflict.select(*cols).unionByName(unknown.select(*cols))


def check_lifecycle_flags(lifecycle: DataFrame) -> DataFrame:
    """Successful orders that are not eligible or are unresolved."""
    return (lifecycle.where(F.col("is_successful_flag")
                            & (~F.coalesce(F.col("is_eligible_flag"), F.lit(False))
                               | F.coalesce(F.col("is_unresolved_outcome_flag"), F.lit(False))))
            .select("order_id", "is_successful_flag", "is_eligible_flag", "is_unresolved_outcome_flag"))


def check_duration_quality(lifecycle: DataFrame) -> DataFrame:
    """Orders whose last-mile label disagrees with the duration or the raw timestamps."""
    label = F.col("last_mile_duration_quality")
    days = F.col("last_mile_delivery_days")
    missing = F.col("carrier_ts").isNull() | F.col("delivered_ts").isNull()
    agrees = (F.when(label == "missing_timestamp", missing)
              .when(label == "negative_duration", days < 0)
              .when(label == "zero_duration", days == 0)
              .when(label == "valid", days > 0)
              .otherwise(F.lit(False)))
    raw_days = seconds_between("carrier_ts", "delivered_ts") / F.lit(86400.0)
    recomputed = last_mile_quality(F.col("carrier_ts"), F.col("delivered_ts"), raw_days)
    bad = ~F.coalesce(agrees, F.lit(False)) | ~label.eqNullSafe(recomputed)
    return lifecycle.where(bad).select("order_id", "last_mile_delivery_days", "last_mile_duration_quality")


def check_chronology(lifecycle: DataFrame, expected: tuple[int, int, int] = (0, 0, 0)) -> DataFrame:
    """Counts of milestones that run backwards, against the expected counts."""
    e1, e2, e3 = expected
    counts = lifecycle.agg(
        F.count_if(F.col("approved_ts") < F.col("purchase_ts")).alias("approved_before_purchase"),
        F.count_if(F.col("carrier_ts") < F.col("approved_ts")).alias("carrier_before_approval"),
        F.count_if(F.col("delivered_ts") < F.col("carrier_ts")).alias("delivered_before_carrier"))
    return counts.withColumn("passed", (F.col("approved_before_purchase") == e1)
                             & (F.col("carrier_before_approval") == e2)
                             & (F.col("delivered_before_carrier") == e3))


def known_anomaly_counts(fact: DataFrame, expected: tuple[int, int, int] | None = None) -> DataFrame:
    """Counts of known data limitations in the order fact, against pinned values."""
    counts = fact.agg(
        F.count_if(F.col("is_unresolved_outcome_flag")).alias("unresolved_orders"),
        F.count_if((F.col("order_status") == "delivered")
                   & ~F.coalesce(F.col("is_successful_flag"), F.lit(False))).alias("delivered_unsuccessful"),
        F.count_if(F.col("last_mile_duration_quality") == "negative_duration").alias("negative_durations"))
    if expected is None:
        return counts.withColumn("passed", F.lit(None).cast("boolean"))
    e1, e2, e3 = expected
    return counts.withColumn("passed", (F.col("unresolved_orders") == e1)
                             & (F.col("delivered_unsuccessful") == e2)
                             & (F.col("negative_durations") == e3))


def check_no_masking(fact: DataFrame) -> DataFrame:
    """Orders of a merged fact that still carry demonstration masking."""
    return (fact.where(F.col("is_demo_masked_flag"))
            .select("order_id", "order_status", "delivered_date_key"))


def check_terminal_resolved(fact: DataFrame) -> DataFrame:
    """Successful delivered orders missing a purchase, carrier, delivery or estimated date key."""
    keys = ["purchase_date_key", "carrier_date_key", "delivered_date_key", "estimated_delivery_date_key"]
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    return (fact.where((F.col("order_status") == "delivered") & F.col("is_successful_flag") & missing)
            .select("order_id", *keys))


def check_attempts_against_orders(enriched: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Final outcomes that contradict the order (error); attempts at or before carrier time (warning)."""
    j = enriched.join(lifecycle.select("order_id", "is_successful_flag", "carrier_ts"), "order_id")
    succ = F.coalesce(F.col("is_successful_flag"), F.lit(False))
    ok = F.col("attempt_status") == "success"
    mismatch = (j.where(F.col("is_final_attempt_flag") & ((ok & ~succ) | (~ok & succ)))
                .select("attempt_id", "order_id", F.lit("final_outcome_mismatch").alias("issue"),
                        F.lit("error").alias("severity")))
    early = (j.where(F.col("attempt_timestamp") <= F.col("carrier_ts"))
             .select("attempt_id", "order_id", F.lit("before_carrier").alias("issue"),
                     F.lit("warn").alias("severity")))
    return mismatch.unionByName(early)


def check_driver_eligibility(enriched: DataFrame, versions: DataFrame) -> DataFrame:
    """Attempts whose matched driver version was inactive or not yet hired that day."""
    v = versions.select("driver_id", F.col("version_number").alias("driver_version_number"),
                        "driver_status", "hire_date")
    return (enriched.where(F.col("driver_version_number").isNotNull())
            .join(v, ["driver_id", "driver_version_number"])
            .where((F.col("driver_status") != "active") | (F.col("hire_date") > F.col("attempt_date")))
            .select("attempt_id", "driver_id", F.col("driver_version_number").alias("version_number"),
                    "driver_status", "hire_date", "attempt_date"))


def check_scd2_versions(versions: DataFrame) -> DataFrame:
    """Overlapping versions of a driver, and drivers without exactly one current version.

    Overlaps are found with a sweep per driver in start order: each version
    is compared only with earlier-starting versions whose range reaches it,
    so only overlapping pairs are ever produced.
    """
    w = (Window.partitionBy("driver_id").orderBy("row_effective_date", "version_number")
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.collect_list(F.struct(F.col("version_number").alias("v"),
                                      F.col("row_end_date").alias("e"))).over(w)
    swept = versions.select("driver_id", "version_number", "row_effective_date",
                            earlier.alias("_earlier"))
    overlaps = (swept.select("driver_id", "version_number", F.explode(F.filter(
        "_earlier", lambda x: x["e"] >= F.col("row_effective_date"))).alias("_o"))
                .select("driver_id", F.lit("overlap").alias("issue"),
                        F.least("version_number", "_o.v").alias("version_a"),
                        F.greatest("version_number", "_o.v").alias("version_b"),
                        F.lit(None).cast("bigint").alias("current_count")))
    current = (versions.groupBy("driver_id").agg(F.count_if(F.col("is_current")).alias("current_count"))
               .where("current_count != 1")
               .select("driver_id", F.lit("current_count").alias("issue"),
                       F.lit(None).cast("int").alias("version_a"), F.lit(None).cast("int").alias("version_b"),
                       "current_count"))
    return overlaps.unionByName(current)


def check_calendar_coverage(versions: DataFrame, daily: DataFrame,
                            cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Driver versions whose daily rows do not cover exactly their clipped validity range."""
    lo = F.greatest("row_effective_date", F.lit(cal.start))
    hi = F.least("row_end_date", F.lit(cal.end))
    expected = versions.select("driver_id", "version_number",
                               F.greatest(F.datediff(hi, lo) + 1, F.lit(0)).cast("bigint").alias("expected_days"))
    actual = daily.groupBy("driver_id", "version_number").agg(F.count(F.lit(1)).alias("actual_days"))
    return (expected.join(actual, ["driver_id", "version_number"], "left")
            .withColumn("actual_days", F.coalesce("actual_days", F.lit(0)).cast("bigint"))
            .where(F.col("expected_days") != F.col("actual_days")))


def reconcile_layers(fact_attempts: DataFrame, enriched: DataFrame, fact_daily: DataFrame,
                     daily: DataFrame) -> DataFrame:
    """Counts and sums that must agree between layers of the attempt and driver marts."""
    fa = fact_attempts.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("attempt_id").alias("ids"))
    en = enriched.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("attempt_id").alias("ids"),
        F.count_if(F.col("driver_version_number").isNotNull()).alias("with_version"),
        F.count_if(F.col("driver_version_number").isNotNull()
                   & (F.col("attempt_status") == "success")).alias("with_version_ok"))
    fd = fact_daily.agg(F.count(F.lit(1)).alias("rows"),
                        F.coalesce(F.sum("total_attempts"), F.lit(0)).alias("attempts"),
                        F.coalesce(F.sum("successful_attempts"), F.lit(0)).alias("successes"))
    dd = daily.agg(F.count(F.lit(1)).alias("rows"))
    one = (fa.select(F.col("rows").alias("fa_rows"), F.col("ids").alias("fa_ids"))
           .crossJoin(en.select(F.col("rows").alias("en_rows"), F.col("ids").alias("en_ids"),
                                "with_version", "with_version_ok"))
           .crossJoin(fd.select(F.col("rows").alias("fd_rows"), "attempts", "successes"))
           .crossJoin(dd.select(F.col("rows").alias("dd_rows"))))
    checks = [("attempt_rows", "fa_rows", "en_rows"), ("attempt_ids", "fa_ids", "en_ids"),
              ("daily_attempts", "attempts", "with_version"),
              ("daily_successes", "successes", "with_version_ok"), ("daily_rows", "fd_rows", "dd_rows")]
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(a).cast("bigint").alias("left_value"),
                              F.col(b).cast("bigint").alias("right_value")) for n, a, b in checks])
    return (one.select(F.inline(rows))
            .withColumn("matches", F.col("left_value") == F.col("right_value")))


# Declared foreign keys of the landed tables: (child, column, parent, key).
RELATIONSHIPS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("delivery_attempts", "order_id", "shop_orders", "order_id"),
    ("delivery_attempts", "driver_id", "driver_snapshots", "driver_id"),
    ("delivery_attempts", "zone_id", "zones", "zone_id"),
    ("zip_zones", "zone_id", "zones", "zone_id"),
    ("weather_daily", "zone_id", "zones", "zone_id"),
    ("driver_snapshots", "zone_id", "zones", "zone_id"),
)


def orphan_foreign_keys(tables: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Non-NULL foreign key values with no parent row, with the child rows carrying them.

    The child side is pre-aggregated per value before the anti join, so a
    hot value costs one row in the shuffle.
    """
    out = None
    for child, col, parent, key in relationships:
        counts = (tables[child].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("orphan_value")).agg(F.count(F.lit(1)).alias("child_rows")))
        parents = tables[parent].select(F.col(key).alias("orphan_value")).distinct()
        rel = f"{child}.{col} -> {parent}.{key}"
        part = (counts.join(parents, "orphan_value", "left_anti")
                .select(F.lit(rel).alias("relationship"), "orphan_value", "child_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def audit_attempts(raw_attempts: DataFrame, lifecycle: DataFrame, latest_roster: DataFrame,
                   heavy_rain: DataFrame) -> DataFrame:
    """Seventeen hard rules and two soft counts over the raw attempt rows (repeats counted)."""
    a = raw_attempts.withColumn("attempt_date", F.to_date("attempt_timestamp"))
    dup = (a.groupBy("attempt_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
           .select("attempt_id", F.lit(True).alias("_dup")))
    orders = lifecycle.select("order_id", F.lit(True).alias("_order"), F.col("zone_id").alias("_ozone"),
                              "carrier_ts", "delivered_ts")
    roster = latest_roster.select("driver_id", F.lit(True).alias("_drv"), "hire_date",
                                  F.col("status").alias("_dstatus"))
    rain = bounded_broadcast(heavy_rain.select("zone_id", F.col("weather_date").alias("attempt_date"),
                                               F.lit(True).alias("_rain")), MAX_ZONE_DAY_ROWS)
    j = (a.join(dup, "attempt_id", "left").join(orders, "order_id", "left")
         .join(bounded_broadcast(roster, 5_000_000), "driver_id", "left")
         .join(rain, ["zone_id", "attempt_date"], "left"))
    status = F.col("attempt_status")
    reason = F.col("failed_reason_id")
    has_order = F.coalesce(F.col("_order"), F.lit(False))
    has_driver = F.coalesce(F.col("_drv"), F.lit(False))
    row_rules: list[tuple[str, str, Column]] = [
        ("duplicate_attempt_id", "error", F.coalesce(F.col("_dup"), F.lit(False))),
        ("invalid_status", "error", ~F.coalesce(status.isin("success", "failed"), F.lit(False))),
        ("failed_without_reason", "error", (status == "failed") & reason.isNull()),
        ("success_with_reason", "error", (status == "success") & reason.isNotNull()),
        ("unknown_reason", "error", reason.isNotNull() & ~reason.isin(*FAILED_REASON_IDS)),
        ("fr09_without_heavy_rain", "error",
         (reason == SEVERE_WEATHER_REASON) & F.col("_rain").isNull()),
        ("order_missing", "error", ~has_order),
        ("order_without_carrier", "error", has_order & F.col("carrier_ts").isNull()),
        ("zone_mismatch", "error", has_order & ~F.col("zone_id").eqNullSafe(F.col("_ozone"))),
        ("success_time_mismatch", "error",
         has_order & (status == "success") & ~F.col("attempt_timestamp").eqNullSafe(F.col("delivered_ts"))),
        ("driver_missing", "error", F.col("driver_id").isNotNull() & ~has_driver),
        ("driver_not_hired", "error", has_driver & (F.col("hire_date") > F.col("attempt_timestamp"))),
        ("driver_inactive", "error", has_driver & (F.col("_dstatus") == "inactive")),
        ("no_driver", "warn", F.col("driver_id").isNull()),
        ("at_or_before_carrier", "warn", F.col("attempt_timestamp") <= F.col("carrier_ts")),
    ]
    row_counts = j.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                         for name, _, cond in row_rules])

    w = Window.partitionBy("order_id").orderBy("attempt_number", "attempt_timestamp")
    per_row = a.select(
        "order_id", "attempt_number", "attempt_status", "attempt_timestamp",
        (F.lag("attempt_timestamp").over(w) >= F.col("attempt_timestamp")).alias("_not_rising"))
    per_order = per_row.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("attempt_number").alias("_lo"),
        F.max("attempt_number").alias("_hi"), F.count_distinct("attempt_number").alias("_nd"),
        F.max(F.coalesce("_not_rising", F.lit(False))).alias("_nr"),
        F.max_by("attempt_status", "attempt_number").alias("_final_status"),
        F.count_if(F.col("attempt_status") == "success").alias("_succ"),
        F.min(F.when(F.col("attempt_status") == "success", F.col("attempt_number"))).alias("_succ_no"))
    po = per_order.join(orders.select("order_id", "_order", "delivered_ts"), "order_id", "left")
    final_ok = F.col("_final_status") == "success"
    order_rules: list[tuple[str, str, Column]] = [
        ("numbers_not_contiguous", "error",
         (F.col("_lo") != 1) | (F.col("_hi") != F.col("_n")) | (F.col("_nd") != F.col("_n"))),
        ("times_not_rising", "error", F.col("_nr")),
        ("success_not_last", "error", (F.col("_succ") > 0) & (F.col("_succ_no") != F.col("_hi"))),
        ("final_outcome_mismatch", "error", F.col("_order").isNotNull() & (
            (final_ok & F.col("delivered_ts").isNull()) | (~final_ok & F.col("delivered_ts").isNotNull()))),
    ]
    order_counts = po.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                            for name, _, cond in order_rules])
    rules = row_rules + order_rules
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(s).alias("severity"),
                                 F.col(n).cast("bigint").alias("violations")) for n, s, _ in rules])
    return row_counts.crossJoin(order_counts).select(F.inline(stacked))


@dataclass(frozen=True)
class ColumnTest:
    """One declared column test of a warehouse table."""
    table: str
    test: str                      # not_null, unique, unique_combination, accepted_values, accepted_range, expression_is_true
    columns: tuple[str, ...]
    severity: str = "error"
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    expression: str | None = None
    where: str | None = None

    @property
    def name(self) -> str:
        return f"{self.test}:{self.table}.{'+'.join(self.columns) or self.expression}"


_BUCKETS = ("High", "Medium", "Low", "Unknown")
_QUALITY = ("missing_timestamp", "negative_duration", "zero_duration", "valid")

# The warehouse's declared column tests.
DECLARED_TESTS = (
    ColumnTest("dim_date", "unique", ("date_key",)),
    ColumnTest("dim_date", "not_null", ("date_key",)),
    ColumnTest("dim_zone", "unique", ("zone_key",)),
    ColumnTest("dim_zone", "not_null", ("zone_key",)),
    ColumnTest("dim_zone", "unique", ("zone_id",)),
    ColumnTest("dim_weather", "unique", ("weather_key",)),
    ColumnTest("dim_weather", "unique_combination", ("zone_id", "weather_date")),
    ColumnTest("dim_weather", "accepted_values", ("weather_severity_bucket",), values=_BUCKETS),
    ColumnTest("dim_weather", "not_null", ("zone_key",), severity="warn"),
    ColumnTest("dim_driver", "unique", ("driver_key",)),
    ColumnTest("dim_driver", "unique_combination", ("driver_id", "version_number")),
    ColumnTest("dim_driver", "accepted_values", ("driver_status",), values=("active", "inactive")),
    ColumnTest("dim_driver", "accepted_values", ("vehicle_type",),
               values=("motorcycle", "car", "van", "bicycle")),
    ColumnTest("dim_driver", "expression_is_true", (), expression="row_effective_date <= row_end_date"),
    ColumnTest("dim_failed_reason", "unique", ("failed_reason_key",)),
    ColumnTest("fact_order_lifecycle", "unique", ("order_id",)),
    ColumnTest("fact_order_lifecycle", "not_null", ("order_id",)),
    ColumnTest("fact_order_lifecycle", "not_null", ("purchase_date_key",)),
    ColumnTest("fact_order_lifecycle", "not_null", ("customer_zone_key",), severity="warn"),
    ColumnTest("fact_order_lifecycle", "accepted_values", ("last_mile_duration_quality",), values=_QUALITY),
    ColumnTest("fact_order_lifecycle", "accepted_values", ("order_status",),
               values=("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                       "created", "approved")),
    ColumnTest("fact_order_lifecycle", "not_null", ("delivered_date_key",), severity="warn",
               where="is_successful_flag"),
    ColumnTest("fact_delivery_attempts", "unique", ("attempt_id",)),
    ColumnTest("fact_delivery_attempts", "not_null", ("attempt_id",)),
    ColumnTest("fact_delivery_attempts", "accepted_values", ("attempt_outcome",), values=("success", "failed")),
    ColumnTest("fact_delivery_attempts", "not_null", ("driver_key",), severity="warn"),
    ColumnTest("fact_delivery_attempts", "not_null", ("failed_reason_key",), severity="warn",
               where="attempt_outcome = 'failed'"),
    ColumnTest("fact_delivery_attempts", "accepted_range", ("attempt_number",), min_value=1),
    ColumnTest("fact_driver_daily_kpi", "unique_combination", ("driver_key", "date_key")),
    ColumnTest("fact_driver_daily_kpi", "accepted_range", ("success_rate",), min_value=0, max_value=1),
    ColumnTest("fact_driver_daily_kpi", "expression_is_true", (),
               expression="total_attempts = successful_attempts + failed_attempts"),
)


def _violations(df: DataFrame, t: ColumnTest) -> DataFrame:
    """Rows (or key groups) violating one declared test; NULL fails only not_null."""
    if t.where:
        df = df.where(F.expr(t.where))
    if t.test == "not_null":
        return df.where(F.col(t.columns[0]).isNull())
    if t.test in ("unique", "unique_combination"):
        keys = [F.col(c) for c in t.columns]
        nonnull = F.lit(True)
        for k in keys:
            nonnull = nonnull & k.isNotNull()
        return (df.where(nonnull).groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1"))
    if t.test == "accepted_values":
        c = F.col(t.columns[0])
        return df.where(c.isNotNull() & ~c.isin(*t.values))
    if t.test == "accepted_range":
        c = F.col(t.columns[0])
        bad = F.lit(False)
        if t.min_value is not None:
            bad = bad | (c < t.min_value)
        if t.max_value is not None:
            bad = bad | (c > t.max_value)
        return df.where(c.isNotNull() & bad)
    if t.test == "expression_is_true":
        return df.where(~F.coalesce(F.expr(t.expression), F.lit(True)))
    raise ValueError(f"unknown test {t.test}")


def declarative_checks(tables: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """One row per declared test: table, test, columns, severity, violations and status."""
    parts = []
    for t in tests:
        if t.table not in tables:
            continue
        v = _violations(tables[t.table], t).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(v.select(F.lit(t.name).alias("test_name"), F.lit(t.table).alias("table_name"),
                              F.lit(t.test).alias("test"),
                              F.lit(",".join(t.columns) or t.expression).alias("columns"),
                              F.lit(t.severity).alias("severity"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("violations") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return out.withColumn("status", status)
