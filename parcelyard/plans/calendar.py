"""Calendar impact scoring, the holiday and event seeds, and the date dimension.

Daily order counts are one row per purchase day, so every table here is
bounded by the calendar (a few thousand rows) no matter how many orders
feed it; the only large step is the first aggregation, which Spark
pre-aggregates on the map side.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import (
    TIER_3, date_key, date_spine, day_of_week_sunday0, expand_ranges, impact_tier,
    tier_risk_bonus,
)
from parcelyard.operators.staging import fail_if


@dataclass(frozen=True)
class CalendarSettings:
    """Date ranges of the warehouse calendar and of impact scoring."""
    start: dt.date = dt.date(2016, 1, 1)
    end: dt.date = dt.date(2018, 12, 31)
    clean_start: dt.date = dt.date(2017, 1, 1)      # inclusive
    clean_end: dt.date = dt.date(2018, 9, 1)        # exclusive
    scoring_start: dt.date = dt.date(2017, 1, 1)    # inclusive
    scoring_end: dt.date = dt.date(2018, 8, 31)     # inclusive


DEFAULT_CALENDAR = CalendarSettings()


def daily_order_counts(shop_orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase date; days without orders are absent."""
    return (shop_orders.select("order_id", F.to_date("order_purchase_timestamp").alias("order_date"))
            .dropDuplicates(["order_id"])
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count")))


def campaign_days(campaign_ranges: DataFrame) -> DataFrame:
    """One row per day of each campaign range: (event_date, event_name)."""
    return (expand_ranges(campaign_ranges, "start_date", "end_date", "event_date")
            .select("event_date", "event_name"))


def event_impact(daily: DataFrame, holidays: DataFrame, campaigns: DataFrame,
                 cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Lift of each campaign and each holiday name over the normal-day baseline.

    Baseline: mean count of window days that are neither holiday nor event.
    Campaigns score over their own days; holidays pool all their dates by
    local name and exclude event days.  Lift in percent, then the tier.
    """
    window_days = daily.where(F.col("order_date").between(F.lit(cal.scoring_start),
                                                          F.lit(cal.scoring_end)))
    event_days = campaign_days(campaigns)
    holiday_dates = holidays.select(F.col("holiday_date").alias("order_date")).distinct()
    event_dates = event_days.select(F.col("event_date").alias("order_date")).distinct()
    normal = (window_days.join(holiday_dates, "order_date", "left_anti")
              .join(event_dates, "order_date", "left_anti"))
    baseline = normal.agg(F.avg(F.col("order_count").cast("double")).alias("baseline"))

    ev = (campaigns.select("event_name").distinct()
          .join(event_days.join(window_days, F.col("event_date") == F.col("order_date")),
                "event_name", "left")
          .groupBy(F.col("event_name").alias("name"))
          .agg(F.count("order_date").alias("day_count"),
               F.avg(F.col("order_count").cast("double")).alias("mean_orders"))
          .withColumn("kind", F.lit("event")))
    hol_days = (holidays.select("local_name", F.col("holiday_date").alias("order_date")).distinct()
                .join(event_dates, "order_date", "left_anti")
                .join(window_days, "order_date"))
    hol = (holidays.select("local_name").distinct()
           .join(hol_days, "local_name", "left")
           .groupBy(F.col("local_name").alias("name"))
           .agg(F.count("order_date").alias("day_count"),
                F.avg(F.col("order_count").cast("double")).alias("mean_orders"))
           .withColumn("kind", F.lit("holiday")))
    scored = ev.unionByName(hol).crossJoin(F.broadcast(baseline))
    lift = F.when(F.col("baseline") != 0,
                  (F.col("mean_orders") - F.col("baseline")) / F.col("baseline") * 100)
    return (scored.withColumn("lift_pct", lift)
            .select("kind", "name", "day_count", "mean_orders", "baseline", "lift_pct",
                    impact_tier("lift_pct").alias("impact_tier")))


def build_holiday_calendar(holidays: DataFrame, impact: DataFrame) -> DataFrame:
    """Every holiday date, tiered by its local name across all years (neutral if unscored)."""
    tiers = impact.where(F.col("kind") == "holiday").select(
        F.col("name").alias("local_name"), F.col("impact_tier"))
    return (holidays.select("holiday_date", "country_code", "local_name", "name").distinct()
            .join(F.broadcast(tiers), "local_name", "left")
            .select("holiday_date", "country_code", "local_name", "name",
                    F.coalesce("impact_tier", F.lit(TIER_3)).alias("holiday_impact_tier")))


def build_event_calendar(campaigns: DataFrame, impact: DataFrame) -> DataFrame:
    """Every day of every campaign with its tier; overlapping ranges fail the job."""
    tiers = impact.where(F.col("kind") == "event").select(
        F.col("name").alias("event_name"), "impact_tier")
    days = campaign_days(campaigns)
    n = F.count(F.lit(1)).over(Window.partitionBy("event_date"))
    checked = days.withColumn("event_name", fail_if(
        n > 1, F.concat(F.lit("campaign ranges overlap on "), F.col("event_date").cast("string")),
        F.col("event_name")))
    return (checked.join(F.broadcast(tiers), "event_name", "left")
            .select("event_date", F.col("event_name").alias("commercial_event_name"),
                    F.coalesce("impact_tier", F.lit(TIER_3)).alias("commercial_event_tier")))


def build_dim_date(spark: SparkSession, holiday_calendar: DataFrame, event_calendar: DataFrame,
                   cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """One row per calendar day with date parts, holiday and event attributes."""
    days = date_spine(spark, cal.start, cal.end, "full_date")
    hol = (holiday_calendar.groupBy(F.col("holiday_date").alias("full_date"))
           .agg(F.min(F.struct("local_name", "holiday_impact_tier")).alias("h")))
    ev = (event_calendar.groupBy(F.col("event_date").alias("full_date"))
          .agg(F.min(F.struct("commercial_event_name", "commercial_event_tier")).alias("e")))
    d = F.col("full_date")
    dow = day_of_week_sunday0(d)
    return (days.join(hol, "full_date", "left").join(ev, "full_date", "left")
            .select(date_key(d).alias("date_key"), d,
                    dow.alias("day_of_week"), F.month(d).alias("month"),
                    F.quarter(d).alias("quarter"), F.year(d).alias("year"),
                    dow.isin(0, 6).alias("is_weekend"),
                    F.col("h").isNotNull().alias("is_holiday"),
                    F.col("h.local_name").alias("holiday_name"),
                    F.coalesce("h.holiday_impact_tier", F.lit(TIER_3)).alias("holiday_impact_tier"),
                    F.col("e").isNotNull().alias("is_commercial_event"),
                    F.col("e.commercial_event_name").alias("commercial_event_name"),
                    F.coalesce("e.commercial_event_tier", F.lit(TIER_3)).alias("commercial_event_tier"),
                    ((d >= F.lit(cal.clean_start)) & (d < F.lit(cal.clean_end)))
                    .alias("is_clean_window_flag")))


def label_days(daily: DataFrame, holidays: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Label each order day Commercial_Event, else Public_Holiday, else Normal_Day."""
    ev = campaign_days(campaigns).select(F.col("event_date").alias("order_date"),
                                         F.lit(True).alias("_ev")).distinct()
    hol = holidays.select(F.col("holiday_date").alias("order_date"),
                          F.lit(True).alias("_hol")).distinct()
    return (daily.join(ev, "order_date", "left").join(hol, "order_date", "left")
            .withColumn("day_type", F.when(F.col("_ev"), F.lit("Commercial_Event"))
                        .when(F.col("_hol"), F.lit("Public_Holiday"))
                        .otherwise(F.lit("Normal_Day")))
            .drop("_ev", "_hol"))


def day_type_stats(labelled: DataFrame) -> DataFrame:
    """Count, mean, median and max of daily orders per day label."""
    return (labelled.groupBy("day_type")
            .agg(F.count(F.lit(1)).alias("day_count"),
                 F.avg(F.col("order_count").cast("double")).alias("mean_orders"),
                 F.median(F.col("order_count").cast("double")).alias("median_orders"),
                 F.max("order_count").alias("max_orders")))


def centered_mean(daily: DataFrame, n: int = 7, value: str = "order_count",
                  order: str = "order_date", partition: list[str] | None = None,
                  name: str = "centered_mean_7") -> DataFrame:
    """Row-based centred moving mean; NULL unless all ``n`` rows exist.

    Without a partition the window spans the whole daily series: one row
    per day, so the single partition holds at most a few thousand rows.
    """
    half = n // 2
    base = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(1))
    w = base.orderBy(order).rowsBetween(-half, half)
    full = F.count(F.lit(1)).over(w) == n
    return daily.withColumn(name, F.when(full, F.avg(F.col(value).cast("double")).over(w)))


def pre_event_peak(daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: the day of peak smoothed demand in days -15..-3 before its start.

    Each campaign gets its own slice (days -30..+2 of its start), smoothed
    within the slice; the earliest maximum wins.
    """
    targets = campaigns.select("event_name", F.col("start_date").alias("target_date"))
    offsets = targets.withColumn("order_date", F.explode(F.sequence(
        F.date_sub("target_date", 30), F.date_add("target_date", 2), F.expr("interval 1 day"))))
    sliced = offsets.join(daily, "order_date")
    smoothed = centered_mean(sliced, partition=["event_name"], name="m")
    lo = F.date_sub("target_date", 15)
    hi = F.date_sub("target_date", 3)
    cands = smoothed.where(F.col("order_date").between(lo, hi) & F.col("m").isNotNull())
    w = Window.partitionBy("event_name").orderBy(F.col("m").desc(), F.col("order_date"))
    return (cands.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("event_name", "target_date", F.col("order_date").alias("peak_date"),
                    F.datediff("order_date", "target_date").alias("peak_offset_days"),
                    F.col("m").alias("peak_centered_mean")))


def calendar_overlap(holidays: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Holiday dates that fall inside a campaign range, with both names (warning list)."""
    hd = holidays.select(F.col("holiday_date").alias("overlap_date"), "local_name").distinct()
    days = campaign_days(campaigns).select(F.col("event_date").alias("overlap_date"), "event_name")
    return hd.join(days, "overlap_date").select("overlap_date", "local_name", "event_name").distinct()


def calendar_risk_by_day(holiday_calendar: DataFrame, event_calendar: DataFrame) -> DataFrame:
    """Effective calendar tier per date (event tier overrides holiday tier) and its bonus.

    Of several holidays on a date the lowest-numbered tier counts.
    """
    hol = (holiday_calendar.where(F.col("holiday_impact_tier").isNotNull())
           .groupBy(F.col("holiday_date").alias("calendar_date"))
           .agg(F.min("holiday_impact_tier").alias("holiday_tier")))
    ev = (event_calendar.where(F.col("commercial_event_tier").isNotNull())
          .groupBy(F.col("event_date").alias("calendar_date"))
          .agg(F.max(F.struct(tier_risk_bonus("commercial_event_tier").alias("b"),
                              F.col("commercial_event_tier").alias("t"))).alias("e")))
    both = hol.join(ev, "calendar_date", "full")
    tier = F.coalesce("e.t", "holiday_tier")
    return both.select("calendar_date", tier.alias("effective_tier"),
                       tier_risk_bonus(tier).alias("calendar_bonus"))
