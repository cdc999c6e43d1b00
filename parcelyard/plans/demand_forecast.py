"""Orders to expect per zone and day, from the recent level, the weekday, and what holidays and campaigns did before.

Orders are first counted per zone and day.  Everything after that works on one
row per calendar day or per zone, whatever the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import date_spine
from parcelyard.plans.calendar import campaign_days

LEVEL_DAYS = 56       # the level is that of the last eight weeks
SEASON_DAYS = 364     # weekdays and zone shares come from the last 52 weeks
NEIGHBOUR_DAYS = 28   # a special day is compared with the ordinary days this near
PRIOR_ORDERS = 20.0   # draws the effect of days with few orders towards none


def zone_day_counts(zoned_orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Orders per zone and purchase day before ``cutoff``; orders without a zone are ignored."""
    return (zoned_orders.select("zone_id", F.to_date("purchase_ts").alias("day")).where(F.col("zone_id").isNotNull() & (F.col("day") < F.lit(cutoff)))
            .groupBy("zone_id", "day").agg(F.count("*").alias("orders")))


def special_days(holidays: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One name per special day.  A campaign goes before a holiday, and its year is dropped from its name."""
    events = campaign_days(campaigns).select(F.col("event_date").alias("day"), F.lit(0).alias("rank"), F.regexp_replace("event_name", r"[\s_-]*\d{4}$", "").alias("name"))
    feasts = holidays.select(F.col("holiday_date").alias("day"), F.lit(1).alias("rank"), F.col("local_name").alias("name"))
    return events.unionByName(feasts).groupBy("day").agg(F.min(F.struct("rank", "name"))["name"].alias("special"))


def forecast_zone_orders(counts: DataFrame, special: DataFrame, cutoff: dt.date, days: int = 28) -> DataFrame:
    """``expected_orders`` of each zone in ``counts`` for each of the ``days`` from ``cutoff`` on.

    ``counts`` come from ``zone_day_counts``, ``special`` from
    ``special_days``.  Names that never occurred before have no effect.
    """
    spark = counts.sparkSession
    ahead = cutoff + dt.timedelta(days - 1)
    first = counts.agg(F.min("day").alias("first"))  # one row
    totals = counts.groupBy("day").agg(F.sum("orders").alias("orders"))
    past = (first.where("first is not null").select(F.explode(F.sequence("first", F.date_sub(F.lit(cutoff), 1))).alias("day"))
            .join(totals, "day", "left").join(special, "day", "left").fillna(0, ["orders"]).withColumn("weekday", F.dayofweek("day")))

    ordinary = F.when(F.col("special").isNull(), F.col("orders"))
    season = past.where(F.col("day") >= F.lit(cutoff - dt.timedelta(SEASON_DAYS)))
    every = Window.partitionBy()  # seven rows
    weekdays = season.groupBy("weekday").agg(F.avg(ordinary).alias("mean")).select(
        "weekday", F.coalesce(F.try_divide("mean", F.avg("mean").over(every)), F.lit(1.0)).alias("weekday_factor"))

    near = Window.orderBy(F.unix_date("day")).rangeBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)  # one row per calendar day
    usual = past.withColumn("usual", F.avg(ordinary).over(near)).join(weekdays, "weekday", "left").where("special is not null")
    effects = usual.groupBy("special").agg(
        ((F.sum("orders") + PRIOR_ORDERS) / (F.coalesce(F.sum(F.col("usual") * F.coalesce("weekday_factor", F.lit(1.0))), F.sum("orders")) + PRIOR_ORDERS)).alias("effect"))

    def weighted(rows: DataFrame) -> DataFrame:
        """Each day with its orders relative to a day without weekday or special effect."""
        return rows.join(weekdays, "weekday", "left").join(effects, "special", "left").withColumn(
            "weight", F.coalesce("weekday_factor", F.lit(1.0)) * F.coalesce("effect", F.lit(1.0)))

    level = weighted(past.where(F.col("day") >= F.lit(cutoff - dt.timedelta(LEVEL_DAYS)))).agg(
        F.coalesce(F.try_divide(F.sum("orders"), F.sum("weight")), F.lit(0.0)).alias("level"))
    future = weighted(date_spine(spark, cutoff, ahead, "day").join(special, "day", "left").withColumn("weekday", F.dayofweek("day")))

    recent = F.coalesce(F.sum(F.when(F.col("day") >= F.lit(cutoff - dt.timedelta(SEASON_DAYS)), F.col("orders"))), F.lit(0))
    zones = counts.groupBy("zone_id").agg(recent.alias("recent"))
    whole = zones.agg(F.sum("recent").alias("whole"))
    share = F.coalesce(F.try_divide("recent", "whole"), F.lit(0.0))
    day = F.struct(F.col("day").alias("order_date"), (F.col("weight") * F.col("level")).alias("orders"))
    plan = future.crossJoin(level).agg(F.collect_list(day).alias("plan")).crossJoin(whole)  # one row
    return zones.crossJoin(F.broadcast(plan)).select("zone_id", share.alias("share"), F.explode("plan").alias("p")).select(
        "zone_id", "p.order_date", (F.col("share") * F.col("p.orders")).alias("expected_orders"))
