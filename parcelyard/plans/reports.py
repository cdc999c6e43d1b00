"""KPI, ranking and drill-down reports over the star schema.

Every report is a pruned scan of one fact, broadcast joins to bounded
dimensions (zones, dates), a partial aggregate, one exchange and a final
aggregate.  Top-k reports end their sort with the group key so ties are
deterministic.  "Delivered" means delivered_date_key is not NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import month_label, safe_ratio
from parcelyard.operators.joins import bounded_broadcast
from parcelyard.plans.calendar import DEFAULT_CALENDAR, CalendarSettings
from parcelyard.plans.dimensions import MAX_ZONE_DAY_ROWS, MAX_ZONE_ROWS


def _key_between(key: str, start: dt.date, end_exclusive: dt.date) -> Column:
    return (F.col(key) >= F.lit(int(start.strftime("%Y%m%d")))) & (
        F.col(key) < F.lit(int(end_exclusive.strftime("%Y%m%d"))))


def _key_to_date(key: str) -> Column:
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


def _delivered() -> Column:
    return F.col("delivered_date_key").isNotNull()


def top_k(df: DataFrame, order: list[Column], k: int, min_support: Column | None = None) -> DataFrame:
    """Support filter, multi-key sort, limit."""
    if min_support is not None:
        df = df.where(min_support)
    return df.orderBy(*order).limit(k)


def order_by_rank(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Custom order: the listed values first, in that order, then the rest."""
    rank = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        rank = F.when(F.col(col) == v, F.lit(i)).otherwise(rank)
    return df.orderBy(rank, F.col(col))


def _order_kpi_aggs(breach_name: str, delay_name: str) -> list[Column]:
    delivered = _delivered()
    return [
        F.count("order_id").alias("total_orders"),  # the fact has one row per order
        safe_ratio(F.count_if(F.col("is_successful_flag")), F.count_if(F.col("is_eligible_flag")),
                   100, 2).alias("last_mile_completion_rate_pct"),
        safe_ratio(F.count_if(delivered & F.col("estimated_delivery_breach_flag")),
                   F.count_if(delivered), 100, 2).alias(breach_name),
        F.round(F.avg(F.when(delivered, F.col("last_mile_delivery_days"))), 2)
        .alias("avg_delivery_lag_days"),
        F.round(F.avg(F.when(delivered, F.col("estimated_delivery_delay_days"))), 2).alias(delay_name),
        F.round(F.avg(F.when(delivered, F.col("total_fulfillment_days"))), 2)
        .alias("avg_fulfillment_time_days"),
    ]


def _clean_window(fact: DataFrame, key: str, cal: CalendarSettings) -> DataFrame:
    return fact.where(_key_between(key, cal.clean_start, cal.clean_end))


def order_kpis(fact: DataFrame, cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Headline order KPIs over the clean purchase window (one row)."""
    f = _clean_window(fact, "purchase_date_key", cal)
    cancel = safe_ratio(F.count_if(F.col("order_status").isin("canceled", "unavailable")),
                        F.count(F.lit(1)), 100, 2).alias("cancellation_unavailable_rate_pct")
    return f.agg(*_order_kpi_aggs("estimated_delivery_breach_rate_pct",
                                  "avg_estimated_delivery_delay_days"), cancel)


def monthly_trend(fact: DataFrame, cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Order KPIs per purchase month over the clean window, ascending."""
    f = _clean_window(fact, "purchase_date_key", cal)
    return (f.groupBy(month_label(_key_to_date("purchase_date_key")).alias("order_month"))
            .agg(*_order_kpi_aggs("sla_breach_rate_pct", "avg_sla_delay_days"))
            .orderBy("order_month"))


def zone_kpis(fact: DataFrame, dim_zone: DataFrame, cal: CalendarSettings = DEFAULT_CALENDAR,
              k: int = 20, min_delivered: int = 30) -> DataFrame:
    """Zones with the worst breach rate among those with enough delivered orders."""
    z = bounded_broadcast(dim_zone.select(F.col("zone_key").alias("customer_zone_key"),
                                          "zone_id", "dominant_state"), MAX_ZONE_ROWS)
    f = _clean_window(fact, "purchase_date_key", cal).join(z, "customer_zone_key", "left")
    delivered = _delivered()
    g = f.groupBy("zone_id", "dominant_state").agg(
        F.count_if(delivered).alias("delivered_orders"),
        safe_ratio(F.count_if(delivered & F.col("estimated_delivery_breach_flag")),
                   F.count_if(delivered), 100, 2).alias("sla_breach_rate_pct"),
        F.round(F.avg(F.when(delivered, F.col("last_mile_delivery_days"))), 2)
        .alias("avg_delivery_lag_days"))
    return top_k(g, [F.col("sla_breach_rate_pct").desc_nulls_last(), F.col("zone_id").asc_nulls_last()],
                 k, F.col("delivered_orders") >= min_delivered)


def attempt_kpis(fact: DataFrame) -> DataFrame:
    """Attempt volume, first-attempt success, attempts per order and failure rate."""
    n = F.count(F.lit(1))
    orders = F.count_distinct("order_id")
    first_ok = F.count_if(F.col("is_first_attempt_flag") & (F.col("attempt_outcome") == "success"))
    return fact.agg(n.alias("total_delivery_attempts"),
                    safe_ratio(first_ok, orders).alias("first_attempt_success_rate"),
                    safe_ratio(n, orders).alias("average_attempts_per_order"),
                    safe_ratio(F.count_if(F.col("attempt_outcome") == "failed"), n)
                    .alias("attempt_failure_rate"))


def driver_kpis(daily_fact: DataFrame) -> DataFrame:
    """Success rate as a ratio of sums, and the share of driver versions ever active."""
    return daily_fact.agg(
        safe_ratio(F.sum("successful_attempts"), F.sum("total_attempts")).alias("driver_success_rate"),
        safe_ratio(F.count_distinct(F.when(F.col("is_active_day"), F.col("driver_key"))),
                   F.count_distinct("driver_key")).alias("active_driver_rate"))


def breach_by_state_quarter(fact: DataFrame, dim_zone: DataFrame,
                            cal: CalendarSettings = DEFAULT_CALENDAR, k: int = 10,
                            min_orders: int = 100) -> DataFrame:
    """State-quarters with the highest breach rate among delivered orders (by delivery date)."""
    z = bounded_broadcast(dim_zone.select(F.col("zone_key").alias("customer_zone_key"),
                                          "dominant_state"), MAX_ZONE_ROWS)
    f = (fact.where(_delivered() & _key_between("delivered_date_key", cal.clean_start, cal.clean_end))
         .join(z, "customer_zone_key"))
    d = _key_to_date("delivered_date_key")
    g = f.groupBy("dominant_state", F.year(d).alias("year"), F.quarter(d).alias("quarter")).agg(
        F.count(F.lit(1)).alias("total_delivered_orders"),
        safe_ratio(F.count_if(F.col("estimated_delivery_breach_flag")), F.count(F.lit(1)))
        .alias("estimated_delivery_breach_rate"))
    return top_k(g, [F.col("estimated_delivery_breach_rate").desc(), "dominant_state", "year", "quarter"],
                 k, F.col("total_delivered_orders") > min_orders)


def _attempt_star(fact: DataFrame, dim_zone: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Attempts whose zone and weather keys both resolve, with state, label and severity."""
    z = bounded_broadcast(dim_zone.select("zone_key", "dominant_state", "zone_label"), MAX_ZONE_ROWS)
    w = bounded_broadcast(dim_weather.select("weather_key", "weather_severity_bucket"), MAX_ZONE_DAY_ROWS)
    return fact.join(z, "zone_key").join(w, "weather_key")


def failure_by_weather_state(fact: DataFrame, dim_zone: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Attempt failure rate per weather severity and state, highest first."""
    g = (_attempt_star(fact, dim_zone, dim_weather)
         .groupBy("weather_severity_bucket", "dominant_state")
         .agg(F.count(F.lit(1)).alias("total_attempts"),
              safe_ratio(F.count_if(F.col("attempt_outcome") == "failed"), F.count(F.lit(1)))
              .alias("attempt_failure_rate")))
    return g.orderBy(F.col("attempt_failure_rate").desc(), "weather_severity_bucket", "dominant_state")


def worst_first_attempt(fact: DataFrame, dim_zone: DataFrame, dim_weather: DataFrame,
                        k: int = 10, min_orders: int = 50) -> DataFrame:
    """Zone-label and severity groups with the lowest first-attempt success rate."""
    first_ok = F.count_if(F.col("is_first_attempt_flag") & (F.col("attempt_outcome") == "success"))
    g = (_attempt_star(fact, dim_zone, dim_weather)
         .groupBy("zone_label", "weather_severity_bucket")
         .agg(F.count_distinct("order_id").alias("total_orders"), first_ok.alias("_ok"))
         .select("zone_label", "weather_severity_bucket", "total_orders",
                 safe_ratio("_ok", "total_orders").alias("first_attempt_success_rate")))
    return top_k(g, [F.col("first_attempt_success_rate").asc(), "zone_label", "weather_severity_bucket"],
                 k, F.col("total_orders") > min_orders)


def worst_drivers(daily_fact: DataFrame, k: int = 20, min_attempts: int = 100) -> DataFrame:
    """Drivers with the lowest success rate among those with a real workload."""
    g = daily_fact.groupBy("driver_id").agg(
        F.sum("total_attempts").alias("total_workload_attempts"),
        safe_ratio(F.sum("successful_attempts"), F.sum("total_attempts")).alias("overall_success_rate"),
        safe_ratio(F.sum("zones_covered_count"), F.count_if(F.col("is_active_day")))
        .alias("avg_zones_per_active_day"))
    return top_k(g, [F.col("overall_success_rate").asc(), "driver_id"], k,
                 F.col("total_workload_attempts") > min_attempts)


def breach_hotspots(fact: DataFrame, dim_zone: DataFrame, k: int = 20, min_orders: int = 50) -> DataFrame:
    """Zones with the most late deliveries over all dates, with their breach rate."""
    z = bounded_broadcast(dim_zone.select(F.col("zone_key").alias("customer_zone_key"),
                                          "zone_label", "dominant_state"), MAX_ZONE_ROWS)
    g = (fact.where(_delivered()).join(z, "customer_zone_key")
         .groupBy("zone_label", "dominant_state")
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.count_if(F.col("estimated_delivery_breach_flag")).alias("total_breaches"))
         .withColumn("breach_rate", safe_ratio("total_breaches", "total_orders")))
    return top_k(g, [F.col("total_breaches").desc(), F.col("breach_rate").desc(), "zone_label"], k,
                 F.col("total_orders") > min_orders)


def zone_weather_drilldown(fact: DataFrame, dim_zone: DataFrame, dim_weather: DataFrame,
                           zone_label: str) -> DataFrame:
    """One zone's delivered orders, breaches and breach rate per delivery-day severity."""
    z = F.broadcast(dim_zone.where(F.col("zone_label") == zone_label)
                    .select(F.col("zone_key").alias("customer_zone_key")))
    w = bounded_broadcast(dim_weather.select(F.col("weather_key").alias("delivery_weather_key"),
                                             "weather_severity_bucket"), MAX_ZONE_DAY_ROWS)
    g = (fact.where(_delivered()).join(z, "customer_zone_key").join(w, "delivery_weather_key")
         .groupBy("weather_severity_bucket")
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.count_if(F.col("estimated_delivery_breach_flag")).alias("total_breaches"))
         .withColumn("breach_rate", safe_ratio("total_breaches", "total_orders")))
    return order_by_rank(g, "weather_severity_bucket", ("High", "Medium", "Low"))


def driver_drilldown(fact: DataFrame, dim_zone: DataFrame, dim_weather: DataFrame,
                     dim_driver: DataFrame, dim_date: DataFrame, driver_id: str) -> DataFrame:
    """One driver's attempts and failures per day, zone label and severity, newest first."""
    drv = F.broadcast(dim_driver.where(F.col("driver_id") == driver_id).select("driver_key"))
    dates = bounded_broadcast(dim_date.select(F.col("date_key").alias("attempt_date_key"),
                                              F.col("full_date").alias("attempt_date")), 1_000_000)
    g = (_attempt_star(fact.join(drv, "driver_key").join(dates, "attempt_date_key"),
                       dim_zone, dim_weather)
         .groupBy("attempt_date", "zone_label", "weather_severity_bucket")
         .agg(F.count(F.lit(1)).alias("total_attempts"),
              F.count_if(F.col("attempt_outcome") == "failed").alias("failed_attempts"))
         .withColumn("failure_rate", safe_ratio("failed_attempts", "total_attempts")))
    return g.orderBy(F.col("attempt_date").desc(), "zone_label", "weather_severity_bucket")
