"""Dispatch matching with fallback: same zone, else same state, else anyone.

A task at time ``t`` may go to a pool driver hired by ``t``.  Per tier the
pool is grouped by a key (the zone, the state, or one group for everyone)
and ranked by (hire time, driver id), so the drivers eligible at ``t`` are
exactly ranks ``1..k(t)``.  The pick is rank ``pmod(hash(order_id), k) + 1``:
stable, spread evenly, and found with one equi-join.

``k(t)`` comes from a per-(key, day) timeline: drivers hired before the day
(a running sum over the small key-by-day table, never over the tasks) plus
the ones hired that day by time ``t`` (a tiny sorted array per key-day).  No
step pairs every task with every driver, and a zone holding a third of all
tasks is split by day in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.operators.joins import bounded_broadcast

TIERS = ("zone", "state", "any")
MAX_POOL_ROWS = 5_000_000


def _timeline(task_keys: DataFrame, pool: DataFrame, key: str) -> DataFrame:
    """Per (key, day) with tasks: drivers hired before the day, and that day's hire times."""
    hires = (pool.groupBy(key, F.to_date("hire_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("hire_date")).alias("_today")))
    days = task_keys.select(key, "day").distinct()
    both = days.join(hires, [key, "day"], "full").fillna(0, ["_n"])
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(key, "day", (F.sum("_n").over(w) - F.col("_n")).alias("_before"), "_today")


def _eligible_count(tasks: DataFrame, pool: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name``: pool drivers of the task's ``key`` hired by the task time."""
    # The timeline is keys x days; AQE broadcasts it at runtime when small.
    tl = _timeline(tasks.where(F.col(key).isNotNull()), pool, key)
    today = F.coalesce(F.size(F.filter("_today", lambda h: h <= F.col("task_time"))), F.lit(0))
    return (tasks.join(tl, [key, "day"], "left")
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.greatest(today, F.lit(0)))
            .drop("_before", "_today"))


def match_with_fallback(tasks: DataFrame, pool: DataFrame, use_state_tier: bool = True) -> DataFrame:
    """Assign each task a driver and the tier it came from.

    ``tasks``: (order_id, zone_id, state, task_time).  ``pool``: active
    drivers as (driver_id, zone_id, state, hire_date).  Returns order_id,
    zone_id, match_tier ('zone', 'state', 'any' or 'none') and driver_id.
    """
    p = pool.withColumn("any_key", F.lit(""))
    t = (tasks.withColumn("any_key", F.lit("")).withColumn("day", F.to_date("task_time")))
    t = _eligible_count(t, p, "zone_id", "_k_zone")
    if use_state_tier:
        t = _eligible_count(t, p, "state", "_k_state")
    else:
        t = t.withColumn("_k_state", F.lit(0))
    t = _eligible_count(t, p, "any_key", "_k_any")
    tier = (F.when(F.col("_k_zone") > 0, F.lit("zone"))
            .when(F.col("_k_state") > 0, F.lit("state"))
            .when(F.col("_k_any") > 0, F.lit("any")).otherwise(F.lit("none")))
    t = t.withColumn("match_tier", tier)
    key = (F.when(F.col("match_tier") == "zone", F.col("zone_id"))
           .when(F.col("match_tier") == "state", F.col("state"))
           .when(F.col("match_tier") == "any", F.col("any_key")))
    k = (F.when(F.col("match_tier") == "zone", F.col("_k_zone"))
         .when(F.col("match_tier") == "state", F.col("_k_state"))
         .when(F.col("match_tier") == "any", F.col("_k_any")))
    pick = F.pmod(F.xxhash64("order_id"), k.cast("long")) + 1
    t = t.withColumns({"_key": key, "_rank": F.when(k > 0, pick)})

    ranked = None
    for name, col in (("zone", "zone_id"), ("state", "state"), ("any", "any_key")):
        w = Window.partitionBy(col).orderBy("hire_date", "driver_id")
        part = (p.where(F.col(col).isNotNull())
                .select(F.lit(name).alias("match_tier"), F.col(col).alias("_key"),
                        F.row_number().over(w).cast("long").alias("_rank"), "driver_id"))
        ranked = part if ranked is None else ranked.unionByName(part)
    ranked = bounded_broadcast(ranked, 3 * MAX_POOL_ROWS)
    return (t.join(ranked, ["match_tier", "_key", "_rank"], "left")
            .select("order_id", "zone_id", "match_tier", "driver_id"))


def assignment_mix(matches: DataFrame) -> DataFrame:
    """Tasks per tier and the same-zone share (4 places; 0 when there are no tasks)."""
    n = F.count(F.lit(1))
    zone = F.count_if(F.col("match_tier") == "zone")
    return matches.agg(
        zone.alias("zone_matches"),
        F.count_if(F.col("match_tier") == "state").alias("state_matches"),
        F.count_if(F.col("match_tier") == "any").alias("any_matches"),
        F.count_if(F.col("match_tier") == "none").alias("unmatched"),
        F.when(n > 0, F.round(zone / n, 4)).otherwise(F.lit(0.0)).alias("same_zone_share"))
