"""Incremental refresh of stored tables.

Plain Parquet has no MERGE, so a merge returns the next state and writes it
to a new location; the state being read is never overwritten.  What a merge
did to each row is counted in the pass that writes it, and the counts stay
beside the next state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import surrogate_key
from parcelyard.plans.facts import FACT_ORDER_COLUMNS, merge_order_fact


def write_next_state(spark: SparkSession, rows: DataFrame, action: str, actions: tuple[str, ...], out_path: str,
                     keep_action: bool = True) -> tuple[DataFrame, dict[str, int]]:
    """Write ``rows`` under ``out_path/state`` and the number of rows per ``action`` under ``out_path/counts``.

    ``action`` is the column that tells what happened to each row.  Returns
    the written rows and the counts.
    """
    seen = Observation()
    observed = rows.observe(seen, *[F.count_if(F.col(action) == a).alias(a) for a in actions])
    (observed if keep_action else observed.drop(action)).write.mode("errorifexists").parquet(f"{out_path}/state")
    counts = {a: int(seen.get[a]) for a in actions}
    spark.createDataFrame(list(counts.items()), "action string, row_count bigint").coalesce(1).write.parquet(f"{out_path}/counts")
    return spark.read.parquet(f"{out_path}/state"), counts


def merge_and_write(spark: SparkSession, state: DataFrame, batch: DataFrame,
                    out_path: str) -> tuple[DataFrame, dict]:
    """Merge the order fact ``batch`` into ``state`` and write the next state.

    Returns the next state and a dict with the counts of inserted, refreshed,
    frozen and kept (not in the batch) orders.
    """
    merged = merge_order_fact(state, batch).select(*FACT_ORDER_COLUMNS, "merge_action")
    return write_next_state(spark, merged, "merge_action", ("inserted", "refreshed", "frozen", "kept"), out_path, keep_action=False)


def merge_attempts(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The attempt fact ``state`` with the attempts of ``batch``, each row with its ``load_action``.

    Both have the columns of the attempt fact.  Attempts already stored are
    left as they are, so a repeated batch changes nothing, and an attempt may
    arrive after later ones of its order.  Only the orders that the batch
    touches can get another final attempt: their highest attempt number is
    looked up in the state, and all other orders keep their flags.
    """
    new = batch.join(state.select("attempt_id"), "attempt_id", "left_anti").select(*batch.columns)
    # The batch is small beside the state, so Spark can broadcast what it touches.
    touched = new.select(F.col("order_id").alias("_order")).distinct()
    numbers = new.select("order_id", "attempt_number").unionByName(
        state.join(touched, F.col("order_id").eqNullSafe(F.col("_order")), "left_semi").select("order_id", "attempt_number"))
    highest = numbers.groupBy(F.col("order_id").alias("_order")).agg(F.max("attempt_number").alias("_highest"), F.lit(True).alias("_touched"))
    rows = state.withColumn("load_action", F.lit("kept")).unionByName(new.withColumn("load_action", F.lit("inserted")))
    rows = rows.join(highest, F.col("order_id").eqNullSafe(F.col("_order")), "left")
    final = F.when(F.col("_touched"), F.col("attempt_number") == F.col("_highest")).otherwise(F.col("is_final_attempt_flag"))
    changed = (F.col("load_action") == "kept") & ~final.eqNullSafe(F.col("is_final_attempt_flag"))
    return rows.withColumns({"is_final_attempt_flag": final, "load_action": F.when(changed, F.lit("refreshed")).otherwise(F.col("load_action"))}).select(
        *batch.columns, "load_action")


def late_weather(orders: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Delivered orders whose zone and delivery day have weather in ``after`` but not in ``before``.

    ``orders`` has ``order_id``, ``zone_id`` and ``delivered_ts``; the others
    are weather dimensions.  Returns the readings and severity of that day.
    """
    late = after.join(before.select("zone_id", "weather_date"), ["zone_id", "weather_date"], "left_anti").select(
        "zone_id", F.col("weather_date").alias("delivery_date"), "temp_avg_c", "precipitation_mm", "weather_severity_bucket")
    return orders.select("order_id", "zone_id", F.to_date("delivered_ts").alias("delivery_date")).join(late, ["zone_id", "delivery_date"]).select(
        "order_id", "zone_id", "delivery_date", "temp_avg_c", "precipitation_mm", "weather_severity_bucket")


def fill_weather_keys(fact: DataFrame, filled: DataFrame) -> DataFrame:
    """The order fact with the weather keys of the orders in ``filled``; nothing else changes."""
    keys = filled.select("order_id", surrogate_key("zone_id", "delivery_date").alias("_key"))
    return fact.join(keys, "order_id", "left").withColumn("delivery_weather_key", F.coalesce("delivery_weather_key", "_key")).select(*fact.columns)
