"""How likely an order is to arrive late, judged when it is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.operators.lifecycle import order_totals, seconds_between

AMOUNTS = ("promised_days", "promised_log", "items", "sellers", "price_log", "freight_log", "without_items")
GROUPS = ("customer_state", "weekday")
GROUP_BINS = 256  # some 30 states and 7 weekdays


def _at(when: dt.datetime | str) -> Column:
    return F.lit(str(when)).cast("timestamp_ntz")  # as text, so no time zone moves it


def known_at_purchase(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Staged orders with what is known of them when they are placed.

    Orders without items or a customer get zeros and an own group, so none is
    lost and no value is NULL.
    """
    people = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    sellers = items.groupBy("order_id").agg(F.count_distinct("seller_id").alias("sellers"))
    rows = (orders.join(order_totals(items), "order_id", "left").join(sellers, "order_id", "left").join(people, "customer_id", "left"))
    promised = F.greatest(F.coalesce(seconds_between("purchase_ts", "estimated_ts") / 86400.0, F.lit(0.0)), F.lit(0.0))

    def amount(c: str) -> Column:
        return F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))

    return rows.select(
        "order_id", "purchase_ts", "delivered_ts", "estimated_ts", promised.alias("promised_days"), F.log1p(promised).alias("promised_log"),
        amount("item_count").alias("items"), amount("sellers").alias("sellers"), F.log1p(amount("total_price")).alias("price_log"),
        F.log1p(amount("total_freight")).alias("freight_log"), F.col("item_count").isNull().cast("double").alias("without_items"),
        F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"), F.dayofweek("purchase_ts").cast("string").alias("weekday"))


def learn_late_risk(known: DataFrame, cutoff: dt.datetime, since: dt.datetime = dt.datetime(2017, 1, 1)) -> PipelineModel:
    """A logistic model of late arrival, from the orders placed since ``since`` and delivered before ``cutoff``.

    Raises ``ValueError`` unless late and punctual orders are both among them.
    """
    past = known.where((F.col("purchase_ts") >= _at(since)) & (F.col("delivered_ts") < _at(cutoff))).withColumn(
        "late", (F.col("delivered_ts") > F.col("estimated_ts")).cast("double")).where("late is not null")
    if past.select("late").distinct().count() < 2:
        raise ValueError(f"late and punctual deliveries before {cutoff} are needed to learn from")
    steps = [FeatureHasher(inputCols=list(GROUPS), outputCol="groups", numFeatures=GROUP_BINS),
             VectorAssembler(inputCols=[*AMOUNTS, "groups"], outputCol="features"),
             LogisticRegression(labelCol="late", regParam=1e-3)]
    return Pipeline(stages=steps).fit(past)


def score_late_risk(known: DataFrame, model: PipelineModel, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``late_probability`` of every order placed in ``[start, end)``, whatever became of it."""
    placed = known.drop("delivered_ts").where((F.col("purchase_ts") >= _at(start)) & (F.col("purchase_ts") < _at(end)))
    return model.transform(placed).select("order_id", vector_to_array("probability")[1].alias("late_probability"))
