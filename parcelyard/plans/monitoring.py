"""Daily monitoring: open orders per zone, and row counts of landed tables that leave their usual range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.operators.lifecycle import attach_zone
from parcelyard.plans.calendar import DEFAULT_CALENDAR, CalendarSettings

ENDED_SOMETIME = ("delivered", "canceled", "unavailable")
WEEKS_COMPARED = 8


def order_backlog(orders: DataFrame, customer_zips: DataFrame, zip_lookup: DataFrame, cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Orders open at the end of each day per zone, by stage, and how many of them are overdue.

    ``orders`` are staged.  Ended orders without a delivery time are left out,
    since nobody knows when they ended.  Orders without a zone form a group of
    their own.

    An order isn't repeated for each day that it is open.  It adds one on the
    day that it enters a stage and takes one off on the day that it leaves it;
    these changes are summed per zone and day, and then added up along the
    calendar.  So the longest group in one task is one zone's calendar.
    """
    known = orders.where(F.col("delivered_ts").isNotNull() | ~F.col("order_status").isin(*ENDED_SOMETIME))
    zoned = attach_zone(known, customer_zips, zip_lookup)
    after = F.date_add(F.lit(cal.end), 1)

    def day(c: str) -> Column:
        """The first day at whose end the milestone has happened; past the calendar if it never does."""
        return F.greatest(F.least(F.coalesce(F.to_date(c), after), after), F.lit(cal.start))

    bought, approved, handed, done, due = (day(c) for c in ("purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts"))
    stages = {"awaiting_approval": (bought, F.least(approved, handed, done)),
              "awaiting_handover": (F.greatest(bought, approved), F.least(handed, done)),
              "in_transit": (F.greatest(bought, handed), done),
              "overdue_orders": (F.greatest(bought, due), done)}
    changes = [F.struct(F.lit(stage).alias("stage"), at.alias("day"), F.lit(step).alias("step"), (first < end).alias("happens"))
               for stage, (first, end) in stages.items() for at, step in ((first, 1), (end, -1))]
    daily = (zoned.select("zone_id", F.explode(F.array(*changes)).alias("c")).where("c.happens")
             .groupBy("zone_id", F.col("c.day").alias("day"))
             .agg(*[F.sum(F.when(F.col("c.stage") == s, F.col("c.step")).otherwise(0)).alias(s) for s in stages]))

    along = Window.partitionBy("zone_id").orderBy("day")
    levels = daily.select("zone_id", "day", F.coalesce(F.lead("day").over(along), after).alias("_next"), *[F.sum(s).over(along).alias(s) for s in stages])
    still_open = reduce(Column.__add__, [F.col(s) for s in list(stages)[:3]])
    return (levels.withColumn("open_orders", still_open).where("open_orders > 0 and day < _next")
            .withColumn("backlog_date", F.explode(F.sequence("day", F.date_sub("_next", 1))))
            .select("backlog_date", "zone_id", "open_orders", *stages))


def daily_volumes(days: dict[str, DataFrame], cal: CalendarSettings = DEFAULT_CALENDAR) -> DataFrame:
    """Rows per table and day against the median of the same weekday in the eight weeks before.

    ``days`` gives each table's rows as one date column.  Repeated rows count
    each time, so a load that came twice shows.  Every day from a table's
    first to its last is judged; a table without rows in the calendar has none.
    """
    rows = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("table_name"), F.col(t.columns[0]).alias("day")) for name, t in days.items()])
    counts = rows.where(F.col("day").between(F.lit(cal.start), F.lit(cal.end))).groupBy("table_name", "day").agg(F.count("*").alias("row_count"))

    by_day = Window.partitionBy("table_name").orderBy("day")  # at most one row per calendar day
    following = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    filled = counts.withColumn("_until", following).select(
        "table_name", F.explode(F.sequence("day", "_until")).alias("_day"), F.col("day").alias("_counted"), "row_count").select(
        "table_name", F.col("_day").alias("day"), F.when(F.col("_day") == F.col("_counted"), F.col("row_count")).otherwise(0).alias("row_count"))
    before = F.sort_array(F.array(*[F.lag("row_count", 7 * week).over(by_day) for week in range(1, WEEKS_COMPARED + 1)]))
    middle = (before[WEEKS_COMPARED // 2 - 1] + before[WEEKS_COMPARED // 2]) / 2
    expected = F.when(F.lag("row_count", 7 * WEEKS_COMPARED).over(by_day).isNotNull(), middle)
    usual = F.col("expected_rows")
    return filled.withColumn("expected_rows", expected).withColumn(
        "status", F.when(usual.isNull(), "unknown").when(F.col("row_count") < usual / 2, "low").when(F.col("row_count") > usual * 2, "high").otherwise("normal"))
