"""Type-2 driver history from roster snapshots, and numbered driver versions.

A roster snapshot is a full extract.  A driver opens a version the first
time it appears; a change of a tracked column (NULL equals NULL) closes the
open version at that snapshot and opens a new one.  Other columns keep the
values of the opening snapshot, and a driver missing from a snapshot keeps
its version open.

Two equivalent entry points:

* ``history_from_snapshots`` replays every snapshot at once with windows
  partitioned by driver (the bulk rebuild);
* ``apply_snapshot`` folds one new snapshot into an existing history (the
  incremental run), returning the next state to be written elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.functions.columns import OPEN_END_DATE, surrogate_key
from parcelyard.operators.staging import fail_if

TRACKED = ("status", "vehicle_type", "zone_id")
ROSTER_COLUMNS = ("driver_id", "full_name", "vehicle_type", "zone_id", "hire_date", "status")
HISTORY_COLUMNS = ROSTER_COLUMNS + ("valid_from", "valid_to")


def _one_row_per_driver_and_snapshot(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot rows; two different rows of a driver in one snapshot fail the job."""
    rows = snapshots.distinct()
    w = Window.partitionBy("driver_id", "snapshot_at")
    n = F.count(F.lit(1)).over(w)
    return rows.withColumn(
        "driver_id",
        fail_if(n > 1, F.concat(F.lit("driver listed twice in one snapshot: "), F.col("driver_id")),
                F.col("driver_id")))


def history_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replay all snapshots in ascending ``snapshot_at`` from an empty history."""
    rows = _one_row_per_driver_and_snapshot(snapshots)
    w = Window.partitionBy("driver_id").orderBy("snapshot_at")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    opens = (rows.withColumn("_first", F.row_number().over(w) == 1)
             .withColumn("_opens", F.col("_first") | changed)
             .where("_opens"))
    w2 = Window.partitionBy("driver_id").orderBy("snapshot_at")
    return opens.select(*ROSTER_COLUMNS,
                        F.col("snapshot_at").alias("valid_from"),
                        F.lead("snapshot_at").over(w2).alias("valid_to"))


def apply_snapshot(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Fold one snapshot into a history; the result is the next state."""
    return snapshot_changes(history, snapshot).drop("change")


def snapshot_changes(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The next state of a history after one snapshot, with what it did to each version.

    ``change`` is ``opened``, ``closed`` or ``kept``.  Applying the same
    snapshot twice changes nothing.  Drivers absent from the snapshot are
    untouched.
    """
    snap = _one_row_per_driver_and_snapshot(snapshot)
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    o, s = open_rows.alias("o"), snap.alias("s")
    joined = o.join(s, F.col("o.driver_id") == F.col("s.driver_id"), "full")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    has_open = F.col("o.driver_id").isNotNull()
    in_snap = F.col("s.driver_id").isNotNull()
    # A replayed older snapshot never reopens history.
    newer = F.col("s.snapshot_at") > F.col("o.valid_from")
    close_it = has_open & in_snap & changed & newer
    open_new = in_snap & (~has_open | close_it)
    o_cols = [F.col(f"o.{c}").alias(c) for c in ROSTER_COLUMNS]
    kept = joined.where(has_open).select(
        *o_cols, F.col("o.valid_from").alias("valid_from"),
        F.when(close_it, F.col("s.snapshot_at")).cast("timestamp_ntz").alias("valid_to"),
        F.when(close_it, F.lit("closed")).otherwise(F.lit("kept")).alias("change"))
    new_rows = joined.where(open_new).select(
        *[F.col(f"s.{c}").alias(c) for c in ROSTER_COLUMNS],
        F.col("s.snapshot_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit("opened").alias("change"))
    return closed_rows.select(*HISTORY_COLUMNS, F.lit("kept").alias("change")).unionByName(kept).unionByName(new_rows)


def driver_versions(history: DataFrame) -> DataFrame:
    """Numbered versions with effective and end dates that tile a driver's days.

    Of several versions starting on the same date only the last is kept.
    Version 1 starts at the hire date; later ones at their opening date.  A
    closed version ends the day before its successor starts; the last is
    open-ended (9999-12-31) and current.
    """
    start_day = F.to_date("valid_from")
    w_day = Window.partitionBy("driver_id", "_start_day").orderBy(F.col("valid_from").desc())
    last_of_day = (history.withColumn("_start_day", start_day)
                   .withColumn("_rn", F.row_number().over(w_day))
                   .where("_rn = 1"))
    w = Window.partitionBy("driver_id").orderBy("valid_from")
    numbered = last_of_day.withColumn("version_number", F.row_number().over(w).cast("int"))
    effective = F.when(F.col("version_number") == 1, F.to_date("hire_date")).otherwise(
        F.col("_start_day"))
    numbered = numbered.withColumn("row_effective_date", effective)
    next_start = F.lead("row_effective_date").over(w)
    return numbered.select(
        surrogate_key("driver_id", "version_number").alias("driver_version_id"),
        "driver_id", "version_number",
        F.col("full_name").alias("driver_name"), "vehicle_type",
        F.col("zone_id").alias("home_zone_id"),
        F.to_date("hire_date").alias("hire_date"),
        F.col("status").alias("driver_status"),
        "row_effective_date",
        F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE)).alias("row_end_date"),
        next_start.isNull().alias("is_current"),
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the latest snapshot (greatest ``snapshot_at``), repeats once."""
    latest = snapshots.agg(F.max("snapshot_at").alias("_latest"))
    return (snapshots.join(F.broadcast(latest), F.col("snapshot_at") == F.col("_latest"))
            .drop("_latest").distinct())
