"""Join helpers: size-checked broadcast, point-in-time and calendar range joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Nothing is kept between calls, so a reloaded source table is always read
    anew.  Beyond the bound the join falls back to a shuffle, where AQE may
    still pick a broadcast at runtime or split skewed partitions.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at: str,
                       start: str, end: str, max_version_rows: int = 5_000_000) -> DataFrame:
    """Left interval join: same ``key`` and ``start <= at <= end``.

    An equi-join on the key with a range residual.  Versions of a roster are
    a small table, so they are broadcast behind a size check; a hot key on
    the fact side then costs nothing extra.
    """
    v = bounded_broadcast(versions, max_version_rows).alias("_v")
    f = facts.alias("_f")
    cond = ((F.col(f"_f.{key}") == F.col(f"_v.{key}"))
            & (F.col(f"_f.{at}") >= F.col(f"_v.{start}"))
            & (F.col(f"_f.{at}") <= F.col(f"_v.{end}")))
    version_cols = [F.col(f"_v.{c}") for c in versions.columns if c != key]
    return f.join(v, cond, "left").select("_f.*", *version_cols)


def expand_over_calendar(versions: DataFrame, start: str, end: str, cal_start: dt.date,
                         cal_end: dt.date, day: str = "activity_date") -> DataFrame:
    """One row per version and day of ``[start, end]`` clipped to the calendar.

    A range join written as ``explode(sequence(...))`` so no nested loop is
    needed; versions whose clipped range is empty give no rows.
    """
    lo = F.greatest(F.col(start), F.lit(cal_start))
    hi = F.least(F.col(end), F.lit(cal_end))
    return (versions.where(lo <= hi)
            .withColumn(day, F.explode(F.sequence(lo, hi, F.expr("interval 1 day")))))
