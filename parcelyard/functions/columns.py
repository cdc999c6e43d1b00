"""Column expressions shared by every layer.

All are built from native Spark functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Impact tiers of calendar days, strongest boost first.
TIER_1 = "Tier_1_Mega_Boost"
TIER_2 = "Tier_2_High_Boost"
TIER_3 = "Tier_3_Neutral"
TIER_4 = "Tier_4_Mild_Drop"
TIER_5 = "Tier_5_Severe_Drop"
IMPACT_TIERS = (TIER_1, TIER_2, TIER_3, TIER_4, TIER_5)

# Sentinel for NULL parts of a surrogate key, so (NULL, 'a') and ('', 'a') differ.
_NULL_PART = "_parcelyard_null_"

EARTH_RADIUS_KM = 6371.0

OPEN_END_DATE = dt.date(9999, 12, 31)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_zip(c: str | Column) -> Column:
    """Restore a zip prefix to five characters.

    Trims surrounding white space, drops one trailing ``.0`` and left-pads with
    ``0`` to five characters without ever cutting a longer value.  NULL and
    blank values become NULL.  Idempotent.
    """
    trimmed = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    stripped = F.regexp_replace(trimmed, r"\.0$", "")
    padded = F.when(F.length(stripped) < 5, F.lpad(stripped, 5, "0")).otherwise(stripped)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("string")).otherwise(padded)


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic hash key of a natural key; equal inputs give equal keys in every table."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(_NULL_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def date_key(c: str | Column) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp."""
    return F.date_format(col_of(c), "yyyyMMdd").cast("int")


def date_key_within(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Date key when the day lies in the calendar ``[start, end]``, else NULL.

    Equals a left join to the date dimension, without the join.
    """
    day = F.to_date(col_of(c))
    return F.when(day.between(F.lit(start), F.lit(end)), date_key(day))


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def day_of_week_sunday0(c: str | Column) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(col_of(c)) - 1).cast("int")


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0,
               digits: int | None = None) -> Column:
    """``scale * num / den``; NULL on a zero or NULL denominator.

    With ``digits`` the result is rounded half away from zero.
    """
    ratio = F.try_divide(col_of(num).cast("double") * F.lit(scale), col_of(den).cast("double"))
    ratio = F.when(col_of(den) == 0, F.lit(None).cast("double")).otherwise(ratio)
    return F.round(ratio, digits) if digits is not None else ratio


def round_half_up(c: str | Column, digits: int) -> Column:
    return F.round(col_of(c), digits)


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column,
                 lng2: str | Column) -> Column:
    """Great-circle distance in km (R = 6371), atan2 form."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlng = F.radians(col_of(lng2)) - F.radians(col_of(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def impact_tier(pct: str | Column) -> Column:
    """Impact tier of a demand lift in percent; an undefined lift is neutral."""
    p = col_of(pct)
    return (F.when(p.isNull() | F.isnan(p), F.lit(TIER_3))
            .when(p >= 50, F.lit(TIER_1))
            .when(p >= 15, F.lit(TIER_2))
            .when(p >= -15, F.lit(TIER_3))
            .when(p >= -50, F.lit(TIER_4))
            .otherwise(F.lit(TIER_5)))


def tier_risk_bonus(tier: str | Column) -> Column:
    """Retry-risk bonus of a calendar tier: tier 1 adds 0.30, tier 2 adds 0.15."""
    t = col_of(tier)
    return (F.when(t == TIER_1, F.lit(0.30)).when(t == TIER_2, F.lit(0.15))
            .otherwise(F.lit(0.0)))


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "d") -> DataFrame:
    """One row per day of the inclusive range ``[start, end]``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name))


def expand_ranges(df: DataFrame, start: str, end: str, name: str = "d") -> DataFrame:
    """One row per day of each inclusive ``[start, end]`` range; empty ranges give none."""
    s, e = F.to_date(F.col(start)), F.to_date(F.col(end))
    return (df.where(s <= e)
            .withColumn(name, F.explode(F.sequence(s, e, F.expr("interval 1 day")))))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    return ~col_of(a).eqNullSafe(col_of(b))
