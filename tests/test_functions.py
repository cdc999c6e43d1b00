import datetime as dt

from pyspark.sql import functions as F

from parcelyard.functions.columns import (
    date_key, date_key_within, day_of_week_sunday0, haversine_km, impact_tier, normalize_zip,
    safe_ratio, surrogate_key, tier_risk_bonus,
)


def test_normalize_zip_formats(spark):
    rows = [("1001",), ("01001",), (" 01001 ",), ("1001.0",), (None,), ("   ",), ("123456",), ("\t1001.0\n",)]
    df = spark.createDataFrame(rows, "z string")
    got = [r[0] for r in df.select(normalize_zip("z")).collect()]
    assert got == ["01001", "01001", "01001", "01001", None, None, "123456", "01001"]


def test_normalize_zip_is_idempotent(spark):
    df = spark.createDataFrame([("1001.0",), ("7",), ("98765432",)], "z string")
    once = df.select(normalize_zip("z").alias("z"))
    twice = once.select(normalize_zip("z").alias("z"))
    assert once.collect() == twice.collect()


def test_impact_tier_boundaries(spark):
    values = [(50.0,), (49.999,), (15.0,), (14.9,), (-15.0,), (-15.1,), (-50.0,), (-50.1,), (None,), (float("nan"),)]
    df = spark.createDataFrame(values, "p double")
    got = [r[0] for r in df.select(impact_tier("p")).collect()]
    assert got == ["Tier_1_Mega_Boost", "Tier_2_High_Boost", "Tier_2_High_Boost", "Tier_3_Neutral",
                   "Tier_3_Neutral", "Tier_4_Mild_Drop", "Tier_4_Mild_Drop", "Tier_5_Severe_Drop",
                   "Tier_3_Neutral", "Tier_3_Neutral"]


def test_tier_bonus(spark):
    df = spark.createDataFrame([("Tier_1_Mega_Boost",), ("Tier_2_High_Boost",), ("Tier_4_Mild_Drop",), (None,)], "t string")
    assert [r[0] for r in df.select(tier_risk_bonus("t")).collect()] == [0.30, 0.15, 0.0, 0.0]


def test_surrogate_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("x", "a"), ("x", "a")], "k1 string, k2 string")
    keys = [r[0] for r in df.select(surrogate_key("k1", "k2")).collect()]
    assert keys[0] != keys[1] and keys[2] == keys[3] and len(keys[0]) == 32


def test_date_parts_and_keys(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 1, 7),), (dt.date(2019, 1, 1),)], "d date")
    rows = df.select(date_key("d"), day_of_week_sunday0("d"),
                     date_key_within("d", dt.date(2016, 1, 1), dt.date(2018, 12, 31))).collect()
    assert [tuple(r) for r in rows] == [(20170101, 0, 20170101), (20170107, 6, 20170107), (20190101, 2, None)]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (2, None), (2, 8)], "n int, d int")
    got = [r[0] for r in df.select(safe_ratio("n", "d", 100, 2)).collect()]
    assert got == [33.33, None, None, 25.0]


def test_haversine_known_distance(spark):
    # One degree of latitude is about 111.19 km on a 6371 km sphere.
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (-23.5, -46.6, -23.5, -46.6)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.195) < 0.01 and got[1] == 0.0


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [2.68, -2.68, 0.13]
