import datetime as dt
import math
import random
from collections import defaultdict

from parcelyard.functions.columns import EARTH_RADIUS_KM
from parcelyard.plans.profiles import column_metadata, describe_columns, pivot_by_zone

D = dt.date


def km(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_pivot_matches_a_brute_force_mean(spark):
    rows = [(D(2017, 1, 1), "Z1", 20.0), (D(2017, 1, 1), "Z1", 22.0),     # a repeated zone-day
            (D(2017, 1, 1), "Z2", None), (D(2017, 1, 2), "Z2", 18.5),
            (D(2017, 1, 2), "Z9", 30.0), (D(2017, 1, 3), None, 10.0)]     # a zone outside the list, no zone
    df = spark.createDataFrame(rows, "weather_date date, zone_id string, temp_avg_c double")
    zones = ["Z2", "Z1", "Z3"]
    got = pivot_by_zone(df, zones)
    assert got.columns == ["weather_date", "Z2", "Z1", "Z3"]
    sums = defaultdict(list)
    for d, z, t in rows:
        if z in zones and t is not None:
            sums[(d, z)].append(t)
    dates = sorted({d for d, z, _ in rows if z in zones})
    result = [tuple(r) for r in got.collect()]
    assert [r[0] for r in result] == dates
    for r in result:
        for z, v in zip(zones, r[1:]):
            vals = sums.get((r[0], z))
            assert v == (sum(vals) / len(vals) if vals else None)


def test_describe_columns_lists_names_and_types_in_order(spark):
    a = spark.createDataFrame([], "b_id string, amount double, n int")
    b = spark.createDataFrame([], "z timestamp_ntz")
    got = {r.table_name: (r.column_count, r.columns)
           for r in describe_columns(column_metadata(spark, {"t_a": a, "t_b": b})).collect()}
    assert got == {"t_a": (3, "b_id (string), amount (double), n (int)"), "t_b": (1, "z (timestamp_ntz)")}


def three_groups(spark, seed=5):
    """Three tight, far-apart groups of points, with repeated coordinates."""
    rng = random.Random(seed)
    rows = []
    for lat0, lng0 in ((-23.5, -46.6), (-3.1, -60.0), (-30.0, -51.2)):
        for _ in range(40):
            lat, lng = round(lat0 + rng.uniform(-0.3, 0.3), 4), round(lng0 + rng.uniform(-0.3, 0.3), 4)
            rows += [("00000", lat, lng, "c", "SP")] * rng.choice([1, 2])
    return spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, "
                                       "geolocation_lng double, geolocation_city string, geolocation_state string")


def test_weather_pivot_job_has_a_column_per_zone(spark, sf001):
    from parcelyard import queries
    from parcelyard.sources.tables import read_table
    zones = sorted(r.zone_id for r in read_table(spark, sf001, "zones").select("zone_id").distinct().collect())
    got = queries.weather_pivot_by_zone(spark, sf001)
    assert got.columns == ["weather_date", *zones]
    dates = [r.weather_date for r in got.select("weather_date").collect()]
    assert dates == sorted(dates) and len(dates) == len(set(dates))
