import datetime as dt
import random

from parcelyard.operators.dispatch import assignment_mix, match_with_fallback

T = dt.datetime


def build(spark, seed=7):
    rng = random.Random(seed)
    zones = {"Z1": "SP", "Z2": "SP", "Z3": "RJ", "Z4": "MG"}
    drivers = []
    for i in range(12):
        z = rng.choice(list(zones) + [None])
        hired = T(2017, 1, 1) + dt.timedelta(days=rng.randint(0, 60), hours=rng.choice([0, 9, 17]))
        drivers.append((f"D{i:02d}", z, zones.get(z), hired))
    # Two drivers hired the same day at different hours in one zone, and one never hired in time.
    drivers += [("D90", "Z4", "MG", T(2017, 1, 20, 8)), ("D91", "Z4", "MG", T(2017, 1, 20, 16)),
                ("D99", "Z3", "RJ", T(2030, 1, 1))]
    tasks = []
    for i in range(300):
        z = rng.choice(list(zones) + ["Z9"])
        t = T(2016, 12, 25) + dt.timedelta(days=rng.randint(0, 80), hours=rng.randint(0, 23))
        tasks.append((f"O{i:04d}", z, zones.get(z), t))
    tasks.append(("EARLY", "Z1", "SP", T(2016, 1, 1)))
    tdf = spark.createDataFrame(tasks, "order_id string, zone_id string, state string, task_time timestamp_ntz")
    pdf = spark.createDataFrame(drivers, "driver_id string, zone_id string, state string, hire_date timestamp_ntz")
    return tasks, drivers, tdf, pdf


def test_tiers_and_eligibility_match_brute_force(spark):
    tasks, drivers, tdf, pdf = build(spark)
    out = {r.order_id: r for r in match_with_fallback(tdf, pdf).collect()}
    assert len(out) == len(tasks)
    by_id = {d[0]: d for d in drivers}
    for order_id, zone, state, t in tasks:
        eligible = [d for d in drivers if d[3] <= t]
        same_zone = [d for d in eligible if zone is not None and d[1] == zone]
        same_state = [d for d in eligible if state is not None and d[2] == state]
        expected = "zone" if same_zone else "state" if same_state else "any" if eligible else "none"
        r = out[order_id]
        assert r.match_tier == expected, order_id
        if expected == "none":
            assert r.driver_id is None
            continue
        d = by_id[r.driver_id]
        assert d[3] <= t
        if expected == "zone":
            assert d[1] == zone
        if expected == "state":
            assert d[2] == state


def test_pick_is_stable(spark):
    _, _, tdf, pdf = build(spark)
    a = sorted(map(tuple, match_with_fallback(tdf, pdf).collect()))
    b = sorted(map(tuple, match_with_fallback(tdf.repartition(5), pdf.repartition(3)).collect()))
    assert a == b


def test_assignment_mix_counts(spark):
    tasks, _, tdf, pdf = build(spark)
    row = assignment_mix(match_with_fallback(tdf, pdf)).collect()[0]
    assert row.zone_matches + row.state_matches + row.any_matches + row.unmatched == len(tasks)
    assert row.unmatched >= 1
    empty = assignment_mix(match_with_fallback(tdf.limit(0), pdf)).collect()[0]
    assert empty.same_zone_share == 0.0 and empty.zone_matches == 0
