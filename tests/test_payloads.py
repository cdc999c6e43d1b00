import datetime as dt
import json

from parcelyard.sources.payloads import check_weather_payloads, flatten_holiday_responses, flatten_weather_responses

T = dt.datetime
RESP = "request_id string, zone_ids array<string>, status_code int, body string, fetched_at timestamp_ntz"


def daily(days, t0=10.0):
    # Made-up weather payload for the test.
    return {"latitude": -23.5, "longitude": -46.6,
            "daily": {"time": [f"2017-01-0{i + 1}" for i in range(days)],
                      "temperature_2m_max": [t0 + 5 + i for i in range(days)],
                      "temperature_2m_min": [t0 - 5 + i for i in range(days)],
                      "temperature_2m_mean": [t0 + i for i in range(days)],
                      "precipitation_sum": [None if i == 0 else 1.5 * i for i in range(days)]}}


def test_payload_verdicts(spark):
    rows = [("r1", ["A"], 429, '{"error": true}'), ("r2", ["A"], 500, ""), ("r3", ["A"], 404, "x"),
            ("r4", ["A"], 200, ""), ("r5", ["A"], 200, "   "), ("r6", ["A"], 200, "[{"),
            ("r7", ["A"], 200, "{}"), ("r8", ["A"], 200, "[]"), ("r9", ["A"], 200, "null"),
            ("r10", ["A"], 200, "0"), ("r11", ["A"], 200, '""'), ("r12", ["A"], 200, "false"),
            ("r13", ["A"], 200, '{"latitude": 1}'), ("r14", ["A"], 200, json.dumps(daily(2))),
            ("r15", ["A"], 200, json.dumps([{"latitude": 1}]))]
    df = spark.createDataFrame([(*r, T(2018, 1, 1)) for r in rows], RESP)
    out = {r.request_id: (r.verdict, r.retryable) for r in check_weather_payloads(df).collect()}
    assert out["r1"] == ("bad_status", True) and out["r2"] == ("bad_status", True)
    assert out["r3"] == ("bad_status", False)
    assert out["r4"][0] == out["r5"][0] == out["r6"][0] == "invalid_json"
    assert {out[k][0] for k in ("r7", "r8", "r9", "r10", "r11", "r12")} == {"empty_body"}
    assert out["r13"] == ("missing_key", False)
    assert out["r14"] == ("ok", False) and out["r15"] == ("ok", False)


def test_flatten_maps_positions_and_rejects_whole_batches(spark):
    short = daily(3)
    short["daily"]["precipitation_sum"] = [1.0]
    rows = [
        ("ok-array", ["A", "B"], 200, json.dumps([daily(2, 10.0), daily(2, 20.0)])),
        ("ok-object", ["C"], 200, json.dumps(daily(3))),
        ("too-short", ["D", "E"], 200, json.dumps([daily(2)])),
        ("no-daily", ["F", "G"], 200, json.dumps([daily(2), {"latitude": 1}])),
        ("ragged", ["H"], 200, json.dumps(short)),
        ("failed", ["I"], 503, "unavailable"),
    ]
    df = spark.createDataFrame([(*r, T(2018, 1, 1)) for r in rows], RESP)
    flat, rejected = flatten_weather_responses(df)
    got = {(r.request_id, r.zone_id, r.date): r for r in flat.collect()}
    assert len(got) == 2 * 2 + 3
    assert got[("ok-array", "B", dt.date(2017, 1, 2))].temp_avg_c == 21.0
    assert got[("ok-array", "A", dt.date(2017, 1, 1))].precipitation_mm is None
    assert got[("ok-object", "C", dt.date(2017, 1, 3))].source == "open-meteo"
    reasons = {r.request_id: r.reject_reason for r in rejected.collect()}
    assert reasons == {"too-short": "length_mismatch", "no-daily": "missing_daily", "ragged": "daily_length_mismatch"}


def test_holidays_latest_usable_response_per_year(spark):
    def body(items):
        return json.dumps([{"date": d, "localName": n, "name": n.upper(), "countryCode": "BR"} for d, n in items])
    rows = [
        (2017, "BR", 503, "Service unavailable", T(2018, 1, 1)),
        (2017, "BR", 200, body([("2017-01-01", "Ano Novo"), ("2017-01-01", "Ano Novo")]), T(2018, 1, 2)),
        (2017, "BR", 200, body([("2017-01-01", "Velho")]), T(2017, 12, 1)),
        (2018, "BR", 200, body([("2018-04-21", "Tiradentes"), ("2018-12-25", "Natal")]), T(2018, 1, 3)),
        (2019, "BR", 200, "[]", T(2018, 1, 4)),
        (2020, "BR", 200, "{}", T(2018, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "year int, country_code string, status_code int, body string, fetched_at timestamp_ntz")
    got = sorted((r.holiday_date, r.local_name) for r in flatten_holiday_responses(df).collect())
    assert got == [(dt.date(2017, 1, 1), "Ano Novo"), (dt.date(2018, 4, 21), "Tiradentes"), (dt.date(2018, 12, 25), "Natal")]
    cut = flatten_holiday_responses(df, start=dt.date(2018, 1, 1), end=dt.date(2018, 6, 30)).collect()
    assert [r.local_name for r in cut] == ["Tiradentes"]
