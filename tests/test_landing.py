"""Decoding landed responses: reasons, hourly rows, run status and the per-run join.

Every body here is made up for the tests.
"""

import datetime as dt
import re

from pyspark.sql import functions as F

from hazecast.operators.feeds import Landing, complete, newest_per_key, without_copies
from tests import helpers as H

D0 = dt.datetime(2025, 7, 14)
FETCH = dt.datetime(2025, 7, 14, 1, 0, tzinfo=H.UTC)
W0, W1 = dt.date(2025, 7, 14), dt.date(2025, 7, 16)


def _series_values(hours, value=1.0):
    return [[value + k + i / 100 for i in range(hours)] for k in range(5)]


def _landing(spark):
    rows = [
        # good air and series for run 1 (Alpha, local clock UTC+5)
        H.response(1, 1, "Alpha", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 48, H.AIR)),
        # status 500 for run 2
        H.response(2, 2, "Beta", "air_quality", "refresh", W0, W1, FETCH, status=500, text='{"error": true}'),
        # unknown name (case differs) for run 3
        H.response(3, 3, "alpha", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 48, H.AIR)),
        # truncated body for run 4
        H.response(4, 4, "Beta", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 48, H.AIR)[:200]),
        # unequal arrays for run 5
        H.response(5, 5, "Beta", "air_quality", "refresh", W0, W1, FETCH,
                   text=H.body(D0, 48, H.AIR, lengths={"ozone": 47})),
        # missing array for run 6: the body lacks sulphur_dioxide
        H.response(6, 6, "Beta", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 48, H.AIR[:-1])),
        # good air with empty arrays for run 7, and its replayed copy
        H.response(7, 7, "Beta", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 0, H.AIR)),
        H.response(7, 7, "Beta", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 0, H.AIR)),
        # good air for run 8 with a JSON null inside an array, replayed twice
        H.response(8, 8, "Gamma Town", "air_quality", "refresh", W0, W1, FETCH,
                   text=H.body(D0, 48, H.AIR, nulls={("pm10", 3)})),
        H.response(8, 8, "Gamma Town", "air_quality", "refresh", W0, W1, FETCH,
                   text=H.body(D0, 48, H.AIR, nulls={("pm10", 3)})),
    ]
    start = H.epoch(dt.datetime(2025, 7, 13, 19))  # local midnight of Jul 14 at UTC+5
    start_kt = H.epoch(dt.datetime(2025, 7, 13, 18, 15))  # local midnight at UTC+5:45
    ser = [
        H.series_row(101, 1, "Alpha", "refresh", FETCH, start, start + 48 * 3600, 3600, _series_values(48)),
        H.series_row(102, 2, "Beta", "refresh", FETCH, None, None, None, None, status=502),
        H.series_row(107, 7, "Beta", "refresh", FETCH, start, start, 3600, [[], [], [], [], []]),
        H.series_row(108, 8, "Gamma Town", "refresh", FETCH, start_kt, start_kt + 48 * 3600, 3600,
                     [[float("nan")] + v[1:] for v in _series_values(48)]),
        H.series_row(108, 8, "Gamma Town", "refresh", FETCH, start_kt, start_kt + 48 * 3600, 3600,
                     [[float("nan")] + v[1:] for v in _series_values(48)]),
        H.series_row(109, 9, "Alpha", "refresh", FETCH, start, start + 48 * 3600, 0, _series_values(48)),
        H.series_row(110, 10, "Alpha", "refresh", FETCH, start, start + 48 * 3600, 3600, _series_values(47)),
        H.series_row(111, 11, "Alpha", "refresh", FETCH, start, start + 48 * 3600, 3600, _series_values(48)[:4]),
    ]
    return Landing(H.responses(spark, rows), H.series(spark, ser), H.locations(spark))


def test_reasons_follow_the_first_rule_that_applies(spark):
    status = _landing(spark).status()
    got = {(r["source"], r["response_id"]): r["reason"] for r in status.collect()}
    assert got == {
        ("responses", 1): None, ("responses", 2): "status", ("responses", 3): "unknown_location",
        ("responses", 4): "unparseable", ("responses", 5): "unequal_arrays", ("responses", 6): "unparseable",
        ("responses", 7): None, ("responses", 8): None,
        ("weather_series", 101): None, ("weather_series", 102): "status", ("weather_series", 107): None,
        ("weather_series", 108): None, ("weather_series", 109): "unparseable",
        ("weather_series", 110): "unequal_arrays", ("weather_series", 111): "unparseable",
    }
    assert status.count() == len(got)  # replayed copies count once


def test_json_rows_keep_nulls_and_replays_collapse(spark):
    landing = _landing(spark)
    rows = landing.air_rows().dropDuplicates(["response_id", "pos"])
    counts = {r[0]: r[1] for r in rows.groupBy("response_id").count().collect()}
    assert counts == {1: 48, 8: 48}
    null_row = rows.where((F.col("response_id") == 8) & (F.col("pos") == 3)).first()
    assert null_row["pm10"] is None and null_row["time"] == D0 + dt.timedelta(hours=3)


def test_series_rows_on_local_and_utc_clocks(spark):
    landing = _landing(spark)
    local = landing.series_rows("local").where("response_id = 101").orderBy("pos").collect()
    utc = landing.series_rows("utc").where("response_id = 101").orderBy("pos").collect()
    assert len(local) == 48 and local[0]["time"] == D0 and local[-1]["time"] == D0 + dt.timedelta(hours=47)
    assert utc[0]["time"] == dt.datetime(2025, 7, 13, 19)
    kathmandu = landing.series_rows("local").where("response_id = 108").orderBy("pos").first()
    assert kathmandu["time"] == D0 and kathmandu["temperature_2m"] is None  # NaN becomes null


def test_run_status_and_join(spark):
    landing = _landing(spark)
    runs = {r["run_id"]: r for r in landing.runs().collect()}
    assert runs[1]["usable"] and runs[7]["usable"] and runs[8]["usable"]
    assert not runs[2]["usable"] and not runs[9]["usable"] and runs[9]["air_ok"] is False
    assert runs[3]["city"] is None and runs[1]["responses"] == 2
    joined = landing.joined()
    per_run = {r[0]: r[1] for r in joined.groupBy("run_id").count().collect()}
    assert per_run == {1: 48, 8: 48}  # the empty run 7 is usable but delivers no hours


def test_utc_clock_loses_shifted_hours(spark):
    # At UTC+5 the UTC clock shifts the weather five hours later: 43 of 48 hours still join.
    landing = _landing(spark)
    utc = landing.joined("utc").where("run_id = 1")
    assert utc.count() == 43
    first = utc.orderBy("time").first()
    # Local 00:00 gets series element 5 (UTC 00:00), which is the weather of local 05:00.
    assert first["time"] == D0
    assert first["temperature_2m"] == 1.0 + 5 / 100


def test_series_across_a_daylight_saving_change_uses_each_steps_offset(spark):
    # New York moves from UTC-5 to UTC-4 at 2025-03-09 07:00 UTC (02:00 local becomes 03:00).
    start = H.epoch(dt.datetime(2025, 3, 9, 5))
    locs = H.locations(spark, [(0, "Eastside", 40.0, -74.0, "America/New_York")])
    ser = H.series(spark, [H.series_row(1, 1, "Eastside", "refresh", FETCH, start, start + 4 * 3600, 3600,
                                        _series_values(4))])
    rows = Landing(H.responses(spark, []), ser, locs).series_rows().orderBy("pos").collect()
    assert [r["time"] for r in rows] == [dt.datetime(2025, 3, 9, h) for h in (0, 1, 3, 4)]


def test_responses_of_an_unknown_feed_are_reported(spark):
    text = H.body(D0, 48, H.AIR)
    rows = [H.response(1, 1, "Alpha", "pollen", "refresh", W0, W1, FETCH, text=text), H.response(2, 1, "Nowhere", "pollen", "refresh", W0, W1, FETCH, text=text),
            H.response(3, 2, "Alpha", "pollen", "refresh", W0, W1, FETCH, status=404, text="{}"), H.response(4, 3, "Alpha", None, "refresh", W0, W1, FETCH, text=text)]
    landing = Landing(H.responses(spark, rows), H.series(spark, []), H.locations(spark))
    assert {x.response_id: x.reason for x in landing.status().collect()} == {1: "unparseable", 2: "unknown_location", 3: "status", 4: "unparseable"}
    assert {x.run_id: (x.responses, x.usable) for x in landing.runs().collect()} == {1: (2, False), 2: (1, False), 3: (1, False)}


def test_only_replayed_responses_are_shuffled(spark, scratch):
    rows = [H.response(i, i, "Alpha", "air_quality", "refresh", W0, W1, FETCH, text=H.body(D0, 2, H.AIR)) for i in range(20)]
    for copies, folder in ((rows, "once"), (rows + rows[:3] + rows[:1], "replayed")):
        H.responses(spark, copies).write.parquet(f"{scratch}/{folder}")
        landed = spark.read.parquet(f"{scratch}/{folder}")
        once = without_copies(landed, landed)
        assert sorted(x.response_id for x in once.collect()) == list(range(20))
        plan = once._jdf.queryExecution().executedPlan().toString()
        if folder == "once":
            assert "Exchange" not in plan
        else:  # payloads are only shuffled behind the join that lets replayed ids through
            assert plan.count("partial_first(body") == plan.count("LeftSemi") > 0


def test_many_replayed_responses_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr("hazecast.operators.feeds.INDEX_ROWS", 1)
    rows = [H.response(i, i, "Alpha", "air_quality", "refresh", W0, W1, FETCH, text="{}") for i in range(5)] * 2
    landed = H.responses(spark, rows)
    assert sorted(x.response_id for x in without_copies(landed, landed).collect()) == list(range(5))


def test_complete_hours_are_shuffled_once(spark):
    landing = _landing(spark)
    hours, joined = landing.complete_hours(), complete(landing.joined())
    assert hours.columns == joined.columns
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, joined.collect())) != []
    newest = newest_per_key(hours)
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(city") == 1
    assert not re.search(r"Exchange hashpartitioning\(run_id#\d+L, time", plan)
