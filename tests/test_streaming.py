"""Streaming jobs against the batch plans, over small landings the test builds.

Every response here is made up for the test. Files land in waves; each wave
restarts the stream from its checkpoint. A run's feeds land in different
waves, a newer fetch lands before an older one, bad responses are mixed in,
and the last wave replays the first.
"""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.functions.scoring import linear_score
from hazecast.operators.feeds import Landing
from hazecast.plans.history_build import newest_landed, upsert
from hazecast.schemas import FEATURES, HISTORY_COLUMNS, HISTORY_SCHEMA, MEASURES
from hazecast.sources import landing as L
from hazecast.sources import snapshots
from hazecast.streaming import jobs
from tests import helpers as H

DAY = dt.datetime(2025, 7, 14)
W0, W1 = dt.date(2025, 7, 14), dt.date(2025, 7, 16)
F0, F3 = dt.date(2025, 7, 15), dt.date(2025, 7, 18)
T = dt.datetime(2025, 7, 14, 12, tzinfo=H.UTC)
START_UTC5 = H.epoch(dt.datetime(2025, 7, 13, 19))
START_UTC = H.epoch(dt.datetime(2025, 7, 14))
WEIGHTS = {"intercept": 5.0, "pm10": 0.5, "pm2_5": 0.8, "ozone": 0.3, "city": 10.0}


def _air(run, rid, name, mode, fetched, lands, bump=0.0, start=DAY, hours=48, ws=W0, we=W1, **kw):
    text = H.body(start, hours, H.AIR, value=lambda v, i: 10.0 + i + bump)
    return H.response(rid, run, name, "air_quality", mode, ws, we, fetched, lands, text=text, **kw)


def _series(run, rid, name, mode, fetched, lands, start=START_UTC5, hours=48, bump=0.0):
    values = [[20.0 + k + i / 10 + bump for i in range(hours)] for k in range(5)]
    return H.series_row(rid, run, name, mode, fetched, start, start + hours * 3600, 3600, values, landed_at=lands)


def _waves():
    h = dt.timedelta(hours=1)
    w1 = ([_air(1, 1, "Alpha", "refresh", T, T + h), _air(2, 2, "Alpha", "refresh", T + 3 * h, T + 4 * h, bump=5),
           _air(4, 4, "Beta", "backfill", T, T + h, ws=dt.date(2025, 4, 23)),
           H.response(8, 8, "Beta", "air_quality", "refresh", W0, W1, T, T + h, status=500, text='{"error": 1}'),
           _air(6, 6, "Gamma Town", "forecast", T + 5 * h, T + 6 * h, start=dt.datetime(2025, 7, 15), hours=72,
                ws=F0, we=F3),
           H.response(16, 6, "Gamma Town", "weather", "forecast", F0, F3, T + 5 * h, T + 6 * h,
                      text=H.body(dt.datetime(2025, 7, 15), 72, H.WEATHER, value=lambda v, i: 1.0 + i))],
          [_series(1, 101, "Alpha", "refresh", T, T + h), _series(4, 104, "Beta", "backfill", T, T + h,
                                                                    start=START_UTC)])
    w2 = ([], [_series(2, 102, "Alpha", "refresh", T + 3 * h, T + 7 * h, bump=1)])
    w3 = ([_air(3, 3, "Alpha", "refresh", T - 2 * h, T + 9 * h, bump=50),
           _air(5, 5, "Gamma Town", "forecast", T + 2 * h, T + 9 * h, start=dt.datetime(2025, 7, 15), hours=72,
                ws=F0, we=F3, bump=3),
           H.response(15, 5, "Gamma Town", "weather", "forecast", F0, F3, T + 2 * h, T + 9 * h,
                      text=H.body(dt.datetime(2025, 7, 15), 72, H.WEATHER)[:100])],
          [_series(3, 103, "Alpha", "refresh", T - 2 * h, T + 9 * h, bump=9),
           H.series_row(109, 9, "Beta", "refresh", T, None, None, None, None, status=429, landed_at=T + 9 * h)])
    return [w1, w2, w3, w1]


def _history(spark):
    rows = []
    for h in (0, 1, 30):
        t = DAY + dt.timedelta(hours=h)
        rows.append((t, 99.0, *[1.0] * len(MEASURES), t.weekday(), t.hour, t.month, 0))
    rows.append(rows[0])
    t = DAY + dt.timedelta(hours=3)
    rows.append((t, 42.0, *[2.0] * len(MEASURES), t.weekday(), t.hour, t.month, 2))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _land(spark, folder, wave):
    responses, series = wave
    landing = {"responses": f"{folder}/landing/responses", "weather_series": f"{folder}/landing/weather_series"}
    for rows, make, path in ((responses, H.responses, landing["responses"]),
                             (series, H.series, landing["weather_series"])):
        if rows:
            make(spark, rows).coalesce(1).write.mode("append").parquet(path)
    return landing


def _all_landed(spark):
    resp = [r for w in _waves() for r in w[0]]
    ser = [r for w in _waves() for r in w[1]]
    return H.responses(spark, resp), H.series(spark, ser)


def _rows(df, cols):
    return sorted(tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stream"))
    locs = H.locations(spark)
    out = {}
    for wave in _waves():
        landing = _land(spark, folder, wave)
        out["history"] = jobs.stream_history_upsert(spark, landing, locs, _history(spark), f"{folder}/h")
        out["forecast"] = jobs.stream_forecast_publish(spark, landing, locs, WEIGHTS, f"{folder}/f")
        out["quarantine"] = jobs.stream_response_quarantine(spark, landing, locs, f"{folder}/q")
        out["runs"] = jobs.stream_run_status(spark, landing, locs, f"{folder}/r")
    return {k: v.toPandas() for k, v in out.items()}


def test_stream_history_equals_the_batch_rule(spark, streamed):
    resp, ser = _all_landed(spark)
    winners = newest_landed(Landing(resp, ser, H.locations(spark)).joined())
    stored = _history(spark).withColumn("fetched_at", F.lit(None).cast("timestamp"))
    expected = upsert(stored, winners.select(*HISTORY_COLUMNS, "fetched_at"))
    cols = HISTORY_COLUMNS + ["fetched_at"]
    got = streamed["history"]
    assert sorted(map(tuple, got[cols].astype(object).where(got[cols].notna(), None).values.tolist())) == \
        _rows(expected, cols)
    alpha = got[(got.city == 0) & (got.time == DAY + dt.timedelta(hours=2))]
    assert list(alpha.us_aqi) == [10.0 + 2 + 5]  # run 2 is newest; run 3 landed later but is older
    assert len(got[(got.city == 0) & (got.time == DAY + dt.timedelta(hours=30))]) == 1  # replaced, not stored
    assert len(got[(got.city == 2)]) == 1 and got[got.city == 2].fetched_at.isna().all()


def test_stream_forecast_publishes_the_newest_usable_run(spark, streamed):
    got = streamed["forecast"]
    assert set(got.run_id) == {6}  # run 5 is newer-landing but older and its weather is truncated
    assert len(got) == 72 and not got.duplicated(["city", "time"]).any()
    resp, ser = _all_landed(spark)
    rows = Landing(resp, ser, H.locations(spark)).joined().where("run_id = 6").withColumn(
        "predicted_us_aqi", linear_score(WEIGHTS)).toPandas().set_index("time").sort_index()
    mine = got.set_index("time").sort_index()
    assert (abs(mine.predicted_us_aqi - rows.predicted_us_aqi) < 1e-9).all()
    assert list(got.columns) == ["time"] + FEATURES[:-4] + ["dayofweek", "hour", "month", "city",
                                                           "predicted_us_aqi", "run_id", "fetched_at"]


def test_stream_quarantine_once_each(spark, streamed):
    got = streamed["quarantine"]
    assert sorted(zip(got.source, got.response_id, got.reason)) == [
        ("responses", 8, "status"), ("responses", 15, "unparseable"), ("weather_series", 109, "status")]
    assert got.landed_at.notna().all()


def test_stream_run_status_tracks_usable_at(spark, streamed):
    got = streamed["runs"].set_index("run_id").sort_index()
    resp, ser = _all_landed(spark)
    batch = L.run_status(Landing(resp, ser, H.locations(spark)).status()).toPandas().set_index("run_id").sort_index()
    assert list(got.index) == list(batch.index)
    assert list(got.usable) == list(batch.usable)
    h = dt.timedelta(hours=1)
    assert got.loc[2, "usable_at"] == pd.Timestamp((T + 7 * h).replace(tzinfo=None))
    assert pd.isna(got.loc[5, "usable_at"]) and not got.loc[5, "usable"]


def test_the_first_feed_waits_in_the_state(spark, tmp_path):
    """Files of earlier waves are moved away: a batch needs only what it brings and what waits for it."""
    h, locs, work = dt.timedelta(hours=1), H.locations(spark), f"{tmp_path}/work"
    early = ([_air(2, 2, "Alpha", "refresh", T, T + h, bump=5), _air(9, 9, "Alpha", "refresh", T - h, T + h, bump=7),
              H.response(7, 7, "Beta", "pollen", "refresh", W0, W1, T, T + h, text="{}")], [_series(9, 109, "Alpha", "refresh", T - h, T + h)])
    late = ([], [_series(2, 102, "Alpha", "refresh", T, T + 7 * h, bump=1)])
    seen = []
    for at, wave in enumerate((early, late, early)):
        landing = _land(spark, str(tmp_path), wave)
        history = jobs.stream_history_upsert(spark, landing, locs, _history(spark), work)
        seen.append(([x.us_aqi for x in history.where("city = 0 and hour(time) = 2 and day(time) = 14").collect()], sorted(history.inputFiles())))
        for folder in landing.values():
            for file in Path(folder).glob("*.parquet"):
                (tmp_path / f"moved-{at}").mkdir(exist_ok=True)
                file.rename(tmp_path / f"moved-{at}" / file.name)
    assert [x for x, _ in seen] == [[10.0 + 2 + 7], [10.0 + 2 + 5], [10.0 + 2 + 5]]
    assert seen[1][1] == seen[2][1]  # the replayed files rewrote nothing
    quarantined = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(x.response_id, x.reason) for x in quarantined] == [(7, "unparseable")]


def test_a_publication_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch):
    publisher = jobs.ForecastPublisher(spark, f"{tmp_path}/forecast", WEIGHTS)

    def landing(run, fetched, name="Gamma Town", hours=72, start=dt.datetime(2025, 7, 15)):
        rows = [_air(run, run, name, "forecast", fetched, fetched, start=start, hours=hours, ws=F0, we=F3),
                H.response(100 + run, run, name, "weather", "forecast", F0, F3, fetched, fetched, text=H.body(start, hours, H.WEATHER))]
        return Landing(H.responses(spark, rows), H.series(spark, []), H.locations(spark))

    def shown():
        return {(x.city, x.run_id): x["count"] for x in publisher.result().groupBy("city", "run_id").count().collect()}

    publisher.apply(landing(1, T))
    publisher.apply(landing(2, T, "Beta"))
    assert shown() == {(2, 1): 72, (1, 2): 72}
    with monkeypatch.context() as broken:
        broken.delattr(snapshots, "_commit")  # all files are written, but the job ends before they count
        with pytest.raises(NameError):
            publisher.apply(landing(3, T + dt.timedelta(hours=1)))
    assert shown() == {(2, 1): 72, (1, 2): 72}
    publisher.apply(landing(3, T + dt.timedelta(hours=1)))
    publisher.apply(landing(4, T - dt.timedelta(hours=1)))  # older: changes nothing
    assert shown() == {(2, 3): 72, (1, 2): 72}
    assert publisher._stored("runs", range(jobs.CITY_BUCKETS)).count() == 2
    publisher.apply(landing(5, T + dt.timedelta(hours=2), hours=0))  # no hours: nothing to show
    assert shown() == {(1, 2): 72}
