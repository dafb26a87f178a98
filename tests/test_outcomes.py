"""Models per location, daily retraining, alert outcomes and weather repair against plain pandas and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from hazecast.operators import models
from hazecast.operators.split import ordered_split
from hazecast.plans import history_build, outcomes, training
from hazecast.schemas import FEATURES, HISTORY_COLUMNS, HISTORY_SCHEMA, MEASURES, WEATHER_VARIABLES

T0 = dt.datetime(2025, 7, 1)


def _history(spark, hours=60, cities=(0, 1, 100_000_000)):
    """Made-up hours; the last city has a single one, at the start."""
    rng = np.random.default_rng(3)
    rows = []
    for city in cities:
        for h in range(hours if city != cities[-1] else 1):
            t = T0 + dt.timedelta(hours=h)
            values = rng.uniform(0, 50, len(MEASURES)).round(1).tolist()
            rows.append((t, float(values[0] * (1 + city % 7) + 5), *values, t.weekday(), t.hour, t.month, city))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _ridge(rows: pd.DataFrame):
    x, y = rows[FEATURES].to_numpy(float), rows["us_aqi"].to_numpy(float)
    centred = x - x[0] - (x - x[0]).mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return lambda z: y.mean() + (z[FEATURES].to_numpy(float) - x[0] - (x - x[0]).mean(axis=0)) @ w


def test_location_models_match_numpy(spark, scratch):
    history = _history(spark)
    got = training.compare_location_models(history, scratch).toPandas().set_index("city")
    split = ordered_split(history).toPandas()
    assert set(got.index) == {0, 1}
    pooled = _ridge(split[split.split == "train"])
    for city, rows in split.groupby("city"):
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        if len(test):
            own, everyone = test.us_aqi - _ridge(train)(test), test.us_aqi - pooled(test)
            expected = [len(train), len(test), own.abs().mean(), (own**2).mean() ** 0.5, everyone.abs().mean(), (everyone**2).mean() ** 0.5]
            assert list(got.loc[city]) == pytest.approx(expected, rel=1e-5)
    saved = {r["city"]: r for r in spark.read.parquet(f"{scratch}/{models.RIDGE}ByCity").collect()}
    assert set(saved) == {0, 1, 100_000_000}  # also the city without test rows
    lone = saved[100_000_000]
    assert lone["train_rows"] == 1 and lone["weights"]["pm10"] == 0.0
    assert lone["weights"]["intercept"] == history.where("city = 100000000").first()["us_aqi"]


def test_daily_models_only_see_the_days_before(spark):
    history = _history(spark)
    first, last = dt.date(2025, 7, 1), dt.date(2025, 7, 3)
    got = outcomes.daily_models(history, first, last, days=1)
    assert set(got) == {dt.date(2025, 7, 2), dt.date(2025, 7, 3)}  # nothing was stored before the first
    rows = history.toPandas()
    for day, (n, weights) in got.items():
        own = rows[rows.time.dt.date == day - dt.timedelta(days=1)]
        mine = weights["intercept"] + own[FEATURES].to_numpy(float) @ np.array([weights[f] for f in FEATURES])
        assert n == len(own) and mine == pytest.approx(_ridge(own)(own), rel=1e-4)


def test_alert_outcomes(spark):
    def hour(day, city, aqi):
        return dt.datetime(2025, 7, day, 5), city, aqi

    observed = spark.createDataFrame([hour(1, 0, 10.0), hour(3, 0, 151.0), hour(4, 0, 150.0), hour(9, 1, float("nan"))],
                                     "time timestamp_ntz, city long, us_aqi double")
    alerts = [(1, 0, True), (2, 0, False), (4, 0, True), (5, 0, True), (9, 1, False), (1, 2, True)]
    alerts = spark.createDataFrame([(dt.date(2025, 7, d), c, a) for d, c, a in alerts], "as_of date, city long, alert boolean")
    got = {tuple(r) for r in outcomes.alert_outcomes(alerts, observed).collect()}
    assert got == {(0, 3, 1, 1, 1, 0), (1, 1, 0, 0, 0, 1)}  # the alerts of 5 July and of city 2 have no observed hours


def test_weather_repair_keeps_rows_and_is_repeatable(spark):
    history = _history(spark, 3)
    history = history.union(history.where("city = 0"))
    landed = [(0, T0, 1, 9, 1.0), (0, T0, 2, 4, 2.0), (0, T0, 2, 3, 3.0), (0, T0, 3, 9, None), (1, T0, 1, 1, None)]
    series = spark.createDataFrame(
        [(c, t, T0 + dt.timedelta(hours=f), r, 7.0, 7.0, 7.0, 7.0, v) for c, t, f, r, v in landed],
        f"city long, time timestamp_ntz, fetched_at timestamp, response_id long, {', '.join(f'{v} double' for v in WEATHER_VARIABLES)}")
    once = history_build.repaired_weather(history, series)
    rows = once.collect()
    assert len(rows) == history.count()
    mended = [r for r in rows if r["repaired"]]
    assert [(r["city"], r["time"], r[WEATHER_VARIABLES[-1]]) for r in mended] == [(0, T0, 2.0)] * 2
    again = history_build.repaired_weather(once.select(*HISTORY_COLUMNS), series)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    stored = sorted(map(tuple, history.where(f"not (city = 0 and time = timestamp_ntz'{T0}')").collect()))
    assert sorted(tuple(r)[:-1] for r in rows if not r["repaired"]) == stored


def test_history_starts_with_the_first_refresh(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = history_build.history_from_refreshes(spark, folder, "2025-07-15", "2025-07-17")
    hours = history_build.joined(spark, folder, modes=["refresh"])
    latest = {}
    for day in ("2025-07-15", "2025-07-16", "2025-07-17"):
        latest |= {(r["city"], r["time"]): tuple(r) for r in history_build.refresh_batch(hours, day).collect()}
    assert latest and sorted(map(tuple, got.select(*HISTORY_COLUMNS).collect())) == sorted(latest.values())
    assert history_build.history_from_refreshes(spark, folder, "2020-01-01", "2020-01-02").count() == 0


def test_retraining_backtest_starts_with_equal_errors(spark, data_dir, scratch):
    got = outcomes.retraining_backtest(spark, str(data_dir / "sf0.001"), "2025-07-15", "2025-07-18", scratch).toPandas()
    assert got.as_of.is_unique and (got.train_rows > 0).all() and (got.test_rows > 0).all()
    first = got[got.as_of == dt.date(2025, 7, 15)]
    assert np.allclose(first.retrained_rmse, first.frozen_rmse) and np.allclose(first.retrained_mae, first.frozen_mae)
    assert set(got.as_of) <= {r[0] for r in spark.read.parquet(f"{scratch}/{models.RIDGE}").select("as_of").collect()}
