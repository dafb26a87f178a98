"""Trailing means and the drift of forecast inputs, recomputed with pandas and NumPy at sf0.01."""

import numpy as np
import pandas as pd
import pytest

from hazecast.operators import stats
from hazecast.operators.profile import trailing_means
from hazecast.plans import forecasting, outcomes, trailing, training
from hazecast.schemas import FEATURES, MEASURES, POLLUTANTS
from hazecast.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def plain_means(values: pd.DataFrame, at: pd.DataFrame) -> np.ndarray:
    day, out = pd.Timedelta(hours=24), []
    cities = {c: x for c, x in values.groupby("city")}
    for city, time in zip(at.city, at.time):
        own = cities[city]
        out.append(own[(own.time > time - day) & (own.time <= time)][POLLUTANTS].mean().to_numpy())
    return np.array(out, float)


def test_trailing_model_equals_a_closed_form(spark, folder, scratch):
    rows = training.ordered_split(spark, folder).toPandas()
    hours = rows[["city", "time"]].drop_duplicates()
    hours = hours.assign(**dict(zip(trailing.MEANS, plain_means(rows, hours).T)))
    rows = rows.merge(hours, on=["city", "time"])
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    found = {x.model: x for x in trailing.compare_trailing(tables.history(spark, folder), scratch).collect()}
    for model, names in (("RidgeRegression", FEATURES), ("RidgeTrailing", FEATURES + trailing.MEANS)):
        x, y = train[names].to_numpy(float), train.us_aqi.to_numpy(float)
        centred = x - x.mean(0)
        w = np.linalg.solve(centred.T @ centred + np.eye(len(names)), centred.T @ (y - y.mean()))
        off = test.us_aqi - (y.mean() + (test[names].to_numpy(float) - x.mean(0)) @ w)
        assert (found[model].train_rows, found[model].test_rows) == (len(train), len(test))
        assert (found[model].mae, found[model].rmse) == pytest.approx((off.abs().mean(), (off**2).mean() ** 0.5), rel=1e-6)
    assert spark.read.parquet(f"{scratch}/RidgeTrailing").count() == 1 + len(FEATURES) + 6
    assert trailing.compare_trailing(tables.history(spark, folder).limit(0), scratch).count() == 0


def test_trailing_forecast_means_reach_into_the_history(spark, folder):
    found = trailing.trailing_mean_forecast(spark, folder).toPandas().sort_values(["city", "time"])
    forecast = forecasting.forecast_72h(spark, folder, "2025-07-17").toPandas().sort_values(["city", "time"])
    history = training.ordered_split(spark, folder).toPandas()
    values = pd.concat([history[history.time < "2025-07-17"], forecast])[["city", "time", *POLLUTANTS]]
    assert len(found) == len(forecast) > 0
    np.testing.assert_allclose(found[trailing.MEANS].to_numpy(float), plain_means(values, forecast), rtol=1e-9)
    assert found.predicted_us_aqi.notna().any()


def test_trailing_means_leave_out_missing_values_and_the_hour_a_day_before(spark):
    rows = spark.sql("""SELECT 1L AS city, TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, h) AS time, v AS pm10
                        FROM VALUES (0, 100D), (1, 4D), (1, 6D), (24, double('NaN')), (25, 8D), (60, NULL) AS t(h, v)""")
    assert [x.pm10_mean for x in trailing_means(rows, ["pm10"]).orderBy("time").collect()] == [100, 110 / 3, 5, 8, None]


def plain_drift(stored, fresh):
    at = np.union1d(stored, fresh)
    shares = [np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (stored, fresh)]
    return len(stored), len(fresh), np.abs(shares[0] - shares[1]).max(), int(((fresh < stored.min()) | (fresh > stored.max())).sum())


def test_input_drift_equals_numpy(spark, folder):
    stored, fresh = tables.history(spark, folder).toPandas(), forecasting.forecast_archive(spark, folder).toPandas()
    found = {(x.city, x.measure): tuple(x)[2:] for x in outcomes.forecast_input_drift(spark, folder).collect()}
    want = {}
    for city in set(stored.city) & set(fresh.city):
        for measure in MEASURES:
            a, b = (x[x.city == city][measure].dropna().to_numpy(float) for x in (stored, fresh))
            if len(a) and len(b):
                want[city, measure] = plain_drift(a, b)
    assert found.keys() == want.keys() and len(want)
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_drift_of_odd_values(spark):
    inf = float("inf")
    sets = {1: ([1.0, 1.0], [1.0]), 2: ([1.0, 2.0], [3.0, 4.0]), 3: ([-inf, 0.0, 5.0], [0.0, inf]), 4: ([-0.0, 1.0], [0.0, 1.0])}
    old, new = (spark.createDataFrame([(c, v) for c, x in sets.items() for v in x[i]] + [(5 + i, 1.0), (1, None), (1, float("nan"))], "city long, pm10 double") for i in (0, 1))
    found = {x.city: tuple(x)[2:] for x in stats.distribution_drift(old, new, ["pm10"]).collect()}
    assert found == {c: pytest.approx(plain_drift(*map(np.array, x))) for c, x in sets.items()}
