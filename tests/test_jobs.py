"""Jobs that write: refresh and backfill of a stored history, the day replay,
forecast publication and archive, and model persistence."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from hazecast.operators import models
from hazecast.operators.feeds import Landing
from hazecast.plans import forecasting, history_build
from hazecast.schemas import FORECAST_COLUMNS, FORECAST_SCHEMA, HISTORY_COLUMNS
from hazecast.sources import sinks, tables



@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*HISTORY_COLUMNS).collect())


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_refresh_job_rewrites_only_touched_dates_and_is_repeatable(spark, folder, scratch):
    path = f"{scratch}/history"
    sinks.replace_history(tables.history(spark, folder), path)
    before = _files(path)
    args = (tables.responses(spark, folder), tables.weather_series(spark, folder), tables.locations(spark, folder))
    n = history_build.refresh_job(spark, *args, path, "2025-07-17", quarantine_path=f"{scratch}/quarantine")
    assert n > 0
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() == quarantined.select("source", "response_id").distinct().count()
    expected = _rows(history_build.refresh_history(spark, folder, "2025-07-17"))
    assert _rows(sinks.read_history(spark, path)) == expected
    after = _files(path)
    untouched = [p for p in before if "date=2025-07-16" not in p and "date=2025-07-17" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    history_build.refresh_job(spark, *args, path, "2025-07-17", quarantine_path=f"{scratch}/quarantine")
    assert _rows(sinks.read_history(spark, path)) == expected
    assert spark.read.parquet(f"{scratch}/quarantine").count() == quarantined.count()


def test_refresh_and_backfill_jobs_with_nothing_usable_write_nothing(spark, folder, scratch):
    path = f"{scratch}/history"
    sinks.replace_history(tables.history(spark, folder), path)
    before = _rows(sinks.read_history(spark, path))
    none = tables.responses(spark, folder).where(F.lit(False))
    args = (none, tables.weather_series(spark, folder), tables.locations(spark, folder))
    assert history_build.refresh_job(spark, *args, path, "2025-07-17") == 0
    assert history_build.backfill_job(spark, *args, path, "2025-07-15") == 0
    assert _rows(sinks.read_history(spark, path)) == before
    with pytest.raises(ValueError):
        history_build.backfill_utc_clock_job(spark, *args, path, "2025-07-15", history_path=path)


def test_day_replay_equals_a_fold_and_resumes(spark, folder, scratch):
    landing = Landing.read(spark, folder)
    args = (tables.responses(spark, folder), tables.weather_series(spark, folder), tables.locations(spark, folder))
    first = dt.date(2025, 7, 15)
    history_build.replay_days(spark, *args, scratch, first, first + dt.timedelta(days=1))
    history_build.replay_days(spark, *args, scratch, first, first + dt.timedelta(days=3))  # resumes
    hours = landing.joined()
    folded = history_build.backfill_rows(hours, first)
    for k in range(4):
        folded = history_build.upsert(folded, history_build.refresh_batch(hours, first + dt.timedelta(days=k)))
    assert _rows(sinks.read_history(spark, f"{scratch}/history")) == _rows(folded)
    assert _rows(history_build.history_after_refreshes(hours, first, first + dt.timedelta(days=3))) == _rows(folded)
    progress = spark.read.parquet(f"{scratch}/progress").groupBy("as_of", "step").count().collect()
    assert len(progress) == 5 and all(r["count"] == 1 for r in progress)  # backfill, then 4 refreshes
    final = sinks.read_history(spark, f"{scratch}/history")
    assert final.count() == final.select("time", "city").distinct().count()


def test_forecast_csv_round_trip_and_archive_replay(spark, folder, scratch):
    forecast = forecasting.forecast_72h(spark, folder)
    forecasting.publish_forecast(forecast, f"{scratch}/forecast.csv")
    back = sinks.read_forecast_csv(spark, f"{scratch}/forecast.csv", FORECAST_SCHEMA)
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    assert sorted(map(tuple, back.collect()), key=key) == sorted(
        map(tuple, forecast.select(*FORECAST_COLUMNS).collect()), key=key)
    rows = [(r["city"], r["time"]) for r in back.collect()]
    assert rows == sorted(rows)  # part files in order, rows ordered by city then time
    archive = forecasting.forecast_archive(spark, folder)
    n = forecasting.archive_forecasts(spark, archive, f"{scratch}/archive")
    assert n == archive.count()
    assert forecasting.archive_forecasts(spark, archive, f"{scratch}/archive") == 0
    assert spark.read.parquet(f"{scratch}/archive").count() == n


def test_tree_models_reload_and_score_the_same(spark, scratch):
    rows = [(float(i % 17), float(i % 5), float((i % 17) * 2 + (i % 5))) for i in range(200)]
    df = spark.createDataFrame(rows, "pm10 double, ozone double, us_aqi double")
    forest = models.fit_forest(df, features=["pm10", "ozone"])
    forest.write().overwrite().save(f"{scratch}/forest")
    again = PipelineModel.load(f"{scratch}/forest")
    a = models.tree_predictions(forest, df).select("prediction").collect()
    b = models.tree_predictions(again, df).select("prediction").collect()
    assert a == b
    boosted = models.fit_boosting(df, features=["pm10", "ozone"])
    boosted.save(f"{scratch}/boosted")
    reloaded = PipelineModel.load(f"{scratch}/boosted")
    p1 = [r[0] for r in models.tree_predictions(boosted, df).select("prediction").collect()]
    p2 = [r[0] for r in models.tree_predictions(reloaded, df).select("prediction").collect()]
    assert p1 == p2
    mean = sum(r[2] for r in rows) / len(rows)
    mse_mean = sum((r[2] - mean) ** 2 for r in rows) / len(rows)
    mse = sum((r[2] - p) ** 2 for r, p in zip(rows, p1)) / len(rows)
    assert mse < mse_mean



def test_history_csv_round_trip_and_missing_file(spark, folder, scratch):
    assert sinks.read_history_csv(spark, f"{scratch}/nothing_here").count() == 0
    stored = tables.history(spark, folder)
    sinks.write_history_csv(stored, f"{scratch}/history.csv")
    assert _rows(sinks.read_history_csv(spark, f"{scratch}/history.csv")) == _rows(stored)


def test_linear_model_save_and_load(spark, scratch):
    weights = {"intercept": 1.5, **{f: 0.1 * i for i, f in enumerate(models.FEATURES)}}
    models.save_linear(spark, weights, f"{scratch}/ridge", "RidgeRegression")
    assert models.load_linear(spark, f"{scratch}/ridge") == pytest.approx(weights)


def test_every_boosting_stage_adds_a_tenth_of_its_tree(spark):
    df = spark.createDataFrame([(float(i % 2), 100.0 * (i % 2)) for i in range(200)], "pm10 double, us_aqi double")
    for stages in (1, 3):
        model = models.fit_boosting(df, features=["pm10"], stages=stages)
        found = {r["pm10"]: r["prediction"] for r in models.tree_predictions(model, df).distinct().collect()}
        left = 50 * 0.9**stages  # a tree fits the two values exactly, so each stage removes a tenth
        assert found == pytest.approx({0.0: left, 1.0: 100 - left})
