"""Forecast and report queries at sf0.01, checked by their laws and by pandas recomputation."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.functions.bands import BAND_LABELS
from hazecast.functions.scoring import latest_weights
from hazecast.plans import forecasting, ingest
from hazecast.schemas import FEATURES, MEASURES
from hazecast.sources import tables

AS_OF = dt.date(2025, 8, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def forecast(spark, folder):
    return forecasting.forecast_72h(spark, folder).toPandas()


def _band(x):
    if x is None or pd.isna(x):
        return None
    for upper, label in zip([50, 100, 150, 200, 300], BAND_LABELS):
        if x <= upper:
            return label
    return BAND_LABELS[-1]


def test_forecast_is_the_newest_usable_run_scored(spark, folder, forecast):
    assert not forecast.duplicated(["city", "time"]).any()
    start = pd.Timestamp(AS_OF)
    assert forecast.time.min() >= start and forecast.time.max() < start + pd.Timedelta(days=3)
    assert forecast.groupby("city").size().max() <= 72
    runs = ingest.run_feed_status(spark, folder).toPandas()
    status = tables.responses(spark, folder).select("run_id", "window_start").distinct().toPandas()
    runs = runs.merge(status, on="run_id")
    chosen = (runs[runs.usable & (runs["mode"] == "forecast") & (runs.window_start == AS_OF)]
              .sort_values(["fetched_at", "run_id"]).groupby("city").tail(1))
    joined = ingest.joined_feed_hours(spark, folder).where(F.col("run_id").isin(
        [int(r) for r in chosen.run_id])).toPandas()
    joined = joined[(joined.time >= start) & (joined.time < start + pd.Timedelta(days=3))]
    w = latest_weights(tables.model_weights(spark, folder))
    expected = w["intercept"] + sum(w[f] * joined[f].astype(float) for f in FEATURES)
    mine = forecast.set_index(["city", "time"]).predicted_us_aqi
    theirs = pd.Series(expected.values, index=pd.MultiIndex.from_frame(joined[["city", "time"]]))
    assert len(mine) == len(theirs)
    pd.testing.assert_series_equal(mine.sort_index(), theirs.sort_index(), check_names=False, rtol=1e-9)


def test_attributions_add_up_to_the_score(spark, folder, forecast):
    attr = forecasting.forecast_attributions(spark, folder).toPandas()
    total = attr.groupby(["city", "time"]).agg(phi=("phi", "sum"), base=("base_value", "first"))
    scores = forecast.dropna(subset=["predicted_us_aqi"]).set_index(["city", "time"]).predicted_us_aqi
    joined = total.join(scores)
    assert len(joined) == len(scores)
    assert ((joined.base + joined.phi - joined.predicted_us_aqi).abs() < 1e-6).all()
    assert (attr[attr.feature == "city"].phi == 0).all()
    assert (attr.groupby(["city", "time"]).size() == len(FEATURES)).all()
    ranking = forecasting.attribution_ranking(spark, folder).toPandas()
    for _, ranks in ranking.groupby("city")["rank"]:
        assert sorted(ranks) == list(range(1, len(FEATURES) + 1))
    assert (ranking[ranking.feature == "city"].mean_abs_phi == 0).all()


def test_report_table_headline_and_bands(spark, folder, forecast):
    table = forecasting.forecast_report_table(spark, folder).toPandas().set_index(["city", "time"]).sort_index()
    raw = forecast.set_index(["city", "time"]).sort_index()
    for c in MEASURES + ["predicted_us_aqi"]:
        assert ((table[c] - (raw[c] * 10).round() / 10).abs().fillna(0) < 1e-9).all()
    assert list(table.aqi_level) == [_band(x) for x in table.predicted_us_aqi]
    head = forecasting.forecast_headline_alert(spark, folder).toPandas().set_index("city").sort_index()
    last = raw.reset_index().sort_values("time").groupby("city").tail(1).set_index("city").sort_index()
    assert (head.last_time == last.time).all()
    assert (head.score == last.predicted_us_aqi).all()
    assert list(head.alert) == [bool(s > 150) for s in head.score]
    assert list(head.aqi_level) == [_band(s) for s in head.score]
    counts = forecasting.forecast_band_counts(spark, folder).toPandas()
    assert counts.hours.sum() == len(table)


def test_segments_intensity_and_alert_history(spark, folder, forecast):
    seg = forecasting.forecast_segments(spark, folder).toPandas()
    assert len(seg) == len(forecast) - forecast.city.nunique()
    assert (seg.next_time > seg.time).all()
    assert (seg.groupby("city").size() == forecast.groupby("city").size() - 1).all()
    inten = forecasting.forecast_intensity(spark, folder).toPandas()
    assert inten.intensity.dropna().between(0, 1).all()
    assert inten[inten.score.isna()].intensity.isna().all()
    assert (inten.groupby("city").intensity.max() == 1).all()
    history = forecasting.forecast_alert_history(spark, folder).toPandas()
    day = history[history.as_of == AS_OF].set_index("city").sort_index()
    head = forecasting.forecast_headline_alert(spark, folder).toPandas().set_index("city").sort_index()
    assert list(day.score) == list(head.score) and list(day.alert) == list(head.alert)
