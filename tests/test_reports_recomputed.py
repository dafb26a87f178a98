"""Reports recomputed with pandas from the rows that they summarise, at sf0.01."""

import numpy as np
import pandas as pd
import pytest

from hazecast.functions.bands import AQI_BANDS
from hazecast.plans import cycle, forecasting, history_build, ingest, outcomes
from hazecast.schemas import ALL_MEASURES, FEATURES
from hazecast.sources import tables

KEY = ["city", "time"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Landed hours, runs and stored tables as pandas frames."""
    windows = tables.responses(spark, folder).where("feed = 'air_quality'").select("run_id", "window_start", "window_end").distinct().toPandas()
    windows = windows.assign(window_start=pd.to_datetime(windows.window_start), window_end=pd.to_datetime(windows.window_end))
    frames = {f.__name__: f(spark, folder).toPandas() for f in (
        ingest.air_payload_rows, ingest.weather_payload_rows, ingest.weather_series_rows, ingest.joined_feed_hours, ingest.run_feed_status,
        forecasting.forecast_72h, forecasting.forecast_archive, forecasting.forecast_report_table)}
    frames["joined"] = frames["joined_feed_hours"].merge(windows, on="run_id")
    frames["stored"] = tables.history(spark, folder).toPandas()
    frames["locations"] = tables.locations(spark, folder).toPandas()
    return frames


def newest_landed(rows):
    """Each location-hour's value from its newest complete backfill or refresh run."""
    joined = rows["joined"]
    own = joined[joined["mode"].isin(["backfill", "refresh"]) & (joined.time >= joined.window_start) & (joined.time < joined.window_end)]
    return own.dropna(subset=ALL_MEASURES).sort_values(["fetched_at", "run_id"]).groupby(KEY).tail(1)[[*KEY, "us_aqi"]]


def test_join_coverage(spark, folder, rows):
    found = ingest.join_coverage(spark, folder).toPandas().set_index("run_id").sort_index()
    runs, json, series = rows["run_feed_status"], rows["weather_payload_rows"], rows["weather_series_rows"]
    assert set(found.index) == set(runs[runs.usable].run_id)
    weather = pd.concat([json[json["mode"] == "forecast"], series[series["mode"] != "forecast"]])
    for name, frame in {"air_hours": rows["air_payload_rows"], "weather_hours": weather, "joined_hours": rows["joined"],
                        "complete_hours": rows["joined"].dropna(subset=ALL_MEASURES)}.items():
        assert list(found[name]) == list(frame.groupby("run_id").size().reindex(found.index).fillna(0))


def test_aqi_revisions(spark, folder, rows):
    found = ingest.aqi_revisions(spark, folder).toPandas().set_index(KEY).sort_index()
    air = rows["air_payload_rows"].dropna(subset=["us_aqi"])
    first = air.sort_values(["fetched_at", "response_id"], ascending=[True, False]).groupby(KEY).first()
    last = air.sort_values(["fetched_at", "response_id"]).groupby(KEY).last()
    assert (found.first_value == first.us_aqi).all() and (found.last_value == last.us_aqi).all()
    assert (found.last_fetched_at == last.fetched_at).all() and (found.changed == (first.us_aqi != last.us_aqi)).all()
    assert (found.responses == air.groupby(KEY).response_id.nunique()).all() and (found.distinct_values == air.groupby(KEY).us_aqi.nunique()).all()


def test_location_freshness(spark, folder, rows):
    found = ingest.location_freshness(spark, folder).toPandas().set_index("city").sort_index()
    runs = rows["run_feed_status"]
    assert set(found.index) == set(rows["locations"].city_code)
    assert list(found.failed_runs) == list(runs[~runs.usable].groupby("city").size().reindex(found.index).fillna(0))
    for mode in ("backfill", "refresh", "forecast"):
        newest = runs[runs.usable & (runs["mode"] == mode)].groupby("city").fetched_at.max().reindex(found.index)
        assert found[f"last_{mode}"].equals(newest.rename(f"last_{mode}").astype(found[f"last_{mode}"].dtype))


def test_history_overlap_counts(spark, folder, rows):
    found = history_build.history_overlap_counts(spark, folder).toPandas().set_index("city").sort_index()
    joined, stored = rows["joined"], rows["stored"]
    start, end = pd.Timestamp("2025-07-16"), pd.Timestamp("2025-07-18")
    own = joined[(joined["mode"] == "refresh") & (joined.window_start == start) & (joined.time >= start) & (joined.time < end)]
    batch = own.dropna(subset=ALL_MEASURES)[KEY].drop_duplicates()
    replaced = stored.merge(batch, on=KEY)
    new = batch.merge(stored[KEY].drop_duplicates(), on=KEY, how="left", indicator=True).query("_merge == 'left_only'")
    for name, frame in {"stored_rows": stored, "replaced_rows": replaced, "batch_rows": batch, "new_keys": new,
                        "result_rows": history_build.refresh_history(spark, folder).select("city").toPandas()}.items():
        assert list(found[name]) == list(frame.groupby("city").size().reindex(found.index).fillna(0)), name


def test_history_revision_diff(spark, folder, rows):
    found = history_build.history_revision_diff(spark, folder).toPandas().set_index("city").sort_index()
    both = rows["stored"][[*KEY, "us_aqi"]].merge(newest_landed(rows), on=KEY, suffixes=("", "_new"))
    both["off"] = (both.us_aqi - both.us_aqi_new).abs()
    by_hour = both.groupby(KEY).off.max().reset_index().groupby("city").off
    assert list(found.overlap_keys) == list(by_hour.size()) and list(found.changed_keys) == list(by_hour.apply(lambda x: (x > 0).sum()))
    assert list(found.max_abs_aqi_change) == list(by_hour.max())


def test_forecast_views(spark, folder, rows):
    table, forecast = rows["forecast_report_table"], rows["forecast_72h"]
    code = rows["locations"].set_index("name").city_code["Tavrishan"]
    view = forecasting.forecast_city_view(spark, folder).toPandas()
    pd.testing.assert_frame_equal(view.sort_values("time", ignore_index=True), table[table.city == code].sort_values("time", ignore_index=True))
    colours = {label: (back, text) for _, label, back, text in AQI_BANDS}
    shown = forecasting.forecast_band_colours(spark, folder).toPandas()
    assert len(shown) == len(table)
    assert all((x.background, x.text_colour) == colours.get(x.aqi_level, (None, None)) for x in shown.itertuples())
    trend = forecasting.forecast_feature_trend(spark, folder).toPandas()
    long = forecast.melt(KEY, forecasting.PROFILED_COLUMNS + ["predicted_us_aqi"])
    name, value = trend.columns[2:4]
    both = trend.merge(long, left_on=[*KEY, name], right_on=[*KEY, "variable"], suffixes=("", "_own"))
    assert len(both) == len(trend) == len(long)
    own = both["value_own"] if "value_own" in both else both["value"]
    assert np.allclose(both[value].astype(float), own.astype(float), equal_nan=True)


def test_forecast_statistics(spark, folder, rows):
    forecast = rows["forecast_72h"]
    found = forecasting.forecast_correlations(spark, folder).toPandas().set_index(["city", "feature_a", "feature_b"])["corr"]
    with np.errstate(all="ignore"):
        own = {city: x[forecasting.CORRELATED_COLUMNS].astype(float).corr() for city, x in forecast.groupby("city")}
    for (city, a, b), value in found.items():
        assert a > b and (pd.isna(value) or abs(value - own[city].loc[a, b]) < 1e-9)
    bins = forecasting.forecast_feature_histogram(spark, folder).toPandas().sort_values("bin")
    assert bins.groupby(["city", "feature"]).ngroups * 30 == len(bins)
    for (city, feature), x in bins.groupby(["city", "feature"]):
        values = forecast[forecast.city == city][feature].dropna().astype(float)
        place = np.clip(np.searchsorted(x.bin_start, values, "right") - 1, 0, 29)
        assert list(x["count"]) == list(np.bincount(place, minlength=30)), (city, feature)


def test_forecast_skill(spark, folder, rows):
    found = forecasting.forecast_skill(spark, folder).toPandas().set_index(["city", "lead_day"]).sort_index()
    pairs = rows["forecast_archive"].dropna(subset=["predicted_us_aqi"]).merge(newest_landed(rows), on=KEY)
    pairs["lead_day"] = (pairs.time.dt.normalize() - pd.to_datetime(pairs.as_of)).dt.days
    off = (pairs.predicted_us_aqi - pairs.us_aqi).groupby([pairs.city, pairs.lead_day])
    assert list(found.n) == list(off.size())
    assert np.allclose(found.bias, off.mean()) and np.allclose(found.mae, off.apply(lambda x: x.abs().mean()))
    assert np.allclose(found.rmse, off.apply(lambda x: (x**2).mean() ** 0.5))


def test_forecast_skill_by_band(spark, folder, rows):
    found = outcomes.forecast_skill_by_band(spark, folder).toPandas().set_index(["lead_day", "aqi_level"]).sort_index()
    zones = rows["locations"].set_index("city_code").tz

    def with_local_fetch(frame):
        local = [x.tz_localize("UTC").tz_convert(zones[city]).tz_localize(None) for x, city in zip(frame.fetched_at, frame.city)]
        return frame.assign(local=local)

    ahead = with_local_fetch(rows["forecast_archive"].dropna(subset=["predicted_us_aqi"])).query("local <= time")
    after = with_local_fetch(rows["air_payload_rows"].dropna(subset=["us_aqi"])).query("local > time")
    actual = after.sort_values(["fetched_at", "response_id"]).groupby(KEY).tail(1)[[*KEY, "us_aqi"]]
    pairs = ahead.merge(actual, on=KEY)
    pairs["lead_day"] = (pairs.time.dt.normalize() - pd.to_datetime(pairs.as_of)).dt.days
    pairs["aqi_level"] = [next(label for upper, label, _, _ in AQI_BANDS if upper is None or x <= upper) for x in pairs.us_aqi]
    off = (pairs.us_aqi - pairs.predicted_us_aqi).groupby([pairs.lead_day, pairs.aqi_level])
    assert list(found.n) == list(off.size()) and len(found) > 2
    assert np.allclose(found.mean_residual, off.mean()) and np.allclose(found.mae, off.apply(lambda x: x.abs().mean()))
    assert np.allclose(found.rmse, off.apply(lambda x: (x**2).mean() ** 0.5))


def test_daily_refresh_cycle(spark, folder, rows):
    found = cycle.daily_refresh_cycle(spark, folder).toPandas().set_index("step")["rows"]
    forecast = rows["forecast_72h"]
    hours, scored = len(forecast), forecast.predicted_us_aqi.notna().sum()
    assert dict(found.drop("refresh")) == {"forecast": hours, "report_table": hours, "attributions": scored * len(FEATURES), "headline": forecast.city.nunique()}
    joined, start = rows["joined"], pd.Timestamp("2025-07-31")
    own = joined[(joined["mode"] == "refresh") & (joined.window_start == start) & (joined.time >= start) & (joined.time < start + pd.Timedelta(days=2))]
    assert found["refresh"] == len(own.dropna(subset=ALL_MEASURES)[KEY].drop_duplicates())
