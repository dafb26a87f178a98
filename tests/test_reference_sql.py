"""Queries against their reference SQL, run by DuckDB over the same tables at sf0.01."""

import datetime as dt
import math

import duckdb
import pytest

from hazecast.plans import forecasting, history_build, history_reports, ingest, outcomes, training

TABLES = ["locations", "responses", "weather_series", "aqi_history", "model_weights", "feed_plan", "forecast_updates"]

CASES = [
    ("history_coverage", history_reports.history_coverage, history_reports.HISTORY_COVERAGE_SQL),
    ("history_gaps", history_reports.history_gaps, history_reports.HISTORY_GAPS_SQL),
    ("history_duplicate_keys", history_reports.history_duplicate_keys, history_reports.HISTORY_DUPLICATE_KEYS_SQL),
    ("history_band_hours", history_reports.history_band_hours, history_reports.HISTORY_BAND_HOURS_SQL),
    ("city_feature_trend", history_reports.city_feature_trend, history_reports.CITY_FEATURE_TREND_SQL),
    ("score_history", history_reports.score_history, history_reports.SCORE_HISTORY_SQL),
    ("request_plan", ingest.request_plan, ingest.REQUEST_PLAN_SQL),
    ("air_payload_rows", ingest.air_payload_rows, ingest.AIR_PAYLOAD_ROWS_SQL),
    ("weather_payload_rows", ingest.weather_payload_rows, ingest.WEATHER_PAYLOAD_ROWS_SQL),
    ("weather_series_rows", ingest.weather_series_rows, ingest.WEATHER_SERIES_ROWS_SQL),
    ("joined_feed_hours", ingest.joined_feed_hours, ingest.JOINED_FEED_HOURS_SQL),
    ("backfill_history", history_build.backfill_history, history_build.BACKFILL_HISTORY_SQL),
    ("backfill_history_utc_clock", history_build.backfill_history_utc_clock,
     history_build.BACKFILL_HISTORY_UTC_CLOCK_SQL),
    ("refresh_history", history_build.refresh_history, history_build.REFRESH_HISTORY_SQL),
    ("response_quarantine", ingest.response_quarantine, ingest.RESPONSE_QUARANTINE_SQL),
    ("run_feed_status", ingest.run_feed_status, ingest.RUN_FEED_STATUS_SQL),
    ("forecast_72h", forecasting.forecast_72h, forecasting.FORECAST_72H_SQL),
    ("forecast_headline_alert", forecasting.forecast_headline_alert, forecasting.FORECAST_HEADLINE_ALERT_SQL),
    ("forecast_report_table", forecasting.forecast_report_table, forecasting.FORECAST_REPORT_TABLE_SQL),
    ("ordered_split", training.ordered_split, training.ORDERED_SPLIT_SQL),
    ("split_sizes", training.split_sizes, training.SPLIT_SIZES_SQL),
    ("holdout_comparison", training.holdout_comparison, training.HOLDOUT_COMPARISON_SQL),
    ("stored_model_leaderboard", training.stored_model_leaderboard, training.STORED_MODEL_LEADERBOARD_SQL),
    ("stored_model_city_errors", training.stored_model_city_errors, training.STORED_MODEL_CITY_ERRORS_SQL),
    ("forecast_hazard_windows", forecasting.forecast_hazard_windows, forecasting.FORECAST_HAZARD_WINDOWS_SQL),
    ("forecast_run_drift", outcomes.forecast_run_drift, outcomes.FORECAST_RUN_DRIFT_SQL),
    ("history_daily_profile", history_reports.history_daily_profile, history_reports.HISTORY_DAILY_PROFILE_SQL),
    ("model_residual_by_band", training.model_residual_by_band, training.MODEL_RESIDUAL_BY_BAND_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, con, name, query, sql):
    df = query(spark, folder)
    mine = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    theirs = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert cols == df.columns
    assert len(mine) == len(theirs)
    assert sorted(mine, key=_key) == sorted(theirs, key=_key)
