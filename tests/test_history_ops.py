"""History profiles, upsert and refresh semantics against brute-force pandas versions."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from hazecast.operators import profile
from hazecast.plans.history_build import upsert
from hazecast.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, MEASURES

T0 = dt.datetime(2025, 7, 1)


def _panel_rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for city in (0, 1, 2):
        for h in range(60):
            if rnd.random() < 0.15:
                continue  # missing hours make gaps
            t = T0 + dt.timedelta(hours=h)
            row = [t, float(rnd.randint(10, 320))] + [round(rnd.random() * 100, 1) for _ in MEASURES] + [
                t.weekday(), t.hour, t.month, city]
            rows.append(tuple(row))
            if rnd.random() < 0.1:
                rows.append(tuple(row))  # identical repeat
            if rnd.random() < 0.05:
                other = list(row)
                other[1] += 7.0
                rows.append(tuple(other))  # conflicting repeat
    return rows


@pytest.fixture(scope="module")
def panel(spark):
    rows = _panel_rows()
    return spark.createDataFrame(rows, HISTORY_SCHEMA), pd.DataFrame(rows, columns=HISTORY_COLUMNS)


def test_coverage_matches_pandas(panel):
    df, pdf = panel
    got = {r["city"]: r.asDict() for r in profile.coverage(df).collect()}
    for city, g in pdf.groupby("city"):
        distinct = g["time"].nunique()
        span = int((g["time"].max() - g["time"].min()) / pd.Timedelta(hours=1)) + 1
        versions = g.groupby("time").apply(lambda x: len(x.drop_duplicates()), include_groups=False)
        assert got[city]["rows"] == len(g)
        assert got[city]["distinct_hours"] == distinct
        assert got[city]["missing_hours"] == span - distinct
        assert got[city]["repeated_rows"] == len(g) - distinct
        assert got[city]["conflicting_keys"] == int((versions > 1).sum())


def test_gaps_match_pandas(panel):
    df, pdf = panel
    got = sorted((r["city"], r["gap_start"], r["gap_end"], r["hours"]) for r in profile.gaps(df).collect())
    expected = []
    for city, g in pdf.groupby("city"):
        hours = sorted(set(g["time"]))
        for a, b in zip(hours, hours[1:]):
            n = int((b - a) / pd.Timedelta(hours=1)) - 1
            if n > 0:
                expected.append((city, a + dt.timedelta(hours=1), b - dt.timedelta(hours=1), n))
    assert got == sorted((c, a.to_pydatetime(), b.to_pydatetime(), n) for c, a, b, n in expected)


def test_duplicate_keys_match_pandas(panel):
    df, pdf = panel
    got = {(r["city"], r["time"]): (r["rows"], r["versions"], r["us_aqi_min"], r["us_aqi_max"])
           for r in profile.duplicate_keys(df).collect()}
    expected = {}
    for (city, t), g in pdf.groupby(["city", "time"]):
        if len(g) > 1:
            expected[(city, t.to_pydatetime())] = (len(g), len(g.drop_duplicates()), g.us_aqi.min(), g.us_aqi.max())
    assert got == expected


def test_percentiles_within_rank_error(panel):
    df, pdf = panel
    for r in profile.aqi_percentiles(df).collect():
        values = np.sort(pdf[pdf.city == r["city"]]["us_aqi"].to_numpy())
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_upsert_replaces_keys_and_keeps_the_rest(spark):
    cols = ", ".join(f"{c} double" for c in MEASURES)
    schema = f"time timestamp_ntz, us_aqi double, {cols}, dayofweek int, hour int, month int, city long"

    def row(h, city, aqi):
        return (T0 + dt.timedelta(hours=h), aqi, *[1.0] * len(MEASURES), 1, h, 7, city)

    history = spark.createDataFrame([row(0, 0, 10.0), row(0, 0, 10.0), row(1, 0, 11.0), row(0, 1, 12.0)], schema)
    batch = spark.createDataFrame([row(0, 0, 99.0), row(2, 0, 50.0), row(2, 0, 51.0)], schema)
    got = sorted((r["city"], r["hour"], r["us_aqi"]) for r in upsert(history, batch).collect())
    # Revised key replaced (both stored copies), new key added with both batch rows, other city untouched.
    assert got == [(0, 0, 99.0), (0, 1, 11.0), (0, 2, 50.0), (0, 2, 51.0), (1, 0, 12.0)]
    assert upsert(history, batch.limit(0)).count() == history.count()
    assert upsert(history.limit(0), batch).count() == batch.count()
    assert upsert(history, batch).columns == history.columns

