"""Correlations, histograms, the ordered split and the linear fits against NumPy."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.operators import models, stats
from hazecast.operators.split import ordered_split, split_sizes
from hazecast.schemas import FEATURES, HISTORY_COLUMNS, HISTORY_SCHEMA, MEASURES

T0 = dt.datetime(2025, 7, 1)


def test_pairwise_complete_correlation_and_constant_columns(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 2.0, 5.0), (0, 2.0, None, 5.0), (0, 3.0, 7.0, 5.0), (0, None, 1.0, 5.0), (0, 9.0, 4.0, 5.0),
         (1, 1.0, float("nan"), 2.0), (1, 2.0, 3.0, 3.0)],
        "city long, a double, b double, c double")
    got = {(r["city"], r["feature_a"], r["feature_b"]): r["corr"]
           for r in stats.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert set(got) == {(c, a, b) for c in (0, 1) for a, b in (("b", "a"), ("c", "a"), ("c", "b"))}
    assert got[(0, "b", "a")] == pytest.approx(0.127257, abs=1e-6)
    assert got[(0, "c", "a")] is None and got[(0, "c", "b")] is None  # constant column
    assert got[(1, "b", "a")] is None  # one complete row after NaN is dropped
    assert got[(1, "c", "a")] == pytest.approx(1.0)


def _numpy_bins(values, bins=30):
    values = np.asarray([v for v in values if v is not None and not np.isnan(v)])
    lo, hi = values.min(), values.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    return counts, edges


def test_histogram_matches_numpy(spark):
    rnd = random.Random(5)
    rows = [(0, 0.0, rnd.choice([0.1, 0.2, 0.3, 1.0, 2.9, 3.0]) * rnd.randint(1, 9)) for _ in range(200)]
    rows += [(1, 0.0, float(i)) for i in range(31)] + [(1, 0.0, None)]
    df = spark.createDataFrame(rows, "city long, z double, x double")
    got = stats.histogram(df, ["z", "x"]).collect()
    for city in (0, 1):
        for feature in ("z", "x"):
            counts, edges = _numpy_bins([r[1] if feature == "z" else r[2] for r in rows if r[0] == city])
            mine = sorted((r["bin"], r["count"], r["bin_start"]) for r in got
                          if r["city"] == city and r["feature"] == feature)
            assert [c for _, c, _ in mine] == list(counts)
            assert [s for _, _, s in mine] == pytest.approx(list(edges[:-1]))
    zeros = [r for r in got if r["city"] == 0 and r["feature"] == "z"]
    assert {r["bin"] for r in zeros if r["count"]} == {15}  # constant column spans value +- 0.5


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _random_history(seed=11, hours=40):
    rnd = random.Random(seed)
    rows = []
    for h in range(hours):
        t = T0 + dt.timedelta(hours=h)
        for city in (2, 0, 1):
            if rnd.random() < 0.1:
                continue
            vals = [round(rnd.uniform(0, 100), 1) for _ in MEASURES]
            label = 20 + 0.8 * vals[1] + 0.3 * vals[0] - 0.2 * vals[6] + city * 3 + rnd.gauss(0, 2)
            row = (t, label, *vals, t.weekday(), t.hour, t.month, city)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    return rows


def test_ordered_split_matches_a_sorted_frame(spark):
    rows = _random_history()
    rows.append((T0, float("nan"), *[1.0] * len(MEASURES), 1, 0, 7, 0))  # NaN label leaves the split
    split = ordered_split(_history(spark, rows)).orderBy("row_index").collect()
    pdf = pd.DataFrame(rows, columns=HISTORY_COLUMNS).dropna()
    order = ["time", "city", "us_aqi"] + FEATURES
    pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    cut = int(0.8 * n)
    assert [r["row_index"] for r in split] == list(range(n))
    assert [(r["time"], r["city"], r["us_aqi"]) for r in split] == [
        (t.to_pydatetime(), c, a) for t, c, a in zip(pdf.time, pdf.city, pdf.us_aqi)]
    assert [r["split"] for r in split] == ["train"] * cut + ["test"] * (n - cut)
    assert [r["test_index"] for r in split[cut:]] == list(range(n - cut))
    sizes = {r["split"]: r["rows"] for r in split_sizes(ordered_split(_history(spark, rows)), spark).collect()}
    assert sizes == {"train": cut, "test": n - cut}


def test_split_sizes_with_no_rows(spark):
    sizes = {r["split"]: r["rows"] for r in split_sizes(ordered_split(_history(spark, [])), spark).collect()}
    assert sizes == {"train": 0, "test": 0}


def _numpy_fit(rows, alpha):
    pdf = pd.DataFrame(rows, columns=HISTORY_COLUMNS)
    x = pdf[FEATURES].to_numpy(float)
    y = pdf["us_aqi"].to_numpy(float)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    if alpha > 0:
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    else:
        w = np.linalg.pinv(xc) @ yc
    return w, y.mean() - x.mean(axis=0) @ w


@pytest.mark.parametrize("alpha", [0.0, 1.0])
def test_linear_fits_match_numpy_closed_form(spark, alpha):
    rows = _random_history(hours=80)
    got = models.fit_linear(_history(spark, rows), alpha)
    w, b = _numpy_fit(rows, alpha)
    assert got["intercept"] == pytest.approx(b, rel=1e-6, abs=1e-6)
    for f, v in zip(FEATURES, w):
        assert got[f] == pytest.approx(v, rel=1e-6, abs=1e-7), f
    assert got["month"] == pytest.approx(0.0, abs=1e-9)  # constant column: minimum-norm weight


def test_one_feature_ridge_has_the_sql_closed_form(spark):
    df = spark.createDataFrame([(float(x), 3.0 * x + (x % 3)) for x in range(20)], "pm10 double, us_aqi double")
    w = models.fit_linear(df, 1.0, ["pm10"])
    sxy, sxx = df.agg(F.regr_sxy("us_aqi", "pm10"), F.regr_sxx("us_aqi", "pm10")).first()
    assert w["pm10"] == pytest.approx(sxy / (sxx + 1.0), rel=1e-9)


def test_error_metrics_edge_cases(spark):
    pred = spark.createDataFrame(
        [("perfect", 5.0, 5.0), ("perfect", 5.0, 5.0), ("off", 5.0, 6.0), ("off", 5.0, 4.0),
         ("mixed", 1.0, 2.0), ("mixed", 3.0, 3.0)], "model string, actual double, predicted double")
    got = {r["model"]: r for r in models.error_metrics(pred, ["model"]).collect()}
    assert got["perfect"]["r2"] == 1.0 and got["off"]["r2"] == 0.0
    assert got["off"]["mae"] == 1.0 and got["off"]["rmse"] == 1.0
    assert got["mixed"]["r2"] == pytest.approx(1 - 1.0 / 2.0)
    ranked = models.rank_by_rmse(models.error_metrics(pred, ["model"]), ["model"]).orderBy("rank").collect()
    assert [r["model"] for r in ranked] == ["perfect", "mixed", "off"]


def test_split_never_broadcasts_the_history(spark):
    rows = [(T0 + dt.timedelta(hours=i), float(i), *[1.0] * len(MEASURES), 0, 0, 7, 1) for i in range(50)]
    plan = ordered_split(spark.createDataFrame(rows, HISTORY_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [time" in plan and "BroadcastHashJoin [time#" not in plan.split("SortMergeJoin")[0]
