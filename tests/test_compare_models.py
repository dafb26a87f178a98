"""Training and comparing the four regressors on a small history the test builds."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.operators import models, trees
from hazecast.operators.split import ordered_split
from hazecast.plans.training import compare_models
from hazecast.schemas import HISTORY_SCHEMA, MEASURES


def _history(spark, seed=21, hours=120):
    rnd = random.Random(seed)
    rows = []
    t0 = dt.datetime(2025, 6, 1)
    for h in range(hours):
        t = t0 + dt.timedelta(hours=h)
        for city in (0, 1):
            vals = [round(rnd.uniform(0, 100), 1) for _ in MEASURES]
            label = 15 + 0.9 * vals[1] + 0.4 * vals[0] + 6 * city + (vals[2] > 50) * 20 + rnd.gauss(0, 3)
            rows.append((t, label, *vals, t.weekday(), t.hour, t.month, city))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_compare_models_ranks_four_models_and_saves_them(spark, scratch):
    history = _history(spark)
    board = {r["model"]: r for r in compare_models(spark, history, f"{scratch}/models").collect()}
    assert set(board) == {"LinearRegression", "RidgeRegression", "RandomForest", "GradientBoosting"}
    assert sorted(r["rank"] for r in board.values()) == [1, 2, 3, 4]
    split = ordered_split(history)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    for name, alpha in (("LinearRegression", 0.0), ("RidgeRegression", 1.0)):
        w = models.fit_linear(train, alpha)
        pred = models.linear_predictions(test, w).select(F.col("us_aqi").alias("actual"),
                                                         F.col("prediction").alias("predicted"))
        m = models.error_metrics(pred.withColumn("g", F.lit(1)), ["g"]).first()
        for metric in ("mae", "rmse", "r2"):
            assert board[name][metric] == pytest.approx(m[metric], rel=1e-6)
    mean = train.agg(F.avg("us_aqi")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("us_aqi") - mean) ** 2))).first()[0]
    assert board["RandomForest"]["rmse"] < baseline
    assert board["GradientBoosting"]["rmse"] < baseline
    saved = spark.read.parquet(f"{scratch}/models/predictions")
    assert saved.groupBy("model").count().count() == 4
    assert models.load_linear(spark, f"{scratch}/models/RidgeRegression")["intercept"] == pytest.approx(
        models.fit_linear(train, 1.0)["intercept"])


def test_a_boosting_stage_reads_its_rows_once_a_level_and_once_for_what_is_left(spark):
    train = _history(spark, hours=60).localCheckpoint()
    jobs = {}
    for stages in (2, 6):
        spark.sparkContext.setJobGroup(f"boosting {stages}", "")
        model = models.fit_boosting(train, stages=stages)
        jobs[stages] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting {stages}"))
        assert len(model.stages[-1].trees) == stages
    spark.sparkContext.setJobGroup("other", "")
    assert jobs[6] - jobs[2] <= 4 * (5 + 1)


def test_a_tree_splits_where_the_squared_error_falls_most_and_leaves_small_nodes_whole(spark):
    rows = [(float(i), float(i % 3), 50.0 if i < 30 else 10.0 + i % 3) for i in range(60)]
    df = spark.createDataFrame([*rows, (None, 0.0, 10.0)], "pm10 double, ozone double, us_aqi double")
    blocks, mean, cuts = trees.to_blocks(df, ["pm10", "ozone"], "us_aqi")
    for least, depth in ((2, 2), (62, 0)):
        tree, = trees.grow(blocks, [1], 2, lambda rng, n: np.ones(n, int), least)
        assert tree.depth() == depth
    tree, = trees.grow(blocks, [1], 1, lambda rng, n: np.ones(n, int))
    right = [r[2] for r in rows[30:]] + [10.0]  # a missing value goes with the largest
    assert tree.feature[0] == 0 and 29 < cuts[0][tree.cut[0]] < 30
    assert (tree.value + mean).tolist() == pytest.approx([50.0, sum(right) / len(right)])
