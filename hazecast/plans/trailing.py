"""A ridge model that also sees each pollutant's mean over the last 24 hours.

The index follows a day's pollution, not an hour's, so the means tell the model
what a single hour can't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.scoring import linear_score
from hazecast.functions.timecols import day_start
from hazecast.operators import models
from hazecast.operators.profile import trailing_means
from hazecast.operators.split import ordered_split
from hazecast.plans.forecasting import forecast_72h
from hazecast.plans.training import RIDGE_ALPHA, model_root
from hazecast.schemas import FEATURES, LABEL, POLLUTANTS, SCORE
from hazecast.session import shared_dir
from hazecast.sources import tables

TRAILING = "RidgeTrailing"
MEANS = [f"{c}_mean" for c in POLLUTANTS]


def split_with_means(history: DataFrame) -> DataFrame:
    """The chronological split with the trailing means of every row, stored once."""
    shared_dir(history.sparkSession)
    split = ordered_split(history).checkpoint()
    return split.join(trailing_means(split, POLLUTANTS), ["city", "time"]).checkpoint()


def fit_trailing(rows: DataFrame, save_to: str, alpha: float = RIDGE_ALPHA) -> dict[str, float]:
    """Fit the model on the training rows of ``split_with_means`` and save it under its name."""
    weights = models.fit_linear(rows.where("split = 'train'"), alpha, FEATURES + MEANS)
    models.save_linear(rows.sparkSession, weights, f"{save_to}/{TRAILING}", TRAILING)
    return weights


def compare_trailing(history: DataFrame, save_to: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Holdout errors of the ridge model with and without trailing means; no rows without training rows."""
    rows = split_with_means(history)
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    n = train.count()
    plain, trailing = (models.fit_linear(train, alpha), fit_trailing(rows, save_to, alpha)) if n else ({}, {})
    scores = {models.RIDGE: linear_score(plain), TRAILING: linear_score(trailing, FEATURES + MEANS)}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), x.alias("predicted")) for name, x in scores.items()]))
    pred = test.where(F.lit(n > 0)).select(F.col(LABEL).alias("actual"), each.alias("s")).select("actual", "s.*")
    return models.error_metrics(pred, ["model"]).select(
        "model", F.lit(n).cast("long").alias("train_rows"), F.col("n").alias("test_rows"), "mae", "rmse", "r2")


def trailing_mean_model(spark: SparkSession, root: str) -> DataFrame:
    """What trailing means add to the ridge model, judged on the holdout rows."""
    return compare_trailing(tables.history(spark, root), model_root(spark))


def trailing_mean_forecast(spark: SparkSession, root: str, as_of="2025-07-17", save_to: str | None = None) -> DataFrame:
    """The 72-hour forecast of ``as_of`` scored with trailing means.

    The means reach back into the stored history before ``as_of`` and run on over
    the forecast's own hours. The forecast is stored with all its inputs beside
    the saved model. A missing input makes that row's score null; without
    training rows every score is.
    """
    save_to = save_to or model_root(spark)
    rows = split_with_means(tables.history(spark, root))
    weights = None if rows.where("split = 'train'").isEmpty() else fit_trailing(rows, save_to)
    forecast = forecast_72h(spark, root, as_of).drop(SCORE).checkpoint()
    panel = ["city", "time", *POLLUTANTS]
    known = rows.where(F.col("time") < day_start(as_of)).select(*panel)
    means = trailing_means(known.unionByName(forecast.select(*panel)), POLLUTANTS)
    score = linear_score(weights, FEATURES + MEANS) if weights else F.lit(None).cast("double")
    path = f"{save_to}/{TRAILING}Forecast"
    forecast.join(means, ["city", "time"]).withColumn(SCORE, score).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("city", "time", *MEANS, SCORE)
