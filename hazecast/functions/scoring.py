"""Linear scores as column expressions.

A linear model here is its intercept and one weight per feature. Scoring is a
narrow projection ``b + sum(w_j * x_j)`` evaluated inside whole-stage codegen,
so it needs neither a vector column nor a Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.schemas import FEATURES, MEASURES

INTERCEPT = "intercept"


def linear_score(weights: dict[str, float], features: list[str] = FEATURES) -> Column:
    """``intercept + sum(weight * value)``; null when any feature is null or NaN.

    A missing input makes only that row's score null, so one gap cannot stop
    every location.
    """
    return weighted_sum({f: F.lit(float(weights.get(f, 0.0))) for f in [INTERCEPT, *features]}, features)


def weighted_sum(weights: dict[str, Column], features: list[str] = FEATURES) -> Column:
    """The linear score with a column for each weight, as when every row has its own model."""
    total = reduce(lambda a, b: a + b, [weights[f] * F.col(f).cast("double") for f in features], weights[INTERCEPT])
    nan_inputs = [F.isnan(F.col(f)) for f in features if f in MEASURES]
    missing = reduce(lambda a, b: a | b, nan_inputs, F.lit(False))
    return F.when(missing, F.lit(None).cast("double")).otherwise(total)


def score_by_each(df: DataFrame, model_weights: DataFrame, out: str = "predicted",
                  features: list[str] = FEATURES) -> DataFrame:
    """Each row scored by every stored linear model version: adds ``model``, ``version`` and ``out``.

    The weights become one row per version, which meets every row of ``df``, as
    the result holds every pair.
    """
    terms = [INTERCEPT, *features]
    wide = model_weights.groupBy("model", "version").pivot("feature", terms).agg(F.first("weight"))
    wide = wide.select("model", "version", F.struct(*(F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in terms)).alias("_w"))
    pairs = df.crossJoin(wide)
    return pairs.withColumn(out, weighted_sum({t: F.col("_w")[t] for t in terms}, features)).drop("_w")


def latest_weights(model_weights: DataFrame, model: str = "RidgeRegression") -> dict[str, float]:
    """Weights of the highest stored version of ``model``: one number per term."""
    own = model_weights.where(F.col("model") == model)
    version = own.agg(F.max("version")).first()[0]
    if version is None:
        raise ValueError(f"no stored weights for model {model!r}")
    return {r["feature"]: float(r["weight"]) for r in own.where(F.col("version") == version).select("feature", "weight").collect()}


def score(df: DataFrame, weights: dict[str, float], out: str = "predicted_us_aqi") -> DataFrame:
    """Append the linear score of each row."""
    return df.withColumn(out, linear_score(weights))
