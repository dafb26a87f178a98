"""Regressors of the AQI: exact linear fits, tree ensembles, evaluation.

Linear fits are one aggregation pass: the centred cross-products of the label
and the fifteen features, merged across partitions on the executors, so only
one small matrix reaches the driver, where the closed form is solved.
Ordinary least squares takes the minimum-norm solution, so a constant or
collinear feature gets the smallest weights that fit; ridge adds ``alpha`` to
the diagonal of the centred system, which leaves the intercept unpenalised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.scoring import INTERCEPT, latest_weights, linear_score
from hazecast.operators import trees
from hazecast.schemas import FEATURES, LABEL
from hazecast.session import shared_dir

LINEAR = "LinearRegression"
RIDGE = "RidgeRegression"
FOREST = "RandomForest"
BOOSTING = "GradientBoosting"
#: Boosting stages between two writes of the residuals.
REBASE = 10


def _merge_moments(a, b):
    """Combine two ``(n, mean, M2)`` summaries (Chan, Golub and LeVeque's parallel update)."""
    n_a, mean_a, m2_a = a
    n_b, mean_b, m2_b = b
    if n_a == 0:
        return b
    if n_b == 0:
        return a
    n = n_a + n_b
    delta = mean_b - mean_a
    return n, mean_a + delta * (n_b / n), m2_a + m2_b + np.outer(delta, delta) * (n_a * n_b / n)


def merged(summaries: Iterable[tuple]) -> tuple:
    """One summary of all rows that ``summaries`` describe."""
    return reduce(_merge_moments, summaries)


def unpacked(row) -> tuple:
    """The ``(n, mean, M2)`` summary held in a row of ``moments_by``."""
    return int(row["n"]), np.array(row["mean"]), np.array(row["m2"]).reshape(len(row["mean"]), -1)


def _packed(keyed: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Merges neighbouring summaries of the same key, so only one key is held at a time."""
    runs = ((key, merged(part for _, part in run)) for key, run in groupby(keyed, key=lambda x: x[0]))
    for some in batched(runs, 1000):
        yield pd.DataFrame({"key": [k for k, _ in some], "n": [t[0] for _, t in some], "mean": [t[1].tolist() for _, t in some],
                            "m2": [t[2].ravel().tolist() for _, t in some]})


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def parts():
        for pdf in batches:
            keys, values = pdf["key"].to_numpy(), pdf.drop(columns="key").to_numpy(dtype=float)
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    mean = values[a:b].mean(axis=0)
                    centred = values[a:b] - mean
                    yield keys[a], (b - a, mean, centred.T @ centred)
    return _packed(parts())


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _packed((row["key"], unpacked(row)) for pdf in batches for row in pdf.to_dict("records"))


def moments_by(rows: DataFrame, key: str, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Row count, means and centred cross-products of features and label for each value of ``key``.

    Every partition summarises its own rows, and only summaries are shuffled: a
    key with a large share of all rows costs one row per partition. Returns
    ``key``, ``n``, ``mean`` and ``m2``.
    """
    schema = f"key {dict(rows.dtypes)[key]}, n long, mean array<double>, m2 array<double>"
    typed = rows.select(F.col(key).alias("key"), *[F.col(c).cast("double").alias(c) for c in [*features, label]])
    parts = typed.sortWithinPartitions("key").mapInPandas(_summarise, schema)
    return parts.repartition("key").sortWithinPartitions("key").mapInPandas(_combine, schema)


def solve_moments(total: tuple, alpha: float = 0.0, features: list[str] = FEATURES) -> dict[str, float]:
    """Linear weights from a summary; a feature that is constant in its rows gets weight 0 with a penalty."""
    n, mean, m2 = total
    k = len(features)
    if alpha > 0:
        varies = np.diag(m2)[:k] > n * (1e-12 * np.abs(mean[:k])) ** 2
        m2 = m2 * np.outer(np.append(varies, True), np.append(varies, True))
    return solve_linear(float(mean[k]), mean[:k], m2[:k, :k], m2[:k, k], alpha, features)


def solve_linear(ybar: float, means: np.ndarray, sxx: np.ndarray, sxy: np.ndarray,
                 alpha: float = 0.0, features: list[str] = FEATURES) -> dict[str, float]:
    """Weights of the centred normal equations; minimum norm when ``alpha`` is 0.

    Which features are redundant is judged on columns of equal scale, so a
    feature with large values, such as a location's code, never hides another.
    """
    if alpha > 0:
        w = np.linalg.solve(sxx + alpha * np.eye(len(features)), sxy)
    else:
        scale = np.sqrt(np.diag(sxx))
        scale[scale == 0] = 1.0
        values, vectors = np.linalg.eigh(sxx / np.outer(scale, scale))
        kept = values > values.max() * len(features) * 1e-14
        w = vectors[:, kept] @ (vectors[:, kept].T @ (sxy / scale) / values[kept]) / scale
        if not kept.all():
            free = vectors[:, ~kept] / scale[:, None]  # directions that change no prediction
            w -= free @ np.linalg.lstsq(free, w, rcond=None)[0]
    weights = {f: float(v) for f, v in zip(features, w)}
    weights[INTERCEPT] = float(ybar - means @ w)
    return weights


def fit_linear(train: DataFrame, alpha: float = 0.0, features: list[str] = FEATURES) -> dict[str, float]:
    """Least squares (``alpha`` 0) or ridge with an unpenalised intercept."""
    total = moments_by(train.withColumn("_all", F.lit(0)), "_all", features).first()
    if total is None:
        raise ValueError("no training rows")
    return solve_moments(unpacked(total), alpha, features)


def fit_linear_by(train: DataFrame, key: str, alpha: float, features: list[str] = FEATURES) -> DataFrame:
    """A linear model for each value of ``key``: ``key``, ``train_rows`` and a struct ``weights`` of its terms."""
    terms = [INTERCEPT, *features]

    def solve(batches):
        for pdf in batches:
            fits = [solve_moments(unpacked(row), alpha, features) for row in pdf.to_dict("records")]
            yield pd.DataFrame({"key": pdf["key"], "n": pdf["n"], "w": [[fit[t] for t in terms] for fit in fits]})

    solved = moments_by(train, key, features).mapInPandas(solve, f"key {dict(train.dtypes)[key]}, n long, w array<double>")
    return solved.select(F.col("key").alias(key), F.col("n").alias("train_rows"),
                         F.struct(*[F.col("w")[i].alias(t) for i, t in enumerate(terms)]).alias("weights"))


def weights_frame(spark: SparkSession, weights: dict[str, float], features: list[str] = FEATURES) -> DataFrame:
    """``(term, weight)`` rows: the intercept first, then the features in order."""
    rows = [(INTERCEPT, weights[INTERCEPT])] + [(f, weights[f]) for f in features]
    return spark.createDataFrame(rows, "term string, weight double")


def save_linear(spark: SparkSession, weights: dict[str, float], path: str, name: str, version: int = 1) -> None:
    """Store a linear model as a weights table in the layout of the stored models, overwriting."""
    rows = [(name, version, t, float(weights[t])) for t in [INTERCEPT] + [f for f in weights if f != INTERCEPT]]
    (spark.createDataFrame(rows, "model string, version int, feature string, weight double")
     .write.mode("overwrite").parquet(path))


def load_linear(spark: SparkSession, path: str) -> dict[str, float]:
    """A linear model saved by ``save_linear``: ``{term: weight}``."""
    table = spark.read.parquet(path)
    return latest_weights(table, table.select("model").first()["model"])


def fit_forest(train: DataFrame, seed: int = 42, features: list[str] = FEATURES, count: int = 100) -> PipelineModel:
    """Bootstrap trees of depth at most 10 over all features; a node is split only if it holds ten rows."""
    shared_dir(train.sparkSession)
    blocks, mean, cuts = trees.to_blocks(train, features, LABEL)
    seeds = range(seed, seed + count)
    grown = [t for some in batched(seeds, trees.TREES_AT_ONCE) for t in trees.grow(blocks, some, 10, trees.bootstrap, 10)]
    blocks.unpersist()
    return PipelineModel([trees.TreeSum.of(grown, features, cuts, mean, 1 / count)])


def fit_boosting(train: DataFrame, seed: int = 42, learning_rate: float = 0.1,
                 features: list[str] = FEATURES, stages: int = 100) -> PipelineModel:
    """Trees of depth 5, each fitted to what the mean and the trees before it leave, on 80% of the rows.

    Every REBASE stages the residuals are written to the shared folder, so a
    lost executor costs at most that many stages.
    """
    shared_dir(train.sparkSession)
    blocks, mean, cuts = trees.to_blocks(train, features, LABEL)
    grown = trees.grow(blocks, [seed], 5, trees.four_fifths)
    for stage in range(1, stages):
        blocks = trees.without(blocks, grown[-1], learning_rate, stage % REBASE == 0)
        grown += trees.grow(blocks, [seed + stage], 5, trees.four_fifths)
    blocks.unpersist()
    return PipelineModel([trees.TreeSum.of(grown, features, cuts, mean, learning_rate)])


def tree_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction`` from a fitted forest or boosted pipeline."""
    return model.transform(df)


def linear_predictions(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    return df.withColumn("prediction", linear_score(weights))


def deepest_tree(model: PipelineModel) -> int:
    return max(t.depth() for t in model.stages[-1].trees)


def error_metrics(pred: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``n, mae, rmse, r2`` per group.

    ``r2 = 1 - SSE / SST`` about the group's own mean of the actual values; it
    may be negative. With ``SST = 0`` it is 1 for a perfect fit and 0 otherwise.
    With no rows the metrics are null.
    """
    err = F.col(actual) - F.col(predicted)
    agg = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(actual)) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
          .when(F.col("sse") == 0, F.lit(1.0)).when(F.col("sse").isNotNull(), F.lit(0.0)))
    return agg.select(*by, F.col("n").cast("long"), "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def rank_by_rmse(metrics: DataFrame, ties: list[str]) -> DataFrame:
    """``rank`` 1.. by rmse ascending (nulls last), ties by ``ties``; one row per model."""
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), *[F.col(c) for c in ties])
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))
