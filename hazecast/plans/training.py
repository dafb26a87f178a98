"""Training and evaluating regressors of the AQI on the stored history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import sqltext
from hazecast.functions.bands import aqi_band
from hazecast.functions.scoring import INTERCEPT, linear_score, score_by_each, weighted_sum
from hazecast.operators import models
from hazecast.operators.split import ordered_split as split_rows
from hazecast.operators.split import split_sizes as count_splits
from hazecast.schemas import FEATURES, HISTORY_COLUMNS
from hazecast.session import shared_dir
from hazecast.sources import tables

RIDGE_ALPHA = 1.0
PREDICTION_KEYS = ["model", "version", "test_index", "city", "time", "actual", "predicted"]

# Reference SQL of the split and the stored-model evaluation (as DuckDB runs it).
_SPLIT_BASE = f"""
WITH c AS (SELECT * FROM aqi_history WHERE {sqltext.complete_history()}),
n AS (SELECT count(*) AS n, (count(*) * 4) // 5 AS cut FROM c),
o AS (SELECT row_number() OVER (ORDER BY {sqltext.split_order()}) - 1 AS row_index, c.* FROM c)
"""

ORDERED_SPLIT_SQL = _SPLIT_BASE + f"""
SELECT row_index::BIGINT AS row_index, CASE WHEN row_index < cut THEN 'train' ELSE 'test' END AS split,
       CASE WHEN row_index < cut THEN NULL ELSE row_index - cut END::BIGINT AS test_index,
       {", ".join(HISTORY_COLUMNS)}
FROM o, n
"""

SPLIT_SIZES_SQL = """
WITH c AS (SELECT * FROM aqi_history WHERE {complete}),
n AS (SELECT count(*) AS n, (count(*) * 4) // 5 AS cut FROM c)
SELECT 'train' AS split, cut::BIGINT AS rows FROM n UNION ALL SELECT 'test' AS split, (n - cut)::BIGINT FROM n
""".format(complete=sqltext.complete_history())

_STORED_PREDICTIONS = _SPLIT_BASE + f""",
t AS (SELECT o.*, row_index - cut AS test_index FROM o, n WHERE row_index >= cut),
p AS (SELECT model, version, {sqltext.weight_columns()} FROM model_weights GROUP BY model, version),
pred AS (SELECT p.model, p.version, t.test_index::BIGINT AS test_index, t.city, t.time, t.us_aqi AS actual,
                {sqltext.linear_score("t")} AS predicted
         FROM t CROSS JOIN p)
"""

HOLDOUT_COMPARISON_SQL = _STORED_PREDICTIONS + """
SELECT model, version, test_index, city, time, actual, predicted FROM pred
"""


def _metrics_sql(by: str) -> str:
    return f"""
, m AS (SELECT {by}, count(*) AS n, avg(abs(actual - predicted)) AS mae,
               sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
               sum((actual - predicted) * (actual - predicted)) AS sse, var_pop(actual) * count(*) AS sst
        FROM pred GROUP BY {by})
"""


STORED_MODEL_LEADERBOARD_SQL = _STORED_PREDICTIONS + _metrics_sql("model, version") + """
SELECT v.model, v.version, coalesce(n, 0)::BIGINT AS n, mae, rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 WHEN sse IS NOT NULL THEN 0.0 END AS r2,
       (row_number() OVER (ORDER BY rmse ASC NULLS LAST, v.model, v.version))::INTEGER AS rank
FROM (SELECT DISTINCT model, version FROM model_weights) v LEFT JOIN m USING (model, version)
"""

MODEL_RESIDUAL_BY_BAND_SQL = _STORED_PREDICTIONS + f"""
SELECT model, version, {sqltext.band_case("actual")} AS aqi_level, count(*) AS n, avg(actual - predicted) AS mean_residual,
       avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       max(abs(actual - predicted)) AS max_abs_residual
FROM pred GROUP BY model, version, aqi_level
"""

STORED_MODEL_CITY_ERRORS_SQL = _STORED_PREDICTIONS + _metrics_sql("model, version, city") + """
SELECT model, version, city, n::BIGINT AS n, mae, rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM m
"""


def _split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(tables.history(spark, root))


def ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """Complete stored rows in time order; the first 80% train, the rest test."""
    return _split(spark, root)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Training and test row counts of the ordered split."""
    return count_splits(_split(spark, root), spark)


def _train(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root).where(F.col("split") == "train")


def _test(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root).where(F.col("split") == "test")


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weights with an intercept (minimum norm when not unique)."""
    return models.weights_frame(spark, models.fit_linear(_train(spark, root), 0.0))


def fit_ridge(spark: SparkSession, root: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge weights, penalty ``alpha`` on the sum of squared errors, intercept unpenalised."""
    return models.weights_frame(spark, models.fit_linear(_train(spark, root), alpha))


def _tree_metrics(model, test: DataFrame) -> DataFrame:
    pred = models.tree_predictions(model, test).select(
        F.col("us_aqi").alias("actual"), F.col("prediction").alias("predicted"))
    return models.error_metrics(pred.withColumn("_all", F.lit(1)), ["_all"]).drop("_all", "n")


def model_root(spark: SparkSession) -> str:
    """Where fitted models are saved: a fresh folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/models/{uuid.uuid4().hex}"


def fit_forest(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Random forest of 100 trees; its depth and holdout errors. Saved as ``RandomForest``."""
    model = models.fit_forest(_train(spark, root))
    model.write().overwrite().save(f"{save_to or model_root(spark)}/{models.FOREST}")
    m = _tree_metrics(model, _test(spark, root))
    return m.select(F.lit(models.FOREST).alias("model"), F.lit(100).alias("trees"),
                    F.lit(models.deepest_tree(model)).alias("max_depth"), "mae", "rmse", "r2")


def fit_boosting(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Gradient-boosted trees, 100 stages; holdout errors. Saved as ``GradientBoosting``."""
    model = models.fit_boosting(_train(spark, root))
    model.write().overwrite().save(f"{save_to or model_root(spark)}/{models.BOOSTING}")
    m = _tree_metrics(model, _test(spark, root))
    return m.select(F.lit(models.BOOSTING).alias("model"), F.lit(100).alias("stages"), "mae", "rmse", "r2")


def stored_predictions(split: DataFrame, model_weights: DataFrame) -> DataFrame:
    """Every test row scored by every stored linear model version."""
    test = split.where(F.col("split") == "test").withColumnRenamed("us_aqi", "actual")
    return score_by_each(test, model_weights).select(*PREDICTION_KEYS)


def holdout_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Actual AQI of every test row beside each stored model's prediction."""
    return stored_predictions(_split(spark, root), tables.model_weights(spark, root))


def stored_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every stored model version ranked by holdout RMSE, with MAE and R2."""
    preds = stored_predictions(_split(spark, root), tables.model_weights(spark, root))
    versions = tables.model_weights(spark, root).select("model", "version").distinct()
    metrics = models.error_metrics(preds, ["model", "version"])
    full = versions.join(metrics, ["model", "version"], "left").select(
        "model", "version", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "rmse", "r2")
    return models.rank_by_rmse(full, ["model", "version"])


def stored_model_city_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each stored model version's holdout error per location."""
    preds = stored_predictions(_split(spark, root), tables.model_weights(spark, root))
    return models.error_metrics(preds, ["model", "version", "city"])


def model_residual_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Holdout residuals of each stored model per health band of the actual AQI; positive means scored too low."""
    off = F.col("actual") - F.col("predicted")
    return holdout_comparison(spark, root).groupBy("model", "version", aqi_band(F.col("actual")).alias("aqi_level")).agg(
        F.count("*").alias("n"), F.avg(off).alias("mean_residual"), F.avg(F.abs(off)).alias("mae"),
        F.sqrt(F.avg(off * off)).alias("rmse"), F.max(F.abs(off)).alias("max_abs_residual"))


def compare_location_models(history: DataFrame, save_to: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Holdout errors of a ridge model per location beside those of one model for all.

    All locations are fitted in one pass. Their models are saved under
    ``save_to`` by city code, also those of locations without test rows.
    """
    spark = history.sparkSession
    shared_dir(spark)
    split = split_rows(history).checkpoint(eager=True)
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    pooled = {} if train.isEmpty() else models.fit_linear(train, alpha)
    path = f"{save_to}/{models.RIDGE}ByCity"
    models.fit_linear_by(train, "city", alpha).write.mode("overwrite").parquet(path)
    own = {t: F.col("weights")[t] for t in [INTERCEPT, *FEATURES]}
    off = test.join(spark.read.parquet(path), "city").select(
        "city", "train_rows", (F.col("us_aqi") - weighted_sum(own)).alias("own"), (F.col("us_aqi") - linear_score(pooled)).alias("pooled"))
    return off.groupBy("city", "train_rows").agg(
        F.count("*").alias("test_rows"), F.avg(F.abs("own")).alias("own_mae"), F.sqrt(F.avg(F.col("own") ** 2)).alias("own_rmse"),
        F.avg(F.abs("pooled")).alias("pooled_mae"), F.sqrt(F.avg(F.col("pooled") ** 2)).alias("pooled_rmse"))


def location_models(spark: SparkSession, root: str) -> DataFrame:
    """A ridge model for every location, compared with the pooled one."""
    return compare_location_models(tables.history(spark, root), model_root(spark))


def compare_models(spark: SparkSession, history: DataFrame, save_to: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Fit the four regressors on one ordered split, save each, rank them by test RMSE.

    The split is checkpointed once so all four fits read the same rows. Linear
    models are saved as weight tables in the layout of the stored models; tree
    models as MLlib pipelines. Each model's test predictions are written to
    ``<save_to>/predictions``; the ranking is computed from them.
    """
    shared_dir(spark)
    split = split_rows(history).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select("test_index", "city", "time", "us_aqi", *FEATURES)
    linear = {models.LINEAR: models.fit_linear(train, 0.0), models.RIDGE: models.fit_linear(train, alpha)}
    for name, w in linear.items():
        models.save_linear(spark, w, f"{save_to}/{name}", name)
    forest = models.fit_forest(train)
    forest.write().overwrite().save(f"{save_to}/{models.FOREST}")
    boosting = models.fit_boosting(train)
    boosting.write().overwrite().save(f"{save_to}/{models.BOOSTING}")
    preds = [models.linear_predictions(test, w).withColumn("model", F.lit(n)) for n, w in linear.items()]
    preds += [models.tree_predictions(forest, test).withColumn("model", F.lit(models.FOREST)),
              models.tree_predictions(boosting, test).withColumn("model", F.lit(models.BOOSTING))]
    cols = ["model", "test_index", "city", "time", F.col("us_aqi").alias("actual"), F.col("prediction").alias("predicted")]
    all_preds = preds[0].select(*cols)
    for p in preds[1:]:
        all_preds = all_preds.unionByName(p.select(*cols))
    all_preds.write.mode("overwrite").parquet(f"{save_to}/predictions")
    written = spark.read.parquet(f"{save_to}/predictions")
    metrics = models.error_metrics(written, ["model"]).drop("n")
    return models.rank_by_rmse(metrics, ["model"]).select("model", "mae", "rmse", "r2", "rank")


def train_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Four regressors fitted on the ordered split, saved and ranked by test RMSE."""
    return compare_models(spark, tables.history(spark, root), model_root(spark))
