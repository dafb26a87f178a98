"""The scheduled cycle: refresh the history, optionally retrain, forecast, explain, report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.scoring import latest_weights
from hazecast.operators import report
from hazecast.operators.feeds import Landing
from hazecast.operators.models import RIDGE, load_linear
from hazecast.plans import forecasting, history_build, training
from hazecast.session import shared_dir
from hazecast.sources import sinks, tables

def run_cycle(spark: SparkSession, root: str, work: str, as_of, retrain: bool = False,
              history_path: str | None = None) -> DataFrame:
    """One cycle for ``as_of`` over the tables in ``root``, writing under ``work``.

    1. Merge the newest refresh runs into the history at ``history_path``
       (seeded from the stored history when it does not exist yet); only the
       touched dates are rewritten.
    2. With ``retrain``, fit and compare the four regressors on the refreshed
       history and score with the new ridge weights; otherwise with the newest
       stored ridge weights.
    3. Score each location's newest 72-hour forecast and publish it as CSV.
    4. Write the attributions, the report table and the headlines.

    Returns one row per output written: ``step``, ``path`` and ``rows``.
    """
    history_path = history_path or f"{work}/history"
    if not sinks.history_exists(spark, history_path):
        sinks.replace_history(tables.history(spark, root), history_path)
    landing = Landing.read(spark, root, ["refresh"], history_build.day_before(as_of))
    batch_rows = history_build.apply_batch(spark, history_build.refresh_batch(landing.joined(), as_of), history_path)
    summary = [("refresh", history_path, batch_rows)]

    if retrain:
        models_path = f"{work}/models"
        board = training.compare_models(spark, sinks.read_history(spark, history_path), models_path)
        board.write.mode("overwrite").parquet(f"{work}/leaderboard")
        summary.append(("retrain", models_path, spark.read.parquet(f"{work}/leaderboard").count()))
        weights = load_linear(spark, f"{models_path}/{RIDGE}")
    else:
        weights = latest_weights(tables.model_weights(spark, root), RIDGE)

    forecast = forecasting.forecast_72h(spark, root, as_of, weights=weights)
    forecast.write.mode("overwrite").parquet(f"{work}/forecast_rows")
    published = spark.read.parquet(f"{work}/forecast_rows")
    forecasting.publish_forecast(published, f"{work}/forecast.csv")
    summary.append(("forecast", f"{work}/forecast.csv", published.count()))

    outputs = {
        "attributions": report.attributions(published, weights),
        "report_table": report.report_table(published),
        "headline": report.headline(published),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        summary.append((name, f"{work}/{name}", spark.read.parquet(f"{work}/{name}").count()))
    return spark.createDataFrame(summary, "step string, path string, rows long")

def daily_refresh_cycle(spark: SparkSession, root: str, as_of="2025-08-01", retrain: bool = False) -> DataFrame:
    """Run one cycle in a fresh folder under the shared checkpoint folder; its summary."""
    work = f"{shared_dir(spark)}/daily_refresh_cycle/{uuid.uuid4().hex}"
    return run_cycle(spark, root, work, as_of, retrain)
