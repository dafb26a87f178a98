"""How forecasts, alerts and retrained models did against what followed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions import sqltext
from hazecast.functions.bands import aqi_band, hazard_alert
from hazecast.functions.scoring import INTERCEPT, latest_weights, linear_score, weighted_sum
from hazecast.functions.timecols import as_date, day_start, in_days, local_wall_clock, with_calendar
from hazecast.operators import models, stats
from hazecast.operators.feeds import complete, newest_per_key
from hazecast.plans.forecasting import HORIZON_DAYS, SCORING_MODEL, forecast_alert_history, forecast_archive, newest_forecasts
from hazecast.plans.history_build import BACKFILL_DAYS_BEFORE, complete_hours, history_after_refreshes
from hazecast.plans.training import RIDGE_ALPHA, model_root
from hazecast.plans.ingest import air_payload_rows
from hazecast.schemas import FEATURES, MEASURES, SCORE
from hazecast.session import shared_dir
from hazecast.sources import sinks, tables

# Reference SQL of the drift between successive forecast runs (as DuckDB runs it).
FORECAST_RUN_DRIFT_SQL = f"""
WITH latest AS (SELECT max(version) AS version FROM model_weights WHERE model = 'RidgeRegression'),
p AS (SELECT {sqltext.weight_columns()} FROM model_weights JOIN latest USING (version) WHERE model = 'RidgeRegression'),
u AS (SELECT DISTINCT f.*, isodow(time) - 1 AS dayofweek, hour(time) AS hour, month(time) AS month FROM forecast_updates f),
s AS (SELECT u.city, u.time, u.fetched_at, u.update_id, {sqltext.linear_score("u")} AS score
      FROM u JOIN locations l ON l.city_code = u.city, p WHERE u.fetched_at AT TIME ZONE l.tz <= u.time),
r AS (SELECT *, abs(score - lag(score) OVER (PARTITION BY city, time ORDER BY fetched_at, update_id)) AS step
      FROM s WHERE score IS NOT NULL AND NOT isnan(score))
SELECT city, time, count(*) AS runs, first(score ORDER BY fetched_at, update_id) AS first_score,
       last(score ORDER BY fetched_at, update_id) AS last_score,
       last(score ORDER BY fetched_at, update_id) - first(score ORDER BY fetched_at, update_id) AS drift,
       coalesce(sum(step), 0) AS movement, coalesce(max(step), 0) AS largest_step
FROM r GROUP BY city, time
"""


def run_drift(updates: DataFrame, locations: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per location and target hour: how far successive forecast runs moved the score.

    Copies of an update count once. Hours already past on the location's clock
    when they were fetched, and hours without a score, do not count.
    """
    zones = locations.select(F.col("city_code").alias("city"), "tz")
    fetched = local_wall_clock(F.ceil(F.unix_micros("fetched_at") / 1e6), F.col("tz"))
    scored = (
        with_calendar(updates.dropDuplicates(["city", "time", "update_id"]).join(zones, "city").where(fetched <= F.col("time")))
        .select("city", "time", "fetched_at", "update_id", linear_score(weights).alias("score"))
        .where(F.col("score").isNotNull())
    )
    before = F.lag("score").over(Window.partitionBy("city", "time").orderBy("fetched_at", "update_id"))
    run = F.struct("fetched_at", "update_id", "score")
    per_hour = scored.withColumn("step", F.abs(F.col("score") - before)).groupBy("city", "time").agg(
        F.count("*").alias("runs"), F.min(run)["score"].alias("first_score"), F.max(run)["score"].alias("last_score"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("movement"), F.coalesce(F.max("step"), F.lit(0.0)).alias("largest_step"))
    return per_hour.select("city", "time", "runs", "first_score", "last_score",
                           (F.col("last_score") - F.col("first_score")).alias("drift"), "movement", "largest_step")


def forecast_run_drift(spark: SparkSession, root: str, model: str = SCORING_MODEL) -> DataFrame:
    """How far the scored AQI of each location-hour moved as the hour approached."""
    return run_drift(tables.forecast_updates(spark, root), tables.locations(spark, root),
                     latest_weights(tables.model_weights(spark, root), model))


def skill_by_band(forecasts: DataFrame, air_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Error of scored forecasts per lead day and health band of the air that followed.

    An hour counts as forecast when it was still ahead on the location's clock at
    the fetch, and as observed in responses fetched after it, of which the newest
    decides. Forecasts without a score or an observation are left out; several
    runs of a day all count.
    """
    zones = locations.select(F.col("city_code").alias("city"), "tz")
    ahead = local_wall_clock(F.ceil(F.unix_micros("fetched_at") / 1e6), F.col("tz")) <= F.col("time")
    scored = forecasts.where(F.col(SCORE).isNotNull() & ~F.isnan(SCORE)).join(zones, "city").where(ahead)
    observed = air_rows.where(F.col("us_aqi").isNotNull()).join(zones, "city").where(~ahead)
    actual = newest_per_key(observed, ["city", "time"], ["fetched_at", "response_id"], ["us_aqi"]).select("city", "time", "us_aqi")
    residual = F.col("us_aqi") - F.col(SCORE)
    return (scored.join(actual, ["city", "time"])
            .groupBy(F.datediff(F.to_date("time"), "as_of").alias("lead_day"), aqi_band(F.col("us_aqi")).alias("aqi_level"))
            .agg(F.count("*").alias("n"), F.avg(residual).alias("mean_residual"), F.avg(F.abs(residual)).alias("mae"),
                 F.sqrt(F.avg(residual * residual)).alias("rmse")))


def forecast_skill_by_band(spark: SparkSession, root: str, model: str = SCORING_MODEL) -> DataFrame:
    """Whether bad air is foreseen: forecast error per lead day and health band of what followed."""
    return skill_by_band(forecast_archive(spark, root, model), air_payload_rows(spark, root), tables.locations(spark, root))


def alert_outcomes(alerts: DataFrame, observed: DataFrame) -> DataFrame:
    """Per location: how often its alerts came true, over the horizon that each alert covers.

    ``alerts`` holds ``as_of``, ``city`` and ``alert``; ``observed`` is an hourly
    history. Alerts without observed hours are left out. Hours are reduced to
    days first, so only one row per location and day meets the alerts.
    """
    days = observed.groupBy("city", F.to_date("time").alias("day")).agg(F.max(hazard_alert(F.col("us_aqi"))).alias("hazardous"))
    covered = F.explode(F.sequence("as_of", F.date_add("as_of", HORIZON_DAYS - 1))).alias("day")
    periods = (alerts.select("as_of", "city", "alert", covered).join(days, ["city", "day"])
               .groupBy("city", "as_of", "alert").agg(F.max("hazardous").alias("hazardous")))
    warned, came = F.col("alert"), F.col("hazardous")
    return periods.groupBy("city").agg(
        F.count("*").alias("forecasts"), F.count_if(warned & came).alias("hits"), F.count_if(warned & ~came).alias("false_alarms"),
        F.count_if(~warned & came).alias("misses"), F.count_if(~warned & ~came).alias("quiet"))


def hazard_alert_outcomes(spark: SparkSession, root: str, first="2025-07-15", last="2025-08-11") -> DataFrame:
    """Past hazard alerts checked against the air that followed, per location."""
    observed = history_after_refreshes(complete_hours(spark, root), first, as_date(last) + dt.timedelta(days=HORIZON_DAYS))
    return alert_outcomes(forecast_alert_history(spark, root, first, last), observed)


def daily_models(history: DataFrame, first: dt.date, last: dt.date, days: int = BACKFILL_DAYS_BEFORE,
                 alpha: float = RIDGE_ALPHA) -> dict[dt.date, tuple[int, dict[str, float]]]:
    """Training rows and ridge weights of each date, trained on the ``days`` days before it.

    The history is summarised once per day. Each date's model merges the
    summaries of its own days, of which the calendar bounds the number.
    """
    rows = history.where(in_days(F.col("time"), first - dt.timedelta(days=days), last)).withColumn("date", F.to_date("time"))
    by_day = {r["key"]: models.unpacked(r) for r in models.moments_by(rows, "date").collect()}
    found = {}
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        own = [m for date, m in sorted(by_day.items()) if day - dt.timedelta(days=days) <= date < day]
        if own:
            total = models.merged(own)
            found[day] = total[0], models.solve_moments(total, alpha)
    return found


def retraining_backtest(spark: SparkSession, root: str, first="2025-07-15", last="2025-08-13",
                        save_to: str | None = None) -> DataFrame:
    """Daily retraining against a model trained once, on each day's forecast.

    Each day's model only sees hours before its day. It is saved in a table
    partitioned by ``as_of``. The errors compare the scored forecasts with the
    history as it stands after all refreshes.
    """
    first, last = as_date(first), as_date(last)
    end = last + dt.timedelta(days=1)
    path = f"{shared_dir(spark)}/retraining_backtest/{uuid.uuid4().hex}"
    sinks.replace_history(history_after_refreshes(complete_hours(spark, root), first, end), path)
    history = sinks.read_history(spark, path).where(F.col("time") < day_start(end))
    fitted = daily_models(history, first, last)
    terms = [INTERCEPT, *FEATURES]
    rows = [(day, n, tuple(weights[t] for t in terms)) for day, (n, weights) in fitted.items()]
    schema = f"as_of date, train_rows long, weights struct<{', '.join(f'{t}: double' for t in terms)}>"
    models_path = f"{save_to or model_root(spark)}/{models.RIDGE}"
    spark.createDataFrame(rows, schema).write.mode("overwrite").partitionBy("as_of").parquet(models_path)
    daily = spark.read.schema(schema).parquet(models_path)
    forecasts = complete(newest_forecasts(spark, root, first, last), MEASURES)
    tests = forecasts.join(history.select("city", "time", F.col("us_aqi").alias("actual")), ["city", "time"]).join(F.broadcast(daily), "as_of")
    frozen = linear_score(fitted[first][1]) if first in fitted else F.lit(None).cast("double")
    off = tests.select("as_of", "train_rows", (F.col("actual") - weighted_sum({t: F.col("weights")[t] for t in terms})).alias("new"),
                       (F.col("actual") - frozen).alias("old"))
    return off.groupBy("as_of", "train_rows").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs("new")).alias("retrained_mae"), F.sqrt(F.avg(F.col("new") ** 2)).alias("retrained_rmse"),
        F.avg(F.abs("old")).alias("frozen_mae"), F.sqrt(F.avg(F.col("old") ** 2)).alias("frozen_rmse"))


def forecast_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each location's forecast inputs lie from the history that the models are trained on."""
    return stats.distribution_drift(tables.history(spark, root), forecast_archive(spark, root), MEASURES)
