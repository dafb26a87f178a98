"""Scoring the 72-hour forecast and everything the report derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import sqltext
from hazecast.functions.scoring import latest_weights, linear_score
from hazecast.functions.timecols import as_date, in_date_columns
from hazecast.operators import feeds, report, stats
from hazecast.operators.profile import long_form
from hazecast.plans import ingest
from hazecast.plans.history_build import complete_hours, newest_landed
from hazecast.schemas import CALENDAR, FORECAST_COLUMNS, MEASURES, SCORE
from hazecast.sources import landing as L
from hazecast.sources import tables
from hazecast.sources.sinks import table_exists, write_forecast_csv

SCORING_MODEL = "RidgeRegression"
HORIZON_DAYS = 3
# Forecast columns correlated per location: numeric, without city and month.
CORRELATED_COLUMNS = MEASURES + ["dayofweek", "hour", SCORE]
# Forecast input columns profiled per location.
PROFILED_COLUMNS = MEASURES + CALENDAR

_GOOD_AIR = "reason IS NULL AND source = 'responses' AND feed = 'air_quality'"
_GOOD_WEATHER = ("reason IS NULL AND ((source = 'responses' AND feed = 'weather' AND mode = 'forecast') "
                 "OR (source = 'weather_series' AND mode <> 'forecast'))")
_NO_NAN = " OR ".join(f"isnan({c})" for c in MEASURES)

# Reference SQL of the forecast of 2025-08-01 (as DuckDB runs it): per location the newest usable forecast
# run requested that day, its hours in the 72-hour horizon, scored with the newest ridge weights.
FORECAST_72H_SQL = ingest._CHECKED_SQL + f""",
runs AS (SELECT run_id, max(city) AS city, min(fetched_at) FILTER (WHERE {_GOOD_AIR}) AS fetched_at,
                min(window_start) FILTER (WHERE {_GOOD_AIR}) AS window_start,
                coalesce(max(mode) FILTER (WHERE source = 'responses' AND feed = 'air_quality'), max(mode)) AS mode,
                coalesce(bool_or({_GOOD_AIR}), false) AND coalesce(bool_or({_GOOD_WEATHER}), false) AS usable
         FROM checked GROUP BY run_id),
chosen AS (SELECT run_id FROM (
             SELECT run_id, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, run_id DESC) AS rn
             FROM runs WHERE usable AND mode = 'forecast' AND window_start = DATE '2025-08-01') WHERE rn = 1),
hours AS ({ingest.joined_hours_sql(window=True)}),
latest AS (SELECT max(version) AS version FROM model_weights WHERE model = 'RidgeRegression'),
p AS (SELECT {sqltext.weight_columns()} FROM model_weights JOIN latest USING (version)
      WHERE model = 'RidgeRegression'),
f AS (SELECT h.* FROM hours h JOIN chosen USING (run_id)
      WHERE h.time >= TIMESTAMP '2025-08-01 00:00:00' AND h.time < TIMESTAMP '2025-08-04 00:00:00')
SELECT {", ".join(f"f.{c}" for c in FORECAST_COLUMNS[:-1])},
       CASE WHEN {_NO_NAN} THEN NULL ELSE {sqltext.linear_score("f")} END AS predicted_us_aqi
FROM f, p
"""

# Reference SQL of the headline: the unrounded score at each location's last hour, its band and the alert.
FORECAST_HEADLINE_ALERT_SQL = f"""
WITH fc AS ({FORECAST_72H_SQL}),
last AS (SELECT city, max(time) AS last_time FROM fc GROUP BY city)
SELECT l.city, l.last_time, fc.predicted_us_aqi AS score, {sqltext.band_case("fc.predicted_us_aqi")} AS aqi_level,
       coalesce(fc.predicted_us_aqi > 150 AND NOT isnan(fc.predicted_us_aqi), false) AS alert
FROM last l JOIN fc ON fc.city = l.city AND fc.time = l.last_time
"""

# Reference SQL of the report table: half-even rounding to one decimal, band of the rounded score.
FORECAST_REPORT_TABLE_SQL = f"""
WITH fc AS ({FORECAST_72H_SQL}),
r AS (SELECT city, time, round_even(predicted_us_aqi * 10, 0) / 10 AS predicted_us_aqi,
             {", ".join(f"round_even({c} * 10, 0) / 10 AS {c}" for c in MEASURES)} FROM fc)
SELECT city, time, predicted_us_aqi, {sqltext.band_case("predicted_us_aqi")} AS aqi_level, {", ".join(MEASURES)}
FROM r
"""

# Reference SQL of the hazardous stretches: hours above the threshold, grouped where they follow one another.
FORECAST_HAZARD_WINDOWS_SQL = f"""
WITH fc AS ({FORECAST_72H_SQL}),
h AS (SELECT city, time, predicted_us_aqi AS score,
             time - to_hours(row_number() OVER (PARTITION BY city ORDER BY time)) AS stretch
      FROM fc WHERE predicted_us_aqi > 150 AND NOT isnan(predicted_us_aqi))
SELECT city, min(time) AS start_time, max(time) AS end_time, count(*) AS hours, max(score) AS peak_score,
       first(time ORDER BY score DESC, time) AS peak_time
FROM h GROUP BY city, stretch
"""


def usable_forecast_runs(landing: feeds.Landing) -> DataFrame:
    """Usable forecast runs with their city, air fetch time and air request window."""
    return landing.runs().where(F.col("usable") & (F.col("mode") == L.FORECAST)).select(
        "run_id", "city", "fetched_at", "window_start", "window_end")


def forecast_hours(landing: feeds.Landing) -> DataFrame:
    """Joined hours of every usable forecast run, label dropped."""
    return landing.joined().where(F.col("mode") == L.FORECAST).drop("us_aqi")


def newest_runs(runs: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the run with the newest air fetch (ties to the larger run)."""
    best = runs.groupBy(*by).agg(F.max(F.struct("fetched_at", "run_id")).alias("_b"))
    return best.select(*by, F.col("_b.run_id").alias("run_id"))


def newest_forecasts(spark: SparkSession, root: str, first, last, name: str | None = None) -> DataFrame:
    """Forecast rows of the newest usable run per location and request date in ``[first, last]``.

    ``as_of`` is the request date. Each run belongs to one request date, so
    every day is chosen and scored in the same plan, and only chosen runs are
    decoded. ``name`` restricts the scan to one location.
    """
    first_d, last_d = as_date(first), as_date(last)
    landing = feeds.Landing.read(spark, root, [L.FORECAST], first_d if first_d == last_d else None, name=name)
    runs = usable_forecast_runs(landing).where(
        F.col("window_start").between(F.lit(as_date(first)), F.lit(as_date(last))))
    chosen = newest_runs(runs, ["city", "window_start"]).select("run_id")
    rows = forecast_hours(landing.of_runs(chosen))
    horizon = in_date_columns(F.col("time"), F.col("window_start"), F.date_add(F.col("window_start"), HORIZON_DAYS))
    return rows.where(horizon).select(
        F.col("window_start").alias("as_of"), "run_id", "fetched_at", *FORECAST_COLUMNS[:-1])


def scored_forecasts(spark: SparkSession, root: str, first, last, model: str = SCORING_MODEL,
                     weights: dict[str, float] | None = None, name: str | None = None) -> DataFrame:
    """``newest_forecasts`` with their scores; ``weights`` overrides the newest stored version of ``model``."""
    weights = weights or latest_weights(tables.model_weights(spark, root), model)
    return newest_forecasts(spark, root, first, last, name).withColumn(SCORE, linear_score(weights))


def forecast_72h(spark: SparkSession, root: str, as_of="2025-08-01",
                 weights: dict[str, float] | None = None, name: str | None = None) -> DataFrame:
    """Each location's newest usable forecast of request date ``as_of``, scored with the ridge model."""
    return scored_forecasts(spark, root, as_of, as_of, weights=weights, name=name).select(*FORECAST_COLUMNS)


def forecast_archive(spark: SparkSession, root: str, model: str = SCORING_MODEL) -> DataFrame:
    """Every usable forecast run scored, newest or superseded."""
    weights = latest_weights(tables.model_weights(spark, root), model)
    rows = forecast_hours(feeds.Landing.read(spark, root, [L.FORECAST])).where(in_date_columns(F.col("time"), F.col("window_start"), F.col("window_end")))
    return rows.select("run_id", F.col("window_start").alias("as_of"), "fetched_at",
                       *FORECAST_COLUMNS[:-1]).withColumn(SCORE, linear_score(weights))


def forecast_attributions(spark: SparkSession, root: str, as_of="2025-08-01", model: str = SCORING_MODEL) -> DataFrame:
    """Per forecast row and feature, the attribution of the linear score."""
    weights = latest_weights(tables.model_weights(spark, root), model)
    return report.attributions(forecast_72h(spark, root, as_of), weights)


def attribution_ranking(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Each location's features ranked by mean absolute attribution."""
    return report.attribution_ranking(forecast_attributions(spark, root, as_of))


def forecast_report_table(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """The forecast table a reader sees: rounded values and the band of the rounded score."""
    return report.report_table(forecast_72h(spark, root, as_of))


def forecast_headline_alert(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Per location: the score at the end of the horizon, its band and the hazard alert."""
    return report.headline(forecast_72h(spark, root, as_of))


def forecast_city_view(spark: SparkSession, root: str, name: str = "Tavrishan", as_of="2025-08-01") -> DataFrame:
    """The forecast table of one location, chosen by exact name."""
    return report.report_table(forecast_72h(spark, root, as_of, name=name))


def forecast_band_colours(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Display colours of each forecast row's band."""
    return report.band_colours(forecast_report_table(spark, root, as_of))


def forecast_band_counts(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Forecast hours per location and band, as the table shows them."""
    return report.band_counts(forecast_report_table(spark, root, as_of))


def forecast_correlations(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Pearson correlation of every pair of forecast numeric columns per location."""
    return stats.correlation_pairs(forecast_72h(spark, root, as_of), CORRELATED_COLUMNS)


def forecast_feature_histogram(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Thirty equal-width bins of every forecast input column per location."""
    return stats.histogram(forecast_72h(spark, root, as_of), PROFILED_COLUMNS)


def forecast_feature_trend(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Long-form hourly series of every forecast column per location."""
    return long_form(forecast_72h(spark, root, as_of), ["city", "time"], PROFILED_COLUMNS + [SCORE])


def forecast_segments(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Each forecast hour paired with the next hour of the same location."""
    return report.segments(forecast_72h(spark, root, as_of))


def forecast_hazard_windows(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """When each location's air is forecast to be hazardous, and how bad it gets."""
    return report.hazard_windows(forecast_72h(spark, root, as_of))


def forecast_intensity(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Each location's forecast scores scaled to [0, 1]."""
    return report.intensity(forecast_72h(spark, root, as_of))


def forecast_alert_history(spark: SparkSession, root: str, first="2025-07-15", last="2025-08-14") -> DataFrame:
    """The daily headline and alert replayed for every location and request date."""
    rows = scored_forecasts(spark, root, first, last)
    return report.headline(rows, ["as_of", "city"]).select(
        "as_of", "city", "last_time", "score", "aqi_level", "alert")


def publish_forecast(df: DataFrame, path: str) -> None:
    """Replace the published forecast file (CSV, header, ordered by city then time)."""
    write_forecast_csv(df.select(*FORECAST_COLUMNS), path)


def archive_forecasts(spark: SparkSession, archive: DataFrame, path: str) -> int:
    """Append runs not yet archived, partitioned by ``as_of``; a replayed run changes nothing.

    Returns the number of rows appended.
    """
    if table_exists(spark, path):
        done = spark.read.parquet(path).select("run_id").distinct()
        archive = archive.join(done, "run_id", "left_anti")
    archive = archive.checkpoint(eager=True)
    n = archive.count()
    if n:
        archive.write.mode("append").partitionBy("as_of").parquet(path)
    return n



def forecast_skill(spark: SparkSession, root: str, model: str = SCORING_MODEL) -> DataFrame:
    """How good the scored forecasts were, per location and lead day.

    Every usable forecast run's score for an hour is compared with the newest
    landed AQI for that location-hour from backfill and refresh runs (the value
    the history keeps). Lead day 0 is the request date. Returns ``city``,
    ``lead_day``, ``n``, ``mae``, ``rmse`` and ``bias`` (mean of score minus
    observed). Hours without an observation or a score do not count.
    """
    weights = latest_weights(tables.model_weights(spark, root), model)
    landing = feeds.Landing.read(spark, root, [L.FORECAST])
    scored = (landing.joined().where(in_date_columns(F.col("time"), F.col("window_start"), F.col("window_end")))
              .select("city", "time", "window_start", linear_score(weights).alias("score")))
    observed = newest_landed(complete_hours(spark, root)).select("city", "time", F.col("us_aqi").alias("observed"))
    pairs = scored.join(observed, ["city", "time"]).where(F.col("score").isNotNull())
    err = F.col("score") - F.col("observed")
    return (pairs.withColumn("lead_day", F.datediff(F.to_date("time"), F.col("window_start")))
            .groupBy("city", "lead_day")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias"))
            .select("city", F.col("lead_day").cast("int"), F.col("n").cast("long"), "mae", "rmse", "bias"))
