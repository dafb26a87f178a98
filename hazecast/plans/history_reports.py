"""Reports over the stored hourly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import sqltext
from hazecast.functions.scoring import latest_weights, linear_score
from hazecast.operators import feeds, profile, stats
from hazecast.schemas import ALL_MEASURES, CALENDAR, HISTORY_COLUMNS, SCORE
from hazecast.sources import tables

# Numeric stored columns other than city and month (month is constant over a
# short history and city is an identifier).
CORRELATED_COLUMNS = ALL_MEASURES + ["dayofweek", "hour"]
# Every stored column but time and city.
PROFILED_COLUMNS = ALL_MEASURES + CALENDAR
MAX_SHIFT_HOURS = 14

_ALL = ", ".join(HISTORY_COLUMNS)

# Reference SQL of the history reports (standard SQL, as DuckDB runs it).
HISTORY_DAILY_PROFILE_SQL = """
WITH r AS (SELECT city, time, time::DATE AS date, CASE WHEN NOT isnan(us_aqi) THEN us_aqi END AS value FROM aqi_history)
SELECT city, date, count(*) AS rows, count(DISTINCT time) AS hours, avg(value) AS mean_aqi, max(value) AS peak_aqi,
       first(time ORDER BY value DESC, time) FILTER (WHERE value IS NOT NULL) AS peak_time
FROM r GROUP BY city, date
"""

HISTORY_COVERAGE_SQL = f"""
WITH per_key AS (SELECT city, time, count(*) AS n FROM aqi_history GROUP BY city, time),
versions AS (SELECT city, time, count(*) AS v FROM (SELECT DISTINCT {_ALL} FROM aqi_history) GROUP BY city, time)
SELECT city, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_hours, min(time) AS first_time,
       max(time) AS last_time, (date_diff('hour', min(time), max(time)) + 1 - count(*))::BIGINT AS missing_hours,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE v > 1)::BIGINT AS conflicting_keys
FROM per_key JOIN versions USING (city, time) GROUP BY city
"""

HISTORY_GAPS_SQL = """
WITH hours AS (SELECT DISTINCT city, time FROM aqi_history),
nxt AS (SELECT city, time, lead(time) OVER (PARTITION BY city ORDER BY time) AS next_time FROM hours)
SELECT city, time + INTERVAL 1 HOUR AS gap_start, next_time - INTERVAL 1 HOUR AS gap_end,
       (date_diff('hour', time, next_time) - 1)::BIGINT AS hours
FROM nxt WHERE date_diff('hour', time, next_time) > 1
"""

HISTORY_DUPLICATE_KEYS_SQL = f"""
WITH k AS (SELECT city, time, count(*) AS rows, min(us_aqi) AS us_aqi_min, max(us_aqi) AS us_aqi_max
           FROM aqi_history GROUP BY city, time HAVING count(*) > 1),
v AS (SELECT city, time, count(*) AS versions FROM (SELECT DISTINCT {_ALL} FROM aqi_history) GROUP BY city, time)
SELECT city, time, rows::BIGINT AS rows, versions::BIGINT AS versions, us_aqi_min, us_aqi_max
FROM k JOIN v USING (city, time)
"""

HISTORY_BAND_HOURS_SQL = f"""
SELECT city, month, {sqltext.band_case("us_aqi")} AS aqi_level, count(*)::BIGINT AS hours
FROM aqi_history GROUP BY ALL
"""

CITY_FEATURE_TREND_SQL = f"""
WITH chosen AS (
  SELECT h.time, {", ".join(f"CAST(h.{c} AS DOUBLE) AS {c}" for c in ALL_MEASURES + CALENDAR)}
  FROM aqi_history h JOIN locations l ON h.city = l.city_code WHERE l.name = 'Tavrishan')
SELECT time, feature, value FROM (UNPIVOT chosen ON {", ".join(ALL_MEASURES + CALENDAR)} INTO NAME feature VALUE value)
"""

SCORE_HISTORY_SQL = f"""
WITH latest AS (SELECT max(version) AS version FROM model_weights WHERE model = 'RidgeRegression'),
p AS (SELECT {sqltext.weight_columns()} FROM model_weights JOIN latest USING (version)
      WHERE model = 'RidgeRegression')
SELECT {", ".join(f"h.{c}" for c in HISTORY_COLUMNS)}, {sqltext.linear_score("h")} AS predicted_us_aqi,
       h.us_aqi - ({sqltext.linear_score("h")}) AS residual
FROM aqi_history h, p
"""


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location: extent, missing hours and repeated or conflicting keys."""
    return profile.coverage(tables.history(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every run of consecutive missing hours inside each location's history."""
    return profile.gaps(tables.history(spark, root))


def history_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Location-hours stored more than once, and how far their versions disagree."""
    return profile.duplicate_keys(tables.history(spark, root))


def history_band_hours(spark: SparkSession, root: str) -> DataFrame:
    """Stored hours per location, month and health band of the provider's AQI."""
    return profile.band_hours(tables.history(spark, root))


def history_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of stored numeric columns per location."""
    return stats.correlation_pairs(tables.history(spark, root), CORRELATED_COLUMNS)


def history_feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of every stored column per location."""
    return stats.histogram(tables.history(spark, root), PROFILED_COLUMNS)


def history_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean and peak of the provider's AQI per location."""
    return profile.daily_profile(tables.history(spark, root))


def history_aqi_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate AQI median, 90th and 99th percentile per location."""
    return profile.aqi_percentiles(tables.history(spark, root))


def city_feature_trend(spark: SparkSession, root: str, name: str = "Tavrishan") -> DataFrame:
    """Long-form hourly series of every stored column for one location, by exact name."""
    chosen = tables.locations(spark, root).where(F.col("name") == name).select(F.col("city_code").alias("city"))
    rows = tables.history(spark, root).join(chosen, "city", "left_semi")
    return profile.long_form(rows, ["time"], PROFILED_COLUMNS)


def score_history(spark: SparkSession, root: str, model: str = "RidgeRegression") -> DataFrame:
    """Every stored row scored with the newest stored version of ``model``."""
    weights = latest_weights(tables.model_weights(spark, root), model)
    scored = tables.history(spark, root).withColumn(SCORE, linear_score(weights))
    return scored.select(*HISTORY_COLUMNS, SCORE, (F.col("us_aqi") - F.col(SCORE)).alias("residual"))


def history_clock_shift(spark: SparkSession, root: str, max_shift: int = MAX_SHIFT_HOURS) -> DataFrame:
    """By how many hours each location's stored weather is shifted against the landed series.

    The reference is the newest landed temperature per location-hour. Stored
    rows are first collapsed to distinct ``(city, time, temperature)`` with a
    count, then each is offered at every shift in ``[-max_shift, max_shift]``:
    an equi-join on the shifted hour, so work grows with 2 * max_shift + 1
    times the distinct stored hours, never with pairs of rows.
    """
    series = feeds.Landing.read(spark, root).series_rows()
    reference = feeds.newest_per_key(
        series.where(F.col("temperature_2m").isNotNull()), ["city", "time"], ["fetched_at", "response_id"],
        ["temperature_2m"]).select("city", F.col("time").alias("ref_time"), F.col("temperature_2m").alias("ref"))
    stored = tables.history(spark, root).groupBy("city", "time", "temperature_2m").agg(
        F.count(F.lit(1)).alias("rows"))
    shifted = stored.select(
        "city", "temperature_2m", "rows",
        F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift))).alias("shift"), "time",
    ).withColumn("ref_time", F.timestamp_add("HOUR", F.col("shift"), F.col("time")))
    per_shift = shifted.join(reference, ["city", "ref_time"], "left").groupBy("city", "shift").agg(
        F.sum(F.when(F.col("ref").isNotNull(), F.col("rows")).otherwise(0)).alias("compared"),
        F.sum(F.when(F.col("temperature_2m") == F.col("ref"), F.col("rows")).otherwise(0)).alias("matches"),
    )
    best = per_shift.groupBy("city").agg(
        F.max(F.struct("matches", (-F.abs("shift")).alias("neg_abs"), (-F.col("shift")).alias("neg_shift"),
                       "compared")).alias("_b"),
        F.sum(F.when(F.col("shift") == 0, F.col("matches")).otherwise(0)).alias("matches_at_zero"),
        F.max("compared").alias("most_compared"),
    )
    return best.where("most_compared > 0").select(
        "city",
        (-F.col("_b.neg_shift")).cast("int").alias("best_shift"),
        F.col("_b.matches").cast("long").alias("matches"),
        F.col("_b.compared").cast("long").alias("compared"),
        F.col("matches_at_zero").cast("long"),
    )

