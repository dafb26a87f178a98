"""Profiles of an hourly panel: coverage, gaps, repeats, bands, percentiles.

Every aggregate is keyed by location (and hour or band), so partial
aggregation shrinks a hot location before the shuffle. Windows run only over
per-location distinct hours, which the calendar bounds whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.bands import aqi_band
from hazecast.schemas import HISTORY_COLUMNS


def _hours_between(a, b):
    """Whole hours from ``a`` to ``b`` (zone-less timestamps)."""
    return F.timestamp_diff("HOUR", a, b)


def key_versions(panel: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """Per ``(city, time)``: stored rows, distinct row versions and the AQI range."""
    return panel.groupBy("city", "time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*columns)).alias("versions"),
        F.min("us_aqi").alias("us_aqi_min"),
        F.max("us_aqi").alias("us_aqi_max"),
    )


def coverage(panel: DataFrame) -> DataFrame:
    """Per city: rows, distinct hours, extent, missing hours, repeats, conflicting keys."""
    per_key = key_versions(panel)
    per_city = per_key.groupBy("city").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_hours"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).alias("conflicting_keys"),
    )
    span = _hours_between(F.col("first_time"), F.col("last_time")) + 1
    return per_city.select(
        "city",
        F.col("rows").cast("long"),
        F.col("distinct_hours").cast("long"),
        "first_time",
        "last_time",
        (span - F.col("distinct_hours")).cast("long").alias("missing_hours"),
        (F.col("rows") - F.col("distinct_hours")).cast("long").alias("repeated_rows"),
        F.col("conflicting_keys").cast("long"),
    )


def gaps(panel: DataFrame) -> DataFrame:
    """Maximal runs of missing whole hours between a city's first and last stored hour."""
    hours = panel.select("city", "time").distinct()
    w = Window.partitionBy("city").orderBy("time")
    nxt = hours.withColumn("next_time", F.lead("time").over(w))
    step = _hours_between(F.col("time"), F.col("next_time"))
    return nxt.where(step > 1).select(
        "city",
        F.timestamp_add("HOUR", F.lit(1), F.col("time")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("next_time")).alias("gap_end"),
        (step - 1).cast("long").alias("hours"),
    )


def duplicate_keys(panel: DataFrame) -> DataFrame:
    """Location-hours stored more than once, with how far their versions disagree."""
    return key_versions(panel).where(F.col("rows") > 1).select(
        "city", "time", F.col("rows").cast("long"), F.col("versions").cast("long"), "us_aqi_min", "us_aqi_max")


def band_hours(panel: DataFrame) -> DataFrame:
    """Stored hours per city, month and health band of the provider's AQI."""
    return (
        panel.groupBy("city", "month", aqi_band(F.col("us_aqi")).alias("aqi_level"))
        .agg(F.count(F.lit(1)).alias("hours"))
        .select("city", "month", "aqi_level", F.col("hours").cast("long"))
    )


def daily_profile(panel: DataFrame) -> DataFrame:
    """Stored rows, distinct hours, mean and peak AQI per city and local date; NaN stays out of mean and peak."""
    value = F.nanvl("us_aqi", F.lit(None).cast("double"))
    into_day = F.timestamp_diff("SECOND", F.to_date("time").cast("timestamp_ntz"), F.col("time"))
    peak = F.max(F.when(value.isNotNull(), F.struct(value.alias("value"), (-into_day).alias("earlier"), "time")))
    return panel.groupBy("city", F.to_date("time").alias("date")).agg(
        F.count("*").alias("rows"), F.count_distinct("time").alias("hours"), F.avg(value).alias("mean_aqi"),
        peak["value"].alias("peak_aqi"), peak["time"].alias("peak_time"))


def aqi_percentiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the AQI per city.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition; with
    ``accuracy`` 10,000 its rank error is about 0.01% of the rows.
    """
    q = F.percentile_approx("us_aqi", [0.5, 0.9, 0.99], accuracy)
    return panel.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city", F.col("n").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def long_form(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """``(ids..., feature, value)`` rows, one per input row and column; values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, "feature", "value")


#: The 24 hours up to a row's time; the hour exactly a day before is outside.
LAST_DAY = "RANGE BETWEEN INTERVAL '23:59:59.999999' HOUR TO SECOND PRECEDING AND CURRENT ROW"


def trailing_means(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``city, time`` and ``<column>_mean`` over the city's rows of the last 24 hours, once per city and time.

    Repeated rows count each time; nulls and NaN don't, and a mean without values
    is null. Missing hours are not filled. Rows are summed per hour before the
    window, which so holds one row for each of a city's distinct hours.
    """
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    hourly = rows.groupBy("city", "time").agg(*[f(x).alias(f"{c}_{name}") for c, x in values.items() for name, f in (("sum", F.sum), ("n", F.count))])
    over = f"OVER (PARTITION BY city ORDER BY time {LAST_DAY})"
    return hourly.select("city", "time", *[F.expr(f"sum({c}_sum) {over} / nullif(sum({c}_n) {over}, 0)").alias(f"{c}_mean") for c in columns])
