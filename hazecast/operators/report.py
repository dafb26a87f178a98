"""What a reader of the forecast sees: table, headline, curve data, attributions.

Inputs are forecast rows, at most one per location and hour of a bounded
horizon, so the per-location windows here hold at most a horizon's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.bands import aqi_band, band_background, band_text_colour, hazard_alert, round_half_even
from hazecast.schemas import FEATURES, MEASURES, SCORE

REPORT_COLUMNS = ["city", "time", SCORE, "aqi_level"] + MEASURES


def report_table(forecast: DataFrame) -> DataFrame:
    """Rounded score and measures, with the band of the **rounded** score.

    Calendar columns are dropped; ``city`` stays so several locations can be
    shown together. A null or NaN score gives a null score and band.
    """
    raw = F.col(SCORE)
    rounded = F.when(raw.isNull() | F.isnan(raw), F.lit(None).cast("double")).otherwise(round_half_even(raw))
    return forecast.select(
        "city", "time", rounded.alias(SCORE), *[round_half_even(F.col(c)).alias(c) for c in MEASURES]
    ).withColumn("aqi_level", aqi_band(F.col(SCORE))).select(*REPORT_COLUMNS)


def headline(forecast: DataFrame, by: list[str] = ["city"]) -> DataFrame:
    """The score at the far end of the horizon, its band (unrounded) and the alert.

    Only the last hour counts: an earlier peak never raises the alert.
    """
    last = forecast.groupBy(*by).agg(F.max(F.struct("time", SCORE)).alias("_last"))
    score = F.col("_last")[SCORE]
    return last.select(
        *by,
        F.col("_last.time").alias("last_time"),
        score.alias("score"),
        aqi_band(score).alias("aqi_level"),
        hazard_alert(score).alias("alert"),
    )


def band_colours(table: DataFrame) -> DataFrame:
    """Background and text colour of each row's band."""
    level = F.col("aqi_level")
    return table.select("city", "time", "aqi_level", band_background(level).alias("background"),
                        band_text_colour(level).alias("text_colour"))


def band_counts(table: DataFrame) -> DataFrame:
    """Forecast hours per location and band; null bands form one group."""
    return table.groupBy("city", "aqi_level").agg(F.count(F.lit(1)).cast("long").alias("hours"))


def segments(forecast: DataFrame) -> DataFrame:
    """Each hour paired with the next hour of the same location."""
    w = Window.partitionBy("city").orderBy("time")
    nxt = forecast.select(
        "city", "time", F.col(SCORE).alias("score"),
        F.lead("time").over(w).alias("next_time"), F.lead(SCORE).over(w).alias("next_score"))
    return nxt.where(F.col("next_time").isNotNull())


def hazard_windows(forecast: DataFrame) -> DataFrame:
    """Every unbroken stretch of hours above the alert threshold per location, with its peak.

    Successive hours minus their rank give the same time, which names a stretch.
    """
    rank = F.row_number().over(Window.partitionBy("city").orderBy("time"))
    hours = forecast.where(hazard_alert(F.col(SCORE))).select("city", "time", F.col(SCORE).alias("score"), rank.alias("rank"))
    stretch = F.timestamp_add("HOUR", -F.col("rank"), F.col("time")).alias("stretch")
    peak = F.max(F.struct("score", -F.col("rank"), "time"))
    return hours.groupBy("city", stretch).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("hours"),
        peak["score"].alias("peak_score"), peak["time"].alias("peak_time")).drop("stretch")


def intensity(forecast: DataFrame) -> DataFrame:
    """Scores min-max scaled per location; a flat series gives 0."""
    s = F.col(SCORE)
    valid = F.when(s.isNull() | F.isnan(s), F.lit(None).cast("double")).otherwise(s)
    w = Window.partitionBy("city")
    lo, hi = F.min(valid).over(w), F.max(valid).over(w)
    scaled = F.when(valid.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (valid - lo) / (hi - lo))
    return forecast.select("city", "time", s.alias("score"), scaled.alias("intensity"))


def attributions(forecast: DataFrame, weights: dict[str, float], features: list[str] = FEATURES) -> DataFrame:
    """Exact SHAP values of a linear model against each location's own rows.

    For a linear model with independent features the attribution of feature
    ``f`` is ``w_f * (x_f - mean_f)``, the background being the location's own
    scored rows (Lundberg and Lee, 2017). ``base_value`` is the location's mean
    score, so ``base_value + sum(phi)`` is the row's score. A feature constant
    within the location, ``city`` included, gets exactly 0.
    """
    rows = forecast.where(F.col(SCORE).isNotNull() & ~F.isnan(F.col(SCORE)))
    w = Window.partitionBy("city")
    stats = []
    for f in features:
        x = F.col(f).cast("double")
        stats += [F.avg(x).over(w).alias(f"_mean_{f}"), F.min(x).over(w).alias(f"_lo_{f}"),
                  F.max(x).over(w).alias(f"_hi_{f}")]
    with_stats = rows.select("city", "time", SCORE, *features, *stats, F.avg(SCORE).over(w).alias("base_value"))
    entries = []
    for f in features:
        x = F.col(f).cast("double")
        phi = F.when(F.col(f"_lo_{f}") == F.col(f"_hi_{f}"), F.lit(0.0)).otherwise(
            F.lit(float(weights.get(f, 0.0))) * (x - F.col(f"_mean_{f}")))
        entries.append(F.struct(F.lit(f).alias("feature"), x.alias("value"), phi.alias("phi")))
    return with_stats.select("city", "time", F.inline(F.array(*entries)), "base_value")


def attribution_ranking(attr: DataFrame) -> DataFrame:
    """Features per location by mean absolute attribution; ties by name."""
    agg = attr.groupBy("city", "feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.partitionBy("city").orderBy(F.col("mean_abs_phi").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
