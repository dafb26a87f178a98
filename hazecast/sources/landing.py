"""Decoding of landed feed responses into hourly rows.

Two payload shapes land:

* JSON bodies (``responses``): an ``hourly`` object of parallel arrays with a
  ``time`` array of local wall-clock text. Both feeds use it for forecasts; the
  air-quality feed uses it for every mode.
* Decoded weather series (``weather_series``): start, end and step in epoch
  seconds plus five positional value arrays, for backfill and refresh runs.

Each response is checked once, in one narrow projection, and gets a ``reason``
that is null for a good response. Good responses explode into one row per
array index; bad ones feed the quarantine. Parsing is the built-in JSON reader
with a declared schema that names only the requested arrays, so nothing here
leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.timecols import local_wall_clock, parse_local_time, utc_wall_clock
from hazecast.schemas import AIR_VARIABLES, WEATHER_VARIABLES, payload_schema

AIR_FEED = "air_quality"
WEATHER_FEED = "weather"
FORECAST = "forecast"
SOURCE_RESPONSES = "responses"
SOURCE_SERIES = "weather_series"

# Per-response columns kept after checking; the body itself is dropped.
RESPONSE_META = ["response_id", "run_id", "name", "feed", "mode", "window_start", "window_end",
                 "fetched_at", "landed_at", "status"]
STATUS_COLUMNS = ["source"] + RESPONSE_META + ["city", "tz", "reason"]


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def feed_variables(feed: str) -> list[str]:
    return AIR_VARIABLES if feed == AIR_FEED else WEATHER_VARIABLES


def of_feed(feed: str | None) -> Column:
    """Whether a response belongs to ``feed``; None stands for all feeds that this library does not know."""
    if feed is None:
        return ~F.coalesce(F.col("feed").isin(AIR_FEED, WEATHER_FEED), F.lit(False))
    return F.col("feed") == feed


def location_lookup(locations: DataFrame) -> DataFrame:
    """``name -> (city, tz)``. Names match exactly: no trimming, no case folding.

    The dimension is joined without a hint: the planner broadcasts it while its
    size estimate is under the broadcast threshold and shuffles otherwise.
    """
    return locations.select("name", F.col("city_code").alias("city"), "tz")


def check_json_responses(responses: DataFrame, locations: DataFrame, feed: str | None, keep: list[str] = []) -> DataFrame:
    """One row per landed JSON response of ``feed`` with its parsed arrays and reason; ``keep`` names further columns to keep.

    ``reason`` is the first that applies: ``status`` (not 200),
    ``unknown_location``, ``unparseable`` (not JSON, or no ``hourly`` object with
    every requested array) or ``unequal_arrays``; null for a good response. Of an
    unknown feed (``feed`` is None) nothing can be requested, so none of its
    responses is good. Replayed copies are not removed here.
    """
    variables = feed_variables(feed)
    arrays = ["time"] + variables
    parsed = (
        responses.where(of_feed(feed))
        .select(*RESPONSE_META, *keep, F.from_json("body", payload_schema(variables))["hourly"].alias("hourly"))
        .join(location_lookup(locations), "name", "left")
    )
    hourly = F.col("hourly")
    missing = _any([hourly.isNull()] + [hourly[a].isNull() for a in arrays]) if feed else F.lit(True)
    n = F.size(hourly["time"])
    unequal = _any([F.size(hourly[a]) != n for a in variables])
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("city").isNull(), F.lit("unknown_location"))
        .when(missing, F.lit("unparseable"))
        .when(unequal, F.lit("unequal_arrays"))
    )
    return parsed.select(F.lit(SOURCE_RESPONSES).alias("source"), *parsed.columns, reason.alias("reason"))


def json_rows(checked: DataFrame, feed: str) -> DataFrame:
    """Explode good checked JSON responses into one row per array index.

    ``pos`` is the 0-based index; with ``response_id`` it identifies a row
    exactly, so replayed copies can be removed after the explode.
    """
    variables = feed_variables(feed)
    zipped = F.arrays_zip(*[F.col("hourly")[a].alias(a) for a in ["time"] + variables])
    exploded = checked.where(F.col("reason").isNull()).select(
        "response_id", "run_id", "city", "mode", "fetched_at", "window_start", "window_end",
        F.posexplode(zipped).alias("pos", "v"),
    )
    return exploded.select(
        "response_id", "run_id", "city", "mode", "fetched_at", "window_start", "window_end", "pos",
        parse_local_time(F.col("v.time")).alias("time"),
        *[F.col(f"v.{a}").cast("double").alias(a) for a in variables],
    )


def check_series(series: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per landed weather series with its reason (null when good).

    A good series has status 200, a known name, non-null bounds, a positive
    step, exactly five arrays, and every array as long as the time axis
    ``(end - start) / step``. An empty series (start = end) is good.
    """
    s = series.join(location_lookup(locations), "name", "left")
    span = F.col("end_epoch") - F.col("start_epoch")
    step = F.col("interval_s")
    # try_ forms: a zero or null step must quarantine the series, not fail the job.
    axis = F.when((span >= 0) & (F.try_mod(span, step) == 0), F.floor(F.try_divide(span, step)))
    arrays = [F.col("variables")[k] for k in range(len(WEATHER_VARIABLES))]
    unparseable = (
        F.col("start_epoch").isNull() | F.col("end_epoch").isNull() | step.isNull()
        | F.col("variables").isNull() | (step <= 0)
        | (F.size("variables") != len(WEATHER_VARIABLES))
        | F.exists("variables", lambda a: a.isNull())
    )
    unequal = axis.isNull() | _any([F.size(a) != axis for a in arrays])
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("city").isNull(), F.lit("unknown_location"))
        .when(unparseable, F.lit("unparseable"))
        .when(unequal, F.lit("unequal_arrays"))
    )
    return s.select(
        F.lit(SOURCE_SERIES).alias("source"), *s.columns, F.lit(WEATHER_FEED).alias("feed"),
        F.lit(None).cast("date").alias("window_start"), F.lit(None).cast("date").alias("window_end"),
        reason.alias("reason"))


def steady_local_clock(instant: Column) -> Column:
    """Local wall clock of a series step: its UTC clock plus the series' offset.

    Exact when the offset is the same at both ends of the series; otherwise
    (a daylight-saving change inside the series) each step is converted.
    """
    steady = utc_wall_clock(instant + F.col("_offset"))
    return F.when(F.col("_offset") == F.col("_offset_end"), steady).otherwise(
        local_wall_clock(instant, F.col("tz")))


def series_rows(checked: DataFrame, clock: str = "local") -> DataFrame:
    """Expand good checked series into one row per step.

    Element ``i`` belongs to the instant ``start_epoch + i * interval_s``. With
    ``clock='local'`` that instant is shown on the location's wall clock; with
    ``clock='utc'`` on the UTC clock, as older history runs stored it. NaN
    measurements become null.
    """
    good = checked.where(F.col("reason").isNull())
    if clock == "local":
        # The zone's offset at the series' first and last instant: when they
        # agree, every step has that offset and needs no zone lookup of its own.
        last = F.col("end_epoch") - F.col("interval_s")
        good = good.select(
            "*",
            F.timestamp_diff("SECOND", utc_wall_clock(F.col("start_epoch")),
                             local_wall_clock(F.col("start_epoch"), F.col("tz"))).alias("_offset"),
            F.timestamp_diff("SECOND", utc_wall_clock(last), local_wall_clock(last, F.col("tz"))).alias("_offset_end"),
        )
    else:
        good = good.select("*", F.lit(0).cast("long").alias("_offset"), F.lit(0).cast("long").alias("_offset_end"))
    exploded = good.select(
        "response_id", "run_id", "city", "tz", "mode", "fetched_at", "start_epoch", "interval_s", "variables",
        "_offset", "_offset_end", F.posexplode(F.col("variables")[0]).alias("pos", "_first"),
    )
    instant = F.col("start_epoch") + F.col("pos") * F.col("interval_s")
    time = steady_local_clock(instant) if clock == "local" else utc_wall_clock(instant)
    values = [F.nanvl(F.col("variables")[k][F.col("pos")], F.lit(None).cast("double")).alias(v)
              for k, v in enumerate(WEATHER_VARIABLES)]
    return exploded.select(
        "response_id", "run_id", "city", "mode", "fetched_at",
        F.lit(None).cast("date").alias("window_start"), F.lit(None).cast("date").alias("window_end"),
        "pos", time.alias("time"), *values,
    )


def is_weather_for_mode() -> Column:
    """A good weather response counts for its run when its payload matches the mode.

    Forecast runs take the JSON weather feed; backfill and refresh runs take
    the decoded series.
    """
    return ((F.col("source") == SOURCE_RESPONSES) & (F.col("feed") == WEATHER_FEED) & (F.col("mode") == FORECAST)) | (
        (F.col("source") == SOURCE_SERIES) & (F.col("mode") != FORECAST)
    )


def run_status(status: DataFrame) -> DataFrame:
    """One row per fetch run: whether both feeds landed good, and the air window.

    Columns: run_id, city, mode, fetched_at (earliest good air fetch), air_ok,
    weather_ok, usable, responses (distinct responses), window_start and
    window_end of the good air response. Partial aggregation keeps the shuffle
    to one row per run and partition.
    """
    good = F.col("reason").isNull()
    air = (F.col("source") == SOURCE_RESPONSES) & (F.col("feed") == AIR_FEED)
    good_air = good & air
    runs = status.groupBy("run_id").agg(
        F.max("city").alias("city"),
        F.coalesce(F.max(F.when(air, F.col("mode"))), F.max("mode")).alias("mode"),
        F.min(F.when(good_air, F.col("fetched_at"))).alias("fetched_at"),
        F.max(good_air).alias("air_ok"),
        F.max(good & is_weather_for_mode()).alias("weather_ok"),
        F.count(F.lit(1)).alias("responses"),
        F.min(F.when(good_air, F.col("window_start"))).alias("window_start"),
        F.min(F.when(good_air, F.col("window_end"))).alias("window_end"),
    )
    return runs.withColumn("usable", F.col("air_ok") & F.col("weather_ok"))
