"""Jobs over the landed feeds: what to fetch, what landed, what is usable.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.timecols import as_date
from hazecast.operators import feeds
from hazecast.operators.feeds import Landing
from hazecast.operators.landings import overtaken_counts
from hazecast.sources import landing as L
from hazecast.sources import tables
from hazecast.schemas import AIR_VARIABLES, WEATHER_VARIABLES

ROW_META = ["response_id", "run_id", "city", "mode", "fetched_at", "time"]

# Reference SQL of the request plan for as-of date 2025-08-01 (as DuckDB runs it).
REQUEST_PLAN_SQL = """
SELECT l.city_code AS city, l.name, l.lat, l.lon, l.tz, p.feed, p.mode, p.payload, p.variables,
       CAST(DATE '2025-08-01' - p.days_before AS DATE) AS start_date,
       CAST(DATE '2025-08-01' + p.days_after AS DATE) AS end_date
FROM locations l CROSS JOIN feed_plan p
"""

def _json_rows_sql(feed: str, variables: list[str], extra: str = "") -> str:
    """Decoded rows of good JSON responses of one feed, one per array index."""
    arrays = ", ".join(f"CAST(json_extract(body, '$.hourly.{v}') AS DOUBLE[]) AS {v}" for v in variables)
    same = " AND ".join(f"{v} IS NOT NULL AND len({v}) = len(t)" for v in variables)
    values = ", ".join(f"{v}[i] AS {v}" for v in variables)
    return f"""
WITH r AS (SELECT DISTINCT * FROM responses WHERE feed = '{feed}' AND status = 200 AND json_valid(body)),
a AS (SELECT r.response_id, r.run_id, l.city_code AS city, r.mode, r.fetched_at, r.window_start, r.window_end,
             CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t, {arrays}
      FROM r JOIN locations l ON r.name = l.name),
good AS (SELECT * FROM a WHERE t IS NOT NULL AND {same})
SELECT response_id, run_id, city, mode, fetched_at, {extra}strptime(t[i], '%Y-%m-%dT%H:%M') AS time, {values}
FROM good, generate_series(1, len(good.t)) AS g(i)
"""


# Reference SQL of the decoded air rows: good responses only, one row per index.
AIR_PAYLOAD_ROWS_SQL = _json_rows_sql("air_quality", AIR_VARIABLES)

# Reference SQL of the decoded JSON weather rows.
WEATHER_PAYLOAD_ROWS_SQL = _json_rows_sql("weather", WEATHER_VARIABLES)

_SERIES_GOOD = " AND ".join(
    ["status = 200", "start_epoch IS NOT NULL", "end_epoch IS NOT NULL", "interval_s IS NOT NULL",
     "variables IS NOT NULL", "interval_s > 0", "end_epoch >= start_epoch", "len(variables) = 5",
     "NOT list_contains(list_transform(variables, lambda x: x IS NULL), true)",
     "(end_epoch - start_epoch) % interval_s = 0"]
    + [f"len(variables[{k}]) = (end_epoch - start_epoch) // interval_s" for k in range(1, 6)])


def _series_rows_sql(clock: str = "local") -> str:
    zone = "tz" if clock == "local" else "'UTC'"
    values = ", ".join(f"CASE WHEN isnan(variables[{k}][i]) THEN NULL ELSE variables[{k}][i] END AS {v}"
                       for k, v in enumerate(WEATHER_VARIABLES, start=1))
    return f"""
WITH s AS (SELECT DISTINCT response_id, run_id, name, mode, fetched_at, status, start_epoch, end_epoch, interval_s,
                  variables FROM weather_series),
good AS (SELECT s.*, l.city_code AS city, l.tz FROM s JOIN locations l ON s.name = l.name WHERE {_SERIES_GOOD})
SELECT response_id, run_id, city, mode, fetched_at,
       (to_timestamp(start_epoch + (i - 1) * interval_s) AT TIME ZONE {zone}) AS time, {values}
FROM good, generate_series(1, (end_epoch - start_epoch) // interval_s) AS g(i)
"""


# Reference SQL of the expanded weather series, on the location's wall clock.
WEATHER_SERIES_ROWS_SQL = _series_rows_sql()


def joined_hours_sql(clock: str = "local", window: bool = False) -> str:
    """Reference SQL of the per-run join of air and weather rows on the local hour."""
    extra = "window_start, window_end, " if window else ""
    weather = ", ".join(WEATHER_VARIABLES)
    return f"""
WITH air AS ({_json_rows_sql("air_quality", AIR_VARIABLES, extra)}),
wj AS ({WEATHER_PAYLOAD_ROWS_SQL}),
ws AS ({_series_rows_sql(clock)}),
wx AS (SELECT run_id, time, {weather} FROM wj WHERE mode = 'forecast'
       UNION ALL SELECT run_id, time, {weather} FROM ws WHERE mode <> 'forecast')
SELECT a.run_id, a.city, a.mode, a.fetched_at, {"a.window_start, a.window_end, " if window else ""}a.time,
       {", ".join(f"a.{v}" for v in AIR_VARIABLES)}, {", ".join(f"w.{v}" for v in WEATHER_VARIABLES)},
       CAST(isodow(a.time) - 1 AS INTEGER) AS dayofweek, CAST(hour(a.time) AS INTEGER) AS hour,
       CAST(month(a.time) AS INTEGER) AS month
FROM air a JOIN wx w ON a.run_id = w.run_id AND a.time = w.time
"""


# Reference SQL of the joined hours of every usable run.
JOINED_FEED_HOURS_SQL = joined_hours_sql()


def _json_checks(feed: str, variables: list[str]) -> str:
    arrays = ", ".join(f"TRY_CAST(json_extract(b, '$.hourly.{v}') AS DOUBLE[]) AS {v}" for v in variables)
    missing = " OR ".join(["t IS NULL"] + [f"{v} IS NULL" for v in variables])
    unequal = " OR ".join(f"len({v}) <> len(t)" for v in variables)
    return f"""
SELECT 'responses' AS source, response_id, run_id, name, feed, mode, fetched_at, status, landed_at,
       window_start, city,
       CASE WHEN status <> 200 THEN 'status' WHEN city IS NULL THEN 'unknown_location'
            WHEN {missing} THEN 'unparseable' WHEN {unequal} THEN 'unequal_arrays' END AS reason
FROM (SELECT r.*, l.city_code AS city,
             TRY_CAST(json_extract(b, '$.hourly.time') AS VARCHAR[]) AS t, {arrays}
      FROM (SELECT DISTINCT response_id, run_id, name, feed, mode, fetched_at, status, landed_at, window_start,
                   CASE WHEN json_valid(body) THEN body END AS b
            FROM responses WHERE feed = '{feed}') r
      LEFT JOIN locations l ON r.name = l.name)
"""


_SERIES_LENGTHS = " OR ".join(f"len(variables[{k}]) <> (end_epoch - start_epoch) // interval_s" for k in range(1, 6))

# Every landed response checked, with the first reason that applies (null when good).
_CHECKED_SQL = f"""
WITH checked AS (
{_json_checks("air_quality", AIR_VARIABLES)}
UNION ALL
{_json_checks("weather", WEATHER_VARIABLES)}
UNION ALL
SELECT 'responses' AS source, response_id, run_id, r.name, feed, mode, fetched_at, status, landed_at, window_start,
       l.city_code AS city,
       CASE WHEN status <> 200 THEN 'status' WHEN l.city_code IS NULL THEN 'unknown_location' ELSE 'unparseable' END AS reason
FROM (SELECT DISTINCT response_id, run_id, name, feed, mode, fetched_at, status, landed_at, window_start
      FROM responses WHERE feed NOT IN ('air_quality', 'weather')) r
LEFT JOIN locations l ON r.name = l.name
UNION ALL
SELECT 'weather_series' AS source, response_id, run_id, name, 'weather' AS feed, mode, fetched_at, status, landed_at,
       CAST(NULL AS DATE) AS window_start, city,
       CASE WHEN status <> 200 THEN 'status' WHEN city IS NULL THEN 'unknown_location'
            WHEN start_epoch IS NULL OR end_epoch IS NULL OR interval_s IS NULL OR variables IS NULL
                 OR interval_s <= 0 OR len(variables) <> 5
                 OR list_contains(list_transform(variables, lambda x: x IS NULL), true) THEN 'unparseable'
            WHEN end_epoch < start_epoch OR (end_epoch - start_epoch) % interval_s <> 0
                 OR {_SERIES_LENGTHS} THEN 'unequal_arrays' END AS reason
FROM (SELECT s.*, l.city_code AS city
      FROM (SELECT DISTINCT response_id, run_id, name, mode, fetched_at, landed_at, status, start_epoch, end_epoch,
                   interval_s, variables FROM weather_series) s
      LEFT JOIN locations l ON s.name = l.name))
"""

# Reference SQL of the quarantine: every unusable response with its reason.
RESPONSE_QUARANTINE_SQL = _CHECKED_SQL + """
SELECT source, response_id, run_id, name, feed, mode, fetched_at, status, reason FROM checked
WHERE reason IS NOT NULL
"""

# Reference SQL of the run status: both feeds good, by run.
RUN_FEED_STATUS_SQL = _CHECKED_SQL + """
SELECT run_id, max(city) AS city,
       coalesce(max(mode) FILTER (WHERE feed = 'air_quality' AND source = 'responses'), max(mode)) AS mode,
       min(fetched_at) FILTER (WHERE reason IS NULL AND source = 'responses' AND feed = 'air_quality') AS fetched_at,
       coalesce(bool_or(reason IS NULL AND source = 'responses' AND feed = 'air_quality'), false) AS air_ok,
       coalesce(bool_or(reason IS NULL AND ((source = 'responses' AND feed = 'weather' AND mode = 'forecast')
                                         OR (source = 'weather_series' AND mode <> 'forecast'))), false) AS weather_ok,
       coalesce(bool_or(reason IS NULL AND source = 'responses' AND feed = 'air_quality'), false)
         AND coalesce(bool_or(reason IS NULL AND ((source = 'responses' AND feed = 'weather' AND mode = 'forecast')
                                               OR (source = 'weather_series' AND mode <> 'forecast'))), false)
         AS usable,
       count(*)::BIGINT AS responses
FROM checked GROUP BY run_id
"""


def request_plan(spark: SparkSession, root: str, as_of="2025-08-01") -> DataFrame:
    """Every feed request each location needs on local date ``as_of``.

    One row per location and feed plan entry, with the half-open local date
    window ``[as_of - days_before, as_of + days_after)``. Every location needs
    every entry, so the result is the cross product of the two tables.
    """
    day = F.lit(as_date(as_of))
    pairs = tables.locations(spark, root).crossJoin(tables.feed_plan(spark, root))
    return pairs.select(
        F.col("city_code").alias("city"), "name", "lat", "lon", "tz", "feed", "mode", "payload", "variables",
        F.date_sub(day, F.col("days_before")).alias("start_date"), F.date_add(day, F.col("days_after")).alias("end_date"),
    )


def air_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per good landed air-quality response and hour, tagged with its city."""
    return Landing.read(spark, root).air_rows().select(*ROW_META, *AIR_VARIABLES)


def weather_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per good landed JSON weather response and hour, tagged with its city."""
    return Landing.read(spark, root).weather_json_rows().select(*ROW_META, *WEATHER_VARIABLES)


def weather_series_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per good decoded weather series and step, on the location's wall clock."""
    return Landing.read(spark, root).series_rows().select(*ROW_META, *WEATHER_VARIABLES)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return Landing.read(spark, root).status()


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response that cannot be used, with the first reason that applies."""
    return _status(spark, root).where(F.col("reason").isNotNull()).select(
        "source", "response_id", "run_id", "name", "feed", "mode", "fetched_at", "status", "reason")


def run_feed_status(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run: did its air and weather responses both land good."""
    return Landing.read(spark, root).runs().select(
        "run_id", "city", "mode", "fetched_at", "air_ok", "weather_ok", "usable",
        F.col("responses").cast("long"))


def joined_feed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each usable run's air rows joined with its weather rows on the local hour."""
    return Landing.read(spark, root).joined().drop("window_start", "window_end")


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per usable run: hours per feed, hours joined, complete hours."""
    return feeds.join_coverage(Landing.read(spark, root))


def aqi_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each location-hour's AQI changed across landed air responses."""
    return feeds.aqi_revisions(Landing.read(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that arrived after a newer fetch of the same location, feed and mode."""
    meta = ["response_id", "name", "feed", "mode", "fetched_at", "landed_at"]
    resp = tables.responses(spark, root).select(F.lit(L.SOURCE_RESPONSES).alias("source"), *meta)
    ser = tables.weather_series(spark, root).select(
        F.lit(L.SOURCE_SERIES).alias("source"), "response_id", "name", F.lit(L.WEATHER_FEED).alias("feed"),
        "mode", "fetched_at", "landed_at")
    landed = resp.unionByName(ser).dropDuplicates(["source", "response_id"])
    return overtaken_counts(landed, ["name", "feed", "mode"]).where(F.col("overtaken") > 0).select(
        "source", "response_id", "name", "feed", "mode", "fetched_at", "landed_at", "overtaken")


def location_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per location: newest usable run of each mode and the number of failed runs."""
    runs = Landing.read(spark, root).runs()
    per_city = runs.groupBy("city").agg(
        *[F.max(F.when(F.col("usable") & (F.col("mode") == m), F.col("fetched_at"))).alias(f"last_{m}")
          for m in ["backfill", "refresh", "forecast"]],
        F.sum(F.when(~F.col("usable"), 1).otherwise(0)).alias("failed_runs"),
    )
    locs = tables.locations(spark, root).select(F.col("city_code").alias("city"), "name")
    return locs.join(per_city, "city", "left").select(
        "city", "name", "last_backfill", "last_refresh", "last_forecast",
        F.coalesce(F.col("failed_runs"), F.lit(0)).cast("long").alias("failed_runs"))
