"""Building and refreshing the hourly history from landed runs.

* ``backfill``: rebuild 82 days before an as-of date from backfill runs.
* ``refresh``: merge the newest refresh runs of a date; new rows replace the
  stored rows of the same location-hour (rows of other hours stay as stored,
  repeats included). Incomplete rows leave the batch first, so a null revision
  never erases a stored value.

The ``*_job`` functions write; the others return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.timecols import as_date, in_date_columns, in_days
from hazecast.operators import feeds
from hazecast.plans.ingest import joined_hours_sql
from hazecast.schemas import ALL_MEASURES, CALENDAR, HISTORY_COLUMNS, HISTORY_SCHEMA, WEATHER_VARIABLES
from hazecast.session import shared_dir
from hazecast.sources import sinks, tables

BACKFILL_DAYS_BEFORE, BACKFILL_DAYS_AFTER = 82, 1
REFRESH_DAYS_BEFORE, REFRESH_DAYS_AFTER = 1, 1
WINNER_ORDER = ["fetched_at", "run_id"]
QUARANTINE_COLUMNS = ["source", "response_id", "run_id", "name", "feed", "mode", "fetched_at", "status", "reason"]

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ALL_MEASURES)


def _newest_rows_sql(condition: str, clock: str = "local") -> str:
    ranked = f"""
SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY fetched_at DESC, run_id DESC) AS rn
FROM ({joined_hours_sql(clock, window=True)}) j WHERE {condition} AND {_COMPLETE}"""
    return f"SELECT {', '.join(HISTORY_COLUMNS)} FROM ({ranked}) r WHERE rn = 1"


# Reference SQL of the backfill of 2025-07-15: 82 days of newest complete rows of its backfill runs.
BACKFILL_HISTORY_SQL = _newest_rows_sql(
    "mode = 'backfill' AND window_end = DATE '2025-07-16' AND time >= TIMESTAMP '2025-04-24 00:00:00' "
    "AND time < TIMESTAMP '2025-07-16 00:00:00'")

# Reference SQL of the same backfill with series weather on the UTC clock.
BACKFILL_HISTORY_UTC_CLOCK_SQL = _newest_rows_sql(
    "mode = 'backfill' AND window_end = DATE '2025-07-16' AND time >= TIMESTAMP '2025-04-24 00:00:00' "
    "AND time < TIMESTAMP '2025-07-16 00:00:00'", clock="utc")

# Reference SQL of the refresh of 2025-07-17: stored rows of other keys, plus the batch.
REFRESH_HISTORY_SQL = f"""
WITH batch AS ({_newest_rows_sql(
    "mode = 'refresh' AND window_start = DATE '2025-07-16' AND time >= TIMESTAMP '2025-07-16 00:00:00' "
    "AND time < TIMESTAMP '2025-07-18 00:00:00'")})
SELECT {", ".join(f"h.{c}" for c in HISTORY_COLUMNS)} FROM aqi_history h
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.city = h.city AND b.time = h.time)
UNION ALL SELECT * FROM batch
"""
VALUE_COLUMNS = ALL_MEASURES + CALENDAR


def joined(spark: SparkSession, root: str, clock: str = "local", modes: list[str] | None = None,
           window_start=None, window_end=None) -> DataFrame:
    return feeds.Landing.read(spark, root, modes, window_start, window_end).joined(clock)


def complete_hours(spark: SparkSession, root: str) -> DataFrame:
    """Complete hours of all landed backfill and refresh runs, ready for choosing one of each location-hour."""
    return feeds.Landing.read(spark, root, ["backfill", "refresh"]).complete_hours()


def day_before(as_of, days: int = REFRESH_DAYS_BEFORE) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def backfill_rows(joined_hours: DataFrame, as_of, days_before: int = BACKFILL_DAYS_BEFORE,
                  days_after: int = BACKFILL_DAYS_AFTER) -> DataFrame:
    """History rebuilt from the backfill runs requested on ``as_of``; newest run wins per hour."""
    d = as_date(as_of)
    start, end = d - dt.timedelta(days=days_before), d + dt.timedelta(days=days_after)
    rows = joined_hours.where(
        (F.col("mode") == "backfill") & (F.col("window_end") == F.lit(end)) & in_days(F.col("time"), start, end))
    newest = feeds.newest_per_key(feeds.complete(rows), ["city", "time"], WINNER_ORDER, VALUE_COLUMNS)
    return newest.select(*HISTORY_COLUMNS)


def refresh_batch(joined_hours: DataFrame, as_of, days_before: int = REFRESH_DAYS_BEFORE,
                  days_after: int = REFRESH_DAYS_AFTER, extra: list[str] | None = None) -> DataFrame:
    """One complete row per location-hour from the newest refresh run of ``as_of``."""
    d = as_date(as_of)
    start, end = d - dt.timedelta(days=days_before), d + dt.timedelta(days=days_after)
    rows = joined_hours.where(
        (F.col("mode") == "refresh") & (F.col("window_start") == F.lit(start)) & in_days(F.col("time"), start, end))
    newest = feeds.newest_per_key(feeds.complete(rows), ["city", "time"], WINNER_ORDER, VALUE_COLUMNS)
    return newest.select(*HISTORY_COLUMNS, *(extra or []))


def upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose ``(time, city)`` is not in the batch, plus every batch row.

    Duplicates on either side survive; only overlapping keys are replaced.
    """
    kept = history.join(batch.select("time", "city").distinct(), ["time", "city"], "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True).select(*history.columns)


def landed_candidates(joined_hours: DataFrame) -> DataFrame:
    """Complete rows of usable backfill and refresh runs inside their requested window."""
    rows = joined_hours.where(F.col("mode").isin("backfill", "refresh") & in_date_columns(
        F.col("time"), F.col("window_start"), F.col("window_end")))
    return feeds.complete(rows)


def newest_landed(joined_hours: DataFrame) -> DataFrame:
    """Per location-hour, the newest landed value of any backfill or refresh run."""
    return feeds.newest_per_key(landed_candidates(joined_hours), ["city", "time"], WINNER_ORDER,
                                VALUE_COLUMNS).select(*HISTORY_COLUMNS, "fetched_at")


def history_after_refreshes(joined_hours: DataFrame, first, last) -> DataFrame:
    """The history that a backfill at ``first`` and the refreshes of each date through ``last`` leave behind.

    A refresh replaces the hours that it covers, so each hour's value is that of
    the last date that has one: one aggregation instead of a write per date.
    ``replay_days`` builds the same history step by step, as a stored table.
    """
    first, last = as_date(first), as_date(last)
    as_of = F.date_add("window_start", REFRESH_DAYS_BEFORE)
    refreshed = (F.col("mode") == "refresh") & as_of.between(F.lit(first), F.lit(last)) & in_date_columns(
        F.col("time"), F.col("window_start"), F.date_add("window_start", REFRESH_DAYS_BEFORE + REFRESH_DAYS_AFTER))
    end = first + dt.timedelta(days=BACKFILL_DAYS_AFTER)
    filled = (F.col("mode") == "backfill") & (F.col("window_end") == F.lit(end)) & in_days(
        F.col("time"), day_before(first, BACKFILL_DAYS_BEFORE), end)
    steps = joined_hours.where(refreshed | filled).withColumn("step", F.when(F.col("mode") == "refresh", as_of))
    newest = feeds.newest_per_key(feeds.complete(steps), ["city", "time"], ["step", *WINNER_ORDER], VALUE_COLUMNS)
    return newest.select(*HISTORY_COLUMNS)


# -- queries -----------------------------------------------------------------

def backfill_history(spark: SparkSession, root: str, as_of="2025-07-15") -> DataFrame:
    """The whole history rebuilt from the backfill runs of ``as_of`` (local weather clock)."""
    return backfill_rows(joined(spark, root, modes=["backfill"], window_end=day_before(as_of, -BACKFILL_DAYS_AFTER)), as_of)


def backfill_history_utc_clock(spark: SparkSession, root: str, as_of="2025-07-15") -> DataFrame:
    """The history as older runs built it: series weather joined on the UTC clock."""
    return backfill_rows(joined(spark, root, "utc", ["backfill"], window_end=day_before(as_of, -BACKFILL_DAYS_AFTER)), as_of)


def refresh_history(spark: SparkSession, root: str, as_of="2025-07-17") -> DataFrame:
    """The stored history with the newest refresh runs of ``as_of`` merged in."""
    batch = refresh_batch(joined(spark, root, modes=["refresh"], window_start=day_before(as_of)), as_of)
    return upsert(tables.history(spark, root), batch)


def history_overlap_counts(spark: SparkSession, root: str, as_of="2025-07-17") -> DataFrame:
    """Per location: stored rows replaced, batch rows added and new hours of a refresh."""
    hours = joined(spark, root, modes=["refresh"], window_start=day_before(as_of))
    batch = refresh_batch(hours, as_of).groupBy("city", "time").agg(
        F.count(F.lit(1)).alias("batch_n"))
    stored = tables.history(spark, root).groupBy("city", "time").agg(F.count(F.lit(1)).alias("stored_n"))
    both = stored.join(batch, ["city", "time"], "full_outer")
    per_city = both.groupBy("city").agg(
        F.sum(F.coalesce("stored_n", F.lit(0))).alias("stored_rows"),
        F.sum(F.when(F.col("batch_n").isNotNull(), F.coalesce("stored_n", F.lit(0))).otherwise(0)).alias("replaced_rows"),
        F.sum(F.coalesce("batch_n", F.lit(0))).alias("batch_rows"),
        F.sum(F.when(F.col("batch_n").isNotNull() & F.col("stored_n").isNull(), 1).otherwise(0)).alias("new_keys"),
    )
    counts = ["stored_rows", "replaced_rows", "batch_rows", "new_keys"]
    out = per_city.select("city", *[F.col(c).cast("long") for c in counts])
    return out.withColumn("result_rows", F.col("stored_rows") - F.col("replaced_rows") + F.col("batch_rows"))


def history_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per location: how much the newest landed values would change stored hours."""
    winners = newest_landed(complete_hours(spark, root)).select("city", "time", F.col("us_aqi").alias("w"))
    stored = tables.history(spark, root).groupBy("city", "time").agg(
        F.min("us_aqi").alias("lo"), F.max("us_aqi").alias("hi"))
    overlap = winners.join(stored, ["city", "time"])
    changed = (F.col("lo") != F.col("w")) | (F.col("hi") != F.col("w"))
    return overlap.groupBy("city").agg(
        F.count(F.lit(1)).cast("long").alias("overlap_keys"),
        F.sum(F.when(changed, 1).otherwise(0)).cast("long").alias("changed_keys"),
        F.max(F.greatest(F.abs(F.col("w") - F.col("lo")), F.abs(F.col("w") - F.col("hi")))).alias("max_abs_aqi_change"),
    )


def backfill_then_refresh_days(spark: SparkSession, root: str, first="2025-07-15", last="2025-08-14") -> DataFrame:
    """Backfill at ``first``, then apply each day's refresh through ``last``; the final history.

    The history is kept in a fresh folder under the session's shared
    checkpoint folder; see ``replay_days`` for the resumable job.
    """
    work = f"{shared_dir(spark)}/backfill_then_refresh_days/{uuid.uuid4().hex}"
    replay_days(spark, tables.responses(spark, root), tables.weather_series(spark, root),
                tables.locations(spark, root), work, first, last)
    return sinks.read_history(spark, f"{work}/history")


def history_from_refreshes(spark: SparkSession, root: str, first="2025-07-15", last="2025-08-14") -> DataFrame:
    """A history started by the first refresh that has rows, with each later day merged into it."""
    work = f"{shared_dir(spark)}/history_from_refreshes/{uuid.uuid4().hex}"
    replay_days(spark, tables.responses(spark, root), tables.weather_series(spark, root),
                tables.locations(spark, root), work, first, last, backfill=False)
    if not sinks.history_exists(spark, f"{work}/history"):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return sinks.read_history(spark, f"{work}/history")


def repaired_weather(history: DataFrame, series_rows: DataFrame) -> DataFrame:
    """Stored rows with the newest complete landed weather of their hour; ``repaired`` tells which have it.

    Hours without landed weather stay as stored, and so do all other columns.
    Repairing the result again changes nothing.
    """
    newest = feeds.newest_per_key(feeds.complete(series_rows, WEATHER_VARIABLES), ["city", "time"],
                                  ["fetched_at", "response_id"], WEATHER_VARIABLES)
    landed = newest.select("city", "time", F.struct(*WEATHER_VARIABLES).alias("_landed"))
    columns = [F.coalesce(F.col("_landed")[c], F.col(c)).alias(c) if c in WEATHER_VARIABLES else c for c in HISTORY_COLUMNS]
    return history.join(landed, ["city", "time"], "left").select(*columns, F.col("_landed").isNotNull().alias("repaired"))


def repair_weather_job(series_rows: DataFrame, history_path: str) -> DataFrame:
    """Put the weather of the history at ``history_path`` right in its place; the repaired rows with ``repaired``.

    Only dates with landed weather are rewritten, all in one step. A job that
    breaks off leaves the history as it was, and running it again changes nothing.
    """
    spark = series_rows.sparkSession
    dates = [x[0] for x in series_rows.select(F.to_date("time")).distinct().collect()]
    rows = repaired_weather(sinks.read_history(spark, history_path, dates), series_rows).checkpoint(eager=True)
    sinks.overwrite_history_dates(rows, history_path)
    return rows


def history_weather_repair(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with its weather put right in its place, and which rows were repaired."""
    path = f"{shared_dir(spark)}/history_weather_repair/{uuid.uuid4().hex}"
    sinks.replace_history(tables.history(spark, root), path)
    rows = repair_weather_job(feeds.Landing.read(spark, root).series_rows(), path)
    dates = rows.select(F.to_date("time").alias("date")).distinct()
    others = sinks.with_local_date(sinks.read_history(spark, path)).join(dates, sinks.DATE, "left_anti")
    return rows.unionByName(others.drop(sinks.DATE).withColumn("repaired", F.lit(False)))


# -- jobs that write ---------------------------------------------------------

def quarantine_job(spark: SparkSession, landing: feeds.Landing, path: str) -> int:
    """Append the landing's unusable responses not yet in the quarantine table at ``path``.

    Returns the number appended; running it again appends nothing.
    """
    bad = landing.status().where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    if sinks.table_exists(spark, path):
        bad = bad.join(spark.read.parquet(path).select("source", "response_id"), ["source", "response_id"],
                       "left_anti")
    bad = bad.checkpoint(eager=True)
    n = bad.count()
    if n:
        bad.write.mode("append").parquet(path)
    return n


def backfill_job(spark: SparkSession, responses: DataFrame, series: DataFrame, locations: DataFrame,
                 history_path: str, as_of, quarantine_path: str | None = None) -> int:
    """Replace the stored history with the backfill of ``as_of``; returns the rows written.

    Unusable responses go to the quarantine table first, when one is given.
    If no run is usable the stored history is left as it was and 0 is returned.
    The rebuilt rows are checkpointed first, so the replacement never reads the
    path it overwrites.
    """
    shared_dir(spark)
    landing = feeds.Landing(responses, series, locations, ["backfill"], window_end=day_before(as_of, -BACKFILL_DAYS_AFTER))
    if quarantine_path:
        quarantine_job(spark, landing, quarantine_path)
    rows = backfill_rows(landing.joined(), as_of).checkpoint(eager=True)
    n = rows.count()
    if n == 0:
        return 0
    sinks.replace_history(rows, history_path)
    return n


def refresh_job(spark: SparkSession, responses: DataFrame, series: DataFrame, locations: DataFrame,
                history_path: str, as_of, quarantine_path: str | None = None) -> int:
    """Merge the refresh batch of ``as_of`` into the history; rewrites only touched dates.

    Unusable responses of the date go to the quarantine table first, when one
    is given. Returns the batch size; an empty batch writes nothing. Running it
    again gives the same history, since the batch replaces its own keys.
    """
    shared_dir(spark)
    landing = feeds.Landing(responses, series, locations, ["refresh"], day_before(as_of))
    if quarantine_path:
        quarantine_job(spark, landing, quarantine_path)
    return apply_batch(spark, refresh_batch(landing.joined(), as_of), history_path)


def backfill_utc_clock_job(spark: SparkSession, responses: DataFrame, series: DataFrame, locations: DataFrame,
                           path: str, as_of, history_path: str | None = None) -> int:
    """Write the history as older runs built it (UTC weather clock) to its own table.

    Refuses to write over ``history_path``, the current history. Returns the
    rows written.
    """
    if history_path is not None and path.rstrip("/") == history_path.rstrip("/"):
        raise ValueError("the UTC-clock rebuild must not overwrite the current history")
    landing = feeds.Landing(responses, series, locations, ["backfill"], window_end=day_before(as_of, -BACKFILL_DAYS_AFTER))
    rows = backfill_rows(landing.joined("utc"), as_of)
    sinks.replace_history(rows, path)
    return sinks.read_history(spark, path).count()


def apply_batch(spark: SparkSession, batch: DataFrame, history_path: str) -> int:
    """Upsert a batch into a date-partitioned history, rewriting only its dates.

    The batch is materialised first (a checkpoint in the shared folder), so
    the touched dates and the merge see the same rows even if an executor is
    lost and a stage is recomputed. Without a history the batch becomes it.
    """
    shared_dir(spark)
    batch = batch.checkpoint(eager=True)
    dates = [r[0] for r in batch.select(F.to_date("time").alias("d")).distinct().collect()]
    if not dates:
        return 0
    if not sinks.history_exists(spark, history_path):
        sinks.replace_history(batch, history_path)
        return batch.count()
    touched = sinks.read_history(spark, history_path, dates)
    merged = upsert(touched, batch).checkpoint(eager=True)
    sinks.overwrite_history_dates(merged, history_path)
    return batch.count()


def replay_days(spark: SparkSession, responses: DataFrame, series: DataFrame, locations: DataFrame,
                work: str, first, last, backfill: bool = True) -> None:
    """Backfill at ``first``, then refresh each date through ``last``, resumably.

    Without ``backfill`` the first refresh that has rows starts the history.

    The history lives in ``<work>/history``; ``<work>/progress`` records each
    applied date after its write, so a restart resumes at the first date not
    yet applied. Re-applying a date is harmless: a batch replaces its own keys.
    The landed rows are decoded and joined once and written to
    ``<work>/refresh_batches``, partitioned by request date, so each day reads
    only its own partition.
    """
    first_d, last_d = as_date(first), as_date(last)
    history_path, progress_path = f"{work}/history", f"{work}/progress"
    applied = (spark.read.parquet(progress_path).agg(F.max("as_of")).first()[0]
               if sinks.table_exists(spark, progress_path) else None)
    if applied is None:
        if backfill:
            landed = feeds.Landing(responses, series, locations, ["backfill"], window_end=day_before(first_d, -BACKFILL_DAYS_AFTER))
            sinks.replace_history(backfill_rows(landed.complete_hours(), first_d), history_path)
            _record(spark, progress_path, first_d, "backfill")
        applied = first_d - dt.timedelta(days=1)
    batches_path = f"{work}/refresh_batches"
    if not sinks.table_exists(spark, batches_path):
        hours = feeds.Landing(responses, series, locations, ["refresh"]).complete_hours()
        per_request = feeds.newest_per_key(hours, ["window_start", "city", "time"], WINNER_ORDER, VALUE_COLUMNS)
        per_request.write.mode("overwrite").partitionBy("window_start").parquet(batches_path)
    if not sinks.table_exists(spark, batches_path):  # no refresh landed at all
        return
    day = max(applied + dt.timedelta(days=1), first_d)
    while day <= last_d:
        start = day - dt.timedelta(days=REFRESH_DAYS_BEFORE)
        end = day + dt.timedelta(days=REFRESH_DAYS_AFTER)
        batch = (spark.read.parquet(batches_path).where(F.col("window_start") == F.lit(start))
                 .where(in_days(F.col("time"), start, end)).select(*HISTORY_COLUMNS))
        apply_batch(spark, batch, history_path)
        _record(spark, progress_path, day, "refresh")
        day += dt.timedelta(days=1)


def _record(spark: SparkSession, progress_path: str, day: dt.date, step: str) -> None:
    spark.createDataFrame([(day, step)], "as_of date, step string").write.mode("append").parquet(progress_path)
