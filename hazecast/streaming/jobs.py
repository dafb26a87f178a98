"""Streaming jobs over landed files: history upsert, forecast publication,
quarantine and run status.

Each job is one Structured Streaming query that merges every micro-batch into
the job's own tables. History and forecast take complete fetch runs from
``run_feeds``, so a batch never rereads what landed before; quarantine and run
status keep one narrow row per response. Every merge is idempotent, so a batch
re-run after a failure (same batch id, restarted from the checkpoint) or a file
landed twice changes nothing. Watermarks do not fit here: the newest fetch must
win however late it lands, so what was written last lives in the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.scoring import linear_score
from hazecast.operators.feeds import Landing, newest_per_key
from hazecast.plans.history_build import VALUE_COLUMNS, WINNER_ORDER, landed_candidates, upsert
from hazecast.schemas import FORECAST_COLUMNS, HISTORY_COLUMNS, SCORE
from hazecast.session import shared_dir
from hazecast.sources import landing as L
from hazecast.sources import sinks, snapshots
from hazecast.sources.sinks import table_exists
from hazecast.functions.timecols import in_date_columns
from hazecast.streaming import run_feeds
from hazecast.streaming.landing_state import (LandingState, landed_stream, landed_streams, overwrite_buckets, run_bucket,
                                               split_batch)

STREAM_EXTRA = ["fetched_at", "run_id"]
CITY_BUCKETS = 16


def city_bucket():
    return F.pmod(F.xxhash64(F.col("city")), F.lit(CITY_BUCKETS)).cast("int")


class HistoryUpsert:
    """Keeps a date-partitioned history current: the newest fetch of every hour wins.

    Rows carry the ``fetched_at`` and ``run_id`` of the run that wrote them
    (null for rows of the starting table), so a late file of an older fetch
    never undoes a newer value.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def start_from(self, history: DataFrame) -> None:
        """Seed the table from a stored history, once."""
        if not sinks.history_exists(self.spark, self.path):
            seeded = history.select(*HISTORY_COLUMNS, F.lit(None).cast("timestamp").alias("fetched_at"),
                                    F.lit(None).cast("long").alias("run_id"))
            sinks.overwrite_history_dates(seeded, self.path, STREAM_EXTRA)

    def apply(self, landing: Landing) -> None:
        """Merge complete runs; only the dates of their hours are read and rewritten."""
        cand = newest_per_key(landed_candidates(landing.complete_hours()), ["city", "time"], WINNER_ORDER, VALUE_COLUMNS)
        cand = cand.select(*HISTORY_COLUMNS, *STREAM_EXTRA).checkpoint(eager=True)
        dates = [r[0] for r in cand.select(F.to_date("time")).distinct().collect()]
        if not dates:
            return
        touched = sinks.read_history(self.spark, self.path, dates, STREAM_EXTRA)
        current = touched.where(F.col("fetched_at").isNotNull()).groupBy("city", "time").agg(
            F.max(F.struct("fetched_at", "run_id")).alias("_cur"))
        newer = F.col("_cur").isNull() | (F.struct("fetched_at", "run_id") > F.col("_cur"))
        winners = cand.join(current, ["city", "time"], "left").where(newer).drop("_cur")
        merged = upsert(touched, winners).checkpoint(eager=True)
        sinks.overwrite_history_dates(merged, self.path, STREAM_EXTRA)

    def result(self) -> DataFrame:
        return sinks.read_history(self.spark, self.path, extra=["fetched_at"])


class ForecastPublisher:
    """Publishes each location's forecast from its newest usable forecast run.

    The table under ``path`` holds, for each hash bucket of locations, the scored
    hours and a list of the run that each location shows. Both change in one step,
    so a write that breaks off leaves the publication as it was. The list has one
    row per location, however many runs were published.
    """

    ROWS, RUNS = "rows", "runs"

    def __init__(self, spark: SparkSession, path: str, weights: dict[str, float]):
        self.spark, self.path, self.weights = spark, path.rstrip("/"), weights

    def _stored(self, kind: str, buckets: list[int]) -> DataFrame:
        return snapshots.read(self.spark, self.path, [f"{kind}-{b}" for b in buckets])

    def apply(self, landing: Landing) -> None:
        usable = landing.runs().where(F.col("usable") & (F.col("mode") == L.FORECAST) & F.col("city").isNotNull())
        best = usable.groupBy("city").agg(F.max(F.struct("fetched_at", "run_id")).alias("_new"))
        exists = snapshots.exists(self.spark, self.path)
        if exists:
            shown = self._stored(self.RUNS, range(CITY_BUCKETS)).select("city", F.struct("fetched_at", "run_id").alias("_cur"))
            best = best.join(shown, "city", "left").where(F.col("_cur").isNull() | (F.col("_new") > F.col("_cur")))
        winners = best.select("city", F.col("_new.fetched_at").alias("fetched_at"),
                              F.col("_new.run_id").alias("run_id")).checkpoint(eager=True)
        buckets = [r[0] for r in winners.select(city_bucket()).distinct().collect()]
        if not buckets:
            return
        hours = landing.joined().where((F.col("mode") == L.FORECAST)
                                       & in_date_columns(F.col("time"), F.col("window_start"), F.col("window_end")))
        scored = (hours.join(winners.select("run_id"), "run_id", "left_semi").withColumn(SCORE, linear_score(self.weights))
                  .select(*FORECAST_COLUMNS, "run_id", "fetched_at"))
        parts = []
        for kind, new in ((self.ROWS, scored), (self.RUNS, winners)):
            if exists:
                # A newer run without hours leaves nothing to show, not the older run's hours.
                kept = self._stored(kind, buckets).join(winners.select("city"), "city", "left_anti")
                new = kept.unionByName(new, allowMissingColumns=True)
            parts.append(new.withColumn("part", F.concat(F.lit(f"{kind}-"), city_bucket())))
        table = parts[0].unionByName(parts[1], allowMissingColumns=True)
        # A bucket whose locations show no hour any more must not keep its old ones: its list stands in for them.
        snapshots.write(table, self.path, "part", keep_others=True, emptied=[f"{self.ROWS}-{b}" for b in buckets])

    def result(self) -> DataFrame | None:
        if not snapshots.exists(self.spark, self.path):
            return None
        return self._stored(self.ROWS, range(CITY_BUCKETS)).select(*FORECAST_COLUMNS, "run_id", "fetched_at")


class QuarantineAppend:
    """Appends every unusable response once, with its landing time."""

    COLUMNS = ["source", "response_id", "run_id", "name", "feed", "mode", "fetched_at", "status", "reason",
               "landed_at"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def apply(self, state: LandingState, runs: DataFrame, buckets: list[int]) -> None:
        self.add(state.status(runs, buckets).where(F.col("reason").isNotNull()))

    def add(self, bad: DataFrame) -> None:
        """Append the given unusable responses that are not there yet."""
        bad = bad.select(*self.COLUMNS)
        if table_exists(self.spark, self.path):
            done = self.spark.read.parquet(self.path).select("source", "response_id")
            bad = bad.join(done, ["source", "response_id"], "left_anti")
        bad = bad.checkpoint(eager=True)
        if not bad.isEmpty():
            bad.write.mode("append").parquet(self.path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path).dropDuplicates(["source", "response_id"]).select(*self.COLUMNS)


class RunStatusTracker:
    """Keeps one row per run, updated when its other feed lands; adds ``usable_at``."""

    COLUMNS = ["run_id", "city", "mode", "fetched_at", "air_ok", "weather_ok", "usable", "responses", "usable_at"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def apply(self, state: LandingState, runs: DataFrame, buckets: list[int]) -> None:
        status = state.status(runs, buckets)
        good = F.col("reason").isNull()
        air = good & (F.col("source") == L.SOURCE_RESPONSES) & (F.col("feed") == L.AIR_FEED)
        wx = good & L.is_weather_for_mode()
        landed = status.groupBy("run_id").agg(
            F.min(F.when(air, F.col("landed_at"))).alias("_air_at"),
            F.min(F.when(wx, F.col("landed_at"))).alias("_wx_at"))
        fresh = L.run_status(status).join(landed, "run_id", "left").select(
            "run_id", "city", "mode", "fetched_at", "air_ok", "weather_ok", "usable",
            F.col("responses").cast("long"), F.greatest("_air_at", "_wx_at").alias("usable_at"))
        fresh = fresh.withColumn("usable_at", F.when(F.col("usable"), F.col("usable_at")))
        fresh = fresh.withColumn("bucket", run_bucket())
        if table_exists(self.spark, self.path):
            kept = (self.spark.read.parquet(self.path).where(F.col("bucket").isin(buckets))
                    .join(fresh.select("run_id"), "run_id", "left_anti"))
            fresh = kept.unionByName(fresh)
        overwrite_buckets(fresh.checkpoint(eager=True), self.path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*self.COLUMNS)


def _process(spark: SparkSession, stream: DataFrame, per_batch, checkpoint_dir: str) -> None:
    """Process every landed file not yet processed, then stop (``availableNow``).

    Restarting with the same ``checkpoint_dir`` resumes after the last committed micro-batch.
    """
    query = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _run_complete(spark: SparkSession, landing: dict, locations: DataFrame, work: str, modes: list[str], handler,
                  quarantine: QuarantineAppend | None, max_files_per_trigger: int | None) -> None:
    """Give every complete run of ``modes`` to ``handler`` once both its feeds have landed."""
    shared_dir(spark)
    run_feeds.use_keyed_state(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        released = batch.checkpoint(eager=True)
        if quarantine:
            quarantine.add(run_feeds.unusable(released))
        handler.apply(run_feeds.as_landing(released, locations))

    streams = landed_streams(spark, landing["responses"], landing["weather_series"], max_files_per_trigger)
    _process(spark, run_feeds.complete_runs(*streams, locations, modes), per_batch, f"{work}/checkpoint")


def _run_statuses(spark: SparkSession, landing: dict, locations: DataFrame, work: str, handler,
                  max_files_per_trigger: int | None) -> None:
    """Give the runs that each batch touched to ``handler``, with the status of all their responses."""
    shared_dir(spark)
    state = LandingState(spark, f"{work}/state", locations)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        runs, buckets = state.absorb(*split_batch(batch))
        if buckets:
            handler.apply(state, runs, buckets)

    streams = landed_streams(spark, landing["responses"], landing["weather_series"], max_files_per_trigger)
    _process(spark, landed_stream(*streams), per_batch, f"{work}/checkpoint")


def stream_history_upsert(spark: SparkSession, landing: dict, locations: DataFrame, history: DataFrame,
                          work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process newly landed files into the history under ``work``; the history so far.

    ``landing`` maps ``responses`` and ``weather_series`` to their landing
    folders. ``history`` seeds the table on the first run only. Unusable
    responses are quarantined in ``<work>/quarantine`` on the way.
    """
    handler = HistoryUpsert(spark, f"{work}/history")
    handler.start_from(history)
    quarantine = QuarantineAppend(spark, f"{work}/quarantine")
    _run_complete(spark, landing, locations, work, ["backfill", "refresh"], handler, quarantine, max_files_per_trigger)
    return handler.result()


def stream_forecast_publish(spark: SparkSession, landing: dict, locations: DataFrame, weights: dict[str, float],
                            work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the newest usable forecast per location from newly landed files; the publication."""
    handler = ForecastPublisher(spark, f"{work}/forecast", weights)
    _run_complete(spark, landing, locations, work, [L.FORECAST], handler, None, max_files_per_trigger)
    return handler.result()


def stream_response_quarantine(spark: SparkSession, landing: dict, locations: DataFrame, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine unusable responses from newly landed files; the quarantine table."""
    handler = QuarantineAppend(spark, f"{work}/quarantine")
    _run_statuses(spark, landing, locations, work, handler, max_files_per_trigger)
    return handler.result()


def stream_run_status(spark: SparkSession, landing: dict, locations: DataFrame, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Track run status from newly landed files; one row per run seen."""
    handler = RunStatusTracker(spark, f"{work}/runs")
    _run_statuses(spark, landing, locations, work, handler, max_files_per_trigger)
    return handler.result()
