"""Landed files as a stream, and the status of every response seen so far.

Both landing folders are read as one stream (each with its declared schema),
so one ``foreachBatch`` sees responses and weather series in landing order.
Each batch adds one narrow row per response, its check and reason, to a store
that is partitioned by a hash bucket of ``run_id``. A run's two feeds can land in
different batches, so a batch reads back the buckets of the runs it touched.
Readers drop repeated rows, so re-running a batch after a failure, or landing a
file twice, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.feeds import Landing
from hazecast.schemas import RESPONSES_SCHEMA, WEATHER_SERIES_SCHEMA
from hazecast.sources import landing as L
from hazecast.sources.sinks import table_exists

RUN_BUCKETS = 16
SOURCE = "source"


def run_bucket(col: str = "run_id"):
    """Storage bucket of a run: a stable hash, spreading runs evenly."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(RUN_BUCKETS)).cast("int")


def landed_streams(spark: SparkSession, responses_dir: str, series_dir: str,
                   max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Streams of both landing folders, in their table schemas."""
    def reader(schema, path):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    return reader(RESPONSES_SCHEMA, responses_dir), reader(WEATHER_SERIES_SCHEMA, series_dir)


def landed_stream(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Both landing folders as one stream of rows tagged with their source table."""
    return responses.select(F.lit(L.SOURCE_RESPONSES).alias(SOURCE), "*").unionByName(
        series.select(F.lit(L.SOURCE_SERIES).alias(SOURCE), "*"), allowMissingColumns=True)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``responses`` and ``weather_series`` rows of one micro-batch, in their table schemas."""
    resp = batch.where(F.col(SOURCE) == L.SOURCE_RESPONSES).select(*RESPONSES_SCHEMA.fieldNames())
    ser = batch.where(F.col(SOURCE) == L.SOURCE_SERIES).select(*WEATHER_SERIES_SCHEMA.fieldNames())
    return resp, ser


def append_by_bucket(df: DataFrame, path: str) -> None:
    """Append rows partitioned by ``bucket``, one file per bucket per write."""
    df.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace only the buckets present in ``df``, one file per bucket."""
    (df.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


class LandingState:
    """The store of response statuses under ``root``."""

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame):
        self.spark, self.root, self.locations = spark, root.rstrip("/"), locations

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, buckets: list[int] | None) -> DataFrame | None:
        if not table_exists(self.spark, self.path(name)):
            return None
        df = self.spark.read.parquet(self.path(name))
        if buckets is not None:
            df = df.where(F.col("bucket").isin(buckets))
        return df

    def absorb(self, responses: DataFrame, series: DataFrame) -> tuple[DataFrame, list[int]]:
        """Add a batch's responses to the store; returns the batch's runs and their buckets.

        Every run of the batch counts as touched, even when all its responses
        were already stored, so a re-run batch redoes its merges.
        """
        landing = Landing(responses, series, self.locations)
        runs = (responses.select("run_id").unionByName(series.select("run_id")).distinct()
                .withColumn("bucket", run_bucket()).checkpoint(eager=True))
        buckets = sorted(r[0] for r in runs.select("bucket").distinct().collect())
        if not buckets:
            return runs, buckets
        status = landing.status().withColumn("bucket", run_bucket())
        known = self._read("status", buckets)
        if known is not None:
            status = status.join(known.select(SOURCE, "response_id"), [SOURCE, "response_id"], "left_anti")
        status = status.checkpoint(eager=True)
        append_by_bucket(status, self.path("status"))
        return runs, buckets

    def status(self, runs: DataFrame, buckets: list[int]) -> DataFrame:
        """Stored response status of the given runs, one row per response."""
        df = self._read("status", buckets)
        return df.join(runs.select("run_id"), "run_id", "left_semi").dropDuplicates(["run_id", SOURCE, "response_id"])
