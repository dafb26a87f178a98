"""Readers of the landed and stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Declaring the schema keeps the scan free of inference, and Parquet's
    column pruning and filter pushdown still apply to what the job selects.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def weather_series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_series")


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aqi_history")


def forecast_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_updates")


def model_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_weights")


def feed_plan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_plan")
