"""Writers and readers of the tables this library maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from hazecast.sources import snapshots

DATE = "date"


def with_local_date(df: DataFrame) -> DataFrame:
    """Add the partition column: the local date of ``time``."""
    return df.withColumn(DATE, F.to_date(F.col("time")))


def replace_history(df: DataFrame, path: str) -> None:
    """Replace the whole stored history in one step, partitioned by local date.

    Until the new history is complete, readers and later runs see the old one.
    """
    snapshots.write(with_local_date(df.select(*HISTORY_COLUMNS)), path, DATE, keep_others=False)


def overwrite_history_dates(df: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Replace the local dates present in ``df`` in one step; other dates stay untouched."""
    snapshots.write(with_local_date(df.select(*HISTORY_COLUMNS, *(extra or []))), path, DATE, keep_others=True)


def history_exists(spark: SparkSession, path: str) -> bool:
    """Whether a history is stored at ``path``."""
    return snapshots.exists(spark, path)


def read_history(spark: SparkSession, path: str, dates: list | None = None, extra: list[str] | None = None) -> DataFrame:
    """Read a stored history; with ``dates`` only those partitions are scanned."""
    df = snapshots.read(spark, path, None if dates is None else [str(x) for x in dates])
    return df.select(*HISTORY_COLUMNS, *(extra or []))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """A history exchanged as CSV (header, ``time`` as ``yyyy-MM-dd HH:mm:ss``); a missing file reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return (spark.read.schema(HISTORY_SCHEMA).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def write_history_csv(df: DataFrame, path: str) -> None:
    """Replace a history exchanged as CSV: header, ``time`` first, rows by city then time."""
    (df.select(*HISTORY_COLUMNS).orderBy("city", "time").write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path)
        return True
    except Exception as err:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def write_forecast_csv(df: DataFrame, path: str) -> None:
    """Replace the published forecast: CSV with a header, ordered by city then time.

    A global sort range-partitions the rows, so the part files follow one
    another in order without funnelling the forecast through one task.
    """
    (df.orderBy("city", "time").write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def read_forecast_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a published forecast back with its declared schema."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("mode", "FAILFAST").csv(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
