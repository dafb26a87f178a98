"""The chronological train/test split, without a global window.

Row ``i`` of the order ``(time, city, us_aqi, features...)`` gets index ``i``;
the first ``floor(0.8 * n)`` rows train. A single ordered window would pull
every row into one task. Instead the global position is assembled from three
levels, each sized by something the data cannot blow up:

1. rows per ``(time, city)`` key, aggregated partially before the shuffle;
2. the offset of each key within its hour (a window per hour over key counts),
   and the offset of each hour (a running sum over one row per distinct hour,
   which the calendar bounds);
3. the position of a row within its key (a window per ``(time, city)``, which
   reuses the partitioning of the join that attaches the offsets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.feeds import complete
from hazecast.schemas import FEATURES, HISTORY_COLUMNS, LABEL

TRAIN_NUMERATOR, TRAIN_DENOMINATOR = 4, 5  # 80% of the rows train
SPLIT_COLUMNS = ["row_index", "split", "test_index"] + HISTORY_COLUMNS


def ordered_split(history: DataFrame) -> DataFrame:
    """Complete history rows with ``row_index``, ``split`` and ``test_index``."""
    rows = complete(history, HISTORY_COLUMNS)
    keys = rows.groupBy("time", "city").agg(F.count(F.lit(1)).alias("k"))
    before = Window.partitionBy("time").orderBy("city").rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("city_offset", F.coalesce(F.sum("k").over(before), F.lit(0)))
    hours = keys.groupBy("time").agg(F.sum("k").alias("hour_rows"))
    # One row per distinct hour: small enough for a single ordered window.
    earlier = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    hours = hours.select(
        "time",
        F.coalesce(F.sum("hour_rows").over(earlier), F.lit(0)).alias("hour_offset"),
        F.sum("hour_rows").over(everything).alias("n"),
    )
    offsets = keys.join(hours, "time").select(
        "time", "city", (F.col("hour_offset") + F.col("city_offset")).alias("base"), "n")
    within = Window.partitionBy("time", "city").orderBy(*[F.col(c) for c in [LABEL] + FEATURES])
    # Neither side is bounded, and the window needs the rows of a key together anyway: no broadcast.
    indexed = rows.join(offsets.hint("merge"), ["time", "city"]).withColumn(
        "row_index", (F.col("base") + F.row_number().over(within) - 1).cast("long"))
    cut = F.expr(f"(n * {TRAIN_NUMERATOR}) div {TRAIN_DENOMINATOR}")
    train = F.col("row_index") < cut
    return indexed.select(
        "row_index",
        F.when(train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(train, F.lit(None).cast("long")).otherwise(F.col("row_index") - cut).cast("long").alias("test_index"),
        *HISTORY_COLUMNS,
    )


def split_sizes(split: DataFrame, spark) -> DataFrame:
    """Rows per split; a split with no rows still appears with 0."""
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return both.join(counts, "split", "left").select("split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
