"""Per-group Pearson correlation matrices, equal-width histograms and distances between distributions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.session import shared_dir

BINS = 30
#: Most bounds (a group, a column and two numbers each) that are sent to every task.
BROADCAST_BOUNDS = 1_000_000


def _clean(c: str) -> Column:
    """A numeric column as double with NaN turned into null."""
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def correlation_pairs(df: DataFrame, columns: list[str], by: str = "city") -> DataFrame:
    """Pearson correlation of every pair with ``feature_a > feature_b`` (byte order), per group.

    Each pair uses its own pairwise-complete rows. Every row is offered once per
    pair as ``(pair, a, b)``, and the numerically stable ``regr_*`` aggregates
    give each pair's centred co-moments; they aggregate partially within the
    generating stage, so only one partial row per group and pair is shuffled.
    A constant column or fewer than two rows gives null, never a division error.
    """
    names = sorted(columns)
    pairs = [(a, b) for b, a in combinations(names, 2)]  # a > b
    cleaned = df.select(by, *[_clean(c).alias(c) for c in names])
    offered = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
                        for i, (a, b) in enumerate(pairs)])
    moments = cleaned.select(by, F.inline(offered)).groupBy(by, "pair").agg(
        F.regr_sxy("a", "b").alias("sab"), F.regr_syy("a", "b").alias("saa"), F.regr_sxx("a", "b").alias("sbb"))
    saa, sbb = F.col("saa"), F.col("sbb")
    corr = F.when((saa > 0) & (sbb > 0), F.col("sab") / F.sqrt(saa * sbb))
    idx = F.col("pair") + 1
    return moments.select(
        by,
        F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), idx).alias("feature_a"),
        F.element_at(F.array(*[F.lit(b) for _, b in pairs]), idx).alias("feature_b"),
        corr.alias("corr"),
    )


def histogram(df: DataFrame, columns: list[str], by: str = "city", bins: int = BINS) -> DataFrame:
    """Equal-width counts of each column per group, empty bins included.

    Over a group's non-null, non-NaN values: ``lo = min``, ``hi = max`` (widened
    by 0.5 each way when equal), ``w = (hi - lo) / bins``. A value falls in the
    largest bin ``b`` with ``lo + b * w <= x``, so bins are left-closed and the
    maximum lands in the last bin. The bounds come first. With them each task
    counts its own rows by bin, so what is shuffled depends on the number of groups,
    columns and bins, not of rows. Only more than BROADCAST_BOUNDS bounds are
    joined by a shuffle, whose skewed partitions Spark splits.
    """
    shared_dir(df.sparkSession)
    values = df.select(by, *[_clean(c).alias(c) for c in columns]).unpivot(
        [by], columns, "feature", "value").where(F.col("value").isNotNull())
    bounds = values.groupBy(by, "feature").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        by, "feature",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins).checkpoint(eager=True)
    lo, w, x = F.col("lo"), F.col("w"), F.col("value")
    guess = F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when(lo + guess * w > x, guess - 1).otherwise(guess)
    b = F.when((down < bins - 1) & (lo + (down + 1) * w <= x), down + 1).otherwise(down)
    few = bounds.count() <= BROADCAST_BOUNDS
    counts = (values.join(F.broadcast(bounds) if few else bounds.hint("merge"), [by, "feature"])
              .groupBy(by, "feature", b.alias("bin")).agg(F.count("*").alias("count")))
    grid = bounds.select(by, "feature", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [by, "feature", "bin"], "left").select(
        by, "feature", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def distribution_drift(stored: DataFrame, fresh: DataFrame, columns: list[str], by: str = "city", buckets: int = 1024) -> DataFrame:
    """How far the ``fresh`` values of each column and group lie from the ``stored`` ones.

    ``distance`` is the Kolmogorov-Smirnov statistic: the largest difference
    between the shares of both sets at or below any number. ``outside`` counts
    fresh values beyond the stored minimum or maximum. Nulls and NaN are left out;
    groups without values in both sets have no row.

    Equal values are counted first. Running totals then start from those of
    equal-width buckets, so no task has to order all values of a large group.
    """
    shared_dir(stored.sparkSession)
    both = [rows.select(by, F.lit(new).alias("new"), *[_clean(c).alias(c) for c in columns]) for rows, new in ((stored, False), (fresh, True))]
    values = both[0].unionByName(both[1]).unpivot([by, "new"], columns, "measure", "value").where(F.col("value").isNotNull())
    keys = [by, "measure"]
    counts = values.groupBy(*keys, "value").agg(F.count_if(~F.col("new")).alias("old_n"), F.count_if("new").alias("new_n")).checkpoint()
    known = F.when(F.col("old_n") > 0, F.col("value"))
    totals = counts.groupBy(*keys).agg(
        F.sum("old_n").alias("stored_values"), F.sum("new_n").alias("forecast_values"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.min(known).alias("old_lo"), F.max(known).alias("old_hi")).where("stored_values > 0 AND forecast_values > 0")
    x, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    place = F.nanvl((x - lo) / (hi - lo), F.lit(0.0))  # infinite bounds leave one bucket besides the last
    rows = counts.join(totals, keys).withColumn("bucket", F.when(x == hi, buckets).otherwise(F.floor(place * buckets)).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "bucket").agg(F.sum("old_n").alias("old_b"), F.sum("new_n").alias("new_b")).select(
        *keys, "bucket", *[F.coalesce(F.sum(f"{c}_b").over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("old", "new")])
    upto = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    old, new = ((F.col(f"{c}_start") + F.sum(f"{c}_n").over(upto)) / F.col(total) for c, total in (("old", "stored_values"), ("new", "forecast_values")))
    shares = rows.join(starts, [*keys, "bucket"]).withColumn("gap", F.abs(old - new))
    beyond = (x < F.col("old_lo")) | (x > F.col("old_hi"))
    return shares.groupBy(*keys, "stored_values", "forecast_values").agg(
        F.max("gap").alias("distance"), F.sum(F.when(beyond, F.col("new_n")).otherwise(0)).alias("outside"))
