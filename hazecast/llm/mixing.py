"""Mix documents of many sources towards weighted shares, with a limit on repetition.

Water-filling: each source gets words in proportion to its weight, up to a
number of passes over it; what a full source leaves goes to the others by
weight. Sources are then repeated whole as often as fits, and a seeded selection
of their documents once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import join_narrow, saved

#: The seeded order of a source's documents is summed in this many steps before single documents are looked at.
STEP_BITS = 12

#: Documents that may fill the gap between a source's selection and its target.
FILLERS = 3

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A document's place in the seeded order, from 0 to 2**63 - 1."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(2**63 - 1))


def targets(sizes: DataFrame, weights: tuple[float, ...], most_passes: float) -> DataFrame:
    """Words to take of each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources take the
    weights in turn in the order of their names, null last. Targets add up to
    all sizes; none exceeds ``most_passes`` times its source's size.
    """
    if most_passes < 1:
        raise ValueError("most_passes must be at least 1, or the targets cannot add up to all sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
    limited = weighed.withColumn("cap", F.col("source_size") * float(most_passes))
    # In this order, sources fill up one after the other as the common level rises.
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    level = limited.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    common = F.max(F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.coalesce(F.least("cap", common * F.col("weight")), "cap").alias("target"))


def plan(measured: DataFrame, weights: tuple[float, ...], most_passes: float) -> DataFrame:
    """How often each source is taken: ``source, source_size, target, passes, last_draw, fillers``.

    ``measured`` has ``source``, ``size`` and ``draw`` per document. All
    documents are taken ``passes`` times, and those up to ``last_draw`` in the
    seeded order once more, as far as they fit. Of those behind them, up to
    FILLERS documents fill the gap, each the one whose size comes nearest to the
    words still missing.
    """
    step = F.shiftright("draw", 63 - STEP_BITS).alias("step")
    steps = saved(measured.groupBy("source", step).agg(F.sum("size").alias("words")), "steps")
    wanted = targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = saved(wanted.withColumn("passes", passes).withColumn("more", F.col("target") - F.col("passes") * F.col("source_size")), "targets")

    so_far = F.sum("words").over(Window.partitionBy("name").orderBy("step"))
    named = steps.withColumnRenamed("source", "name").withColumn("end", so_far).withColumn("begin", F.col("end") - F.col("words"))
    edge = wanted.join(named, F.col("source").eqNullSafe(F.col("name")) & (F.col("more") > 0) & (F.col("begin") <= F.col("more")) & (F.col("more") < F.col("end")))
    edge = saved(edge.select(F.col("source").alias("name"), F.col("step").alias("at"), (F.col("more") - F.col("begin")).alias("missing")), "edges")

    inside = join_narrow(measured, edge, F.col("source").eqNullSafe(F.col("name")) & (step == F.col("at")))
    taken = F.sum("size").over(Window.partitionBy("name").orderBy("draw"))  # equal draws count together
    last = inside.withColumn("taken", taken).where(F.col("taken") <= F.col("missing"))
    last = last.groupBy("name").agg(F.max("draw").alias("last"), F.max("taken").alias("filled"))
    edge = edge.withColumn("least", F.shiftleft("at", 63 - STEP_BITS) - 1)
    found = edge.join(last.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")), "left")
    found = saved(found.select("name", F.coalesce("last", "least").alias("last_draw"), (F.col("missing") - F.coalesce("filled", F.lit(0))).alias("gap"), F.array().cast("array<long>").alias("fillers")), "gaps")

    for _ in range(FILLERS):
        fits = (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap"))
        left = (F.col("draw") > F.col("last_draw")) & ~F.array_contains("fillers", F.col("draw"))
        behind = join_narrow(measured, found, F.col("source").eqNullSafe(F.col("name")) & left & fits)
        behind = behind.groupBy("name", "draw", "gap").agg(F.sum("size").alias("size")).where(fits)  # equal draws count together
        nearest = behind.groupBy(F.col("name").alias("of")).agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "draw", "size")).alias("new"))
        found = found.join(nearest, F.col("name").eqNullSafe(F.col("of")), "left")
        fillers = F.when(F.col("new").isNull(), F.col("fillers")).otherwise(F.array_append("fillers", F.col("new.draw")))
        found = saved(found.select("name", "last_draw", (F.col("gap") - F.coalesce("new.size", F.lit(0))).alias("gap"), fillers.alias("fillers")), "gaps")
    return saved(
        wanted.join(found, F.col("source").eqNullSafe(F.col("name")), "left")
        .select("source", "source_size", "target", "passes", F.coalesce("last_draw", F.lit(-1)).alias("last_draw"), F.coalesce("fillers", F.array().cast("array<long>")).alias("fillers")),
        "mix",
    )


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return saved(docs.select("doc_id", "source", n_words("text").alias("size"), _draw(seed).alias("draw")), "sizes")


def _copies() -> Column:
    return F.col("passes") + F.when((F.col("draw") <= F.col("last_draw")) | F.array_contains("fillers", F.col("draw")), 1).otherwise(0)


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: float = 3, seed: int = 1) -> DataFrame:
    """The documents of the mixture, repeated as often as it takes them, with all their columns.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A null source is a
    source of its own. Sizes are words; a null or empty text has none, and an
    empty table gives an empty mixture. Rows that repeat another one exactly are
    taken as often as it. The same seed and rows give the same mixture.
    """
    amounts = plan(_measured(docs, seed), weights, most_passes).select(F.col("source").alias("name"), "passes", "last_draw", "fillers")
    rows = docs.select(F.struct("*").alias("doc"), "source", _draw(seed).alias("draw"))
    joined = join_narrow(rows, amounts, F.col("source").eqNullSafe(F.col("name")))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), _copies().cast("int")))).select("doc.*")


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: float = 3, seed: int = 1) -> DataFrame:
    """What :func:`mix` takes, per document: ``doc_id, size, source_size, target, taken`` in words."""
    measured = _measured(docs, seed)
    amounts = plan(measured, weights, most_passes).withColumnRenamed("source", "name")
    joined = join_narrow(measured, amounts, F.col("source").eqNullSafe(F.col("name")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mixture of the sources takes of each document, with at most three passes."""
    return taken_words(spark.read.parquet(f"{folder}/documents.parquet"))
