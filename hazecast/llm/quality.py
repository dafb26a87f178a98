"""Rules on text statistics, and outliers among a language's and source's documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.common import join_narrow, saved

WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more; windows are told apart by 64-bit hashes."""
    def windows(codes: Column) -> Column:
        n = F.greatest(F.size(codes) - 2, F.lit(0))
        later = F.zip_with(F.slice(codes, 2, n), F.slice(codes, 3, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(F.slice(codes, 1, n), later, lambda a, b: F.xxhash64(a, b))

    def places(found: Column) -> Column:
        """Where the repeated windows begin, in ascending order."""
        ordered = F.sort_array(F.transform(found, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))

        def repeated(rows: Column) -> Column:
            codes = F.transform(rows, lambda x: x["code"])
            return _let(codes, lambda c: F.sort_array(F.filter(
                F.zip_with(rows, F.zip_with(F.concat(F.array(F.lit(None).cast("long")), c), F.slice(c, 2, F.size(c)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                           lambda x, near: F.when((x["code"] == near["a"]) | (x["code"] == near["b"]), x["at"])),
                lambda at: at.isNotNull())))
        return _let(ordered, repeated)

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: _let(
        windows(codes),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_let(places(found), covered))))


def statistics(text: Column | str) -> Column:
    """Counts of one text as a struct; all are 0 for a null text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to
    an earlier one) and ``n_repeat_words`` (words in three-word windows that
    occur twice or more).
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(text, lambda t: _let(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    )))


#: Steps of a measure's fixed-point value in one unit; sums of whole numbers do not depend on the order of rows.
STEPS = 1024
#: Natural spread of each measure among good documents. It is added to the estimated one, so that a group of near copies rejects nothing else.
SPREADS = {"length": 0.1, "symbols": 0.3, "lines": 0.4, "repeats": 0.2}
#: Share of a group that the estimate rests on, and the factor that makes its covariance right for normal data.
CORE, CORE_FACTOR = 0.75, 1.485
#: Squared distance that one in 10,000 normal rows exceeds (chi-square with four degrees of freedom).
FAR = 23.5
#: Quantiles at which the search for a group's tightest part begins, the median first.
STARTS = (0.5, 0.25, 0.75)
#: Distances are ranked in steps of 1 / BINS of their logarithm.
BINS = 32
MEASURES = tuple(SPREADS)
PAIRS = [(i, j) for i in range(len(MEASURES)) for j in range(i + 1)]


def _measures(s: Column) -> list[Column]:
    """Statistics as numbers that scatter alike in short and long texts."""
    n = F.greatest(s["n_words"], F.lit(1))
    values = (F.log(s["word_chars"] / n + 1e-9), F.log1p(20 * s["n_symbols"] / n), F.log1p(10 * s["n_dup_lines"] / F.sqrt(n)), F.asin(F.sqrt(s["n_repeat_words"] / n)))
    return [F.round(x * STEPS).cast("long").alias(name) for x, name in zip(values, MEASURES)]


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's centre and inverse Cholesky factor."""
    parts = [sum((F.col(f"w{i}{j}") * (F.col(MEASURES[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(len(MEASURES))]
    return sum((F.pow(x, 2.0) for x in parts), F.lit(0.0))


def _factors(groups: DataFrame) -> DataFrame:
    """From ``key, start, m0.., c00..`` (centre, covariance) to ``key, start, m0.., w00..`` with the inverse of the Cholesky factor."""
    size = len(MEASURES)
    for j in range(size):
        spread = F.sqrt(F.col(f"c{j}{j}") - sum((F.col(f"l{j}{k}") ** 2 for k in range(j)), F.lit(0.0)))
        groups = groups.withColumn(f"l{j}{j}", spread)
        below = {f"l{i}{j}": (F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))) / F.col(f"l{j}{j}") for i in range(j + 1, size)}
        groups = groups.withColumns(below) if below else groups
    for i in range(size):
        row = {f"w{i}{j}": -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l{i}{i}") for j in range(i)}
        groups = groups.withColumns(row | {f"w{i}{i}": 1 / F.col(f"l{i}{i}")})
    return groups.select("key", "start", *(f"m{i}" for i in range(size)), *(f"w{i}{j}" for i, j in PAIRS))


def _first_estimates(rows: DataFrame) -> DataFrame:
    """One estimate per group and start: a quantile of every measure, with the natural spreads."""
    shares = F.array(*map(F.lit, STARTS))
    quantiles = rows.groupBy("key").agg(*(F.percentile(x, shares).alias(f"m{i}") for i, x in enumerate(MEASURES)))
    starts = quantiles.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))))
    centre = starts.select("key", "start", *(F.col(f"m{i}")[F.col("start")].alias(f"m{i}") for i in range(len(MEASURES))))
    own = {(i, i): (SPREADS[x] * STEPS) ** 2 for i, x in enumerate(MEASURES)}
    return _factors(centre.withColumns({f"c{i}{j}": F.lit(own.get((i, j), 0.0)) for i, j in PAIRS}))


def _concentrate(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One concentration step of each start: centre and covariance of the CORE of a group that lies nearest to the last estimate.

    Rows are summed by group and step of distance before any shuffle, so a
    group's size does not matter.
    """
    near = join_narrow(rows, groups, "key").withColumn("bin", F.floor(F.log(_distance() + 1e-6) * BINS))
    sums = {f"s{i}": F.sum(x) for i, x in enumerate(MEASURES)} | {f"q{i}{j}": F.sum(F.col(MEASURES[i]) * F.col(MEASURES[j])) for i, j in PAIRS}
    binned = near.groupBy("key", "start", "bin").agg(F.count("*").alias("n"), *(v.alias(k) for k, v in sums.items()))
    nearer = F.coalesce(F.sum("n").over(Window.partitionBy("key", "start").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    core = binned.withColumn("nearer", nearer).withColumn("all", F.sum("n").over(Window.partitionBy("key", "start"))).where(F.col("nearer") < CORE * F.col("all"))
    total = core.groupBy("key", "start").agg(F.sum("n").alias("n"), *(F.sum(k).cast("double").alias(k) for k in sums))
    centre = total.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(len(MEASURES))})
    own = {(i, i): (SPREADS[x] * STEPS) ** 2 for i, x in enumerate(MEASURES)}
    spread = {f"c{i}{j}": CORE_FACTOR * (F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) + own.get((i, j), 0.0) for i, j in PAIRS}
    return _factors(centre.withColumns(spread))


def estimate(rows: DataFrame, steps: int = 6) -> DataFrame:
    """Each group's minimum-covariance-determinant estimate: ``key``, centre ``m0..`` and inverse Cholesky factor ``w00..``.

    ``rows`` has ``key`` and the MEASURES. ``steps`` concentration steps follow
    each of the STARTS; the one with the smallest determinant wins, the first of equal ones.
    """
    groups = saved(_first_estimates(rows), "centres")
    for _ in range(steps):
        groups = saved(_concentrate(rows, groups), "centres")
    volume = -sum((F.log(F.col(f"w{i}{i}")) for i in range(len(MEASURES))), F.lit(0.0))  # half the determinant's logarithm
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.round(volume, 9), "start"))
    return saved(groups.withColumn("best", best).where("best = 1").drop("best", "start"), "estimates")


def judge(docs: DataFrame, steps: int = 6) -> DataFrame:
    """Judge each document by fixed rules and by its distance from its language's and source's documents.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns a stored table with one row per document: ``doc_id``,
    the counts of :func:`statistics`, ``base_failed`` (fewer than 50 words, or
    more than half of them repeated), ``distance`` (squared Mahalanobis
    distance, null where the rules failed), ``kept`` and ``row_key`` (hash of
    the row's identity). Null and empty texts fail the rules. A null language or
    source is a value like others. Repeated rows get equal verdicts.

    Distances are those to :func:`estimate` over the rows that pass the rules.
    """
    key = F.to_json(F.struct("lang", "source")).alias("key")
    counted = docs.select("doc_id", key, _row_key().alias("row_key"), statistics("text").alias("s"))
    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    measured = saved(counted.select("doc_id", "key", "row_key", "s.*", failed.alias("base_failed"), *_measures(F.col("s"))), "statistics")
    rows = measured.where("not base_failed").select("key", *MEASURES)
    far = join_narrow(measured, estimate(rows, steps), "key", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= FAR)
    return saved(far.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"), "row_key"), "verdicts")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text", "lang", "source")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    rejected = saved(judge(docs).where("not kept").select("row_key").distinct(), "rejected")
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row_key"))
    return join_narrow(rows, rejected, "row_key", "left_anti").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it is kept."""
    verdicts = judge(spark.read.parquet(f"{folder}/documents.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
