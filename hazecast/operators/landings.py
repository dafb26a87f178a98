"""Late landings: files overtaken by a newer fetch that landed first.

Row ``s`` overtakes row ``r`` of the same group when ``s`` was fetched strictly
later and landed strictly earlier. Where files land after they are fetched, such
an ``s`` was fetched during ``r``'s flight ``(fetched_r, landed_r)``.

Fetch times are cut into nested buckets: seconds, 16 seconds, 256 seconds and so
on. A flight is covered by a few whole buckets of each size, and in each of them
the rows landed before ``r`` are counted by one pass in the order of landing.
Only rows fetched within the same second are compared one by one, so a location
polled very often costs sorting, never pairs of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sizes of nested buckets: 16**0 to 16**5 seconds (twelve days).
LEVELS = 6


def _bucket(seconds: Column, level: int) -> Column:
    return F.shiftright(seconds, 4 * level)


def _covering(first: Column, last: Column) -> Column:
    """Buckets that together hold the seconds after ``first`` up to the largest bucket of ``last``."""
    def at_level(level: int) -> Column:
        own, end = _bucket(first, level), _bucket(last, level)
        if level < LEVELS - 1:  # what lies beyond the next larger bucket is covered by those
            end = F.least(end, _bucket(first, level + 1) * 16 + 15)
        buckets = F.when(end > own, F.sequence(own + 1, end)).otherwise(F.array().cast("array<long>"))
        return F.transform(buckets, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bucket")))

    return F.concat(*(at_level(level) for level in range(LEVELS)))


def overtaken_counts(landed: DataFrame, group: list[str]) -> DataFrame:
    """``landed`` plus ``overtaken``: rows of the same group fetched later and landed earlier.

    ``landed`` needs ``source``, ``response_id``, ``fetched_at`` and ``landed_at``
    and one row per ``(source, response_id)``. Rows may land before they are
    fetched, as clocks of two machines can differ: flights are then covered for
    as much longer as the group's largest such difference. Rows without one of
    both times overtake nothing and are not overtaken.
    """
    key = ["source", "response_id"]
    rows = landed.select(*key, *group, F.unix_micros("fetched_at").alias("f"), F.unix_micros("landed_at").alias("l"),
                         F.unix_seconds("fetched_at").alias("second")).where("f is not null and l is not null")
    ahead = rows.groupBy(*group).agg(F.greatest(F.max(F.col("f") - F.col("l")), F.lit(0)).alias("ahead"))
    last = F.floor((F.col("l") + F.col("ahead")) / 1_000_000).cast("long")
    visits = rows.join(ahead, group).select(*key, *group, "l", F.inline(_covering(F.col("second"), last)))
    sizes = F.array(*(F.struct(F.lit(i).alias("level"), _bucket(F.col("second"), i).alias("bucket")) for i in range(LEVELS)))
    place = [*group, "level", "bucket"]
    members = rows.select(*group, "l", F.inline(sizes)).join(visits.select(*place).distinct(), place, "left_semi")
    before = Window.partitionBy(*place).orderBy("l").rangeBetween(Window.unboundedPreceding, -1)
    both = visits.withColumn("one", F.lit(0)).unionByName(members.withColumn("one", F.lit(1)), allowMissingColumns=True)
    covered = both.withColumn("n", F.sum("one").over(before)).where("one = 0").select(*key, "n")

    other = rows.select(*group, "second", F.col("f").alias("f_s"), F.col("l").alias("l_s"))
    same_second = rows.join(other, [*group, "second"]).where("f_s > f and l_s < l").select(*key, F.lit(1).cast("long").alias("n"))
    counts = covered.unionByName(same_second).groupBy(*key).agg(F.sum("n").alias("overtaken"))
    return landed.join(counts, key, "left").withColumn("overtaken", F.coalesce("overtaken", F.lit(0)).cast("long"))
