"""The landed files as a stream of complete fetch runs.

A run's two feeds can land hours apart. Keyed stream state holds the first one
until the second lands, and then releases both into the same micro-batch. So a
batch reads what it brings and what waits for it, however much landed before.
Of a run that is complete, the state keeps only the ids of its responses, by
which replayed copies are told.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hazecast.operators.feeds import Landing
from hazecast.schemas import RESPONSES_SCHEMA, WEATHER_SERIES_SCHEMA
from hazecast.sources import landing as L

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Fields of a decoded series, which travel as JSON text in place of a body.
SERIES_FIELDS = ["start_epoch", "end_epoch", "interval_s", "variables"]
SERIES_TYPE = "start_epoch long, end_epoch long, interval_s long, variables array<array<double>>"
#: A landed response on its way through the state; times are microseconds and dates days since 1970.
HELD = ("run_id long, source string, response_id long, name string, feed string, mode string, window_start int, window_end int, "
        "fetched_at long, landed_at long, status int, reason string, weather boolean, body string")
DAYS, MICROS = ["window_start", "window_end"], ["fetched_at", "landed_at"]


class FeedPairs(StatefulProcessor):
    """Releases a run's air and weather responses together, and unusable ones at once; each response once.

    The state is read and written once for all rows of a run that come together,
    and never sees the bodies of a run whose feeds land in the same batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "names array<string>")
        self.first = handle.getValueState("first", HELD)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self.seen.get()
        seen = set(stored[0]) if stored else set()
        known = len(seen)
        waiting = before = self.first.get() if seen else None
        released = []
        for row in rows:
            name = f"{row.source} {row.response_id}"
            if name in seen:
                continue
            seen.add(name)
            if row.reason is not None:
                released.append(row)
            elif waiting is None:
                waiting = row
            else:
                first = Row(*row.__fields__)(*waiting)
                if first.weather != row.weather:
                    waiting = None
                    released += [first, row]
        if len(seen) > known:
            self.seen.update((sorted(seen),))
        if waiting is not before:
            if waiting is None:
                self.first.clear()
            else:
                self.first.update(tuple(waiting))
        return iter(released)

    def close(self) -> None:
        pass


def complete_runs(responses: DataFrame, series: DataFrame, locations: DataFrame, modes: list[str]) -> DataFrame:
    """From streams of both landing folders: the responses of complete runs of ``modes``, and unusable ones of any mode.

    A run has one response of each feed. ``reason`` tells why a response is unusable.
    """
    checked = [L.check_json_responses(responses, locations, feed, keep=["body"]) for feed in (L.AIR_FEED, L.WEATHER_FEED, None)]
    decoded = L.check_series(series, locations).withColumn("body", F.to_json(F.struct(*SERIES_FIELDS)))
    columns = [*(c.split()[0] for c in HELD.split(", "))]
    landed = None
    for rows in (*checked, decoded):
        rows = rows.withColumns({c: F.unix_date(c) for c in DAYS} | {c: F.unix_micros(c) for c in MICROS}
                                | {"weather": L.is_weather_for_mode()}).select(*columns)
        landed = rows if landed is None else landed.unionByName(rows)
    air = F.col("feed") == L.AIR_FEED
    wanted = F.col("reason").isNotNull() | (F.col("mode").isin(modes) & (air | F.col("weather")))
    return landed.where(wanted).groupBy("run_id").transformWithState(FeedPairs(), HELD, "Append", "None")


def as_landing(released: DataFrame, locations: DataFrame) -> Landing:
    """The released responses as landed tables again."""
    rows = released.where("reason is null").withColumns(
        {c: F.date_from_unix_date(c) for c in DAYS} | {c: F.timestamp_micros(c) for c in MICROS})
    responses = rows.where(F.col("source") == L.SOURCE_RESPONSES).select(*RESPONSES_SCHEMA.fieldNames())
    series = rows.where(F.col("source") == L.SOURCE_SERIES).withColumn("_series", F.from_json("body", SERIES_TYPE))
    return Landing(responses, series.select("*", "_series.*").select(*WEATHER_SERIES_SCHEMA.fieldNames()), locations, replayed=False)


def unusable(released: DataFrame) -> DataFrame:
    """The released responses that cannot be used, with their landing times."""
    return released.where("reason is not null").withColumns({c: F.timestamp_micros(c) for c in MICROS})


def use_keyed_state(spark: SparkSession) -> None:
    """Let the session's streams keep their state in a store that reads single keys."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
