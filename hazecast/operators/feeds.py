"""Joining the two feeds of a fetch run, and what the landed feeds say.

Responses are checked where they are read; status reports keep only narrow rows
of them. Jobs that need hours drop replayed copies, decode the rest and join
both feeds on ``(run_id, time)``. A run is one location's fetch, so no join key
grows with the number of runs of a hot location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.timecols import with_calendar
from hazecast.schemas import AIR_VARIABLES, ALL_MEASURES, HISTORY_COLUMNS, WEATHER_VARIABLES
from hazecast.sources import landing as L
from hazecast.sources import tables

RUN = "run_id"
JOIN_KEYS = [RUN, "time"]
#: Most replayed responses that are told by a broadcast index of their ids (two numbers each).
INDEX_ROWS = 1_000_000
AIR_SIDE = ["city", "mode", "fetched_at", "window_start", "window_end", *AIR_VARIABLES]
JOINED_COLUMNS = (["run_id", "city", "mode", "fetched_at", "window_start", "window_end", "time"]
                  + ALL_MEASURES + ["dayofweek", "hour", "month"])


class Landing:
    """The landed tables of one job, each checked and decoded once, then shared.

    Building a frame once and reusing the same object keeps the plans small;
    every accessor is lazy.
    """

    def __init__(self, responses: DataFrame, series: DataFrame, locations: DataFrame,
                 modes: list[str] | None = None, window_start=None, window_end=None, name: str | None = None,
                 replayed: bool = True, listed: dict[str, DataFrame] | None = None):
        """``modes``, ``name`` and the request window restrict the landed responses at the scan.

        They are pushed into the Parquet reader, so a job about one mode, date or
        location never parses the bodies of the others. Series carry no request
        window, so with one they are reduced to the runs of the remaining
        responses before anything is decoded. Without ``replayed``, no response is there twice.
        ``listed`` gives tables that hold at least these responses and are cheaper to look for replayed ones in.
        """
        if modes is not None:
            responses = responses.where(F.col("mode").isin(list(modes)))
            series = series.where(F.col("mode").isin(list(modes)))
        if name is not None:
            responses, series = (x.where(F.col("name") == name) for x in (responses, series))
        for column, day in (("window_start", window_start), ("window_end", window_end)):
            if day is not None:
                responses = responses.where(F.col(column) == F.lit(day))
        self.listed = listed or {"responses": responses, "series": series}
        if window_start is not None or window_end is not None:
            series = series.join(responses.select(RUN).distinct(), RUN, "left_semi")
        self.responses, self.series, self.locations, self.replayed = responses, series, locations, replayed
        self._frames: dict = {}

    @classmethod
    def read(cls, spark, root: str, modes: list[str] | None = None, window_start=None, window_end=None,
             name: str | None = None) -> "Landing":
        return cls(tables.responses(spark, root), tables.weather_series(spark, root), tables.locations(spark, root),
                   modes, window_start, window_end, name)

    def of_runs(self, runs: DataFrame) -> "Landing":
        """The landing of the given ``run_id`` only; other runs are never decoded."""
        return Landing(*(x.join(runs.select(RUN), RUN, "left_semi") for x in (self.responses, self.series)), self.locations,
                       replayed=self.replayed, listed=self.listed)

    def _get(self, key, build):
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    def _once(self, table: str) -> DataFrame:
        """The landed ``responses`` or ``series`` without replayed copies."""
        rows = getattr(self, table)
        return self._get(("once", table), lambda: without_copies(rows, self.listed[table]) if self.replayed else rows)

    def checked(self, feed: str | None, copies: bool = False) -> DataFrame:
        """Checked JSON responses of one feed, with parsed arrays and reason; ``copies`` keeps replayed ones.

        Replayed copies are identical rows, so they are dropped once per
        response rather than once per decoded hour.
        """
        return self._get(("checked", feed, copies), lambda: L.check_json_responses(
            self.responses if copies else self._once("responses"), self.locations, feed))

    def checked_series(self, copies: bool = False) -> DataFrame:
        return self._get(("checked_series", copies), lambda: L.check_series(
            self.series if copies else self._once("series"), self.locations))

    def status(self) -> DataFrame:
        """Every landed response, checked, one row per response, without payloads.

        Checking happens in the scan; only narrow rows are shuffled.
        """
        def build():
            cols = L.STATUS_COLUMNS
            both = self.checked_series(True).select(*cols)
            for feed in (L.AIR_FEED, L.WEATHER_FEED, None):
                both = both.unionByName(self.checked(feed, True).select(*cols))
            return both.dropDuplicates([RUN, "source", "response_id"])
        return self._get("status", build)

    def runs(self) -> DataFrame:
        """One row per fetch run with its feed status and air request window."""
        return self._get("runs", lambda: L.run_status(self.status()))

    def air_rows(self) -> DataFrame:
        """Hourly rows of every good air-quality response, one per response and index."""
        return self._get("air_rows", lambda: L.json_rows(self.checked(L.AIR_FEED), L.AIR_FEED))

    def weather_json_rows(self) -> DataFrame:
        """Hourly rows of every good JSON weather response, one per response and index."""
        return self._get("wx_rows", lambda: L.json_rows(self.checked(L.WEATHER_FEED), L.WEATHER_FEED))

    def series_rows(self, clock: str = "local") -> DataFrame:
        """Hourly rows of every good weather series, one per series and step."""
        return self._get(("series_rows", clock), lambda: L.series_rows(self.checked_series(), clock))

    def run_weather_rows(self, clock: str = "local") -> DataFrame:
        """The weather rows each run joins: JSON rows for forecast runs, series rows otherwise."""
        def build():
            wx_json = self.weather_json_rows().where(F.col("mode") == L.FORECAST)
            wx_series = self.series_rows(clock).where(F.col("mode") != L.FORECAST)
            return wx_json.unionByName(wx_series)
        return self._get(("run_weather", clock), build)

    def joined(self, clock: str = "local") -> DataFrame:
        """Air rows joined with their run's weather rows on the exact local hour.

        Only runs whose two feeds both decoded have rows on both sides, so the
        result keeps exactly the usable runs that delivered hours. Nulls are
        kept. ``clock='utc'`` reproduces older runs that put series weather on
        the UTC clock.
        """
        def build():
            air = self.air_rows().select(RUN, "time", *AIR_SIDE)
            weather = self.run_weather_rows(clock).select(RUN, "time", *WEATHER_VARIABLES)
            return with_calendar(air.join(weather, JOIN_KEYS)).select(*JOINED_COLUMNS)
        return self._get(("joined", clock), build)

    def complete_hours(self, clock: str = "local") -> DataFrame:
        """The rows of ``joined`` without nulls or NaN, dealt to tasks by location and hour.

        A run is one location's fetch, so its two feeds also meet where all rows
        of a location-hour lie. Each row is then shuffled once, also when the
        newest run of every location-hour is chosen afterwards.
        """
        def build():
            keys = ["city", "time", RUN]
            fetch = [c for c in AIR_SIDE if c not in ("city", "fetched_at")]
            air = complete(self.air_rows(), AIR_VARIABLES).select(*keys, F.struct("fetched_at", *fetch).alias("air"))
            weather = complete(self.run_weather_rows(clock), WEATHER_VARIABLES).select(*keys, F.struct(*WEATHER_VARIABLES).alias("weather"))
            rows = air.unionByName(weather, allowMissingColumns=True).where(F.col(RUN).isNotNull() & F.col("time").isNotNull())
            pairs = rows.repartition("city", "time").groupBy(*keys).agg(F.max("air").alias("air"), F.max("weather").alias("weather"))
            both = pairs.where(F.col("air").isNotNull() & F.col("weather").isNotNull())
            return with_calendar(both.select(*keys, "air.*", "weather.*")).select(*JOINED_COLUMNS)
        return self._get(("complete", clock), build)


def without_copies(landed: DataFrame, listed: DataFrame) -> DataFrame:
    """Landed responses without replayed copies, whose payloads stay where they are read.

    An index of the replayed responses comes from the ids in ``listed`` alone. All other
    responses pass, and only the replayed ones are shuffled to keep one of each.
    Should there be more than INDEX_ROWS of them, all responses are shuffled.
    """
    keys = [RUN, "response_id"]
    index = listed.groupBy(*keys).count().where("count > 1").select(*keys)
    replayed = index.limit(INDEX_ROWS + 1).count()
    if not replayed:
        return landed
    if replayed > INDEX_ROWS:
        return landed.dropDuplicates(keys)
    index = F.broadcast(index)
    return landed.join(index, keys, "left_anti").unionByName(landed.join(index, keys, "left_semi").dropDuplicates(keys))


def joined_feed_hours(responses: DataFrame, series: DataFrame, locations: DataFrame,
                      clock: str = "local") -> DataFrame:
    """Each usable run's air rows joined with its weather rows on the local hour."""
    return Landing(responses, series, locations).joined(clock)


def complete(df: DataFrame, columns: list[str] = ALL_MEASURES) -> DataFrame:
    """Rows with no null in any of ``columns``, and no NaN in the floating ones."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def newest_per_key(rows: DataFrame, keys: list[str] = ["city", "time"],
                   order: list[str] = ["fetched_at", "run_id"], keep: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple.

    ``max`` of a struct that leads with the order columns picks the newest fetch,
    ties to the larger run. It aggregates partially before the shuffle, so a key
    revised by many runs costs one row per map partition.
    """
    keep = keep if keep is not None else [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + keep])


def history_rows(joined: DataFrame) -> DataFrame:
    """The seventeen history columns, in stored order."""
    return joined.select(*HISTORY_COLUMNS)


def join_coverage(landing: Landing) -> DataFrame:
    """Per usable run: hours per feed, hours surviving the join, complete hours."""
    runs = landing.runs().where("usable").select("run_id", "city", "mode")
    air = landing.air_rows().groupBy("run_id").agg(F.count(F.lit(1)).alias("air_hours"))
    wx = landing.run_weather_rows().groupBy("run_id").agg(F.count(F.lit(1)).alias("weather_hours"))
    ok = F.lit(True)
    for c in ALL_MEASURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    j = landing.joined().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("joined_hours"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("complete_hours"),
    )
    out = runs.join(air, "run_id", "left").join(wx, "run_id", "left").join(j, "run_id", "left")
    counts = ["air_hours", "weather_hours", "joined_hours", "complete_hours"]
    return out.select("run_id", "city", "mode", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def aqi_revisions(landing: Landing) -> DataFrame:
    """How the provider's AQI for each location-hour changed across landed responses."""
    rows = landing.air_rows().where(F.col("us_aqi").isNotNull())
    first = F.min(F.struct("fetched_at", (-F.col("response_id")).alias("neg_id"), "us_aqi"))
    last = F.max(F.struct("fetched_at", "response_id", "us_aqi"))
    agg = rows.groupBy("city", "time").agg(
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("us_aqi").alias("distinct_values"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return agg.select(
        "city", "time",
        F.col("responses").cast("long"), F.col("distinct_values").cast("long"),
        F.col("_first.us_aqi").alias("first_value"), F.col("_last.us_aqi").alias("last_value"),
        F.col("_first.fetched_at").alias("first_fetched_at"), F.col("_last.fetched_at").alias("last_fetched_at"),
        (F.col("_first.us_aqi") != F.col("_last.us_aqi")).alias("changed"),
    )
