"""Builders of small landed tables for tests; all values are made up for the tests."""

import datetime as dt
import json

from hazecast.schemas import (AIR_VARIABLES, LOCATIONS_SCHEMA, RESPONSES_SCHEMA, WEATHER_SERIES_SCHEMA,
                              WEATHER_VARIABLES)

UTC = dt.timezone.utc


def locations(spark, rows=None):
    rows = rows or [(0, "Alpha", 10.0, 20.0, "Asia/Tashkent"), (1, "Beta", None, None, "UTC"),
                    (2, "Gamma Town", 1.0, 2.0, "Asia/Kathmandu")]
    return spark.createDataFrame(rows, LOCATIONS_SCHEMA)


def body(start: dt.datetime, hours: int, variables, value=lambda v, i: float(i), nulls=(), lengths=None):
    """JSON text of an hourly payload with parallel arrays."""
    hourly = {"time": [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]}
    for v in variables:
        n = (lengths or {}).get(v, hours)
        hourly[v] = [None if (v, i) in nulls else value(v, i) for i in range(n)]
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "utc_offset_seconds": 18000, "hourly": hourly})


def response(response_id, run_id, name, feed, mode, window_start, window_end, fetched_at, landed_at=None,
             status=200, text=None):
    return (response_id, run_id, name, feed, mode, window_start, window_end, fetched_at,
            landed_at or fetched_at + dt.timedelta(seconds=30), status, text)


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def series_row(response_id, run_id, name, mode, fetched_at, start_epoch, end_epoch, interval_s, variables,
               status=200, landed_at=None):
    return (response_id, run_id, name, mode, fetched_at, landed_at or fetched_at + dt.timedelta(seconds=30),
            status, start_epoch, end_epoch, interval_s, variables)


def series(spark, rows):
    return spark.createDataFrame(rows, WEATHER_SERIES_SCHEMA)


def epoch(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=UTC).timestamp())


AIR = AIR_VARIABLES
WEATHER = WEATHER_VARIABLES
