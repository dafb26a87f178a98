"""Column expressions: bands, colours, rounding, alert, calendar, clocks."""

import datetime as dt

from pyspark.sql import functions as F

from hazecast.functions.bands import (BAND_LABELS, aqi_band, band_background, band_text_colour, hazard_alert,
                                      round_half_even)
from hazecast.functions.timecols import local_wall_clock, parse_local_time, utc_wall_clock, with_calendar


def _values(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_bands_have_inclusive_upper_bounds_and_no_lower_bound(spark):
    scores = [-1.0, 50.0, 50.01, 100.0, 150.0, 200.0, 300.0, 300.01, None, float("nan")]
    got = [r[0] for r in _values(spark, scores).select(aqi_band(F.col("x"))).collect()]
    expected = [BAND_LABELS[i - 1] for i in (1, 1, 2, 2, 3, 4, 5, 6)] + [None, None]
    assert got == expected


def test_band_colours(spark):
    rows = spark.createDataFrame([(label,) for label in BAND_LABELS] + [(None,)], "l string")
    got = rows.select(band_background(F.col("l")), band_text_colour(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [
        ("#c6f7d0", "black"), ("#fffacc", "black"), ("#ffd3a3", "black"), ("#ff9999", "black"),
        ("#d6a5ff", "white"), ("#3a3a3a", "white"), (None, None)]


def test_rounding_is_half_even_on_the_binary_value(spark):
    xs = [0.15, 0.25, 0.35, 2.45, -0.25, 150.04, 149.95]
    got = [r[0] for r in _values(spark, xs).select(round_half_even(F.col("x"))).collect()]
    assert got == [0.2, 0.2, 0.4, 2.4, -0.2, 150.0, 150.0]
    # Brute force: numpy-style rint of the scaled value.
    assert got == [float(round(x * 10)) / 10 for x in xs]


def test_alert_is_strict_and_ignores_missing_scores(spark):
    got = [r[0] for r in _values(spark, [150.0, 150.04, 180.0, None, float("nan")]).select(
        hazard_alert(F.col("x"))).collect()]
    assert got == [False, True, True, False, False]


def test_calendar_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 8, d, 13),) for d in (9, 10, 11)], "time timestamp_ntz")
    got = with_calendar(df).select("dayofweek", "hour", "month").collect()
    assert [tuple(r) for r in got] == [(5, 13, 8), (6, 13, 8), (0, 13, 8)]


def test_parse_local_time_accepts_provider_text_and_nulls_garbage(spark):
    df = spark.createDataFrame([("2025-07-14T05:00",), ("2025-07-14 05:00:00",), ("not a time",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 7, 14, 5), dt.datetime(2025, 7, 14, 5), None, None]


def test_wall_clocks_from_epoch(spark):
    epoch = int(dt.datetime(2025, 7, 14, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(epoch, "Asia/Kathmandu"), (epoch, "Asia/Tashkent"), (epoch, "UTC")],
                               "e long, tz string")
    got = df.select(local_wall_clock(F.col("e"), F.col("tz")), utc_wall_clock(F.col("e"))).collect()
    assert got[0][0] == dt.datetime(2025, 7, 14, 5, 45)
    assert got[1][0] == dt.datetime(2025, 7, 14, 5, 0)
    assert got[2][0] == dt.datetime(2025, 7, 14, 0, 0)
    assert all(r[1] == dt.datetime(2025, 7, 14) for r in got)
