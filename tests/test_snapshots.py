"""Histories that change in one step; all rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazecast.plans import history_build
from hazecast.schemas import HISTORY_SCHEMA, MEASURES
from hazecast.sources import sinks, snapshots

DAY = dt.datetime(2025, 7, 14)


def history(spark, days, value, copies=1):
    times = [DAY + dt.timedelta(days=d, hours=h) for d in days for h in range(0, 24, 8)]
    return spark.createDataFrame([(t, value, *[value] * len(MEASURES), t.weekday(), t.hour, t.month, c) for t in times for c in range(copies)], HISTORY_SCHEMA)


def aqi_by_date(df):
    return {str(x.day): x.values for x in df.groupBy(F.to_date("time").alias("day")).agg(F.collect_set("us_aqi").alias("values")).collect()}


def test_a_rebuild_that_breaks_off_leaves_the_old_history(spark, scratch):
    sinks.replace_history(history(spark, [0, 1], 1.0), scratch)
    reader = sinks.read_history(spark, scratch)
    broken = history(spark, range(6), 2.0).repartition(6).withColumn(
        "us_aqi", F.when(F.col("time") > F.lit(DAY + dt.timedelta(days=4)), F.raise_error(F.lit("lost")).cast("double")).otherwise(F.col("us_aqi")))
    with pytest.raises(Exception, match="lost"):
        sinks.replace_history(broken, scratch)
    assert aqi_by_date(sinks.read_history(spark, scratch)) == {"2025-07-14": [1.0], "2025-07-15": [1.0]}
    sinks.replace_history(history(spark, [1, 2], 3.0), scratch)
    assert aqi_by_date(sinks.read_history(spark, scratch)) == {"2025-07-15": [3.0], "2025-07-16": [3.0]}
    assert aqi_by_date(reader) == {"2025-07-14": [1.0], "2025-07-15": [1.0]}  # began before the switch
    assert any("date=2025-07-14" in x for x in snapshots.superseded(spark, scratch))


def test_only_dates_of_the_batch_are_replaced(spark, scratch):
    sinks.replace_history(history(spark, [0, 1, 2], 1.0), scratch)
    sinks.overwrite_history_dates(history(spark, [1, 5], 2.0), scratch)
    assert aqi_by_date(sinks.read_history(spark, scratch)) == {"2025-07-14": [1.0], "2025-07-15": [2.0], "2025-07-16": [1.0], "2025-07-19": [2.0]}
    some = sinks.read_history(spark, scratch, [dt.date(2025, 7, 15), dt.date(2030, 1, 1)])
    assert aqi_by_date(some) == {"2025-07-15": [2.0]} and all("date=2025-07-15" in x for x in some.inputFiles())
    assert sinks.read_history(spark, scratch, [dt.date(2030, 1, 1)]).count() == 0


def test_files_follow_the_size_of_the_data(spark, scratch):
    sinks.replace_history(history(spark, range(10), 1.0, copies=50).repartition(40), scratch)
    assert len(sinks.read_history(spark, scratch).inputFiles()) == 10  # not one for each task and date


def test_an_empty_history_is_a_history(spark, scratch):
    assert not sinks.history_exists(spark, scratch)
    sinks.replace_history(history(spark, [0], 1.0).limit(0), scratch)
    assert sinks.history_exists(spark, scratch) and sinks.read_history(spark, scratch).count() == 0


def test_weather_is_repaired_in_its_place(spark, scratch):
    sinks.replace_history(history(spark, [0, 1], 1.0), scratch)
    landed = spark.createDataFrame([(0, DAY, DAY, 7, 5.0, 6.0, 7.0, 8.0, 9.0), (0, DAY, DAY, 6, 0.0, 0.0, 0.0, 0.0, 0.0)],
                                   "city long, time timestamp_ntz, fetched_at timestamp_ntz, response_id long, temperature_2m double, "
                                   "relative_humidity_2m double, wind_speed_10m double, cloud_cover double, precipitation double")
    rows = history_build.repair_weather_job(landed, scratch)
    assert sorted((x.time.hour, x.repaired) for x in rows.collect()) == [(0, True), (8, False), (16, False)]
    after = sorted(map(tuple, sinks.read_history(spark, scratch).collect()))
    assert after[0][8:13] == (5.0, 6.0, 7.0, 8.0, 9.0) and after[0][1] == 1.0 and len(after) == 6
    history_build.repair_weather_job(landed, scratch)
    assert sorted(map(tuple, sinks.read_history(spark, scratch).collect())) == after
