"""Overtaken counts against a brute-force count over all pairs of a small table."""

import datetime as dt
import random

from hazecast.operators.landings import overtaken_counts

T0 = dt.datetime(2025, 7, 14, tzinfo=dt.timezone.utc)


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; delays range from days to a landing before the fetch.
        name = "Hot" if i % 3 == 0 else rnd.choice(["A", "B", "C"])
        fetched = T0 + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        delay = rnd.choice([5, 30, 90, 600, 3 * 3600, 2 * 86400, 40 * 86400, 0, -20, -7200])
        source = rnd.choice(["responses", "weather_series"])
        rows.append((source, i, name, "weather", "refresh", fetched, fetched + dt.timedelta(seconds=delay)))
    # Ties: equal fetch or landing times never count.
    rows.append(("responses", 10_000, "Hot", "weather", "refresh", T0, T0 + dt.timedelta(hours=1)))
    rows.append(("responses", 10_001, "Hot", "weather", "refresh", T0, T0 + dt.timedelta(minutes=30)))
    return rows


def test_overtaken_counts_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(
        rows, "source string, response_id long, name string, feed string, mode string, fetched_at timestamp, "
              "landed_at timestamp")
    got = {(r["source"], r["response_id"]): r["overtaken"]
           for r in overtaken_counts(df, ["name", "feed", "mode"]).collect()}
    expected = {}
    for r in rows:
        expected[(r[0], r[1])] = sum(1 for s in rows if s[2:5] == r[2:5] and s[5] > r[5] and s[6] < r[6])
    assert got == expected
    assert any(v > 0 for v in expected.values())
