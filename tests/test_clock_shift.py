"""The shift of stored weather against the landed series, recomputed in pandas."""

import pandas as pd

from hazecast.operators.feeds import Landing
from hazecast.plans.history_reports import history_clock_shift
from hazecast.sources import tables


def test_clock_shift_matches_pandas(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    landed = Landing.read(spark, folder).series_rows().select("city", "time", "fetched_at", "response_id", "temperature_2m").toPandas()
    newest = landed.dropna(subset=["temperature_2m"]).sort_values(["fetched_at", "response_id"]).groupby(["city", "time"]).temperature_2m.last()
    stored = tables.history(spark, folder).select("city", "time", "temperature_2m").toPandas()
    want = {}
    for city, rows in stored.groupby("city"):
        found = []
        for shift in range(-14, 15):
            keys = pd.MultiIndex.from_arrays([rows.city, rows.time + pd.Timedelta(hours=shift)])
            reference = newest.reindex(keys).to_numpy()
            found.append((int((reference == rows.temperature_2m.to_numpy()).sum()), -abs(shift), -shift, int((~pd.isna(reference)).sum())))
        if any(x[3] for x in found):
            best = max(found)
            want[city] = (-best[2], best[0], best[3], found[14][0])
    got = {r["city"]: (r["best_shift"], r["matches"], r["compared"], r["matches_at_zero"]) for r in history_clock_shift(spark, folder).collect()}
    assert want and got == want
