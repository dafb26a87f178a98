"""Fragments of plain SQL shared by the reference SQL of several queries.

The reference SQL states what a query returns in another engine's dialect
(standard SQL as DuckDB runs it), so the DataFrame plans can be checked
against an independent formulation. The fragments are built from the same
constants the DataFrame code uses: the band table and the feature order.
"""

from __future__ import annotations

from hazecast.functions.bands import AQI_BANDS
from hazecast.schemas import FEATURES, HISTORY_COLUMNS

INTERCEPT = "intercept"


def band_case(score: str) -> str:
    """``CASE`` giving the health band of ``score``; null or NaN gives null."""
    arms = [f"WHEN {score} IS NULL OR isnan({score}) THEN NULL"]
    for upper, label, _, _ in AQI_BANDS:
        if upper is None:
            arms.append(f"ELSE '{label}'")
        else:
            arms.append(f"WHEN {score} <= {upper} THEN '{label}'")
    return "CASE " + " ".join(arms) + " END"


def weight_columns() -> str:
    """Pivot of one model version's weights: ``b`` and one ``w_<feature>`` per feature."""
    cols = [f"max(weight) FILTER (WHERE feature = '{INTERCEPT}') AS b"]
    cols += [f"max(weight) FILTER (WHERE feature = '{f}') AS w_{f}" for f in FEATURES]
    return ", ".join(cols)


def linear_score(row: str = "") -> str:
    """``b + w_f * f + ...`` in feature order, over a row alias."""
    prefix = f"{row}." if row else ""
    return "b" + "".join(f" + w_{f} * {prefix}{f}" for f in FEATURES)


def complete_history() -> str:
    """Filter for stored rows with no null or NaN in any column."""
    conds = []
    for c in HISTORY_COLUMNS:
        conds.append(f"{c} IS NOT NULL")
        if c not in ("time", "city", "dayofweek", "hour", "month"):
            conds.append(f"NOT isnan({c})")
    return " AND ".join(conds)


def split_order() -> str:
    """The order of the chronological split: time, city, label, then the features."""
    return ", ".join(["time", "city", "us_aqi"] + FEATURES)
