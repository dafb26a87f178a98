"""Health bands of the US AQI, their display colours, rounding and the alert.

All are native column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US AQI health bands: inclusive upper bound, label, background colour and text
# colour. The last band has no upper bound; no band has a lower bound.
AQI_BANDS = [
    (50.0, "🟢 Good", "#c6f7d0", "black"),
    (100.0, "🟡 Moderate", "#fffacc", "black"),
    (150.0, "🟠 Unhealthy (Sensitive)", "#ffd3a3", "black"),
    (200.0, "🔴 Unhealthy", "#ff9999", "black"),
    (300.0, "🟣 Very Unhealthy", "#d6a5ff", "white"),
    (None, "⚫ Hazardous", "#3a3a3a", "white"),
]
BAND_LABELS = [label for _, label, _, _ in AQI_BANDS]

HAZARD_THRESHOLD = 150.0


def _is_missing(score: Column) -> Column:
    return score.isNull() | F.isnan(score)


def aqi_band(score: Column) -> Column:
    """Band label of a score; null or NaN gives null."""
    expr = None
    for upper, label, _, _ in AQI_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(score <= F.lit(upper), F.lit(label))
        else:
            expr = expr.when(score <= F.lit(upper), F.lit(label))
    return F.when(_is_missing(score), F.lit(None).cast("string")).otherwise(expr)


def band_background(level: Column) -> Column:
    """Background colour of a band label; an unknown or null label gives null."""
    return F.coalesce(
        *[F.when(level == F.lit(label), F.lit(bg)) for _, label, bg, _ in AQI_BANDS],
        F.lit(None).cast("string"),
    )


def band_text_colour(level: Column) -> Column:
    """Text colour of a band label; an unknown or null label gives null."""
    return F.coalesce(
        *[F.when(level == F.lit(label), F.lit(fg)) for _, label, _, fg in AQI_BANDS],
        F.lit(None).cast("string"),
    )


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Scale by ``10**digits``, round to the nearest integer with ties to even, scale back.

    This rounds the binary value as stored, the way array libraries do, which
    ``round`` (half up on the decimal) and ``bround`` (decimal half even) do not.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def hazard_alert(score: Column, threshold: float = HAZARD_THRESHOLD) -> Column:
    """True when the score is strictly above the threshold; null or NaN never alerts."""
    return F.when(_is_missing(score), F.lit(False)).otherwise(score > F.lit(threshold))
