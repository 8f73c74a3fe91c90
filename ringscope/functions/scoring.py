"""Risk scoring expressions.

The score is ``30 * return_rate + 20 * pagerank + 50 * fraud_flag`` in double
precision; it is NULL when any term is NULL and is not capped. The stored
score is rounded half-up to two places, while the level thresholds compare
the unrounded value with a strict ``>``: 60.002 shows as 60.00 and is HIGH,
exactly 30 is LOW, and an unscored seller is LOW.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of return rate, PageRank and the fraud flag in the risk score.
DEFAULT_WEIGHTS = (30.0, 20.0, 50.0)
# Level thresholds on the unrounded score: above HIGH_ABOVE is HIGH, above
# MEDIUM_ABOVE is MEDIUM, everything else (including NULL) is LOW.
HIGH_ABOVE = 60.0
MEDIUM_ABOVE = 30.0


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so a NaN score
    would otherwise pass every threshold."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_up(col: Column, places: int = 2) -> Column:
    """Half-up rounding that agrees with exact decimal rounding on scores.

    The small bias absorbs binary representation error (``x.xx5`` stored as
    ``x.xx4999...``); the result is a double.
    """
    scale = float(10 ** places)
    return F.floor(col * scale + 0.5 + 1e-9) / scale


def raw_risk_score(return_rate: Column, pagerank: Column, fraud_flag: Column,
                   weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> Column:
    w_return, w_rank, w_flag = weights
    return (return_rate * w_return + pagerank * w_rank) + fraud_flag * w_flag


def risk_level(raw_score: Column, high: float = HIGH_ABOVE,
               medium: float = MEDIUM_ABOVE, unscored: str = "LOW") -> Column:
    return (F.when(raw_score.isNull(), F.lit(unscored))
            .when(raw_score > high, F.lit("HIGH"))
            .when(raw_score > medium, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
