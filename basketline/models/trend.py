"""Hodrick-Prescott filter for monthly series that may have gaps."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import month_start
from basketline.models.vectors import collect_sorted_arrays, make_series_udf
from basketline.schemas import SERIES_KEY

# Smoothing parameter for monthly data, from Ravn and Uhlig (2002).
MONTHLY_SMOOTHING = 129_600.0


def _solve_banded(
    diag: list, off_diag1: list, off_diag2: list, rhs: list
) -> np.ndarray:
    """Solve a symmetric positive definite pentadiagonal system in linear time."""
    size = len(diag)
    diag, off_diag1, off_diag2, rhs = (
        band + [0.0, 0.0] for band in (diag, off_diag1, off_diag2, rhs)
    )
    for i in range(size):
        factor1 = off_diag1[i] / diag[i]
        factor2 = off_diag2[i] / diag[i]
        diag[i + 1] -= factor1 * off_diag1[i]
        off_diag1[i + 1] -= factor1 * off_diag2[i]
        diag[i + 2] -= factor2 * off_diag2[i]
        rhs[i + 1] -= factor1 * rhs[i]
        rhs[i + 2] -= factor2 * rhs[i]
    for i in reversed(range(size)):
        rhs[i] = (
            rhs[i] - off_diag1[i] * rhs[i + 1] - off_diag2[i] * rhs[i + 2]
        ) / diag[i]
    return np.array(rhs[:size])


def _log_cycle(
    smoothing: float, months: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray]:
    """Compute the cyclical component: log level minus log trend.

    The optimal trend between observed months is a discrete cubic, so missing months drop out and
    the problem takes Reinsch's (1967) form for smoothing splines: one unknown per interior
    observation, regardless of gap length.
    """
    cycle = np.zeros(len(months))
    if len(months) < 3:
        return (cycle,)
    gap = np.diff(months).astype(float)
    left, right = 1 / gap[:-1], 1 / gap[1:]
    centre = -left - right
    diag_terms = (2 * gap**2 + 1) / (6 * gap)
    cross_terms = (gap**2 - 1) / (6 * gap)
    curvature = _solve_banded(
        (
            (diag_terms[:-1] + diag_terms[1:]) / smoothing
            + left**2
            + centre**2
            + right**2
        ).tolist(),
        (
            cross_terms[1:-1] / smoothing + right[:-1] * (centre[:-1] + centre[1:])
        ).tolist(),
        (right[:-2] * left[2:]).tolist(),
        np.diff(np.diff(np.log(levels)) / gap).tolist(),
    )
    cycle[:-2] += left * curvature
    cycle[1:-1] += centre * curvature
    cycle[2:] += right * curvature
    return (cycle,)


def trend_cycle(levels: DataFrame, smoothing: float = MONTHLY_SMOOTHING) -> DataFrame:
    """Return each level's ``trend``, fitted on a log scale, and ``cycle_ratio`` (level / trend)."""
    cycle_udf = make_series_udf(partial(_log_cycle, smoothing), "cycle array<double>")
    double_levels = levels.withColumn("level", F.col("value").cast("double"))
    return (
        collect_sorted_arrays(double_levels, SERIES_KEY, "month_no", "level")
        .withColumn("cycle", cycle_udf("month_no", "level")["cycle"])
        .select(*SERIES_KEY, F.inline(F.arrays_zip("month_no", "level", "cycle")))
        .select(
            *SERIES_KEY,
            month_start(F.col("month_no")).alias("date"),
            (F.col("level") / F.exp("cycle")).alias("trend"),
            F.exp("cycle").alias("cycle_ratio"),
        )
    )
