"""Detect regimes in year-over-year inflation using binary segmentation."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.models.vectors import collect_sorted_arrays, make_series_udf
from basketline.operators.metrics import filter_has_yearly_change
from basketline.schemas import LEVEL_TYPE, SERIES_KEY

MIN_REGIME_ROWS = 12
MIN_GAIN_SHARE = Fraction(1, 4)


def _find_best_split(values: np.ndarray) -> int | None:
    """Return the split index that most reduces squared error, or None if no split qualifies.

    Candidates are shortlisted as floats and compared as fractions for exact ties and thresholds.
    """
    size = len(values)
    if size < 2 * MIN_REGIME_ROWS or values.min() == values.max():
        return None
    values = values - values[0]
    prefix_sums = np.cumsum(values)
    total = int(prefix_sums[-1])
    splits = np.arange(MIN_REGIME_ROWS, size - MIN_REGIME_ROWS + 1)
    approx_gains = (
        (size * prefix_sums[splits - 1].astype(float) - splits * float(total)) ** 2
        / splits
        / (size - splits)
    )

    def compute_gain(split: int) -> Fraction:
        return Fraction(
            (size * int(prefix_sums[split - 1]) - split * total) ** 2,
            size * split * (size - split),
        )

    best_split = max(
        splits[approx_gains >= approx_gains.max() * (1 - 1e-9)].tolist(),
        key=compute_gain,
    )
    cost = sum(value * value for value in values.tolist()) - Fraction(
        total * total, size
    )
    return best_split if compute_gain(best_split) >= MIN_GAIN_SHARE * cost else None


def _find_segments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, length and sum of each final segment."""
    starts, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        split = _find_best_split(values[start:stop])
        if split is None:
            starts.append(start)
        else:
            pending += [(start + split, stop), (start, start + split)]
    return (
        np.array(starts),
        np.diff([*starts, len(values)]),
        np.add.reduceat(values, starts),
    )


def regime_breaks(metrics: DataFrame) -> DataFrame:
    """Segment each series into regimes with distinct mean year-over-year inflation."""
    segment_udf = make_series_udf(
        _find_segments, "at array<int>, rows array<int>, total array<bigint>"
    )
    scaled = filter_has_yearly_change(metrics).withColumn(
        "units", (F.col("pct_change_12m") * 10_000).cast("bigint")
    )
    return (
        collect_sorted_arrays(scaled, SERIES_KEY, "date", "units")
        .withColumn("found", segment_udf("units"))
        .select(*SERIES_KEY, "date", "found.*")
        .select(*SERIES_KEY, "date", F.inline(F.arrays_zip("at", "rows", "total")))
        .selectExpr(
            *SERIES_KEY,
            "date[at] AS start_date",
            "date[at + rows - 1] AS end_date",
            "bigint(rows) AS row_count",
            f"CAST(CAST(total AS DECIMAL(19, 0)) / (rows * 10000L) AS {LEVEL_TYPE}) AS mean_yoy",
        )
    )
