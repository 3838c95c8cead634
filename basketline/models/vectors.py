"""Array representations of series, for the steps that need linear algebra.

Spark reduces the ledger to levels and shuffles each series into one row. An array has at most one
entry per date, so its length is bounded by the date range regardless of input volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.operators.calendar import monthly_changes
from basketline.operators.skew import repartition_by_keys
from basketline.schemas import SERIES_KEY

CHANGE_CLIP = 5.0
MIN_CHANGES = 24


def collect_sorted_arrays(
    df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Group by ``keys`` and collect each of ``columns`` into an array sorted by the first one."""
    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("points"))
        .select(*keys, *(F.col("points")[name].alias(name) for name in columns))
    )


def make_series_udf(
    func: Callable[..., tuple], return_type: str
) -> Callable[..., Column]:
    """Create a pandas UDF that applies ``func`` to each row's arrays, in Arrow batches.

    ``func`` must return one value for each field of the ``return_type`` struct.
    """

    def apply(*columns):
        return pd.DataFrame([func(*arrays) for arrays in zip(*columns)])

    # Mark as nondeterministic so the optimizer does not duplicate the call in a downstream filter.
    return F.pandas_udf(apply, return_type).asNondeterministic()


def to_dense_matrix(
    indices: Sequence[np.ndarray], values: Sequence[np.ndarray], missing: float = 0
) -> tuple:
    """Return the sorted distinct ``indices`` and a dense matrix with one row per sparse vector."""
    unique_indices, columns = np.unique(
        np.concatenate(list(indices)), return_inverse=True
    )
    rows = np.repeat(
        np.arange(len(indices)), [len(vector_indices) for vector_indices in indices]
    )
    matrix = np.full((len(indices), len(unique_indices)), missing, float)
    matrix[rows, columns] = np.concatenate(list(values))
    return unique_indices, matrix


def centred(array: str) -> Column:
    """Subtract the array's mean from each element of an array column."""
    return F.expr(
        f"aggregate({array}, 0D, (total, x) -> total + x,"
        f" total -> transform({array}, x -> x - total / size({array})))"
    )


def build_change_profiles(levels: DataFrame) -> DataFrame:
    """Build ``month_no``, clipped ``change`` and ``profile`` arrays for series with enough changes.

    The profile is the mean-centred monthly changes. If all changes are equal, ``varies`` is false
    and the profile is set to exactly zero to avoid floating-point noise.
    """
    series = collect_sorted_arrays(
        monthly_changes(levels, CHANGE_CLIP), SERIES_KEY, "month_no", "change"
    )
    has_variance = F.array_max("change") - F.array_min("change") > 1e-12
    zeros = F.array_repeat(F.lit(0.0), F.size("change"))
    return series.where(F.size("change") >= MIN_CHANGES).withColumns(
        {
            "varies": has_variance,
            "profile": F.when(has_variance, centred("change")).otherwise(zeros),
        }
    )
