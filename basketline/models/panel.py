"""Panel models across many series: a composite index and a common factor.

Both reduce to a month-by-month matrix summed over series. Each task computes a partial matrix for
its partition and Spark aggregates the results. Only the aggregate, whose size depends on the
number of months, is solved in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import month_start
from basketline.models.vectors import (
    centred,
    to_dense_matrix,
    build_change_profiles,
    collect_sorted_arrays,
)
from basketline.operators.cross_section import join_categories
from basketline.schemas import SERIES_KEY


def _compute_partial_matrices(
    keys: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the upper-triangle cells of a partial Gram matrix for each batch and group.

    Diagonal cells also carry the month's series count and sum of amounts.
    """
    for batch in batches:
        for key, group in batch.groupby(keys):
            months, weights = to_dense_matrix(group.month_no, group.weight)
            month_idx = np.searchsorted(months, np.concatenate(list(group.month_no)))
            totals = np.bincount(month_idx, np.concatenate(list(group.amount)))
            row, column = np.triu_indices(len(months))
            cells = {
                "month_no": months[row],
                "other": months[column],
                "product": (weights.T @ weights)[row, column],
                "series_count": np.bincount(month_idx)[row] * (row == column),
                "total": totals[row] * (row == column),
            }
            yield pd.DataFrame({**dict(zip(keys, key)), **cells})


def _assemble_and_solve(
    keys: list[str], solver: Callable[..., dict], cells: pd.DataFrame
) -> pd.DataFrame:
    """Assemble one group's aggregated matrix and apply ``solver`` to it."""
    diagonal = cells[cells.month_no == cells.other].sort_values("month_no")
    months = diagonal.month_no.to_numpy()
    row = np.searchsorted(months, cells.month_no)
    column = np.searchsorted(months, cells.other)
    products = np.zeros((len(months), len(months)))
    products[row, column] = products[column, row] = cells["product"]
    solution = solver(products, diagonal.total.to_numpy())
    return diagonal[[*keys, "month_no", "series_count"]].assign(**solution)


def _solve_panel(
    vectors: DataFrame, keys: list[str], solver: Callable[..., dict], result_schema: str
) -> DataFrame:
    """Return one row per group and month with ``series_count`` and the output of ``solver``.

    ``vectors`` has one row per series, with the arrays ``month_no``, ``weight`` and ``amount``.
    ``solver`` receives the summed outer products of the weights and the summed amounts.
    """
    month_schema = ", ".join(
        [*(f"{name} string" for name in keys), "month_no int", "series_count bigint"]
    )
    cell_schema = f"{month_schema}, other int, product double, total double"
    results = (
        vectors.select(*keys, "month_no", "weight", "amount")
        .sortWithinPartitions(*keys)
        .mapInPandas(
            lambda batches: _compute_partial_matrices(keys, batches), cell_schema
        )
        .groupBy(*keys, "month_no", "other")
        .agg(
            *(F.sum(name).alias(name) for name in ("product", "series_count", "total"))
        )
        .groupBy(*keys)
        .applyInPandas(
            lambda cells: _assemble_and_solve(keys, solver, cells),
            f"{month_schema}, {result_schema}",
        )
    )
    results_with_date = results.withColumn("month_no", month_start(F.col("month_no")))
    return results_with_date.withColumnRenamed("month_no", "date")


def _solve_date_effects(overlap: np.ndarray, deviations: np.ndarray) -> dict:
    """Solve for the date effects, fixing the first at zero and excluding disconnected dates."""
    connected = np.arange(len(overlap)) == 0
    while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], deviations[free_idx]
    )
    return {"composite": 100 * np.exp(effects)}


def composite_index(levels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build an index per source and category from an unbalanced panel (first date = 100).

    Uses the time-product-dummy method: log levels are fitted by least squares as a series effect
    plus a date effect. Centring each series removes its effect and leaves a system in the dates
    alone. Dates not connected to the first date through overlapping series get null.
    """
    series = collect_sorted_arrays(
        levels.withColumn("log_level", F.log("value")),
        SERIES_KEY,
        "month_no",
        "log_level",
    )
    num_months = F.size("month_no")
    vectors = join_categories(series, catalog).withColumns(
        {
            "weight": F.array_repeat(1 / F.sqrt(num_months), num_months),
            "amount": centred("log_level"),
        }
    )
    return _solve_panel(
        vectors, ["source", "category"], _solve_date_effects, "composite double"
    )


def _first_principal_component(products: np.ndarray, _totals: np.ndarray) -> dict:
    if not products.any():
        return {"factor": np.nan, "explained_share": np.nan}
    eigenvalues, eigenvectors = np.linalg.eigh(products)
    factor = eigenvectors[:, -1]
    return {
        "factor": factor * np.sign(factor[np.abs(factor).argmax()]),
        "explained_share": eigenvalues[-1] / np.trace(products),
    }


def common_factor(levels: DataFrame) -> DataFrame:
    """Return each source's first principal component of monthly changes and its variance share."""
    profile = F.col("profile")
    vectors = build_change_profiles(levels).withColumns(
        {"weight": profile, "amount": profile}
    )
    result_schema = "factor double, explained_share double"
    return _solve_panel(vectors, ["source"], _first_principal_component, result_schema)
