"""Inflation metrics: monthly change, yearly change and a three-month rolling average."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.numbers import percent_change
from basketline.operators.revisions import INSERTED, UPDATED, current_values
from basketline.schemas import LEVEL_TYPE, METRIC_COLUMNS, OBSERVATION_KEY, SERIES_KEY

OVERFLOW_MESSAGE = "Percent change out of range for"


def _checked_pct_change(base_col: str) -> Column:
    """Compute the percent change from ``base_col``, raising on overflow regardless of ANSI mode."""
    message = F.concat_ws(" ", F.lit(OVERFLOW_MESSAGE), *OBSERVATION_KEY)
    return F.coalesce(
        percent_change(F.col("value"), F.col(base_col)).try_cast(LEVEL_TYPE),
        F.when(F.col(base_col) != 0, F.raise_error(message)).cast(LEVEL_TYPE),
    )


def with_metrics(
    values: DataFrame, partition_keys: Sequence[str] = tuple(SERIES_KEY)
) -> DataFrame:
    """Add the three metrics to a DataFrame with one ``value`` per series and date.

    Lags count rows, not months: after a gap, ``pct_change_12m`` looks back more than a year.
    See ``calendar.calendar_metrics`` for calendar-based lags.
    """
    date_window = Window.partitionBy(*partition_keys).orderBy("date")
    lagged = values.withColumns(
        {
            "one_back": F.lag("value", 1).over(date_window),
            "twelve_back": F.lag("value", 12).over(date_window),
            # Dividing by 2 or 3 cannot create a false rounding tie at eight decimal places, so
            # avg has no double-rounding error here.
            "mean_of_three": F.avg("value").over(date_window.rowsBetween(-2, 0)),
        }
    )
    return lagged.select(
        *values.columns,
        _checked_pct_change("one_back").alias("pct_change_1m"),
        _checked_pct_change("twelve_back").alias("pct_change_12m"),
        F.col("mean_of_three").cast(LEVEL_TYPE).alias("rolling_avg_3m"),
    )


def metrics_partitioned_by_series(values: DataFrame) -> DataFrame:
    """Apply ``with_metrics``, partitioned by series so later cross-source steps avoid a shuffle."""
    return with_metrics(values.repartition("normalized_series"))


def inflation_metrics(ledger: DataFrame) -> DataFrame:
    """Return each observation's current value and metrics, matching ``schemas.METRICS_SCHEMA``."""
    return metrics_partitioned_by_series(current_values(ledger))


def filter_has_yearly_change(metrics: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``pct_change_12m``."""
    return metrics.filter(F.isnotnull("pct_change_12m"))


def get_metric_upserts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` that must be upserted into ``before`` to make the two equal.

    ``action`` is null in the rare case that a value changed too little to affect a rounded metric.
    """
    metrics_struct = F.struct(*METRIC_COLUMNS)
    existing = before.select(
        *OBSERVATION_KEY, metrics_struct.alias("old"), F.col("value").alias("old_value")
    )
    action = F.when(F.isnull("old"), INSERTED).when(
        metrics_struct != F.col("old"), UPDATED
    )
    return (
        after.join(existing, OBSERVATION_KEY, "left")
        .withColumn("action", action)
        .filter(F.isnotnull("action") | (F.col("value") != F.col("old_value")))
        .select(
            *after.columns,
            "action",
            F.col("old.pct_change_12m").alias("old_pct_change_12m"),
        )
    )
