"""Monthly cross-sectional inflation statistics. Group sizes grow with the number of series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.numbers import exact_mean
from basketline.operators.metrics import filter_has_yearly_change
from basketline.operators.skew import with_sequence_columns
from basketline.schemas import SERIES_KEY
from basketline.session import checkpoint

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 1000


def join_categories(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each row to every distinct ``category`` of its series in the catalog."""
    return df.join(catalog.select(*SERIES_KEY, "category").distinct(), SERIES_KEY)


def category_inflation(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute exact median, 10% trimmed mean and breadth of yearly inflation per category and date.

    The median and trimmed mean are both computed as means over a rank range, because ranking
    distributes a large group across tasks.
    """
    group_keys = ["source", "category", "date"]
    changes = filter_has_yearly_change(metrics).select(
        *SERIES_KEY, "date", "pct_change_12m"
    )
    categorized = checkpoint(join_categories(changes, catalog))
    change = F.col("pct_change_12m")
    size = F.col("group_size")

    def trimmed_mean(tail_size: Column) -> Column:
        return exact_mean(
            F.when(F.col("position").between(tail_size + 1, size - tail_size), change)
        )

    return (
        with_sequence_columns(
            categorized, group_keys, ["pct_change_12m", "normalized_series"]
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("series_count"),
            trimmed_mean(F.floor((size - 1) / 2)).alias("median_yoy"),
            trimmed_mean(F.floor(size / 10)).alias("trimmed_mean_yoy"),
            F.count_if(change > 0).alias("rising_count"),
        )
    )


def yoy_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate the ``QUANTILES`` of yearly inflation per source and date.

    The relative rank error is at most 1/``accuracy``.
    """
    approx_quantiles = F.percentile_approx(
        "pct_change_12m", list(QUANTILES.values()), accuracy
    )
    quantile_columns = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        filter_has_yearly_change(metrics)
        .groupBy("source", "date")
        .agg(F.count("*").alias("series_count"), approx_quantiles.alias("quantiles"))
        .select("source", "date", "series_count", *quantile_columns)
    )
