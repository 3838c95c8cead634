"""Compare the BLS and IMF sources using single-pass pivots and windows, without self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.numbers import exact_mean
from basketline.operators.metrics import filter_has_yearly_change
from basketline.schemas import (
    LEVEL_DIFFERENCE_TYPE,
    LONG_SOURCE,
    OBSERVATION_KEY,
    SOURCES,
    WIDE_SOURCE,
)


def pivot_by_source(df: DataFrame, column: str, suffix: str) -> DataFrame:
    """Pivot ``column`` into ``bls_<suffix>`` and ``imf_<suffix>``, one row per series and date."""
    source = F.col("source")
    pivot_columns = (
        F.max(F.when(source == name, F.col(column))).alias(f"{name}_{suffix}")
        for name in SOURCES
    )
    return (
        df.filter(source.isin(*SOURCES))
        .groupBy("normalized_series", "date")
        .agg(*pivot_columns)
    )


def source_spread(metrics: DataFrame) -> DataFrame:
    """Return both sources' YoY inflation and their difference, in percentage points."""
    pivoted = pivot_by_source(
        filter_has_yearly_change(metrics), "pct_change_12m", "yoy"
    )
    return pivoted.withColumn("spread", F.col("bls_yoy") - F.col("imf_yoy"))


def source_agreement(metrics: DataFrame) -> DataFrame:
    """Summarize the spread and correlation between the sources' YoY inflation for each series."""
    has_variance = F.expr("min(bls_yoy) < max(bls_yoy) AND min(imf_yoy) < max(imf_yoy)")
    # Avoid F.corr, which raises in ANSI mode if either column is constant.
    correlation = F.try_divide(
        F.covar_pop("bls_yoy", "imf_yoy"),
        F.stddev_pop("bls_yoy") * F.stddev_pop("imf_yoy"),
    )
    return (
        source_spread(metrics)
        .filter(F.isnotnull("spread"))
        .groupBy("normalized_series")
        .agg(
            F.count("*").alias("pairs"),
            exact_mean("spread", LEVEL_DIFFERENCE_TYPE).alias("mean_spread"),
            exact_mean(F.abs("spread"), LEVEL_DIFFERENCE_TYPE).alias("mean_abs_spread"),
            F.max_by("date", F.struct(F.abs("spread"), "date")).alias("worst_date"),
            F.when((F.count("*") >= 3) & has_variance, correlation).alias(
                "correlation"
            ),
        )
    )


def rebase(levels: DataFrame) -> DataFrame:
    """Rebase each series to 100 on the first date common to all of its sources."""
    series_window = Window.partitionBy("normalized_series")
    date_window = Window.partitionBy("normalized_series", "date")
    source_window = Window.partitionBy("normalized_series", "source")
    date = F.col("date")
    level = F.col("value").cast("double")
    is_shared = F.count("*").over(date_window) == F.size(
        F.collect_set("source").over(series_window)
    )
    base_level = F.max(F.when(date == F.col("base_date"), level)).over(source_window)
    return (
        levels.repartition("normalized_series")
        .withColumn("shared", is_shared)
        .withColumn(
            "base_date", F.min(F.when(F.col("shared"), date)).over(series_window)
        )
        .select(
            *OBSERVATION_KEY,
            "value",
            "base_date",
            (100 * level / base_level).alias("rebased"),
        )
    )


def splice(levels: DataFrame) -> DataFrame:
    """Build one index per series from BLS levels, falling back to rescaled IMF levels.

    IMF levels are scaled at the nearest preceding shared date, or else the nearest following one.
    With no shared date, they are used unscaled only if the series has no BLS levels, to avoid
    mixing scales.
    """
    pivoted = pivot_by_source(levels.repartition("normalized_series"), "value", "level")
    bls_level = F.col("bls_level").cast("double")
    imf_level = F.col("imf_level").cast("double")
    by_date = Window.partitionBy("normalized_series").orderBy("date")
    series_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ratio = bls_level / imf_level
    link = F.when(ratio.isNotNull(), F.struct("date", ratio.alias("ratio")))
    # If no shared date precedes a row, the nearest following one is the first in the series.
    nearest_link = F.coalesce(
        F.max(link).over(by_date), F.min(link).over(series_window)
    )
    linked = pivoted.withColumns(
        {
            "link": F.when(bls_level.isNull(), nearest_link),
            "alone": F.count(bls_level).over(series_window) == 0,
        }
    )
    spliced = F.coalesce(
        bls_level, imf_level * F.col("link.ratio"), F.when(F.col("alone"), imf_level)
    )
    return linked.select(
        "normalized_series",
        "date",
        spliced.alias("spliced"),
        F.when(bls_level.isNotNull(), LONG_SOURCE)
        .otherwise(WIDE_SOURCE)
        .alias("taken_from"),
        F.col("link.date").alias("link_date"),
    )
