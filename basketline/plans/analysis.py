"""Time series, source comparison and cross-sectional analyses of the current series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import baskets, calendar, comparison, cross_section, quality
from basketline.operators.calendar import current_levels
from basketline.operators.metrics import inflation_metrics
from basketline.operators.revisions import current_values
from basketline.sources.tables import TableFolder


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months, which make row-based lags reach too far back."""
    return calendar.series_gaps(TableFolder(spark, data_dir).ledger())


def calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation with calendar-based lags and flag differences from row-based lags."""
    return calendar.calendar_metrics(
        current_values(TableFolder(spark, data_dir).ledger())
    )


def base_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each change in year-over-year inflation into a price effect and a base effect."""
    return calendar.base_effects(current_levels(TableFolder(spark, data_dir).ledger()))


def inflation_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize recent seasonally adjusted inflation to detect turning points early."""
    return calendar.inflation_momentum(
        current_levels(TableFolder(spark, data_dir).ledger())
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing months so that every series has a complete monthly calendar."""
    return calendar.fill_gaps(current_levels(TableFolder(spark, data_dir).ledger()))


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and annual averages with their year-over-year change."""
    return calendar.period_averages(
        current_levels(TableFolder(spark, data_dir).ledger())
    )


def inflation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods of high inflation, with their duration and peak."""
    return calendar.inflation_episodes(
        inflation_metrics(TableFolder(spark, data_dir).ledger())
    )


def seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each series using classical decomposition."""
    return calendar.seasonal_adjust(
        current_levels(TableFolder(spark, data_dir).ledger())
    )


def jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each series' monthly changes, such as misplaced decimal points."""
    return quality.jump_outliers(
        inflation_metrics(TableFolder(spark, data_dir).ledger())
    )


def source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year inflation between the two sources."""
    return comparison.source_spread(
        inflation_metrics(TableFolder(spark, data_dir).ledger())
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the two sources agree on each series."""
    return comparison.source_agreement(
        inflation_metrics(TableFolder(spark, data_dir).ledger())
    )


def rebase_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase all sources of a series to a common base of 100."""
    return comparison.rebase(current_levels(TableFolder(spark, data_dir).ledger()))


def splice_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one index per series, filling gaps in the primary source from the secondary."""
    return comparison.splice(current_levels(TableFolder(spark, data_dir).ledger()))


def category_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and trimmed mean inflation and the count of rising series per category."""
    tables = TableFolder(spark, data_dir)
    return cross_section.category_inflation(
        inflation_metrics(tables.ledger()), tables.catalog()
    )


def approx_yoy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of year-over-year inflation across all series, per source and month."""
    return cross_section.yoy_quantiles(
        inflation_metrics(TableFolder(spark, data_dir).ledger())
    )


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage-point contribution to year-over-year basket inflation."""
    tables = TableFolder(spark, data_dir)
    return baskets.category_contributions(
        current_levels(tables.ledger()), tables.weights()
    )


def weighted_basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expenditure-weighted headline and core indexes per basket, chained every December."""
    tables = TableFolder(spark, data_dir)
    return baskets.weighted_basket_index(
        current_levels(tables.ledger()), tables.weights()
    )
