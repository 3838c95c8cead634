"""Queries that run the statistical models on the full ledger or all landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.models import (
    clusters,
    code_pairs,
    forecast,
    neighbours,
    nowcast,
    panel,
    provisional,
    regimes,
    structural,
    trend,
)
from basketline.operators.calendar import current_levels
from basketline.operators.metrics import inflation_metrics
from basketline.sources.tables import TableFolder


def _read_current_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_levels(TableFolder(spark, data_dir).ledger())


def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite index per source and category from an unbalanced panel of series."""
    return panel.composite_index(
        _read_current_levels(spark, data_dir), TableFolder(spark, data_dir).catalog()
    )


def common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant common factor in the monthly changes of each source's series."""
    return panel.common_factor(_read_current_levels(spark, data_dir))


def trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each index into a smooth long-run trend and a cyclical component."""
    return trend.trend_cycle(_read_current_levels(spark, data_dir))


def regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into year-over-year inflation regimes."""
    return regimes.regime_breaks(
        inflation_metrics(TableFolder(spark, data_dir).ledger())
    )


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five nearest neighbours by co-movement, as proxies and cross-checks."""
    return neighbours.similar_series(_read_current_levels(spark, data_dir))


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by the seasonal profile of their monthly changes."""
    return clusters.cluster_series(_read_current_levels(spark, data_dir))


def forecast_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each index twelve months ahead, with backtests from earlier forecast origins."""
    return forecast.forecast_index(_read_current_levels(spark, data_dir))


def nowcast_second_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the IMF monthly change ahead of its release, using the BLS monthly change."""
    return nowcast.nowcast_second_source(_read_current_levels(spark, data_dir))


def predict_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each first release's probability of near-term revision to flag provisional values."""
    return provisional.predict_revisions(TableFolder(spark, data_dir).ledger())


def model_based_seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each index, allowing for moving seasonality, outliers and level shifts."""
    return structural.model_based_seasonal_adjust(_read_current_levels(spark, data_dir))


def suggest_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog entries for unmapped codes that measure the same series."""
    tables = TableFolder(spark, data_dir)
    return code_pairs.suggest_code_pairs(tables.landing(), tables.catalog())
