"""Queries that build the metrics table, reports and chart datasets.

Queries that accept ``**only`` can be filtered to one ``series`` or one ``category``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.jobs.refresh import Outputs
from basketline.operators import reports
from basketline.operators.metrics import metrics_partitioned_by_series
from basketline.operators.revisions import current_values
from basketline.schemas import METRIC_COLUMNS
from basketline.session import new_scratch_path
from basketline.sources.exports import METRICS_REPORT, WIDE_REPORT
from basketline.sources.tables import TableFolder

HEADLINE_SERIES = "us_nationwide_all_items_cpi"


def _refresh_outputs(tables: TableFolder) -> Outputs:
    outputs = Outputs(tables.spark, new_scratch_path(tables.spark, "outputs"))
    outputs.refresh_metrics(tables.ledger())
    return outputs


def _read_catalog_values(
    spark: SparkSession,
    data_dir: str,
    series: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Read current values of catalog series, optionally filtered by ``series`` or ``category``."""
    tables = TableFolder(spark, data_dir)
    ledger = tables.ledger(series)
    catalog = tables.catalog()
    if category is not None:
        catalog = catalog.filter(catalog.category == category)
    return reports.supported(current_values(ledger), catalog)


def _compute_catalog_metrics(
    spark: SparkSession, data_dir: str, **only: str
) -> DataFrame:
    return metrics_partitioned_by_series(_read_catalog_values(spark, data_dir, **only))


def refresh_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table from the latest revision of every observation."""
    return _refresh_outputs(TableFolder(spark, data_dir)).metrics().drop("value")


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the metrics, export the three reports as CSV, and read them back."""
    tables = TableFolder(spark, data_dir)
    outputs = _refresh_outputs(tables)
    outputs.export_reports(tables.catalog())
    summary_columns = ["record_count", "min_value", "max_value", "avg_value"]
    return outputs.reports().select(
        "report",
        "normalized_series",
        "position",
        "source",
        "date",
        *summary_columns,
        *METRIC_COLUMNS,
    )


def build_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the metrics, write the chart datasets for every series, and read them back."""
    tables = TableFolder(spark, data_dir)
    outputs = _refresh_outputs(tables)
    outputs.export_charts(tables.catalog())
    return outputs.charts()


def export_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current values as CSV, a row per year and a column per month, and read them back."""
    output_dir = new_scratch_path(spark, "reports")
    WIDE_REPORT.write(
        reports.pivot_by_month(_read_catalog_values(spark, data_dir)), output_dir
    )
    return WIDE_REPORT.read(spark, output_dir)


def source_summary(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Compute the count, min, max and mean of current values per catalog series and source."""
    return reports.source_summary(_read_catalog_values(spark, data_dir, **only))


def metrics_report(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Return metrics for catalog series, sorted by series and then by date descending."""
    return METRICS_REPORT.arrange(_compute_catalog_metrics(spark, data_dir, **only))


def rank_yoy(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Rank periods by year-over-year inflation within each catalog series."""
    return reports.rank_periods(_compute_catalog_metrics(spark, data_dir, **only))


def top_periods(
    spark: SparkSession, data_dir: str, top: int = reports.TOP_PERIODS, **only: str
) -> DataFrame:
    """Return the ``top`` periods (default ten) by year-over-year inflation per catalog series."""
    return reports.top_periods(_compute_catalog_metrics(spark, data_dir, **only), top)


def top_periods_one_series(
    spark: SparkSession,
    data_dir: str,
    series: str = HEADLINE_SERIES,
    top: int = reports.TOP_PERIODS,
) -> DataFrame:
    """Return one series' ``top`` periods by year-over-year inflation, in rank order.

    The series does not need to be in the catalog.
    """
    metrics = metrics_partitioned_by_series(
        current_values(TableFolder(spark, data_dir).ledger(series))
    )
    ranked = reports.rank_periods(metrics).select(
        "rank_12m", "date", "source", "pct_change_12m"
    )
    return ranked.orderBy("rank_12m").limit(top)


def top_movers(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Return the catalog series with the highest and lowest year-over-year inflation each month."""
    return reports.top_movers(_compute_catalog_metrics(spark, data_dir, **only))


def index_history(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Compute the index chart points directly from the ledger."""
    return reports.index_chart(_read_catalog_values(spark, data_dir, **only)).drop(
        "chart"
    )


def yoy_by_source(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Compute the year-over-year inflation chart points directly from the ledger."""
    return reports.yoy_chart(_compute_catalog_metrics(spark, data_dir, **only)).drop(
        "chart"
    )


def top_period_labels(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Compute the labelled bars of the top period charts directly from the ledger."""
    return reports.top_chart(_compute_catalog_metrics(spark, data_dir, **only)).drop(
        "chart"
    )
