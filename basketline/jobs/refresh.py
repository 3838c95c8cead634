"""Outputs derived from the ledger: the metrics table, the reports and the chart datasets."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline import schemas
from basketline.operators import metrics, reports
from basketline.operators.skew import near_batch
from basketline.session import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    stage,
)
from basketline.sources import exports
from basketline.sources.exports import (
    METRICS_REPORT,
    SUMMARY_REPORT,
    TOP_REPORT,
    Report,
)
from basketline.sources.layout import Table, hash_bucket, in_buckets
from basketline.sources.loads import REPLACE, UPSERT, LoadedTables
from basketline.sources.warehouse import LEDGER, Warehouse

logger = logging.getLogger(__name__)

METRICS = Table(
    "inflation_metrics",
    schemas.METRICS_SCHEMA,
    key=tuple(schemas.OBSERVATION_KEY),
    cluster_by=("normalized_series", "source", "date"),
    bucket_by="normalized_series",
)
REPORTS = (SUMMARY_REPORT, METRICS_REPORT, TOP_REPORT)
_REPORT_PATHS = [f"reports/{report.name}" for report in REPORTS]
_LEDGER_LOADS = "ledger_loads"


class Outputs:
    """An output folder with the metrics table in ``tables``, plus ``reports`` and ``charts``.

    Reports and charts are derived from the metrics table, which also stores each observation's
    current value. The ledger is therefore read once per refresh, and all exports reflect the same
    snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = LoadedTables(spark, f"{folder}/tables")
        self.reports_folder = f"{folder}/reports"

    def metrics(self) -> DataFrame:
        """Read the metrics table, which is empty before the first refresh."""
        return self.tables.read(METRICS)

    def is_current(self, warehouse: Warehouse) -> bool:
        """Return whether the metrics include every committed warehouse load."""
        return self.tables.notes().get(_LEDGER_LOADS) == len(warehouse.loads())

    def refresh_metrics(self, ledger: DataFrame) -> None:
        """Overwrite the metrics table. On failure (e.g. an overflow), the old table is kept."""
        self._replace(ledger, ledger_loads=None)

    def _replace(self, ledger: DataFrame, ledger_loads: int | None) -> None:
        with self.tables.load("refresh") as load:
            write_stats = load.write(
                METRICS, REPLACE, metrics.inflation_metrics(ledger)
            )
            load.notes[_LEDGER_LOADS] = ledger_loads
        logger.info("Refreshed %d metrics rows", write_stats["rows"])

    def update_metrics(self, warehouse: Warehouse) -> DataFrame | None:
        """Incrementally update the metrics from the warehouse and return the upserted rows.

        A late-arriving month shifts the lags of subsequent rows, so every series affected since the
        last update is fully recomputed. Only their buckets are read, only their rows are shuffled,
        and only changed rows are written. The first update from a warehouse builds the full table
        and returns None.
        """
        loads = warehouse.loads()
        n_processed = self.tables.notes().get(_LEDGER_LOADS)
        if n_processed is None:
            self._replace(warehouse.read(LEDGER, loads), len(loads))
            return None
        new_rows = warehouse.scan(
            LEDGER, warehouse.folders(LEDGER, loads[n_processed:])
        )
        affected_series, stats = checkpoint_with_metrics(
            new_rows.select(*schemas.SERIES_KEY).distinct(),
            buckets=F.collect_set(hash_bucket(LEDGER.bucket_by)),
        )
        bucket_filter = in_buckets(stats["buckets"])
        # An unaffected series that passes the prefilter does so on both sides and yields no change.
        prefilter = partial(
            near_batch,
            batch=affected_series,
            keys=schemas.SERIES_KEY,
            batch_rows=stats["rows"],
        )
        history = warehouse.read(LEDGER, loads, bucket_filter, prefilter)
        old_metrics = self.tables.read(METRICS, within=bucket_filter, thinned=prefilter)
        upserts = checkpoint(
            metrics.get_metric_upserts(old_metrics, metrics.inflation_metrics(history))
        )
        with self.tables.load("update") as load:
            write_stats = load.write(METRICS, UPSERT, upserts)
            load.notes[_LEDGER_LOADS] = len(loads)
        logger.info("Upserted %d metrics rows", write_stats["rows"])
        return upserts

    def export_reports(self, catalog: DataFrame) -> dict[str, int]:
        """Overwrite the three CSV reports for the catalog's series and return their row counts."""
        return self._export(catalog, _REPORT_PATHS)

    def export_charts(self, catalog: DataFrame) -> int:
        """Overwrite the chart datasets for the catalog's series and return their row count."""
        return self._export(catalog, ["charts"])["charts"]

    def export(self, catalog: DataFrame) -> dict[str, int]:
        """Overwrite the reports and chart datasets, all or nothing, and return their row counts."""
        return self._export(catalog, [*_REPORT_PATHS, "charts"])

    def _export(self, catalog: DataFrame, paths: list[str]) -> dict[str, int]:
        metrics_df = reports.supported(self.metrics(), catalog)
        transforms = (reports.source_summary, lambda df: df, reports.top_periods)
        reports_by_path = dict(zip(_REPORT_PATHS, zip(REPORTS, transforms)))

        def write_export(staging_folder: str, path: str) -> int:
            if path == "charts":
                return exports.write_charts(
                    reports.chart_datasets(metrics_df), staging_folder
                )
            report, transform = reports_by_path[path]
            return report.write_new(transform(metrics_df), f"{staging_folder}/reports")

        with exports.replacing(self.spark, self.folder, paths) as staging_folder:
            folders = self.tables.folders(METRICS, self.tables.loads())
            if folders and folders[-1].endswith(UPSERT):
                # Materialize once to avoid merging the upserts again for every report and chart.
                metrics_df = stage(metrics_df, f"{staging_folder}/{METRICS.name}")
            row_counts = run_concurrently(
                self.spark,
                *(partial(write_export, staging_folder, path) for path in paths),
            )
        counts_by_name = {
            path.rpartition("/")[2]: count for path, count in zip(paths, row_counts)
        }
        logger.info("Exported %s", counts_by_name)
        return counts_by_name

    def refresh(
        self,
        warehouse: Warehouse,
        catalog: DataFrame,
        charts: bool = True,
        loads: list[str] | None = None,
    ) -> dict[str, int]:
        """Rebuild the metrics, reports and charts from ``loads`` (default: all committed loads)."""
        loads = warehouse.loads() if loads is None else loads
        self._replace(warehouse.read(LEDGER, loads), len(loads))
        return self.export(catalog) if charts else self.export_reports(catalog)

    def report(self, report: Report) -> DataFrame:
        """Read an exported report and add each row's ``position`` within its series."""
        position = F.row_number().over(
            Window.partitionBy("normalized_series").orderBy(*report.order)
        )
        report_df = report.read(self.spark, self.reports_folder)
        return report_df.withColumn("position", position.cast("bigint"))

    def reports(self) -> DataFrame:
        """Union the three exported reports, labeling each row with its ``report`` name."""
        report_dfs = (
            self.report(report).withColumn("report", F.lit(report.name))
            for report in REPORTS
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
        )

    def top_periods(self) -> DataFrame:
        """Read the exported top periods and add their rank."""
        return reports.rank_periods(TOP_REPORT.read(self.spark, self.reports_folder))

    def charts(self, series: str | None = None) -> DataFrame:
        """Read the exported chart datasets, optionally for a single ``series``."""
        return exports.read_charts(self.spark, self.folder, series)
