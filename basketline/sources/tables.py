"""Input tables for the built-in queries: plain Parquet tables or a live warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline import schemas
from basketline.sources.catalog import read_catalog
from basketline.sources.landing import LandedTables
from basketline.sources.layout import hash_bucket
from basketline.sources.warehouse import ARCHIVE, LEDGER, Warehouse

CATALOG_CONFIG_KEY = "spark.basketline.catalog"


@dataclass(frozen=True)
class TableFolder:
    """Typed access to ``<path>/<table>.parquet``. Only the tables a query reads need to exist.

    ``path`` may also be a warehouse, even one with a load in progress. Its ledger and archive are
    then read in place from the same committed snapshot. The catalog path comes from the session's
    ``CATALOG_CONFIG_KEY`` setting; if unset, the default catalog is used.
    """

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))

    @cached_property
    def _loads(self) -> list[str]:
        return Warehouse(self.spark, self.path).loads()

    def catalog(self) -> DataFrame:
        if self._loads:
            return read_catalog(
                self.spark, self.spark.conf.get(CATALOG_CONFIG_KEY, "") or None
            )
        return self._read("series_catalog", schemas.CATALOG_SCHEMA)

    def ledger(self, series: str | None = None) -> DataFrame:
        """Read the ledger, optionally filtered to one ``series`` with predicate pushdown."""
        series_filter = scan_filter = F.lit(True)
        if series is not None:
            series_filter = F.col("normalized_series") == series
            scan_filter = series_filter & (
                (F.col("bucket") == hash_bucket(F.lit(series))) | F.isnull("bucket")
            )
        if self._loads:
            return Warehouse(self.spark, self.path).read(
                LEDGER, self._loads, scan_filter
            )
        return self._read("cpi_ledger", schemas.LEDGER_SCHEMA).filter(series_filter)

    def archive(self) -> DataFrame:
        if self._loads:
            return Warehouse(self.spark, self.path).read(ARCHIVE, self._loads)
        return self._read("raw_archive", schemas.ARCHIVE_SCHEMA)

    def weights(self) -> DataFrame:
        return self._read("expenditure_weights", schemas.WEIGHTS_SCHEMA)

    def messages(self) -> DataFrame:
        """Read a dump of both topics, each of which has a single partition."""
        return self._read("topic_messages", schemas.MESSAGES_SCHEMA).withColumn(
            "msg_partition", F.lit(0)
        )

    def landed_files(self) -> DataFrame:
        return self._read("landed_files", schemas.LANDED_FILES_SCHEMA)

    def long_lines(self) -> DataFrame:
        return self._read("long_file_lines", schemas.FILE_LINES_SCHEMA)

    def wide_lines(self) -> DataFrame:
        return self._read("wide_file_lines", schemas.FILE_LINES_SCHEMA)

    def landing(self) -> LandedTables:
        """Read landed files that are stored as tables of lines."""
        return LandedTables(self.landed_files(), self.long_lines(), self.wide_lines())
