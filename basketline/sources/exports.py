"""User-facing exports: CSV reports and chart datasets."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketline.operators.reports import MONTH_COLUMNS
from basketline.schemas import LEVEL_TYPE
from basketline.session import temporary_folder, write_with_metrics
from basketline.sources import filesystem

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_NAME_PREFIXES = ("part-", "chart=", "_", ".")


@contextmanager
def replacing(spark: SparkSession, folder: str, names: Sequence[str]) -> Iterator[str]:
    """Yield a staging directory for the exports in ``names``, then publish them to ``folder``.

    Nothing is replaced unless all writes succeed. Previous exports move to ``<folder>/_replaced``.
    Raises ``FileExistsError`` if a target directory contains anything other than export files.
    """
    for name in names:
        for entry in filesystem.list_names(spark, f"{folder}/{name}"):
            if not entry.startswith(_EXPORT_NAME_PREFIXES):
                raise FileExistsError(
                    f"{folder}/{name}/{entry} is not part of an export; move it."
                )
    run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
    with temporary_folder(spark, "_draft", inside=folder) as staging_dir:
        yield staging_dir
        for name in names:
            if filesystem.exists(spark, f"{folder}/{name}"):
                _rename_path(
                    spark, f"{folder}/{name}", f"{folder}/_replaced/{run_id}/{name}"
                )
            _rename_path(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def _rename_path(spark: SparkSession, src: str, dst: str) -> None:
    filesystem.make_folder(spark, dst.rpartition("/")[0])
    filesystem.rename(spark, src, dst)


@dataclass(frozen=True)
class Report:
    """A CSV export's name, schema and sort order. Prefix a column with ``-`` to sort descending."""

    name: str
    schema: str
    order_by: tuple[str, ...]

    @property
    def order(self) -> list[Column]:
        return [
            F.desc(name[1:]) if name[0] == "-" else F.asc(name)
            for name in self.order_by
        ]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Select the report's columns and apply its sort order."""
        return df.select(*StructType.fromDDL(self.schema).names).orderBy(*self.order)

    def write(self, df: DataFrame, folder: str) -> int:
        """Replace ``<folder>/<name>`` and return the row count.

        Reading the part files in name order gives the sorted report. Each file has a header.
        """
        with replacing(df.sparkSession, folder, [self.name]) as staging_dir:
            return self.write_new(df, staging_dir)

    def write_new(self, df: DataFrame, folder: str) -> int:
        """Write to ``<folder>/<name>``, which must not exist yet, and return the row count."""
        return write_with_metrics(
            self.arrange(df),
            lambda writer: writer.csv(
                f"{folder}/{self.name}", **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS
            ),
        )["rows"]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the exported rows back exactly as they were written."""
        df = spark.read.csv(
            f"{folder}/{self.name}", self.schema, multiLine=True, **_CSV_OPTIONS
        )
        # Report strings are never null, but Spark reads empty strings as null.
        return df.fillna("")


_METRICS_SCHEMA = (
    "date date, normalized_series string, source string, "
    f"pct_change_1m {LEVEL_TYPE}, pct_change_12m {LEVEL_TYPE}, rolling_avg_3m {LEVEL_TYPE}"
)
SUMMARY_REPORT = Report(
    "source_summary",
    "normalized_series string, source string, record_count bigint, "
    f"min_value {LEVEL_TYPE}, max_value {LEVEL_TYPE}, avg_value {LEVEL_TYPE}",
    ("normalized_series", "source"),
)
METRICS_REPORT = Report(
    "inflation_metrics", _METRICS_SCHEMA, ("normalized_series", "-date", "source")
)
TOP_REPORT = Report(
    "top_12m_inflation_periods",
    _METRICS_SCHEMA,
    ("normalized_series", "-pct_change_12m", "-date", "source"),
)
WIDE_REPORT = Report(
    "index_by_month",
    "source string, normalized_series string, year int, "
    + ", ".join(f"{name} {LEVEL_TYPE}" for name in MONTH_COLUMNS),
    ("source", "normalized_series", "year"),
)

CHART_SCHEMA = (
    f"chart string, normalized_series string, source string, date date, point {LEVEL_TYPE}, "
    "position bigint, bar_label string"
)
CHART_BUCKETS = 8


def _get_chart_bucket(series: Column) -> Column:
    return F.pmod(F.hash(series), F.lit(CHART_BUCKETS))


def write_charts(charts_df: DataFrame, folder: str) -> int:
    """Write to ``<folder>/charts``, which must not exist yet, and return the row count.

    Partitioning by series would create millions of small files. Each chart is instead split into a
    few hash buckets whose files are sorted by series. ``charts_df`` is not repartitioned: if it is
    range-partitioned by series, reading one series scans a single bucket, and Parquet statistics
    limit the scan to the row groups that contain it.
    """
    partition_cols = ["chart", "series_bucket"]
    bucketed_df = charts_df.withColumn(
        "series_bucket", _get_chart_bucket(F.col("normalized_series"))
    )
    return write_with_metrics(
        bucketed_df.sortWithinPartitions(
            *partition_cols, "normalized_series", "source", "position"
        ),
        lambda writer: writer.parquet(
            f"{folder}/charts", partitionBy=partition_cols, compression="zstd"
        ),
    )["rows"]


def read_charts(
    spark: SparkSession, folder: str, series: str | None = None
) -> DataFrame:
    """Read the chart datasets, optionally filtered to one series."""
    df = spark.read.schema(f"{CHART_SCHEMA}, series_bucket int").parquet(
        f"{folder}/charts"
    )
    if series is not None:
        df = df.filter(F.col("series_bucket") == _get_chart_bucket(F.lit(series)))
        df = df.filter(F.col("normalized_series") == series)
    return df.select(*StructType.fromDDL(CHART_SCHEMA).names)
