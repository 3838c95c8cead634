"""Quarantine tables for jobs that validate input without loading the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import cells, events
from basketline.session import write_with_metrics
from basketline.sources.layout import Table
from basketline.sources.warehouse import FILE_REJECTS, REJECTED_MESSAGES


def append_log(df: DataFrame, table: Table, log_folder: str) -> int:
    """Append to the plain Parquet table ``<log_folder>/<name>`` and return the row count."""
    path = f"{log_folder}/{table.name}"
    stats = write_with_metrics(
        df.select(*table.columns), lambda writer: writer.parquet(path, "append")
    )
    return stats["rows"]


def read_log(spark: SparkSession, table: Table, log_folder: str) -> DataFrame:
    """Read all rows written to the table by ``append_log``."""
    return spark.read.schema(table.schema).parquet(f"{log_folder}/{table.name}")


def quarantine_cells(cells_df: DataFrame, log_folder: str, strict: bool = False) -> int:
    """Record rejected cells with their location and reason. With ``strict``, raise if any exist."""
    rejects_df = cells.filter_by_outcome(cells_df, cells.REJECTED)
    rejected_count = append_log(rejects_df, FILE_REJECTS, log_folder)
    if strict and rejected_count:
        events.fail_on_rejects(rejects_df, "file_name", "line_no", "period")
    return rejected_count


def quarantine_messages(
    validated_df: DataFrame, log_folder: str, strict: bool = False
) -> int:
    """Record rejected messages with payload and reason. With ``strict``, raise if any exist."""
    rejected_count = append_log(
        events.rejected(validated_df), REJECTED_MESSAGES, log_folder
    )
    if strict and rejected_count:
        events.fail_on_rejects(validated_df, "topic", "msg_offset")
    return rejected_count
