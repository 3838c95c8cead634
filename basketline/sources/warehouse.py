"""Warehouse tables: the raw archive, the revision ledger and the load audit tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from basketline import schemas
from basketline.sources.layout import Table
from basketline.sources.loads import LoadedTables

ARCHIVE = Table(
    "raw_archive",
    f"{schemas.ARCHIVE_SCHEMA}, first_offset bigint",
    partition_by=("source",),
    cluster_by=("date", "id"),
    bucket_by="source_series_id",
)
LEDGER = Table(
    "cpi_ledger",
    f"{schemas.LEDGER_SCHEMA}, first_offset bigint",
    key=("id",),
    cluster_by=("date", "id"),
    bucket_by="normalized_series",
    digests=("record_hash",),
)
DELIVERIES = Table(
    "deliveries",
    "msg_offset bigint, topic string, msg_partition int, msg_digest bigint",
    cluster_by=("msg_offset",),
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    f"{schemas.MESSAGES_SCHEMA}, msg_partition int, reject_reason string",
)
FILE_REJECTS = Table(
    "file_rejects",
    "file_id bigint, file_name string, line_no bigint, column_no int, source string, "
    "source_series_id string, year string, period string, raw_value string, reject_reason string",
    key=("file_name", "line_no", "column_no"),
)
FILE_LOADS = Table(
    "file_loads",
    "file_id bigint, file_name string, source string, event_count bigint, new_revisions bigint",
)
READ_FILES = Table("read_files", "file_name string")
ALL_TABLES = (
    ARCHIVE,
    LEDGER,
    DELIVERIES,
    REJECTED_MESSAGES,
    FILE_REJECTS,
    FILE_LOADS,
    READ_FILES,
)
LAST_IMPORTED = "last_imported"


class Warehouse(LoadedTables):
    """Tables updated atomically by each load. An event reaches all relevant tables or none."""

    def archive(self, within: Column | str = "true") -> DataFrame:
        """Read the first raw copy of each event. The table is partitioned by source."""
        return self.read(ARCHIVE, within=within)

    def ledger(
        self,
        within: Column | str = "true",
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read one cleaned row per revision. First-seen order is ``created_at``, then ``id``."""
        return self.read(LEDGER, within=within, thinned=prune)

    def last_imported_id(self) -> int | None:
        """Return the highest ``id`` in the initial ledger import, or None if it started empty."""
        return self.notes().get(LAST_IMPORTED, {}).get("last_id")

    def rejected_messages(self) -> DataFrame:
        """Read rejected messages with their payload and reject reason."""
        return self.read(REJECTED_MESSAGES)

    def file_rejects(self) -> DataFrame:
        """Read rejected lines and cells with their file position and reject reason."""
        return self.read(FILE_REJECTS)

    def file_loads(self) -> DataFrame:
        """Read the event count and new revision count of each file load."""
        return self.read(FILE_LOADS)
