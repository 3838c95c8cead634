"""Ingestion of publishers' files from the landing directory.

Every file has its own header, so Spark's CSV reader, which applies one header to all files, would
put values under the wrong months. It also cannot split a file with newlines in quoted fields.
Files are therefore read as plain text, in parallel blocks, and joined to their headers later.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.schemas import (
    FILE_LINES_SCHEMA,
    LANDED_FILES_SCHEMA,
    LONG_SOURCE,
    WIDE_SOURCE,
)
from basketline.session import (
    run_concurrently,
    observe_metrics,
    create_empty_df,
    new_scratch_path,
    create_small_df,
    stage,
)
from basketline.sources import filesystem, text_files
from basketline.sources.filesystem import FileEntry

logger = logging.getLogger(__name__)

# File naming conventions used by the publishers.
LONG_PREFIX = "cu.data"
WIDE_MARKER = "IMF"
WIDE_SUFFIX = ".csv"


@dataclass(frozen=True)
class LandedTables:
    """The metadata and contents of landed files, as three tables.

    ``files`` follows ``schemas.LANDED_FILES_SCHEMA``; its ``category`` is set by the uploader.
    ``long_lines`` and ``wide_lines`` hold each format's data lines (``schemas.FILE_LINES_SCHEMA``).
    If any files have an unclosed quote, ``unclosed`` holds their ``file_id`` and the ``line_no``
    of the unterminated record; those files contribute no data lines.
    """

    files: DataFrame
    long_lines: DataFrame
    wide_lines: DataFrame
    unclosed: DataFrame | None = None


def source_of_name(file_name: str) -> str | None:
    """Infer the source from a file name, or return None. Only matching files are opened."""
    if file_name.startswith(LONG_PREFIX):
        return LONG_SOURCE
    return (
        WIDE_SOURCE
        if WIDE_MARKER in file_name and file_name.endswith(WIDE_SUFFIX)
        else None
    )


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add ``source`` and ``supported`` columns, using the same rule as ``source_of_name``."""
    file_name = F.col("file_name")
    source = F.when(file_name.startswith(LONG_PREFIX), LONG_SOURCE).when(
        file_name.contains(WIDE_MARKER) & file_name.endswith(WIDE_SUFFIX), WIDE_SOURCE
    )
    return files_df.withColumns({"source": source, "supported": source.isNotNull()})


class LandingFolder:
    """A directory of landed files.

    By default, ``file_id`` is a hash of the file name, ``landed_at`` is the modification time and
    ``category`` is null. An optional ``register``, with one row per ``file_name`` and any of these
    columns, overrides the defaults with its non-null values.
    """

    def __init__(
        self, spark: SparkSession, path: str, register: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.register = register

    def classify(self) -> DataFrame:
        """Return one classified row per file, without opening any files."""
        return classify_files(
            self.describe(filesystem.list_files(self.spark, self.path))
        )

    def missing(self, file_names: Iterable[str]) -> tuple[str, ...]:
        """Return the ``file_names`` that are not in the directory."""
        existing_names = set(filesystem.list_names(self.spark, self.path))
        return tuple(name for name in file_names if name not in existing_names)

    def read(
        self,
        file_names: Sequence[str] | None = None,
        source: str | None = None,
        work_folder: str | None = None,
    ) -> LandedTables:
        """Read the landed files, optionally filtered by name or source.

        Files with unsupported names are listed but not opened. Lines are staged in
        ``work_folder`` to keep line numbers stable across later jobs and task retries.
        """
        work_folder = work_folder or new_scratch_path(self.spark, "landing")
        entries = self._select(file_names, source)
        files_df = self.describe(entries)

        def read_records(file_source: str) -> DataFrame:
            names = [
                entry.name
                for entry in entries
                if source_of_name(entry.name) == file_source
            ]
            if not names:
                return create_empty_df(self.spark, f"{FILE_LINES_SCHEMA}, block bigint")
            staging_dir = f"{work_folder}/{file_source}"
            raw_df = text_files.read_lines(
                self.spark, self.path, names, f"{staging_dir}/lines"
            )
            to_records = (
                text_files.csv_records
                if file_source == WIDE_SOURCE
                else text_files.numbered_lines
            )
            records_df = to_records(raw_df, files_df, staging_dir)
            line_without_cr = F.expr(r"trim(TRAILING '\r' FROM line) AS line")
            return records_df.select("file_id", "line_no", line_without_cr, "block")

        long_df, wide_df = run_concurrently(
            self.spark,
            lambda: read_records(LONG_SOURCE),
            lambda: read_records(WIDE_SOURCE),
        )
        is_header = (F.col("block") == 0) & (F.col("line_no") == 1)
        headers_df = long_df.filter(is_header).unionByName(
            wide_df.filter(is_header | F.isnull("line"))
        )
        headers_df = headers_df.select(
            "file_id", "line_no", F.col("line").alias("header")
        )
        is_unclosed = F.isnotnull("line_no") & F.isnull("header")
        metadata_df, observation = observe_metrics(
            files_df.join(headers_df, "file_id", "left"), open=F.count_if(is_unclosed)
        )
        metadata_df = stage(metadata_df, f"{work_folder}/files")
        return LandedTables(
            metadata_df.drop("line_no"),
            long_df.filter("line_no > 1").drop("block"),
            wide_df.filter("line_no > 1 AND line IS NOT NULL").drop("block"),
            (
                metadata_df.filter(is_unclosed).select("file_id", "line_no")
                if observation.get["open"]
                else None
            ),
        )

    def _select(
        self, file_names: Sequence[str] | None, source: str | None
    ) -> list[FileEntry]:
        entries = filesystem.list_files(self.spark, self.path, file_names)
        for name in sorted(set(file_names or ()) - {entry.name for entry in entries}):
            logger.warning("File %s is not in %s", name, self.path)
        if source is not None:
            entries = [
                entry for entry in entries if source_of_name(entry.name) == source
            ]
        if not entries:
            logger.warning("Nothing to read in %s", self.path)
        return entries

    def describe(self, entries: Iterable[FileEntry]) -> DataFrame:
        """Return the ID, name, category and landing time of each file in ``entries``."""
        listing_df = create_small_df(
            self.spark, entries, "file_name string, modified_at timestamp"
        )
        overrides_df = create_empty_df(self.spark, LANDED_FILES_SCHEMA)
        if self.register is not None:
            overrides_df = overrides_df.unionByName(
                self.register, allowMissingColumns=True
            )
        return listing_df.join(overrides_df, "file_name", "left").select(
            F.coalesce("file_id", F.xxhash64("file_name")).alias("file_id"),
            "file_name",
            "category",
            F.coalesce("landed_at", "modified_at").alias("landed_at"),
        )
