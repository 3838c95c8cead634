"""Parquet tables partitioned by load, with atomic multi-table commits.

A load writes one ``load=...`` partition to each table it changes, then a commit marker in
``_receipts``. Readers see only committed partitions, so a partially failed load is invisible. Data
files are never rewritten, so write cost scales with the size of the change rather than the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from basketline.operators.skew import first_per_group
from basketline.session import create_empty_df, write_with_metrics
from basketline.sources import filesystem
from basketline.sources.layout import Table

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"


class Load:
    """A load in progress.

    ``notes`` is commit metadata, inherited from the previous load and saved in the commit marker.
    """

    def __init__(self, root: str, name: str, notes: dict):
        self.root = root
        self.name = name
        self.notes = notes

    def write(self, table: Table, mode: str, df: DataFrame, **metrics: Column) -> dict:
        """``APPEND`` rows with new keys, ``UPSERT`` rows by key, or ``REPLACE`` the table."""
        path = f"{self.root}/{table.name}/load={self.name}.{mode}"

        def write_partition(writer: DataFrameWriter) -> None:
            overwrite_writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            overwrite_writer.partitionBy(*table.partition_by).parquet(
                path, compression="zstd"
            )

        return write_with_metrics(table.as_stored(df), write_partition, **metrics)


class LoadedTables:
    """Tables under one root directory, supporting concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> list[str]:
        """Return the committed load names (``<sequence>-<kind>-<id>``), oldest first."""
        markers = filesystem.list_names(self.spark, f"{self.root}/_receipts")
        return [name for name in markers if name[0].isdigit()]

    def has_loaded(self, input_id: str) -> bool:
        """Return whether a load has been committed for ``input_id``."""
        return any(name.endswith(f"-{input_id}") for name in self.loads())

    def notes(self) -> dict:
        """Return the metadata of the latest committed load."""
        loads = self.loads()
        if not loads:
            return {}
        return json.loads(
            filesystem.read_text(self.spark, f"{self.root}/_receipts/{loads[-1]}")
        )

    @contextmanager
    def load(self, kind: str, input_id: str | None = None) -> Iterator[Load]:
        """Start a load whose writes are committed atomically if the ``with`` block succeeds.

        ``input_id`` identifies replayable input, such as a micro-batch, so that a retry overwrites
        the failed attempt. Without it, a failed load's files are orphaned and never read.
        """
        prior_loads = self.loads()
        name = f"{len(prior_loads) + 1:08d}-{kind}-{input_id or uuid.uuid4().hex[:12]}"
        load = Load(self.root, name, self.notes())
        yield load
        if self.loads() != prior_loads:
            raise RuntimeError(
                f"Another job loaded into {self.root}; run this load again."
            )
        temp_marker_path = f"{self.root}/_receipts/draft-{load.name}"
        filesystem.write_text(self.spark, temp_marker_path, json.dumps(load.notes))
        filesystem.rename(
            self.spark, temp_marker_path, f"{self.root}/_receipts/{load.name}"
        )

    def read(
        self,
        table: Table,
        loads: list[str] | None = None,
        within: Column | str = "true",
        thinned: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table snapshot as of ``loads`` (default: all committed); empty if there are none.

        ``within`` is a predicate on the table's ``bucket`` and other sort columns. ``thinned`` is
        an extra filter applied before merging upserts; it must use only columns they never change.
        """
        paths = self.folders(table, self.loads() if loads is None else loads)
        last_replace_idx = max(
            (i for i, path in enumerate(paths) if path.endswith(REPLACE)), default=0
        )
        upsert_paths = [
            path for path in paths[last_replace_idx:] if path.endswith(UPSERT)
        ]
        base_paths = [
            path for path in paths[last_replace_idx:] if not path.endswith(UPSERT)
        ]
        df = thinned(self.scan(table, base_paths).filter(within))
        if upsert_paths:
            upserts_df = thinned(self.scan(table, upsert_paths).filter(within))
            df = df.join(upserts_df, list(table.key), "left_anti")
            if len(upsert_paths) > 1:
                upserts_df = first_per_group(upserts_df, table.key, [F.desc("load")])
            df = df.unionByName(upserts_df)
        return df.select(*table.columns)

    def folders(self, table: Table, loads: list[str]) -> list[str]:
        """Return the partition paths that ``loads`` wrote to the table, oldest first."""
        committed = {f"load={name}" for name in loads}
        table_dir = f"{self.root}/{table.name}"
        partitions = filesystem.list_names(self.spark, table_dir)
        return [
            f"{table_dir}/{name}"
            for name in partitions
            if name.rpartition(".")[0] in committed
        ]

    def scan(self, table: Table, paths: list[str]) -> DataFrame:
        """Read the given partitions as stored, without merging upserts."""
        schema = table.schema + ", bucket int" * bool(table.bucket_by) + ", load string"
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*paths)
