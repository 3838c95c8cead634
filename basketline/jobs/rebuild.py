"""Full-table rebuild jobs: reports from files, ledger remapping and recovery, and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketline import schemas
from basketline.jobs.load import LoadResult, load_files
from basketline.jobs.refresh import Outputs
from basketline.operators import events, revisions
from basketline.operators.skew import with_increasing_ids
from basketline.session import run_concurrently, stage, temporary_folder
from basketline.sources import filesystem
from basketline.sources.landing import LandingFolder
from basketline.sources.layout import Table
from basketline.sources.loads import REPLACE, LoadedTables
from basketline.sources.tables import TableFolder
from basketline.sources.warehouse import ARCHIVE, LEDGER, Warehouse


def rebuild_reports_from_files(
    folder: LandingFolder,
    catalog: DataFrame,
    warehouse: Warehouse,
    outputs: Outputs,
    strict: bool = False,
) -> tuple[LoadResult, dict[str, int]]:
    """Load a landing folder in file name order, refresh the metrics and export the three reports.

    Existing chart datasets are also replaced so they do not go stale. Returns the load result and
    the export counts. The job is idempotent except for the logs.
    """
    with temporary_folder(folder.spark, "load") as work_folder:
        result = load_files(
            warehouse, folder.read(work_folder=work_folder), catalog, strict=strict
        )
    has_charts = filesystem.exists(folder.spark, f"{outputs.folder}/charts")
    return result, outputs.refresh(warehouse, catalog, charts=has_charts)


def remap_ledger(ledger: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Remap the ledger to an updated catalog, write it to a new ``path`` and read it back.

    The original is not modified. Use ``load.import_history`` to seed a warehouse from the result.
    """
    return stage(revisions.remap_to_catalog(ledger.drop("remapped"), catalog), path)


def recover_ledger(archive: DataFrame, path: str) -> DataFrame:
    """Rebuild the ledger by replaying the archive, write it to a new ``path`` and read it back.

    Use this to recover a lost ledger or backfill new normalization rules. Revisions that differed
    from an earlier one only beyond four decimal places were never archived and are not recovered.
    """
    replayed_df = revisions.aggregate_events_by_hash(
        events.parse_archived_events(archive)
    )
    df = with_increasing_ids(replayed_df, "arrival", "id", 1).select(
        "*", "first.*", "last.*"
    )
    columns = StructType.fromDDL(schemas.LEDGER_SCHEMA).names
    return stage(
        df.withColumn("created_at", F.col("arrival.created_at")).select(*columns), path
    )


def snapshot(warehouse: Warehouse, catalog: DataFrame, target: TableFolder) -> None:
    """Write a point-in-time Parquet snapshot of the ledger, archive and catalog to a new folder."""
    loads = warehouse.loads()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.read(LEDGER, loads).write.parquet(
            target.location(LEDGER.name)
        ),
        lambda: warehouse.read(ARCHIVE, loads).write.parquet(
            target.location(ARCHIVE.name)
        ),
        lambda: catalog.write.parquet(target.location("series_catalog")),
    )


def compact(tables: LoadedTables, *layouts: Table) -> list[str]:
    """Rewrite each table as a single sorted partition to speed up reads.

    Returns the obsolete folders. They are left for a retention job to remove, since an in-flight
    query may still be reading them.
    """
    loads = tables.loads()
    table_folders = {
        table: paths for table in layouts if (paths := tables.folders(table, loads))
    }
    if table_folders:
        with tables.load("compact") as load:
            for table in table_folders:
                load.write(table, REPLACE, table.clustered(tables.read(table)))
    return [folder for folders in table_folders.values() for folder in folders]
