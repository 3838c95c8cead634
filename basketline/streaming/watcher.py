"""Landing folder watcher that loads each new file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketline.jobs.load import load_files
from basketline.operators.cells import LANDING_TIME_ORDER
from basketline.session import create_small_df, temporary_folder
from basketline.sources import filesystem
from basketline.sources.landing import LandingFolder, source_of_name
from basketline.sources.warehouse import READ_FILES, Warehouse
from basketline.streaming.runner import start_stream

FILES_PER_BATCH = 10_000
POLL_INTERVAL = "5 seconds"


def watch(
    folder: LandingFolder,
    catalog: DataFrame,
    warehouse: Warehouse,
    until_caught_up: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load supported files in landing order, log them, and leave them in place.

    Spark's file source ignores names starting with a dot or an underscore, so a rate stream is used
    to trigger polling instead. Each trigger lists the folder and loads the unread files,
    ``files_per_batch`` at a time. File names are committed together with their events, so a restart
    neither skips nor reloads a file. Files must be fully written before being moved into the folder.
    A fully quarantined file is retried when it changes or after a restart.
    """
    spark = folder.spark
    processed = set()
    quarantined = set()

    def load_new_files(_batch_df: DataFrame, _input_id: str) -> None:
        candidates = (
            set(filter(source_of_name, filesystem.list_names(spark, folder.path)))
            - processed
        )
        unread = _find_unread_files(warehouse, candidates)
        pending = set(filesystem.list_files(spark, folder.path, unread)) - quarantined
        if pending:
            sorted_files = (
                folder.describe(pending)
                .orderBy(*LANDING_TIME_ORDER)
                .select("file_name")
            )
            names = [file.file_name for file in sorted_files.collect()]
            for start in range(0, len(names), files_per_batch):
                with temporary_folder(spark, "watch") as temp_dir:
                    landing = folder.read(
                        names[start : start + files_per_batch], work_folder=temp_dir
                    )
                    load_files(warehouse, landing, catalog, LANDING_TIME_ORDER)
            unread = _find_unread_files(warehouse, unread)
        processed.update(candidates - unread)
        quarantined.update(entry for entry in pending if entry.name in unread)

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(
        rate_stream,
        warehouse,
        "folder-watch",
        load_new_files,
        until_caught_up,
        interval=POLL_INTERVAL,
    )


def _find_unread_files(warehouse: Warehouse, names: set[str]) -> set[str]:
    """Return the subset of ``names`` that no committed load has read."""
    if not names:
        return names
    candidates = create_small_df(warehouse.spark, zip(names), READ_FILES.schema)
    unread = candidates.join(warehouse.read(READ_FILES), "file_name", "left_anti")
    return {file.file_name for file in unread.collect()}
