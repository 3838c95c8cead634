"""Publish landing files as events to their topics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketline.jobs.quarantine import quarantine_cells
from basketline.operators import cells
from basketline.session import checkpoint, run_concurrently, temporary_folder
from basketline.sources.landing import LandingFolder
from basketline.sources.topics import Topics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Counts of published and rejected cells, and any requested files that were missing."""

    published: int
    rejected: int
    missing_files: tuple[str, ...]


def publish_files(
    folder: LandingFolder,
    catalog: DataFrame,
    topics: Topics,
    log_folder: str,
    file_names: Sequence[str] | None = None,
    source: str | None = None,
    strict: bool = False,
) -> PublishResult:
    """Publish every mapped series in the folder's files, ordered by file name, line and column.

    ``file_names`` and ``source`` filter the files; requested files that are missing are reported.
    Invalid cells are quarantined in ``<log_folder>/file_rejects``. With ``strict``, they also fail
    the job before anything is published. Source files are not moved or deleted.
    """
    spark = folder.spark
    with temporary_folder(spark, "publish") as work_folder:
        cells_df = checkpoint(
            cells.get_full_load_cells(
                folder.read(file_names, source, work_folder), catalog
            )
        )
    steps = (
        lambda: quarantine_cells(cells_df, log_folder, strict),
        lambda: topics.publish(cells.to_messages(cells_df)),
    )
    rejected, published = (
        (step() for step in steps) if strict else run_concurrently(spark, *steps)
    )
    result = PublishResult(
        published, rejected, folder.missing(file_names) if file_names else ()
    )
    logger.info("Published from %s: %s", folder.path, result)
    return result
