"""Jobs that ingest uploaded files, loading one category from each file.

An upload publishes its valid events even if others fail. It is *successful* if it sent at least one
event and had no errors, and only a successful upload triggers a refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.jobs.load import Batch, store_batch
from basketline.jobs.quarantine import append_log, quarantine_cells
from basketline.jobs.refresh import Outputs
from basketline.operators import cells, file_audit, revisions
from basketline.schemas import DEFAULT_CATEGORY
from basketline.session import (
    checkpoint,
    run_concurrently,
    create_small_df,
    temporary_folder,
)
from basketline.sources.landing import LandingFolder
from basketline.sources.layout import Table
from basketline.sources.topics import Topics
from basketline.sources.warehouse import Warehouse
from basketline.streaming.consumer import consume

logger = logging.getLogger(__name__)

UPLOAD_AUDIT = Table(
    "upload_audit",
    "file_id bigint, file_name string, landed_at timestamp, source string, category string, "
    "sent_count bigint, skipped_count bigint, error_count bigint, success boolean, "
    "file_error string, refresh_error string",
)
MISSING_CODES = Table(
    "missing_codes",
    "file_id bigint, source string, source_series_id string, category string, "
    "normalized_series string",
)
UPLOAD_OUTCOMES = Table(
    "upload_outcomes",
    "file_id bigint, entry string, source_series_id string, row_count bigint, refresh_error string",
)


@dataclass(frozen=True)
class _ValidatedUploads:
    """Uploaded files that have been read and validated but not yet published."""

    judged: DataFrame
    audit: DataFrame
    catalog: DataFrame

    @classmethod
    def read(
        cls, folder: LandingFolder, catalog: DataFrame, file_names: Sequence[str] | None
    ) -> _ValidatedUploads:
        with temporary_folder(folder.spark, "upload") as work_folder:
            landing = folder.read(file_names, work_folder=work_folder)
            validated_cells = checkpoint(cells.get_upload_cells(landing, catalog))
            return cls(
                validated_cells,
                checkpoint(file_audit.upload_audit(landing, validated_cells)),
                catalog,
            )

    def messages(self) -> DataFrame:
        return cells.to_messages(self.judged, cells.LANDING_TIME_ORDER)

    def missing_codes(self) -> DataFrame:
        return file_audit.missing_codes(self.audit, self.catalog, self.judged)

    def record_faults(self, log_folder: str) -> None:
        """Append the rejected cells and missing codes to their logs."""
        run_concurrently(
            self.audit.sparkSession,
            lambda: quarantine_cells(self.judged, log_folder),
            lambda: append_log(self.missing_codes(), MISSING_CODES, log_folder),
        )

    def record_audit(self, log_folder: str, refresh_errors: dict[int, str]) -> None:
        append_log(self.with_errors(refresh_errors), UPLOAD_AUDIT, log_folder)

    def with_errors(self, refresh_errors: dict[int, str]) -> DataFrame:
        """Return the audit joined with each file's ``refresh_error``, if any."""
        schema = "file_id bigint, refresh_error string"
        errors_df = create_small_df(
            self.audit.sparkSession, refresh_errors.items(), schema
        )
        return self.audit.join(errors_df, "file_id", "left")

    def successes(self) -> list[list[int]]:
        """Return the sorted ``_landing_order`` keys of the successful uploads."""
        sort_keys = self.audit.filter("success").select(_landing_order())
        return sorted(row[0] for row in sort_keys.collect())


def _landing_order(prefix: str = "") -> Column:
    return F.array(F.unix_micros(f"{prefix}landed_at"), F.col(f"{prefix}file_id"))


def _is_sent_after(upload_key: list[int]) -> Column:
    """Return a predicate for messages whose file follows ``upload_key`` in landing order."""
    return _landing_order("arrival.") > F.lit(upload_key).cast("array<bigint>")


def _summarize_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".strip().partition("\n")[0]


def prepare_single_upload(
    spark: SparkSession, path: str, category: str = DEFAULT_CATEGORY
) -> tuple[LandingFolder, list[str]]:
    """Build the ``folder`` and ``file_names`` arguments to upload one file for ``category``."""
    parent, separator, file_name = path.rpartition("/")
    manifest = create_small_df(
        spark, [(file_name, category)], "file_name string, category string"
    )
    folder = LandingFolder(spark, parent if separator else ".", manifest)
    if folder.missing([file_name]):
        raise FileNotFoundError(f"There is no file {path}")
    return folder, [file_name]


def upload_file(
    path: str,
    catalog: DataFrame,
    topics: Topics,
    log_folder: str,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Run ``upload_files`` for a single file and category."""
    folder, file_names = prepare_single_upload(catalog.sparkSession, path, category)
    return upload_files(folder, catalog, topics, log_folder, file_names)


def upload_files(
    folder: LandingFolder,
    catalog: DataFrame,
    topics: Topics,
    log_folder: str,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Publish each file's events for its category in the folder's manifest and return the audit.

    The audit is appended to ``<log_folder>/upload_audit``, rejected cells and their reasons to
    ``file_rejects``, and the category's codes that produced no event to ``missing_codes``. A file
    with an unsupported name is rejected without being opened.
    """
    uploads = _ValidatedUploads.read(folder, catalog, file_names)
    sent_count, _ = run_concurrently(
        folder.spark,
        lambda: topics.publish(uploads.messages()),
        lambda: uploads.record_faults(log_folder),
    )
    uploads.record_audit(log_folder, {})
    logger.info("Uploads sent %d events", sent_count)
    return uploads.audit


def upload_and_refresh(
    folder: LandingFolder,
    catalog: DataFrame,
    topics: Topics,
    log_folder: str,
    warehouse: Warehouse,
    outputs: Outputs,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Publish and consume uploads in landing order, refresh on success, and return the audit.

    Each refresh would overwrite the previous one, so only the last is run: uploads up to the last
    successful one are loaded together, and the outputs are refreshed from them while the rest are
    loaded. Outputs that have never been built are built even if no upload succeeds. This job runs
    the consumer itself, so no other consumer may be running on the warehouse. If the refresh fails,
    the error is recorded in the audit log for the successful uploads and raised at the end.
    """
    uploads = _ValidatedUploads.read(folder, catalog, file_names)

    def publish_and_consume(messages: DataFrame) -> None:
        if topics.publish(messages):
            consume(topics, warehouse, until_caught_up=True).awaitTermination()

    successful_uploads, messages, refresh_errors = (
        uploads.successes(),
        uploads.messages(),
        {},
    )
    if successful_uploads:
        publish_and_consume(messages.filter(~_is_sent_after(successful_uploads[-1])))
        messages = messages.filter(_is_sent_after(successful_uploads[-1]))
    loads = warehouse.loads()

    def refresh_outputs() -> None:
        try:
            if successful_uploads or not outputs.tables.loads():
                outputs.refresh(warehouse, catalog, loads=loads)
        except Exception as error:
            refresh_errors.update(
                (file_id, _summarize_error(error)) for _, file_id in successful_uploads
            )
            raise
        finally:
            uploads.record_audit(log_folder, refresh_errors)

    # The refresh reads only the ``loads`` snapshot, so later uploads can be loaded concurrently.
    run_concurrently(
        folder.spark,
        refresh_outputs,
        lambda: publish_and_consume(messages),
        lambda: uploads.record_faults(log_folder),
    )
    return uploads.audit


def load_uploads(
    folder: LandingFolder,
    catalog: DataFrame,
    warehouse: Warehouse,
    outputs: Outputs,
    log_folder: str,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Load uploads directly in landing order, refresh after each success, and log the outcomes.

    After a successful upload, the metrics of the affected series are updated. The reports and
    charts are exported once, from the last successfully computed metrics. If a refresh fails for
    any reason, the upload's events and the previous outputs are kept, and later uploads continue.

    Returns the rows appended to ``<log_folder>/upload_outcomes``. Each file has one ``entry``
    without a code: ``unsupported``, ``not_refreshed``, ``refresh_failed`` or ``refreshed``, which
    counts the inserted revisions. ``missing_code`` and ``rejected`` entries identify a code, and
    the latter count its rejected cells.
    """
    uploads = _ValidatedUploads.read(folder, catalog, file_names)
    successful_uploads = uploads.successes()
    pending_messages = uploads.messages()
    inserted_counts, refresh_errors = {}, {}

    def load_messages(messages: DataFrame) -> None:
        batch = Batch.of(messages)
        if batch.accepted or batch.rejected:
            with warehouse.load("upload") as load:
                _, merge_result = store_batch(warehouse, load, batch)
            inserted = merge_result.rows.filter(F.col("action") == revisions.INSERTED)
            inserted_counts.update(
                inserted.groupBy("arrival.file_id").count().collect()
            )

    def try_refresh(step: Callable[[], object], file_ids: list[int]) -> None:
        try:
            step()
        except Exception as error:
            logger.error("The outputs stay as they were: %s", _summarize_error(error))
            refresh_errors.update(dict.fromkeys(file_ids, _summarize_error(error)))

    for upload_key in successful_uploads:
        load_messages(pending_messages.filter(~_is_sent_after(upload_key)))
        pending_messages = uploads.messages().filter(_is_sent_after(upload_key))
        try_refresh(lambda: outputs.update_metrics(warehouse), upload_key[1:])
    if updated_file_ids := [
        file_id for _, file_id in successful_uploads if file_id not in refresh_errors
    ]:
        try_refresh(lambda: outputs.export(catalog), updated_file_ids)
    load_messages(pending_messages)

    schema = "file_id bigint, new_revisions bigint"
    audit = uploads.with_errors(refresh_errors).join(
        create_small_df(folder.spark, inserted_counts.items(), schema),
        "file_id",
        "left",
    )
    outcomes = checkpoint(
        file_audit.upload_outcomes(audit, uploads.missing_codes(), uploads.judged)
    )
    run_concurrently(
        folder.spark,
        lambda: append_log(outcomes, UPLOAD_OUTCOMES, log_folder),
        lambda: uploads.record_audit(log_folder, refresh_errors),
        lambda: uploads.record_faults(log_folder),
    )
    return outcomes
