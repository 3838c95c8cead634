"""Streaming consumer that loads the topics into the warehouse and optionally refreshes outputs.

There is no watermark, so revisions are accepted however late they arrive. Deduplication state is
stored in the warehouse tables, making results independent of batch sizes, replays and restarts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketline.jobs.load import load_messages
from basketline.jobs.refresh import Outputs
from basketline.operators.metrics import OVERFLOW_MESSAGE
from basketline.sources.topics import Topics
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import start_stream

logger = logging.getLogger(__name__)


def consume(
    topics: Topics,
    warehouse: Warehouse,
    until_caught_up: bool = False,
    strict: bool = False,
    after_load: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Load both topics from the earliest offset, or resume from the warehouse's checkpoint.

    Each micro-batch is one atomic load that writes events to the archive and the ledger. Invalid
    messages are quarantined, or fail the stream if ``strict`` is set. Every load logs its counts,
    and ``warehouse.notes()["processed"]`` holds the running total.
    """
    return start_stream(
        topics.stream(),
        warehouse,
        "consumer",
        lambda batch_df, input_id: load_messages(warehouse, batch_df, input_id, strict),
        until_caught_up,
        after_load,
    )


def _refresh_or_skip_on_overflow(
    refresh: Callable[..., object], *arguments: object
) -> None:
    """Refresh the outputs. On numeric overflow, log the error and keep the previous outputs.

    Failing the stream would also block the message that corrects the out-of-range value.
    """
    try:
        refresh(*arguments)
    except PySparkException as error:
        if OVERFLOW_MESSAGE not in str(error):
            raise
        logger.error("The outputs stay as they were: %s", error)


def consume_into_metrics(
    topics: Topics,
    warehouse: Warehouse,
    outputs: Outputs,
    until_caught_up: bool = False,
    strict: bool = False,
) -> StreamingQuery:
    """Run ``consume`` and upsert metrics for the affected series after each load."""
    update_metrics = partial(
        _refresh_or_skip_on_overflow, outputs.update_metrics, warehouse
    )
    return consume(topics, warehouse, until_caught_up, strict, update_metrics)


def consume_into_reports(
    topics: Topics,
    warehouse: Warehouse,
    outputs: Outputs,
    catalog: DataFrame,
    until_caught_up: bool = False,
    strict: bool = False,
) -> StreamingQuery:
    """Run ``consume`` and overwrite the metrics, reports and charts after each committed load."""
    refresh = partial(_refresh_or_skip_on_overflow, outputs.refresh, warehouse, catalog)
    return consume(topics, warehouse, until_caught_up, strict, refresh)
