"""Shared streaming query runner with checkpointing and exactly-once micro-batch loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketline.session import state_on_disk
from basketline.sources.loads import LoadedTables


def start_stream(
    stream_df: DataFrame,
    tables: LoadedTables,
    name: str,
    load_batch: Callable[[DataFrame, str], object],
    until_caught_up: bool,
    after_batch: Callable[[], object] | None = None,
    interval: str = "0 seconds",
) -> StreamingQuery:
    """Call ``load_batch`` with each batch and the ``input_id`` it must use to load ``tables``.

    Checkpoints are stored under the tables' root. On restart, Spark replays the in-flight batch;
    if its ``input_id`` was already committed, only ``after_batch`` runs again.
    With ``until_caught_up``, the query stops after processing the data available at startup.
    Otherwise, batches are triggered at least ``interval`` apart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep them unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        input_id = f"{query_id[:8]}-{batch_id}"
        if tables.has_loaded(input_id):
            # A stateful query commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            load_batch(batch_df, input_id)
        if after_batch is not None:
            after_batch()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{tables.root}/_checkpoints/{name}")
    )
    trigger = (
        {"availableNow": True} if until_caught_up else {"processingTime": interval}
    )
    with state_on_disk(stream_df.sparkSession):
        return writer.trigger(**trigger).start()
