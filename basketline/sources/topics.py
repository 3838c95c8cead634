"""The ``cpi.raw.bls`` and ``cpi.raw.imf`` topics, backed by Kafka or a Parquet directory.

Both backends publish DataFrames with ``topic``, ``msg_key``, ``payload``, ``sent_at`` and a
sortable ``arrival``, and stream the columns of ``schemas.MESSAGES_SCHEMA`` plus ``msg_partition``.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from basketline import schemas
from basketline.operators.skew import with_increasing_ids
from basketline.session import write_with_metrics
from basketline.sources import filesystem

KAFKA_FORMAT = "kafka"
# Default micro-batch size limits when processing a backlog. Callers can override them.
FILES_PER_BATCH = 256
MESSAGES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class MessageFolder:
    """Topics stored as Parquet files. Supports only one publisher at a time.

    Each publish writes to a hidden staging directory and commits it with an atomic rename. File
    modification times are set in offset order, because the file stream reads the oldest file first.
    Consumers therefore never see messages out of order, even when ``files_per_batch`` splits a
    backlog across several micro-batches.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = FILES_PER_BATCH

    def _position(self) -> tuple[int, int]:
        """Return the latest offset and modification time, parsed from committed directory names."""
        names = filesystem.list_names(self.spark, self.path)
        commits = (name.split("-")[1:] for name in names if name.startswith("through-"))
        return max(
            ((int(offset), int(mtime_ms)) for offset, mtime_ms in commits),
            default=(-1, 0),
        )

    def publish(self, messages: DataFrame) -> int:
        """Append messages, assigning offsets in ``arrival`` order, and return the message count."""
        last_offset, mtime_ms = start_position = self._position()
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        with_offsets = with_increasing_ids(
            messages, "arrival", "msg_offset", last_offset + 1
        )
        metrics = write_with_metrics(
            with_offsets.select("msg_offset", "topic", "msg_key", "payload", "sent_at"),
            lambda writer: writer.parquet(staging_dir),
            last=F.max("msg_offset"),
        )
        if not metrics["rows"]:
            return 0
        for name in filesystem.list_names(self.spark, staging_dir):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            filesystem.set_modification_time(
                self.spark, f"{staging_dir}/{name}", mtime_ms
            )
        if self._position() != start_position:
            raise RuntimeError(
                f"Another publisher wrote to {self.path}; publish again."
            )
        filesystem.rename(
            self.spark, staging_dir, f"{self.path}/through-{metrics['last']}-{mtime_ms}"
        )
        return metrics["rows"]

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self._load(self.spark.readStream.options(**options))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        filesystem.make_folder(self.spark, self.path)
        file_reader = reader.schema(schemas.MESSAGES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return file_reader.parquet(self.path).withColumn("msg_partition", F.lit(0))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def publish(self, messages: DataFrame) -> int:
        """Publish messages in ``arrival`` order per key and return the message count."""
        return write_with_metrics(
            to_kafka_records(messages),
            lambda writer: writer.format(KAFKA_FORMAT)
            .options(**self._options())
            .save(),
        )["rows"]

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        options = {
            "subscribe": ",".join(schemas.TOPICS.values()),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
            # Split a hot partition, such as one flooded by a stuck producer, across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._options(),
        }
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(**options)
        return from_kafka_records(reader.load())


Topics = MessageFolder | KafkaTopics


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Kafka preserves per-key order only within one producer, so a key cannot be split across tasks.
    """
    ordered = messages.repartition("msg_key").sortWithinPartitions("arrival")
    return ordered.select(
        "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("sent_at"),
        F.col("partition").alias("msg_partition"),
    )
