"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.session import new_scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be a megabyte each, so writers check their buffers often and keep row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "4",
}

Tool = TypeVar("Tool")


def materialize(frame: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet to shared scratch storage, or ``folder`` within it, and read it back.

    The result survives executor loss and has a known size. The upstream shuffle files are no
    longer needed, so shuffle cleanup is enabled for the write.
    """
    spark = frame.sparkSession
    path = f"{folder}/{name}" if folder else new_scratch_path(spark, name)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that caches ``factory(*args)`` per Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        cache = broadcast_state.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_or_create


def pack_columns(frame: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return frame.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_columns(frame: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return frame.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def content_key(doc_id: Column, text: Column) -> dict[str, Column]:
    """Return a non-null, two-column join key that only matches rows with the same text.

    Use it to join results that depend only on the text back to their rows, even if ids are null or
    duplicated. The id acts as a salt that spreads duplicate texts across partitions.
    """
    return {"salt": F.xxhash64(doc_id), "digest": F.xxhash64(text)}
