"""Spark session setup and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketline.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Index rows compress so well that a 1 MB shuffle partition is too much work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streams checkpoint every batch; let Spark clean up the files once a batch completes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires here, so it must be able to outgrow the heap.
    STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream's session gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark sends the full plan description to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with ``settings``, falling back to ``SESSION_DEFAULTS`` for unset keys.

    The defaults do not affect results, so any other session can be used instead.
    """
    overrides = list((settings or {}).items())
    # Settings from spark-submit and spark-defaults.conf are readable only once the JVM is up.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("basketline").getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured.

    Spark's default provider keeps all state on the heap. A resumed stream keeps its original store.
    """
    is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_SETTING, SESSION_DEFAULTS[STATE_STORE_SETTING])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_SETTING)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="basketline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/basketline/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a temporary path under ``inside`` or the shared directory, and delete it on exit."""
    temp_dir = (
        f"{inside}/{purpose}-{uuid.uuid4().hex}"
        if inside
        else new_scratch_path(spark, purpose)
    )
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects a ``rows`` count and ``metrics`` on the next action."""
    observation = Observation()
    metric_exprs = (column.alias(name) for name, column in metrics.items())
    return (
        df.observe(observation, F.count(F.lit(1)).alias("rows"), *metric_exprs),
        observation,
    )


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with the ``observe_metrics`` results from the same pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    return checkpoint(observed_df), observation.get


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrameWriter], None], **metrics: Column
) -> dict:
    """Write ``df`` with ``write_fn`` and return the ``observe_metrics`` results from that pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    write_fn(observed_df.write)
    return observation.get


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Unlike a checkpoint, this provides size statistics, predicate pushdown and column pruning.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return create_small_df(spark, [], schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
