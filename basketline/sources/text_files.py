"""Read text files of any size in parallel blocks while preserving line order.

A task sees only the lines of the block it reads. A second pass over one summary row per block
computes each block's line offset in its file and whether it starts inside a quoted field.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F

from basketline.functions.delimited import ends_inside_quotes
from basketline.operators.skew import repartition_by_keys
from basketline.session import stage
from basketline.sources import filesystem

_BLOCK_KEY = ["file_name", "block"]
# CSV quote states: outside (0) or inside (1) a quoted field.
_STATES = (0, 1)


def _ordered_block_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("block")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan_text(
    reader: DataFrameReader, paths: list[str], file_name_expr: str
) -> DataFrame:
    return reader.text(paths, lineSep="\n").selectExpr(
        f"{file_name_expr} AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
        "value AS line",
    )


def _scan_visible_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    paths = [filesystem.escape_glob(f"{folder}/{name}") for name in names]
    return _scan_text(
        spark.read, paths, "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    )


def _scan_hidden_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read hidden files, which Spark normally skips, by aliasing them in a ViewFs mount table."""
    mount_table = f"t{uuid.uuid4().hex}"
    reader = spark.read
    paths = []
    for name in names:
        extension = "".join(filter(str.isalnum, name.rpartition(".")[2]))
        alias = f"{name.encode().hex()}.{extension.lower()}"
        target_uri = filesystem.to_uri(spark, f"{folder}/{name}")
        reader = reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}", target_uri
        )
        paths.append(f"viewfs://{mount_table}/{alias}")
    reader = reader.option("fs.viewfs.impl.disable.cache", True)
    return _scan_text(
        reader, paths, "string(unhex(substring_index(_metadata.file_name, '.', 1)))"
    )


def read_lines(
    spark: SparkSession, folder: str, names: Sequence[str], staging_dir: str
) -> DataFrame:
    """Read UTF-8 files and stage each ``line``, with its ``block`` and position in that block."""
    hidden_names = [name for name in names if name.startswith((".", "_"))]
    visible_names = [name for name in names if not name.startswith((".", "_"))]
    readers = ((_scan_visible_files, visible_names), (_scan_hidden_files, hidden_names))
    dfs = (
        scan_fn(spark, folder, file_names)
        for scan_fn, file_names in readers
        if file_names
    )
    return stage(reduce(DataFrame.union, dfs), staging_dir)


def _summarize_blocks(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per block, with the offset (``shift``) from ``row`` to line number."""
    blocks_df = lines.groupBy(*_BLOCK_KEY).agg(
        F.min("row").alias("first_row"), F.count("*").alias("lines"), *extra_aggs
    )
    prior_line_count = F.zeroifnull(
        F.sum("lines").over(_preceding_rows_window(_ordered_block_window()))
    )
    return blocks_df.withColumn("shift", prior_line_count - F.col("first_row") + 1)


def numbered_lines(lines: DataFrame, files: DataFrame, work_folder: str) -> DataFrame:
    """Assign each line from ``read_lines`` its ``line_no`` and its ``file_id`` from ``files``."""
    blocks_df = (
        _summarize_blocks(lines)
        .join(files, "file_name")
        .select(*_BLOCK_KEY, "file_id", "shift")
    )
    joined_df = lines.join(stage(blocks_df, f"{work_folder}/blocks"), _BLOCK_KEY)
    return joined_df.selectExpr("file_id", "row + shift AS line_no", "line", "block")


def _with_start_states(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_<s>``, each row's starting quote state if the first row starts in state s.

    Each row is a line or block that transitions from state s to ``ends_<s>``, so it preserves,
    toggles or resets the state. The start state is the last reset value, or s if there is none,
    flipped once for every toggle since.
    """
    is_toggle = (F.col("ends_0") > F.col("ends_1")).cast("int")
    toggles_df = transitions_df.withColumn(
        "swaps", F.zeroifnull(F.sum(is_toggle).over(_preceding_rows_window(window)))
    )
    reset_value = F.when(
        F.col("ends_0") == F.col("ends_1"), F.col("ends_0") + F.col("swaps")
    )
    last_reset = F.last(reset_value, ignorenulls=True).over(
        _preceding_rows_window(window)
    )
    return toggles_df.withColumns(
        {
            f"starts_{s}": (F.coalesce(last_reset, F.lit(s)) + F.col("swaps")) % 2
            for s in _STATES
        }
    )


def csv_records(lines: DataFrame, files: DataFrame, work_folder: str) -> DataFrame:
    """Number lines like ``numbered_lines``, reassembling records split by quoted newlines.

    A record may span any number of lines and takes the number of its first line. If a file ends
    inside quotes, none of its record boundaries are reliable. Such a file yields a single row,
    with a null ``line`` and the line number of the unterminated record.
    """
    end_states = {
        f"ends_{s}": ends_inside_quotes(F.col("line"), bool(s)).cast("int")
        for s in _STATES
    }
    line_window = Window.partitionBy(*_BLOCK_KEY).orderBy("row")
    last_record_starts = {
        f"begun_{s}": F.expr(f"max(if(starts_{s} = 0, row, NULL))").over(line_window)
        for s in _STATES
    }
    states_df = _with_start_states(
        repartition_by_keys(lines, *_BLOCK_KEY).withColumns(end_states), line_window
    )
    annotated_df = states_df.withColumns(last_record_starts)
    blocks_df = _resolve_csv_block_boundaries(annotated_df).join(
        files.select("file_name", "file_id"), "file_name"
    )
    record_start = F.expr("if(state = 0, begun_0, begun_1) + shift")
    fragments_df = (
        annotated_df.join(blocks_df, _BLOCK_KEY)
        .withColumns(
            {
                "line_no": F.expr("row + shift"),
                "record": F.coalesce(record_start, "carried"),
            }
        )
        .filter("unclosed IS NULL OR line_no = unclosed")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    records_df = (
        repartition_by_keys(fragments_df, "file_id", "record")
        .groupBy("file_id", "record")
        .agg(
            F.when(F.count("unclosed") == 0, record_text).alias("line"),
            F.min("block").alias("block"),
        )
    )
    return stage(
        records_df.withColumnRenamed("record", "line_no"), f"{work_folder}/records"
    )


def _resolve_csv_block_boundaries(annotated_df: DataFrame) -> DataFrame:
    """Return each block's initial quote ``state`` and the last record before it (``carried``).

    If the file ends inside quotes, ``unclosed`` is the line number of its last record.
    """
    end_states = (
        f"max_by(if(starts_{s} = 0, ends_0, ends_1), row) AS ends_{s}" for s in _STATES
    )
    record_starts = (f"max(begun_{s}) AS begun_{s}" for s in _STATES)
    blocks_df = _summarize_blocks(
        annotated_df, *map(F.expr, (*end_states, *record_starts))
    )
    block_window = _ordered_block_window()
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_record_start = F.expr("max(if(starts_0 = 0, begun_0, begun_1) + shift)")
    final_state = F.expr("last(if(starts_0 = 0, ends_0, ends_1))").over(file_window)
    return _with_start_states(blocks_df, block_window).select(
        *_BLOCK_KEY,
        "shift",
        F.col("starts_0").alias("state"),
        last_record_start.over(_preceding_rows_window(block_window)).alias("carried"),
        F.when(final_state == 1, last_record_start.over(file_window)).alias("unclosed"),
    )
