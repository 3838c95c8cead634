"""Helpers for building synthetic test data and comparing Spark results with DuckDB."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketline import schemas
from basketline.session import create_small_df

START = datetime(2024, 7, 1, tzinfo=timezone.utc)
LONG_HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes"
DEFAULT_EVENT = {
    "source": "bls",
    "source_series_id": "CUSR0000SA0",
    "date": "2024-01-01",
    "year": 2024,
    "month": 1,
    "value": 100.5,
    "category": "all_items",
    "region": "us",
    "units": "index",
    "normalized_series": "us_all_items_cpi",
    "frequency": "monthly",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def payload(**changes) -> str:
    return json.dumps({**DEFAULT_EVENT, **changes})


def make_message_rows(
    payloads: Iterable[str | None], first_offset: int = 0
) -> list[tuple]:
    """Build message rows for the BLS topic, with timestamps one minute apart."""
    return [
        (offset, "cpi.raw.bls", "key", text, START + timedelta(minutes=offset), 0)
        for offset, text in enumerate(payloads, first_offset)
    ]


def make_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, f"{schemas.MESSAGES_SCHEMA}, msg_partition int")


def make_messages_from_payloads(
    spark: SparkSession, *payloads: str | None, first_offset: int = 0
) -> DataFrame:
    return make_messages_df(spark, make_message_rows(payloads, first_offset))


def revision(
    row_id: int,
    obs_date: date,
    value,
    series: str = "us_all_items_cpi",
    source: str = "bls",
    source_series_id: str = "CUSR0000SA0",
    created_at: datetime = START,
) -> tuple:
    """Build a ledger row, including its record hash."""
    level = Decimal(str(value)).quantize(Decimal("0.0001"))
    hash_input = f"{source}|{source_series_id}|{series}|{obs_date}|{level:.6f}"
    dimensions = (source, source_series_id, series, "all_items", "us")
    record_hash = hashlib.sha256(hash_input.encode()).hexdigest()
    remaining_fields = (level, "index", "monthly", record_hash, created_at)
    return (
        row_id,
        *dimensions,
        obs_date,
        obs_date.year,
        obs_date.month,
        *remaining_fields,
    )


def make_ledger_df(
    spark: SparkSession, source: str = "bls", **series: Iterable
) -> DataFrame:
    """Build a ledger DataFrame from monthly values per series; None skips a month."""
    points = [
        (month(offset), value, name)
        for name, values in series.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    rows = [revision(row_id, *point, source) for row_id, point in enumerate(points)]
    return create_small_df(spark, rows, schemas.LEDGER_SCHEMA)


def write_landing_file(
    landing_dir: Path, name: str, *lines: str, end: str = "\n"
) -> Path:
    """Write a file to a landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_bytes("".join(line + end for line in lines).encode())
    return landing_dir / name


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that schema and rows match DuckDB (float tolerance 1e-9); return the row count."""
    actual = _sort_for_comparison(df.toArrow())
    expected = _sort_for_comparison(run_sql(statement, data_dir))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
    return actual.num_rows


@contextmanager
def measured(spark: SparkSession):
    """Yield a dict populated on exit with metric totals for the Spark stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = {}
    yield metrics
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages_desc = context.statusStore().stageList(
        None, False, False, no_quantiles, None
    )
    stage_iter = (stages_desc.apply(i) for i in range(stages_desc.size()))
    stages = list(
        takewhile(lambda stage: stage.stageId() >= first_stage_id, stage_iter)
    )
    metrics.update(
        shuffled_rows=sum(stage.shuffleWriteRecords() for stage in stages),
        shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        memory=sum(stage.peakExecutionMemory() for stage in stages),
    )
