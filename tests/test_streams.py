"""Streaming tests for replays, late data, crashes and restarts. All index values are synthetic."""

from __future__ import annotations

import os
import time
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketline import schemas
from basketline.jobs.load import import_history, load_messages
from basketline.jobs.refresh import Outputs
from basketline.operators.metrics import inflation_metrics
from basketline.operators.revisions import flag_latest
from basketline.session import STATE_STORE_SETTING, create_small_df
from basketline.sources.landing import LandingFolder
from basketline.sources.loads import Load, LoadedTables
from basketline.sources.tables import TableFolder
from basketline.sources.topics import KafkaTopics, MessageFolder
from basketline.sources.warehouse import ARCHIVE, LEDGER, Warehouse
from basketline.streaming import consumer, feeds, monitor, runner, watcher
from basketline.streaming.watcher import watch
from tests.support import (
    LONG_HEADER,
    START,
    write_landing_file,
    make_ledger_df,
    make_messages_df,
    make_messages_from_payloads,
    month,
    payload,
    revision,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def topics(spark, tmp_path):
    return MessageFolder(spark, str(tmp_path / "topics"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def results(spark, tmp_path):
    return LoadedTables(spark, str(tmp_path / "results"))


@pytest.fixture
def stored(spark):
    """Return a ledger with a value of 100 for the default ``payload`` observation."""
    return create_small_df(
        spark, [revision(1, date(2024, 1, 1), 100)], schemas.LEDGER_SCHEMA
    )


def append_messages(topics, messages_df):
    messages_df.drop("msg_partition").coalesce(1).write.parquet(
        topics.path, mode="append"
    )


def send_values(topics, first_offset, *values, **fields):
    payloads = (payload(value=value, **fields) for value in values)
    append_messages(
        topics,
        make_messages_from_payloads(topics.spark, *payloads, first_offset=first_offset),
    )


def send_timed_messages(topics, *messages):
    """Append messages given as ``(offset, minutes after START, payload)`` tuples."""
    rows = [
        (
            offset,
            "cpi.raw.bls",
            None,
            payload_json,
            START + timedelta(minutes=minutes),
            0,
        )
        for offset, minutes, payload_json in messages
    ]
    append_messages(topics, make_messages_df(topics.spark, rows))


def minutes_since_start(column_name):
    return (F.unix_seconds(column_name) - int(START.timestamp())) / 60


def contents(warehouse):
    ledger_df = flag_latest(warehouse.ledger(), warehouse.ledger())
    tables = (ledger_df, warehouse.archive(), warehouse.rejected_messages())
    return [collect_sorted_rows(table.drop("id", "created_at")) for table in tables]


def test_overlapping_micro_batches_match_single_batch_load(
    spark, odd_dir, topics, warehouse, tmp_path
):
    tables = TableFolder(spark, odd_dir)
    batch_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    for target in (warehouse, batch_warehouse):
        import_history(target, tables.ledger(), tables.archive())
    load_messages(batch_warehouse, tables.messages())

    query = consumer.consume(topics, warehouse)
    for min_offset, max_offset in ((0, 10), (5, 300), (0, 100), (301, 10_000)):
        append_messages(
            topics,
            tables.messages().filter(
                F.col("msg_offset").between(min_offset, max_offset)
            ),
        )
        query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert contents(warehouse) == contents(batch_warehouse)
    assert warehouse.notes()["processed"] == batch_warehouse.notes()["processed"] == 401


def test_processes_backlog_in_order_in_bounded_batches(spark, topics, results):
    messages_df = spark.range(200).selectExpr(
        "-id AS arrival",
        "'t' AS topic",
        "'k' AS msg_key",
        "'' AS payload",
        "now() AS sent_at",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert [topics.publish(messages_df) for _ in range(2)] == [200, 200]
    batches = []
    runner.start_stream(
        MessageFolder(spark, topics.path, files_per_batch=3).stream(),
        results,
        "test",
        lambda batch_df, _input_id: batches.append(
            collect_sorted_rows(batch_df, "msg_offset")
        ),
        until_caught_up=True,
    ).awaitTermination()
    assert len(batches) == 6
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        topics.read(), "msg_offset"
    )


def test_kafka_adapter_round_trips_events(spark, warehouse, tmp_path, monkeypatch):
    # Simulate the broker with Parquet files and add the broker-assigned columns manually.
    monkeypatch.setattr("basketline.sources.topics.KAFKA_FORMAT", "parquet")
    producer_path = str(tmp_path / "sent")
    consumer_path = str(tmp_path / "served")
    messages_df = make_messages_from_payloads(spark, payload()).withColumnRenamed(
        "msg_offset", "arrival"
    )
    assert (
        KafkaTopics(spark, "nowhere", {"path": producer_path}).publish(messages_df) == 1
    )
    broker_columns = ("3 AS partition", "7L AS offset", "now() AS timestamp")
    records_df = spark.read.parquet(producer_path)
    records_df.selectExpr(
        "topic", "binary(key)", "binary(value)", *broker_columns
    ).write.parquet(consumer_path)
    with settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        kafka = KafkaTopics(spark, "nowhere", {"path": consumer_path})
        consumer.consume(kafka, warehouse, until_caught_up=True).awaitTermination()
    assert collect_sorted_rows(warehouse.ledger(), "first_offset", "value") == [
        (7, 100.5)
    ]
    assert warehouse.notes()["offsets"] == {"cpi.raw.bls/3": 7}


@pytest.mark.parametrize("failing", [ARCHIVE, LEDGER], ids=lambda table: table.name)
def test_crash_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, topics, warehouse, monkeypatch, failing
):
    send_values(topics, 0, 100)
    consumer.consume(topics, warehouse, until_caught_up=True).awaitTermination()
    send_values(topics, 1, 101, 100)
    original_write = Load.write

    def write_or_crash(load, table, *args, **kwargs):
        if table == failing:
            raise OSError("made-up crash")
        return original_write(load, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Load, "write", write_or_crash)
        consumer.consume(topics, warehouse, until_caught_up=True).awaitTermination()
    assert (warehouse.archive().count(), warehouse.ledger().count()) == (1, 1)

    restarted_query = consumer.consume(topics, warehouse, until_caught_up=True)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1]
    for table in (ARCHIVE, LEDGER):
        on_disk_df = spark.read.parquet(f"{warehouse.root}/{table.name}")
        assert collect_sorted_rows(on_disk_df, "value") == [(100,), (101,)]


def test_crash_after_load_retries_only_post_load_step(topics, warehouse, outputs):
    send_values(topics, 0, 100)
    with pytest.raises(StreamingQueryException):
        consumer.consume(
            topics, warehouse, True, after_load=lambda: 1 / 0
        ).awaitTermination()
    consumer.consume_into_metrics(topics, warehouse, outputs, True).awaitTermination()
    assert len(warehouse.loads()) == 1
    assert collect_sorted_rows(outputs.metrics(), "value") == [(100,)]


def test_metrics_match_full_recompute_after_each_batch(
    spark, topics, warehouse, outputs
):
    import_history(
        warehouse, make_ledger_df(spark, us_all_items_cpi=[100, None, *range(102, 130)])
    )
    for offset, (month_index, value) in enumerate(
        [(30, 131), (1, 101), (3, 90), (3, 103)]
    ):
        send_values(topics, offset, value, date=str(month(month_index)))
        consumer.consume_into_metrics(
            topics, warehouse, outputs, True
        ).awaitTermination()
        assert collect_sorted_rows(outputs.metrics()) == collect_sorted_rows(
            inflation_metrics(warehouse.ledger())
        )
    assert outputs.metrics().filter(F.col("date") == month(3)).first().value == 90


def test_overflow_leaves_metrics_stale_until_correction_arrives(
    spark, topics, warehouse, outputs, caplog
):
    import_history(warehouse, make_ledger_df(spark, us_all_items_cpi=[1000, 1000]))
    outputs.update_metrics(warehouse)
    for offset, (value, is_current, pct_change) in enumerate(
        [(0.0001, False, 0), (800, True, 25)]
    ):
        send_values(topics, offset, value, date=str(month(0)))
        consumer.consume_into_metrics(
            topics, warehouse, outputs, True
        ).awaitTermination()
        assert outputs.is_current(warehouse) == is_current
        assert collect_sorted_rows(outputs.metrics(), "pct_change_1m") == [
            (None,),
            (pct_change,),
        ]
    assert "out of range for bls us_all_items_cpi" in caplog.text


def test_downward_revision_removes_month_from_top_periods(
    spark, topics, warehouse, outputs, catalog
):
    import_history(
        warehouse,
        make_ledger_df(spark, us_all_items_cpi=[100] * 12 + [*range(101, 111)]),
    )
    for offset, (value, top_months) in enumerate(
        [(150, range(13, 23)), (99, range(12, 22))]
    ):
        send_values(topics, offset, value, date=str(month(22)))
        consumer.consume_into_reports(
            topics, warehouse, outputs, catalog, True
        ).awaitTermination()
        expected = [(month(i),) for i in top_months]
        assert collect_sorted_rows(outputs.top_periods(), "date") == expected
        assert (
            collect_sorted_rows(outputs.charts().filter("chart = 'top'"), "date")
            == expected
        )


def test_watcher_loads_each_file_once_in_arrival_order(
    spark, warehouse, catalog, tmp_path
):
    def write_file_with_mtime(name, mtime, *values):
        lines = (f"CUSR0000SA0\t2024\tM01\t{value}" for value in values)
        os.utime(
            write_landing_file(tmp_path / "in", name, LONG_HEADER, *lines),
            (mtime, mtime),
        )

    folder = LandingFolder(spark, str(tmp_path / "in"))
    write_file_with_mtime("cu.data.z 50%+", 10**9, 100, 100)
    write_file_with_mtime("cu.data.a", 10**9 + 1, 100, 101)
    write_file_with_mtime("old_cu.data", 10**9, 7)
    watch(folder, catalog, warehouse, until_caught_up=True).awaitTermination()
    write_file_with_mtime("cu.data.copied with its old time", 1, 101, 102)
    for _ in range(2):
        watch(folder, catalog, warehouse, until_caught_up=True).awaitTermination()
    assert collect_sorted_rows(
        warehouse.file_loads(), "file_name", "event_count", "new_revisions"
    ) == [
        ("cu.data.a", 2, 1),
        ("cu.data.copied with its old time", 2, 1),
        ("cu.data.z 50%+", 2, 1),
    ]
    assert len(list((tmp_path / "in").iterdir())) == 4


def test_watcher_loads_hidden_and_corrected_files(spark, warehouse, catalog, tmp_path):
    folder = LandingFolder(spark, str(tmp_path / "in"))
    header = "SERIES_CODE,2024-M01"
    write_landing_file(tmp_path / "in", "_IMF.csv", header, "USA.CPI._T.IX.M,130")
    # Synthetic input with deliberately malformed quoting.
    write_landing_file(tmp_path / "in", "IMF.csv", header, '"USA.CPI._T.IX.M,140')
    watch(folder, catalog, warehouse, until_caught_up=True).awaitTermination()
    rejects = collect_sorted_rows(
        warehouse.file_rejects(), "file_name", "reject_reason"
    )
    assert rejects == [("IMF.csv", "unclosed_quote")]
    write_landing_file(tmp_path / "in", "IMF.csv", header, "USA.CPI._T.IX.M,140")
    watch(folder, catalog, warehouse, until_caught_up=True).awaitTermination()
    assert collect_sorted_rows(warehouse.ledger(), "value") == [(130,), (140,)]
    assert collect_sorted_rows(warehouse.file_loads(), "file_name") == [
        ("IMF.csv",),
        ("_IMF.csv",),
    ]


def test_watcher_recovers_from_crash_and_continues_polling(
    spark, warehouse, catalog, tmp_path, monkeypatch
):
    folder = LandingFolder(spark, str(tmp_path / "in"))
    line_prefix = "CUSR0000SA0\t2024\tM01\t"
    write_landing_file(tmp_path / "in", "cu.data.1", LONG_HEADER, f"{line_prefix}1")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(watcher, "load_files", lambda *_: 1 / 0)
        watch(folder, catalog, warehouse, until_caught_up=True).awaitTermination()

    def wait_for(loads):
        deadline = time.monotonic() + 120
        while len(warehouse.loads()) < loads and time.monotonic() < deadline:
            assert not query.awaitTermination(0.2)

    monkeypatch.setattr(watcher, "POLL_INTERVAL", "200 milliseconds")
    query = watch(folder, catalog, warehouse)
    try:
        wait_for(loads=1)
        write_landing_file(
            tmp_path, "cu.data.2", LONG_HEADER, f"{line_prefix}2"
        ).rename(tmp_path / "in/cu.data.2")
        wait_for(loads=2)
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.file_loads(), "file_name") == [
        ("cu.data.1",),
        ("cu.data.2",),
    ]


def test_each_new_revision_is_emitted_once(topics, stored, results):
    for first_offset, values in (
        (0, [100, 101, 101]),
        (3, [102, 101]),
        (0, [100, 101, 101, 102]),
    ):
        send_values(topics, first_offset, *values)
        feeds.feed_new_revisions(topics, stored, results, True).awaitTermination()
    assert collect_sorted_rows(
        results.read(feeds.NEW_REVISIONS), "msg_offset", "value"
    ) == [(1, 101), (3, 102)]


def test_deduplication_state_store_defaults_to_rocksdb(spark, topics, stored, results):
    send_values(topics, 0, 101)
    with settings(spark, {STATE_STORE_SETTING: ""}):
        spark.conf.unset(STATE_STORE_SETTING)
        query = feeds.feed_new_revisions(topics, stored, results, True)
        query.awaitTermination()
        assert spark.conf.get(STATE_STORE_SETTING, None) is None
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert collect_sorted_rows(results.read(feeds.NEW_REVISIONS), "value") == [(101,)]


def test_feed_preserves_state_when_completed_batch_is_replayed(
    topics, stored, results, monkeypatch
):
    def start_failing_stream(*args):
        return runner.start_stream(*args, after_batch=lambda: 1 / 0)

    send_values(topics, 0, 101)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feeds, "start_stream", start_failing_stream)
        feeds.feed_new_revisions(topics, stored, results, True).awaitTermination()
    send_values(topics, 1, 101, 102)
    feeds.feed_new_revisions(topics, stored, results, True).awaitTermination()
    assert collect_sorted_rows(
        results.read(feeds.NEW_REVISIONS), "msg_offset", "value"
    ) == [(0, 101), (2, 102)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_alerts_track_current_value_across_batches(topics, stored, results):
    batches = ((0, [101, 102.0099, 100, 0]), (4, [0.00001, 0.0001, 101]), (0, [101]))
    for first_offset, values in batches:
        send_values(topics, first_offset, *values)
        send_values(topics, 100, 500, date="2030-01-01")
        feeds.feed_alerts(topics, stored, results, True).awaitTermination()
    assert collect_sorted_rows(
        results.read(feeds.ALERTS), "msg_offset", "old_value", "new_value"
    ) == [
        (0, 100, 101),
        (3, Decimal("102.0099"), 0),
        (5, 0, Decimal("0.0001")),
    ]


def test_source_pair_is_emitted_once_after_both_sources_arrive(topics, results):
    steps = [("bls", [1, 2]), ("bls", [3]), ("imf", [4, 5]), ("bls", [6]), ("imf", [7])]
    for step, (source, values) in enumerate(steps):
        send_values(topics, 10 * step, *values, source=source)
        feeds.stream_source_pairs(
            topics, results, until_caught_up=True
        ).awaitTermination()
        pairs = collect_sorted_rows(
            results.read(feeds.SOURCE_PAIRS), "bls_value", "imf_value", "lag_seconds"
        )
        assert pairs == ([] if step < 2 else [(1, 4, 1200)])


@pytest.mark.usefixtures("foreign_session")
def test_hourly_traffic_counts_late_messages_and_ignores_duplicates(topics, results):
    first_message = (0, 59, payload())
    other_payload = payload(normalized_series="other")
    batches = (
        [first_message, first_message, (1, 60, None)],
        [
            first_message,
            (2, 90_000, other_payload),
            (3, 0, other_payload),
            (4, 1, payload(normalized_series=" OTHER")),
        ],
    )
    for batch in batches:
        send_timed_messages(topics, *batch)
        monitor.monitor_traffic(
            topics, results, until_caught_up=True
        ).awaitTermination()
    hourly_df = results.read(monitor.HOURLY_TRAFFIC).withColumn(
        "window_start", minutes_since_start("window_start")
    )
    assert collect_sorted_rows(hourly_df.drop("topic")) == [
        (0, 3, 0, 2),
        (60, 1, 1, 0),
        (90_000, 1, 0, 1),
    ]
    with pytest.raises(StreamingQueryException, match="belongs to the traffic stream"):
        monitor.track_runs(topics, results, until_caught_up=True).awaitTermination()


def test_late_event_merges_two_publishing_runs(topics, results):
    def send_and_collect_runs(*event_times):
        send_timed_messages(
            topics, *((offset, minute, payload()) for offset, minute in event_times)
        )
        monitor.track_runs(topics, results, until_caught_up=True).awaitTermination()
        runs_df = monitor.publishing_runs(results)
        return collect_sorted_rows(
            runs_df.select(
                minutes_since_start("run_start"),
                minutes_since_start("run_end"),
                "event_count",
            )
        )

    assert send_and_collect_runs((0, 1), (1, 31), (2, 62), (3, 99)) == [
        (1, 31, 2),
        (62, 62, 1),
        (99, 99, 1),
    ]
    assert send_and_collect_runs((3, 99), (4, 40)) == [(1, 62, 4), (99, 99, 1)]
