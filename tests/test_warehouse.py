"""Tests for loading the archive and ledger tables. All index values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from basketline import schemas
from basketline.jobs.load import (
    LoadResult,
    import_history,
    load_files,
    load_messages,
    filter_new_messages,
)
from basketline.jobs.rebuild import compact, rebuild_reports_from_files, remap_ledger
from basketline.jobs.refresh import Outputs
from basketline.operators.events import RejectedInputError
from basketline.operators.revisions import current_values
from basketline.session import checkpoint, create_small_df
from basketline.sources.landing import LandingFolder
from basketline.sources.tables import TableFolder
from basketline.sources.warehouse import ALL_TABLES, LEDGER, Warehouse
from tests.support import (
    LONG_HEADER,
    START,
    write_landing_file,
    measured,
    make_messages_df,
    make_message_rows,
    make_messages_from_payloads,
    payload,
    revision,
    collect_sorted_rows,
)

# Events for a single observation, with the expected state after each one:
# (payload, archive row count, ledger row count, current value).
REVISION_SCENARIO = [
    (payload(value=100.5), 1, 1, "100.5"),
    (payload(value=100.5), 1, 1, "100.5"),
    (payload(value=101.0), 2, 2, "101"),
    (payload(value=100.5, units="points", region="ca"), 2, 2, "101"),
    (payload(value=101.00001), 2, 3, "101"),
    (payload(value=100.5000001, units="level"), 2, 3, "101"),
    (payload(value=101.0, source_series_id=" CUSR0000SA0"), 3, 3, "101"),
]
EXPECTED_LEDGER = [
    (0, 100.5, "level", "us"),
    (2, 101, "index", "us"),
    (4, 101, "index", "us"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def collect_ledger_in_load_order(warehouse):
    ledger_rows = warehouse.ledger().orderBy("created_at", "id").collect()
    return [(row.first_offset, row.value, row.units, row.region) for row in ledger_rows]


def test_loads_revisions_one_event_at_a_time(spark, warehouse):
    for offset, (
        payload_json,
        archive_count,
        ledger_count,
        expected_value,
    ) in enumerate(REVISION_SCENARIO):
        load_messages(
            warehouse,
            make_messages_from_payloads(spark, payload_json, first_offset=offset),
        )
        assert (warehouse.archive().count(), warehouse.ledger().count()) == (
            archive_count,
            ledger_count,
        )
        assert current_values(warehouse.ledger()).first().value == Decimal(
            expected_value
        )
    assert collect_ledger_in_load_order(warehouse) == EXPECTED_LEDGER
    assert warehouse.notes()["processed"] == len(REVISION_SCENARIO)


def test_loads_revisions_in_one_batch(spark, warehouse):
    result = load_messages(
        warehouse,
        make_messages_from_payloads(
            spark, *(step[0] for step in REVISION_SCENARIO), "[]"
        ),
    )
    assert result == LoadResult(
        processed=7, rejected=1, archived=3, inserted=3, updated=0
    )
    assert collect_ledger_in_load_order(warehouse) == EXPECTED_LEDGER
    assert collect_sorted_rows(
        warehouse.archive(), "first_offset", "raw_payload_json"
    ) == [(offset, REVISION_SCENARIO[offset][0]) for offset in (0, 2, 6)]
    assert all("/source=bls/" in file for file in warehouse.archive().inputFiles())
    quarantined_df = warehouse.rejected_messages()
    assert collect_sorted_rows(quarantined_df, "payload", "reject_reason") == [
        ("[]", "bad_json")
    ]


def test_update_preserves_row_identity_and_is_not_reverted_by_redelivery(
    spark, warehouse
):
    first_batch_df = make_messages_from_payloads(spark, payload())
    load_messages(warehouse, first_batch_df)
    (row_identity,) = collect_sorted_rows(warehouse.ledger(), "id", "created_at")
    load_messages(
        warehouse,
        make_messages_from_payloads(spark, payload(units="points"), first_offset=1),
    )
    assert load_messages(warehouse, first_batch_df).processed == 0
    assert collect_sorted_rows(warehouse.ledger(), "id", "created_at", "units") == [
        (*row_identity, "points")
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_random_batches_match_sequential_loading(spark, warehouse, seed):
    rng = random.Random(seed)
    delivered = []
    expected_archive = {}
    expected_ledger = {}
    # The first two values share a hash but differ when rounded to four decimal places.
    values = ["100.0000499", "100.0000501", "101", "101.00001", "102"]
    for batch_index in range(5):
        redelivered = rng.sample(delivered, min(3, len(delivered)))
        payloads = []
        for offset in range(len(delivered), len(delivered) + 10):
            series_id = rng.choice(["A", " A", "B"])
            obs_date = rng.choice(["2024-01-01", "2024-02-01"])
            value = rng.choice(values)
            units = rng.choice("ab")
            region = rng.choice("xy")
            payloads.append(
                payload(
                    source_series_id=series_id,
                    date=obs_date,
                    value=value,
                    units=units,
                    region=region,
                )
            )
            stored_value = round(Decimal(value), 4)
            value_for_hash = round(Decimal(value), 6)
            expected_archive.setdefault((series_id, obs_date, stored_value), offset)
            row = expected_ledger.setdefault(
                (series_id.strip(), obs_date, value_for_hash),
                [offset, None, None, region],
            )
            row[1:3] = stored_value, units
        rows = make_message_rows(payloads, len(delivered))
        load_messages(warehouse, make_messages_df(spark, rows + redelivered))
        delivered += rows
        if batch_index == 2:
            compact(warehouse, *ALL_TABLES)
    assert collect_ledger_in_load_order(warehouse) == [
        tuple(row) for row in expected_ledger.values()
    ]
    archive_rows = collect_sorted_rows(warehouse.archive(), "id", "first_offset")
    assert [offset for _, offset in archive_rows] == list(expected_archive.values())


def test_tracks_out_of_order_offsets_per_topic_partition(spark, warehouse):
    def load_and_count_processed(*positions):
        rows = [
            (offset, topic, None, payload(), START, partition)
            for topic, partition, offset in positions
        ]
        return load_messages(warehouse, make_messages_df(spark, rows)).processed

    assert load_and_count_processed(("a", 0, 1), ("a", 0, 9)) == 2
    assert (
        load_and_count_processed(("a", 0, 9), ("a", 0, 5), ("a", 1, 9), ("b", 0, 1))
        == 3
    )
    assert warehouse.notes()["offsets"] == {"a/0": 9, "a/1": 9, "b/0": 1}


def test_deduplicates_redeliveries_without_shuffling_other_payloads(spark, warehouse):
    # Use random synthetic payloads so that compression cannot hide a payload shuffle.
    rows = make_message_rows(
        random.Random(seed).randbytes(500).hex() for seed in range(2000)
    )
    messages_df = checkpoint(make_messages_df(spark, rows + rows[:10]))
    with warehouse.load("messages") as load, measured(spark) as metrics:
        new_messages_df, input_count = filter_new_messages(warehouse, load, messages_df)
        assert collect_sorted_rows(new_messages_df, "msg_offset", "payload") == [
            (row[0], row[3]) for row in rows
        ]
    assert input_count == 2010 and metrics["shuffled_bytes"] < 100 * input_count


def test_recreated_topic_does_not_lose_messages(spark, warehouse):
    load_messages(
        warehouse,
        make_messages_from_payloads(spark, payload(value=1), payload(value=2)),
    )
    result = load_messages(
        warehouse,
        make_messages_from_payloads(spark, payload(value=3), payload(value=2)),
    )
    assert (result.processed, result.redelivered) == (1, 1)
    assert current_values(warehouse.ledger()).first().value == 3


def test_import_deduplicates_by_record_hash(spark, warehouse):
    duplicate_rows = [revision(row_id, date(2024, 1, 1), 100.5) for row_id in (8, 3)]
    import_history(
        warehouse, create_small_df(spark, duplicate_rows, schemas.LEDGER_SCHEMA)
    )
    load_messages(
        warehouse, make_messages_from_payloads(spark, payload(units="points"))
    )
    assert collect_sorted_rows(warehouse.ledger(), "id", "units") == [(3, "points")]


def test_import_preserves_malformed_hashes(spark, warehouse):
    *fields, digest, created_at = revision(0, date(2024, 1, 1), 100.5)
    # Deliberately malformed synthetic hashes.
    malformed_hashes = [digest.upper(), digest[1:], digest[:32], "", "é" * 16, None]
    rows = [
        (row_id, *fields[1:], record_hash, created_at)
        for row_id, record_hash in enumerate(malformed_hashes)
    ]
    import_history(warehouse, create_small_df(spark, rows, schemas.LEDGER_SCHEMA))
    assert (
        load_messages(warehouse, make_messages_from_payloads(spark, payload())).inserted
        == 1
    )
    assert [
        row[1] for row in collect_sorted_rows(warehouse.ledger(), "id", "record_hash")
    ] == [*malformed_hashes, digest]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_batch_limits_shuffle_bytes_per_stored_revision(
    spark, warehouse, monkeypatch
):
    obs_date = date(2024, 1, 1)
    stored_revisions = [
        revision(row_id, obs_date, 100 + row_id) for row_id in range(5000)
    ]
    import_history(
        warehouse, create_small_df(spark, stored_revisions, schemas.LEDGER_SCHEMA)
    )
    monkeypatch.setattr("basketline.operators.skew.MAX_BROADCAST_FINGERPRINTS", 2)
    payloads = (
        payload(value=1),
        payload(value=100),
        payload(value=101, units="points", region="ca"),
    )
    with measured(spark) as metrics:
        result = load_messages(warehouse, make_messages_from_payloads(spark, *payloads))
    assert (result.inserted, result.updated) == (1, 1)
    assert metrics["shuffled_rows"] > len(stored_revisions) and metrics[
        "shuffled_bytes"
    ] < 64 * len(stored_revisions)
    assert collect_sorted_rows(
        warehouse.ledger().filter("units = 'points'"), "id", "region"
    ) == [(1, "us")]


def test_replay_writes_no_ledger_rows(spark, warehouse):
    load_messages(warehouse, make_messages_from_payloads(spark, payload()))
    load_messages(
        warehouse, make_messages_from_payloads(spark, payload(), first_offset=1)
    )
    assert warehouse.scan(
        LEDGER, warehouse.folders(LEDGER, warehouse.loads()[1:])
    ).isEmpty()


def test_new_revisions_supersede_stored_revisions_despite_clock_skew(spark, warehouse):
    far_future = datetime(2999, 1, 1, tzinfo=timezone.utc)
    stored_revision = revision(10**15, date(2024, 1, 1), 99, created_at=far_future)
    import_history(
        warehouse, create_small_df(spark, [stored_revision], schemas.LEDGER_SCHEMA)
    )
    load_messages(warehouse, make_messages_from_payloads(spark, payload(value=100)))
    assert current_values(warehouse.ledger()).first().value == 100
    with pytest.raises(ValueError, match="already holds data"):
        import_history(warehouse)


def test_strict_load_writes_nothing_on_rejected_input(spark, warehouse):
    with pytest.raises(RejectedInputError):
        load_messages(
            warehouse, make_messages_from_payloads(spark, payload(), None), strict=True
        )
    assert warehouse.ledger().isEmpty() and warehouse.archive().isEmpty()


def test_folder_load_is_idempotent(spark, warehouse, catalog, tmp_path):
    monthly_lines = [
        f"CUSR0000SA0\t{2023 + i // 12}\tM{i % 12 + 1:02d}\t{100 + i}"
        for i in range(13)
    ]
    write_landing_file(
        tmp_path / "in",
        "cu.data.1",
        LONG_HEADER,
        *monthly_lines,
        "CUSR0000SA0\t2024\tM14\t1",
    )
    write_landing_file(
        tmp_path / "in",
        "cu.data.2",
        LONG_HEADER,
        "CUSR0000SA0\t2024\tM01\t120",
        monthly_lines[-1],
    )
    landing_folder = LandingFolder(spark, f"{tmp_path}/in")
    outputs = Outputs(spark, f"{tmp_path}/out")

    def snapshot_tables():
        tables = (warehouse.ledger(), warehouse.archive(), warehouse.file_rejects())
        return [collect_sorted_rows(df) for df in (*tables, outputs.reports())]

    load_result, report_counts = rebuild_reports_from_files(
        landing_folder, catalog, warehouse, outputs
    )
    assert load_result == LoadResult(
        processed=15, rejected=1, archived=14, inserted=14, updated=0
    )
    assert list(report_counts.values()) == [1, 13, 1]
    assert collect_sorted_rows(outputs.top_periods(), "rank_12m", "pct_change_12m") == [
        (1, 20)
    ]
    initial_snapshot = snapshot_tables()
    rebuild_reports_from_files(landing_folder, catalog, warehouse, outputs)
    assert snapshot_tables() == initial_snapshot

    outputs.export_charts(catalog)
    write_landing_file(
        tmp_path / "in", "cu.data.3", LONG_HEADER, "CUSR0000SA0\t2024\tM01\t130"
    )
    rebuild_reports_from_files(landing_folder, catalog, warehouse, outputs)
    assert collect_sorted_rows(outputs.charts().filter("chart = 'top'"), "point") == [
        (30,)
    ]
    assert outputs.is_current(warehouse)


def test_remap_ledger_is_idempotent(spark, odd_dir, tmp_path):
    tables = TableFolder(spark, odd_dir)
    first_remap_df = remap_ledger(tables.ledger(), tables.catalog(), f"{tmp_path}/once")
    second_remap_df = remap_ledger(
        first_remap_df, tables.catalog(), f"{tmp_path}/twice"
    )
    assert (
        first_remap_df.filter("remapped").count() > 0
        and first_remap_df.count() < tables.ledger().count()
    )
    assert second_remap_df.filter("remapped").isEmpty()
    assert collect_sorted_rows(second_remap_df.drop("remapped")) == collect_sorted_rows(
        first_remap_df.drop("remapped")
    )


def test_quarantines_only_cells_from_invalid_files(spark, catalog, tmp_path):
    landing_folder = LandingFolder(spark, f"{tmp_path}/in")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    write_landing_file(
        tmp_path / "in", "cu.data.1", LONG_HEADER, "CUSR0000SA0\t2024\tM01\t100"
    )
    assert (
        load_files(warehouse, landing_folder.read(), catalog, strict=True).rejected == 0
    )

    write_landing_file(
        tmp_path / "in", "cu.data.2", LONG_HEADER, "CUSR0000SA0\t2024\tM02\tn/a"
    )
    with pytest.raises(RejectedInputError, match="bad_number at file_name=cu.data.2"):
        load_files(warehouse, landing_folder.read(["cu.data.2"]), catalog, strict=True)
    assert load_files(warehouse, landing_folder.read(), catalog).rejected == 1
    assert collect_sorted_rows(warehouse.file_rejects(), "file_name", "line_no") == [
        ("cu.data.2", 2)
    ]
