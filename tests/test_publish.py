"""Tests for the publish and upload jobs using files on disk. All index values are synthetic."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from basketline.jobs import upload
from basketline.jobs.publish import PublishResult, publish_files
from basketline.jobs.quarantine import read_log
from basketline.jobs.refresh import Outputs
from basketline.operators import cells
from basketline.operators.events import RejectedInputError
from basketline.operators.traffic import number_messages_by_key
from basketline.session import create_small_df
from basketline.sources.exports import SUMMARY_REPORT
from basketline.sources.landing import LandingFolder
from basketline.sources.topics import (
    MessageFolder,
    from_kafka_records,
    to_kafka_records,
)
from basketline.sources.warehouse import FILE_REJECTS, Warehouse
from tests.support import (
    DEFAULT_EVENT,
    LONG_HEADER,
    START,
    write_landing_file,
    collect_sorted_rows,
)

LONG_FILE = [
    LONG_HEADER,
    "CUSR0000SA0      \t2024\tM01\t     100.500\t",
    "CUSR0000SA0      \t2024\tM02\t     101.000\t",
    "CUSR0000SA0      \t2024\tM03\t           -\t",
    "CUSR0000SA0      \t2024\tM13\t     100.750\t",
    "CUSR0000SAM      \t2024\tM01\t     200.000\t",
    "UNMAPPED01       \t2024\tM01\t      50.000\t",
    "UNMAPPED01       \t2024\tM13\t      50.000\t",
    "UNMAPPED01       \t2024\tM02\t         n/a\t",
]
BAD_LINE = "CUSR0000SA0\t2024\tM04\tn/a\t"
WIDE_FILE = [
    "SERIES_CODE,COUNTRY,2024,2024-Q1,2024-M01,2024-M02,2024-M03",
    'USA.CPI._T.IX.M,"United States, The",141,140.5,140.25,,140.75',
    "USA.CPI.CP06.IX.M,United States,,,130,131,",
    "ZZZ.CPI._T.IX.M,Nowhere,1,1,1,1,1",
    "USA.CPI._T.IX.M,United States,,,,140.5,",
]


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def topics(spark, tmp_path):
    return MessageFolder(spark, str(tmp_path / "topics"))


@pytest.fixture
def job(spark, inbox, catalog, topics, tmp_path):
    """Return the leading positional arguments shared by the publishing jobs."""
    return LandingFolder(spark, str(inbox)), catalog, topics, str(tmp_path / "log")


def test_publishes_long_and_wide_files_as_keyed_events(job, inbox, topics):
    write_landing_file(inbox, "cu.data.sample", *LONG_FILE)
    write_landing_file(inbox, "sample_IMF.csv", *WIDE_FILE)
    assert publish_files(*job) == PublishResult(8, 0, ())
    assert (
        collect_sorted_rows(topics.read(), "topic")
        == [("cpi.raw.bls",)] * 3 + [("cpi.raw.imf",)] * 5
    )
    first_message = topics.read().orderBy("msg_offset").first()
    event = json.loads(first_message.payload)
    assert first_message.msg_key == "bls:CUSR0000SA0:2024-01-01"
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", event.pop("ingested_at")
    )
    assert event == DEFAULT_EVENT
    assert (inbox / "cu.data.sample").exists()


def test_accepts_literal_quotes_and_long_fields_but_rejects_unclosed_quotes(
    spark, job, inbox
):
    header = "SERIES_CODE,2024-M01,NOTE"
    codes = ("_T", "CP10", "CP08", "CP06")
    notes = ('TV 32"', "ok", "ok", 'TV 40"')
    write_landing_file(
        inbox,
        "1_IMF.csv",
        header,
        *(f"USA.CPI.{c}.IX.M,101,{n}" for c, n in zip(codes, notes)),
    )
    write_landing_file(
        inbox, "2_IMF.csv", header, 'USA.CPI._T.IX.M,102,"' + "\n" * 10_001 + '"'
    )
    # Synthetic input with deliberately malformed quoting.
    write_landing_file(
        inbox,
        "3_IMF.csv",
        header,
        "USA.CPI._T.IX.M,103,",
        'X,1,"open',
        "USA.CPI._T.IX.M,104,",
    )
    write_landing_file(inbox, "4_IMF.csv", f'"{header}')
    assert publish_files(*job) == PublishResult(5, 2, ())
    assert collect_sorted_rows(
        read_log(spark, FILE_REJECTS, job[3]), "file_name", "line_no", "reject_reason"
    ) == [
        ("3_IMF.csv", 3, "unclosed_quote"),
        ("4_IMF.csv", 1, "unclosed_quote"),
    ]


def test_ingestion_timestamp_is_utc(job, inbox):
    write_landing_file(inbox, "cu.data.sample", *LONG_FILE)
    now = datetime(2025, 1, 1, 1, 2, 3, 999, timezone(timedelta(hours=2)))
    message = cells.to_messages(
        cells.get_full_load_cells(job[0].read(), job[1]), now=now
    ).first()
    assert json.loads(message.payload)["ingested_at"] == "2024-12-31T23:02:03+00:00"


@pytest.mark.usefixtures("as_on_a_cluster")
def test_orders_messages_per_key_by_run_file_name_and_line(job, inbox, topics):
    def make_lines(values):
        return [LONG_HEADER, *(f"CUSR0000SA0\t2024\tM01\t{value}" for value in values)]

    write_landing_file(inbox, "cu.data.2", *make_lines(range(31, 61)))
    write_landing_file(inbox, "cu.data.10", *make_lines(range(1, 31)))
    publish_files(*job)
    write_landing_file(inbox, "cu.data.0", *make_lines([61]))
    publish_files(*job, file_names=["cu.data.0"])
    numbered_rows = collect_sorted_rows(
        number_messages_by_key(topics.read()), "key_seq", "value"
    )
    assert numbered_rows == [(seq, seq) for seq in range(1, 62)]


def test_reports_missing_file_and_publishes_nothing(job, inbox, topics, caplog):
    write_landing_file(inbox, "cu.data.sample", *LONG_FILE)
    assert publish_files(*job, ["cu.data.gone"]) == PublishResult(
        0, 0, ("cu.data.gone",)
    )
    assert "cu.data.gone is not in" in caplog.text
    assert topics.read().isEmpty()


def test_quarantines_invalid_cells_and_fails_in_strict_mode(spark, job, inbox, topics):
    write_landing_file(inbox, "cu.data.sample", *LONG_FILE, BAD_LINE)
    with pytest.raises(
        RejectedInputError, match="bad_number at file_name=cu.data.sample"
    ):
        publish_files(*job, strict=True)
    assert topics.read().isEmpty()
    rejects_df = read_log(spark, FILE_REJECTS, job[3])
    assert collect_sorted_rows(rejects_df, "line_no", "raw_value", "reject_reason") == [
        (10, "n/a", "bad_number")
    ]
    assert publish_files(*job) == PublishResult(3, 1, ())


@pytest.mark.parametrize(
    ("name", "lines", "category", "expected"),
    [
        ("cu.data.sample", LONG_FILE, "all_items", (2, 3, 0, True, None)),
        ("cu.data.sample", LONG_FILE, "education", (0, 3, 1, False, "nothing_sent")),
        ("cu.data.sample", [*LONG_FILE, BAD_LINE], "all_items", (2, 3, 1, False, None)),
        ("sample_IMF.csv", WIDE_FILE, "all_items", (2, 0, 0, True, None)),
        ("imf.csv", WIDE_FILE, "all_items", (0, 0, 1, False, "unsupported_name")),
    ],
)
def test_upload_writes_audit_record(
    spark, job, inbox, topics, name, lines, category, expected
):
    upload.upload_file(str(write_landing_file(inbox, name, *lines)), *job[1:], category)
    audit_df = read_log(spark, upload.UPLOAD_AUDIT, job[3])
    audit_columns = (
        "sent_count",
        "skipped_count",
        "error_count",
        "success",
        "file_error",
    )
    assert collect_sorted_rows(audit_df, *audit_columns) == [expected]
    assert topics.read().count() == expected[0]
    missing_codes = collect_sorted_rows(
        read_log(spark, upload.MISSING_CODES, job[3]), "source_series_id"
    )
    assert missing_codes == [("CUSR0000SAE1",)] * (category == "education")


def test_only_successful_upload_triggers_refresh(spark, job, inbox, tmp_path):
    for index, extra_lines in enumerate([[BAD_LINE], [], [BAD_LINE]], start=1):
        valid_line = f"CUSR0000SA0\t2024\tM0{index}\t10{index}"
        path = write_landing_file(
            inbox, f"cu.data.{9 - index}", LONG_HEADER, valid_line, *extra_lines
        )
        os.utime(path, (index, index))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    outputs = Outputs(spark, str(tmp_path / "outputs"))
    upload.upload_and_refresh(*job, warehouse, outputs)
    assert collect_sorted_rows(warehouse.ledger(), "value") == [(101,), (102,), (103,)]
    assert warehouse.archive().count() == 3
    assert collect_sorted_rows(outputs.metrics(), "pct_change_1m") == [
        (None,),
        (Decimal("0.9901"),),
    ]
    assert outputs.charts().count() == 2

    upload.upload_and_refresh(*job, warehouse, outputs, ["cu.data.6"])
    assert outputs.metrics().count() == 2


def test_upload_writes_audit_record_when_refresh_fails(spark, job, inbox, tmp_path):
    overflow_lines = ("CUSR0000SA0\t2024\tM01\t0.0001", "CUSR0000SA0\t2024\tM02\t1000")
    write_landing_file(inbox, "cu.data.1", LONG_HEADER, *overflow_lines)
    targets = Warehouse(spark, f"{tmp_path}/warehouse"), Outputs(
        spark, f"{tmp_path}/outputs"
    )
    with pytest.raises(PySparkException, match="out of range"):
        upload.upload_and_refresh(*job, *targets)
    (audit_row,) = read_log(spark, upload.UPLOAD_AUDIT, job[3]).collect()
    assert audit_row.sent_count == 2 and "out of range" in audit_row.refresh_error


def test_logs_refresh_outcome_for_each_upload(spark, job, inbox, tmp_path, monkeypatch):
    uploads = [
        ["M02\t1000"],
        ["M01\t0.0001"],
        ["M01\t800", "M05\tbad"],
        ["M02\t1000"],
        ["M01\t0.0002"],
    ]
    for index, lines in enumerate(uploads):
        path = write_landing_file(
            inbox,
            f"cu.data.{index}",
            LONG_HEADER,
            *(f"CUSR0000SA0\t2024\t{x}" for x in lines),
        )
        os.utime(path, (index, index))
    landing_folder, catalog, _, log_folder = job
    warehouse = Warehouse(spark, f"{tmp_path}/w")
    outputs = Outputs(spark, f"{tmp_path}/o")
    upload.load_uploads(landing_folder, catalog, warehouse, outputs, log_folder)
    log_df = read_log(spark, upload.UPLOAD_OUTCOMES, log_folder).join(
        landing_folder.classify(), "file_id"
    )
    overflow_expr = "contains(refresh_error, 'out of range')"
    assert collect_sorted_rows(
        log_df.selectExpr("file_name", "entry", "row_count", overflow_expr)
    ) == [
        ("cu.data.0", "refreshed", 1, None),
        ("cu.data.1", "refresh_failed", 1, True),
        ("cu.data.2", "not_refreshed", 1, None),
        ("cu.data.2", "rejected", 1, None),
        ("cu.data.3", "refreshed", 0, None),
        ("cu.data.4", "refresh_failed", 1, True),
    ]
    assert collect_sorted_rows(outputs.charts(), "point") == [(800,), (1000,)]

    write_landing_file(inbox, "cu.data.5", LONG_HEADER, "CUSR0000SA0\t2024\tM01\t900")
    monkeypatch.setattr("basketline.sources.exports.write_charts", lambda *_: 1 / 0)
    log_df = upload.load_uploads(
        landing_folder, catalog, warehouse, outputs, log_folder, ["cu.data.5"]
    )
    assert collect_sorted_rows(log_df, "entry", "refresh_error") == [
        ("refresh_failed", "ZeroDivisionError: division by zero")
    ]
    assert collect_sorted_rows(outputs.report(SUMMARY_REPORT), "min_value") == [(800,)]


def test_kafka_records_preserve_per_key_order_and_deserialize(spark):
    rows = [("t", f"key {i % 3}", f"é{i}", i) for i in reversed(range(30))]
    sent_df = create_small_df(
        spark, rows, "topic string, msg_key string, payload string, arrival int"
    )
    records = to_kafka_records(sent_df).collect()
    assert [r.value for r in records if r.key == "key 1"] == [
        f"é{i}" for i in range(1, 30, 3)
    ]

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    record = (b"k", "é".encode(), "t", 2, 9, START)
    received_df = from_kafka_records(create_small_df(spark, [record], schema))
    assert collect_sorted_rows(received_df.drop("sent_at")) == [(9, "t", "k", "é", 2)]
