from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from basketline.jobs.quarantine import quarantine_messages, read_log
from basketline.operators import events
from basketline.sources.warehouse import REJECTED_MESSAGES
from tests.support import (
    make_messages_df,
    make_message_rows,
    make_messages_from_payloads,
    payload,
    collect_sorted_rows,
)


def test_reject_reason_is_first_failed_rule(spark):
    # Synthetic payloads that deliberately violate validation rules, except for the last one.
    expected = {
        None: "bad_json",
        payload()[:-1]: "bad_json",
        payload(region=None, source="BLS"): "missing_field",
        payload(units=["index"]): "missing_field",
        payload(source="bls ", date="x"): "bad_source",
        payload(date="2024-14-01", value="x"): "bad_date",
        payload(month="M07", value=1e9): "bad_number",
        payload(value="1.5d"): "bad_number",
        payload(value=-1e8, category="x" * 101): "out_of_range",
        payload(category=" " + "x" * 100): "long_category",
        payload(category="é" * 100, date="2024-01-15", extra={"value": None}): None,
    }
    validated_df = events.validate(
        events.decode(make_messages_from_payloads(spark, *expected))
    )
    assert collect_sorted_rows(validated_df, "msg_offset", "reject_reason") == list(
        enumerate(expected.values())
    )


def test_normalizes_and_hashes_event(spark):
    raw_payload = payload(
        source_series_id=" CUSR0000SA0\t",
        date="2024-1-1",
        year="1999",
        month=7,
        value="100.5",
        category=" All_Items ",
        region="US",
        normalized_series="US_All_Items_CPI",
    )
    event = events.parse_message_events(
        make_messages_from_payloads(spark, raw_payload)
    ).first()
    assert event.source_series_id == "CUSR0000SA0"
    assert (event.category, event.region) == ("all_items", "us")
    assert (event.date, event.year, event.month) == (date(2024, 1, 1), 1999, 7)
    hash_input = b"bls|CUSR0000SA0|us_all_items_cpi|2024-01-01|100.500000"
    assert event.record_hash == hashlib.sha256(hash_input).hexdigest()


@pytest.mark.parametrize(
    "value", [101.00001, 100.5000001, 1234567.25, 1e-7, -1e-7, -3, 0]
)
def test_hash_uses_six_decimal_places_and_ledger_uses_four(spark, value):
    event = events.parse_message_events(
        make_messages_from_payloads(spark, payload(value=value))
    ).first()
    hash_input = f"bls|CUSR0000SA0|us_all_items_cpi|2024-01-01|{value:.6f}"
    assert event.record_hash == hashlib.sha256(hash_input.encode()).hexdigest()
    assert event.value == Decimal(f"{value:.4f}")


def test_deduplicates_redeliveries_but_keeps_replays(spark):
    rows = make_message_rows([payload(), payload()])
    assert (
        events.parse_message_events(make_messages_df(spark, rows + rows)).count() == 2
    )


def test_quarantine_preserves_payload_and_strict_mode_raises(spark, tmp_path):
    validated_df = events.validate(
        events.decode(make_messages_from_payloads(spark, payload(), "[]"))
    )
    assert quarantine_messages(validated_df, str(tmp_path)) == 1
    rejected_df = read_log(spark, REJECTED_MESSAGES, str(tmp_path))
    assert collect_sorted_rows(rejected_df, "payload", "reject_reason") == [
        ("[]", "bad_json")
    ]
    with pytest.raises(events.RejectedInputError, match="bad_json at .* msg_offset=1"):
        quarantine_messages(validated_df, str(tmp_path), strict=True)
