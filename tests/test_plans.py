"""Tests for the physical plan properties that determine query performance at scale."""

from __future__ import annotations

import re

import pytest

from basketline.cli import QUERIES
from tests.support import settings


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            QUERIES[name](spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("long_to_events", 0),
        ("wide_to_events", 0),
        ("normalize_events", 1),
        ("latest_revision", 1),
        ("revision_history", 1),
        ("top_periods", 2),
        ("top_period_labels", 2),
        ("calendar_metrics", 2),
        ("seasonal_adjust", 2),
        ("period_averages", 2),
        ("rebase_index", 2),
        ("splice_sources", 2),
        ("jump_outliers", 2),
        ("source_spread", 2),
        ("source_agreement", 2),
        ("base_effects", 2),
        ("inflation_momentum", 2),
        ("forecast_index", 2),
        ("trend_cycle", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("- Exchange ") == shuffles
    assert (
        "SinglePartition" not in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )
    assert plan.count("Python") == (name == "trend_cycle")


def test_metrics_prune_unused_ledger_columns(plan_of):
    columns = (
        "id:bigint,source:string,normalized_series:string,date:date,value:decimal(12,4)"
    )
    assert f"ReadSchema: struct<{columns},created_at:timestamp>" in plan_of(
        "top_periods"
    )


def test_fast_and_fallback_json_parses_each_appear_once(plan_of):
    plan = plan_of("normalize_events")
    assert plan.count("from_json(StructField(source") == 1
    assert plan.count("from_json(StructField(items") == 1


@pytest.mark.parametrize(
    "name", ["latest_revision", "top_movers", "first_series_row", "normalize_events"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["upload_events", "top_periods", "ledger_quality_audit"]
)
def test_catalog_above_threshold_is_not_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)
