"""Test that skew-aware operators match naive results and spread hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketline.operators import skew
from basketline.operators.lineage import connected_components
from basketline.session import create_small_df
from tests.support import collect_sorted_rows, settings

NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return skewed data with some null values: half the rows have key 0, the rest form pairs."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "if(id % 2 = 0, 0, 1 + id DIV 4) AS key",
        "nullif(pmod(hash(id), 9), 0) AS value",
    )


@pytest.fixture
def unmerged_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.usefixtures("as_on_a_cluster", "unmerged_partitions")
def test_sequence_columns_split_hot_key_across_partitions(rows):
    result_df = skew.with_sequence_columns(
        rows, ["key"], ["id"], previous=["value"], following=["value"]
    )
    rows_by_key = {}
    for row in rows.collect():
        rows_by_key.setdefault(row.key, []).append(row)
    expected = []
    for group_rows in rows_by_key.values():
        values = [None, *(row.value for row in group_rows), None]
        for position, row in enumerate(group_rows, 1):
            lag_and_lead = values[position - 1], values[position + 1]
            expected.append((*row, position, len(group_rows), *lag_and_lead))
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert get_max_partition_size(result_df.filter("position > 0")) < NUM_ROWS / 5


@pytest.mark.usefixtures("as_on_a_cluster", "unmerged_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_salts_hot_key_when_dimension_is_too_large_to_broadcast(spark, rows, how):
    dimension_df = spark.range(2_000).selectExpr("id DIV 2 AS key", "id AS detail")
    result_df = skew.skew_aware_join(rows, dimension_df, ["key"], ["id"], how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        rows.join(dimension_df, "key", how)
    )
    assert get_max_partition_size(result_df) < result_df.count() / 4


def test_fits_broadcast_accepts_only_small_dimensions(spark):
    assert skew.fits_broadcast(spark.range(1_000))
    assert not skew.fits_broadcast(spark.range(10**10))


def test_prefilters_stored_table_only_for_small_batches(spark, rows, monkeypatch):
    batch_df = spark.range(3)
    assert skew.near_batch(rows, batch_df, ["id"], 3).count() == 3
    monkeypatch.setattr(skew, "MAX_BROADCAST_FINGERPRINTS", 3)
    assert skew.near_batch(rows, batch_df.union(batch_df), ["id"], 6).count() == 3
    monkeypatch.setattr(skew, "MAX_BROADCAST_FINGERPRINTS", 2)
    assert skew.near_batch(rows, batch_df, ["id"], 3) is rows


@pytest.mark.usefixtures("unmerged_partitions")
def test_ids_increase_in_sort_order_across_partitions(rows):
    ids = [
        row[1]
        for row in collect_sorted_rows(
            skew.with_increasing_ids(rows, "id", "no", 500), "id", "no"
        )
    ]
    assert ids == sorted(set(ids)) and ids[0] == 500


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1_300, leaf) for leaf in range(1_000, 1_300))]
    edges += [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000)]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, other int"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, root)
        for root, size in ((0, 200), (1_000, 301), (2_000, 3))
        for node in range(root + 1, root + size)
    ]
