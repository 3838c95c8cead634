"""Topic traffic analysis by message key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import utc_date
from basketline.operators.skew import with_sequence_columns

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
FREQUENT_SERIES_MIN_SHARE = 0.002


def number_messages_by_key(messages: DataFrame) -> DataFrame:
    """Number published messages per key in offset order, as a consumer receives them."""
    event = F.from_json("payload", "normalized_series string, value double")
    return (
        with_sequence_columns(messages, ["msg_key"], ["msg_offset"])
        .withColumn("event", event)
        .select(
            "topic", "msg_key", F.col("position").alias("key_seq"), "event.*", "payload"
        )
    )


def distinct_keys(messages: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct keys per topic, by UTC day, month and all time.

    Messages are read once into daily HyperLogLog sketches, which are merged for longer periods.
    """
    # Hash the keys first, because the sketch ignores empty strings.
    key_hash = F.when(F.isnotnull("msg_key"), F.xxhash64("msg_key"))
    daily_sketches = messages.groupBy("topic", utc_date("sent_at").alias("day")).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("sketch"),
    )
    periods = F.array(
        F.date_format("day", "yyyy-MM-dd"),
        F.date_format("day", "yyyy-MM"),
        F.lit("all"),
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("topic", "period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_keys"
            ),
        )
    )


def frequent_series(
    messages: DataFrame, min_share: float = FREQUENT_SERIES_MIN_SHARE
) -> DataFrame:
    """Return series keys that make up at least ``min_share`` of their topic's keyed messages.

    Counts are exact: partial aggregation reduces a hot key to one row per task, which is as
    effective as a sketch.
    """
    keyed_messages = messages.filter(F.isnotnull("msg_key"))
    series_key = F.regexp_replace("msg_key", r":[^:]*+\z", "").alias("series_key")
    # Use a map of per-topic totals; joining on topic would send half of the rows to one task.
    topic_totals = (
        keyed_messages.groupBy("topic")
        .count()
        .agg(F.map_from_entries(F.collect_list(F.struct("topic", "count"))))
        .scalar()
    )
    return (
        keyed_messages.groupBy("topic", series_key)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("topic_deliveries", F.try_element_at(topic_totals, "topic"))
        .filter(F.col("deliveries") / F.col("topic_deliveries") >= min_share)
    )
