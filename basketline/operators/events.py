"""Transform messages into validated, normalized and hashed events.

``decode``, ``validate`` and ``normalize`` are stateless and behave the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import parse_date
from basketline.functions.evaluation import evaluate_once
from basketline.functions.numbers import is_decimal, parse_int, round_text
from basketline.functions.payloads import (
    parse_plain,
    parse_scalars,
    extract_plain_values,
    extract_scalar_values,
)
from basketline.functions.text import clean_label, strip
from basketline.operators.skew import first_per_group, repartition_small_scan
from basketline.schemas import DELIVERY_KEY, EVENT_FIELDS, SOURCES

MAX_CATEGORY_LENGTH = 100
HASH_VALUE_TYPE = "decimal(15,6)"
_LABEL_COLUMNS = ("category", "region", "normalized_series", "units", "frequency")


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages, keeping the earliest per ``DELIVERY_KEY``."""
    return first_per_group(messages, DELIVERY_KEY, ["sent_at"])


def decode_payload(df: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``sent``, a struct of string fields.

    ``sent`` is null if the payload is not a single JSON object. A field is null if it is missing
    or is neither a string nor a number.
    """
    payload = F.col("payload")
    fast_path_values = extract_plain_values(F.col("quick"))
    fallback_payload = F.when(fast_path_values.isNull(), payload)
    fields = F.coalesce(
        fast_path_values, extract_scalar_values(F.col("careful"), EVENT_FIELDS)
    )
    return (
        df.withColumn("quick", parse_plain(payload, EVENT_FIELDS))
        .withColumn("careful", parse_scalars(fallback_payload, EVENT_FIELDS))
        .select("*", evaluate_once(sent=fields))
        .drop("quick", "careful")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Apply ``decode_payload`` and add ``arrival``, a sort key of offset, then topic."""
    return decode_payload(messages).withColumn("arrival", F.struct(*DELIVERY_KEY))


def validate(decoded: DataFrame) -> DataFrame:
    """Add typed ``date``, ``year``, ``month`` and ``value`` columns and a ``reject_reason``.

    The reason names the first target table constraint the event violates; null means accepted.
    """
    typed = decoded.withColumn("sent_value", strip("sent.value")).select(
        "*",
        evaluate_once(
            date=parse_date(F.col("sent.date")),
            year=parse_int(strip("sent.year")),
            month=parse_int(strip("sent.month")),
            value=round_text(F.col("sent_value")),
        ),
    )
    has_missing_field = F.expr(
        " OR ".join(f"sent.{name} IS NULL" for name in EVENT_FIELDS)
    )
    has_invalid_number = (
        F.isnull("year") | F.isnull("month") | ~is_decimal(F.col("sent_value"))
    )
    reason = (
        F.when(F.isnull("sent"), "bad_json")
        .when(has_missing_field, "missing_field")
        .when(~F.col("sent.source").isin(*SOURCES), "bad_source")
        .when(F.isnull("date"), "bad_date")
        .when(has_invalid_number, "bad_number")
        .when(F.isnull("value"), "out_of_range")
        .when(F.length("sent.category") > MAX_CATEGORY_LENGTH, "long_category")
    )
    return typed.withColumn("reject_reason", reason)


def record_hash(value_text: Column) -> Column:
    """Compute a revision's unique key: SHA-256 of its identifiers, date and six-decimal value."""
    id_columns = ("source", "source_series_id", "normalized_series")
    return F.sha2(
        F.concat_ws("|", *id_columns, F.col("date").cast("string"), value_text), 256
    )


def normalize(validated: DataFrame) -> DataFrame:
    """Add the ledger's normalized identifiers and labels and the ``record_hash``.

    The hash uses the raw value rounded to six decimal places, so 101.0 and 101.00001 are distinct
    revisions although both are stored as 101.0000. A negative value keeps its sign even if it
    rounds to zero.
    """
    raw_value = F.col("sent_value")
    sign = F.when(raw_value.startswith("-"), "-").otherwise("")
    digits = F.abs(round_text(raw_value, HASH_VALUE_TYPE)).cast("string")
    cleaned = validated.withColumns(
        {
            "source": F.col("sent.source"),
            "source_series_id": strip("sent.source_series_id"),
            **{name: clean_label(f"sent.{name}") for name in _LABEL_COLUMNS},
            "sent_code": F.col("sent.source_series_id"),
            "sent_category": F.col("sent.category"),
        }
    )
    hashed = cleaned.withColumn("record_hash", record_hash(F.concat(sign, digits)))
    return hashed.drop("sent", "sent_value")


def validate_and_normalize(decoded: DataFrame) -> DataFrame:
    """Apply ``validate`` and ``normalize`` without dropping rejected rows."""
    return normalize(validate(decoded))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.isnull("reject_reason"))


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have a ``reject_reason``."""
    return validated.filter(F.isnotnull("reject_reason"))


def parse_message_events(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse a batch of messages, returning the accepted events."""
    return accepted(validate_and_normalize(decode(deduplicate_messages(messages))))


def parse_archived_events(archive: DataFrame) -> DataFrame:
    """Reprocess archived payloads under the current rules and return the accepted events.

    ``arrival`` preserves the original load order.
    """
    replayed = repartition_small_scan(archive).select(
        F.col("raw_payload_json").alias("payload"),
        F.struct("created_at", "id", "source").alias("arrival"),
        F.lit(None).cast("bigint").alias("msg_offset"),
    )
    return accepted(validate_and_normalize(decode_payload(replayed)))


def fail_on_rejects(df: DataFrame, *location_columns: str) -> None:
    """Raise if any row has a ``reject_reason``, identifying one by its ``location_columns``."""
    for row in rejected(df).select("reject_reason", *location_columns).take(1):
        location = ", ".join(f"{name}={row[name]}" for name in location_columns)
        raise RejectedInputError(f"{row.reject_reason} at {location}")
