"""Parse and validate scanned text, and convert it to events.

A *cell* is one line of a long file or one non-empty month of a wide record. Each has exactly one
outcome: it is skipped, unmapped, rejected or published.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.dates import parse_month
from basketline.functions.evaluation import evaluate_once
from basketline.functions.numbers import is_decimal, round_text
from basketline.functions.text import strip
from basketline.operators import scans
from basketline.operators.skew import first_per_group, skew_aware_join
from basketline.schemas import (
    SOURCE_SERIES_KEY,
    EVENT_FIELDS,
    LONG_SOURCE,
    STANDARD_LABELS,
    TOPICS,
)
from basketline.sources.landing import LandedTables

# Sentinel values that long files use for annual averages and missing values.
ANNUAL_PERIOD = "M13"
MISSING_VALUE = "-"

SKIPPED, UNMAPPED, REJECTED, PUBLISHED = OUTCOMES = (
    "skipped",
    "unmapped",
    "rejected",
    "published",
)

FILE_NAME_ORDER = ("file_name", "file_id")
LANDING_TIME_ORDER = ("landed_at", "file_id")


def is_annual() -> Column:
    """Check whether a long file's line is an annual average."""
    return F.col("period") == ANNUAL_PERIOD


def is_missing() -> Column:
    """Check whether a long file's line has the missing-value sentinel."""
    return F.col("raw_value") == MISSING_VALUE


def is_skipped() -> Column:
    """Check whether a cell is intentionally skipped. In wide files these sentinels are errors."""
    return (F.col("source") == LONG_SOURCE) & (is_annual() | is_missing())


def matches_upload_category() -> Column:
    """Check whether a row's series code belongs to its file's upload category."""
    return F.col("category") == F.col("upload_category")


def filter_by_outcome(cells: DataFrame, outcome: str) -> DataFrame:
    """Return the classified cells with the given ``outcome``."""
    return cells.filter(F.col("outcome") == outcome)


def join_catalog(df: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Join the catalog on source and exact code to add ``category`` and ``normalized_series``."""
    lookup = catalog.select(*SOURCE_SERIES_KEY, "category", "normalized_series")
    return skew_aware_join(
        df, lookup, SOURCE_SERIES_KEY, spread_by=["file_id", "line_no"], how=how
    )


def first_record_per_code(records: DataFrame) -> DataFrame:
    """Deduplicate wide records by file and series code, keeping the first."""
    return first_per_group(records, ["source_series_id", "file_id"], ["line_no"])


def parse_cells(cells: DataFrame) -> DataFrame:
    """Parse ``date`` and ``value``, and set ``reject_reason`` for cells that fail validation."""
    month_pos = F.when(F.col("source") == LONG_SOURCE, 2).otherwise(7)
    typed = cells.select(
        "*",
        evaluate_once(
            date=parse_month(F.col("year"), F.substr("period", month_pos)),
            number=strip("raw_value"),
        ),
    )
    number = F.col("number")
    reason = (
        F.when(F.isnull("date"), "bad_date")
        .when(~is_decimal(number), "bad_number")
        .when(round_text(number).isNull(), "out_of_range")
    )
    parsed = evaluate_once(value=number.try_cast("double"), reject_reason=reason)
    return typed.select("*", parsed).drop("number")


def _classify_cells(
    landing: LandedTables, long_df: DataFrame, wide_df: DataFrame
) -> DataFrame:
    """Assign each cell an ``outcome``. A file with an unclosed quote yields one rejected cell."""
    outcome = (
        F.when(is_skipped(), SKIPPED)
        .when(F.isnull("normalized_series"), UNMAPPED)
        .when(F.isnotnull("reject_reason"), REJECTED)
        .otherwise(PUBLISHED)
    )
    classified = parse_cells(
        long_df.unionByName(scans.monthly_cells(wide_df))
    ).withColumn("outcome", outcome)
    if landing.unclosed is None:
        return classified
    files = scans.get_file_metadata(landing).select(*scans.FILE_COLUMNS)
    rejection_fields = {
        "column_no": 0,
        "reject_reason": "unclosed_quote",
        "outcome": REJECTED,
    }
    rejected_files = files.join(landing.unclosed, "file_id").withColumns(
        {name: F.lit(value) for name, value in rejection_fields.items()}
    )
    return classified.unionByName(rejected_files, allowMissingColumns=True)


def classify_all_cells(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Return every cell of the supported files, with its ``outcome``."""
    return _classify_cells(
        landing,
        join_catalog(scans.parse_long_rows(landing), catalog),
        join_catalog(scans.parse_wide_records(landing), catalog),
    )


def get_full_load_cells(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Return the cells that a full load publishes or rejects.

    Unmapped series codes are filtered out before cells are unpivoted or parsed.
    """
    return _classify_cells(
        landing,
        join_catalog(
            scans.parse_long_rows(landing).filter(~is_skipped()), catalog, "inner"
        ),
        join_catalog(scans.parse_wide_records(landing), catalog, "inner"),
    )


def get_upload_cells(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Return the cells that uploads publish, reject or count as skipped.

    An upload includes only series codes in its category, and wide files are deduplicated to the
    first record per code. Skipped lines are counted regardless of their code.
    """
    long_df = join_catalog(scans.parse_long_rows(landing), catalog).filter(
        matches_upload_category() | is_skipped()
    )
    wide_df = join_catalog(scans.parse_wide_records(landing), catalog, "inner").filter(
        matches_upload_category()
    )
    return _classify_cells(landing, long_df, first_record_per_code(wide_df))


def to_messages(
    cells: DataFrame,
    file_order: Sequence[str] = FILE_NAME_ORDER,
    now: datetime | None = None,
) -> DataFrame:
    """Serialize the published cells as keyed JSON messages, timestamped with ``now``.

    ``arrival`` is a sort key of ``file_order``, line and column. ``sent`` holds the payload fields
    as ``events.decode`` would return them, so a direct load can skip deserializing the JSON.
    """
    now = (
        (now or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .replace(microsecond=0)
    )
    date = F.col("date").cast("string")
    derived_fields = {"date": date, "year": F.year("date"), "month": F.month("date")}
    derived_fields.update(
        {name: F.lit(label) for name, label in STANDARD_LABELS.items()}
    )
    fields = {name: derived_fields.get(name, F.col(name)) for name in EVENT_FIELDS}
    payload_fields = {**fields, "ingested_at": F.lit(now.isoformat())}
    payload = F.to_json(
        F.struct(*(field.alias(name) for name, field in payload_fields.items()))
    )
    decoded = F.struct(
        *(field.cast("string").alias(name) for name, field in fields.items())
    )
    topics = F.create_map(*(F.lit(text) for entry in TOPICS.items() for text in entry))
    return filter_by_outcome(cells, PUBLISHED).select(
        "file_id",
        F.struct(*file_order, "line_no", "column_no").alias("arrival"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("int").alias("msg_partition"),
        topics[F.col("source")].alias("topic"),
        F.concat_ws(":", "source", "source_series_id", date).alias("msg_key"),
        payload.alias("payload"),
        F.timestamp_seconds(F.lit(int(now.timestamp()))).alias("sent_at"),
        decoded.alias("sent"),
    )
