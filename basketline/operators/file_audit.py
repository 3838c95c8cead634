"""Load audits and dry-run previews for landed files."""

from __future__ import annotations

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.functions.numbers import exact_mean, is_decimal, round_text
from basketline.operators import cells, events, metrics, reports, revisions, scans
from basketline.operators.skew import skew_aware_join
from basketline.schemas import SOURCE_SERIES_KEY, OBSERVATION_KEY, SOURCES
from basketline.session import checkpoint
from basketline.sources.landing import LandedTables

ANNUAL_TOLERANCE = Decimal("0.001")
RUN_STAGES = (
    "scanned",
    *cells.OUTCOMES,
    "processed",
    "ledger",
    "source_summary",
    "inflation_metrics",
    "top_12m_inflation_periods",
)


def build_file_events(classified_cells: DataFrame) -> DataFrame:
    """Build validated, normalized and hashed events from classified cells."""
    return events.accepted(
        events.validate_and_normalize(cells.to_messages(classified_cells))
    )


def upload_audit(landing: LandedTables, upload_cells: DataFrame) -> DataFrame:
    """Count published, skipped and rejected cells per file.

    A file that publishes nothing gets one additional, file-level error.
    """
    outcomes = (cells.PUBLISHED, cells.SKIPPED, cells.REJECTED)
    counts = upload_cells.groupBy("file_id").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in outcomes
        )
    )
    sent_count, skipped_count, rejected_count = (
        F.zeroifnull(outcome) for outcome in outcomes
    )
    file_error = F.when(~F.col("supported"), "unsupported_name").when(
        sent_count == 0, "nothing_sent"
    )
    error_count = rejected_count + file_error.isNotNull().cast("bigint")
    return (
        scans.get_file_metadata(landing)
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "landed_at",
            "source",
            F.col("upload_category").alias("category"),
            sent_count.alias("sent_count"),
            skipped_count.alias("skipped_count"),
            error_count.alias("error_count"),
            (error_count == 0).alias("success"),
            file_error.alias("file_error"),
        )
    )


def missing_series(
    landing: LandedTables, catalog: DataFrame, upload_cells: DataFrame
) -> DataFrame:
    """Return the catalog codes expected in each upload that produced no events."""
    uploads = scans.get_file_metadata(landing).select(
        "file_id", "source", F.col("upload_category").alias("category")
    )
    return missing_codes(uploads, catalog, upload_cells)


def missing_codes(
    uploads: DataFrame, catalog: DataFrame, upload_cells: DataFrame
) -> DataFrame:
    """Compute ``missing_series`` for ``uploads`` with ``file_id``, ``source`` and ``category``."""
    uploads = uploads.select("file_id", "source", "category")
    expected = skew_aware_join(
        catalog, uploads, ["source", "category"], spread_by=["source_series_id"]
    )
    join_keys = ["file_id", "source_series_id"]
    published = (
        cells.filter_by_outcome(upload_cells, cells.PUBLISHED)
        .select(*join_keys)
        .distinct()
    )
    return expected.join(published, join_keys, "left_anti").select(
        *join_keys, "source", "category", "normalized_series"
    )


def upload_outcomes(
    files: DataFrame, missing: DataFrame, upload_cells: DataFrame
) -> DataFrame:
    """Build a log entry for each audited file, ``missing`` code and code with rejected cells.

    ``files`` is the ``upload_audit`` output plus ``new_revisions`` and ``refresh_error`` columns.
    """
    file_status = (
        F.when(F.isnull("source"), "unsupported")
        .when(~F.col("success"), "not_refreshed")
        .when(F.isnotnull("refresh_error"), "refresh_failed")
        .otherwise("refreshed")
    )
    keys = ["file_id", "source_series_id"]
    rejected_cells = (
        cells.filter_by_outcome(upload_cells, cells.REJECTED).select(*keys).dropna()
    )
    entries = (
        files.select(
            "file_id", file_status.alias("entry"), "new_revisions", "refresh_error"
        ),
        missing.select(*keys, F.lit("missing_code").alias("entry")),
        rejected_cells.groupBy(*keys).agg(
            F.lit("rejected").alias("entry"), F.count("*").alias("cells")
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entries
    ).selectExpr(
        "file_id",
        "entry",
        "coalesce(source_series_id, '') AS source_series_id",
        "coalesce(new_revisions, cells, 0) AS row_count",
        "refresh_error",
    )


def unmapped_codes(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Return codes not in the catalog, with file and row counts and any case-insensitive match."""
    scanned = scans.parse_long_rows(landing).unionByName(
        scans.monthly_cells(scans.parse_wide_records(landing))
    )
    code_counts = (
        scanned.filter(F.col("source_series_id") != "")
        .groupBy(*SOURCE_SERIES_KEY)
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.count("*").alias("row_count"),
        )
    )
    lowercase_code = F.lower("source_series_id").alias("folded")
    near_matches = catalog.groupBy("source", lowercase_code).agg(
        F.min("source_series_id").alias("near_match")
    )
    return (
        code_counts.select("*", lowercase_code)
        .join(catalog.select(*SOURCE_SERIES_KEY, "category"), SOURCE_SERIES_KEY, "left")
        .filter(F.isnull("category"))
        .join(near_matches, ["source", "folded"], "left")
        .select(*SOURCE_SERIES_KEY, "file_count", "row_count", "near_match")
    )


def annual_average_check(landing: LandedTables) -> DataFrame:
    """Compare each annual row in a long-format file with the mean of that file's twelve months."""
    raw_value = F.col("raw_value")
    valid_rows = (
        scans.parse_long_rows(landing)
        .filter(F.col("source_series_id") != "")
        .filter(F.col("year").rlike(r"\A[0-9]{4}\z"))
        .filter(
            F.col("period").rlike(r"\AM(?:0[1-9]|1[0-3])\z") & is_decimal(raw_value)
        )
        .withColumn("value", round_text(raw_value))
        .filter(F.isnotnull("value"))
    )
    group_keys = ["file_id", "source_series_id", "year"]
    monthly_value = F.when(~cells.is_annual(), F.col("value"))
    annual_averages = (
        valid_rows.groupBy(*group_keys, "period")
        .agg(F.max_by("value", "line_no").alias("value"))
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(cells.is_annual(), F.col("value"))).alias("published_avg"),
            F.count(monthly_value).cast("int").alias("months"),
            F.when(F.count(monthly_value) == 12, exact_mean(monthly_value)).alias(
                "computed_avg"
            ),
        )
    )
    status = (
        F.when(F.isnull("computed_avg"), "incomplete")
        .when(
            F.abs(F.col("computed_avg") - F.col("published_avg")) <= ANNUAL_TOLERANCE,
            "ok",
        )
        .otherwise("mismatch")
    )
    return annual_averages.filter(F.isnotnull("published_avg")).select(
        "file_id",
        F.col("source_series_id").alias("series_id"),
        F.col("year").cast("int"),
        "published_avg",
        "months",
        "computed_avg",
        status.alias("status"),
    )


def preview_load(file_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the output of ``build_file_events`` with the ledger, per file and series.

    Events are pre-aggregated by file and hash, then by file and observation, so both joins see at
    most one row per file for each join key.
    """
    existing = ledger.groupBy("record_hash").agg(
        F.max(revisions.load_order()).alias("loaded")
    )
    latest = ledger.groupBy(*OBSERVATION_KEY).agg(
        F.max(revisions.load_order()).alias("latest")
    )
    return (
        file_events.groupBy("file_id", *OBSERVATION_KEY, "record_hash")
        .count()
        .join(existing, "record_hash", "left")
        .groupBy("file_id", *OBSERVATION_KEY)
        .agg(
            F.expr("sum(if(loaded IS NULL, count, 0)) AS unseen"),
            F.expr("sum(if(loaded IS NULL, 0, count)) AS known"),
            F.max("loaded").alias("newest_known"),
            F.max_by("count", "loaded").alias("of_newest_known"),
        )
        .join(latest, OBSERVATION_KEY, "left")
        .withColumn(
            "of_latest", F.expr("if(newest_known = latest, of_newest_known, 0)")
        )
        .groupBy("file_id", "normalized_series")
        .agg(
            F.expr("sum(if(latest IS NULL, unseen + known, 0)) AS new_observations"),
            F.expr("sum(of_latest) AS unchanged"),
            F.expr("sum(if(latest IS NULL, 0, known - of_latest)) AS superseded"),
            F.expr("sum(if(latest IS NULL, 0, unseen)) AS revisions"),
        )
    )


def run_counts(landing: LandedTables, catalog: DataFrame) -> DataFrame:
    """Count rows per source at each of ``RUN_STAGES`` for a full load into empty tables."""
    classified_cells = cells.classify_all_cells(landing, catalog)
    events_by_hash = revisions.aggregate_events_by_hash(
        build_file_events(classified_cells)
    )
    values = checkpoint(
        events_by_hash.groupBy(*(f"first.{name}" for name in OBSERVATION_KEY)).agg(
            F.max_by("last.value", "arrival").alias("value"),
            F.sum("event_count").alias("events"),
            F.count("*").alias("revisions"),
        )
    )
    supported_values = reports.supported(values, catalog)

    def explode_stage_counts(df: DataFrame, counts_by_stage: str) -> DataFrame:
        return df.selectExpr(
            "source", f"explode(map({counts_by_stage})) AS (stage, rows)"
        )

    sources = catalog.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(SOURCES))).alias("source")
    )
    stage_counts = (
        explode_stage_counts(
            sources, ", ".join(f"'{stage}', 0" for stage in RUN_STAGES)
        ),
        explode_stage_counts(classified_cells, "'scanned', 1, outcome, 1"),
        explode_stage_counts(values, "'processed', events, 'ledger', revisions"),
        explode_stage_counts(
            reports.source_summary(supported_values),
            "'source_summary', 1, 'inflation_metrics', record_count",
        ),
        explode_stage_counts(
            reports.top_periods(
                metrics.metrics_partitioned_by_series(supported_values)
            ),
            "'top_12m_inflation_periods', 1",
        ),
    )
    all_counts = reduce(DataFrame.unionByName, stage_counts)
    return all_counts.groupBy("source", "stage").agg(F.sum("rows").alias("row_count"))
