"""Data quality and reconciliation checks for the catalog, ledger and archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.dates import month_number, utc_date
from basketline.functions.evaluation import evaluate_once
from basketline.functions.payloads import (
    extract_field_entries,
    field_name,
    json_type,
    parse_fields,
)
from basketline.operators.events import parse_archived_events
from basketline.operators.revisions import flag_latest
from basketline.operators.skew import skew_aware_join, repartition_small_scan
from basketline.operators.vintages import summarize_releases
from basketline.schemas import (
    ARCHIVE_KEY,
    SOURCE_SERIES_KEY,
    OBSERVATION_KEY,
    SERIES_KEY,
    SOURCES,
    STANDARD_LABELS,
)
from basketline.session import checkpoint

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_CHANGES = 12


def catalog_by_series(catalog: DataFrame) -> DataFrame:
    """Return each normalized series with its code per source and its mapping status."""

    def get_code_for_source(source: str) -> Column:
        return F.min(F.when(F.col("source") == source, F.col("source_series_id")))

    first_code, second_code = (get_code_for_source(source) for source in SOURCES)
    status = (
        F.when(F.min("category") != F.max("category"), "mixed_category")
        .when(F.size(F.collect_set("source")) < F.count("*"), "several_codes")
        .when(first_code.isNull() | second_code.isNull(), "incomplete")
        .otherwise("ok")
    )
    return catalog.groupBy("normalized_series").agg(
        F.min("category").alias("category"),
        F.min("label").alias("label"),
        *(
            get_code_for_source(source).alias(f"{source}_series_id")
            for source in SOURCES
        ),
        F.count("*").alias("code_count"),
        status.alias("status"),
    )


def revision_counts(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count revisions and observations per series, with zeros for catalog entries never loaded."""
    ledger_counts = ledger.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("revisions"), F.count_distinct("date").alias("observations")
    )
    catalog_counts = catalog.groupBy(*SERIES_KEY).agg(F.count("*").alias("codes"))
    return ledger_counts.join(catalog_counts, SERIES_KEY, "full").select(
        *SERIES_KEY,
        F.zeroifnull("revisions").alias("revision_count"),
        F.zeroifnull("observations").alias("observation_count"),
        F.isnotnull("codes").alias("in_catalog"),
    )


def series_freshness(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each catalog series' date range, months behind its source and median release delay."""
    series_stats = (
        ledger.groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("created_at").alias("released_at"),
            F.max("created_at").alias("loaded_at"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.median(F.datediff(utc_date("released_at"), "date")).alias(
                "median_delay_days"
            ),
        )
    )
    # Use a map lookup to avoid skew: joining on source would send half the rows to one task.
    latest_month_by_source = (
        ledger.groupBy("source")
        .agg(F.max("date").alias("date"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("source", month_number("date"))))
        )
        .scalar()
    )
    months_behind = F.try_element_at(latest_month_by_source, "source") - month_number(
        "last_date"
    )
    catalog_series = catalog.select(*SERIES_KEY).distinct()
    return catalog_series.join(series_stats, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "first_date",
        "last_date",
        "last_loaded_at",
        months_behind.alias("months_behind"),
        "median_delay_days",
    )


def audit_ledger(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per ledger revision and failed data quality check."""
    entries = catalog.select(
        *SOURCE_SERIES_KEY, F.struct("normalized_series", "category").alias("entry")
    )
    expected_labels = F.struct(
        *(F.lit(label).alias(name) for name, label in STANDARD_LABELS.items())
    )
    checks = {
        "date_parts": (F.col("year") != F.year("date"))
        | (F.col("month") != F.month("date")),
        "mid_month": F.dayofmonth("date") != 1,
        "not_positive": F.col("value") <= 0,
        "odd_labels": F.struct(*STANDARD_LABELS) != expected_labels,
        "unmapped_code": F.isnull("entry"),
        "catalog_mismatch": F.struct("normalized_series", "category") != F.col("entry"),
    }
    findings = F.array(*(F.when(failed, name) for name, failed in checks.items()))
    violations = (
        skew_aware_join(
            ledger, entries, SOURCE_SERIES_KEY, spread_by=["id"], how="left"
        )
        .select("id", F.explode(findings).alias("finding"), *OBSERVATION_KEY)
        .filter(F.isnotnull("finding"))
    )
    return flag_latest(violations, ledger)


def control_totals(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute row counts and the sum of current values per source, for comparing loads."""
    ledger_totals = (
        summarize_releases(ledger)
        .groupBy("source")
        .agg(
            F.sum("versions").alias("ledger_rows"),
            F.count("*").alias("observations"),
            F.sum("last_value").cast("decimal(28,4)").alias("latest_value_sum"),
        )
    )
    archive_totals = archive.groupBy("source").agg(F.count("*").alias("archive_rows"))
    return archive_totals.join(ledger_totals, "source", "full")


def reconcile(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the revisions present only in the archive or only in the ledger.

    A ledger revision is marked ``folded`` rather than missing if an archived event matches it to
    four decimal places, because the archive deduplicates at that precision.
    """
    columns = ["record_hash", *SOURCE_SERIES_KEY, "normalized_series", "date", "value"]
    replayed = checkpoint(parse_archived_events(archive).select(*columns).distinct())
    archive_only = replayed.join(ledger, "record_hash", "left_anti")
    archive_keys = replayed.select(
        *ARCHIVE_KEY, F.lit("folded").alias("status")
    ).distinct()
    unmatched = ledger.select(*columns).join(replayed, "record_hash", "left_anti")
    return (
        archive_only.withColumn("status", F.lit("archive_only"))
        .unionByName(
            unmatched.join(archive_keys, ARCHIVE_KEY, "left").fillna(
                {"status": "ledger_only"}
            )
        )
        .select(
            "record_hash", "status", *SOURCE_SERIES_KEY, "normalized_series", "date"
        )
        .dropDuplicates(["record_hash"])
    )


def payload_field_profile(archive: DataFrame) -> DataFrame:
    """Profile top-level fields by source and JSON type, with counts and first/last seen times."""
    entry = F.col("entry")
    return (
        repartition_small_scan(archive)
        .select("*", evaluate_once(parsed=parse_fields(F.col("raw_payload_json"))))
        .withColumn("entry", F.explode(extract_field_entries(F.col("parsed"))))
        .withColumns({"field_name": field_name(entry), "json_type": json_type(entry)})
        .groupBy("source", "field_name", "json_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def jump_outliers(metrics: DataFrame) -> DataFrame:
    """Return monthly changes whose per-series modified z-score is beyond ``OUTLIER_THRESHOLD``."""
    series_window = Window.partitionBy(*SERIES_KEY)
    # Scale by 10,000 so the changes and their medians are exactly representable as doubles.
    scaled_change = (F.col("pct_change_1m") * 10_000).cast("double")
    z_score = F.try_divide(
        F.col("distance") * round(MAD_SCALE * 10_000), F.col("mad") * 10_000
    )
    return (
        metrics.filter(F.isnotnull("pct_change_1m"))
        .withColumn(
            "distance", scaled_change - F.median(scaled_change).over(series_window)
        )
        .withColumns(
            {
                "mad": F.median(F.abs("distance")).over(series_window),
                "changes": F.count("*").over(series_window),
            }
        )
        .filter(
            (F.col("changes") >= MIN_CHANGES) & (F.abs(z_score) > OUTLIER_THRESHOLD)
        )
        .select(*OBSERVATION_KEY, "pct_change_1m", z_score.alias("robust_z"))
    )
