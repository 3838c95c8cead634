"""The series catalog, which maps each source's series IDs to normalized series names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline import schemas
from basketline.session import create_small_df

# US consumer price series that both sources publish: category, label, name, BLS code, IMF code.
US_SERIES = (
    ("all_items", "All items", "us_all_items_cpi", "CUSR0000SA0", "USA.CPI._T.IX.M"),
    ("education", "Education", "us_education_cpi", "CUSR0000SAE1", "USA.CPI.CP10.IX.M"),
    (
        "communication",
        "Communication",
        "us_communication_cpi",
        "CUSR0000SAE2",
        "USA.CPI.CP08.IX.M",
    ),
    (
        "medical_care",
        "Medical care",
        "us_medical_care_cpi",
        "CUSR0000SAM",
        "USA.CPI.CP06.IX.M",
    ),
    (
        "recreation",
        "Recreation",
        "us_recreation_cpi",
        "CUSR0000SAR",
        "USA.CPI.CP09.IX.M",
    ),
    (
        "transportation",
        "Transportation",
        "us_transportation_cpi",
        "CUSR0000SAT",
        "USA.CPI.CP07.IX.M",
    ),
)


def default_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalog from ``US_SERIES``, with one row per source and series ID."""
    rows = [
        (source, series_id, category, label, series_name)
        for category, label, series_name, *series_ids in US_SERIES
        for source, series_id in zip(schemas.SOURCES, series_ids)
    ]
    return create_small_df(spark, rows, schemas.CATALOG_SCHEMA)


class CatalogError(ValueError):
    """Raised for incomplete or duplicate catalog entries, which would drop or duplicate events."""


def read_catalog(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the catalog from Parquet or a CSV with a header; use the default if ``path`` is None.

    Each source and series ID must have exactly one row, with no null fields.
    """
    if path is None:
        return default_catalog(spark)
    reader = spark.read.schema(schemas.CATALOG_SCHEMA)
    if path.endswith(".csv"):
        catalog_df = reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    else:
        catalog_df = reader.parquet(path)
    has_null = " OR ".join(f"{name} IS NULL" for name in catalog_df.columns)
    checks_df = catalog_df.groupBy(*schemas.SOURCE_SERIES_KEY).agg(
        F.expr(f"count(*) > 1 OR any({has_null}) AS faulty")
    )
    for source, series_id, _ in checks_df.filter("faulty").take(1):
        raise CatalogError(
            f"{path} has a repeated or incomplete entry for {source} {series_id}."
        )
    return catalog_df
