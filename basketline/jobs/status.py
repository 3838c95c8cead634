"""Warehouse status queries. They can run during a load and see only committed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.operators.metrics import with_metrics
from basketline.operators.revisions import load_order
from basketline.operators.skew import skew_aware_join
from basketline.schemas import DEFAULT_CATEGORY, OBSERVATION_KEY, SERIES_KEY
from basketline.sources.layout import hash_bucket, in_buckets
from basketline.sources.warehouse import Warehouse


def get_category_status(
    warehouse: Warehouse,
    catalog: DataFrame,
    category: str = DEFAULT_CATEGORY,
    series: str | None = None,
) -> DataFrame:
    """Return the per-source status of each catalog series in ``category``, or of one ``series``.

    ``record_count`` counts all revisions, and ``new_revisions`` counts those not imported.
    ``last_date`` is the date of the latest observation, reported with its current ``value`` and
    ``pct_change_12m``. The query is read-only and scans only the ledger buckets for these series.
    """
    series_filter = (
        catalog.category == category
        if series is None
        else catalog.normalized_series == series
    )
    series_keys = catalog.filter(series_filter).select(*SERIES_KEY).distinct()
    buckets = series_keys.agg(F.collect_set(hash_bucket("normalized_series"))).first()[
        0
    ]
    ledger = warehouse.ledger(in_buckets(buckets))
    last_imported_id = warehouse.last_imported_id()
    is_new = F.lit(True) if last_imported_id is None else F.col("id") > last_imported_id
    observations = (
        skew_aware_join(
            ledger, series_keys, SERIES_KEY, spread_by=["id"], how="left_semi"
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max_by("value", load_order()).alias("value"),
            F.count("*").alias("record_count"),
            F.count_if(is_new).alias("new_revisions"),
        )
    )
    count_cols = ("record_count", "new_revisions")
    series_window = Window.partitionBy(*SERIES_KEY)
    totals = {name: F.sum(name).over(series_window) for name in count_cols}
    with_totals = observations.withColumns(
        {**totals, "last_date": F.max("date").over(series_window)}
    )
    latest = with_metrics(with_totals).filter("date = last_date")
    status_cols = (*count_cols, "last_date", "value", "pct_change_12m")
    return (
        series_keys.join(latest, SERIES_KEY, "left")
        .select(*SERIES_KEY, *status_cols)
        .fillna(0, count_cols)
    )
