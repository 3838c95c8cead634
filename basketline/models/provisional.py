"""Predict which first releases will be revised within 60 days."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from basketline.models.linear import fit_probability
from basketline.operators.skew import top_per_group
from basketline.schemas import LONG_SOURCE, OBSERVATION_KEY, SERIES_KEY
from basketline.session import checkpoint

TRAINING_END = datetime(2023, 1, 1, tzinfo=timezone.utc)
REVISION_WINDOW_MICROS = 60 * MICROS_PER_DAY
# Prior pseudo-counts: a series with no history gets a revision rate of one in eight.
PRIOR_REVISED, PRIOR_KEPT = 1, 7
BACKFILL_DAYS = 150


def _label_first_releases(ledger: DataFrame) -> DataFrame:
    """Return first releases, flagging those revised within ``REVISION_WINDOW_MICROS``."""
    partition_cols = ["date", *SERIES_KEY]
    order_cols = ["created_at", "id"]
    release_micros = F.unix_micros("created_at")
    next_release_micros = F.lead(release_micros).over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return (
        top_per_group(ledger, partition_cols, order_cols, 2, "revision_no")
        .withColumns(
            {
                "released": release_micros,
                "soon": F.coalesce(
                    next_release_micros - release_micros <= REVISION_WINDOW_MICROS,
                    F.lit(False),
                ),
            }
        )
        .filter("revision_no = 1")
        .select(*OBSERVATION_KEY, "source_series_id", "value", "released", "soon")
    )


def predict_revisions(
    ledger: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the 60-day revision ``probability`` of first releases from ``training_end`` onward.

    ``revised`` is the actual outcome, or null until 60 days have elapsed. Features come from the
    first release and its series' revision history. To avoid leakage, that history only includes
    outcomes that were final both at release time and before ``training_end``.
    """
    cutoff_micros = round(training_end.timestamp() * MICROS_PER_SECOND)
    release_micros = F.col("released")
    label = F.when(
        release_micros + REVISION_WINDOW_MICROS < cutoff_micros, F.col("soon")
    )
    history_window = Window.partitionBy(*SERIES_KEY).orderBy(release_micros)
    history_window = history_window.rangeBetween(
        Window.unboundedPreceding, -REVISION_WINDOW_MICROS
    )
    revision_odds = (F.count_if(label).over(history_window) + PRIOR_REVISED) / (
        F.count_if(~label).over(history_window) + PRIOR_KEPT
    )
    releases = checkpoint(
        _label_first_releases(ledger).withColumn("record", F.log(revision_odds))
    )

    released_at = F.timestamp_micros(release_micros)
    is_long_source = F.col("source") == LONG_SOURCE
    features = [
        F.col("record"),
        is_long_source,
        # The third letter of a BLS code is S if the series is seasonally adjusted.
        is_long_source & (F.substring("source_series_id", 3, 1) == "S"),
        F.col("value") <= 0,
        F.datediff(utc_date(released_at), "date") > BACKFILL_DAYS,
        *(F.expr(f"month(date) = {month}") for month in range(1, 12)),
    ]
    latest_micros = ledger.agg(F.unix_micros(F.max("created_at"))).scalar()
    return releases.filter(release_micros >= cutoff_micros).select(
        *OBSERVATION_KEY,
        released_at.alias("released_at"),
        F.when(
            release_micros + REVISION_WINDOW_MICROS <= latest_micros, F.col("soon")
        ).alias("revised"),
        fit_probability(releases, label, features).alias("probability"),
    )
