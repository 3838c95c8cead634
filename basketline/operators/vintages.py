"""Point-in-time views of the ledger and revision analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.dates import utc_date
from basketline.functions.numbers import exact_mean, percent_change
from basketline.operators.metrics import with_metrics
from basketline.operators.revisions import load_order
from basketline.operators.skew import with_sequence_columns, skew_aware_join
from basketline.schemas import LEVEL_DIFFERENCE_TYPE, OBSERVATION_KEY, SERIES_KEY
from basketline.session import checkpoint


def summarize_releases(ledger: DataFrame) -> DataFrame:
    """Return each observation's first and last values, their timestamps and its version count."""
    return ledger.groupBy(*OBSERVATION_KEY).agg(
        F.min("created_at").alias("released_at"),
        F.max("created_at").alias("settled_at"),
        F.min_by("value", load_order()).alias("first_value"),
        F.max_by("value", load_order()).alias("last_value"),
        F.count("*").alias("versions"),
    )


def revision_history(ledger: DataFrame) -> DataFrame:
    """Return each revision with its validity interval and its change from the previous one."""
    revisions = with_sequence_columns(
        ledger.select("id", *OBSERVATION_KEY, "value", "created_at"),
        OBSERVATION_KEY,
        ["created_at", "id"],
        previous=["value"],
        following=["created_at"],
    )
    return revisions.select(
        "id",
        *OBSERVATION_KEY,
        F.col("position").alias("revision_no"),
        "value",
        (F.col("value") - F.col("previous_value")).alias("value_change"),
        F.col("created_at").alias("valid_from"),
        F.col("next_created_at").alias("valid_to"),
    )


def revision_summary(ledger: DataFrame) -> DataFrame:
    """Summarize the frequency and size of changes from first to last value, per series."""
    releases = summarize_releases(ledger).withColumn(
        "revision", F.expr("nullif(last_value - first_value, 0)")
    )
    return releases.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("observations"),
        F.count("revision").alias("revised"),
        F.max("versions").alias("max_versions"),
        exact_mean("revision", LEVEL_DIFFERENCE_TYPE).alias("mean_revision"),
        exact_mean(F.abs("revision"), LEVEL_DIFFERENCE_TYPE).alias("mean_abs_revision"),
    )


def metrics_by_vintage(ledger: DataFrame) -> DataFrame:
    """Compute the metrics as of the end of each UTC year in which data was loaded.

    The ledger is aggregated once to each observation's last value per load year. Each value is
    then carried forward through the vintages until the year it was superseded.
    """
    with_load_year = ledger.withColumn("load_year", F.year(utc_date("created_at")))
    replaced_in = F.lead("load_year").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("load_year")
    )
    vintage_values = (
        with_load_year.groupBy(*OBSERVATION_KEY, "load_year")
        .agg(F.max_by("value", load_order()).alias("value"))
        .repartition(*SERIES_KEY)
        .withColumn("replaced_in", replaced_in)
        .withColumn("vintages", with_load_year.agg(F.collect_set("load_year")).scalar())
        .withColumn("vintage_year", F.explode("vintages"))
        .filter(
            "vintage_year >= load_year AND (replaced_in IS NULL OR vintage_year < replaced_in)"
        )
        .select("vintage_year", *OBSERVATION_KEY, "value")
    )
    return with_metrics(vintage_values, [*SERIES_KEY, "vintage_year"])


def first_release_yoy(ledger: DataFrame) -> DataFrame:
    """Compute year-over-year inflation as of each first release and after all revisions.

    The prior-year base value is almost always final by the release, so a window retrieves it.
    Only bases revised after the release need an as-of lookup in the ledger.
    """
    same_day_window = Window.partitionBy(
        *SERIES_KEY, F.month("date"), F.dayofmonth("date")
    )
    prior_year_window = same_day_window.orderBy(F.year("date")).rangeBetween(-1, -1)
    releases = checkpoint(
        summarize_releases(ledger).withColumns(
            {
                "base_date": F.max("date").over(prior_year_window),
                "base_value": F.max("last_value").over(prior_year_window),
                "base_open": F.max("settled_at").over(prior_year_window)
                > F.col("released_at"),
            }
        )
    )
    lookup_keys = releases.filter("base_open").select(
        *SERIES_KEY, "base_date", "date", "released_at"
    )
    history = ledger.select(
        *SERIES_KEY, F.col("date").alias("base_date"), "value", "created_at", "id"
    )
    as_of_bases = (
        skew_aware_join(
            history, lookup_keys, [*SERIES_KEY, "base_date"], spread_by=["id"]
        )
        .filter(F.col("created_at") <= F.col("released_at"))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max_by("value", load_order()).alias("base_then"))
    )
    base_at_release = F.when(F.col("base_open"), F.col("base_then")).otherwise(
        F.col("base_value")
    )
    return releases.join(as_of_bases, OBSERVATION_KEY, "left").select(
        *OBSERVATION_KEY,
        "released_at",
        percent_change(F.col("first_value"), base_at_release).alias("first_yoy"),
        percent_change(F.col("last_value"), F.col("base_value")).alias("final_yoy"),
    )
