"""Nowcast the lagging source's monthly change as soon as the leading source publishes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.dates import month_number
from basketline.models.linear import fit_robustly
from basketline.operators.comparison import pivot_by_source
from basketline.session import checkpoint

TRAINING_END = date(2023, 1, 1)
# Larger percentage changes are treated as data errors or rebasing and excluded from training.
MAX_PCT_CHANGE = 10.0
GAP_MONTHS = 6


def _null_if_outlier(pct_change: Column) -> Column:
    return F.when(F.abs(pct_change) <= MAX_PCT_CHANGE, pct_change)


def nowcast_second_source(
    levels: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the predicted and actual IMF change for each BLS change from ``training_end`` onward.

    The model is trained on earlier dates and corrects the BLS change using two features: the change
    itself and the previous month's deviation of the IMF/BLS log ratio from its trailing mean.
    """
    series_window = Window.partitionBy("normalized_series").orderBy("month_no")

    def lag_one_month(column: Column) -> Column:
        return F.max(column).over(series_window.rangeBetween(-1, -1))

    bls_level = F.col("bls_level").cast("double")
    imf_level = F.col("imf_level").cast("double")
    log_ratio = 100 * F.log(imf_level / bls_level)
    ratio_deviation = lag_one_month(log_ratio) - F.avg(log_ratio).over(
        series_window.rangeBetween(-GAP_MONTHS, -1)
    )
    monthly_changes = checkpoint(
        pivot_by_source(levels.repartition("normalized_series"), "value", "level")
        .withColumn("month_no", month_number("date"))
        .select(
            "normalized_series",
            "date",
            ((bls_level / lag_one_month(bls_level) - 1) * 100).alias("bls_change"),
            ((imf_level / lag_one_month(imf_level) - 1) * 100).alias("imf_change"),
            ratio_deviation.alias("stray"),
            F.count(imf_level)
            .over(Window.partitionBy("normalized_series"))
            .alias("imf_levels"),
        )
        .filter("bls_change IS NOT NULL AND imf_levels > 0")
    )
    valid_bls_change = _null_if_outlier(F.col("bls_change"))
    correction = fit_robustly(
        monthly_changes.filter(F.col("date") < training_end),
        label=_null_if_outlier(F.col("imf_change")) - valid_bls_change,
        features=[
            F.zeroifnull(valid_bls_change),
            F.zeroifnull(F.tanh(_null_if_outlier(F.col("stray")))),
        ],
    )
    return monthly_changes.filter(F.col("date") >= training_end).select(
        "normalized_series",
        "date",
        "bls_change",
        "imf_change",
        (F.zeroifnull(valid_bls_change) + correction).alias("predicted_change"),
    )
