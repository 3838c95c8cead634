"""Twelve-month forecasts using a log-scale random walk with drift and seasonality.

Parameters are estimated with backward-looking windows over each series, so all forecast origins
are fitted in one pass without leaking future data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.operators.calendar import monthly_window, lag_months
from basketline.schemas import SERIES_KEY

HORIZON = 12
WARM_UP_OBSERVATIONS = 35
# Larger monthly log changes are treated as decimal-point errors or rebasing, not inflation.
MAX_MONTHLY_LOG_CHANGE = 0.1
# Weight of the trailing 12 months in the drift; the full history gets the remainder.
RECENT_WEIGHT = 0.3
# 90th percentile of Student's t (df=4), since the variance is estimated from only a few years.
INTERVAL_MULTIPLIER = 1.533
MIN_SPREAD = 1e-6


def _estimate_parameters(levels: DataFrame) -> DataFrame:
    """Add point-in-time estimates of the log-scale model parameters to each row.

    ``step`` is the per-month change since the previous level, or null for outliers. ``drift`` is
    the expected step and ``seasons`` the mean step per calendar month. ``noise`` is the variance of
    a step around its seasonal mean, and ``miss`` the MSE of earlier twelve-month forecasts.
    """
    expanding_window = monthly_window().rowsBetween(Window.unboundedPreceding, 0)
    trailing_year_window = monthly_window().rangeBetween(-11, 0)
    jump = F.col("jump")
    gap = F.col("gap")
    step = F.col("step")
    seasonal_means = (
        F.avg(F.expr(f"if(gap = 1 AND month_no % 12 = {month}, step, NULL)")).over(
            expanding_window
        )
        for month in range(12)
    )
    return (
        levels.withColumn("log_level", F.log("value"))
        .withColumns(
            {
                "jump": F.col("log_level") - F.lag("log_level").over(monthly_window()),
                "gap": F.col("month_no") - F.lag("month_no").over(monthly_window()),
                "ordinal": F.row_number().over(monthly_window()),
            }
        )
        .withColumn(
            "step",
            F.when(F.abs(jump) <= MAX_MONTHLY_LOG_CHANGE * F.sqrt(gap), jump / gap),
        )
        .withColumns(
            {
                "usual": F.zeroifnull(F.avg(step).over(expanding_window)),
                "recent": F.avg(step).over(trailing_year_window),
                "seasons": F.array(*seasonal_means),
                "step_variance": F.var_pop(step).over(expanding_window),
                "earlier_jump": F.lag(jump).over(monthly_window()),
            }
        )
        .withColumn(
            "drift", F.expr(f"usual + {RECENT_WEIGHT} * zeroifnull(recent - usual)")
        )
        .withColumns(
            {
                "surprise": step - lag_months(12, "step"),
                "year_miss": 12 * (F.col("recent") - lag_months(12, "drift")),
            }
        )
        .withColumns(
            {
                "noise": F.avg(F.expr("surprise * surprise / 2")).over(
                    expanding_window
                ),
                "miss": F.avg(
                    F.expr("if(ordinal > 24, year_miss * year_miss, NULL)")
                ).over(expanding_window),
            }
        )
    )


def _corrected_origin_level() -> Column:
    """Return the origin's log level, undoing a new power-of-ten jump (a decimal-point error)."""
    ln_10 = math.log(10)
    decimal_shift = F.round(F.col("jump") / ln_10) * ln_10
    is_new_jump = F.abs(F.col("jump") + F.col("earlier_jump")) > MAX_MONTHLY_LOG_CHANGE
    is_decimal_error = (
        F.abs(F.col("jump") - decimal_shift) <= MAX_MONTHLY_LOG_CHANGE
    ) & is_new_jump
    return F.col("log_level") - F.when(is_decimal_error, decimal_shift).otherwise(0)


def forecast_index(levels: DataFrame) -> DataFrame:
    """Forecast from each series' latest observation and every twelfth observation before it.

    The 80% prediction interval widens from the series' monthly noise to its historical
    twelve-month forecast error. ``actual`` is the observed level on the target date, if available.
    """
    series_window = monthly_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    actuals = F.collect_list(F.struct("date", "value")).over(
        monthly_window().rangeBetween(1, HORIZON)
    )
    origins = (
        _estimate_parameters(levels)
        .withColumns(
            {"level_count": F.count("*").over(series_window), "outcomes": actuals}
        )
        .filter(
            f"ordinal > {WARM_UP_OBSERVATIONS} AND (level_count - ordinal) % {HORIZON} = 0"
        )
    )
    # Cumulative seasonal effects over the horizon, adjusted below to net to zero over a year.
    seasonal_path = F.expr(
        f"transform(sequence(1, {HORIZON}), ahead -> aggregate(sequence(1, ahead), 0D,"
        " (total, k) -> total + zeroifnull(seasons[(month_no + k) % 12] - usual)))"
    )
    months_ahead = F.col("ahead")
    year_frac = F.col("ahead") / 12
    log_forecast = (
        _corrected_origin_level()
        + months_ahead * F.col("drift")
        + F.col("season")
        - year_frac * F.col("path")[11]
    )
    noise = F.coalesce("noise", "step_variance", F.lit(0.0))
    variance = (
        noise * months_ahead * (1 - year_frac)
        + F.greatest("miss", 12 * noise) * year_frac * year_frac
    )
    half_width = INTERVAL_MULTIPLIER * F.sqrt(variance) + MIN_SPREAD
    target_date = F.add_months("date", months_ahead)
    return (
        origins.withColumn("path", seasonal_path)
        .select("*", F.posexplode("path").alias("ahead", "season"))
        .withColumn("ahead", months_ahead + 1)
        .select(
            *SERIES_KEY,
            F.col("date").alias("origin"),
            target_date.alias("date"),
            F.try_element_at(F.map_from_entries("outcomes"), target_date).alias(
                "actual"
            ),
            F.exp(log_forecast).alias("forecast"),
            F.exp(log_forecast - half_width).alias("lower_bound"),
            F.exp(log_forecast + half_width).alias("upper_bound"),
        )
    )
