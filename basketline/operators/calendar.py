"""Monthly time series operators: gaps, calendar-based changes, roll-ups, episodes and seasonality.

A *level* is a current value that is positive and dated the first of a month. Zeros, negative values
and mid-month dates remain in the ledger and the metrics, but are excluded from these analyses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketline.functions.dates import month_number, month_start
from basketline.functions.numbers import exact_mean, percent_change
from basketline.operators.revisions import current_values
from basketline.schemas import LEVEL_TYPE, OBSERVATION_KEY, SERIES_KEY

HIGH_INFLATION_THRESHOLD = 5
MIN_EPISODE_MONTHS = 3


def monthly_window() -> WindowSpec:
    """Return a per-series window ordered by ``month_no``, so range frames count calendar months."""
    return Window.partitionBy(*SERIES_KEY).orderBy("month_no")


def filter_valid_levels(values: DataFrame) -> DataFrame:
    """Keep positive values dated the first of a month, and add ``month_no``."""
    valid = values.filter((F.col("value") > 0) & (F.dayofmonth("date") == 1))
    return valid.withColumn("month_no", month_number("date"))


def current_levels(ledger: DataFrame) -> DataFrame:
    """Return current values that are valid levels, without falling back to earlier revisions."""
    return filter_valid_levels(current_values(ledger))


def lag_months(months: int, column: Column | str = "value") -> Column:
    """Lag ``column`` by ``months`` calendar months per series; null if that month is missing."""
    return F.max(column).over(monthly_window().rangeBetween(-months, -months))


def monthly_changes(levels: DataFrame, clip: float | None = None) -> DataFrame:
    """Compute the month-over-month percent ``change``, optionally clipped to ``[-clip, clip]``."""
    level = F.col("value").cast("double")
    is_consecutive = F.lag("month_no").over(monthly_window()) == F.col("month_no") - 1
    change = F.when(
        is_consecutive, (level / F.lag(level).over(monthly_window()) - 1) * 100
    )
    changes = levels.withColumn("change", change).filter(F.isnotnull("change"))
    if clip is None:
        return changes
    return changes.withColumn(
        "change", F.greatest(F.least("change", F.lit(clip)), F.lit(-clip))
    )


def series_gaps(ledger: DataFrame) -> DataFrame:
    """Find the ranges of months with no ledger rows between each series' first and last month."""
    months = ledger.select(
        *SERIES_KEY, month_number("date").alias("month_no")
    ).distinct()
    month = F.col("month_no")
    prev_month = F.col("before")
    return (
        months.withColumn("before", F.lag(month).over(monthly_window()))
        .filter(month - prev_month > 1)
        .select(
            *SERIES_KEY,
            month_start(prev_month + 1).alias("gap_start"),
            month_start(month - 1).alias("gap_end"),
            (month - prev_month - 1).alias("missing_months"),
        )
    )


def calendar_metrics(values: DataFrame) -> DataFrame:
    """Compute calendar-based ``mom``, ``yoy`` and ``avg_3m``; flag where row-based YoY differs."""
    twelve_rows_back = F.lag("value", 12).over(
        Window.partitionBy(*SERIES_KEY).orderBy("date")
    )
    value = F.col("value")
    return (
        filter_valid_levels(
            values.withColumn("by_rows", percent_change(value, twelve_rows_back))
        )
        .select(
            *OBSERVATION_KEY,
            percent_change(value, lag_months(1)).alias("mom"),
            percent_change(value, lag_months(12)).alias("yoy"),
            F.avg(value)
            .over(monthly_window().rangeBetween(-2, 0))
            .cast(LEVEL_TYPE)
            .alias("avg_3m"),
            "by_rows",
        )
        .withColumn("differs_from_row_lag", ~F.col("yoy").eqNullSafe(F.col("by_rows")))
        .drop("by_rows")
    )


def base_effects(levels: DataFrame) -> DataFrame:
    """Split the monthly change in YoY inflation into base and price effects, in percentage points.

    ``base_effect`` is the change that would occur with constant prices, as the month a year ago
    drops out of the comparison. ``price_effect`` is the remainder, so the two sum to ``yoy_move``.
    """
    value = F.col("value")
    last_month = lag_months(1)
    year_ago = lag_months(12)
    rates = levels.select(
        *OBSERVATION_KEY,
        percent_change(value, year_ago).alias("yoy"),
        percent_change(last_month, year_ago).alias("if_unchanged"),
        percent_change(last_month, lag_months(13)).alias("yoy_before"),
    )
    return rates.dropna().selectExpr(
        *OBSERVATION_KEY,
        "yoy",
        "yoy - yoy_before AS yoy_move",
        "if_unchanged - yoy_before AS base_effect",
        "yoy - if_unchanged AS price_effect",
    )


def fill_gaps(levels: DataFrame) -> DataFrame:
    """Fill missing months between each series' first and last level by linear interpolation."""
    level = F.col("value").cast("double")
    step = F.col("step")
    span = F.col("span")
    segments = levels.withColumns(
        {
            "span": F.coalesce(
                F.lead("month_no").over(monthly_window()) - F.col("month_no"), F.lit(1)
            ),
            "rise": F.zeroifnull(F.lead(level).over(monthly_window()) - level),
        }
    )
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        *SERIES_KEY,
        F.add_months("date", step).alias("date"),
        (level + F.col("rise") * step / span).alias("value"),
        (step > 0).alias("imputed"),
    )


def period_averages(levels: DataFrame) -> DataFrame:
    """Compute quarterly and annual means, with the YoY change where both periods are complete."""
    quarter_or_year = F.explode(F.array(F.quarter("date"), F.lit(None)))
    periods = (
        levels.repartition(*SERIES_KEY)
        .select(
            *SERIES_KEY,
            "value",
            F.year("date").alias("year"),
            quarter_or_year.alias("quarter"),
        )
        .groupBy(*SERIES_KEY, "year", "quarter")
        .agg(
            F.count("*").cast("int").alias("months"),
            exact_mean("value").alias("avg_value"),
            F.sum("value").cast("decimal(14,4)").alias("total"),
        )
    )
    # Complete periods have equal month counts, so totals and means have the same percent change.
    total = F.when(F.expr("months = if(quarter IS NULL, 12, 3)"), F.col("total"))
    prev_year_window = (
        Window.partitionBy(*SERIES_KEY, "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    return periods.select(
        *SERIES_KEY,
        F.concat_ws(
            "-Q", F.lpad(F.col("year").cast("string"), 4, "0"), "quarter"
        ).alias("period"),
        "months",
        "avg_value",
        percent_change(total, F.max(total).over(prev_year_window)).alias(
            "pct_change_yoy"
        ),
    )


def inflation_episodes(
    metrics: DataFrame,
    threshold: float = HIGH_INFLATION_THRESHOLD,
    min_months: int = MIN_EPISODE_MONTHS,
) -> DataFrame:
    """Find runs of consecutive calendar months with YoY inflation of at least ``threshold``."""
    high_inflation = metrics.filter(
        (F.dayofmonth("date") == 1) & (F.col("pct_change_12m") >= threshold)
    )
    # Gaps and islands: month number minus row number is constant within a run.
    run_id = F.col("month_no") - F.row_number().over(monthly_window())
    return (
        high_inflation.withColumn("month_no", month_number("date"))
        .withColumn("run", run_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("months"),
            F.max("pct_change_12m").alias("peak_yoy"),
            F.max_by("date", F.struct("pct_change_12m", "date")).alias("peak_date"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def seasonal_adjust(levels: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition with a centred 12-month moving average trend."""
    level = F.col("level")
    trend_window = monthly_window().rangeBetween(-6, 6)
    endpoint_sum = F.first(level).over(trend_window) + F.last(level).over(trend_window)
    trend = F.when(
        F.count("*").over(trend_window) == 13,
        (F.sum(level).over(trend_window) - endpoint_sum / 2) / 12,
    )

    season_window = Window.partitionBy(*SERIES_KEY, F.month("date"))
    series_window = Window.partitionBy(*SERIES_KEY)
    deduplicated_factor = F.when(F.col("opens_season"), F.col("raw_factor"))
    factor = F.when(
        F.count(deduplicated_factor).over(series_window) == 12,
        F.col("raw_factor") / F.avg(deduplicated_factor).over(series_window),
    )
    return (
        levels.withColumn("level", F.col("value").cast("double"))
        .withColumn("trend", trend)
        .withColumns(
            {
                "raw_factor": F.avg(level / F.col("trend")).over(season_window),
                "opens_season": F.col("date") == F.min("date").over(season_window),
            }
        )
        .withColumn("seasonal_factor", factor)
        .selectExpr(
            *OBSERVATION_KEY,
            "trend",
            "seasonal_factor",
            "level / seasonal_factor AS adjusted",
        )
    )


def inflation_momentum(levels: DataFrame) -> DataFrame:
    """Compute annualized, seasonally adjusted inflation over the last 3, 6 and 12 months.

    The shorter-term rates show turning points months before the 12-month rate. Series that are too
    short to adjust are excluded.
    """
    adjusted = seasonal_adjust(levels).filter(F.isnotnull("adjusted"))

    def annualize(months: int) -> Column:
        growth = F.col("adjusted") / lag_months(months, "adjusted")
        return ((F.pow(growth, 12 / months) - 1) * 100).alias(f"annualized_{months}m")

    with_month_no = adjusted.withColumn("month_no", month_number("date"))
    return with_month_no.select(
        *OBSERVATION_KEY, annualize(3), annualize(6), annualize(12)
    )
