"""Reports and chart datasets, each computed for all series in a single query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketline.functions.numbers import exact_mean
from basketline.operators.metrics import filter_has_yearly_change
from basketline.operators.skew import fits_broadcast, top_per_group
from basketline.schemas import METRIC_COLUMNS, SERIES_KEY

TOP_PERIODS = 10
MONTH_COLUMNS = [f"m{month:02d}" for month in range(1, 13)]


def supported(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose series is in the catalog under any source."""
    names = catalog.select("normalized_series")
    # Deduplicate when too large to broadcast, so a series with many codes is shuffled only once.
    return df.join(
        names if fits_broadcast(names) else names.distinct(), names.columns, "semi"
    )


def source_summary(values: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of current values per series and source."""
    return values.groupBy("normalized_series", "source").agg(
        F.count("*").alias("record_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        exact_mean("value").alias("avg_value"),
    )


def rank_periods(metrics: DataFrame) -> DataFrame:
    """Rank each series' periods by descending yearly inflation, across all sources."""
    rank_window = Window.partitionBy("normalized_series").orderBy(
        F.desc("pct_change_12m"), F.desc("date"), "source"
    )
    rank = F.row_number().over(rank_window).alias("rank_12m")
    return filter_has_yearly_change(metrics).select(
        "normalized_series", rank, "source", "date", *METRIC_COLUMNS
    )


def top_periods(metrics: DataFrame, count: int = TOP_PERIODS) -> DataFrame:
    """Return the top ``count`` rows of ``rank_periods`` per series. Ties never add extra rows."""
    return rank_periods(metrics).filter(F.col("rank_12m") <= count)


def _build_chart_dataset(
    df: DataFrame, chart: str, value_col: str, window: WindowSpec
) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        "normalized_series",
        "source",
        "date",
        F.col(value_col).alias("point"),
        F.row_number().over(window).cast("bigint").alias("position"),
    )


def index_chart(values: DataFrame) -> DataFrame:
    """Build line chart data for the index level over time, per series and source."""
    return _build_chart_dataset(
        values, "index", "value", Window.partitionBy(*SERIES_KEY).orderBy("date")
    )


def yoy_chart(metrics: DataFrame) -> DataFrame:
    """Build line chart data for yearly inflation over time, per series and source."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    return _build_chart_dataset(
        filter_has_yearly_change(metrics), "yoy", "pct_change_12m", date_window
    )


def top_chart(metrics: DataFrame) -> DataFrame:
    """Build labelled bar chart data for each series' top periods, by ascending yearly inflation."""
    ascending_window = Window.partitionBy("normalized_series").orderBy(
        "pct_change_12m", "date", "source"
    )
    label = F.concat_ws(" | ", F.date_format("date", "yyyy-MM"), F.upper("source"))
    bars = _build_chart_dataset(
        top_periods(metrics), "top", "pct_change_12m", ascending_window
    )
    return bars.withColumn("bar_label", label)


def chart_datasets(metrics: DataFrame) -> DataFrame:
    """Union the three chart datasets, identified by the ``chart`` column.

    Line chart rows are range-partitioned by series before numbering, so they can be written
    without another shuffle.
    """
    partitioned = metrics.repartitionByRange("normalized_series")
    line_charts = index_chart(partitioned).unionByName(yoy_chart(partitioned))
    return line_charts.unionByName(top_chart(metrics), allowMissingColumns=True)


def pivot_by_month(values: DataFrame) -> DataFrame:
    """Pivot current first-of-month values to one row per series and year, one column per month."""
    month_aggs = (
        F.expr(f"max(value) FILTER (WHERE month(date) = {month}) AS {name}")
        for month, name in enumerate(MONTH_COLUMNS, start=1)
    )
    monthly = values.filter(F.dayofmonth("date") == 1)
    return monthly.groupBy(*SERIES_KEY, F.year("date").alias("year")).agg(*month_aggs)


def top_movers(metrics: DataFrame, count: int = 10) -> DataFrame:
    """Return the series with the highest and lowest yearly inflation per source and date."""
    directions = F.explode(F.array(F.lit("highest"), F.lit("lowest")))
    change = F.col("pct_change_12m")
    candidates = (
        filter_has_yearly_change(metrics)
        .withColumn("direction", directions)
        .withColumn(
            "score", F.when(F.col("direction") == "highest", -change).otherwise(change)
        )
    )
    group_keys = ["date", "source", "direction"]
    ranked = top_per_group(
        candidates, group_keys, ["score", "normalized_series"], count, "position"
    )
    return ranked.select(
        "source", "date", "direction", "position", "normalized_series", "pct_change_12m"
    )
