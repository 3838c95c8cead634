"""Expenditure-weighted basket price indexes and category contributions to inflation.

Weights change every year and are valued at the previous December's prices, so all results are
chain-linked through December. Members are joined to their own levels and aggregated before the
join to basket levels, so a basket of any size costs no more than processing its members separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.dates import month_start
from basketline.operators.skew import skew_aware_join
from basketline.schemas import SERIES_KEY
from basketline.session import checkpoint

# Categories excluded from the core index because their prices are volatile.
VOLATILE_CATEGORIES = ("groceries", "home_energy")
MEMBER_KEY = ["basket_series", "normalized_series"]


def current_members(weights: DataFrame) -> DataFrame:
    """Return the latest record per basket member and year, unless its weight is not positive."""
    latest = F.max_by(F.struct("category", "weight"), "weight_id").alias("latest")
    members = (
        weights.groupBy(*MEMBER_KEY, "year")
        .agg(latest)
        .select(*MEMBER_KEY, "year", "latest.*")
    )
    return members.filter(F.col("weight") > 0)


def _with_weight_shares(members: DataFrame, basket_key: list[str]) -> DataFrame:
    """Add the ``total`` weight per ``basket_key`` and each member's ``share`` of it."""
    members = checkpoint(members)
    totals = members.groupBy(*basket_key).agg(
        F.sum("weight").cast("double").alias("total")
    )
    joined = skew_aware_join(
        members, totals, basket_key, spread_by=["normalized_series"]
    )
    return joined.withColumn("share", F.col("weight").cast("double") / F.col("total"))


def _collect_level_histories(levels: DataFrame) -> DataFrame:
    """Collect each series into one row with a ``levels`` map keyed by month number."""
    entries = F.collect_list(F.struct("month_no", F.col("value").cast("double")))
    return levels.groupBy(*SERIES_KEY).agg(F.map_from_entries(entries).alias("levels"))


def _explode_member_months(members: DataFrame, histories: DataFrame) -> DataFrame:
    """Join members to each source's ``levels`` and explode each year to a row per ``month_no``."""
    joined = skew_aware_join(
        checkpoint(members), histories, ["normalized_series"], ["basket_series", "year"]
    )
    january = F.col("year").cast("bigint") * 12
    return joined.withColumn("month_no", F.explode(F.sequence(january, january + 11)))


def _lagged_level(months_back: int = 0) -> Column:
    return F.try_element_at("levels", F.col("month_no") - months_back)


def _december_level(years_back: int) -> Column:
    return F.try_element_at("levels", _december_month_no(years_back))


def _december_month_no(years_back: int) -> Column:
    return F.col("month_no") - F.col("month_no") % 12 + 11 - 12 * years_back


def category_contributions(levels: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each category's contribution to its basket's YoY inflation, in percentage points.

    The twelve months are split at the previous December. A member's price change since then uses
    this year's weight, and its change up to then uses last year's. Members missing a required
    level or weight are excluded, so contributions may not sum to ``all_items_yoy``.
    """
    histories = checkpoint(_collect_level_histories(levels))
    by_year = Window.partitionBy(*MEMBER_KEY).orderBy(F.col("year").cast("bigint"))
    members = _with_weight_shares(current_members(weights), ["basket_series", "year"])
    members = members.withColumn(
        "last_share", F.max("share").over(by_year.rangeBetween(-1, -1))
    )
    change_since_dec = (
        F.col("share") * (_lagged_level() - _december_level(1)) / _december_level(1)
    )
    change_until_dec = (
        F.col("last_share")
        * (_december_level(1) - _lagged_level(12))
        / _december_level(2)
    )
    category_totals = (
        _explode_member_months(members, histories)
        .withColumns({"since": change_since_dec, "until": change_until_dec})
        .filter("since IS NOT NULL AND until IS NOT NULL")
        .groupBy("source", "basket_series", "category", "month_no")
        .agg(
            F.count("*").alias("series_count"),
            *(F.sum(n).alias(n) for n in ("since", "until")),
        )
    )
    baskets = histories.withColumnRenamed("normalized_series", "basket_series")
    index_points = F.col("since") * _december_level(1) + F.col(
        "until"
    ) * _december_level(2)
    return (
        category_totals.join(baskets, ["source", "basket_series"])
        .select(
            "source",
            "basket_series",
            "category",
            month_start(F.col("month_no")).alias("date"),
            "series_count",
            (100 * index_points / _lagged_level(12)).alias("contribution"),
            (100 * (_lagged_level() / _lagged_level(12) - 1)).alias("all_items_yoy"),
        )
        .filter(F.isnotnull("contribution"))
    )


def weighted_basket_index(levels: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each basket's ``headline`` and ``core`` index, chain-linked every December.

    A month's link is the weighted mean of member levels relative to the previous December, over
    the members that have both levels; ``coverage`` is their share of the total weight. If a
    December has no link, a new chain starts at 100 with that December as its ``base_date``.
    """
    is_volatile = F.col("category").isin(*VOLATILE_CATEGORIES)
    scopes = F.when(is_volatile, F.lit(["headline"])).otherwise(
        F.lit(["headline", "core"])
    )
    members = current_members(weights).withColumn("scope", F.explode(scopes))
    covered_weight = F.sum("weight").cast("double")
    links = (
        _explode_member_months(
            _with_weight_shares(members, ["basket_series", "scope", "year"]),
            _collect_level_histories(levels),
        )
        .withColumn("relative", _lagged_level() / _december_level(1))
        .filter(F.isnotnull("relative"))
        .groupBy("source", "basket_series", "scope", "month_no")
        .agg(
            F.count("*").alias("series_count"),
            (covered_weight / F.max("total")).alias("coverage"),
            (F.sum(F.col("weight") * F.col("relative")) / covered_weight).alias("link"),
        )
    )
    return _chain_link_index(links, ["source", "basket_series", "scope"])


def _chain_link_index(links: DataFrame, index_key: list[str]) -> DataFrame:
    month, base = F.col("month_no"), F.col("base")
    index_window = Window.partitionBy(*index_key).orderBy(month)
    continues_chain = F.coalesce(
        F.lag(month).over(index_window) >= _december_month_no(1), F.lit(False)
    )
    chain_window = Window.partitionBy(*index_key, base).orderBy(month)
    december_product = F.product(F.when(month % 12 == 11, F.col("link")))
    chain_factor = december_product.over(
        chain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    year_ago = F.when(month - 12 == base, 100.0).otherwise(
        F.max("index_value").over(chain_window.rangeBetween(-12, -12))
    )
    return (
        links.withColumn("base", F.when(~continues_chain, _december_month_no(1)))
        .withColumn("base", F.max(base).over(index_window))
        .withColumn(
            "index_value", 100 * F.coalesce(chain_factor, F.lit(1.0)) * F.col("link")
        )
        .select(
            *index_key,
            month_start(month).alias("date"),
            "series_count",
            "coverage",
            month_start(base).alias("base_date"),
            "index_value",
            (100 * (F.col("index_value") / year_ago - 1)).alias("yoy"),
        )
    )
