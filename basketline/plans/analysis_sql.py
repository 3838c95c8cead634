"""DuckDB SQL reference queries for ``plans.analysis``."""

from basketline.plans.common_sql import (
    LEVELS,
    METRICS,
    OBSERVATION_KEY,
    YOY_METRICS,
    mean,
    pct_change,
    quotient,
)

_SERIES_KEY = "source, normalized_series"

SERIES_GAPS = f"""
SELECT {_SERIES_KEY}, (month_ + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_ - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month_, next_) - 1)::INT AS missing_months
FROM (SELECT *, lead(month_) OVER (PARTITION BY {_SERIES_KEY} ORDER BY month_) AS next_
      FROM (SELECT DISTINCT {_SERIES_KEY}, date_trunc('month', date) AS month_ FROM cpi_ledger))
WHERE missing_months > 0
"""

CALENDAR_METRICS = f"""
WITH levels AS MATERIALIZED ({LEVELS}),
seen AS (
    SELECT {_SERIES_KEY}, a.date, a.value AS now,
           max(b.value) FILTER (b.date = a.date - INTERVAL 1 MONTH) AS month_ago,
           max(b.value) FILTER (b.date = a.date - INTERVAL 12 MONTH) AS year_ago,
           sum(b.value) FILTER (b.date >= a.date - INTERVAL 2 MONTH) AS sum_3,
           count(*) FILTER (b.date >= a.date - INTERVAL 2 MONTH) AS count_3
    FROM levels a JOIN levels b USING ({_SERIES_KEY}) WHERE b.date <= a.date GROUP BY ALL)
SELECT {OBSERVATION_KEY}, {pct_change("now", "month_ago", 20)} AS mom,
       {pct_change("now", "year_ago", 20)} AS yoy, {quotient("sum_3", "count_3")} AS avg_3m,
       yoy IS DISTINCT FROM pct_change_12m AS differs_from_row_lag
FROM seen JOIN ({METRICS}) USING ({OBSERVATION_KEY})
"""


def _join_lags(table: str, column: str, *lags: int) -> str:
    """Self-join ``table`` to add calendar-month lags of ``column`` as ``back_<months>``."""
    joins = (
        f"LEFT JOIN (SELECT {_SERIES_KEY}, (date + INTERVAL {lag} MONTH)::DATE AS date,"
        f" {column} AS back_{lag} FROM {table}) USING ({OBSERVATION_KEY})"
        for lag in lags
    )
    return " ".join([table, *joins])


BASE_EFFECTS = f"""
WITH levels AS MATERIALIZED ({LEVELS})
SELECT {OBSERVATION_KEY}, {pct_change("value", "back_12", 20)} AS yoy,
       yoy - {pct_change("back_1", "back_13", 20)} AS yoy_move,
       {pct_change("back_1", "back_12", 20)} - {pct_change("back_1", "back_13", 20)} AS base_effect,
       yoy - {pct_change("back_1", "back_12", 20)} AS price_effect
FROM {_join_lags("levels", "value", 1, 12, 13)} WHERE yoy_move IS NOT NULL
"""

FILL_GAPS = f"""
WITH levels AS MATERIALIZED ({LEVELS}),
months AS (
    SELECT {_SERIES_KEY}, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM levels GROUP BY 1, 2)
SELECT m.*,
       CASE WHEN a.date = m.date THEN a.value::DOUBLE
            ELSE a.value + (b.value - a.value)::DOUBLE * date_diff('month', a.date, m.date)
                           / date_diff('month', a.date, b.date) END AS value,
       a.date <> m.date AS imputed
FROM months m
ASOF JOIN levels a
  ON a.source = m.source AND a.normalized_series = m.normalized_series AND m.date >= a.date
ASOF JOIN levels b
  ON b.source = m.source AND b.normalized_series = m.normalized_series AND m.date <= b.date
"""

PERIOD_AVERAGES = f"""
WITH periods AS (
    SELECT {_SERIES_KEY}, year(date) AS year_, suffix, count(*)::INT AS months,
           {mean("value")} AS avg_value,
           CASE WHEN count(*) = CASE suffix WHEN '' THEN 12 ELSE 3 END THEN sum(value) END AS total
    FROM (SELECT *, unnest(['', '-Q' || quarter(date)]) AS suffix FROM ({LEVELS}))
    GROUP BY 1, 2, 3, 4)
SELECT {_SERIES_KEY}, printf('%04d', year_) || suffix AS period, months, avg_value,
       {pct_change("total", "earlier", 20)} AS pct_change_yoy
FROM periods
LEFT JOIN (SELECT {_SERIES_KEY}, year_ + 1 AS year_, suffix, total AS earlier FROM periods)
USING ({_SERIES_KEY}, year_, suffix)
"""

INFLATION_EPISODES = f"""
WITH high AS (
    SELECT *, date - INTERVAL 1 MONTH IS DISTINCT FROM lag(date) OVER w AS opens
    FROM ({METRICS}) WHERE day(date) = 1 AND pct_change_12m >= 5
    WINDOW w AS (PARTITION BY {_SERIES_KEY} ORDER BY date))
SELECT {_SERIES_KEY}, start_date, max(date) AS end_date, count(*)::INT AS months,
       max(pct_change_12m) AS peak_yoy, last(date ORDER BY pct_change_12m, date) AS peak_date
FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY {_SERIES_KEY} ORDER BY date) AS start_date
      FROM high)
GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

SEASONAL_ADJUST = f"""
WITH levels AS MATERIALIZED ({LEVELS}),
trends AS (
    SELECT {_SERIES_KEY}, a.date, month(a.date) AS season, a.value,
           CASE WHEN count(*) = 13 THEN
               sum(b.value / if(abs(date_diff('month', a.date, b.date)) = 6, 24, 12))
           END AS trend
    FROM levels a JOIN levels b USING ({_SERIES_KEY})
    WHERE abs(date_diff('month', a.date, b.date)) <= 6 GROUP BY 1, 2, 3, 4, 5),
factors AS (
    SELECT {_SERIES_KEY}, season,
           CASE WHEN count(raw) OVER w = 12 THEN raw / avg(raw) OVER w END AS seasonal_factor
    FROM (SELECT {_SERIES_KEY}, season, avg(value / trend) AS raw FROM trends GROUP BY ALL)
    WINDOW w AS (PARTITION BY {_SERIES_KEY}))
SELECT {OBSERVATION_KEY}, trend, seasonal_factor, value / seasonal_factor AS adjusted
FROM trends JOIN factors USING ({_SERIES_KEY}, season)
"""

INFLATION_MOMENTUM = f"""
WITH smooth AS MATERIALIZED (FROM ({SEASONAL_ADJUST}) WHERE adjusted IS NOT NULL)
SELECT {OBSERVATION_KEY}, 100 * (adjusted / back_3) ** 4 - 100 AS annualized_3m,
       100 * (adjusted / back_6) ** 2 - 100 AS annualized_6m,
       100 * adjusted / back_12 - 100 AS annualized_12m
FROM {_join_lags("smooth", "adjusted", 3, 6, 12)}
"""

JUMP_OUTLIERS = f"""
SELECT {OBSERVATION_KEY}, pct_change_1m,
       0.6745 * (units - median(units) OVER w) / nullif(mad(units) OVER w, 0) AS robust_z
FROM (SELECT *, (pct_change_1m * 10000)::DOUBLE AS units FROM ({METRICS}))
WHERE units IS NOT NULL WINDOW w AS (PARTITION BY {_SERIES_KEY})
QUALIFY count(*) OVER w >= 12 AND abs(robust_z) > 3.5
"""

SOURCE_SPREAD = f"""
WITH yearly AS MATERIALIZED ({YOY_METRICS})
SELECT normalized_series, date, b.pct_change_12m AS bls_yoy, i.pct_change_12m AS imf_yoy,
       bls_yoy - imf_yoy AS spread
FROM (FROM yearly WHERE source = 'bls') b
FULL JOIN (FROM yearly WHERE source = 'imf') i USING (normalized_series, date)
"""

SOURCE_AGREEMENT = f"""
SELECT normalized_series, count(*) AS pairs, {mean("spread", 13)} AS mean_spread,
       {mean("abs(spread)", 13)} AS mean_abs_spread,
       last(date ORDER BY abs(spread), date) AS worst_date,
       CASE WHEN count(*) >= 3 AND count(DISTINCT bls_yoy) > 1 AND count(DISTINCT imf_yoy) > 1
            THEN corr(bls_yoy, imf_yoy) END AS correlation
FROM ({SOURCE_SPREAD}) WHERE spread IS NOT NULL GROUP BY 1
"""

REBASE_INDEX = f"""
WITH levels AS MATERIALIZED ({LEVELS}),
bases AS (
    SELECT {_SERIES_KEY}, min(date) AS base_date, arg_min(value, date) AS base_value
    FROM (FROM levels
          QUALIFY count(*) OVER (PARTITION BY normalized_series, date)
                = count(DISTINCT source) OVER (PARTITION BY normalized_series))
    GROUP BY ALL)
SELECT {OBSERVATION_KEY}, value, base_date, 100 * value / base_value AS rebased
FROM levels LEFT JOIN bases USING ({_SERIES_KEY})
"""

SPLICE_SOURCES = f"""
WITH paired AS MATERIALIZED (
    SELECT normalized_series, date, max(value) FILTER (source = 'bls') AS bls,
           max(value) FILTER (source = 'imf') AS imf
    FROM ({LEVELS}) WHERE source IN ('bls', 'imf') GROUP BY ALL),
linked AS (
    SELECT p.*, count(o.bls) AS bls_levels,
           CASE WHEN p.bls IS NULL THEN coalesce(
               max(o.date) FILTER (o.bls + o.imf IS NOT NULL AND o.date < p.date),
               min(o.date) FILTER (o.bls + o.imf IS NOT NULL AND o.date > p.date)) END AS link_date
    FROM paired p JOIN paired o USING (normalized_series) GROUP BY 1, 2, 3, 4)
SELECT l.normalized_series, l.date,
       CASE WHEN l.bls IS NOT NULL THEN l.bls::DOUBLE WHEN bls_levels = 0 THEN l.imf
            ELSE l.imf * (k.bls / k.imf) END AS spliced,
       CASE WHEN l.bls IS NULL THEN 'imf' ELSE 'bls' END AS taken_from, link_date
FROM linked l LEFT JOIN paired k ON k.normalized_series = l.normalized_series AND k.date = link_date
"""

CATEGORY_INFLATION = f"""
SELECT source, category, date, n AS series_count,
       {quotient("sorted[(n + 1) // 2] + sorted[n // 2 + 1]", "2")} AS median_yoy,
       {quotient("list_sum(sorted[n // 10 + 1:n - n // 10])", "n - 2 * (n // 10)")}
           AS trimmed_mean_yoy,
       rising_count
FROM (SELECT source, category, date, count(*) AS n, list_sort(list(pct_change_12m)) AS sorted,
             count(*) FILTER (pct_change_12m > 0) AS rising_count
      FROM ({YOY_METRICS}) JOIN (SELECT DISTINCT {_SERIES_KEY}, category FROM series_catalog)
      USING ({_SERIES_KEY}) GROUP BY ALL)
"""

_BASKET_CTES = f"""
levels AS MATERIALIZED (
    SELECT source, normalized_series AS name, date, value::DOUBLE AS level FROM ({LEVELS})),
members AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY basket_series, year) AS share
    FROM (SELECT DISTINCT ON (basket_series, normalized_series, year) * FROM expenditure_weights
          ORDER BY weight_id DESC)
    WHERE weight > 0)
"""


def _join_level_at(alias: str, series: str, date: str) -> str:
    return f"""JOIN levels {alias}
    ON {alias}.source = t.source AND {alias}.name = m.{series} AND {alias}.date = {date}"""


_DECEMBER, _EARLIER_DECEMBER = (
    f"make_date(year(t.date) - {years_ago}, 12, 1)" for years_ago in (1, 2)
)
_YEAR_AGO = "(t.date - INTERVAL 12 MONTH)::DATE"

CATEGORY_CONTRIBUTIONS = f"""
WITH {_BASKET_CTES}
SELECT t.source, m.basket_series, m.category, t.date, count(*) AS series_count,
       sum(100 * (m.share * bd.level / ld.level * (t.level - ld.level)
                  + o.share * be.level / le.level * (ld.level - lp.level)) / bp.level
          ) AS contribution,
       max(100 * (bt.level / bp.level - 1)) AS all_items_yoy
FROM members m
JOIN members o ON o.basket_series = m.basket_series AND o.normalized_series = m.normalized_series
              AND o.year = m.year - 1
JOIN levels t ON t.name = m.normalized_series AND year(t.date) = m.year
{_join_level_at("ld", "normalized_series", _DECEMBER)}
{_join_level_at("le", "normalized_series", _EARLIER_DECEMBER)}
{_join_level_at("lp", "normalized_series", _YEAR_AGO)}
{_join_level_at("bd", "basket_series", _DECEMBER)}
{_join_level_at("be", "basket_series", _EARLIER_DECEMBER)}
{_join_level_at("bp", "basket_series", _YEAR_AGO)}
LEFT {_join_level_at("bt", "basket_series", "t.date")}
GROUP BY ALL
"""

WEIGHTED_BASKET_INDEX = f"""
WITH RECURSIVE {_BASKET_CTES},
scoped AS (
    SELECT *, sum(weight) OVER (PARTITION BY basket_series, scope, year) AS total
    FROM members, (VALUES ('headline'), ('core')) scopes(scope)
    WHERE scope = 'headline' OR category NOT IN ('groceries', 'home_energy')),
links AS MATERIALIZED (
    SELECT t.source, basket_series, scope, t.date, d.date AS december, count(*) AS series_count,
           sum(weight) / max(total) AS coverage,
           sum(weight * t.level / d.level) / sum(weight) AS link
    FROM scoped m JOIN levels t ON t.name = m.normalized_series AND year(t.date) = m.year
    {_join_level_at("d", "normalized_series", _DECEMBER)}
    GROUP BY ALL),
chained AS (
    SELECT *, december AS base_date, 100 * link AS index_value FROM links
    ANTI JOIN (SELECT source, basket_series, scope, date AS december FROM links)
         USING (source, basket_series, scope, december)
    UNION ALL
    SELECT l.*, base_date, index_value * l.link
    FROM links l JOIN chained c USING (source, basket_series, scope) WHERE c.date = l.december)
SELECT source, basket_series, scope, date, series_count, coverage, base_date, index_value,
       100 * (index_value / if({_YEAR_AGO} = base_date, 100, year_ago) - 1) AS yoy
FROM chained t
LEFT JOIN (SELECT source, basket_series, scope, base_date, index_value AS year_ago,
                  (date + INTERVAL 12 MONTH)::DATE AS date FROM chained)
     USING (source, basket_series, scope, base_date, date)
"""
