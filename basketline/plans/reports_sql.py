"""DuckDB SQL equivalents of the queries in ``plans.reports``."""

from basketline.plans.common_sql import (
    IN_CATALOG,
    LATEST_LEDGER_ROWS,
    METRICS,
    YOY_METRICS,
    mean,
    rank_query,
    top_periods_query,
)

REFRESH_METRICS = f"SELECT * EXCLUDE (value) FROM ({METRICS})"
RANK_YOY = rank_query(METRICS)
TOP_PERIODS = top_periods_query(METRICS)
TOP_PERIODS_ONE_SERIES = f"""
SELECT row_number() OVER (ORDER BY pct_change_12m DESC, date DESC, source)::INT AS rank_12m,
       date, source, pct_change_12m
FROM ({YOY_METRICS}) WHERE normalized_series = 'us_nationwide_all_items_cpi' QUALIFY rank_12m <= 10
"""

SOURCE_SUMMARY = f"""
SELECT normalized_series, source, count(*) AS record_count, min(value) AS min_value,
       max(value) AS max_value, {mean("value")} AS avg_value
FROM ({LATEST_LEDGER_ROWS}) WHERE {IN_CATALOG} GROUP BY 1, 2
"""

METRICS_REPORT = f"""
SELECT date, normalized_series, source, pct_change_1m, pct_change_12m, rolling_avg_3m
FROM ({METRICS}) WHERE {IN_CATALOG}
"""


def _report_query(report_name: str, rows_sql: str, order_by: str) -> str:
    return f"""
SELECT '{report_name}' AS report, *,
       row_number() OVER (PARTITION BY normalized_series ORDER BY {order_by}) AS position
FROM ({rows_sql})
"""


EXPORT_REPORTS = f"""
SELECT report, normalized_series, position, source, date, record_count, min_value, max_value,
       avg_value, pct_change_1m, pct_change_12m, rolling_avg_3m
FROM ({_report_query("source_summary", SOURCE_SUMMARY, "source")}
      UNION ALL BY NAME {_report_query("inflation_metrics", METRICS_REPORT, "date DESC, source")}
      UNION ALL BY NAME {_report_query("top_12m_inflation_periods", TOP_PERIODS, "rank_12m")})
"""


def _line_chart_query(rows_sql: str, value_column: str) -> str:
    return f"""
SELECT normalized_series, source, date, {value_column} AS point,
       row_number() OVER (PARTITION BY normalized_series, source ORDER BY date) AS position
FROM ({rows_sql}) WHERE {IN_CATALOG}
"""


INDEX_HISTORY = _line_chart_query(LATEST_LEDGER_ROWS, "value")
YOY_BY_SOURCE = _line_chart_query(YOY_METRICS, "pct_change_12m")
TOP_PERIOD_LABELS = f"""
SELECT normalized_series, source, date, pct_change_12m AS point,
       row_number() OVER (PARTITION BY normalized_series
                          ORDER BY pct_change_12m, date, source) AS position,
       strftime(date, '%Y-%m') || ' | ' || upper(source) AS bar_label
FROM ({TOP_PERIODS})
"""

BUILD_CHART_DATASETS = f"""
SELECT 'top' AS chart, * FROM ({TOP_PERIOD_LABELS})
UNION ALL SELECT 'index', *, NULL FROM ({INDEX_HISTORY})
UNION ALL SELECT 'yoy', *, NULL FROM ({YOY_BY_SOURCE})
"""

EXPORT_WIDE_TABLE = f"""
SELECT source, normalized_series, year(date)::INT AS year,
       {", ".join(f"max(value) FILTER (month(date) = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM ({LATEST_LEDGER_ROWS}) WHERE day(date) = 1 AND {IN_CATALOG} GROUP BY 1, 2, 3
"""


def _top_movers_query(direction: str, sort_order: str) -> str:
    return f"""
SELECT source, date, '{direction}' AS direction,
       row_number() OVER (PARTITION BY source, date
                          ORDER BY pct_change_12m {sort_order}, normalized_series)::INT AS position,
       normalized_series, pct_change_12m
FROM ({YOY_METRICS}) WHERE {IN_CATALOG} QUALIFY position <= 10
"""


TOP_MOVERS = f"{_top_movers_query('highest', 'DESC')} UNION ALL {_top_movers_query('lowest', 'ASC')}"
