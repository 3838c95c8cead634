"""Shared SQL fragments for the DuckDB reference queries.

DuckDB divides decimals as doubles, so quotients use integer arithmetic scaled by 10,000.
"""

OBSERVATION_KEY = "source, normalized_series, date"
IN_CATALOG = "normalized_series IN (SELECT normalized_series FROM series_catalog)"


def stripped(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_decimal(text: str) -> str:
    return rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def quotient(dividend: str, divisor: str, precision: int = 12) -> str:
    """Divide numbers of up to four decimal places, rounding half away from zero to four places."""
    numer, denom = (
        f"(({operand})::DECIMAL(28, 4) * 10000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    magnitude = (
        f"(20000 * abs({numer}) + abs({denom})) // (2 * abs(nullif({denom}, 0)))"
    )
    unscaled_value = f"(sign({numer}) * sign({denom}) * ({magnitude}))::DECIMAL(28, 0)"
    return f"({unscaled_value} * 0.0001)::DECIMAL({precision}, 4)"


def pct_change(value: str, base: str, precision: int = 12) -> str:
    return quotient(f"({value} - {base}) * 100", base, precision)


def mean(value: str, precision: int = 12) -> str:
    return quotient(f"sum({value})", f"count({value})", precision)


def revision_hash(series: str, value: str) -> str:
    return (
        f"sha256(concat_ws('|', source, source_series_id, {series}, date,"
        f" TRY_CAST({value} AS DECIMAL(18, 6))))"
    )


def metrics_query(
    values_sql: str, series_key: str = "source, normalized_series"
) -> str:
    """Build the metrics SQL over a query with one ``value`` per ``series_key`` and date."""
    return f"""
SELECT {series_key}, date, value,
       {pct_change("value", "back_1")} AS pct_change_1m,
       {pct_change("value", "back_12")} AS pct_change_12m,
       {quotient("sum_3", "count_3")} AS rolling_avg_3m
FROM (SELECT *, lag(value) OVER w AS back_1, lag(value, 12) OVER w AS back_12,
             sum(value) OVER (w ROWS 2 PRECEDING) AS sum_3,
             count(*) OVER (w ROWS 2 PRECEDING) AS count_3
      FROM ({values_sql}) WINDOW w AS (PARTITION BY {series_key} ORDER BY date))
"""


def rank_query(metrics_sql: str) -> str:
    return f"""
SELECT normalized_series,
       row_number() OVER (PARTITION BY normalized_series
                          ORDER BY pct_change_12m DESC, date DESC, source)::INT AS rank_12m,
       source, date, pct_change_1m, pct_change_12m, rolling_avg_3m
FROM ({metrics_sql}) WHERE pct_change_12m IS NOT NULL AND {IN_CATALOG}
"""


def top_periods_query(metrics_sql: str) -> str:
    return f"SELECT * FROM ({rank_query(metrics_sql)}) WHERE rank_12m <= 10"


def merge_query(events_sql: str, ledger_sql: str = "FROM cpi_ledger") -> str:
    """Build SQL for the ledger after upserting events in ``seq`` order, with each row's action."""
    preserved_cols = "source source_series_id normalized_series category region date year month".split()
    update_cols = ["value", "units", "frequency"]
    return f"""
WITH sent AS MATERIALIZED ({events_sql}),
firsts AS (SELECT DISTINCT ON (record_hash) *, count(*) OVER (PARTITION BY record_hash) AS copies
           FROM sent ORDER BY seq),
lasts AS (SELECT DISTINCT ON (record_hash) * FROM sent ORDER BY seq DESC)
SELECT *, row_number() OVER (PARTITION BY {OBSERVATION_KEY}
                             ORDER BY new_seq DESC NULLS LAST, created_at DESC, id DESC
                            ) = 1 AS is_latest
FROM (SELECT record_hash, s.id, s.created_at,
             {", ".join(f"coalesce(s.{name}, f.{name}) AS {name}" for name in preserved_cols)},
             {", ".join(f"coalesce(l.{name}, s.{name}) AS {name}" for name in update_cols)},
             CASE WHEN s.id IS NULL THEN f.seq END AS new_seq,
             CASE WHEN s.id IS NULL THEN f.msg_offset END AS first_offset,
             l.msg_offset AS last_offset, f.copies AS event_count,
             CASE WHEN s.id IS NULL THEN 'inserted'
                  WHEN {" OR ".join(f"l.{name} <> s.{name}" for name in update_cols)} THEN 'updated'
                  ELSE 'unchanged' END AS action
      FROM firsts f JOIN lasts l USING (record_hash) FULL JOIN ({ledger_sql}) s USING (record_hash))
"""


EMPTY_LEDGER = "FROM cpi_ledger WHERE false"
LATEST_LEDGER_ROWS = f"""
SELECT * FROM cpi_ledger
QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY created_at DESC, id DESC) = 1
"""
LEVELS = f"SELECT {OBSERVATION_KEY}, value FROM ({LATEST_LEDGER_ROWS}) WHERE value > 0 AND day(date) = 1"
METRICS = metrics_query(LATEST_LEDGER_ROWS)
YOY_METRICS = f"SELECT * FROM ({METRICS}) WHERE pct_change_12m IS NOT NULL"
