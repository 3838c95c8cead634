"""DuckDB SQL equivalents of the queries in ``plans.files``."""

from basketline.plans.common_sql import (
    IN_CATALOG,
    LATEST_LEDGER_ROWS,
    EMPTY_LEDGER,
    OBSERVATION_KEY,
    is_decimal,
    mean,
    merge_query,
    metrics_query,
    revision_hash,
    stripped,
    top_periods_query,
)

FILES = """
SELECT file_id, file_name, header, landed_at, coalesce(category, 'all_items') AS chosen,
       CASE WHEN starts_with(file_name, 'cu.data') THEN 'bls'
            WHEN contains(file_name, 'IMF') AND ends_with(file_name, '.csv') THEN 'imf'
       END AS source
FROM landed_files
"""


def _long_field(name: str) -> str:
    column_index = f"list_max(list_filter(range(1, len(names) + 1), lambda at_: names[at_] = '{name}'))"
    return f"coalesce({stripped(f'string_split(line, chr(9))[{column_index}]')}, '')"


LONG_ROWS = f"""
SELECT file_id, line_no, 0 AS column_no, source, {_long_field("series_id")} AS source_series_id,
       {_long_field("year")} AS year, {_long_field("period")} AS period,
       {_long_field("value")} AS raw_value
FROM long_file_lines
JOIN (SELECT *, [{stripped("name")} FOR name IN string_split(header, chr(9))] AS names
      FROM ({FILES}) WHERE source = 'bls' AND header IS NOT NULL) USING (file_id)
WHERE line <> ''
"""


def _csv_cells(record: str) -> str:
    return f"""[CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
       FOR cell IN regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


_WIDE_COLUMNS = f"""
SELECT file_id, name, max(place) AS place
FROM (SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
      FROM (SELECT file_id, {_csv_cells("ltrim(header, chr(65279))")} AS names
            FROM ({FILES}) WHERE source = 'imf'))
GROUP BY ALL
"""
WIDE_RECORDS = f"""
SELECT file_id, line_no, source, cells,
       coalesce({stripped("cells[place]")}, '') AS source_series_id
FROM (SELECT *, {_csv_cells("line")} AS cells FROM wide_file_lines)
JOIN (FROM ({FILES}) WHERE source = 'imf' AND header IS NOT NULL) USING (file_id)
LEFT JOIN (FROM ({_WIDE_COLUMNS}) WHERE name = 'SERIES_CODE') USING (file_id)
"""
WIDE_CELLS = f"""
SELECT file_id, line_no, place AS column_no, source, source_series_id, name[1:4] AS year,
       name AS period, cells[place] AS raw_value
FROM ({WIDE_RECORDS}) JOIN ({_WIDE_COLUMNS}) USING (file_id)
WHERE name[5:6] = '-M' AND place <= len(cells)
"""
SCANNED_CELLS = (
    f"FROM ({LONG_ROWS}) UNION ALL FROM ({WIDE_CELLS}) WHERE raw_value <> ''"
)

CLASSIFIED_CELLS = rf"""
SELECT *, CASE WHEN source = 'bls' AND (period = 'M13' OR raw_value = '-') THEN 'skipped'
               WHEN normalized_series IS NULL THEN 'unmapped'
               WHEN reject_reason IS NOT NULL THEN 'rejected'
               ELSE 'published' END AS outcome
FROM (SELECT *, substr(period, CASE source WHEN 'bls' THEN 2 ELSE 7 END) AS month_text,
             {stripped("raw_value")} AS number,
             CASE WHEN NOT regexp_full_match(year, '\d{{4}}') OR year = '0000'
                    OR NOT regexp_full_match(month_text, '\d+')
                    OR coalesce(TRY_CAST(month_text AS INT), 0) NOT BETWEEN 1 AND 12 THEN 'bad_date'
                  WHEN NOT {is_decimal("number")} THEN 'bad_number'
                  WHEN TRY_CAST(number AS DECIMAL(12, 4)) IS NULL THEN 'out_of_range'
             END AS reject_reason,
             TRY_CAST(year || '-' || TRY_CAST(month_text AS INT) || '-1' AS DATE) AS date,
             TRY_CAST(number AS DOUBLE) AS value
      FROM ({SCANNED_CELLS}) JOIN ({FILES}) USING (file_id, source)
      LEFT JOIN series_catalog USING (source, source_series_id))
"""
PUBLISHED_CELLS = f"FROM ({CLASSIFIED_CELLS}) WHERE outcome = 'published'"
UPLOADED_CELLS = f"""
FROM ({CLASSIFIED_CELLS})
WHERE category = chosen AND (source = 'bls' OR (file_id, line_no) IN (
    SELECT (file_id, min(line_no)) FROM ({WIDE_RECORDS}) GROUP BY file_id, source_series_id))
"""


def events_query(cells_sql: str, file_order: str) -> str:
    """Build a query for the valid, normalized events from published cells, numbered by ``seq``."""
    series_expr = f"lower({stripped('c.normalized_series')})"
    return f"""
SELECT file_id, row_number() OVER (ORDER BY {file_order}, line_no, column_no) AS seq,
       NULL::BIGINT AS msg_offset, source, source_series_id, {series_expr} AS normalized_series,
       lower({stripped("c.category")}) AS category, 'us' AS region, date, year(date) AS year,
       month(date) AS month, TRY_CAST(number AS DECIMAL(12, 4)) AS value, 'index' AS units,
       'monthly' AS frequency, {revision_hash(series_expr, "number")} AS record_hash
FROM ({cells_sql}) c WHERE outcome = 'published' AND length(c.category) <= 100
"""


FILE_EVENTS = events_query(CLASSIFIED_CELLS, "file_name")
FRESH_LEDGER = merge_query(FILE_EVENTS, EMPTY_LEDGER)

UPLOAD_EVENTS = f"""
SELECT file_id, source, source_series_id, category, normalized_series, date, value
FROM ({UPLOADED_CELLS}) WHERE outcome = 'published'
"""

FILE_REJECTS = f"""
SELECT file_id, source, source_series_id, year, period, raw_value, reject_reason
FROM ({CLASSIFIED_CELLS}) WHERE outcome = 'rejected'
"""

MISSING_SERIES = f"""
SELECT *
FROM (SELECT file_id, source_series_id, c.source, category, normalized_series
      FROM ({FILES}) f JOIN series_catalog c ON c.source = f.source AND c.category = f.chosen)
ANTI JOIN ({UPLOAD_EVENTS}) USING (file_id, source_series_id)
"""

RUN_COUNTS = f"""
WITH judged AS MATERIALIZED ({CLASSIFIED_CELLS}),
ledger AS MATERIALIZED ({FRESH_LEDGER}),
reported AS (FROM ({metrics_query("FROM ledger WHERE is_latest")}) WHERE {IN_CATALOG}),
counted(source, stage, amount) AS (
    SELECT source, 'scanned', 1 FROM judged
    UNION ALL SELECT source, outcome, 1 FROM judged
    UNION ALL SELECT source, 'processed', event_count FROM ledger
    UNION ALL SELECT source, 'ledger', 1 FROM ledger
    UNION ALL SELECT source, 'source_summary', 1 FROM reported GROUP BY source, normalized_series
    UNION ALL SELECT source, 'inflation_metrics', 1 FROM reported
    UNION ALL SELECT source, 'top_12m_inflation_periods', 1 FROM ({top_periods_query("FROM reported")})
    UNION ALL SELECT source, unnest(['scanned', 'skipped', 'unmapped', 'rejected', 'published',
                                     'processed', 'ledger', 'source_summary', 'inflation_metrics',
                                     'top_12m_inflation_periods']), 0
              FROM (VALUES ('bls'), ('imf')) sources(source))
SELECT source, stage, sum(amount)::BIGINT AS row_count FROM counted GROUP BY ALL
"""

PREVIEW_FILE_LOAD = f"""
SELECT file_id, normalized_series,
       count(*) FILTER (verdict = 'new') AS new_observations,
       count(*) FILTER (verdict = 'same') AS unchanged,
       count(*) FILTER (verdict = 'old') AS superseded,
       count(*) FILTER (verdict = 'other') AS revisions
FROM (SELECT file_id, normalized_series,
             CASE WHEN l.id IS NULL THEN 'new' WHEN l.record_hash = e.record_hash THEN 'same'
                  WHEN e.record_hash IN (SELECT record_hash FROM cpi_ledger) THEN 'old'
                  ELSE 'other' END AS verdict
      FROM ({FILE_EVENTS}) e LEFT JOIN ({LATEST_LEDGER_ROWS}) l USING ({OBSERVATION_KEY}))
GROUP BY ALL
"""

UNMAPPED_CODES = f"""
SELECT source, source_series_id, count(DISTINCT file_id) AS file_count, count(*) AS row_count,
       (SELECT min(c.source_series_id) FROM series_catalog c
        WHERE c.source = s.source AND lower(c.source_series_id) = lower(s.source_series_id)
       ) AS near_match
FROM ({SCANNED_CELLS}) s ANTI JOIN series_catalog USING (source, source_series_id)
WHERE source_series_id <> '' GROUP BY source, source_series_id
"""

ANNUAL_AVERAGE_CHECK = rf"""
WITH usable AS (
    SELECT *, TRY_CAST(raw_value AS DECIMAL(12, 4)) AS value,
           CASE WHEN period <> 'M13' THEN value END AS monthly
    FROM ({LONG_ROWS})
    WHERE source_series_id <> '' AND regexp_full_match(year, '\d{{4}}')
      AND regexp_full_match(period, 'M(0[1-9]|1[0-3])')
      AND {is_decimal("raw_value")} AND value IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, source_series_id, year, period))
SELECT *, CASE WHEN computed_avg IS NULL THEN 'incomplete'
               WHEN abs(computed_avg - published_avg) <= 0.001 THEN 'ok'
               ELSE 'mismatch' END AS status
FROM (SELECT file_id, source_series_id AS series_id, year::INT AS year,
             max(value) FILTER (period = 'M13') AS published_avg, count(monthly)::INT AS months,
             CASE WHEN count(monthly) = 12 THEN {mean("monthly")} END AS computed_avg
      FROM usable GROUP BY 1, 2, 3)
WHERE published_avg IS NOT NULL
"""
