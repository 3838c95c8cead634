"""DuckDB SQL equivalents of the queries in ``plans.ledger``."""

from basketline.plans.common_sql import (
    IN_CATALOG,
    LATEST_LEDGER_ROWS,
    OBSERVATION_KEY,
    mean,
    metrics_query,
    pct_change,
    revision_hash,
    stripped,
)
from basketline.plans.messages_sql import validation_query

_LOADED_AT = "make_timestamp(epoch_us(created_at))"
_RELEASES = f"""
SELECT {OBSERVATION_KEY}, min(created_at) AS released_at, count(*) AS versions,
       first(value ORDER BY created_at, id) AS oldest, last(value ORDER BY created_at, id) AS newest
FROM cpi_ledger GROUP BY ALL
"""

LATEST_REVISION = f"""
SELECT {OBSERVATION_KEY}, id, source_series_id, category, value, units, created_at FROM ({LATEST_LEDGER_ROWS})
"""

REVISION_COUNT = """
SELECT source, normalized_series, count(id) AS revision_count,
       count(DISTINCT date) AS observation_count, bool_or(id IS NULL) AS in_catalog
FROM (FROM cpi_ledger UNION ALL BY NAME FROM series_catalog) GROUP BY ALL
"""

REVISION_HISTORY = f"""
SELECT id, {OBSERVATION_KEY}, row_number() OVER w AS revision_no, value,
       value - lag(value) OVER w AS value_change, created_at AS valid_from,
       lead(created_at) OVER w AS valid_to
FROM cpi_ledger WINDOW w AS (PARTITION BY {OBSERVATION_KEY} ORDER BY created_at, id)
"""

REVISION_SUMMARY = f"""
SELECT source, normalized_series, count(*) AS observations, count(moved) AS revised,
       max(versions) AS max_versions, {mean("moved", 13)} AS mean_revision,
       {mean("abs(moved)", 13)} AS mean_abs_revision
FROM (SELECT *, nullif(newest - oldest, 0) AS moved FROM ({_RELEASES})) GROUP BY 1, 2
"""

_VINTAGE_VALUES = f"""
SELECT vintage_year, {OBSERVATION_KEY}, last(value ORDER BY created_at, id) AS value
FROM cpi_ledger
JOIN (SELECT DISTINCT year({_LOADED_AT})::INT AS vintage_year FROM cpi_ledger)
  ON year({_LOADED_AT}) <= vintage_year
GROUP BY ALL
"""
METRICS_AS_OF = metrics_query(
    _VINTAGE_VALUES, "vintage_year, source, normalized_series"
)

FIRST_RELEASE_YOY = f"""
SELECT {OBSERVATION_KEY}, released_at, {pct_change("oldest", "base_then", 20)} AS first_yoy,
       {pct_change("newest", "base_now", 20)} AS final_yoy
FROM (SELECT r.*, last(b.value ORDER BY b.created_at, b.id) AS base_now,
             last(b.value ORDER BY b.created_at, b.id)
                 FILTER (b.created_at <= r.released_at) AS base_then
      FROM ({_RELEASES}) r
      LEFT JOIN cpi_ledger b
        ON (b.source, b.normalized_series, year(b.date) + 1, month(b.date), day(b.date))
         = (r.source, r.normalized_series, year(r.date), month(r.date), day(r.date))
      GROUP BY ALL)
"""

CATALOG_BY_SERIES = """
SELECT normalized_series, min(c.category) AS category, min(label) AS label,
       min(source_series_id) FILTER (source = 'bls') AS bls_series_id,
       min(source_series_id) FILTER (source = 'imf') AS imf_series_id, count(*) AS code_count,
       CASE WHEN count(DISTINCT c.category) > 1 THEN 'mixed_category'
            WHEN count(DISTINCT source) < count(*) THEN 'several_codes'
            WHEN bls_series_id IS NULL OR imf_series_id IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status
FROM series_catalog c GROUP BY 1
"""

SERIES_FRESHNESS = f"""
WITH dates AS (
    SELECT {OBSERVATION_KEY}, max(created_at) AS loaded_at, min({_LOADED_AT})::DATE - date AS delay,
           max(date) OVER (PARTITION BY source) AS frontier
    FROM cpi_ledger GROUP BY 1, 2, 3)
SELECT source, normalized_series, min(date) AS first_date, max(date) AS last_date,
       max(loaded_at) AS last_loaded_at,
       date_diff('month', max(date), max(frontier))::INT AS months_behind,
       median(delay) AS median_delay_days
FROM (SELECT DISTINCT source, normalized_series FROM series_catalog)
LEFT JOIN dates USING (source, normalized_series) GROUP BY 1, 2
"""

SERIES_LINEAGE = f"""
WITH RECURSIVE uses AS (
    SELECT source, source_series_id, normalized_series FROM cpi_ledger
    UNION SELECT source, source_series_id, normalized_series FROM series_catalog),
owned AS (
    SELECT normalized_series AS name,
           min(normalized_series) OVER (PARTITION BY source, source_series_id) AS other
    FROM uses),
links AS (FROM owned UNION SELECT other, name FROM owned),
reach(origin, name) AS (
    SELECT name, name FROM links GROUP BY name HAVING name = min(other)
    UNION SELECT origin, other FROM reach JOIN links USING (name)),
named AS (SELECT name AS normalized_series, min(origin) AS lineage FROM reach GROUP BY 1)
SELECT *
FROM named
JOIN (SELECT lineage, count(DISTINCT normalized_series) AS name_count,
             count(DISTINCT (source, source_series_id)) AS code_count,
             min(normalized_series) FILTER ({IN_CATALOG}) AS current_series
      FROM named JOIN uses USING (normalized_series) GROUP BY 1) USING (lineage)
"""

LEDGER_QUALITY_AUDIT = f"""
SELECT id, finding, {OBSERVATION_KEY}, id IN (SELECT id FROM ({LATEST_LEDGER_ROWS})) AS is_latest
FROM (SELECT l.*, unnest([
          CASE WHEN year <> year(date) OR month <> month(date) THEN 'date_parts' END,
          CASE WHEN day(date) > 1 THEN 'mid_month' END,
          CASE WHEN value <= 0 THEN 'not_positive' END,
          CASE WHEN (region, units, frequency) <> ('us', 'index', 'monthly') THEN 'odd_labels' END,
          CASE WHEN c.label IS NULL THEN 'unmapped_code' END,
          CASE WHEN c.normalized_series <> l.normalized_series OR c.category <> l.category
               THEN 'catalog_mismatch' END]) AS finding
      FROM cpi_ledger l LEFT JOIN series_catalog c USING (source, source_series_id))
WHERE finding IS NOT NULL
"""

ARCHIVE_LEDGER_RECONCILE = f"""
WITH judged AS MATERIALIZED ({validation_query("SELECT raw_payload_json AS payload FROM raw_archive")}),
rebuilt AS (FROM judged WHERE reject_reason IS NULL)
SELECT record_hash, 'archive_only' AS status, source, source_series_id, normalized_series, date
FROM rebuilt ANTI JOIN cpi_ledger USING (record_hash)
UNION
SELECT record_hash,
       CASE WHEN (source, source_series_id, date, value) IN (
                     SELECT (source, source_series_id, date, value) FROM rebuilt)
            THEN 'folded' ELSE 'ledger_only' END,
       source, source_series_id, normalized_series, date
FROM cpi_ledger ANTI JOIN rebuilt USING (record_hash)
"""

REBUILD_LEDGER_FROM_ARCHIVE = f"""
WITH judged AS MATERIALIZED (
    {validation_query("SELECT id, created_at, raw_payload_json AS payload FROM raw_archive")}),
revisions AS (
    SELECT id, source, source_series_id, normalized_series, category, region, date, year, month,
           first(value) OVER w AS value, first(units) OVER w AS units,
           first(frequency) OVER w AS frequency, record_hash, created_at
    FROM judged WHERE reject_reason IS NULL
    WINDOW w AS (PARTITION BY record_hash ORDER BY created_at DESC, id DESC)
    QUALIFY lead(id) OVER w IS NULL)
SELECT * EXCLUDE (id),
       lead(id) OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY created_at, id) IS NULL AS is_latest
FROM revisions
"""

PAYLOAD_FIELD_PROFILE = """
SELECT source, field.key AS field_name,
       CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
       count(*) AS row_count, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT *, TRY_CAST(raw_payload_json AS JSON) AS body FROM raw_archive
      WHERE json_type(body) = 'OBJECT'), json_each(body) field
GROUP BY ALL
"""

REMAP_LEDGER_TO_CATALOG = f"""
SELECT DISTINCT ON (record_hash) *
FROM (SELECT CASE WHEN moves THEN {revision_hash("target", "value")} ELSE record_hash END
                 AS record_hash,
             id, source, source_series_id,
             CASE WHEN moves THEN target ELSE normalized_series END AS normalized_series,
             CASE WHEN moves THEN target_category ELSE category END AS category,
             date, value, created_at, moves AS remapped
      FROM (SELECT l.*, lower({stripped("c.normalized_series")}) AS target,
                   lower({stripped("c.category")}) AS target_category,
                   coalesce(target <> l.normalized_series, false) AS moves
            FROM cpi_ledger l LEFT JOIN series_catalog c USING (source, source_series_id)))
ORDER BY created_at, id
"""
