"""DuckDB SQL equivalents of the queries in ``plans.messages``."""

from basketline.plans.common_sql import (
    METRICS,
    OBSERVATION_KEY,
    is_decimal,
    merge_query,
    metrics_query,
    revision_hash,
    stripped,
)
from basketline.schemas import EVENT_FIELDS


def _json_scalar(name: str) -> str:
    scalar_types = "'VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT'"
    return f"CASE WHEN json_type(body, '{name}') IN ({scalar_types}) THEN body ->> '{name}' END"


def _parse_integer(expr: str) -> str:
    trimmed = stripped(expr)
    return rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+') THEN TRY_CAST({trimmed} AS INT) END"


def validation_query(payloads_sql: str) -> str:
    """Build a query that adds each ``payload``'s raw and normalized fields and ``reject_reason``."""
    label_fields = ("normalized_series", "category", "region", "units", "frequency")
    return rf"""
SELECT *, {revision_hash("normalized_series", "number")} AS record_hash,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN {" OR ".join(f"sent_{name} IS NULL" for name in EVENT_FIELDS)} THEN 'missing_field'
            WHEN source NOT IN ('bls', 'imf') THEN 'bad_source'
            WHEN NOT regexp_full_match(sent_date, '\d{{4}}-\d\d?-\d\d?')
                 OR date IS NULL OR year(date) < 1 THEN 'bad_date'
            WHEN year IS NULL OR month IS NULL OR NOT {is_decimal("number")} THEN 'bad_number'
            WHEN value IS NULL THEN 'out_of_range'
            WHEN length(sent_category) > 100 THEN 'long_category' END AS reject_reason
FROM (SELECT *, sent_source AS source, {stripped("sent_source_series_id")} AS source_series_id,
             {", ".join(f"lower({stripped(f'sent_{name}')}) AS {name}" for name in label_fields)},
             TRY_CAST(sent_date AS DATE) AS date, {_parse_integer("sent_year")} AS year,
             {_parse_integer("sent_month")} AS month, {stripped("sent_value")} AS number,
             TRY_CAST(number AS DECIMAL(12, 4)) AS value
      FROM (SELECT *, {", ".join(f"{_json_scalar(name)} AS sent_{name}" for name in EVENT_FIELDS)}
            FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM ({payloads_sql}))))
"""


VALIDATED_MESSAGES = validation_query(
    "SELECT *, row_number() OVER (ORDER BY msg_offset, topic) AS seq"
    " FROM (SELECT DISTINCT * FROM topic_messages)"
)
VALID_EVENTS = f"WITH judged AS MATERIALIZED ({VALIDATED_MESSAGES}) FROM judged WHERE reject_reason IS NULL"
MERGED_LEDGER = merge_query(VALID_EVENTS)
MERGED_METRICS = metrics_query(f"FROM ({MERGED_LEDGER}) WHERE is_latest")

VALIDATE_MESSAGES = (
    f"SELECT topic, msg_offset, reject_reason FROM ({VALIDATED_MESSAGES})"
)

NORMALIZE_EVENTS = f"""
SELECT topic, msg_offset, source, source_series_id, normalized_series, category, region, date,
       year, month, value, units, frequency, record_hash
FROM ({VALID_EVENTS})
"""

ARCHIVE_ADDITIONS = f"""
SELECT *
FROM (SELECT source, sent_source_series_id AS source_series_id, date, value,
             arg_min(sent_category, seq) AS category, arg_min(payload, seq) AS raw_payload_json,
             min(msg_offset) AS first_offset
      FROM ({VALID_EVENTS}) GROUP BY 1, 2, 3, 4)
ANTI JOIN raw_archive USING (source, source_series_id, date, value)
"""
ARCHIVE_NEW_EVENTS = f"""
{ARCHIVE_ADDITIONS} UNION ALL
SELECT source, source_series_id, date, value, category, raw_payload_json, NULL FROM raw_archive
"""

UPSERT_REVISIONS = f"""
SELECT record_hash, action, {OBSERVATION_KEY}, category, region, value, units, frequency, event_count,
       last_offset
FROM ({MERGED_LEDGER}) WHERE event_count IS NOT NULL
"""

REFRESH_CHANGED_METRICS = f"""
SELECT {OBSERVATION_KEY}, CASE WHEN b.value IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       a.pct_change_1m, a.pct_change_12m, a.rolling_avg_3m, b.pct_change_12m AS old_pct_change_12m
FROM ({MERGED_METRICS}) a LEFT JOIN ({METRICS}) b USING ({OBSERVATION_KEY})
WHERE a.pct_change_1m IS DISTINCT FROM b.pct_change_1m
   OR a.pct_change_12m IS DISTINCT FROM b.pct_change_12m
   OR a.rolling_avg_3m IS DISTINCT FROM b.rolling_avg_3m
"""

REVERTED_VALUES = f"""
SELECT {OBSERVATION_KEY}, m.value AS ledger_value, last_sent_value, e.last_offset
FROM ({MERGED_LEDGER}) m
JOIN (SELECT {OBSERVATION_KEY}, arg_max(value, seq) AS last_sent_value,
             arg_max(msg_offset, seq) AS last_offset
      FROM ({VALID_EVENTS}) GROUP BY ALL) e USING ({OBSERVATION_KEY})
WHERE is_latest AND m.value <> last_sent_value
"""

FREQUENT_KEYS = """
SELECT topic, regexp_replace(msg_key, ':[^:]*$', '') AS series_key, count(*) AS deliveries,
       (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_deliveries
FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2
QUALIFY 500 * deliveries >= topic_deliveries
"""
