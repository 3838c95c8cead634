"""DuckDB SQL equivalents of the queries in ``plans.steps``."""

from basketline.plans.common_sql import revision_hash, stripped
from basketline.plans.files_sql import (
    FILES,
    LONG_ROWS,
    PUBLISHED_CELLS,
    WIDE_CELLS,
    WIDE_RECORDS,
)
from basketline.plans.messages_sql import ARCHIVE_ADDITIONS, VALIDATED_MESSAGES

_SCAN_COLUMNS = "file_id, line_no, source_series_id, year, period, raw_value"
_CODE_COLUMNS = "file_id, line_no, source, source_series_id"
_EVENT_COLUMNS = f"{_CODE_COLUMNS}, category, normalized_series, date, value"

DROP_ANNUAL_ROWS = f"SELECT {_SCAN_COLUMNS} FROM ({LONG_ROWS}) WHERE period <> 'M13'"
DROP_MISSING_VALUES = (
    f"SELECT {_SCAN_COLUMNS} FROM ({LONG_ROWS}) WHERE raw_value <> '-'"
)
UNPIVOT_MONTHS = f"SELECT {_SCAN_COLUMNS} FROM ({WIDE_CELLS})"
LONG_TO_EVENTS = (
    f"SELECT {_EVENT_COLUMNS} FROM ({PUBLISHED_CELLS}) WHERE source = 'bls'"
)
WIDE_TO_EVENTS = (
    f"SELECT {_EVENT_COLUMNS} FROM ({PUBLISHED_CELLS}) WHERE source = 'imf'"
)
INSERT_IF_ABSENT = ARCHIVE_ADDITIONS

FIRST_SERIES_ROW = f"""
SELECT file_id, min(line_no) AS line_no, source_series_id FROM ({WIDE_RECORDS}) GROUP BY ALL
"""

CATALOG_LOOKUP = f"""
SELECT {_CODE_COLUMNS}, category, normalized_series, category = f.chosen AS chosen
FROM (SELECT {_CODE_COLUMNS} FROM ({LONG_ROWS}) UNION ALL SELECT {_CODE_COLUMNS} FROM ({WIDE_RECORDS}))
JOIN series_catalog USING (source, source_series_id) JOIN ({FILES}) f USING (file_id, source)
"""

UNION_SOURCES = f"""
SELECT file_id, line_no, 'cpi.raw.' || source AS topic,
       concat_ws(':', source, source_series_id, date) AS msg_key,
       {revision_hash(f"lower({stripped('normalized_series')})", "number")} AS record_hash
FROM ({PUBLISHED_CELLS})
"""

SUBSCRIBE_EVENTS = f"""
SELECT topic, msg_offset, source, sent_source_series_id AS source_series_id,
       sent_normalized_series AS normalized_series, sent_category AS category, sent_date AS date
FROM ({VALIDATED_MESSAGES})
"""
