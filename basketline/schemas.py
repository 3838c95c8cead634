"""The data model: keys, constants and table schemas.

A *series* is one index as published by one source. An *observation* is a series on one date. A
*revision* is one value that a source has sent for an observation; the ledger has a row for each.
"""

LONG_SOURCE = "bls"
WIDE_SOURCE = "imf"
SOURCES = (LONG_SOURCE, WIDE_SOURCE)
# The topic that carries each source's events.
TOPICS = {LONG_SOURCE: "cpi.raw.bls", WIDE_SOURCE: "cpi.raw.imf"}
DEFAULT_CATEGORY = "all_items"

# Labels added to every event created from a file.
STANDARD_LABELS = {"region": "us", "units": "index", "frequency": "monthly"}

SOURCE_SERIES_KEY = ["source", "source_series_id"]
SERIES_KEY = ["source", "normalized_series"]
OBSERVATION_KEY = [*SERIES_KEY, "date"]
ARCHIVE_KEY = [*SOURCE_SERIES_KEY, "date", "value"]
DELIVERY_KEY = ["msg_offset", "topic", "msg_partition"]
METRIC_COLUMNS = ["pct_change_1m", "pct_change_12m", "rolling_avg_3m"]

# Required payload fields.
EVENT_FIELDS = (
    "source",
    "source_series_id",
    "date",
    "year",
    "month",
    "value",
    "category",
    "region",
    "units",
    "normalized_series",
    "frequency",
)

LEVEL_TYPE = "decimal(12,4)"
LEVEL_DIFFERENCE_TYPE = "decimal(13,4)"
WIDE_PERCENT_TYPE = "decimal(20,4)"

CATALOG_SCHEMA = (
    "source string, source_series_id string, category string, label string, "
    "normalized_series string"
)
LANDED_FILES_SCHEMA = "file_id bigint, file_name string, header string, category string, landed_at timestamp"
FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
MESSAGES_SCHEMA = (
    "msg_offset bigint, topic string, msg_key string, payload string, sent_at timestamp"
)
ARCHIVE_SCHEMA = (
    "id bigint, source string, source_series_id string, category string, "
    f"raw_payload_json string, date date, value {LEVEL_TYPE}, created_at timestamp"
)
LEDGER_SCHEMA = (
    "id bigint, source string, source_series_id string, normalized_series string, "
    f"category string, region string, date date, year int, month int, value {LEVEL_TYPE}, "
    "units string, frequency string, record_hash string, created_at timestamp"
)
WEIGHTS_SCHEMA = (
    "weight_id bigint, basket_series string, normalized_series string, category string, "
    f"year int, weight {LEVEL_TYPE}"
)
METRICS_SCHEMA = (
    f"source string, normalized_series string, date date, value {LEVEL_TYPE}, "
    f"pct_change_1m {LEVEL_TYPE}, pct_change_12m {LEVEL_TYPE}, rolling_avg_3m {LEVEL_TYPE}"
)
