"""DuckDB reference SQL for the individual pipeline steps."""

from eventlayers.queries.common_sql import (
    DOCUMENTS,
    FEATURE_HASH,
    IS_VALID,
    LINEAGE,
    NEWEST_EVENT_FIRST,
    NEWEST_VERSION_FIRST,
    RAW_FIELDS,
    RECORDS,
    SILVER_COLUMNS,
    SNAPSHOT,
    NEW_CHANGES,
    audit_record,
    bronze_rows,
    date_sql,
    datediff_sql,
    gold_rows,
    instant,
    primary_key_sql,
    live_events_sql,
    parse_timestamp_sql,
    quality_counts_sql,
    silver_ingested_by_sql,
)
from eventlayers.queries.quality_sql import QUALITY_REPORT

_RUN_TIMESTAMPS = ("2025-06-29 06:00", "2025-06-30 06:00")

JSON_INGEST = f"SELECT {RAW_FIELDS} FROM {RECORDS}"

CORRUPT_CAPTURE = (
    f"SELECT file_id, text AS corrupt_record FROM {DOCUMENTS} WHERE records IS NULL"
)

PARQUET_SCAN = f"SELECT {SILVER_COLUMNS} FROM silver_events"

BOOTSTRAP_LOAD = f"SELECT * FROM {bronze_rows('raw_changes')}"

APPEND_SINK = "SELECT run_id, count(*) AS row_count FROM bronze_events GROUP BY run_id"

PARTITION_OVERWRITE = f"""
WITH fresh AS (SELECT {SILVER_COLUMNS} FROM {live_events_sql()})
SELECT * FROM fresh
UNION ALL
SELECT {SILVER_COLUMNS} FROM silver_events s
WHERE NOT EXISTS (FROM fresh f WHERE f.event_type = s.event_type AND f.event_date IS NOT DISTINCT FROM s.event_date)"""

SNAPSHOT_SINK = " UNION ALL ".join(
    f"SELECT * FROM {gold_rows(silver_ingested_by_sql(run_ts), run_ts[:10])}"
    for run_ts in _RUN_TIMESTAMPS
)

REPORT_SINK = f"""
SELECT {instant("2025-06-30 06:00")} AS checked_at, total_rows, distinct_users, duplicate_records, passed
FROM {quality_counts_sql("silver_events")}"""

AUDIT_SINK = " UNION ALL ".join(
    audit_record(silver_ingested_by_sql(run_ts), run_ts) for run_ts in _RUN_TIMESTAMPS
)

AUDIT_RECORD = audit_record("silver_events", "2025-06-30 06:00")

REGISTER_TABLE = (
    "SELECT source, count(*) AS row_count FROM bronze_events GROUP BY source"
)

REGISTER_PARTITIONS = "SELECT event_type, event_date, count(*) AS row_count FROM silver_events GROUP BY ALL"

HIGH_WATERMARK = "SELECT max(event_timestamp) AS event_timestamp, max(updated_at) AS updated_at FROM bronze_events"

DERIVE_EVENT_TIMESTAMP = (
    f"SELECT *, {parse_timestamp_sql('timestamp')} AS event_timestamp FROM raw_changes"
)

DERIVE_EVENT_DATE = f"""
SELECT *, {parse_timestamp_sql("timestamp")} AS event_timestamp, {date_sql("event_timestamp")} AS event_date FROM enriched_events"""

INCREMENTAL_FILTER = f"""
SELECT * FROM ({DERIVE_EVENT_TIMESTAMP})
WHERE event_timestamp > ALL (SELECT event_timestamp FROM bronze_events WHERE event_timestamp IS NOT NULL)"""

INCREMENTAL_CHANGES = f"SELECT * FROM {NEW_CHANGES}"

ENRICH_LINEAGE = f"SELECT user_id, event_type, timestamp, device, feature_hash, {LINEAGE} FROM enriched_events"

ROW_FINGERPRINT = f"SELECT *, {FEATURE_HASH} AS feature_hash FROM raw_changes"

PRIMARY_KEY = f"SELECT *, {primary_key_sql('event_timestamp')} AS pk FROM ({DERIVE_EVENT_TIMESTAMP})"

CDC_COLUMNS = f"""
SELECT * REPLACE (coalesce(op, 'I') AS op, coalesce({parse_timestamp_sql("updated_at")}, event_timestamp) AS updated_at)
FROM ({DERIVE_EVENT_TIMESTAMP})"""

REQUIRE_FIELDS = f"SELECT * FROM bronze_events WHERE {IS_VALID}"

LATEST_WINS = f"""
SELECT {SILVER_COLUMNS} FROM bronze_events
QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {NEWEST_VERSION_FIRST}) = 1"""

DROP_TOMBSTONES = f"SELECT {SILVER_COLUMNS} FROM silver_events WHERE op <> 'D'"

SILVER_PROJECTION = f"SELECT {SILVER_COLUMNS} FROM bronze_events"

LATE_CHANGE_MERGE = f"SELECT {SILVER_COLUMNS} FROM {live_events_sql()}"

CONDITIONAL_COUNTS = f"SELECT user_id, click_count, purchase_count FROM {SNAPSHOT}"

LAST_EVENT = f"""
SELECT user_id, event_timestamp AS last_event_timestamp, event_type AS last_event_type,
    feature_hash AS last_feature_hash
FROM silver_events WHERE op <> 'D'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_EVENT_FIRST}) = 1"""

FEATURE_JOIN = (
    f"SELECT * FROM ({CONDITIONAL_COUNTS}) LEFT JOIN ({LAST_EVENT}) USING (user_id)"
)

SNAPSHOT_STAMP = f"SELECT * FROM {SNAPSHOT}"

MAX_EVENT_TIME = f"SELECT user_id, max_event_timestamp FROM {SNAPSHOT}"

RECENCY_FEATURES = (
    f"SELECT user_id, days_since_last_event, data_freshness_days FROM {SNAPSHOT}"
)

ROW_COUNTS = f"SELECT rows_in, rows_out FROM ({AUDIT_RECORD})"

FRESHNESS = f"""
SELECT max(event_timestamp) AS max_event_timestamp,
    {datediff_sql("DATE '2025-06-30'", "max(event_timestamp)")} AS freshness_days
FROM silver_events"""

NULL_PROFILE = f"SELECT column_name, null_count, null_percent FROM ({QUALITY_REPORT})"

QUALITY_VERDICT = f"SELECT * FROM {quality_counts_sql('silver_events')}"

DUPLICATE_KEYS = f"SELECT duplicate_records FROM ({QUALITY_VERDICT})"

DISTINCT_USERS = f"SELECT distinct_users FROM ({QUALITY_VERDICT})"
