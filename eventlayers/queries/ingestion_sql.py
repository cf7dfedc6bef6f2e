"""DuckDB reference SQL for the ingestion queries."""

from eventlayers.queries.common_sql import (
    DOCUMENTS,
    RECORDS,
    NEW_CHANGES,
    bronze_rows,
    date_sql,
    instant,
    newest_versions,
    parse_timestamp_sql,
)

BRONZE_INGEST = f"SELECT * FROM {bronze_rows(RECORDS)}"

BRONZE_EVENT_TIME_INGEST = f"""
SELECT * EXCLUDE (pk, event_date, run_id) FROM {bronze_rows("raw_changes")}
WHERE event_timestamp > ALL (SELECT event_timestamp FROM bronze_events WHERE event_timestamp IS NOT NULL)"""

BRONZE_INCREMENTAL_INGEST = f"""
SELECT pk, feature_hash, user_id, event_type, page, amount, device, op, updated_at, event_timestamp, run_id,
    ingestion_ts
FROM {NEW_CHANGES}"""

_EVENTS_WITHOUT_CDC = """(
    SELECT user_id, event_type, timestamp, device, NULL::VARCHAR AS page, NULL::DOUBLE AS amount,
        NULL::VARCHAR AS op, NULL::VARCHAR AS updated_at
    FROM enriched_events)"""

ENRICHED_EVENT_INGEST = f"SELECT * EXCLUDE (timestamp, page, amount) FROM {bronze_rows(_EVENTS_WITHOUT_CDC)}"

CORRUPT_DOCUMENT_QUARANTINE = f"""
SELECT file_id, line_no, file_path, landed_at, text AS corrupt_record FROM {DOCUMENTS} WHERE records IS NULL"""

LANDING_FILE_MANIFEST = f"""
WITH yields AS (
    SELECT file_id, sum(len(records)) AS good, count(*) FILTER (records IS NULL) AS bad
    FROM {DOCUMENTS} GROUP BY file_id)
SELECT file_id, strlen(content) AS size_bytes, coalesce(good, 0)::BIGINT AS record_count,
    coalesce(bad, 0) AS corrupt_documents,
    first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS first_copy_id,
    CASE WHEN good > 0 AND bad > 0 THEN 'partial' WHEN good > 0 THEN 'loaded' WHEN bad > 0 THEN 'corrupt'
        ELSE 'empty' END AS status
FROM raw_files LEFT JOIN yields USING (file_id)"""

RAW_SCHEMA_DISCOVERY = f"""
WITH fields AS (
    SELECT *, json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT file_id, landed_at, record, unnest(json_keys(record)) AS field_name FROM {RECORDS}))
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, count(DISTINCT file_id) AS files, min(landed_at) AS first_landed,
    max(landed_at) AS last_landed,
    field_name IN ('user_id', 'event_type', 'timestamp', 'page', 'amount', 'device', 'op', 'updated_at') AS declared
FROM fields GROUP BY ALL"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT {date_sql("landed_at")} AS landing_date,
    CASE WHEN landed_at >= {instant("2025-08-01 00:00")} THEN record ->> 'app_version' END AS app_version,
    count(*) AS records, count(DISTINCT user_id) AS users
FROM {RECORDS} GROUP BY ALL"""

RAW_CHANGE_VALIDATION = f"""
SELECT *, concat_ws(',',
    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
    CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
    CASE WHEN {parse_timestamp_sql("timestamp")} IS NULL THEN 'bad_timestamp' END,
    CASE WHEN updated_at IS NOT NULL AND {parse_timestamp_sql("updated_at")} IS NULL THEN 'bad_updated_at' END,
    CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op' END) AS reasons
FROM raw_changes WHERE reasons <> ''"""

_COMPACTION_CUTOFF = instant("2025-07-21 00:00")

BRONZE_LOG_COMPACTION = f"""
SELECT pk, feature_hash, ingestion_ts, user_id, event_type, event_date, updated_at, op, page, amount, run_id
FROM (SELECT DISTINCT * FROM bronze_events WHERE ingestion_ts >= {_COMPACTION_CUTOFF}
      UNION ALL {newest_versions("bronze_events", f"ingestion_ts < {_COMPACTION_CUTOFF}")})"""

MODEL_INPUTS = """
SELECT user_id, event_type, ingestion_ts, model_input_flag, inference_ts, feature_hash
FROM bronze_events WHERE model_input_flag"""
