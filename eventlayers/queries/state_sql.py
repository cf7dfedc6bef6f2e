"""DuckDB reference SQL for the state queries."""

from eventlayers.queries.common_sql import (
    IS_VALID,
    NEWEST_VERSION_FIRST,
    SILVER_COLUMNS,
    instant,
    live_events_sql,
    newest_versions,
    upsert_sql,
)

SILVER_CURRENT_STATE = f"SELECT {SILVER_COLUMNS} FROM {live_events_sql()}"

_BATCH_START = instant("2025-07-25 00:00")

SILVER_LATE_CHANGE_MERGE = f"""
SELECT event_type, event_date, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    count(*) FILTER (is_after AND ingestion_ts >= {_BATCH_START}) AS rows_from_batch,
    max(updated_at) FILTER (is_after) AS newest_update
FROM (SELECT *, false AS is_after FROM {live_events_sql(condition=f"ingestion_ts < {_BATCH_START}")}
      UNION ALL SELECT *, true FROM {live_events_sql()})
GROUP BY event_type, event_date"""

SILVER_UPSERT = f"SELECT * FROM {upsert_sql('bronze_events')}"

CATALOG_PARTITIONS = """
SELECT event_type, event_date, count(*) AS row_count, max(ingestion_ts) AS newest_ingestion
FROM silver_events GROUP BY event_type, event_date"""

PARTITION_LOOKUP = f"""
SELECT {SILVER_COLUMNS} FROM silver_events WHERE event_type = 'click' AND event_date = DATE '2025-06-17'"""

EVENT_VERSION_HISTORY = f"""
SELECT pk, updated_at AS valid_from, lead(updated_at) OVER life AS valid_to,
    (row_number() OVER life)::INT AS version_no, user_id, event_type, op, page, amount, feature_hash,
    lead(updated_at) OVER life IS NULL AND coalesce(op <> 'D', false) AS is_current
FROM (FROM bronze_events WHERE {IS_VALID} AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pk, updated_at ORDER BY {NEWEST_VERSION_FIRST}) = 1)
WINDOW life AS (PARTITION BY pk ORDER BY updated_at)"""

SILVER_AS_OF = f"""
SELECT pk, user_id, event_type, event_timestamp, updated_at, op, page, amount, device, feature_hash, run_id
FROM {live_events_sql(condition="ingestion_ts <= " + instant("2025-07-21 00:00"))}"""

SILVER_CHANGE_FEED = f"""
SELECT pk, CASE WHEN o.op IS NULL THEN 'insert' WHEN n.op IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(n.user_id, o.user_id) AS user_id, o.feature_hash AS old_hash, n.feature_hash AS new_hash,
    o.page AS old_page, n.page AS new_page, o.amount AS old_amount, n.amount AS new_amount
FROM {live_events_sql(condition="ingestion_ts < " + instant("2025-07-14 00:00"))} o
FULL JOIN {live_events_sql()} n USING (pk)
WHERE o.feature_hash IS DISTINCT FROM n.feature_hash"""

SILVER_RECONCILIATION = f"""
SELECT e.pk, CASE WHEN e.op <> 'D' THEN e.feature_hash END AS expected_hash, count(s.pk) AS stored_rows,
    CASE WHEN expected_hash IS NULL AND stored_rows = 0 THEN 'absent'
        WHEN expected_hash IS NULL THEN 'undeleted'
        WHEN stored_rows = 0 THEN 'missing'
        WHEN stored_rows > 1 THEN 'duplicated'
        WHEN bool_or(s.feature_hash = e.feature_hash) THEN 'in_sync'
        WHEN bool_or(s.updated_at > coalesce(e.updated_at, '-infinity')) THEN 'ahead'
        ELSE 'stale' END AS status
FROM {newest_versions("bronze_events")} e LEFT JOIN silver_events s ON s.pk = e.pk
GROUP BY e.pk, e.op, e.feature_hash"""

CHANGE_SEQUENCE_ANOMALIES = """
WITH timed AS (FROM bronze_events WHERE updated_at IS NOT NULL),
changes AS (SELECT DISTINCT pk, updated_at, op, feature_hash FROM timed),
placed AS (
    SELECT *, min(updated_at) FILTER (op = 'I') OVER (PARTITION BY pk) AS inserted,
        min(updated_at) FILTER (op = 'D') OVER (PARTITION BY pk) AS deleted
    FROM changes),
found AS (
    SELECT pk, 'no_insert' AS anomaly FROM placed WHERE inserted IS NULL
    UNION SELECT pk, 'repeated_insert' FROM changes WHERE op = 'I' GROUP BY pk HAVING count(*) > 1
    UNION SELECT pk, 'before_insert' FROM placed WHERE op IN ('U', 'D') AND updated_at < inserted
    UNION SELECT pk, 'revived' FROM placed WHERE op IN ('I', 'U') AND updated_at > deleted
    UNION SELECT pk, 'tie' FROM changes GROUP BY pk, updated_at HAVING count(*) > 1
    UNION SELECT pk, 'unknown_op' FROM changes WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
    UNION SELECT pk, 'moved' FROM timed GROUP BY pk HAVING count(DISTINCT event_date) > 1)
SELECT pk, anomaly, count(*) AS changes, min(updated_at) AS first_change, max(updated_at) AS last_change
FROM found JOIN changes USING (pk) GROUP BY pk, anomaly"""
