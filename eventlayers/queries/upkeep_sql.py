"""DuckDB SQL for the expected results of rollback, table maintenance and user erasure."""

from eventlayers.queries.common_sql import (
    IS_VALID,
    NEWEST_VERSION_FIRST,
    SNAPSHOT,
    live_events_sql,
    newest_versions,
)

_IS_NON_BACKFILL_RUN = (
    "run_id NOT IN (SELECT run_id FROM bronze_events WHERE source = 'backfill')"
)

INGEST_RUN_ROLLBACK = f"""
SELECT * FROM (
    SELECT old.pk, CASE
            WHEN old.op <> 'D' AND new.pk IS NULL THEN 'removed'
            WHEN new.pk IS NULL THEN NULL
            WHEN (old.op <> 'D') IS NOT TRUE THEN 'restored'
            WHEN old.feature_hash <> new.feature_hash OR old.ingestion_ts <> new.ingestion_ts THEN 'reverted'
        END AS action, old.run_id AS undone_run_id,
        new.user_id, new.event_type, new.event_date, new.updated_at, new.op, new.feature_hash, new.run_id
    FROM {newest_versions("bronze_events")} AS old
    LEFT JOIN {live_events_sql("bronze_events", _IS_NON_BACKFILL_RUN)} AS new ON old.pk = new.pk)
WHERE action IS NOT NULL"""

SILVER_TABLE_MAINTENANCE = f"""
SELECT event_type, event_date, count(*) AS rows_before, count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows, count(*) FILTER (fate = 'deleted') AS deleted_rows,
    count(*) FILTER (fate = 'live') AS rows_after
FROM (
    SELECT *, CASE
        WHEN NOT ({IS_VALID}) THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY pk, {IS_VALID} ORDER BY {NEWEST_VERSION_FIRST}) > 1 THEN 'superseded'
        WHEN op <> 'D' THEN 'live' ELSE 'deleted' END AS fate
    FROM silver_events)
GROUP BY event_type, event_date"""

USER_ERASURE = f"""
WITH closed AS (
    SELECT user_id FROM {newest_versions("bronze_events")}
    GROUP BY user_id HAVING bool_and(op IS NOT DISTINCT FROM 'D')),
layers AS (
    SELECT 'bronze' AS layer, event_date AS partition_date, user_id, pk FROM bronze_events
    UNION ALL SELECT 'silver', event_date, user_id, pk FROM silver_events
    UNION ALL SELECT 'gold', training_date, user_id, NULL FROM {SNAPSHOT}),
judged AS (
    SELECT *, (user_id IN (FROM closed)
        OR user_id IS NULL AND pk IN (SELECT pk FROM layers SEMI JOIN closed USING (user_id))) IS TRUE AS erased
    FROM layers)
SELECT layer, partition_date, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT erased) AS users_after
FROM judged GROUP BY layer, partition_date"""
