"""DuckDB reference SQL for the quality queries."""

from eventlayers.queries.common_sql import (
    CLICKS,
    IS_VALID,
    OP_RANK,
    PURCHASES,
    TIMESTAMPED_EVENTS,
    date_sql,
    gold_rows,
    quality_counts_sql,
)

QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, null_{column} AS null_count,
        coalesce(round_even(10000 * null_{column} / nullif(total_rows, 0), 0) / 100, 0) AS null_percent,
        total_rows, distinct_users, duplicate_records, passed, TIMESTAMPTZ '2025-06-30 06:00:00+00' AS checked_at
    FROM {quality_counts_sql("silver_events")}"""
    for column in ("user_id", "event_type", "event_timestamp")
)

QUALITY_GATED_GOLD = f"""
WITH kept AS (
    FROM silver_events WHERE {IS_VALID} AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp
        ORDER BY updated_at DESC NULLS LAST, {OP_RANK} DESC, pk DESC, feature_hash DESC, ingestion_ts DESC) = 1)
SELECT user_id, click_count, purchase_count, last_event_timestamp, last_event_type, days_since_last_event,
    (SELECT count(*) FROM silver_events s WHERE s.user_id = g.user_id)
        - (SELECT count(*) FROM kept k WHERE k.user_id = g.user_id) AS quarantined_rows
FROM {gold_rows("kept", "2025-06-30")} g"""

QUALITY_BY_PARTITION = """
SELECT event_type, event_date, count(*) AS total_rows, count(DISTINCT [user_id]) AS distinct_users,
    count(*) - count(user_id) AS null_user_ids, count(*) - count(event_timestamp) AS null_timestamps,
    count(*) FILTER (op = 'D') AS tombstones, count(*) FILTER (copy_no = 2) AS duplicate_records,
    event_type IS NOT NULL AND null_user_ids + null_timestamps + duplicate_records = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY event_type, event_date, user_id, event_timestamp) AS copy_no
      FROM silver_events)
GROUP BY event_type, event_date"""

DUPLICATE_EVENT_GROUPS = """
SELECT user_id, event_timestamp, count(*) AS row_count, count(DISTINCT pk) AS distinct_keys,
    count(DISTINCT (pk, feature_hash)) AS distinct_versions,
    CASE WHEN distinct_keys > 1 THEN 'different_events' WHEN distinct_versions > 1 THEN 'old_versions'
        ELSE 'copies' END AS cause,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM silver_events GROUP BY user_id, event_timestamp HAVING count(*) > 1"""

_EXPECTED_COLUMNS = """(VALUES
    ('pk', 'string'), ('user_id', 'string'), ('event_type', 'string'), ('event_timestamp', 'timestamp'),
    ('event_date', 'date'), ('updated_at', 'timestamp'), ('op', 'string'), ('feature_hash', 'string'),
    ('model_input_flag', 'boolean'), ('run_id', 'string'), ('ingestion_ts', 'timestamp')
) expected (column_name, expected_type)"""

SCHEMA_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, expected_type,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(column_type) END AS actual_type,
        CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN actual_type <> expected_type THEN 'mistyped' ELSE 'ok' END AS status
    FROM {_EXPECTED_COLUMNS} FULL JOIN (DESCRIBE {table}) USING (column_name)"""
    for table in ("raw_changes", "enriched_events", "bronze_events", "silver_events")
)

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count(value) AS null_count,
        count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
        min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
        first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_count
    FROM (SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS frequency FROM bronze_events)"""
    for column in (
        "pk",
        "user_id",
        "event_type",
        "timestamp",
        "page",
        "device",
        "op",
        "source",
    )
)

FINGERPRINT_COLLISIONS = """
SELECT feature_hash, count(DISTINCT (pk, user_id, event_type, timestamp, page, amount, device)) AS distinct_records,
    count(DISTINCT pk) AS distinct_keys, count(*) AS row_count, min(ingestion_ts) AS first_ingested
FROM bronze_events GROUP BY feature_hash HAVING distinct_records > 1"""


def _feature_values_sql(as_of_date: str) -> str:
    return f"""(
    UNPIVOT (SELECT user_id, {CLICKS} AS click_count, {PURCHASES} AS purchase_count,
                 (DATE '{as_of_date}' - {date_sql("max(event_timestamp)")})::BIGINT AS days_since_last_event
             FROM {TIMESTAMPED_EVENTS} WHERE {date_sql("event_timestamp")} < DATE '{as_of_date}' GROUP BY user_id)
    ON click_count, purchase_count, days_since_last_event INTO NAME name VALUE value)"""


_IN_BUCKET = "name = feature AND value >= bucket_start AND (bucket_start = 32 OR value < greatest(2 * bucket_start, 1))"

FEATURE_DRIFT = f"""
WITH buckets AS (
    SELECT feature, unnest([0, 1, 2, 4, 8, 16, 32]) AS bucket_start
    FROM (SELECT unnest(['click_count', 'purchase_count', 'days_since_last_event']) AS feature)),
counted AS (
    SELECT *, (SELECT count(*) FROM {_feature_values_sql("2025-06-02")} WHERE {_IN_BUCKET}) AS base_users,
        (SELECT count(*) FROM {_feature_values_sql("2025-06-30")} WHERE {_IN_BUCKET}) AS current_users
    FROM buckets),
shares AS (
    SELECT *, (base_users + 0.5) / (sum(base_users) OVER (PARTITION BY feature) + 3.5) AS p,
        (current_users + 0.5) / (sum(current_users) OVER (PARTITION BY feature) + 3.5) AS q
    FROM counted)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS drift_term,
    sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS total_drift
FROM shares"""
