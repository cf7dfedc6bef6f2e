"""DuckDB reference SQL for the streaming queries, computing their final output in a single batch."""

from eventlayers.queries.common_sql import (
    CLICKS,
    IS_VALID,
    PURCHASES,
    RAW_FIELDS,
    SILVER_COLUMNS,
    bronze_rows,
    gold_rows,
    live_events_sql,
    parse_timestamp_sql,
    sessionize_sql,
)

_COMPLETE_EVENTS = f"""(
    SELECT *, {parse_timestamp_sql("timestamp")} AS event_timestamp FROM enriched_events
    WHERE {IS_VALID} AND event_timestamp IS NOT NULL)"""

_DISTINCT_EVENTS = (
    f"(SELECT DISTINCT user_id, event_type, event_timestamp FROM {_COMPLETE_EVENTS})"
)


def _truncate_to_hour_sql(timestamp_expr: str) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / 3600000000) * 3600)"


STREAM_CHANGE_DEDUP = f"""
SELECT DISTINCT user_id, event_type, event_timestamp, updated_at, op, page, amount, device
FROM {bronze_rows("raw_changes")}"""

STREAM_SILVER_UPSERT = f"SELECT {SILVER_COLUMNS} FROM {live_events_sql()}"

STREAM_GOLD_FEATURES = f"""
SELECT * EXCLUDE (max_event_timestamp, data_freshness_days, training_date)
FROM {gold_rows(live_events_sql(), "2025-07-28")}"""

STREAM_HOURLY_ACTIVITY = f"""
SELECT {_truncate_to_hour_sql("event_timestamp")} AS window_start, event_type, count(*) AS events,
    count(*) FILTER (model_input_flag) AS model_inputs, count(DISTINCT user_id) AS users
FROM {_COMPLETE_EVENTS} GROUP BY ALL"""

STREAM_QUALITY_MONITOR = f"""
SELECT window_start, count(*) AS total_rows, count(*) - count(user_id) AS null_user_ids,
    count(*) - count(event_type) AS null_event_types, count(*) - count(happened) AS null_timestamps,
    count(*) FILTER (copy_no = 2) AS duplicate_records, max(happened) AS max_event_timestamp,
    null_user_ids + null_event_types + null_timestamps + duplicate_records = 0 AS passed
FROM (SELECT *, {_truncate_to_hour_sql("landed_at")} AS window_start, {parse_timestamp_sql("timestamp")} AS happened,
          row_number() OVER (PARTITION BY window_start, {RAW_FIELDS}) AS copy_no
      FROM raw_changes)
GROUP BY window_start"""

STREAM_USER_SESSIONS = f"""
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS event_count, {CLICKS} AS click_count, {PURCHASES} AS purchase_count
FROM {sessionize_sql(_DISTINCT_EVENTS, "event_timestamp, event_type")} GROUP BY user_id, session_no"""

STREAM_CLICKS_BEFORE_PURCHASE = f"""
SELECT p.user_id, p.event_timestamp AS purchase_timestamp, count(c.user_id) AS clicks,
    min(c.event_timestamp) AS first_click, max(c.event_timestamp) AS last_click
FROM (FROM {_DISTINCT_EVENTS} WHERE event_type = 'purchase') p
LEFT JOIN (FROM {_DISTINCT_EVENTS} WHERE event_type = 'click') c
    ON c.user_id = p.user_id AND epoch_us(p.event_timestamp) - epoch_us(c.event_timestamp) BETWEEN 0 AND 1800000000
GROUP BY p.user_id, p.event_timestamp"""
