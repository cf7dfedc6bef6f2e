"""DuckDB reference SQL for the feature queries."""

from eventlayers.queries.common_sql import (
    CENTS,
    CLICKS,
    NEWEST_EVENT_FIRST,
    PURCHASES,
    SNAPSHOT,
    TIMESTAMPED_EVENTS,
    audit_record,
    date_sql,
    datediff_sql,
    gold_rows,
    instant,
    live_events_sql,
    parse_timestamp_sql,
    silver_ingested_by_sql,
)

GOLD_USER_FEATURES = f"SELECT * FROM {SNAPSHOT}"

GOLD_SNAPSHOT_RERUN = f"""
SELECT training_date, user_id, click_count, purchase_count, max_event_timestamp, data_freshness_days
FROM ({gold_rows(silver_ingested_by_sql("2025-06-29 06:00"), "2025-06-29")}
      UNION ALL {gold_rows(silver_ingested_by_sql("2025-06-30 06:00"), "2025-06-30")})"""

GOLD_AUDIT_LOG = " UNION ALL ".join(
    audit_record(silver_ingested_by_sql(run_time), run_time)
    for run_time in (
        "2025-04-01 06:00",
        "2025-06-05 23:00",
        "2025-06-30 00:00",
        "2025-06-30 06:00",
    )
)

GOLD_BACKFILL = f"""
SELECT training_date, user_id, {CLICKS} AS click_count, {PURCHASES} AS purchase_count,
    max(event_timestamp) AS last_event_timestamp, first(event_type ORDER BY {NEWEST_EVENT_FIRST}) AS last_event_type,
    {datediff_sql("training_date", "max(event_timestamp)")} AS days_since_last_event
FROM (SELECT DATE '2025-06-01' + range::INT AS training_date FROM range(30))
JOIN silver_events ON epoch_us(ingestion_ts) <= epoch_us(training_date + INTERVAL 6 HOUR)
WHERE user_id IS NOT NULL AND op <> 'D'
GROUP BY training_date, user_id"""

_FEATURES = f"user_id, {CLICKS} AS clicks, {PURCHASES} AS purchases, max(event_timestamp) AS newest"

GOLD_INCREMENTAL_REFRESH = f"""
WITH o AS (
    SELECT {_FEATURES} FROM {live_events_sql(condition="ingestion_ts < " + instant("2025-07-25 00:00"))} GROUP BY user_id),
n AS (SELECT {_FEATURES} FROM {live_events_sql()} GROUP BY user_id)
SELECT user_id,
    CASE WHEN o.clicks IS NULL THEN 'insert' WHEN n.clicks IS NULL THEN 'delete' ELSE 'update' END AS action,
    n.clicks AS click_count, n.purchases AS purchase_count, n.newest AS last_event_timestamp,
    coalesce(n.clicks, 0) - coalesce(o.clicks, 0) AS click_delta,
    coalesce(n.purchases, 0) - coalesce(o.purchases, 0) AS purchase_delta
FROM o FULL JOIN n USING (user_id)
WHERE o.clicks IS DISTINCT FROM n.clicks OR o.purchases IS DISTINCT FROM n.purchases
    OR o.newest IS DISTINCT FROM n.newest"""

USER_WINDOW_FEATURES = f"""
SELECT user_id,
    count(*) FILTER (event_type = 'click' AND age <= 7) AS clicks_7d,
    count(*) FILTER (event_type = 'click' AND age <= 28) AS clicks_28d,
    count(*) FILTER (event_type = 'purchase' AND age <= 7) AS purchases_7d,
    count(*) FILTER (event_type = 'purchase' AND age <= 28) AS purchases_28d,
    (count(DISTINCT age) FILTER (age <= 28))::INT AS active_days_28d, max(age) AS tenure_days,
    nullif(max(pause), 0) AS longest_pause_days
FROM (SELECT *, age - lag(age) OVER (PARTITION BY user_id ORDER BY age) AS pause
      FROM (SELECT *, {datediff_sql("DATE '2025-06-30'", "event_timestamp")} AS age FROM {TIMESTAMPED_EVENTS}) WHERE age > 0)
GROUP BY user_id"""

USER_SPEND_FEATURES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY total_cents) - 1) // count(*) OVER ())::INT AS spend_quintile
FROM (SELECT user_id, count(*) AS purchase_count, sum({CENTS})::BIGINT AS total_cents, max({CENTS}) AS max_cents,
          {datediff_sql("DATE '2025-07-28'", "max(event_timestamp)")} AS days_since_last_purchase
      FROM {live_events_sql()} WHERE event_type = 'purchase' GROUP BY user_id)"""

FEATURES_AT_INFERENCE = f"""
SELECT i.user_id, asked AS inference_ts, {CLICKS} AS click_count, {PURCHASES} AS purchase_count,
    max(event_timestamp) AS last_event_timestamp, first(event_type ORDER BY {NEWEST_EVENT_FIRST}) AS last_event_type,
    {datediff_sql(date_sql("asked"), "max(event_timestamp)")} AS days_since_last_event
FROM (SELECT DISTINCT user_id, {parse_timestamp_sql("inference_ts")} AS asked FROM enriched_events WHERE model_input_flag) i
LEFT JOIN (FROM silver_events WHERE op <> 'D') s
    ON s.user_id = i.user_id AND event_timestamp < asked AND ingestion_ts < asked
WHERE i.user_id IS NOT NULL AND asked IS NOT NULL
GROUP BY i.user_id, asked"""

CLICKS_VS_PURCHASES = f"SELECT user_id, click_count, purchase_count FROM {SNAPSHOT} WHERE user_id IS NOT NULL"

RECENT_EVENT_SNAPSHOT = f"""
SELECT user_id, last_event_timestamp, last_event_type, last_feature_hash, days_since_last_event
FROM {SNAPSHOT} WHERE user_id IS NOT NULL"""

RECENCY_DISTRIBUTION = f"""
SELECT days_since_last_event, count(*) AS users FROM {SNAPSHOT} WHERE user_id IS NOT NULL GROUP BY ALL"""
