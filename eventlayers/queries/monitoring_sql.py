"""DuckDB reference SQL for the exact (non-approximate) monitoring queries."""

from eventlayers.queries.common_sql import (
    IS_VALID,
    date_sql,
    datediff_sql,
    live_events_sql,
)

FRESHNESS_MONITOR = f"""
SELECT check_date, event_type, count(*) AS rows_seen, max(event_timestamp) AS max_event_timestamp,
    {datediff_sql("check_date", "max_event_timestamp")} AS freshness_days,
    max(event_timestamp) FILTER (event_timestamp <= ingestion_ts) AS credible_timestamp,
    {datediff_sql("check_date", "credible_timestamp")} AS credible_days, coalesce(credible_days > 1, true) AS stale
FROM (SELECT DATE '2025-04-29' + range::INT AS check_date FROM range(64))
JOIN silver_events ON {date_sql("ingestion_ts")} < check_date
WHERE event_type IS NOT NULL GROUP BY check_date, event_type"""

INGESTION_VOLUME_MONITOR = f"""
WITH dated AS (SELECT {date_sql("ingestion_ts")} AS ingestion_date, run_id FROM bronze_events),
calendar AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS ingestion_date
    FROM dated),
days AS (
    SELECT ingestion_date, count(run_id) AS row_count, count(DISTINCT run_id) AS run_count
    FROM calendar LEFT JOIN dated USING (ingestion_date) GROUP BY ingestion_date)
SELECT *, CASE WHEN baseline IS NULL THEN 'warmup' WHEN row_count < 0.5 * baseline THEN 'low'
    WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'normal' END AS status
FROM (SELECT *, CASE WHEN count(*) OVER week = 7 THEN quantile_disc(row_count, 0.5) OVER week END AS baseline
      FROM days WINDOW week AS (ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

LATE_ARRIVAL_PROFILE = f"""
SELECT ingestion_date, op, changes, over_one_day, lags[(50 * changes + 99) // 100] AS p50_seconds,
    lags[(95 * changes + 99) // 100] AS p95_seconds, lags[(99 * changes + 99) // 100] AS p99_seconds,
    lags[changes] AS max_seconds
FROM (SELECT ingestion_date, op, count(*) AS changes, count(*) FILTER (lag > 86400) AS over_one_day,
          list(lag ORDER BY lag) AS lags
      FROM (SELECT {date_sql("ingestion_ts")} AS ingestion_date, op,
                floor((epoch_us(ingestion_ts) - epoch_us(updated_at)) / 1000000)::BIGINT AS lag
            FROM bronze_events WHERE updated_at IS NOT NULL)
      GROUP BY ingestion_date, op)"""

WATERMARK_LOSS_AUDIT = " UNION ALL ".join(
    f"""(
    WITH loads AS (SELECT ingestion_ts, max({watermark_column}) AS newest FROM bronze_events GROUP BY ingestion_ts),
    judged AS (
        SELECT op, epoch_us({watermark_column}) AS own,
            (SELECT epoch_us(max(newest)) FROM loads WHERE loads.ingestion_ts < c.ingestion_ts) AS watermark
        FROM (FROM bronze_events
              QUALIFY row_number() OVER (PARTITION BY pk, feature_hash ORDER BY ingestion_ts) = 1) c)
    SELECT '{watermark_column}' AS clock, lookback_hours, (SELECT count(*) FROM judged) AS changes, count(watermark) AS missed,
        count(*) FILTER (op = 'U') AS missed_updates, count(*) FILTER (op = 'D') AS missed_deletes
    FROM (SELECT unnest([0, 6, 24, 72, 168]) AS lookback_hours)
    LEFT JOIN judged ON watermark IS NOT NULL AND coalesce(own <= watermark - lookback_hours * 3600000000, true)
    GROUP BY lookback_hours)"""
    for watermark_column in ("event_timestamp", "updated_at")
)

RUN_LINEAGE = f"""
SELECT run_id, count(*) AS row_count, count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
    count(*) FILTER (op = 'D') AS deletes, count(*) FILTER (NOT ({IS_VALID})) AS rejected,
    count(*) FILTER (ingestion_ts > first_delivery) AS redelivered,
    (SELECT count(*) FROM {live_events_sql()} l WHERE l.run_id = b.run_id) AS live_rows,
    run_id NOT IN (SELECT run_id FROM audit_runs WHERE status = 'SUCCESS') AS pending
FROM (SELECT *, min(ingestion_ts) OVER (PARTITION BY pk, feature_hash) AS first_delivery FROM bronze_events) b
GROUP BY run_id"""

AUDIT_RUN_HEALTH = """
WITH finals AS (
    SELECT job_name, run_id, count(*) OVER (PARTITION BY job_name, run_id) AS attempts, status, rows_in, freshness_days
    FROM (SELECT DISTINCT * FROM audit_runs)
    QUALIFY row_number() OVER (PARTITION BY job_name, run_id
        ORDER BY run_timestamp DESC, status DESC, rows_in DESC NULLS LAST, freshness_days DESC NULLS LAST) = 1)
SELECT f.*, p.rows_in AS previous_rows_in, coalesce(f.rows_in < p.rows_in, false) AS shrank,
    coalesce(f.freshness_days > 1, false) AS stale
FROM finals f LEFT JOIN (FROM finals WHERE status = 'SUCCESS') p ON p.job_name = f.job_name AND p.run_id < f.run_id
QUALIFY row_number() OVER (PARTITION BY f.job_name, f.run_id ORDER BY p.run_id DESC) = 1"""
