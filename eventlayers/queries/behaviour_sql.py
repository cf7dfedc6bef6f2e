"""DuckDB SQL equivalents of the non-iterative behaviour queries."""

from eventlayers.queries.common_sql import (
    CENTS,
    CLICKS,
    IS_VALID,
    NEWEST_VERSION_FIRST,
    PATH,
    PURCHASES,
    TIMESTAMPED_EVENTS,
    date_sql,
    live_events_sql,
    sessionize_sql,
)

_WEEK_MICROS = 168 * 3_600_000_000

ACTIVITY_ROLLUP = f"""
SELECT grouping(event_date, event_type, device)::INT AS rolled_up, event_date, event_type, device,
    count(*) AS events, count(DISTINCT user_id) AS users, sum(revenue)::BIGINT AS revenue_cents
FROM (SELECT *, CASE WHEN event_type = 'purchase' THEN {CENTS} ELSE 0 END AS revenue FROM {live_events_sql()})
GROUP BY CUBE (event_date, event_type, device) HAVING count(*) > 0"""

ROLLING_ACTIVE_USERS = f"""
WITH visits AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, {date_sql("event_timestamp")} AS day FROM {TIMESTAMPED_EVENTS}))
SELECT activity_date, count(*) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d, count(DISTINCT user_id) AS active_28d,
    count(*) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM visits) JOIN visits ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date"""

RETENTION_COHORTS = f"""
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT *, date_trunc('week', {date_sql("event_timestamp")})::DATE AS week FROM {TIMESTAMPED_EVENTS})),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""

TOP_PAGES_DAILY = f"""
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY clicks DESC, users DESC, path))::INT AS page_rank,
    path, clicks, users
FROM (SELECT event_date, {PATH} AS path, count(*) AS clicks, count(DISTINCT user_id) AS users FROM {live_events_sql()}
      WHERE event_type = 'click' AND page IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
QUALIFY page_rank <= 10"""

USER_SESSIONS = f"""
SELECT user_id, session_no, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    first(event_type ORDER BY position) AS entry_type, last(event_type ORDER BY position) AS exit_type,
    count(*) AS event_count, {CLICKS} AS click_count, {PURCHASES} AS purchase_count
FROM {sessionize_sql(TIMESTAMPED_EVENTS, "event_timestamp, pk, feature_hash, ingestion_ts")} GROUP BY user_id, session_no"""

CLICK_PURCHASE_FUNNEL = f"""
WITH purchases AS (
    SELECT user_id AS buyer, epoch_us(event_timestamp) AS bought FROM {TIMESTAMPED_EVENTS} WHERE event_type = 'purchase'),
entries AS (
    SELECT user_id, min(event_timestamp) AS entered FROM {TIMESTAMPED_EVENTS} WHERE event_type = 'click' GROUP BY ALL),
conversions AS (
    SELECT *, (SELECT min(bought) FROM purchases
               WHERE buyer = user_id AND bought - epoch_us(entered) BETWEEN 1 AND {_WEEK_MICROS}) AS converted
    FROM entries)
SELECT {date_sql("entered")} AS entry_date, count(*) AS clickers, count(converted) AS buyers,
    count(*) FILTER (repeated) AS repeat_buyers, buyers / clickers AS conversion_rate,
    avg(converted - epoch_us(entered)) / 1e6 AS mean_seconds_to_purchase
FROM (SELECT *, EXISTS (FROM purchases WHERE buyer = user_id AND bought > converted) AS repeated FROM conversions)
GROUP BY entry_date"""

PURCHASE_ATTRIBUTION = f"""
WITH live AS (SELECT *, regexp_extract(page, '[?&]ref=([^&#]*)', 1) AS campaign FROM {live_events_sql()})
SELECT p.pk AS purchase_pk, p.user_id, p.amount, c.pk AS click_pk, c.event_timestamp AS click_timestamp, c.campaign
FROM (FROM live WHERE event_type = 'purchase') p
LEFT JOIN (FROM live WHERE event_type = 'click' AND campaign <> '') c ON c.user_id = p.user_id
    AND epoch_us(p.event_timestamp) - epoch_us(c.event_timestamp) BETWEEN 0 AND {_WEEK_MICROS}
QUALIFY row_number() OVER (PARTITION BY p.pk ORDER BY c.event_timestamp DESC, c.pk DESC) = 1"""

DAILY_REVENUE_RESTATEMENT = f"""
WITH reports AS (SELECT DISTINCT pk, event_date AS report_date FROM bronze_events WHERE event_type = 'purchase'),
reported AS (
    SELECT * FROM reports JOIN bronze_events USING (pk)
    WHERE {IS_VALID} AND epoch_us(ingestion_ts) < epoch_us(report_date + INTERVAL 30 HOUR)
    QUALIFY row_number() OVER (PARTITION BY report_date, pk ORDER BY {NEWEST_VERSION_FIRST}) = 1)
SELECT event_date, count(*) FILTER (NOT is_current) AS reported_purchases,
    count(*) FILTER (is_current) AS current_purchases,
    coalesce(sum({CENTS}) FILTER (NOT is_current), 0)::BIGINT AS reported_cents,
    coalesce(sum({CENTS}) FILTER (is_current), 0)::BIGINT AS current_cents,
    current_cents - reported_cents AS restated_cents
FROM (SELECT event_type, event_date, amount, false AS is_current FROM reported
      WHERE op <> 'D' AND event_date = report_date
      UNION ALL SELECT event_type, event_date, amount, true FROM {live_events_sql()})
WHERE event_type = 'purchase' AND event_date IS NOT NULL GROUP BY event_date"""

PAGE_TRANSITIONS = f"""
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (SELECT user_id, {PATH} AS from_path, lead({PATH}) OVER clicks AS to_path,
          lead(epoch_us(event_timestamp)) OVER clicks - epoch_us(event_timestamp) AS pause
      FROM {live_events_sql()} WHERE event_type = 'click' AND page IS NOT NULL AND event_timestamp IS NOT NULL
      WINDOW clicks AS (PARTITION BY user_id ORDER BY event_timestamp, pk))
WHERE pause <= 1800000000 GROUP BY from_path, to_path"""
