"""DuckDB reference SQL for the end-to-end medallion pipeline runs."""

from eventlayers.queries.common_sql import (
    CLICKS,
    DOCUMENTS,
    PURCHASES,
    RECORDS,
    NEW_CHANGES,
    bronze_rows,
    gold_rows,
    instant,
    live_events_sql,
    quality_counts_sql,
    upsert_sql,
)

MEDALLION_FULL_RUN = f"""
WITH silver AS {live_events_sql(bronze_rows(RECORDS))}
SELECT *, (SELECT passed FROM {quality_counts_sql("silver")}) AS quality_passed FROM {gold_rows("silver", "2025-08-04")}"""

MEDALLION_INCREMENTAL_RUN = f"""
WITH log AS (FROM bronze_events UNION ALL BY NAME {NEW_CHANGES})
SELECT * FROM {gold_rows(upsert_sql("log"), "2025-08-04")}"""


def _uninterrupted_run_sql(day: str) -> str:
    landed_changes = f"(FROM raw_changes WHERE landed_at < {instant(f'{day} 00:00')})"
    return f"""
    SELECT training_date, user_id, click_count, purchase_count, last_event_timestamp, days_since_last_event
    FROM {gold_rows(live_events_sql(bronze_rows(landed_changes)), day)}"""


MEDALLION_RESTART = " UNION ALL ".join(
    map(_uninterrupted_run_sql, ("2025-07-30", "2025-08-02", "2025-08-05"))
)


def _scheduled_run_sql(previous_day: str, day: str) -> str:
    cumulative_filter = f"landed_at < {instant(f'{day} 06:00')}"
    batch_filter = (
        f"{cumulative_filter} AND landed_at >= {instant(f'{previous_day} 06:00')}"
    )
    return f"""
    SELECT '{day.replace("-", "")}_060000' AS run_id, (SELECT count(*) FROM raw_files WHERE {batch_filter}) AS new_files,
        (SELECT count(*) FROM log WHERE {batch_filter}) AS appended_rows,
        (SELECT count(*) FROM {DOCUMENTS} WHERE records IS NULL AND {batch_filter}) AS corrupt_documents,
        (SELECT count(*) FROM log WHERE {cumulative_filter}) AS bronze_rows, count(*) AS silver_rows,
        count(DISTINCT user_id) AS gold_users, {CLICKS} AS clicks, {PURCHASES} AS purchases
    FROM {live_events_sql("log", cumulative_filter)}"""


_RUN_DAYS = ("0001-01-01", "2025-07-30", "2025-08-02", "2025-08-04", "2025-08-05")

MEDALLION_NEW_FILE_RUN = f"""
WITH log AS {bronze_rows(RECORDS, "landed_at,")}
{" UNION ALL ".join(map(_scheduled_run_sql, _RUN_DAYS, _RUN_DAYS[1:]))}"""
