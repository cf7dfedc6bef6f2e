"""Shared DuckDB SQL fragments for the reference queries.

Expected results are expressed with simple ranking windows and pairwise joins, which keeps them
independent of the Spark implementation.
"""

RAW_FIELDS = "user_id, event_type, timestamp, page, amount, device, op, updated_at"

SILVER_COLUMNS = """pk, user_id, event_type, event_timestamp, event_date, updated_at, op, feature_hash,
    model_input_flag, run_id, ingestion_ts"""

OP_RANK = "CASE WHEN op = 'D' THEN 4 WHEN op = 'U' THEN 3 WHEN op = 'I' THEN 2 WHEN op IS NOT NULL THEN 1 ELSE 0 END"
NEWEST_VERSION_FIRST = (
    f"updated_at DESC NULLS LAST, {OP_RANK} DESC, feature_hash DESC, ingestion_ts DESC"
)
NEWEST_EVENT_FIRST = (
    "event_timestamp DESC NULLS LAST, pk DESC, feature_hash DESC, ingestion_ts DESC"
)

IS_VALID = "user_id IS NOT NULL AND event_type IS NOT NULL"
CLICKS = "count(*) FILTER (event_type = 'click')"
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
PATH = "regexp_extract(page, '^[^?#]*')"
CENTS = "CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT ELSE 0 END"

TIMESTAMPED_EVENTS = "(FROM silver_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND op <> 'D')"

LINEAGE = """'20250804_060000' AS run_id, TIMESTAMPTZ '2025-08-04 06:00:00+00' AS ingestion_ts,
    TIMESTAMPTZ '2025-08-04 06:00:00+00' AS inference_ts, 'crawler' AS source, true AS model_input_flag"""

DOCUMENTS = r"""(
    SELECT *, CASE
        WHEN NOT json_valid(text) THEN NULL
        WHEN json_type(text) = 'OBJECT' THEN [text::JSON]
        WHEN json_type(text) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(text, '$[*]'))
            THEN json_extract(text, '$[*]')
        END AS records
    FROM (
        SELECT file_id, file_path, landed_at, 0 AS line_no, content AS text
        FROM raw_files WHERE NOT ends_with(file_path, '.jsonl')
        UNION ALL
        SELECT file_id, file_path, landed_at, generate_subscripts(lines, 1)::INT, unnest(lines)
        FROM (SELECT *, string_split(content, chr(10)) AS lines FROM raw_files WHERE ends_with(file_path, '.jsonl')))
    WHERE NOT regexp_full_match(text, '[ \t\r\n]*'))"""

RECORDS = f"""(
    SELECT *, record ->> 'user_id' AS user_id, record ->> 'event_type' AS event_type,
        record ->> 'timestamp' AS timestamp, record ->> 'page' AS page,
        CASE WHEN json_type(record, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> 'amount')::DOUBLE END AS amount,
        record ->> 'device' AS device, record ->> 'op' AS op, record ->> 'updated_at' AS updated_at
    FROM (SELECT file_id, landed_at, unnest(records) AS record FROM {DOCUMENTS}))"""


def instant(utc_time: str) -> str:
    return f"TIMESTAMPTZ '{utc_time}:00+00'"


def date_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def datediff_sql(date_expr: str, timestamp_expr: str) -> str:
    return f"({date_expr} - {date_sql(timestamp_expr)})::INT"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with seconds, yielding null for any other format."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({column}, '{pattern}') THEN {column} || 'Z'
        WHEN regexp_full_match({column}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {column} END AS TIMESTAMPTZ)"""


def primary_key_sql(timestamp_expr: str) -> str:
    return f"sha256(concat_ws('||', user_id, event_type, epoch_us({timestamp_expr})))"


FEATURE_HASH = "sha256(concat_ws('||', amount, device, event_type, op, page, timestamp, updated_at, user_id))"


def bronze_rows(records: str, passthrough_columns: str = "") -> str:
    """Return SQL that converts raw records to Bronze rows, selecting any `passthrough_columns` first."""
    return f"""(
    SELECT {passthrough_columns} {primary_key_sql("happened")} AS pk, user_id, event_type, timestamp, page, amount, device,
        coalesce(op, 'I') AS op, coalesce(changed, happened) AS updated_at, happened AS event_timestamp,
        {date_sql("happened")} AS event_date, fingerprint AS feature_hash, {LINEAGE}
    FROM (SELECT *, {parse_timestamp_sql("timestamp")} AS happened, {parse_timestamp_sql("updated_at")} AS changed,
              {FEATURE_HASH} AS fingerprint FROM {records}))"""


NEW_CHANGES = f"""(
    SELECT * FROM {bronze_rows("raw_changes")} ANTI JOIN bronze_events USING (pk, feature_hash)
    WHERE coalesce(epoch_us(updated_at) >= (SELECT epoch_us(max(updated_at)) - 72 * 3600000000 FROM bronze_events),
                   (SELECT max(updated_at) IS NULL FROM bronze_events))
    QUALIFY row_number() OVER (PARTITION BY pk, feature_hash ORDER BY user_id DESC, event_type DESC,
        timestamp DESC, page DESC, amount DESC, device DESC, op DESC) = 1)"""


def newest_versions(change_log: str, condition: str = "true") -> str:
    return f"""(FROM {change_log} WHERE {IS_VALID} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {NEWEST_VERSION_FIRST}) = 1)"""


def live_events_sql(change_log: str = "bronze_events", condition: str = "true") -> str:
    return f"(FROM {newest_versions(change_log, condition)} WHERE op <> 'D')"


def upsert_sql(change_log: str) -> str:
    """Return SQL for the Silver table after upserting `change_log`, with each row's merge `action`."""
    return f"""(
    WITH changes AS (SELECT {SILVER_COLUMNS} FROM {change_log} WHERE {IS_VALID}),
    pooled AS (SELECT *, true AS is_change FROM changes
               UNION ALL SELECT {SILVER_COLUMNS}, false FROM silver_events SEMI JOIN changes USING (pk)),
    winners AS (FROM pooled
                QUALIFY row_number() OVER (PARTITION BY pk ORDER BY {NEWEST_VERSION_FIRST}, is_change DESC) = 1)
    SELECT {SILVER_COLUMNS}, 'untouched' AS action FROM silver_events ANTI JOIN changes USING (pk)
    UNION ALL
    SELECT {SILVER_COLUMNS}, CASE WHEN NOT is_change THEN 'kept'
        WHEN pk IN (SELECT pk FROM silver_events) THEN 'updated' ELSE 'inserted' END
    FROM winners WHERE NOT is_change OR op <> 'D')"""


def gold_rows(silver: str, day: str) -> str:
    """Return SQL that builds the Gold snapshot for `day` from the given Silver rows."""
    return f"""(
    WITH live AS (FROM {silver} WHERE op <> 'D'),
    counts AS (SELECT user_id, {CLICKS} AS click_count, {PURCHASES} AS purchase_count,
                   max(event_timestamp) AS max_event_timestamp FROM live GROUP BY user_id),
    newest AS (FROM live QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_EVENT_FIRST}) = 1)
    SELECT counts.*, event_timestamp AS last_event_timestamp, event_type AS last_event_type,
        feature_hash AS last_feature_hash,
        {datediff_sql(f"DATE '{day}'", "event_timestamp")} AS days_since_last_event,
        {datediff_sql(f"DATE '{day}'", "max_event_timestamp")} AS data_freshness_days, DATE '{day}' AS training_date
    FROM counts LEFT JOIN newest ON counts.user_id = newest.user_id)"""


SNAPSHOT = gold_rows("silver_events", "2025-06-30")


def silver_ingested_by_sql(cutoff: str) -> str:
    return f"(FROM silver_events WHERE ingestion_ts <= {instant(cutoff)})"


def audit_record(silver: str, run_time: str) -> str:
    """Return SQL for the audit record of a successful Gold run at `run_time`, e.g. '2025-06-30 06:00'."""
    max_event_ts = "make_timestamp(epoch_us(max(event_timestamp)))"
    return f"""
    SELECT strftime(TIMESTAMP '{run_time}:00', '%Y%m%d_%H%M%S') AS run_id, 'gold_user_features' AS job_name,
        count(*) AS rows_in, count(DISTINCT [user_id]) FILTER (op <> 'D') AS rows_out,
        coalesce(replace(strftime({max_event_ts}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None') AS max_event_timestamp,
        (DATE '{run_time[:10]}' - {max_event_ts}::DATE)::BIGINT AS freshness_days,
        '{run_time.replace(" ", "T")}:00' AS run_timestamp, 'SUCCESS' AS status
    FROM {silver}"""


def quality_counts_sql(silver: str) -> str:
    return f"""(
    SELECT *, null_user_id + null_event_type + null_event_timestamp + duplicate_records = 0 AS passed
    FROM (SELECT count(*) AS total_rows, count(*) - count(user_id) AS null_user_id,
              count(*) - count(event_type) AS null_event_type,
              count(*) - count(event_timestamp) AS null_event_timestamp,
              count(*) FILTER (op = 'D') AS tombstones, count(DISTINCT [user_id]) AS distinct_users,
              (SELECT count(*) FROM (SELECT 1 FROM {silver} GROUP BY user_id, event_timestamp HAVING count(*) > 1))
                  AS duplicate_records
          FROM {silver}))"""


def sessionize_sql(events: str, order_by: str) -> str:
    """Return SQL that sessionizes events, adding a per-user `position` and `session_no`."""
    return f"""(
    SELECT *, (sum(opens) OVER (PARTITION BY user_id ORDER BY position))::INT AS session_no
    FROM (SELECT *, row_number() OVER visits AS position,
              coalesce(epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER visits > 1800000000, true)::INT
                  AS opens
          FROM {events} WINDOW visits AS (PARTITION BY user_id ORDER BY {order_by})))"""
