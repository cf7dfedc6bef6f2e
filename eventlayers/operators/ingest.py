"""Convert raw records to Bronze rows and select the new ones for incremental loads."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from eventlayers import schemas
from eventlayers.functions.events import DELETE, INSERT, UPDATE
from eventlayers.functions.hashing import digest
from eventlayers.functions.times import from_micros, parse_iso_timestamp, utc_date
from eventlayers.operators.keys import filter_by_key_hashes
from eventlayers.run import Run

# Natural key shared by all versions of an event.
EVENT_KEY_COLUMNS = ("user_id", "event_type", "event_timestamp")

# Deduplication key shared by all deliveries of a change.
CHANGE_KEY_COLUMNS = ("pk", "feature_hash")

# Default value of the `source` column on ingested rows.
DEFAULT_SOURCE = "crawler"


def with_event_timestamp(df: DataFrame) -> DataFrame:
    """Parse `timestamp` into `event_timestamp`, unless that column already exists."""
    if "event_timestamp" in df.columns:
        return df
    return df.withColumn("event_timestamp", parse_iso_timestamp("timestamp"))


def with_event_date(df: DataFrame) -> DataFrame:
    """Derive `event_date` from `event_timestamp`, unless that column already exists."""
    if "event_date" in df.columns:
        return df
    return df.withColumn("event_date", utc_date("event_timestamp"))


def filter_complete_events(records: DataFrame) -> DataFrame:
    """Add `event_timestamp` and keep the records with a user ID, an event type and a parseable timestamp."""
    return with_event_timestamp(records).dropna(subset=list(EVENT_KEY_COLUMNS))


def with_feature_hash(records: DataFrame) -> DataFrame:
    """Compute `feature_hash` from the declared raw fields as delivered, sorted by field name."""
    fields = sorted(set(schemas.RAW_RECORD.names) & set(records.columns))
    return records.withColumn("feature_hash", digest(records, fields))


def with_primary_key(
    df: DataFrame, key_cols: Sequence[str] = EVENT_KEY_COLUMNS
) -> DataFrame:
    """Set `pk`, the key shared by all versions of an event. An existing non-null `pk` is preserved."""
    derived_pk = digest(df, key_cols)
    return df.withColumn(
        "pk", coalesce("pk", derived_pk) if "pk" in df.columns else derived_pk
    )


def with_cdc_columns(records: DataFrame) -> DataFrame:
    """Add missing raw fields and parse timestamps. `op` defaults to insert and `updated_at` to the event time."""
    missing_fields = [
        field for field in schemas.RAW_RECORD if field.name not in records.columns
    ]
    conformed = records.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return with_event_timestamp(conformed).withColumns(
        {
            "op": coalesce("op", lit(INSERT)),
            "updated_at": coalesce(
                parse_iso_timestamp("updated_at"), "event_timestamp"
            ),
        }
    )


def with_lineage(df: DataFrame, run: Run, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add lineage columns for the ingestion run, overwriting any upstream lineage."""
    return df.withColumns(
        {
            "run_id": lit(run.run_id),
            "ingestion_ts": lit(run.time),
            "inference_ts": lit(run.time),
            "source": lit(source),
            "model_input_flag": lit(True),
        }
    )


def to_bronze_rows(
    records: DataFrame, run: Run, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Add all Bronze columns to raw records without validating, filtering or shuffling them."""
    changes = with_event_date(with_cdc_columns(with_feature_hash(records)))
    return with_lineage(with_primary_key(changes), run, source)


def compute_high_watermarks(
    change_log: DataFrame, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Return one row with the maximum of each timestamp column, or null if the column has no values."""
    return change_log.agg(*(F.max(name).alias(name) for name in timestamp_cols))


def get_watermark(change_log: DataFrame, timestamp_col: str) -> datetime | None:
    return from_micros(
        compute_high_watermarks(change_log, [timestamp_col])
        .select(unix_micros(timestamp_col))
        .first()[0]
    )


def filter_after_watermark(
    df: DataFrame, timestamp_col: str, watermark: datetime | None
) -> DataFrame:
    """Keep rows strictly after `watermark`. If it is None, keep all rows, including those with null timestamps."""
    return df if watermark is None else df.filter(col(timestamp_col) > watermark)


def is_within_lookback(watermark: datetime | None, lookback: timedelta) -> Column:
    """Return whether `updated_at` is at or after `watermark - lookback`. Always true if there is no watermark."""
    return (
        coalesce(col("updated_at") >= watermark - lookback, lit(False))
        if watermark
        else lit(True)
    )


def distinct_changes(df: DataFrame) -> DataFrame:
    """Deduplicate rows by change key. Partial aggregation combines duplicates before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in CHANGE_KEY_COLUMNS))
    sort_key = struct(
        *(name for name in df.columns if name in schemas.RAW_RECORD.names)
    )
    deduplicated = df.groupBy(*CHANGE_KEY_COLUMNS).agg(
        max_by(payload, sort_key).alias("payload")
    )
    return deduplicated.select(*CHANGE_KEY_COLUMNS, "payload.*").select(*df.columns)


def filter_new_changes(
    changes: DataFrame, change_log: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Return the `distinct_changes` rows not yet in `change_log`, which is pre-filtered to their keys.

    Either stage `changes` or pass their source rows as `keys`, which lets the join reuse the
    deduplication shuffle.
    """
    join_keys = list(CHANGE_KEY_COLUMNS)
    existing = filter_by_key_hashes(
        change_log.select(*join_keys), changes if keys is None else keys, ["pk"]
    ).distinct()
    return changes.join(existing, join_keys, "left_anti").select(*changes.columns)


def with_rejection_reasons(records: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the validation rules a record fails, or empty if it is valid."""
    rejection_rules = {
        "missing_user_id": col("user_id").isNull(),
        "missing_event_type": col("event_type").isNull(),
        "bad_timestamp": parse_iso_timestamp("timestamp").isNull(),
        "bad_updated_at": col("updated_at").isNotNull()
        & parse_iso_timestamp("updated_at").isNull(),
        "unknown_op": ~col("op").isin(INSERT, UPDATE, DELETE),
    }
    reasons = [when(condition, reason) for reason, condition in rejection_rules.items()]
    return records.withColumn("reasons", concat_ws(",", *reasons))
