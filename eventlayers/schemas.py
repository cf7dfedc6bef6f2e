"""Explicit schemas. Jobs read with these and never rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_TIMESTAMP = TimestampType()
_DATE = DateType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with the given nullable fields appended."""
    return StructType([*schema.fields, *_struct(**fields).fields])


RAW_RECORD = _struct(
    user_id=_STRING,
    event_type=_STRING,
    timestamp=_STRING,
    page=_STRING,
    amount=_DOUBLE,
    device=_STRING,
    op=_STRING,
    updated_at=_STRING,
)

RAW_CHANGES = extend_schema(RAW_RECORD, landed_at=_TIMESTAMP)

RAW_FILES = _struct(
    file_id=_LONG, file_path=_STRING, landed_at=_TIMESTAMP, content=_STRING
)

ENRICHED_EVENTS = _struct(
    user_id=_STRING,
    event_type=_STRING,
    timestamp=_STRING,
    device=_STRING,
    model_input_flag=_BOOLEAN,
    feature_hash=_STRING,
    inference_ts=_STRING,
    ingestion_ts=_STRING,
    source=_STRING,
)

CORRUPT_DOCUMENTS = _struct(
    file_path=_STRING, line_no=_INT, landed_at=_TIMESTAMP, corrupt_record=_STRING
)

BRONZE = _struct(
    pk=_STRING,
    user_id=_STRING,
    event_type=_STRING,
    timestamp=_STRING,
    page=_STRING,
    amount=_DOUBLE,
    device=_STRING,
    op=_STRING,
    updated_at=_TIMESTAMP,
    event_timestamp=_TIMESTAMP,
    event_date=_DATE,
    feature_hash=_STRING,
    run_id=_STRING,
    ingestion_ts=_TIMESTAMP,
    inference_ts=_TIMESTAMP,
    source=_STRING,
    model_input_flag=_BOOLEAN,
)

# Optional Bronze column that maps each undeclared field in a record to its JSON text.
FURTHER_FIELDS = StructField("further_fields", MapType(_STRING, _STRING))

INGESTED_FILES = _struct(path=_STRING, run_id=_STRING)

SILVER = _struct(
    pk=_STRING,
    user_id=_STRING,
    event_type=_STRING,
    event_timestamp=_TIMESTAMP,
    event_date=_DATE,
    updated_at=_TIMESTAMP,
    op=_STRING,
    feature_hash=_STRING,
    model_input_flag=_BOOLEAN,
    run_id=_STRING,
    ingestion_ts=_TIMESTAMP,
)

SILVER_PARTITIONING = ("event_type", "event_date")

GOLD = _struct(
    user_id=_STRING,
    click_count=_LONG,
    purchase_count=_LONG,
    max_event_timestamp=_TIMESTAMP,
    last_event_timestamp=_TIMESTAMP,
    last_event_type=_STRING,
    last_feature_hash=_STRING,
    days_since_last_event=_INT,
    data_freshness_days=_INT,
    training_date=_DATE,
)

CURRENT_FEATURES = _struct(
    user_id=_STRING,
    click_count=_LONG,
    purchase_count=_LONG,
    last_event_timestamp=_TIMESTAMP,
    last_event_type=_STRING,
    last_feature_hash=_STRING,
)

USER_DAYS = _struct(
    user_id=_STRING,
    click_count=_LONG,
    purchase_count=_LONG,
    last_event=_struct(
        event_timestamp=_TIMESTAMP,
        pk=_STRING,
        feature_hash=_STRING,
        ingestion_ts=_TIMESTAMP,
        event_type=_STRING,
    ),
    event_date=_DATE,
)

AUDIT = _struct(
    run_id=_STRING,
    job_name=_STRING,
    rows_in=_LONG,
    rows_out=_LONG,
    max_event_timestamp=_STRING,
    freshness_days=_LONG,
    run_timestamp=_STRING,
    status=_STRING,
)

MERGED_RUNS = _struct(run_id=_STRING, row_count=_LONG)

ROLLED_BACK_RUNS = _struct(run_id=_STRING)

ERASURES = _struct(
    erased_at=_TIMESTAMP,
    users=_LONG,
    bronze_rows=_LONG,
    silver_rows=_LONG,
    gold_rows=_LONG,
)

SCHEMA_FINDINGS = _struct(
    column_name=_STRING, expected_type=_STRING, actual_type=_STRING, status=_STRING
)

QUALITY_REPORT = _struct(
    checked_at=_TIMESTAMP,
    total_rows=_LONG,
    distinct_users=_LONG,
    null_checks=MapType(_STRING, _struct(null_count=_LONG, null_percent=_DOUBLE)),
    duplicate_records=_LONG,
    schema_findings=ArrayType(SCHEMA_FINDINGS),
    schema_passed=_BOOLEAN,
    passed=_BOOLEAN,
)

DISTINCT_CHANGES = _struct(
    user_id=_STRING,
    event_type=_STRING,
    event_timestamp=_TIMESTAMP,
    updated_at=_TIMESTAMP,
    op=_STRING,
    page=_STRING,
    amount=_DOUBLE,
    device=_STRING,
    batch_id=_LONG,
)

HOURLY_ACTIVITY = _struct(
    window_start=_TIMESTAMP,
    event_type=_STRING,
    events=_LONG,
    model_inputs=_LONG,
    users=_LONG,
    last_batch_id=_LONG,
    week=_DATE,
)

DELIVERY_COUNTS = extend_schema(
    RAW_RECORD,
    window_start=_TIMESTAMP,
    deliveries=_LONG,
    landing_date=_DATE,
    batch_id=_LONG,
)

HOURLY_QUALITY = _struct(
    window_start=_TIMESTAMP,
    total_rows=_LONG,
    null_user_ids=_LONG,
    null_event_types=_LONG,
    null_timestamps=_LONG,
    duplicate_records=_LONG,
    max_event_timestamp=_TIMESTAMP,
    passed=_BOOLEAN,
    landing_date=_DATE,
)

SESSIONS = _struct(
    user_id=_STRING,
    session_start=_TIMESTAMP,
    session_end=_TIMESTAMP,
    event_count=_LONG,
    click_count=_LONG,
    purchase_count=_LONG,
    start_date=_DATE,
)

SHOPPING_EVENTS = _struct(
    user_id=_STRING, event_type=_STRING, event_timestamp=_TIMESTAMP, event_date=_DATE
)

PURCHASE_CLICKS = _struct(
    user_id=_STRING,
    purchase_timestamp=_TIMESTAMP,
    clicks=_LONG,
    first_click=_TIMESTAMP,
    last_click=_TIMESTAMP,
    purchase_date=_DATE,
)
