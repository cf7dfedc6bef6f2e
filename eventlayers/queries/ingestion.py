"""Queries for ingesting raw data into the Bronze change log."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StringType, StructField, TimestampType

from eventlayers import schemas
from eventlayers.functions.times import utc_date
from eventlayers.operators import documents, ingest, serving
from eventlayers.plans import bronze
from eventlayers.queries.workspace import (
    INGEST_RUN,
    restore_landing_folder,
    make_temp_path,
    create_temp_lake,
    make_temp_table,
    register_in_temp_database,
)
from eventlayers.run import Run, utc
from eventlayers.scratch import create_scratch_dir
from eventlayers.sources.archive import (
    explode_archived_documents,
    restore_files,
    extract_restored_file_id,
)
from eventlayers.sources.dataset import get_input_table, load
from eventlayers.sources.tables import ParquetTable

APP_VERSION_ADDED = utc("2025-08-01")
COMPACTION_HORIZON = utc("2025-07-21")
FURTHER_FIELDS_APPEAR = utc("2025-07-31")
LOOKBACK = timedelta(hours=72)
PREVIEW_ROWS = 10


def _copy_bronze_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    bronze_table = create_temp_lake(spark).bronze
    bronze_table.append(load(spark, data_dir, "bronze_events"))
    return bronze_table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a landing folder of JSON files into a new Bronze table, and read it back by name."""
    lake = create_temp_lake(spark, registered=True)
    bronze.ingest_landing_folder(
        restore_landing_folder(spark, data_dir),
        lake.bronze,
        lake.corrupt_documents,
        INGEST_RUN,
    )
    return lake.bronze.read_by_name()


def bronze_event_time_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes appended to Bronze using a strict event-time high-water mark."""
    bronze_table = _copy_bronze_table(spark, data_dir)
    bronze.ingest_by_event_time(
        load(spark, data_dir, "raw_changes"), bronze_table, INGEST_RUN
    )
    return bronze_table.read({(INGEST_RUN.run_id,)}).drop("pk", "event_date", "run_id")


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes appended to Bronze using an `updated_at` watermark with a 72-hour lookback."""
    bronze_table = _copy_bronze_table(spark, data_dir)
    bronze.ingest_records(
        load(spark, data_dir, "raw_changes"), bronze_table, INGEST_RUN, LOOKBACK
    )
    payload_columns = [
        "user_id",
        "event_type",
        "page",
        "amount",
        "device",
        "op",
        "updated_at",
        "event_timestamp",
    ]
    return bronze_table.read({(INGEST_RUN.run_id,)}).select(
        *ingest.CHANGE_KEY_COLUMNS, *payload_columns, "run_id", "ingestion_ts"
    )


def enriched_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events enriched upstream into Bronze as inserts with new lineage metadata."""
    bronze_table = create_temp_lake(spark).bronze
    bronze.ingest_records(
        load(spark, data_dir, "enriched_events"), bronze_table, INGEST_RUN
    )
    return bronze_table.read().drop("timestamp", "page", "amount")


def corrupt_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the archive's malformed files and lines, and return them with their full text."""
    parsed = documents.parse_documents(
        explode_archived_documents(load(spark, data_dir, "raw_files"))
    )
    corrupt = documents.select_corrupt_documents(parsed).select(
        "file_id", "line_no", "file_path", "landed_at", "corrupt_record"
    )
    quarantine_table = make_temp_table(corrupt, "corrupt_documents")
    quarantine_table.append_missing(corrupt, ["file_id", "line_no"])
    return quarantine_table.read()


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file's size, record count, corrupt document count and earliest identical file."""
    return documents.build_file_manifest(load(spark, data_dir, "raw_files"))


def raw_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields and JSON types in landed records to detect schema drift before it reaches Bronze."""
    return documents.discover_fields(
        explode_archived_documents(load(spark, data_dir, "raw_files"))
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `app_version` to Bronze between two loads, then count records and users per day and version."""
    raw_documents = explode_archived_documents(load(spark, data_dir, "raw_files"))
    is_first_batch = col("landed_at") < APP_VERSION_ADDED
    bronze_table = create_temp_lake(spark).bronze
    batches = [
        (is_first_batch, Run.at(APP_VERSION_ADDED), {}),
        (~is_first_batch, INGEST_RUN, {"app_version": StringType()}),
    ]
    for batch_filter, run, new_fields in batches:
        bronze_table = replace(
            bronze_table,
            schema=schemas.extend_schema(
                schemas.BRONZE, landed_at=TimestampType(), **new_fields
            ),
        )
        parsed = documents.parse_documents(
            raw_documents.filter(batch_filter),
            schemas.extend_schema(schemas.RAW_RECORD, **new_fields),
        )
        bronze_table.append(
            ingest.to_bronze_rows(
                documents.explode_records(parsed, ["landed_at"]), run
            ),
            cluster=False,
        )
    return (
        bronze_table.read()
        .groupBy(utc_date("landed_at").alias("landing_date"), "app_version")
        .agg(count("*").alias("records"), count_distinct("user_id").alias("users"))
    )


def bronze_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze in two batches and return all values of fields outside the declared schema."""
    files = load(spark, data_dir, "raw_files")
    landing_dir = create_scratch_dir(spark, "landing")
    extra_fields = [schemas.FURTHER_FIELDS, StructField("file_path", StringType())]
    lake = create_temp_lake(spark, registered=True, extra_fields=extra_fields)
    is_first_batch = col("landed_at") < FURTHER_FIELDS_APPEAR
    for batch_filter, run in (
        (is_first_batch, Run.at(FURTHER_FIELDS_APPEAR)),
        (~is_first_batch, INGEST_RUN),
    ):
        restore_files(files.filter(batch_filter), landing_dir)
        bronze.ingest_landing_folder(
            landing_dir, lake.bronze, lake.corrupt_documents, run
        )
    bronze_df = lake.bronze.read_by_name().withColumn(
        "file_id", extract_restored_file_id()
    )
    return documents.flatten_further_fields(bronze_df, ["file_id", "pk"])


def raw_change_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw changes and return the quarantined records with all their rejection reasons."""
    records = load(spark, data_dir, "raw_changes")
    rejected_table = make_temp_table(
        ingest.with_rejection_reasons(records), "rejected_changes"
    )
    bronze.validate_records(
        records, make_temp_table(records, "accepted_changes"), rejected_table
    )
    return rejected_table.read()


def bronze_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted copy of the change log without duplicates or old, superseded versions."""
    bronze_table = get_input_table(spark, data_dir, "bronze_events")
    compacted_table = bronze.write_compacted_copy(
        bronze_table, make_temp_path(spark, "compacted_bronze"), COMPACTION_HORIZON
    )
    payload_columns = [
        "user_id",
        "event_type",
        "event_date",
        "updated_at",
        "op",
        "page",
        "amount",
        "run_id",
    ]
    return compacted_table.read().select(
        *ingest.CHANGE_KEY_COLUMNS, "ingestion_ts", *payload_columns
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze by table name and return identifiers and lineage for changes flagged as model input."""
    bronze_table = register_in_temp_database(
        get_input_table(spark, data_dir, "bronze_events"), "bronze_events"
    )
    return serving.model_inputs(bronze_table.read_by_name())


def model_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary model inputs. The scan stops once the limit is reached."""
    return serving.model_inputs(load(spark, data_dir, "bronze_events")).limit(
        PREVIEW_ROWS
    )
