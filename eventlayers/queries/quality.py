"""Data quality checks and profiling queries for the stored layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType

from eventlayers import schemas
from eventlayers.operators import profiling, quality
from eventlayers.operators.features import COUNT_COLUMNS, join_features
from eventlayers.plans.quality import (
    check_silver,
    publish_validated_snapshot,
    get_quarantine_table,
)
from eventlayers.queries.workspace import SILVER_RUN, make_temp_path, create_temp_lake
from eventlayers.sources.dataset import get_input_table, load
from eventlayers.sources.records import records_to_df

EVENT_TABLES = ("raw_changes", "enriched_events", "bronze_events", "silver_events")
PROFILED_COLUMNS = (
    "pk",
    "user_id",
    "event_type",
    "timestamp",
    "page",
    "device",
    "op",
    "source",
)
DRIFT_BASE_DAY = date(2025, 6, 2)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver's null and duplicate report and return one row per checked column."""
    report_table = create_temp_lake(spark).quality_report
    check_silver(
        get_input_table(spark, data_dir, "silver_events"), report_table, SILVER_RUN
    )
    summary_columns = [
        "total_rows",
        "distinct_users",
        "duplicate_records",
        "passed",
        "checked_at",
    ]
    return quality.flatten_null_checks(
        report_table.read().select("null_checks", *summary_columns)
    )


def quality_gated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the Silver rows that pass validation and add each user's quarantined row count."""
    silver_table = get_input_table(spark, data_dir, "silver_events")
    lake = create_temp_lake(spark)
    quarantine_table = get_quarantine_table(
        silver_table, make_temp_path(spark, "set_aside")
    )
    publish_validated_snapshot(
        silver_table, lake.gold, lake.quality_report, SILVER_RUN, quarantine_table
    )
    last_event_columns = [
        "last_event_timestamp",
        "last_event_type",
        "days_since_last_event",
    ]
    quarantine_counts_df = (
        quarantine_table.read()
        .groupBy("user_id")
        .agg(count("*").alias("quarantined_rows"))
    )
    return join_features(
        lake.gold.read().select("user_id", *COUNT_COLUMNS, *last_event_columns),
        quarantine_counts_df,
    ).fillna({"quarantined_rows": 0})


def quality_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks per Silver partition to identify those that need rebuilding."""
    return quality.compute_partition_quality(load(spark, data_dir, "silver_events"))


def duplicate_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the groups that fail the duplicate check as copies, old versions or simultaneous events."""
    return quality.find_duplicate_groups(load(spark, data_dir, "silver_events"))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event table's stored schema with the declared Silver schema, column by column."""
    findings = [
        finding | {"table_name": table_name}
        for table_name in EVENT_TABLES
        for finding in quality.compare_schema(
            get_input_table(spark, data_dir, table_name).stored_schema(), schemas.SILVER
        )
    ]
    schema = schemas.extend_schema(schemas.SCHEMA_FINDINGS, table_name=StringType())
    return records_to_df(spark, findings, schema).select(
        "table_name", *schemas.SCHEMA_FINDINGS.names
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze's string columns: nulls, empty strings, cardinality, lengths and most frequent value."""
    return profiling.profile_text_columns(
        load(spark, data_dir, "bronze_events"), PROFILED_COLUMNS
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions, where deduplicating on the hash alone would merge distinct changes."""
    return profiling.find_hash_collisions(load(spark, data_dir, "bronze_events"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each Gold feature over four weeks."""
    return profiling.compute_feature_drift(
        load(spark, data_dir, "silver_events"), DRIFT_BASE_DAY, SILVER_RUN.day
    )
