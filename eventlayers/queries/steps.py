"""Individual pipeline steps exposed as queries, so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from eventlayers.operators import cdc, documents, features, ingest, monitoring, quality
from eventlayers.plans import bronze, gold, silver
from eventlayers.plans.quality import check_silver
from eventlayers.queries.ingestion import LOOKBACK
from eventlayers.queries.state import LATE_BATCH_START
from eventlayers.queries.workspace import (
    INGEST_RUN,
    SILVER_RUN,
    restore_landing_folder,
    create_temp_lake,
    register_in_temp_database,
)
from eventlayers.run import Run
from eventlayers.scratch import stage
from eventlayers.sources import archive, landing
from eventlayers.sources.dataset import get_input_table, load

DAY_BEFORE_RUN = Run.at("2025-06-29T06:00:00")


def _parse_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_documents(
        landing.read_documents(spark, restore_landing_folder(spark, data_dir))
    )


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from a folder of JSON and JSON Lines files using the declared raw schema."""
    return documents.explode_records(_parse_landing_folder(spark, data_dir))


def corrupt_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ID and raw text of each malformed document in the landing folder."""
    corrupt_df = documents.select_corrupt_documents(
        _parse_landing_folder(spark, data_dir)
    )
    return corrupt_df.select(
        archive.extract_restored_file_id().alias("file_id"), "corrupt_record"
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver with its declared schema."""
    return get_input_table(spark, data_dir, "silver_events").read()


def bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze after an initial full load of the raw changes."""
    table = create_temp_lake(spark).bronze
    bronze.ingest_records(load(spark, data_dir, "raw_changes"), table, INGEST_RUN)
    return table.read()


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches to Bronze and count rows per run. The second append preserves existing rows."""
    bronze_df = load(spark, data_dir, "bronze_events")
    table = create_temp_lake(spark).bronze
    table.append(bronze_df.filter(col("ingestion_ts") < LATE_BATCH_START))
    table.append(bronze_df.filter(col("ingestion_ts") >= LATE_BATCH_START))
    return table.read().groupBy("run_id").agg(count("*").alias("row_count"))


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after a dynamic partition overwrite with Bronze's live events."""
    table = create_temp_lake(spark).silver
    table.append(load(spark, data_dir, "silver_events"))
    table.replace_partitions(
        cdc.get_live_events(load(spark, data_dir, "bronze_events"))
    )
    return table.read()


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two daily snapshots to a Gold table and return both."""
    silver_df = load(spark, data_dir, "silver_events")
    gold_table = create_temp_lake(spark).gold
    for run in (DAY_BEFORE_RUN, SILVER_RUN):
        gold.write_snapshot(
            cdc.filter_ingested_by(silver_df, run.time), gold_table, run.day
        )
    return gold_table.read()


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report after two runs. The second report overwrites the first."""
    silver_table = get_input_table(spark, data_dir, "silver_events")
    report_table = create_temp_lake(spark).quality_report
    for run in (DAY_BEFORE_RUN, SILVER_RUN):
        check_silver(silver_table, report_table, run)
    return report_table.read().drop("null_checks", "schema_findings", "schema_passed")


def audit_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log after two runs. Each run appends one record."""
    silver_table = get_input_table(spark, data_dir, "silver_events")
    lake = create_temp_lake(spark)
    for run in (DAY_BEFORE_RUN, SILVER_RUN):
        gold.publish_snapshot(
            silver_table, lake.gold, lake.audit_log, run, as_known_then=True
        )
    return lake.audit_log.read()


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record written by one Gold run over all of Silver."""
    lake = create_temp_lake(spark)
    gold.publish_snapshot(
        get_input_table(spark, data_dir, "silver_events"),
        lake.gold,
        lake.audit_log,
        SILVER_RUN,
    )
    return lake.audit_log.read()


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register Bronze in the catalog and count rows per source with Spark SQL."""
    table = register_in_temp_database(
        get_input_table(spark, data_dir, "bronze_events"), "bronze_events"
    )
    return spark.sql(
        "SELECT source, count(*) AS row_count FROM IDENTIFIER(?) GROUP BY source",
        [table.name],
    )


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then register it in the catalog and count rows per partition."""
    table = create_temp_lake(spark).silver
    table.append(load(spark, data_dir, "silver_events"))
    registered_df = register_in_temp_database(table, "silver_events").read_by_name()
    return registered_df.groupBy(*table.partition_by).agg(count("*").alias("row_count"))


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event timestamp and update timestamp in Bronze."""
    return ingest.compute_high_watermarks(
        load(spark, data_dir, "bronze_events"), ["event_timestamp", "updated_at"]
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw changes whose event time is strictly after Bronze's high watermark."""
    watermark = ingest.get_watermark(
        load(spark, data_dir, "bronze_events"), "event_timestamp"
    )
    changes_df = ingest.with_event_timestamp(load(spark, data_dir, "raw_changes"))
    return ingest.filter_after_watermark(changes_df, "event_timestamp", watermark)


def incremental_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the next incremental load would append, without writing to Bronze."""
    incoming_df = ingest.to_bronze_rows(
        load(spark, data_dir, "raw_changes"), INGEST_RUN
    )
    bronze_df = load(spark, data_dir, "bronze_events")
    recent_df = incoming_df.filter(
        ingest.is_within_lookback(
            ingest.get_watermark(bronze_df, "updated_at"), LOOKBACK
        )
    )
    return ingest.filter_new_changes(
        stage(ingest.distinct_changes(recent_df.select(*bronze_df.columns))), bronze_df
    )


def enrich_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lineage columns of enriched events with the ingestion run's values."""
    return ingest.with_lineage(load(spark, data_dir, "enriched_events"), INGEST_RUN)


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw change with a hash of its fields."""
    return ingest.with_feature_hash(load(spark, data_dir, "raw_changes"))


def primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the primary key, shared by all versions of an event, to each raw change."""
    return ingest.with_primary_key(
        ingest.with_event_timestamp(load(spark, data_dir, "raw_changes"))
    )


def cdc_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate `op` and a parsed `updated_at` for each raw change, using defaults for missing values."""
    return ingest.with_cdc_columns(load(spark, data_dir, "raw_changes"))


def derive_event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed event timestamp to each raw change, or null if parsing fails."""
    return ingest.with_event_timestamp(load(spark, data_dir, "raw_changes"))


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed timestamp and UTC partition date to each enriched event."""
    return ingest.with_event_date(
        ingest.with_event_timestamp(load(spark, data_dir, "enriched_events"))
    )


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze changes that have both a user ID and an event type."""
    return cdc.filter_valid_changes(load(spark, data_dir, "bronze_events"))


def latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Bronze version of each key, including tombstones."""
    return cdc.get_latest_versions(load(spark, data_dir, "bronze_events"))


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver without tombstones or rows with a null `op`."""
    return cdc.drop_tombstones(load(spark, data_dir, "silver_events"))


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven Silver columns from Bronze, dropping the payload."""
    return load(spark, data_dir, "bronze_events").select(*cdc.SILVER_COLUMNS)


def late_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a late-arriving batch into Silver and return all rows. The result matches a full rebuild."""
    bronze_df = load(spark, data_dir, "bronze_events")
    table = create_temp_lake(spark).silver
    is_late = col("ingestion_ts") >= LATE_BATCH_START
    silver.write_live_events(bronze_df.filter(~is_late), table)
    silver.merge_late_changes(bronze_df.filter(is_late), bronze_df, table)
    return table.read()


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's live click and purchase events."""
    return features.current_features(load(spark, data_dir, "silver_events")).select(
        "user_id", *features.COUNT_COLUMNS
    )


def last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, type and feature hash of each user's latest live event."""
    return features.current_features(load(spark, data_dir, "silver_events")).select(
        "user_id", *features.LAST_EVENT_COLUMNS
    )


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the count features and last-event features on user ID."""
    return features.join_features(
        conditional_counts(spark, data_dir), last_event(spark, data_dir)
    )


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold snapshot rows with their training date, without writing them."""
    return features.to_snapshot(
        features.user_activity(load(spark, data_dir, "silver_events")), SILVER_RUN.day
    )


def max_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each user's latest live event of any type."""
    return snapshot_stamp(spark, data_dir).select("user_id", "max_event_timestamp")


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of calendar days since each user's last event."""
    return snapshot_stamp(spark, data_dir).select(
        "user_id", "days_since_last_event", "data_freshness_days"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a Gold run would read and write."""
    return features.activity_with_row_stats(load(spark, data_dir, "silver_events")).agg(
        *features.row_count_aggregates()
    )


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's latest event timestamp and its age in days."""
    return monitoring.compute_freshness(
        load(spark, data_dir, "silver_events"), SILVER_RUN.day
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each required Silver column."""
    return quality.null_profile(load(spark, data_dir, "silver_events"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (user_id, event_timestamp) keys that have more than one Silver row."""
    return quality.compute_quality_metrics(
        load(spark, data_dir, "silver_events")
    ).select("duplicate_records")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users in Silver, counting null as one user."""
    return quality.compute_quality_metrics(
        load(spark, data_dir, "silver_events")
    ).select("distinct_users")


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's quality metrics and pass/fail status, without writing a report."""
    return quality.compute_quality_metrics(load(spark, data_dir, "silver_events"))
