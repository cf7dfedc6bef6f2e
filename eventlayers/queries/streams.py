"""Streaming queries that replay a stored table in batches, restarting the job after each batch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from eventlayers import schemas
from eventlayers.functions.times import age_in_days, parse_iso_timestamp
from eventlayers.plans.feature_store import FeatureStore
from eventlayers.queries.workspace import BRONZE_RUN, make_temp_path, create_temp_lake
from eventlayers.scratch import create_scratch_dir
from eventlayers.sources import archive
from eventlayers.sources.dataset import load
from eventlayers.streaming import hourly, ingest, layers, visits
from eventlayers.streaming.batches import StreamConfig, deliveries, replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files into Bronze as they arrive in a landing folder."""
    lake = create_temp_lake(spark)
    landing_dir = create_scratch_dir(spark, "landing")
    bronze_table = replace(
        lake.bronze,
        schema=schemas.extend_schema(schemas.BRONZE, file_path=StringType()),
    )
    config = StreamConfig(make_temp_path(spark, "progress"))
    for files_df in deliveries(load(spark, data_dir, "raw_files"), col("landed_at")):
        archive.restore_files(files_df, landing_dir)
        ingest.ingest_landing_folder(
            landing_dir, bronze_table, lake.corrupt_documents, config
        ).awaitTermination()
    change_columns = [
        "pk",
        "user_id",
        "event_type",
        "event_timestamp",
        "updated_at",
        "op",
        "page",
        "amount",
        "run_id",
    ]
    return bronze_table.read_or_empty().select(
        archive.extract_restored_file_id().alias("file_id"), *change_columns
    )


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a change stream, regardless of how often or how late a change is delivered."""
    output_table = ingest.get_distinct_changes_table(
        spark, make_temp_path(spark, "distinct_changes")
    )
    replay(
        load(spark, data_dir, "raw_changes"),
        col("landed_at"),
        lambda stream_df, config: ingest.deduplicate_changes(
            stream_df, output_table, config
        ),
    )
    return output_table.read_or_empty().drop("batch_id")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a change stream, including late updates and deletes, into a partitioned Silver table."""
    silver_table = create_temp_lake(spark).silver
    replay(
        load(spark, data_dir, "bronze_events"),
        col("ingestion_ts"),
        lambda stream_df, config: layers.maintain_silver(
            stream_df, silver_table, config
        ),
    )
    return silver_table.read_or_empty()


def stream_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update user features from a change stream, retracting deleted events."""
    store = FeatureStore(spark, make_temp_path(spark, "current_features"))
    replay(
        load(spark, data_dir, "bronze_events"),
        col("ingestion_ts"),
        lambda stream_df, config: layers.maintain_features(stream_df, store, config),
    )
    recency = age_in_days("last_event_timestamp", BRONZE_RUN.day)
    return store.read().withColumn("days_since_last_event", recency)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, model inputs and users per hourly event-time window from an out-of-order stream."""
    activity_table = hourly.get_hourly_activity_table(
        spark, make_temp_path(spark, "hourly_activity")
    )
    replay(
        load(spark, data_dir, "enriched_events"),
        parse_iso_timestamp("ingestion_ts"),
        lambda stream_df, config: hourly.maintain_hourly_activity(
            stream_df, activity_table, config
        ),
    )
    return activity_table.read_or_empty().drop("last_batch_id", "week")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null and duplicate checks for each hour in which changes arrived."""
    counts_table = hourly.get_delivery_counts_table(
        spark, make_temp_path(spark, "delivery_counts")
    )
    quality_table = hourly.get_hourly_quality_table(
        spark, make_temp_path(spark, "hourly_quality")
    )
    replay(
        load(spark, data_dir, "raw_changes"),
        col("landed_at"),
        lambda stream_df, config: hourly.monitor_quality(
            stream_df, counts_table, quality_table, config
        ),
    )
    return quality_table.read_or_empty().drop("landing_date")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize an event stream, merging two sessions when a late event closes the gap between them."""
    changes_table = visits.get_session_changes_table(
        spark, make_temp_path(spark, "session_changes")
    )
    sessions_table = visits.get_sessions_table(spark, make_temp_path(spark, "sessions"))
    replay(
        load(spark, data_dir, "enriched_events"),
        parse_iso_timestamp("ingestion_ts"),
        lambda stream_df, config: visits.maintain_sessions(
            stream_df, changes_table, sessions_table, config
        ),
    )
    return sessions_table.read_or_empty().drop("start_date")


def stream_clicks_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed purchase to the user's clicks in the preceding 30 minutes."""
    events_table = visits.get_shopping_events_table(
        spark, make_temp_path(spark, "shopping_events")
    )
    matches_table = visits.get_purchase_clicks_table(
        spark, make_temp_path(spark, "purchase_clicks")
    )
    replay(
        load(spark, data_dir, "enriched_events"),
        parse_iso_timestamp("ingestion_ts"),
        lambda stream_df, config: visits.match_clicks_to_purchases(
            stream_df, stream_df, events_table, matches_table, config
        ),
    )
    return matches_table.read_or_empty().drop("purchase_date")
