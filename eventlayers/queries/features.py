"""Queries for Gold user features and the dashboard datasets derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlayers.functions.times import HOUR, parse_iso_timestamp
from eventlayers.lake import Lake
from eventlayers.operators import features, serving
from eventlayers.plans import gold
from eventlayers.plans.feature_store import FeatureStore
from eventlayers.queries.state import LATE_BATCH_START
from eventlayers.queries.workspace import (
    BRONZE_RUN,
    SILVER_RUN,
    make_temp_path,
    create_temp_lake,
)
from eventlayers.run import Run
from eventlayers.sources.dataset import get_input_table, load

RERUN_TIMES = ("2025-06-29T06:00", "2025-06-30T00:00", "2025-06-30T06:00")
AUDITED_TIMES = (
    "2025-04-01T06:00",
    "2025-06-05T23:00",
    "2025-06-30T00:00",
    "2025-06-30T06:00",
)
BACKFILL_START = date(2025, 6, 1)
DAILY_RUN_TIME = 6 * HOUR


def _publish_and_read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = create_temp_lake(spark)
    gold.publish_snapshot(
        get_input_table(spark, data_dir, "silver_events"),
        lake.gold,
        lake.audit_log,
        SILVER_RUN,
    )
    return lake.gold.read()


def _replay_gold_runs(
    spark: SparkSession, data_dir: str, times: tuple[str, ...]
) -> Lake:
    silver_table = get_input_table(spark, data_dir, "silver_events")
    lake = create_temp_lake(spark)
    for run_time in times:
        gold.publish_snapshot(
            silver_table,
            lake.gold,
            lake.audit_log,
            Run.at(run_time),
            as_known_then=True,
        )
    return lake


def gold_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, audit and return the daily snapshot of each user's counts, last event and recency."""
    return _publish_and_read_gold(spark, data_dir)


def gold_snapshot_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after three runs over two days. The rerun overwrites only its own date partition."""
    snapshots = _replay_gold_runs(spark, data_dir, RERUN_TIMES).gold.read()
    return snapshots.select(
        "training_date",
        "user_id",
        *features.COUNT_COLUMNS,
        "max_event_timestamp",
        "data_freshness_days"
    )


def gold_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log after four Gold runs, each using the rows ingested as of its run time."""
    return _replay_gold_runs(spark, data_dir, AUDITED_TIMES).audit_log.read()


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a month of daily snapshots as of each day's run time, excluding null user IDs."""
    events = load(spark, data_dir, "silver_events").dropna(subset="user_id")
    gold_table = create_temp_lake(spark).gold
    gold.backfill(events, gold_table, BACKFILL_START, SILVER_RUN.day, DAILY_RUN_TIME)
    last_event_columns = [
        "last_event_timestamp",
        "last_event_type",
        "days_since_last_event",
    ]
    return gold_table.read().select(
        "training_date", "user_id", *features.COUNT_COLUMNS, *last_event_columns
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a CDC batch to the feature store and return new values and deltas for changed users."""
    change_log = load(spark, data_dir, "bronze_events")
    store = FeatureStore(spark, make_temp_path(spark, "current_features"))
    is_in_batch = col("ingestion_ts") >= LATE_BATCH_START
    store.load(change_log.filter(~is_in_batch))
    return features.count_feature_deltas(
        store.refresh(change_log.filter(is_in_batch), change_log)
    )


def user_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's 7-day and 28-day activity, tenure and longest inactivity gap."""
    return features.window_features(
        load(spark, data_dir, "silver_events"), SILVER_RUN.day
    )


def user_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency, spend and spend quintile after updates and deletes."""
    return features.spend_features(
        load(spark, data_dir, "bronze_events"), BRONZE_RUN.day
    )


def features_at_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each model inference, without leaking future data."""
    scored_events = load(spark, data_dir, "enriched_events").filter("model_input_flag")
    inferences = scored_events.select(
        "user_id", parse_iso_timestamp("inference_ts").alias("inference_ts")
    )
    return features.point_in_time_features(
        inferences, load(spark, data_dir, "silver_events")
    )


def clicks_vs_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's click and purchase counts from a published snapshot, for the dashboard."""
    return serving.get_clicks_vs_purchases(
        _publish_and_read_gold(spark, data_dir), SILVER_RUN.day
    )


def recent_event_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event and its age from a published snapshot, for the dashboard."""
    return serving.get_latest_user_events(
        _publish_and_read_gold(spark, data_dir), SILVER_RUN.day
    )


def recency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by days since their last event in a published snapshot, for the dashboard."""
    return serving.compute_recency_distribution(
        _publish_and_read_gold(spark, data_dir), SILVER_RUN.day
    )
