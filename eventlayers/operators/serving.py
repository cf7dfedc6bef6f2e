"""Serving queries for dashboards and model teams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from eventlayers.operators.features import COUNT_COLUMNS, LAST_EVENT_COLUMNS

# Identifier and lineage columns for changes used as model input.
MODEL_INPUT_COLUMNS = (
    "user_id",
    "event_type",
    "ingestion_ts",
    "model_input_flag",
    "inference_ts",
    "feature_hash",
)


def model_inputs(log: DataFrame) -> DataFrame:
    """Return every change flagged as model input, including all versions and duplicates."""
    return log.filter("model_input_flag").select(*MODEL_INPUT_COLUMNS)


def _filter_snapshot_users(gold: DataFrame, training_date: date) -> DataFrame:
    return gold.filter(
        (col("training_date") == training_date) & col("user_id").isNotNull()
    )


def get_clicks_vs_purchases(gold: DataFrame, training_date: date) -> DataFrame:
    return _filter_snapshot_users(gold, training_date).select("user_id", *COUNT_COLUMNS)


def get_latest_user_events(gold: DataFrame, training_date: date) -> DataFrame:
    return _filter_snapshot_users(gold, training_date).select(
        "user_id", *LAST_EVENT_COLUMNS, "days_since_last_event"
    )


def compute_recency_distribution(gold: DataFrame, training_date: date) -> DataFrame:
    return (
        _filter_snapshot_users(gold, training_date)
        .groupBy("days_since_last_event")
        .agg(count("*").alias("users"))
    )
