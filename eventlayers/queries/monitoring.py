"""Monitoring queries for data feeds and pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlayers.operators import monitoring, sketches
from eventlayers.queries.workspace import make_temp_table
from eventlayers.sources.dataset import load

FIRST_CHECK = date(2025, 4, 29)
LAST_CHECK = date(2025, 7, 1)
CLOCKS = ("event_timestamp", "updated_at")
LOOKBACK_HOURS = (0, 6, 24, 72, 168)
LAG_PERCENTS = (50, 90, 95, 99)
HOT_KEY_COLUMNS = ("user_id", "pk", "page")
HOT_SHARE, HOT_SHARE_ERROR = 0.0025, 0.0004


def freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily freshness per event type, detecting stale feeds even when masked by device clock skew."""
    return monitoring.compute_daily_freshness(
        load(spark, data_dir, "silver_events"), FIRST_CHECK, LAST_CHECK
    )


def ingestion_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ingested row counts with the preceding week to detect outages and spikes."""
    return monitoring.compute_daily_volume(load(spark, data_dir, "bronze_events"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Bronze arrival lag statistics per day and CDC operation."""
    return monitoring.compute_arrival_lag(load(spark, data_dir, "bronze_events"))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes each watermark column and lookback would miss, to help choose a safe setting."""
    return monitoring.count_watermark_misses(
        load(spark, data_dir, "bronze_events"), CLOCKS, LOOKBACK_HOURS
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingestion run's loaded rows, remaining live rows and audit status."""
    return monitoring.summarize_run_lineage(
        load(spark, data_dir, "bronze_events"), load(spark, data_dir, "audit_runs")
    )


def audit_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audited runs, flagging failures, retries, drops in input row count and stale data."""
    return monitoring.summarize_run_health(load(spark, data_dir, "audit_runs"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users from stored daily sketches."""
    daily_sketches = sketches.daily_user_sketches(
        load(spark, data_dir, "silver_events")
    )
    sketch_table = make_temp_table(
        daily_sketches, "daily_user_sketches", partition_by=("day",)
    )
    sketch_table.replace_partitions(daily_sketches)
    return sketches.estimate_distinct_users(sketch_table.read())


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event age at ingestion, to decide how long partitions accept late data."""
    return sketches.estimate_arrival_lag_quantiles(
        load(spark, data_dir, "bronze_events"), LAG_PERCENTS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among users, event keys and pages, such as bots and stuck clients."""
    return sketches.find_heavy_hitters(
        load(spark, data_dir, "bronze_events"),
        HOT_KEY_COLUMNS,
        HOT_SHARE,
        HOT_SHARE_ERROR,
    )
