"""Monitoring metrics for feeds and runs: volume, arrival lag, freshness, lineage and run health."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from eventlayers.functions.aggregates import min_row_by, total
from eventlayers.functions.events import DELETE, INSERT, UPDATE, is_valid
from eventlayers.functions.times import (
    DAY,
    HOUR,
    age_in_days,
    to_micros,
    micros_between,
    utc_date,
    whole_seconds_between,
)
from eventlayers.operators import ordered
from eventlayers.operators.cdc import get_live_events
from eventlayers.operators.ingest import CHANGE_KEY_COLUMNS
from eventlayers.scratch import stage

# Audit log statuses.
SUCCESS, FAILED = "SUCCESS", "FAILED"

# Data is stale when its latest event is more than this many days old.
MAX_FRESH_DAYS = 1

_BASELINE_DAYS = 7
_LOW_VOLUME, _HIGH_VOLUME = 0.5, 1.5


def compute_freshness(df: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the latest event timestamp and its age in calendar days, or nulls if there is none."""
    max_event_ts = F.max("event_timestamp")
    return df.agg(
        max_event_ts.alias("max_event_timestamp"),
        age_in_days(max_event_ts, as_of).alias("freshness_days"),
    )


def compute_daily_freshness(
    silver: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the freshness of each event type as of every midnight in a date range.

    A device clock that runs ahead makes a stalled feed look fresh, so staleness is based only on
    credible timestamps: those no later than the row's ingestion time.
    """
    event_ts = col("event_timestamp")
    seen_from = greatest(date_add(utc_date("ingestion_ts"), 1), lit(start_date))
    arrivals = (
        silver.filter(col("event_type").isNotNull() & (seen_from <= end_date))
        .groupBy("event_type", seen_from.alias("seen_from"))
        .agg(
            count("*").alias("arrived"),
            F.max(event_ts).alias("newest"),
            F.max(when(event_ts <= col("ingestion_ts"), event_ts)).alias(
                "newest_credible"
            ),
        )
    )
    checks = arrivals.withColumn(
        "check_date", explode(sequence("seen_from", lit(end_date)))
    )
    credible_days = age_in_days(F.max("newest_credible"), col("check_date"))
    return checks.groupBy("check_date", "event_type").agg(
        F.sum("arrived").alias("rows_seen"),
        F.max("newest").alias("max_event_timestamp"),
        age_in_days(F.max("newest"), col("check_date")).alias("freshness_days"),
        F.max("newest_credible").alias("credible_timestamp"),
        credible_days.alias("credible_days"),
        coalesce(credible_days > MAX_FRESH_DAYS, lit(True)).alias("stale"),
    )


def compute_daily_volume(log: DataFrame) -> DataFrame:
    """Compare each day's ingested row count with the median of the preceding week. Empty days count as zero."""
    ingestion_date = col("ingestion_date")
    volumes = log.groupBy(utc_date("ingestion_ts").alias("ingestion_date")).agg(
        count("*").alias("row_count"), count_distinct("run_id").alias("run_count")
    )
    date_spine = volumes.agg(
        F.min(ingestion_date).alias("first"), F.max(ingestion_date).alias("last")
    ).select(explode(sequence("first", "last")).alias("ingestion_date"))
    daily_counts = date_spine.join(volumes, "ingestion_date", "left").fillna(0)
    # Explode each day into one row for itself and one for each later day whose baseline includes it.
    exploded = daily_counts.withColumn(
        "ahead", explode(sequence(lit(0), lit(_BASELINE_DAYS)))
    )
    is_same_day = col("ahead") == 0
    median = F.median(when(~is_same_day, col("row_count"))).cast("long")
    with_baseline = exploded.groupBy(
        date_add(ingestion_date, "ahead").alias("ingestion_date")
    ).agg(
        F.max(when(is_same_day, col("row_count"))).alias("row_count"),
        F.max(when(is_same_day, col("run_count"))).alias("run_count"),
        when(count_if(~is_same_day) == _BASELINE_DAYS, median).alias("baseline"),
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "warmup")
        .when(row_count < baseline * _LOW_VOLUME, "low")
        .when(row_count > baseline * _HIGH_VOLUME, "high")
        .otherwise("normal")
    )
    return with_baseline.filter(row_count.isNotNull()).withColumn("status", status)


def compute_arrival_lag(log: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from source change to ingestion, per day and op."""
    keys, lag = ["ingestion_date", "op"], col("lag")
    lags = log.filter(col("updated_at").isNotNull()).select(
        utc_date("ingestion_ts").alias("ingestion_date"),
        "op",
        whole_seconds_between("updated_at", "ingestion_ts").alias("lag"),
    )
    return (
        ordered.with_cumulative_counts(lags, keys, "lag")
        .groupBy(*keys)
        .agg(
            total("frequency").alias("changes"),
            total("frequency", lag > DAY.total_seconds()).alias("over_one_day"),
            *ordered.exact_percentiles(
                "lag", {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
            ),
            F.max(lag).alias("max_seconds"),
        )
    )


def count_watermark_misses(
    log: DataFrame, ts_columns: Sequence[str], lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the changes an incremental load would have missed for each watermark column and lookback."""
    batches = log.groupBy("ingestion_ts").agg(
        *(F.max(name).alias(name) for name in ts_columns)
    )
    watermarks = ordered.with_window_measures(
        batches,
        [],
        ["ingestion_ts"],
        **{
            f"{name}_watermark": ordered.preceding_agg(F.max, name)
            for name in ts_columns
        },
    ).drop(*ts_columns)
    first_deliveries = (
        log.groupBy(*CHANGE_KEY_COLUMNS)
        .agg(
            min_row_by(["ingestion_ts", "op", *ts_columns], by=["ingestion_ts"]).alias(
                "first"
            )
        )
        .select("first.*")
    )

    def count_misses(ts_column: str, hours: int) -> Column:
        watermark = col(f"{ts_column}_watermark")
        is_too_old = col(ts_column).isNull() | (
            micros_between(ts_column, watermark) >= to_micros(hours * HOUR)
        )
        is_missed = watermark.isNotNull() & is_too_old
        return struct(
            lit(ts_column).alias("clock"),
            lit(hours).alias("lookback_hours"),
            count("*").alias("changes"),
            count_if(is_missed).alias("missed"),
            count_if(is_missed & (col("op") == UPDATE)).alias("missed_updates"),
            count_if(is_missed & (col("op") == DELETE)).alias("missed_deletes"),
        )

    miss_counts = array(
        *(count_misses(name, hours) for name in ts_columns for hours in lookback_hours)
    )
    with_watermarks = first_deliveries.join(stage(watermarks), "ingestion_ts")
    return with_watermarks.agg(miss_counts.alias("settings")).select(inline("settings"))


def summarize_run_lineage(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Count each ingest run's rows by op and outcome, and flag runs with no successful audit record."""
    op = col("op")
    ingest_counts = log.groupBy("run_id").agg(
        count("*").alias("row_count"),
        count_if(op == INSERT).alias("inserts"),
        count_if(op == UPDATE).alias("updates"),
        count_if(op == DELETE).alias("deletes"),
        count_if(~is_valid()).alias("rejected"),
    )
    first_delivery_counts = (
        log.groupBy(*CHANGE_KEY_COLUMNS, "ingestion_ts", "run_id")
        .agg(count("*").alias("copies"))
        .groupBy(*CHANGE_KEY_COLUMNS)
        .agg(min_row_by(["run_id", "copies"], by=["ingestion_ts"]).alias("first"))
        .groupBy("first.run_id")
        .agg(F.sum("first.copies").alias("first_deliveries"))
    )
    live_counts = (
        get_live_events(log, ["run_id"])
        .groupBy("run_id")
        .agg(count("*").alias("live_rows"))
    )
    success_counts = audit.groupBy("run_id").agg(
        count_if(col("status") == SUCCESS).alias("successes")
    )
    runs = ingest_counts
    for counts in (first_delivery_counts, live_counts, success_counts):
        runs = runs.join(counts, "run_id", "left")
    return runs.fillna(0).select(
        *ingest_counts.columns,
        (col("row_count") - col("first_deliveries")).alias("redelivered"),
        "live_rows",
        (col("successes") == 0).alias("pending"),
    )


def summarize_run_health(audit: DataFrame) -> DataFrame:
    """Return each audited run's final status, and whether its input shrank or was stale.

    Each window partition has one row per run of a job, so its size depends on the schedule, not on data volume.
    """
    latest_attempt = F.max(
        struct("run_timestamp", "status", "rows_in", "freshness_days")
    )
    runs = (
        audit.distinct()
        .groupBy("job_name", "run_id")
        .agg(count("*").alias("attempts"), latest_attempt.alias("final"))
        .select(
            "job_name",
            "run_id",
            "attempts",
            "final.status",
            "final.rows_in",
            "final.freshness_days",
        )
    )
    prior_runs_window = (
        Window.partitionBy("job_name")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    success = when(col("status") == SUCCESS, struct("rows_in"))
    runs = runs.withColumn(
        "previous_rows_in",
        last(success, ignorenulls=True).over(prior_runs_window)["rows_in"],
    )
    return runs.withColumns(
        {
            "shrank": coalesce(col("rows_in") < col("previous_rows_in"), lit(False)),
            "stale": coalesce(col("freshness_days") > MAX_FRESH_DAYS, lit(False)),
        }
    )
