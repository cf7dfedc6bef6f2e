"""Approximate aggregations using fixed-size sketches, for metrics that need a full shuffle to compute exactly."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from eventlayers.functions.times import utc_date, week_start, whole_seconds_between
from eventlayers.operators.cdc import filter_behavioural_events

# 2^14 registers take about 16 KB and give a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000

# Per-task frequency sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# A frequency sketch that tracks n values has an error of at most this factor / n, as a fraction of all rows.
_FREQUENCY_ERROR_FACTOR = 3.5


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of user IDs for each day."""
    # Hash the user ID first, because the sketch would skip an empty string.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION)
    events_by_day = filter_behavioural_events(silver).groupBy(
        utc_date("event_timestamp").alias("day")
    )
    return events_by_day.agg(count("*").alias("events"), user_sketch.alias("users"))


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Roll up `daily_user_sketches` into event counts and estimated distinct users per day, per week and overall."""
    periods = create_map(
        lit("day"),
        col("day"),
        lit("week"),
        week_start("day"),
        lit("all"),
        lit(None).cast("date"),
    )
    exploded = sketches.select("*", explode(periods).alias("grain", "period"))
    return (
        exploded.groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
        .drop("period")
    )


def estimate_arrival_lag_quantiles(
    log: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the lag from event time to ingestion, in seconds, per event type."""
    lag = whole_seconds_between("event_timestamp", "ingestion_ts")
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    stats_by_type = (
        log.dropna(subset=["event_type", "event_timestamp"])
        .groupBy("event_type")
        .agg(
            count("*").alias("changes"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
    )
    exploded = stats_by_type.select(
        "*", explode("quantiles").alias("percent", "lag_seconds")
    )
    return exploded.select("event_type", "percent", "changes", "lag_seconds")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find the values that make up an estimated `min_share` or more of each text column, in a single scan.

    Counts are off by at most `max_error` times the column's non-null count. Every value with a share of at
    least `min_share + max_error` is therefore reported, and none with less than `min_share - max_error`.
    """
    max_tracked = lit(ceil(_FREQUENCY_ERROR_FACTOR / max_error))
    top_k = lit(ceil(1 / (min_share - max_error)))
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        col("value").isNotNull()
    )
    sketches = (
        values.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
                "summary"
            ),
            count("*").alias("total_values"),
        )
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_combine", col("summary"), max_tracked).alias(
                "summary"
            ),
            F.sum("total_values").alias("total_values"),
        )
    )
    top_values = call_function("approx_top_k_estimate", col("summary"), top_k)
    candidates = sketches.select(
        "column_name",
        inline(top_values).alias("hot_value", "count_estimate"),
        "total_values",
    )
    return candidates.filter(col("count_estimate") >= col("total_values") * min_share)
