"""Data profiling: column statistics, hash collisions and feature drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventlayers.functions.aggregates import total
from eventlayers.functions.events import is_click, is_purchase
from eventlayers.functions.times import utc_date
from eventlayers.operators.cdc import filter_behavioural_events
from eventlayers.operators.keys import aggregate_by_key

DRIFT_BUCKET_STARTS = (0, 1, 2, 4, 8, 16, 32)

# Added to every bucket count so that the logarithm is defined for empty buckets.
_SMOOTHING = 0.5

_RECORD_FIELDS = (
    "pk",
    "user_id",
    "event_type",
    "timestamp",
    "page",
    "amount",
    "device",
)


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, empty and exact distinct counts, length range and top value in a single scan."""
    value = col("value")
    frequency = col("frequency")
    # Add a zero-weight row of nulls so that every column is reported even when the table is empty.
    null_columns = [lit(None).cast("string").alias(name) for name in columns]
    weighted = df.select(*columns, lit(1).alias("weight")).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(
            *null_columns, lit(0).alias("weight")
        )
    )
    frequencies = (
        weighted.unpivot("weight", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("frequency"))
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return frequencies.groupBy("column_name").agg(
        total(frequency).alias("total_rows"),
        total(frequency, value.isNull()).alias("null_count"),
        total(frequency, value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def find_hash_collisions(log: DataFrame) -> DataFrame:
    """Find `feature_hash` values shared by different records, which can happen when hashing skips nulls.

    A first pass over the hashes alone finds the repeated ones, so full records are shuffled only for those.
    """
    hashed = log.withColumn("short_hash", xxhash64("feature_hash"))
    repeated_hashes = aggregate_by_key(
        hashed, ["short_hash"], F.count("*").alias("count")
    ).filter(col("count") > 1)
    records = (
        hashed.join(repeated_hashes, "short_hash", "left_semi")
        .groupBy("feature_hash", *_RECORD_FIELDS)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("ingestion_ts").alias("first_delivery"),
        )
    )
    hash_stats = records.groupBy("feature_hash").agg(
        F.count("*").alias("distinct_records"),
        count_distinct("pk").alias("distinct_keys"),
        F.sum("deliveries").alias("row_count"),
        F.min("first_delivery").alias("first_ingested"),
    )
    return hash_stats.filter(col("distinct_records") > 1)


def _feature_aggs_before(cutoff_date: date) -> dict[str, Column]:
    """Build feature aggregates over a user's events before `cutoff_date`; all null if there are none."""
    is_before_cutoff = col("day") < cutoff_date
    recency = datediff(lit(cutoff_date), F.max(when(is_before_cutoff, col("day"))))
    return {
        "click_count": when(
            recency.isNotNull(), count_if(is_before_cutoff & is_click())
        ),
        "purchase_count": when(
            recency.isNotNull(), count_if(is_before_cutoff & is_purchase())
        ),
        "days_since_last_event": recency,
    }


def _histogram(value: Column, bucket_starts: Sequence[int]) -> Column:
    """Build an aggregate that returns the number of values in each bucket as an array."""
    tail_counts = [count_if(value >= start) for start in bucket_starts]
    return array(
        *(
            count - next_count
            for count, next_count in zip(tail_counts, [*tail_counts[1:], lit(0)])
        )
    )


def compute_feature_drift(
    silver: DataFrame,
    base_date: date,
    current_date: date,
    bucket_starts: Sequence[int] = DRIFT_BUCKET_STARTS,
) -> DataFrame:
    """Compute the population stability index (PSI) of each Gold feature between two snapshot dates, by bucket."""
    snapshot_aggs = {
        "base": _feature_aggs_before(base_date),
        "current": _feature_aggs_before(current_date),
    }
    events = filter_behavioural_events(silver).withColumn(
        "day", utc_date("event_timestamp")
    )
    user_features = events.groupBy("user_id").agg(
        *(
            agg.alias(f"{snapshot}_{name}")
            for snapshot, aggs in snapshot_aggs.items()
            for name, agg in aggs.items()
        )
    )
    histogram_aggs = [
        struct(
            lit(name).alias("feature"),
            *(
                _histogram(col(f"{s}_{name}"), bucket_starts).alias(s)
                for s in snapshot_aggs
            ),
        )
        for name in snapshot_aggs["base"]
    ]
    histograms = user_features.agg(array(*histogram_aggs).alias("features")).select(
        inline("features")
    )

    def compute_proportions(snapshot: str) -> Column:
        smoothed = transform(snapshot, lambda count: count + _SMOOTHING)
        smoothed_total = aggregate(smoothed, lit(0.0), lambda acc, count: acc + count)
        return transform(smoothed, lambda count: count / smoothed_total)

    psi_terms = zip_with(
        compute_proportions("base"),
        compute_proportions("current"),
        lambda old, new: (new - old) * F.log(new / old),
    )
    buckets = arrays_zip(
        lit(list(bucket_starts)).alias("bucket_start"),
        col("base").alias("base_users"),
        col("current").alias("current_users"),
        psi_terms.alias("drift_term"),
    )
    total_drift = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return histograms.select(
        "feature", inline(buckets), total_drift.alias("total_drift")
    )
