"""Hourly activity and data quality metrics, updated as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from eventlayers import schemas
from eventlayers.functions.aggregates import total
from eventlayers.functions.times import hour_start, utc_date, week_start
from eventlayers.operators.ingest import filter_complete_events, with_event_timestamp
from eventlayers.sources.tables import ParquetTable
from eventlayers.streaming.batches import StreamConfig
from eventlayers.streaming.state import deduplicate_stream

_HOURLY_ACTIVITY_KEY = ["window_start", "event_type"]
_COUNT_COLUMNS = ("events", "model_inputs", "users")


def get_hourly_activity_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, folder, schemas.HOURLY_ACTIVITY, ("week",))


def maintain_hourly_activity(
    records: DataFrame, activity_table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Count events, model inputs and exact distinct users by event-time hour and event type.

    A user is counted only in the batch where they first appear in a group, so all counts are additive.
    Each stored row tracks the ID of the last batch applied to it, which makes replays idempotent.
    """

    def process_batch(increments: DataFrame, batch_id: int) -> None:
        activity_table.recover()
        increments = increments.withColumns(
            {
                "last_batch_id": lit(batch_id).cast("long"),
                "week": week_start(utc_date("window_start")),
            }
        )
        existing_counts = activity_table.read(activity_table.partitions_of(increments))
        agg_exprs = [
            *(total(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("last_batch_id").alias("last_batch_id"),
        ]
        pending_increments = (
            increments.groupBy(*_HOURLY_ACTIVITY_KEY, "week")
            .agg(*agg_exprs)
            .join(
                existing_counts.filter(col("last_batch_id") == batch_id),
                _HOURLY_ACTIVITY_KEY,
                "left_anti",
            )
        )
        activity_table.rewrite(
            existing_counts.unionByName(pending_increments)
            .groupBy(*_HOURLY_ACTIVITY_KEY, "week")
            .agg(*agg_exprs)
        )

    events = filter_complete_events(records).withColumn(
        "window_start", hour_start("event_timestamp")
    )
    event_increments = events.select(
        *_HOURLY_ACTIVITY_KEY,
        lit(1).alias("events"),
        col("model_input_flag").cast("int").alias("model_inputs"),
    )
    user_increments = deduplicate_stream(
        events.select(*_HOURLY_ACTIVITY_KEY, "user_id")
    ).select(*_HOURLY_ACTIVITY_KEY, lit(1).alias("users"))
    return config.start(
        event_increments.unionByName(user_increments, allowMissingColumns=True),
        process_batch,
    )


def get_delivery_counts_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of delivery counts per record, hour and batch."""
    return ParquetTable(
        spark, folder, schemas.DELIVERY_COUNTS, ("landing_date", "batch_id")
    )


def get_hourly_quality_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, folder, schemas.HOURLY_QUALITY, ("landing_date",))


def _compute_hourly_quality(delivery_counts: DataFrame) -> DataFrame:
    window_columns = ["window_start", "landing_date"]
    deliveries = col("deliveries")
    records = delivery_counts.groupBy(*window_columns, *schemas.RAW_RECORD.names).agg(
        F.sum(deliveries).alias("deliveries")
    )
    violation_counts = {
        "null_user_ids": total(deliveries, col("user_id").isNull()),
        "null_event_types": total(deliveries, col("event_type").isNull()),
        "null_timestamps": total(deliveries, col("event_timestamp").isNull()),
        "duplicate_records": count_if(deliveries > 1),
    }
    return (
        with_event_timestamp(records)
        .groupBy(*window_columns)
        .agg(
            total(deliveries).alias("total_rows"),
            *(count.alias(name) for name, count in violation_counts.items()),
            F.max("event_timestamp").alias("max_event_timestamp"),
            (greatest(*violation_counts.values()) == 0).alias("passed"),
        )
    )


def monitor_quality(
    records: DataFrame,
    counts_table: ParquetTable,
    quality_table: ParquetTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain null and duplicate check results for each arrival hour.

    Past hours are rarely updated, so their records are kept in `counts_table` rather than in the
    state store, and each batch reads back only the hours it affects.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quality_table.recover()
        counts_table.replace_partitions(
            batch_df.withColumn("batch_id", lit(batch_id)), cluster=False
        )
        affected_hours = batch_df.select("window_start").distinct()
        partitions = quality_table.partitions_of(batch_df)
        quality_metrics = _compute_hourly_quality(
            counts_table.read(partitions).join(
                affected_hours, "window_start", "left_semi"
            )
        )
        quality_table.replace_keys(affected_hours, quality_metrics, partitions)

    def count_deliveries(batch_df: DataFrame) -> DataFrame:
        window_columns = [
            hour_start("landed_at").alias("window_start"),
            utc_date("landed_at").alias("landing_date"),
        ]
        return batch_df.groupBy(*window_columns, *schemas.RAW_RECORD.names).agg(
            F.count("*").alias("deliveries")
        )

    return config.start(records, process_batch, prepare=count_deliveries)
