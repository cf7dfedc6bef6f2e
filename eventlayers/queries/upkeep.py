"""Maintenance queries that remove rows: run rollback, Silver compaction and user erasure."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from eventlayers.functions.aggregates import total
from eventlayers.functions.digests import pack_digests, unpack_digests
from eventlayers.functions.events import DELETE, is_live
from eventlayers.lake import Lake
from eventlayers.operators import cdc
from eventlayers.plans import gold, silver, upkeep
from eventlayers.queries.workspace import BRONZE_RUN, SILVER_RUN, create_temp_lake
from eventlayers.scratch import stage
from eventlayers.sources.dataset import load
from eventlayers.streaming.batches import deliveries

BAD_SOURCE = "backfill"


def ingest_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every run with backfilled rows and return the removed, restored or reverted events."""
    bronze_df = load(spark, data_dir, "bronze_events")
    lake = create_temp_lake(spark)
    lake.bronze.append_copy(bronze_df)
    silver.write_live_events(bronze_df, lake.silver)
    gold.write_snapshot(lake.silver.read(), lake.gold, BRONZE_RUN.day)
    backfill_partitions = lake.bronze.partitions_of(
        bronze_df.filter(col("source") == BAD_SOURCE)
    )
    upkeep.roll_back_runs(lake, [run_id for (run_id,) in backfill_partitions])

    version = struct("feature_hash", "ingestion_ts")
    before_df = cdc.get_latest_versions(
        cdc.filter_valid_changes(pack_digests(bronze_df))
    ).select(
        "pk",
        col("run_id").alias("undone_run_id"),
        when(is_live(), version).alias("before"),
    )
    after_df = pack_digests(lake.silver.read()).withColumn("after", version)
    changed_df = unpack_digests(
        before_df.join(after_df, "pk", "left").filter("NOT (before <=> after)")
    )
    action = (
        when(isnull("after"), "removed")
        .when(isnull("before"), "restored")
        .otherwise("reverted")
    )
    after_columns = [
        "user_id",
        "event_type",
        "event_date",
        "updated_at",
        "op",
        "feature_hash",
        "run_id",
    ]
    return changed_df.select(
        "pk", action.alias("action"), "undone_run_id", *after_columns
    )


def silver_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a Silver table built from several appends and return compaction statistics per partition."""
    table = create_temp_lake(spark, registered=True).silver
    for batch_df in deliveries(
        load(spark, data_dir, "silver_events"), col("ingestion_ts")
    ):
        table.append(batch_df)
    compaction_stats_df = upkeep.compact_silver(table)
    row_count_sql = "SELECT event_type, event_date, count(*) AS rows_after FROM IDENTIFIER(?) GROUP BY ALL"
    counts_after_df = spark.sql(row_count_sql, [table.name])
    count_columns = [
        "rows_before",
        "invalid_rows",
        "superseded_rows",
        "deleted_rows",
        "rows_after",
    ]
    combined_df = compaction_stats_df.unionByName(
        counts_after_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*table.partition_by).agg(
        *(total(column).alias(column) for column in count_columns)
    )


def _read_layer_dates(lake: Lake) -> DataFrame:
    date_column_by_layer = {
        "bronze": "event_date",
        "silver": "event_date",
        "gold": "training_date",
    }
    layer_dfs = (
        getattr(lake, layer)
        .read()
        .select(
            lit(layer).alias("layer"),
            col(date_column).alias("partition_date"),
            "user_id",
        )
        for layer, date_column in date_column_by_layer.items()
    )
    return reduce(DataFrame.union, layer_dfs)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who deleted all their events and count erased and remaining rows by layer and date."""
    bronze_df = load(spark, data_dir, "bronze_events")
    silver_df = load(spark, data_dir, "silver_events")
    lake = create_temp_lake(spark)
    lake.bronze.append(bronze_df)
    lake.silver.append(silver_df)
    gold.write_snapshot(silver_df, lake.gold, SILVER_RUN.day)
    group_keys = ["layer", "partition_date"]
    counts_before_df = stage(
        _read_layer_dates(lake)
        .groupBy(*group_keys)
        .agg(count("*").alias("rows_before"))
    )

    latest_df = cdc.get_latest_versions(
        cdc.filter_valid_changes(bronze_df), ["user_id", "op"]
    )
    accounts_df = latest_df.groupBy("user_id").agg(
        bool_and(col("op").eqNullSafe(DELETE)).alias("is_closed")
    )
    upkeep.erase_users(lake, accounts_df.filter("is_closed"), BRONZE_RUN)

    rows_after = count_if(isnull("rows_before"))
    return (
        _read_layer_dates(lake)
        .unionByName(counts_before_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            (total("rows_before") - rows_after).alias("erased_rows"),
            rows_after.alias("rows_after"),
            count_distinct("user_id").alias("users_after"),
        )
    )
