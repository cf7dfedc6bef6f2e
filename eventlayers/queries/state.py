"""Queries that derive Silver and other views of event state from the change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from eventlayers.functions.aggregates import total
from eventlayers.operators import cdc, history
from eventlayers.plans import silver
from eventlayers.queries.workspace import create_temp_lake, make_temp_table
from eventlayers.run import utc
from eventlayers.scratch import stage
from eventlayers.sources.dataset import get_input_table, load

LATE_BATCH_START = utc("2025-07-25")
PAST_MOMENT = utc("2025-07-21")
LAST_SYNC = utc("2025-07-14")
LOOKUP_PARTITION = ("click", date(2025, 6, 17))
REGISTRATION_DAY = date(2025, 6, 23)


def silver_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a partitioned Silver table from Bronze and return the latest version of each live event."""
    table = create_temp_lake(spark).silver
    silver.build_silver(get_input_table(spark, data_dir, "bronze_events"), table)
    return table.read()


def silver_late_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each Silver partition before and after merging late inserts, updates and deletes."""
    bronze_df = load(spark, data_dir, "bronze_events")
    table = create_temp_lake(spark, registered=True).silver
    is_late = col("ingestion_ts") >= LATE_BATCH_START
    silver.write_live_events(bronze_df.filter(~is_late), table)
    counts_before_df = stage(
        table.read().groupBy(*table.partition_by).agg(count("*").alias("rows_before"))
    )
    silver.merge_late_changes(bronze_df.filter(is_late), bronze_df, table)
    return (
        table.read_by_name()
        .unionByName(counts_before_df, allowMissingColumns=True)
        .groupBy(*table.partition_by)
        .agg(
            total("rows_before").alias("rows_before"),
            count("ingestion_ts").alias("rows_after"),
            count_if(is_late).alias("rows_from_batch"),
            F.max("updated_at").alias("newest_update"),
        )
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into an existing Silver table and return each row with its merge action."""
    table = create_temp_lake(spark).silver
    table.append(load(spark, data_dir, "silver_events"))
    actions_df = silver.upsert(load(spark, data_dir, "bronze_events"), table)
    return (
        table.read()
        .join(actions_df.select("pk", "action"), "pk", "left")
        .fillna({"action": "untouched"})
    )


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to an already registered table and count rows per partition through the catalog."""
    silver_df = load(spark, data_dir, "silver_events")
    table = create_temp_lake(spark, registered=True).silver
    is_before_registration = coalesce(col("event_date") < REGISTRATION_DAY, lit(False))
    table.append(silver_df.filter(is_before_registration))
    table.append(silver_df.filter(~is_before_registration))
    table.register()
    return (
        table.read_by_name()
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("row_count"),
            F.max("ingestion_ts").alias("newest_ingestion"),
        )
    )


def partition_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one day's clicks from a registered Silver table using partition pruning."""
    table = create_temp_lake(spark, registered=True).silver
    table.append(load(spark, data_dir, "silver_events"))
    event_type, event_date = LOOKUP_PARTITION
    return table.read_by_name().filter(
        (col("event_type") == event_type) & (col("event_date") == event_date)
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with the validity interval of each event version."""
    versions_df = history.build_version_history(load(spark, data_dir, "bronze_events"))
    table = make_temp_table(versions_df, "event_history")
    table.append(versions_df, cluster=False)
    return table.read()


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live events and their payloads as of a past ingestion time."""
    event_columns = [
        "pk",
        "user_id",
        "event_type",
        "event_timestamp",
        "updated_at",
        "op",
        "page",
        "amount",
        "device",
    ]
    ingested_df = cdc.filter_ingested_by(
        load(spark, data_dir, "bronze_events"), PAST_MOMENT
    )
    return cdc.get_live_events(ingested_df, [*event_columns, "feature_hash", "run_id"])


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes since a consumer's last sync, with old and new values."""
    return history.build_change_feed(load(spark, data_dir, "bronze_events"), LAST_SYNC)


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Bronze event with Silver, flagging missing rows, duplicates and version mismatches."""
    return history.reconcile(
        load(spark, data_dir, "bronze_events"), load(spark, data_dir, "silver_events")
    )


def change_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose changes violate the expected sequence: insert, updates, delete."""
    return history.find_sequence_anomalies(load(spark, data_dir, "bronze_events"))
