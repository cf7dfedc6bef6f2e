"""Change data capture (CDC): derive the current state from a log of inserts, updates and deletes."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count_if, inline, lit, struct, when

from eventlayers import schemas
from eventlayers.functions.aggregates import max_row_by
from eventlayers.functions.events import is_live, is_valid, version_order
from eventlayers.operators.keys import filter_by_keys

SILVER_COLUMNS = tuple(schemas.SILVER.names)


def filter_valid_changes(change_log: DataFrame) -> DataFrame:
    """Keep changes that have both a user and an event type. Deletes missing either are ignored too."""
    return change_log.filter(is_valid())


def filter_ingested_by(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows ingested at or before `as_of`."""
    return df.filter(col("ingestion_ts") <= as_of)


def latest_version_agg(columns: Sequence[str], where: Column | None = None) -> Column:
    """Build an aggregate that returns a key's latest version as a struct of `columns`, excluding `pk`."""
    return max_row_by(
        [name for name in dict.fromkeys(columns) if name != "pk"],
        version_order(),
        where,
    )


def get_latest_versions(
    change_log: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Deduplicate by `pk`, keeping `columns` from the latest version, which may be a tombstone.

    Only `columns` and the version ordering columns are shuffled, after map-side partial aggregation.
    """
    return (
        change_log.groupBy("pk")
        .agg(latest_version_agg(columns).alias("newest"))
        .select("pk", "newest.*")
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(is_live())


def get_live_events(
    change_log: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """The current state of a log. A newer update revives a deleted event; an older one does not."""
    return drop_tombstones(
        get_latest_versions(filter_valid_changes(change_log), [*columns, "op"])
    ).select(*columns)


def newest_versions(
    changes: DataFrame, columns: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Return `columns` from each key's latest valid change, which may be a tombstone. Supports streaming input.

    `partitions` lists the partitions of all the key's versions, avoiding a lookup of its stored row. Its
    size is bounded by the table's partition count, regardless of how many changes the key has.
    """
    latest_by_key = (
        filter_valid_changes(changes)
        .groupBy("pk")
        .agg(
            latest_version_agg(columns).alias("newest"),
            collect_set(struct(*partition_by)).alias("partitions"),
        )
    )
    return latest_by_key.select("pk", "newest.*", "partitions")


def get_version_partitions(latest_versions: DataFrame) -> DataFrame:
    """Explode the `partitions` array of a `newest_versions` result into rows of partition values."""
    return latest_versions.select(inline("partitions"))


def exclude_runs(change_log: DataFrame, run_ids: Collection[str]) -> DataFrame:
    return (
        change_log.filter(~col("run_id").isin(list(run_ids))) if run_ids else change_log
    )


def get_changed_key_history(change_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full history of every key in `changes`."""
    return filter_by_keys(change_log, changes, ["pk"])


def get_matching_key_history(change_log: DataFrame, condition: Column) -> DataFrame:
    """Return the full history of every key with a version matching `condition`.

    A plain filter would miss later versions that no longer match.
    """
    return get_changed_key_history(change_log, change_log.filter(condition))


def filter_behavioural_events(silver: DataFrame) -> DataFrame:
    """Keep the Silver rows usable for behavioural analysis: not deleted, with a non-null user and timestamp."""
    return drop_tombstones(silver).filter(
        col("user_id").isNotNull() & col("event_timestamp").isNotNull()
    )


def plan_upsert(
    target: DataFrame, changes: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Plan the upsert of valid `changes` into the `target` Silver rows, using a single shuffle.

    The latest version of each key is kept, with ties resolved in favour of the incoming change.
    Returns one row per changed key, with `pk`, `action` ('inserted', 'updated', 'deleted', or 'kept' if
    every change is stale), `row` (the row to store, null if deleted), `stored_in` (the key's current
    partitions, if any) and `needs_write`.
    """
    is_change = col("is_change")
    incoming = filter_valid_changes(changes).select(
        *target.columns, lit(True).alias("is_change")
    )
    existing = target.dropna(subset="pk").withColumn("is_change", lit(False))
    latest_by_key = (
        incoming.unionByName(existing)
        .groupBy("pk")
        .agg(
            latest_version_agg(target.columns, is_change).alias("change"),
            latest_version_agg(target.columns, ~is_change).alias("stored"),
            count_if(~is_change).alias("stored_rows"),
            # Bounded by the table's partition count, regardless of how many rows the key has.
            collect_set(when(~is_change, struct(*partition_by))).alias("stored_in"),
        )
    )
    is_stored = col("stored").isNotNull()
    is_stale = is_stored & (
        struct(*version_order("stored.")) > struct(*version_order("change."))
    )
    action = (
        when(is_stale, "kept")
        .when(~is_live("change.op"), "deleted")
        .when(is_stored, "updated")
        .otherwise("inserted")
    )
    merged_row = when(is_stale, col("stored")).when(is_live("change.op"), col("change"))
    needs_write = (is_stored & (col("stored_rows") > 1)) | ~merged_row.eqNullSafe(
        col("stored")
    )
    stored_partitions = when(is_stored, col("stored_in")).alias("stored_in")
    return latest_by_key.filter(col("change").isNotNull()).select(
        "pk",
        action.alias("action"),
        merged_row.alias("row"),
        stored_partitions,
        needs_write.alias("needs_write"),
    )
