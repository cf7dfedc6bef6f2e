"""Maintenance jobs that remove rows: run rollback, Silver compaction and user erasure.

Each job rewrites only the affected partitions and can be rerun to complete its work after an
interruption.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.types import LongType, StringType

from eventlayers import schemas
from eventlayers.functions.aggregates import total
from eventlayers.functions.digests import pack_digests, unpack_digests
from eventlayers.functions.events import is_live, is_valid
from eventlayers.lake import Lake
from eventlayers.operators import cdc
from eventlayers.plans.gold import write_snapshot
from eventlayers.plans.silver import get_rolled_back_run_ids
from eventlayers.run import Run
from eventlayers.scratch import scratch_scope, stage
from eventlayers.sources.inventory import find_partitions_with_keys
from eventlayers.sources.tables import ParquetTable

logger = logging.getLogger(__name__)

# Compact a partition if it has multiple files below this size.
SMALL_FILE_BYTES = 16 << 20

_ORIGIN = {"origin_file": StringType(), "origin_row": LongType()}


def roll_back_runs(lake: Lake, run_ids: Collection[str]) -> None:
    """Revert the given ingestion runs in Silver and rebuild the latest Gold snapshot.

    Affected keys revert to their latest version from any other run. Bronze is unchanged, and the rollback
    is recorded first so that later merges and rebuilds skip these runs. An overwritten version can only
    be restored if it is still in Bronze.
    """
    lake.bronze.require_whole()
    silver = lake.silver
    rolled_back_ids = get_rolled_back_run_ids(lake.undone_runs)
    if unrecorded_ids := sorted(set(run_ids) - rolled_back_ids):
        lake.undone_runs.append(*({"run_id": run_id} for run_id in unrecorded_ids))
    silver.recover()
    with scratch_scope(silver.spark):
        batch = cdc.filter_valid_changes(
            lake.bronze.read({(run_id,) for run_id in run_ids})
        )
        change_log = pack_digests(
            lake.bronze.read(find_partitions_with_keys(lake.bronze, batch))
        )
        history = stage(
            cdc.get_changed_key_history(
                cdc.filter_valid_changes(change_log), pack_digests(batch)
            ).select(*silver.schema.names)
        )
        before = stage(
            cdc.get_changed_key_history(
                pack_digests(silver.read(silver.partitions_of(history))), history
            )
        )
        after = cdc.get_live_events(
            cdc.exclude_runs(
                history.unionByName(before), rolled_back_ids | set(run_ids)
            )
        )

        signed_rows = before.withColumn("sign", lit(-1)).unionByName(
            after.withColumn("sign", lit(1))
        )
        row_deltas = stage(
            signed_rows.groupBy(*silver.schema.names).agg(
                F.sum("sign").alias("change"), F.max("sign").alias("sign")
            )
        )
        affected_rows = unpack_digests(
            cdc.get_changed_key_history(
                row_deltas, row_deltas.filter(col("change") != 0)
            )
        )
        silver.replace_keys(
            affected_rows.select("pk"),
            affected_rows.filter(col("sign") > 0),
            silver.partitions_of(affected_rows),
        )
    if snapshots := lake.gold.files_by_folder():
        write_snapshot(silver.read(), lake.gold, date.fromisoformat(*max(snapshots)))


def get_invalid_rows_table(silver: ParquetTable) -> ParquetTable:
    """Return the table of rows removed from Silver for a missing user or event type, with source file and row index."""
    return ParquetTable(
        silver.spark,
        silver.beside("invalid"),
        schemas.extend_schema(silver.schema, **_ORIGIN),
    )


def compact_silver(
    silver: ParquetTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Deduplicate Silver to the latest row per key, drop tombstones and compact small files.

    Invalid rows are moved to the table from `get_invalid_rows_table`. Return per-partition counts:
    `rows_before`, broken down into `invalid_rows`, `superseded_rows`, `deleted_rows` and `live_rows`.
    """
    silver.recover()
    existing_rows = silver.read().withColumns(
        {
            "origin_file": col("_metadata.file_path"),
            "origin_row": col("_metadata.row_index"),
            "in_small_file": col("_metadata.file_size") < small_file_bytes,
        }
    )
    input_counts = existing_rows.groupBy(*silver.partition_by).agg(
        count("*").alias("rows_before"),
        count_if(~is_valid()).alias("invalid_rows"),
        count_if(col("in_small_file") & (col("origin_row") == 0)).alias("small_files"),
    )
    latest_versions = stage(
        cdc.get_latest_versions(
            cdc.filter_valid_changes(existing_rows), silver.schema.names
        )
    )
    latest_counts = latest_versions.groupBy(*silver.partition_by).agg(
        count_if(~is_live()).alias("deleted_rows"),
        count_if(is_live()).alias("live_rows"),
    )
    combined_counts = input_counts.unionByName(latest_counts, allowMissingColumns=True)
    partition_stats = stage(
        combined_counts.groupBy(*silver.partition_by)
        .agg(
            *(
                total(name).alias(name)
                for name in combined_counts.columns
                if name not in silver.partition_by
            )
        )
        .withColumn(
            "superseded_rows",
            expr("rows_before - invalid_rows - deleted_rows - live_rows"),
        )
    )
    if partitions_to_compact := silver.partitions_of(
        partition_stats.filter("live_rows < rows_before OR small_files > 1")
    ):
        get_invalid_rows_table(silver).append_missing(
            existing_rows.filter(~is_valid()), list(_ORIGIN)
        )
        silver.rewrite(
            silver.belonging_to(
                cdc.drop_tombstones(latest_versions), partitions_to_compact
            ),
            partitions_to_compact,
        )
    return partition_stats.drop("small_files")


def erase_users(lake: Lake, users: DataFrame, run: Run) -> None:
    """Delete all rows for the given `user_id`s from Bronze, Silver and every Gold snapshot.

    Rows with a null user are also deleted if their key was ever associated with one of these users. The
    audit record in `lake.erasures` contains only counts. Landing files and quarantined text are outside
    these layers and are not erased.
    """
    layers = (lake.bronze, lake.silver, lake.gold)
    for layer in layers:
        layer.recover()
    with scratch_scope(lake.bronze.spark):
        users = stage(users.select("user_id").dropna().distinct())
        all_events = lake.bronze.read_or_empty().unionByName(
            lake.silver.read_or_empty(), allowMissingColumns=True
        )
        keys = stage(
            all_events.join(users, "user_id", "left_semi").select("pk").distinct()
        )

        def match_user_rows(rows: DataFrame, join_type: str) -> DataFrame:
            return rows.join(users, "user_id", join_type)

        def match_null_user_rows(rows: DataFrame, join_type: str) -> DataFrame:
            return rows.join(
                keys.toDF("key"),
                (col("pk") == col("key")) & col("user_id").isNull(),
                join_type,
            )

        # Order matters for retries: never delete a user's row before the null-user rows that only it can identify.
        counts = {
            "silver_rows": _delete_matching_rows(lake.silver, match_null_user_rows),
            "bronze_rows": _delete_matching_rows(
                lake.bronze, match_user_rows, match_null_user_rows
            ),
        }
        counts["silver_rows"] += _delete_matching_rows(lake.silver, match_user_rows)
        counts["gold_rows"] = _delete_matching_rows(lake.gold, match_user_rows)
        lake.erasures.append(counts | {"erased_at": run.time, "users": users.count()})
    for orphaned_folder in (
        entry for layer in layers for entry in layer.rewrites.all_folders()
    ):
        logger.warning(
            "An interrupted job left rows in %s. Remove it to complete the erasure.",
            orphaned_folder,
        )


def _delete_matching_rows(
    table: ParquetTable, *matchers: Callable[[DataFrame, str], DataFrame]
) -> int:
    """Delete rows selected by any matcher, rewriting only affected partitions, and return the deleted row count."""
    existing_rows = table.read_or_empty()
    match_counts = [
        row
        for matcher in matchers
        for row in matcher(existing_rows, "semi")
        .groupBy(*table.partition_by)
        .count()
        .collect()
    ]
    if affected_partitions := {row[:-1] for row in match_counts}:
        retained_rows = table.read(affected_partitions)
        for matcher in matchers:
            retained_rows = matcher(retained_rows, "anti")
        table.rewrite(retained_rows, affected_partitions)
    return sum(row["count"] for row in match_counts)
