"""Jobs that build and incrementally update the Silver table of live events."""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, when
from pyspark.sql.types import StructField, StructType

from eventlayers.functions.digests import pack_digests, unpack_digests
from eventlayers.functions.events import is_valid
from eventlayers.functions.times import parse_iso_timestamp, utc_date
from eventlayers.operators import cdc
from eventlayers.operators.keys import filter_by_key_hashes
from eventlayers.scratch import scratch_scope, stage
from eventlayers.sources.inventory import find_partitions_with_keys, get_run_stats
from eventlayers.sources.records import JsonLog
from eventlayers.sources.tables import ParquetTable

logger = logging.getLogger(__name__)

# Defaults for columns missing from a file. Five-digit years cannot collide with a real ISO timestamp.
_MISSING_COLUMN_SENTINELS = {
    "event_timestamp": "TIMESTAMP '+20000-01-01T00:00:00Z'",
    "event_date": "DATE '+20000-01-01'",
}


def _read_log(bronze: ParquetTable) -> DataFrame:
    """Read Bronze, deriving the event timestamp and date only for files written without those columns."""
    defaults = {
        name: {"CURRENT_DEFAULT": value, "EXISTS_DEFAULT": value}
        for name, value in _MISSING_COLUMN_SENTINELS.items()
    }
    fields = [
        StructField(field.name, field.dataType, metadata=defaults.get(field.name))
        for field in bronze.schema
    ]
    change_log = replace(bronze, schema=StructType(fields)).read()
    for name, derived in (
        ("event_timestamp", parse_iso_timestamp("timestamp")),
        ("event_date", utc_date("event_timestamp")),
    ):
        change_log = change_log.withColumn(
            name,
            when(col(name) == expr(_MISSING_COLUMN_SENTINELS[name]), derived).otherwise(
                col(name)
            ),
        )
    return change_log


def get_rolled_back_run_ids(rollback_log: JsonLog) -> set[str]:
    """Return the IDs of rolled-back runs, which merges and rebuilds must skip."""
    return {run.run_id for run in rollback_log.records()}


def write_live_events(
    change_log: DataFrame, silver: ParquetTable, *, drop_unlogged: bool = False
) -> None:
    """Apply a full change log to Silver, replacing existing rows for its keys across all partitions.

    Existing events absent from the log are treated as older history and retained. With `drop_unlogged`,
    they are deleted from every partition for which the log has a valid change.
    """
    silver.recover()
    if not silver.exists():
        silver.replace_partitions(
            unpack_digests(
                cdc.get_live_events(pack_digests(change_log), silver.schema.names)
            )
        )
        return
    with scratch_scope(silver.spark):
        latest_versions = stage(
            cdc.newest_versions(change_log, silver.schema.names, silver.partition_by)
        )
        log_partitions = silver.partitions_of(
            cdc.get_version_partitions(latest_versions)
        )
        matched_partitions = find_partitions_with_keys(silver, latest_versions)
        retained_rows = silver.read(
            matched_partitions - log_partitions
            if drop_unlogged
            else matched_partitions | log_partitions
        ).join(latest_versions, "pk", "left_anti")
        silver.rewrite(
            retained_rows.unionByName(
                cdc.drop_tombstones(latest_versions).drop("partitions")
            ),
            matched_partitions | log_partitions,
        )


def build_silver(
    bronze: ParquetTable,
    silver: ParquetTable,
    rolled_back_ids: Collection[str] = (),
    *,
    drop_unlogged: bool = False
) -> int:
    """Build or rebuild Silver, excluding rolled-back runs. Return the count of rows missing a user or event type."""
    bronze.require_whole()
    change_log = cdc.exclude_runs(_read_log(bronze), rolled_back_ids)
    write_live_events(change_log, silver, drop_unlogged=drop_unlogged)
    rejected_count = change_log.filter(~is_valid()).count()
    logger.info("Rejected %d changes without a user or an event type.", rejected_count)
    return rejected_count


def upsert(
    changes: DataFrame,
    silver: ParquetTable,
    *,
    whole_history: bool = False,
    keys: DataFrame | None = None
) -> DataFrame:
    """Merge `changes` into Silver, reading them once, and return the staged result of `cdc.plan_upsert`.

    Only partitions containing a changed key are read, and only those with modified rows are rewritten,
    so repeating a merge writes nothing. Partitions are looked up in Silver's key index, or derived from
    the changes if `whole_history` indicates that they cover each key's full history. The changes are staged
    for this lookup, unless `keys` supplies persisted rows with every changed `pk` to query the index with.

    Silver does not store tombstones. To prevent a stale update from restoring an event deleted by an
    earlier merge, include the deletes in `changes`, as `merge_late_changes` does.
    """
    silver.recover()
    if keys is None:
        changes = stage(
            cdc.newest_versions(
                pack_digests(changes), silver.schema.names, silver.partition_by
            )
        )
        keys = unpack_digests(changes)
        matched_partitions = (
            silver.partitions_of(cdc.get_version_partitions(changes))
            if whole_history
            else find_partitions_with_keys(silver, keys)
        )
    else:
        matched_partitions = find_partitions_with_keys(silver, keys)
    existing_rows = filter_by_key_hashes(
        pack_digests(silver.read(matched_partitions)), pack_digests(keys), ["pk"]
    )
    upsert_plan = unpack_digests(
        stage(
            cdc.plan_upsert(existing_rows, pack_digests(changes), silver.partition_by)
        ),
        within="row",
    )
    writes = upsert_plan.filter("needs_write")
    new_rows = writes.filter(col("row").isNotNull()).select("pk", "row.*")
    partition_values = writes.select(inline("stored_in")).union(
        new_rows.select(*silver.partition_by)
    )
    silver.replace_keys(
        writes.dropna(subset="stored_in").select("pk"),
        new_rows,
        silver.partitions_of(partition_values),
    )
    return upsert_plan


def merge_late_changes(
    batch: DataFrame, change_log: DataFrame, silver: ParquetTable
) -> None:
    """Merge a batch into a Silver table built from `change_log`. The log must already include the batch."""
    with scratch_scope(silver.spark):
        upsert(
            cdc.get_changed_key_history(change_log, batch), silver, whole_history=True
        )


def merge_pending_runs(
    bronze: ParquetTable,
    silver: ParquetTable,
    merged_runs: JsonLog,
    rolled_back_ids: Collection[str] = (),
) -> list[str]:
    """Merge pending Bronze runs into Silver and return their IDs.

    A run and its row count are checkpointed in `merged_runs` only after its changes are in Silver, so
    persisted state is enough to detect both interrupted merges and runs that have since gained rows.
    Previously merged runs are read only if they share a key with a pending run.
    """
    bronze.require_whole()
    silver.recover()
    row_counts = {
        run.run_id: run.row_count
        for run in get_run_stats(bronze)
        if run.run_id not in rolled_back_ids
    }
    pending_runs = dict(
        row_counts.items()
        - {(run.run_id, run.row_count) for run in merged_runs.records()}
    )
    pending_partitions, merged_partitions = (
        {(run_id,) for run_id in run_ids}
        for run_ids in (pending_runs, row_counts.keys() - pending_runs)
    )

    if not silver.exists():
        write_live_events(bronze.read(pending_partitions | merged_partitions), silver)
    elif pending_runs:
        batch = bronze.read(pending_partitions)
        prior_changes = bronze.read(
            merged_partitions
            and merged_partitions & find_partitions_with_keys(bronze, batch)
        )
        with scratch_scope(silver.spark):
            history = pack_digests(batch).unionByName(
                cdc.get_changed_key_history(
                    pack_digests(prior_changes), pack_digests(batch)
                )
            )
            upsert(history, silver, keys=batch)
    if pending_runs:
        merged_runs.append(
            *(
                {"run_id": run_id, "row_count": row_count}
                for run_id, row_count in pending_runs.items()
            )
        )
    return sorted(pending_runs)
