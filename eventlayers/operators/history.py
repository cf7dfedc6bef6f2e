"""Change log history: versioning, change feeds, reconciliation, compaction and sequence anomalies."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from eventlayers.functions.events import DELETE, INSERT, UPDATE, is_live, is_valid
from eventlayers.operators import ordered
from eventlayers.operators.cdc import (
    get_latest_versions,
    latest_version_agg,
    filter_valid_changes,
    get_changed_key_history,
    get_matching_key_history,
)


def build_version_history(change_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per event version, valid from its change time until the next."""
    payload_cols = ["user_id", "event_type", "op", "page", "amount", "feature_hash"]
    versions = (
        filter_valid_changes(change_log)
        .filter(col("updated_at").isNotNull())
        .groupBy("pk", col("updated_at").alias("valid_from"))
        .agg(latest_version_agg(payload_cols).alias("version"))
        .select("pk", "valid_from", "version.*")
    )
    numbered_versions = ordered.with_window_measures(
        versions,
        ["pk"],
        ["valid_from"],
        number=ordered.row_number(),
        successor=ordered.lead_row("valid_from"),
    )
    return numbered_versions.select(
        "pk",
        "valid_from",
        col("successor.valid_from").alias("valid_to"),
        col("number").cast("int").alias("version_no"),
        *payload_cols,
        (col("successor").isNull() & is_live()).alias("is_current"),
    )


def build_change_feed(change_log: DataFrame, last_sync: datetime) -> DataFrame:
    """Return the net change per event from the changes ingested at or after `last_sync`.

    Only keys with such a change can differ. Their old and new states are computed in one aggregation.
    """
    payload_cols = ["user_id", "op", "feature_hash", "page", "amount"]
    states = (
        get_matching_key_history(
            filter_valid_changes(change_log), col("ingestion_ts") >= last_sync
        )
        .groupBy("pk")
        .agg(
            latest_version_agg(
                payload_cols, where=col("ingestion_ts") < last_sync
            ).alias("old"),
            latest_version_agg(payload_cols).alias("new"),
        )
    )
    live = states.select(
        "pk",
        *(
            when(is_live(f"{side}.op"), col(side)).alias(side)
            for side in ("old", "new")
        ),
    )
    old, new = col("old"), col("new")
    return live.filter(~old.feature_hash.eqNullSafe(new.feature_hash)).select(
        "pk",
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_type"),
        coalesce(new.user_id, old.user_id).alias("user_id"),
        old.feature_hash.alias("old_hash"),
        new.feature_hash.alias("new_hash"),
        old.page.alias("old_page"),
        new.page.alias("new_page"),
        old.amount.alias("old_amount"),
        new.amount.alias("new_amount"),
    )


def reconcile(change_log: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare the stored Silver rows with the latest version of each change log key and report its status."""
    changes = filter_valid_changes(change_log)
    expected = get_latest_versions(changes, ["op", "feature_hash", "updated_at"])
    # The stored hash and update time are only used for keys with exactly one stored row.
    stored = (
        get_changed_key_history(silver, changes)
        .groupBy("pk")
        .agg(
            count("*").alias("stored_rows"),
            F.max("feature_hash").alias("stored_hash"),
            F.max("updated_at").alias("stored_update"),
        )
    )
    stored_rows = coalesce("stored_rows", lit(0))
    is_ahead = coalesce(
        col("stored_update") > col("updated_at"), col("stored_update").isNotNull()
    )
    status = (
        when(~is_live() & (stored_rows == 0), "absent")
        .when(~is_live(), "undeleted")
        .when(stored_rows == 0, "missing")
        .when(stored_rows > 1, "duplicated")
        .when(col("stored_hash") == col("feature_hash"), "in_sync")
        .when(is_ahead, "ahead")
        .otherwise("stale")
    )
    return expected.join(stored, "pk", "left").select(
        "pk",
        when(is_live(), col("feature_hash")).alias("expected_hash"),
        stored_rows.alias("stored_rows"),
        status.alias("status"),
    )


def compact(change_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact the change log without changing its live events.

    Rows ingested at or after `cutoff` are only deduplicated. Of the earlier rows, the latest valid one
    per key is kept, including tombstones, so that a stale update can never resurrect a deleted key.
    """
    is_recent = col("ingestion_ts") >= cutoff
    dedup_key = when(is_recent, struct("feature_hash", "ingestion_ts"))
    compacted = (
        change_log.filter(is_recent | is_valid())
        .groupBy("pk", dedup_key)
        .agg(latest_version_agg(change_log.columns).alias("row"))
    )
    return compacted.select("pk", "row.*").select(*change_log.columns)


def find_sequence_anomalies(change_log: DataFrame) -> DataFrame:
    """Return one row per key and anomaly type for changes that violate the insert, updates, delete sequence."""
    op, updated_at = col("op"), col("updated_at")
    changes = (
        change_log.filter(updated_at.isNotNull())
        .groupBy("pk", "updated_at", "op", "feature_hash")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )

    def op_timestamp(*ops: str) -> Column:
        return when(op.isin(*ops), updated_at)

    anomaly_rules = {
        "no_insert": count(op_timestamp(INSERT)) == 0,
        "repeated_insert": count(op_timestamp(INSERT)) > 1,
        "before_insert": F.min(op_timestamp(UPDATE, DELETE))
        < F.min(op_timestamp(INSERT)),
        "revived": F.max(op_timestamp(INSERT, UPDATE)) > F.min(op_timestamp(DELETE)),
        "tie": count_distinct(updated_at) < count("*"),
        "unknown_op": count(op_timestamp(INSERT, UPDATE, DELETE)) < count("*"),
        "moved": F.min("first_date") < F.max("last_date"),
    }
    key_stats = changes.groupBy("pk").agg(
        array(
            *(when(condition, anomaly) for anomaly, condition in anomaly_rules.items())
        ).alias("anomalies"),
        count("*").alias("changes"),
        F.min(updated_at).alias("first_change"),
        F.max(updated_at).alias("last_change"),
    )
    anomalies = key_stats.select(
        "pk",
        explode("anomalies").alias("anomaly"),
        "changes",
        "first_change",
        "last_change",
    )
    return anomalies.filter(col("anomaly").isNotNull())
