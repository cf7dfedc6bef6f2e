"""Jobs that publish daily snapshots of user features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from eventlayers.functions.times import DAY, from_micros
from eventlayers.operators import cdc, features
from eventlayers.plans.audit import SnapshotMetrics, run_with_audit
from eventlayers.run import Run
from eventlayers.sources.records import JsonLog
from eventlayers.sources.tables import ParquetTable


def write_snapshot(
    silver_rows: DataFrame, gold: ParquetTable, training_date: date
) -> SnapshotMetrics:
    """Overwrite the snapshot for `training_date`, leaving other partitions unchanged.

    Metrics are collected by the write tasks, which avoids an extra scan of Silver and prevents
    double counting if a shuffle is recomputed.
    """
    gold.recover()
    observation = Observation()
    user_activity = features.activity_with_row_stats(silver_rows)
    user_activity = user_activity.observe(
        observation,
        *features.row_count_aggregates(),
        unix_micros(F.max("newest")).alias("newest"),
    )
    snapshot = features.to_snapshot(
        user_activity.dropna(subset="last_event"), training_date
    )
    gold.replace_partitions(snapshot, [(training_date,)], cluster=False)
    metrics = observation.get
    return SnapshotMetrics(
        metrics["rows_in"], metrics["rows_out"], from_micros(metrics["newest"])
    )


def publish_snapshot(
    silver: ParquetTable,
    gold: ParquetTable,
    audit_log: JsonLog,
    run: Run,
    *,
    as_known_then: bool = False,
) -> SnapshotMetrics:
    """Write the snapshot for the run date, then its audit record.

    Set `as_known_then` to exclude rows ingested after the run time, for a point-in-time replay of a past run.
    """

    def publish() -> SnapshotMetrics:
        silver.require_whole()
        rows = silver.read()
        return write_snapshot(
            cdc.filter_ingested_by(rows, run.time) if as_known_then else rows,
            gold,
            run.day,
        )

    return run_with_audit(audit_log, run, publish)


def backfill(
    silver_rows: DataFrame,
    gold: ParquetTable,
    start_date: date,
    end_date: date,
    run_time: timedelta,
) -> None:
    """Overwrite the snapshots in an inclusive date range, using only rows ingested by each day's run time."""
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty.")
    partitions = [
        (start_date + offset * DAY,)
        for offset in range((end_date - start_date).days + 1)
    ]
    gold.recover()
    gold.replace_partitions(
        features.daily_snapshots(silver_rows, start_date, end_date, run_time),
        partitions,
    )
