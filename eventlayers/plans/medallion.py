"""End-to-end pipeline that runs all layers in dependency order with a shared run ID and timestamp.

If a stage raises, downstream stages are skipped and the run is recorded as FAILED. Every stage is
idempotent and derives its pending work from persisted state, so rerun the pipeline to recover.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from eventlayers.lake import Lake
from eventlayers.operators.monitoring import SUCCESS
from eventlayers.plans import bronze, gold, quality, silver
from eventlayers.plans.audit import SnapshotMetrics, run_with_audit
from eventlayers.run import Run


def _run_layers(
    lake: Lake, run: Run, ingest: Callable[[], None], require_quality: bool
) -> SnapshotMetrics:
    def run_stages() -> SnapshotMetrics:
        ingest()
        silver.merge_pending_runs(
            lake.bronze,
            lake.silver,
            lake.merged_runs,
            silver.get_rolled_back_run_ids(lake.undone_runs),
        )
        if (
            not quality.check_silver(lake.silver, lake.quality_report, run)
            and require_quality
        ):
            raise quality.QualityGateError(
                f"Silver failed its checks; see {lake.quality_report.folder}."
            )
        metrics = gold.write_snapshot(lake.silver.read(), lake.gold, run.day)
        lake.register()
        return metrics

    return run_with_audit(lake.audit_log, run, run_stages)


def run_from_landing_folder(
    landing_folder: str,
    lake: Lake,
    run: Run,
    lookback: timedelta | None = None,
    require_quality: bool = False,
) -> SnapshotMetrics:
    """Run the pipeline on a folder's new JSON files. With `require_quality`, abort if quality checks fail."""

    def ingest() -> None:
        bronze.ingest_landing_folder(
            landing_folder, lake.bronze, lake.corrupt_documents, run, lookback
        )

    return _run_layers(lake, run, ingest, require_quality)


def run_from_records(
    records: DataFrame,
    lake: Lake,
    run: Run,
    lookback: timedelta | None = None,
    require_quality: bool = False,
) -> SnapshotMetrics:
    """Run the pipeline on a batch of already parsed records."""

    def ingest() -> None:
        bronze.ingest_records(
            records,
            lake.bronze,
            run,
            lookback,
            silver.get_rolled_back_run_ids(lake.undone_runs),
        )

    return _run_layers(lake, run, ingest, require_quality)


def find_unfinished_run(lake: Lake) -> Run | None:
    """Return the latest audited run if it never succeeded, so it can be retried with its original timestamp."""
    latest = (
        lake.audit_log.read().orderBy(desc("run_id"), col("status") != SUCCESS).first()
    )
    return Run.at(latest.run_timestamp) if latest and latest.status != SUCCESS else None
