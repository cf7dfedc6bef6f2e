"""Audit logging: one record for every attempt to publish Gold, successful or not."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from eventlayers.operators.monitoring import FAILED, SUCCESS
from eventlayers.run import Run
from eventlayers.sources.records import JsonLog

logger = logging.getLogger(__name__)

# The `job_name` written to audit records.
GOLD_JOB = "gold_user_features"


@dataclass(frozen=True)
class SnapshotMetrics:
    """Input and output metrics for a Gold run. Input metrics include tombstones."""

    rows_in: int
    rows_out: int
    newest_event: datetime | None


def audit_record(run: Run, metrics: SnapshotMetrics | None) -> dict[str, object]:
    """Build the audit record for an attempt. `metrics` is None if the attempt failed."""
    record = {
        "run_id": run.run_id,
        "job_name": GOLD_JOB,
        "run_timestamp": run.time.replace(tzinfo=None).isoformat(),
        "status": SUCCESS if metrics else FAILED,
    }
    if metrics:
        max_event_ts = metrics.newest_event
        record |= {
            "rows_in": metrics.rows_in,
            "rows_out": metrics.rows_out,
            # The string 'None' distinguishes an empty input from a failed run, which leaves this field null.
            "max_event_timestamp": (
                max_event_ts.replace(tzinfo=None).isoformat(" ")
                if max_event_ts
                else "None"
            ),
            "freshness_days": (
                (run.day - max_event_ts.date()).days if max_event_ts else None
            ),
        }
    return record


def run_with_audit(
    audit_log: JsonLog, run: Run, job: Callable[[], SnapshotMetrics]
) -> SnapshotMetrics:
    """Run `job` and record its success. If it raises, record the failure and re-raise."""
    try:
        metrics = job()
    except Exception:
        try:
            audit_log.append(audit_record(run, None))
        except Exception:
            logger.exception("Could not record the failure of run %s.", run.run_id)
        raise
    audit_log.append(audit_record(run, metrics))
    return metrics
