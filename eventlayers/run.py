"""The ID and timestamp of a job run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime


def utc(moment: datetime | str) -> datetime:
    """Convert `moment` to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


@dataclass(frozen=True)
class Run:
    """A run's ID and start time, shared by all stages so they use the same date even across midnight."""

    time: datetime
    run_id: str

    @classmethod
    def at(cls, moment: datetime | str, suffix: str = "") -> Run:
        """Create a run starting at `moment`. `suffix` distinguishes runs that start in the same second."""
        start_time = utc(moment)
        return cls(start_time, f"{start_time:%Y%m%d_%H%M%S}{suffix}")

    @classmethod
    def now(cls) -> Run:
        return cls.at(datetime.now(UTC).replace(microsecond=0))

    @property
    def day(self) -> date:
        return self.time.date()
