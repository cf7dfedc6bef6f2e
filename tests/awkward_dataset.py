"""A small synthetic test dataset consisting mostly of edge cases.

Values are sampled from short lists to produce ties, duplicates and rows exactly on window boundaries.
Keys move between users, event types and dates, and the data is skewed toward one user and one key.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventlayers.run import utc
from eventlayers.sources.dataset import TABLE_SCHEMAS

USERS = ["bot"] * 6 + [
    "ann",
    "ANN",
    "ann ",
    "zoë",
    "😀",
    "",
    "x" * 220,
    "bo",
    "cy",
    None,
]
EVENT_TYPES = ["click"] * 6 + ["purchase"] * 4 + ["view", "", " a/b='c'%20", None]
OPS = ["I", "I", "I", "U", "U", "D", "D", "d", None]
PAGES = [
    "/",
    "/a?ref=x",
    "/a?b=1&ref=Y#z",
    "/b#f?ref=z",
    "/c?ref=&ref=late",
    "/文具",
    "?ref=x",
    "",
    None,
]
AMOUNTS = [7.0, 12.35, -0.125, 0.0, 12345678.9, float("nan"), float("inf"), None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025",
    "2025-07-30",
    "2025-06-31T10:15:00Z",
    "2025-07-12T25:61:00Z",
]

# Synthetic documents that are deliberately malformed or blank.
EDGE_CASE_DOCUMENTS = [
    "",
    " \t\r",
    "[]",
    "{}",
    "null",
    "7",
    '[{"op": "I"}, 3]',
    '[{"op": "I"}, {"o',
    "{}{}",
    "<p>busy</p>",
]

_TICK = timedelta(microseconds=1)
_GAP = timedelta(minutes=30)
_OFFSETS = [
    -_TICK,
    0 * _GAP,
    _TICK,
    _GAP / 3,
    _GAP,
    _GAP + _TICK,
    2 * _GAP,
    -_GAP,
    12 * _GAP,
    12 * _GAP + _TICK,
]
_SILVER_DAYS = [
    "1970-01-01",
    "2025-05-20",
    "2025-06-02",
    "2025-06-16",
    "2025-06-17",
    "2025-06-23",
    "2025-06-30",
]
_BRONZE_DAYS = ["2025-07-13", "2025-07-14", "2025-07-21", "2025-07-25"]
_RAW_DAYS = ["2025-07-22", "2025-07-25", "2025-07-30", "2025-08-01", "2025-08-02"]


class _RecordGenerator(Random):
    def moment(self, days: list[str]) -> datetime:
        return utc(self.choice(days)) + self.choice(_OFFSETS)

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def time_text(self, days: list[str]) -> str | None:
        timestamp = self.moment(days)
        valid_timestamps = [
            timestamp.replace(tzinfo=None).isoformat(),
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.astimezone(
                timezone(timedelta(hours=-5, minutes=-30))
            ).isoformat(),
        ]
        return self.choice(
            INVALID_TIMESTAMPS if self.random() < 0.1 else valid_timestamps
        )

    def record(self, days: list[str]) -> dict:
        return {
            "user_id": self.choice(USERS),
            "event_type": self.choice(EVENT_TYPES),
            "timestamp": self.time_text(days),
            "page": self.choice(PAGES),
            "amount": self.choice(AMOUNTS[:5] + [None]),
            "device": self.choice(["tv", "", None]),
            "op": self.choice(OPS),
            "updated_at": self.time_text(_RAW_DAYS),
        }

    def stored_row(self, days: list[str]) -> dict:
        event_ts = self.or_null(self.moment(days))
        ingestion_ts = self.moment(days[1:])
        return self.record(days) | {
            "pk": self.choice(
                ["stuck", f"k{self.randrange(150)}", f"k{self.randrange(400)}"]
            ),
            "amount": self.choice(AMOUNTS),
            "updated_at": self.or_null(self.moment(_BRONZE_DAYS[-1:])),
            "event_timestamp": event_ts,
            "event_date": self.or_null(event_ts and event_ts.astimezone(UTC).date()),
            "feature_hash": f"h{self.randrange(6)}",
            "run_id": f"{ingestion_ts:%Y%m%d_%H%M%S}",
            "ingestion_ts": ingestion_ts,
            "inference_ts": ingestion_ts,
            "source": "crawler",
            "model_input_flag": self.choice([True, False, None]),
        }

    def stored_rows(self, days: list[str], count: int) -> list[dict]:
        rows = (self.stored_row(days) for _ in range(count))
        return self.with_copies(
            list(
                {
                    (r["pk"], r["feature_hash"], r["ingestion_ts"]): r for r in rows
                }.values()
            )
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def document(self) -> str:
        overrides = [
            {},
            {"app_version": "4.1"},
            {"user_id": 42},
            {"amount": "12,50 EUR"},
            {"tags": [{"page": 1}]},
        ]
        records = [
            self.record(_RAW_DAYS[:2]) | self.choice(overrides)
            for _ in range(self.randrange(1, 5))
        ]
        single_record_json = json.dumps(records[0], ensure_ascii=False)
        return self.choice(
            [json.dumps(records), single_record_json, self.choice(EDGE_CASE_DOCUMENTS)]
        )

    def file(self, file_id: int) -> dict:
        suffix, num_lines = self.choice([("json", 1), ("jsonl", 4)])
        return {
            "file_id": file_id,
            "file_path": f"../same name.{suffix}",
            "landed_at": self.moment(_RAW_DAYS),
            "content": "\n".join(self.document() for _ in range(num_lines))
            + self.choice(["", "\n"]),
        }

    def enriched_event(self) -> dict:
        return self.record(_SILVER_DAYS) | {
            "model_input_flag": self.choice([True, True, False, None]),
            "inference_ts": self.time_text(_SILVER_DAYS),
            "ingestion_ts": self.time_text(_SILVER_DAYS),
        }

    def audit_record(self) -> dict:
        return {
            "run_id": f"{self.moment(_BRONZE_DAYS):%Y%m%d_%H%M%S}",
            "job_name": self.choice(["gold_user_features", "other"]),
            "rows_in": self.choice([5, 6, 7, None]),
            "freshness_days": self.choice([0, 1, 2, None]),
            "run_timestamp": self.choice(
                ["2025-07-14T00:00:00", "2025-07-14T00:10:00"]
            ),
            "status": self.choice(["SUCCESS", "FAILED"]),
        }


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    changes = [
        generator.record(_RAW_DAYS[1:3]) | {"landed_at": generator.moment(_RAW_DAYS)}
        for _ in range(300)
    ]
    return {
        "raw_files": [generator.file(file_id) for file_id in range(-2, 60)],
        "raw_changes": generator.with_copies(changes),
        "enriched_events": generator.with_copies(
            [generator.enriched_event() for _ in range(400)]
        ),
        "bronze_events": generator.stored_rows(_BRONZE_DAYS, 800),
        "silver_events": generator.stored_rows(_SILVER_DAYS, 400),
        "audit_runs": generator.with_copies(
            [generator.audit_record() for _ in range(50)]
        ),
    }


def write(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
