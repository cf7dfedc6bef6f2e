"""Small JSON logs and reports, read by people and alerting tools."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from eventlayers.functions.json_text import typed_literal
from eventlayers.sources import filesystem

Record = Mapping[str, Any]

REPORT_FILE = "report.json"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def records_to_df(
    spark: SparkSession, records: Sequence[Record], schema: StructType
) -> DataFrame:
    """Convert a few records to a single-partition DataFrame without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(records), ArrayType(schema)))
    )


@dataclass(frozen=True)
class _JsonFolder:
    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all records with the declared schema. The result is empty if nothing has been written yet."""
        if not filesystem.exists(self.spark, self.folder):
            return records_to_df(self.spark, [], self.schema)
        return self.spark.read.json(self.folder, self.schema, mode="FAILFAST")

    def records(self) -> list[Row]:
        return (
            self.read().collect() if filesystem.exists(self.spark, self.folder) else []
        )


class JsonLog(_JsonFolder):
    """An append-only folder of JSON Lines files."""

    def append(self, *records: Record) -> None:
        """Atomically append the records as a single file."""
        records_to_df(self.spark, records, self.schema).write.options(
            **_WRITE_OPTIONS
        ).json(self.folder, "append")


class JsonReport(_JsonFolder):
    """A folder containing a single JSON record in a file with a fixed name."""

    def replace(self, record: Record) -> None:
        """Atomically overwrite the report, leaving other files in the folder untouched."""
        report_df = records_to_df(self.spark, [record], self.schema)
        (report_json,) = report_df.select(to_json(struct("*"), _WRITE_OPTIONS)).first()
        filesystem.write_text(
            self.spark, f"{self.folder}/{REPORT_FILE}", f"{report_json}\n"
        )
