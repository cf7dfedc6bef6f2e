"""A write-ahead log for resuming interrupted operations after a restart."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlayers.scratch import folder_kept_on_failure
from eventlayers.session import get_parquet_codec
from eventlayers.sources import filesystem
from eventlayers.sources.records import records_to_df

_OPEN, _CLOSED = "_NOTE.open", "_NOTE.closed"


@dataclass(frozen=True)
class Journal:
    """A write-ahead log with one subdirectory per entry.

    Each entry contains Parquet data and a marker file with JSON metadata. An entry becomes visible
    only once its marker file is written.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def add(self, df: DataFrame, metadata: Any) -> str:
        """Write an open entry that is retained permanently, and return its directory."""
        return self._fill(f"{self.folder}/{uuid4().hex}", df, metadata)

    @contextmanager
    def holding(self, df: DataFrame, metadata: Any) -> Iterator[str]:
        """Yield a temporary entry that is deleted if the block succeeds and left open if it fails."""
        with folder_kept_on_failure(self.spark, self.folder) as entry_dir:
            yield self._fill(entry_dir, df, metadata)
            self.close(entry_dir)

    def close(self, entry_dir: str) -> None:
        filesystem.rename(self.spark, f"{entry_dir}/{_OPEN}", f"{entry_dir}/{_CLOSED}")

    def open_entries(self) -> list[str]:
        return self._entries(_OPEN)

    def closed_entries(self) -> list[str]:
        return self._entries(_CLOSED)

    def all_folders(self) -> list[str]:
        """List all entry directories, including incomplete ones left by a crash."""
        return filesystem.glob(self.spark, f"{self.folder}/*")

    def note(self, open_entry_dir: str) -> Any:
        return json.loads(filesystem.read_text(self.spark, f"{open_entry_dir}/{_OPEN}"))

    def rows(self, entry_dirs: Sequence[str]) -> DataFrame:
        if not entry_dirs:
            return records_to_df(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*entry_dirs)

    def _fill(self, entry_dir: str, df: DataFrame, metadata: Any) -> str:
        df.select(*self.schema.names).write.parquet(
            entry_dir, "append", compression=get_parquet_codec(self.spark)
        )
        filesystem.write_text(self.spark, f"{entry_dir}/{_OPEN}", json.dumps(metadata))
        return entry_dir

    def _entries(self, marker_name: str) -> list[str]:
        return [
            path.removesuffix(f"/{marker_name}")
            for path in filesystem.glob(self.spark, f"{self.folder}/*/{marker_name}")
        ]
