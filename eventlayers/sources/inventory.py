"""Run statistics and a key index, stored alongside a change or event table to avoid full scans.

Both track a checksum of each partition's file listing and rescan only the partitions that changed.
This keeps them correct after writes by any process and after a crash at any point.
"""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, unix_micros, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from eventlayers.functions.times import from_micros
from eventlayers.session import get_shuffle_partitions
from eventlayers.sources import catalog, filesystem
from eventlayers.sources.partitions import PartitionDir, Partition, folder_of
from eventlayers.sources.tables import ParquetTable


@dataclass(frozen=True)
class RunStats:
    run_id: str
    row_count: int
    newest_update: datetime | None


def _get_partition_checksums(table: ParquetTable) -> dict[PartitionDir, str]:
    """Return a checksum of each partition's file names, which change with every write."""
    listings = table.files_by_folder().items()
    return {
        partition_dir: hashlib.sha256(
            json.dumps([partition_dir, file_names]).encode()
        ).hexdigest()[:32]
        for partition_dir, file_names in listings
    }


def _load_cached_metadata(table: ParquetTable, location: str) -> dict[str, Any]:
    return (
        json.loads(filesystem.read_text(table.spark, location))
        if filesystem.exists(table.spark, location)
        else {}
    )


def get_run_stats(bronze: ParquetTable) -> list[RunStats]:
    """Return each run's row count and latest `updated_at`. Results are cached, so unchanged runs are not rescanned."""
    if bronze.partition_by != ("run_id",):
        raise ValueError("Bronze must be partitioned by run_id alone.")
    cache_path = f"{bronze.beside('inventory')}/runs.json"
    checksums = _get_partition_checksums(bronze)
    cached_stats = _load_cached_metadata(bronze, cache_path)
    if changed_dirs := {
        partition_dir
        for partition_dir, checksum in checksums.items()
        if checksum not in cached_stats
    }:
        stats_df = (
            bronze.read_folders(changed_dirs)
            .groupBy("run_id")
            .agg(count("*"), unix_micros(F.max("updated_at")))
        )
        cached_stats |= {
            checksums[folder_of(row[:1])]: list(row) for row in stats_df.collect()
        }
        cached_stats = {
            checksum: cached_stats.get(checksum) for checksum in checksums.values()
        }
        filesystem.write_text(bronze.spark, cache_path, json.dumps(cached_stats))
    records = filter(None, map(cached_stats.get, checksums.values()))
    return [
        RunStats(run_id, row_count, from_micros(max_updated_micros))
        for run_id, row_count, max_updated_micros in records
    ]


@contextmanager
def key_index(table: ParquetTable) -> Iterator[DataFrame]:
    """Refresh and yield an index from each `pk`'s 64-bit `key_hash` to its current and past partitions.

    The index is bucketed by `key_hash`, so joins only shuffle the other side. The bucket count is the
    session's shuffle partition count when the index is first built. A deleted index is rebuilt.
    """
    spark = table.spark
    inventory_dir = table.beside("inventory")
    checksums = _get_partition_checksums(table)
    if not (metadata := _load_cached_metadata(table, f"{inventory_dir}/keys.json")):
        metadata = {"buckets": get_shuffle_partitions(spark), "versions": []}
        filesystem.write_text(spark, f"{inventory_dir}/keys.json", json.dumps(metadata))
    partition_fields = [table.schema[column] for column in table.partition_by]
    schema = StructType([StructField("key_hash", LongType()), *partition_fields])
    with catalog.bucketed_table(
        spark, f"{inventory_dir}/keys", schema, ["key_hash"], metadata["buckets"]
    ) as index_table:
        indexed_checksums = set(metadata["versions"])
        if changed_dirs := {
            partition_dir
            for partition_dir, checksum in checksums.items()
            if checksum not in indexed_checksums
        }:
            entries_df = table.read_folders(changed_dirs).select(
                xxhash64("pk").alias("key_hash"), *table.partition_by
            )
            entries_df, index_df = entries_df.distinct().repartition(
                metadata["buckets"], "key_hash"
            ), spark.table(index_table)
            if indexed_checksums:
                # Express partition equality as a range predicate so that the hash is the only equi-join key.
                entry_partition, index_partition = (
                    struct(*(df[column] for column in table.partition_by))
                    for df in (entries_df, index_df)
                )
                is_indexed = (
                    entries_df.key_hash == index_df.key_hash
                ) & entry_partition.between(index_partition, index_partition)
                entries_df = entries_df.join(index_df, is_indexed, "left_anti")
            entries_df.write.insertInto(index_table)
            filesystem.write_text(
                spark,
                f"{inventory_dir}/keys.json",
                json.dumps(metadata | {"versions": [*checksums.values()]}),
            )
        yield spark.table(index_table)


def lookup_key_locations(keys_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the `key_index` entries that match the keys in `keys_df`."""
    return index_df.join(
        keys_df.select(xxhash64("pk").alias("key_hash")).distinct(),
        "key_hash",
        "left_semi",
    )


def find_partitions_with_keys(
    table: ParquetTable, keys_df: DataFrame
) -> set[Partition] | None:
    """Return a superset of the partitions containing a `pk` in `keys_df`, or None if the table is unpartitioned."""
    if not table.partition_by:
        return None
    if not table.exists():
        return set()
    with key_index(table) as index_df:
        return table.partitions_of(lookup_key_locations(keys_df, index_df))
