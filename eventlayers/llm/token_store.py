"""Stores token ids in raw binary shards, with a perfect hash index from document keys to their locations.

A store is a directory containing:

- `shards/*.bin`: raw little-endian token ids, 16 bits each if the vocabulary fits and 32 otherwise.
  Read in manifest order, the shards contain all documents sorted by ascending `doc_id`, so a training
  data loader can memory-map them directly.
- `index/*.mph`: the index, partitioned by a checksum of the key. Each file has a header, a minimal
  perfect hash function and one fixed-size record per key. Records store a fingerprint instead of the
  full key, which is used to reject unknown keys.
- `manifest/`: Parquet tables listing the shard and index files.

A lookup reads one hash function, one record and one contiguous range of ids, regardless of store
size. Tasks write to unique file names, and a file only becomes part of the store once Spark commits
it to the manifest, so failed or retried task attempts cannot corrupt the store. The directory must be
accessible through `pyarrow.fs` on every executor.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from typing import Self
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, crc32, expr, lit

from eventlayers.llm import arrays, tokenizing
from eventlayers.llm.corpus import DOC_KEY, select_keyed_texts, replicate_rows
from eventlayers.llm.perfect_hash import PerfectHash
from eventlayers.llm.tasks import Columns, map_partitions, slice_batch, stage, workspace
from eventlayers.llm.tokenizing import Vocabulary
from eventlayers.operators import ordered
from eventlayers.operators.keys import aggregate_by_key
from eventlayers.session import get_shuffle_partitions
from eventlayers.sources.filesystem import exists, qualify_path

# Magic bytes, bytes per token id, and the byte length of the serialized hash function that follows.
_HEADER = struct.Struct("<4sIQ")
_FORMAT_MAGIC = b"MPH1"
_RECORD = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)

_KEYS_PER_INDEX_FILE = 1 << 19
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store that supports bulk reads with Spark."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        folder: str,
        shard_tokens: int = 1 << 28,
    ) -> Self:
        """Tokenize every text, append `end_id`, and write a new store. An existing store is never overwritten.

        Null or empty texts are stored as just `end_id`. Documents are never split, so a shard can slightly
        exceed `shard_tokens`. Every row is stored: rows with the same id are ordered by text hash and keyed
        by a zero-based `copy` number. Null ids sort first. Empty input produces an empty store.
        """
        if not 1 <= shard_tokens <= 1 << 31:
            raise ValueError("A shard holds between 1 and 2**31 tokens.")
        store = cls(docs.sparkSession, qualify_path(docs.sparkSession, folder))
        if exists(store.spark, f"{store.folder}/manifest"):
            raise FileExistsError(f"{folder} already holds a token store.")
        id_bytes = 2 if max(vocabulary.size, end_id + 1) <= 1 << 16 else 4
        writer = _ShardWriter(store.folder, vocabulary, end_id, id_bytes, shard_tokens)
        with workspace(store.spark):
            sorted_texts = (
                select_keyed_texts(docs)
                .repartitionByRange(*DOC_KEY)
                .sortWithinPartitions(*DOC_KEY)
            )
            schema = "doc_id long, shard long, file string, offset long, n_tokens long, row long"
            entries = stage(map_partitions(sorted_texts, writer.write, schema))
            store._write_index(
                _with_copy_numbers(entries, store._list_shards(entries)),
                entries.count(),
                id_bytes,
            )
        return store

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up each row of `keys` by `doc_id` and an optional `copy` column. Unknown keys are skipped.

        Returns `doc_id`, `copy`, `start` (the total token count of all preceding documents), `n_tokens`,
        and `ids` as little-endian 32-bit integers.
        """
        folder = qualify_path(self.spark, self.folder)
        index = self._manifest("index")
        copy = (
            coalesce(col("copy").cast("long"), lit(0))
            if "copy" in keys.columns
            else lit(0).cast("long")
        )
        lookup_keys = keys.select(col("doc_id").cast("long"), copy.alias("copy"))
        lookup_keys = lookup_keys.withColumn(
            "part", _index_partition(max(1, index.count()))
        ).join(index, "part")
        schema = "doc_id long, copy long, shard long, offset long, n_tokens long, id_bytes int"
        entries = stage(
            map_partitions(
                lookup_keys.sortWithinPartitions("part"),
                partial(_look_up_keys, folder=folder),
                schema,
            )
        )
        entries = entries.join(
            self._manifest("shards").select("shard", "file", "first_token"), "shard"
        )
        # These rows are small but trigger large reads, so adaptive query execution must not coalesce the partitions.
        partitioned = entries.repartitionByRange(
            get_shuffle_partitions(self.spark), "shard", "offset"
        )
        schema = "doc_id long, copy long, start long, n_tokens long, ids binary"
        return map_partitions(
            partitioned.sortWithinPartitions("shard", "offset"),
            partial(_fetch_tokens, folder=folder),
            schema,
        )

    def _manifest(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manifest/{name}")

    def _list_shards(self, entries: DataFrame) -> DataFrame:
        shards = ordered.with_window_measures(
            entries.groupBy("shard", "file").agg(
                F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows")
            ),
            [],
            ["shard"],
            first_token=ordered.preceding_agg(F.sum, "n_tokens"),
            first_row=ordered.preceding_agg(F.sum, "n_rows"),
        )
        shards.fillna(0).write.parquet(f"{self.folder}/manifest/shards")
        return self._manifest("shards")

    def _write_index(self, entries: DataFrame, n_keys: int, id_bytes: int) -> None:
        folder = self.folder

        def write_partition(partition: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": partition["part"][:1],
                    "file": [_write_index_file(folder, partition, id_bytes)],
                }
            )

        n_partitions = max(
            get_shuffle_partitions(self.spark), math.ceil(n_keys / _KEYS_PER_INDEX_FILE)
        )
        # Add a placeholder row per partition so that partitions with no keys still get an index file.
        placeholders = self.spark.range(n_partitions).toDF("part")
        index_rows = entries.withColumn(
            "part", _index_partition(n_partitions)
        ).unionByName(placeholders, allowMissingColumns=True)
        files = index_rows.groupBy("part").applyInArrow(
            write_partition, "part long, file string"
        )
        files.write.parquet(f"{folder}/manifest/index")


class TokenReader:
    """Reads individual documents from a store without Spark, e.g. in a training data loader."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._shard_files, self._index_files = self._files(
            "shards", "shard"
        ), self._files("index", "part")

    def _files(self, table: str, key_column: str) -> dict[int, str]:
        filesystem, path = _locate(f"{self._folder}/manifest/{table}")
        return {
            row[key_column]: row["file"]
            for row in pq.read_table(path, filesystem=filesystem).to_pylist()
        }

    def __getitem__(self, key: int | None | tuple[int | None, int]) -> np.ndarray:
        """Return the token ids for a `doc_id` or a `(doc_id, copy)` pair."""
        doc_id, copy = key if isinstance(key, tuple) else (key, 0)
        partition_id = zlib.crc32(
            (f"{copy}" if doc_id is None else f"{doc_id}:{copy}").encode()
        ) % len(self._index_files)
        index = _IndexFile.open(
            f"{self._folder}/index/{self._index_files[partition_id]}"
        )
        _, records = index.find(
            _encode_keys(pa.array([doc_id], pa.int64()), pa.array([copy]))
        )
        if not len(records):
            raise KeyError(key)
        _, shard, offset, n_tokens = records[0].tolist()
        with _open_input_file(
            f"{self._folder}/shards/{self._shard_files[shard]}"
        ) as file:
            payload = file.read_at(n_tokens * index.id_bytes, offset * index.id_bytes)
        return np.frombuffer(payload, f"<u{index.id_bytes}")


def get_store_keys(docs: DataFrame) -> DataFrame:
    """Return the store key (`doc_id`, `copy`) for each row of `docs`."""
    counts = docs.groupBy(col("doc_id").cast("long").alias("doc_id")).count()
    return replicate_rows(counts, "count").drop("count")


def _with_copy_numbers(entries: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute `copy` as each row's offset from the first row with its `doc_id`. Relies on those rows being contiguous."""
    ranked = entries.join(shards.select("shard", "first_row"), "shard").withColumn(
        "rank", expr("first_row + row")
    )
    first_ranks = aggregate_by_key(ranked, ["doc_id"], F.min("rank")).toDF(
        "shared_id", "first_rank"
    )
    return ranked.join(first_ranks, col("doc_id").eqNullSafe(col("shared_id"))).select(
        "doc_id",
        (col("rank") - col("first_rank")).alias("copy"),
        "shard",
        "offset",
        "n_tokens",
    )


def _index_partition(n_partitions: int) -> Column:
    return crc32(concat_ws(":", "doc_id", "copy").cast("binary")) % n_partitions


def _encode_keys(doc_ids: pa.Array, copy_numbers: pa.Array) -> np.ndarray:
    """Encode keys as integer pairs. The lowest bit of the second integer distinguishes a null id from id 0."""
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), 2 * copy_numbers.to_numpy() + is_null]
    ).view(np.uint64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return arrays.rehash(arrays.mix64(keys[:, 0]), keys[:, 1])


def _locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to a filesystem and path. Hadoop leaves URIs unescaped, but PyArrow needs them percent-encoded."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )


def _open_input_file(location: str) -> pa.NativeFile:
    filesystem, path = _locate(location)
    return filesystem.open_input_file(path)


def _open_output_stream(folder: str, filename: str) -> pa.NativeFile:
    filesystem, path = _locate(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{filename}")


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    vocabulary: Vocabulary
    end_id: int
    id_bytes: int
    shard_tokens: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Stream one partition's token ids into shards. Shards are numbered in partition order."""
        shard = (TaskContext.get().partitionId() << 32) - 1
        n_tokens = self.shard_tokens
        n_rows = 0
        with ExitStack() as stack:
            for texts in (
                chunk
                for batch in batches
                for chunk in slice_batch(batch, ["text"], tokenizing.SLICE_BYTES)
            ):
                ids, bounds = self.vocabulary.encode(texts["text"], self.end_id)
                start = 0
                while start < texts.num_rows:
                    if n_tokens >= self.shard_tokens:
                        stack.close()
                        shard, n_tokens, n_rows = shard + 1, 0, 0
                        filename = f"{shard:016x}-{uuid4().hex}.bin"
                        file = stack.enter_context(
                            _open_output_stream(f"{self.folder}/shards", filename)
                        )
                    stop = int(
                        np.searchsorted(
                            bounds[:-1], bounds[start] + self.shard_tokens - n_tokens
                        )
                    )
                    file.write(
                        ids[bounds[start] : bounds[stop]].astype(f"<u{self.id_bytes}")
                    )
                    yield {
                        "doc_id": texts["doc_id"][start:stop],
                        "shard": np.full(stop - start, shard),
                        "file": pa.repeat(filename, stop - start),
                        "offset": n_tokens + bounds[start:stop] - bounds[start],
                        "n_tokens": np.diff(bounds[start : stop + 1]),
                        "row": n_rows + np.arange(stop - start),
                    }
                    n_tokens, n_rows, start = (
                        n_tokens + bounds[stop] - bounds[start],
                        n_rows + stop - start,
                        stop,
                    )


def _write_index_file(folder: str, entries: pa.Table, id_bytes: int) -> str:
    filename = f"{entries['part'][0].as_py():06d}-{uuid4().hex}.mph"
    entries = entries.filter(entries["shard"].is_valid())
    keys = _encode_keys(
        entries["doc_id"].combine_chunks(), entries["copy"].combine_chunks()
    )
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    records = np.empty(len(keys), _RECORD)
    records["fingerprint"][slots] = _fingerprints(keys)
    for field in _RECORD.names[1:]:
        records[field][slots] = entries[field].to_numpy()
    serialized_hash = perfect_hash.to_bytes()
    with _open_output_stream(f"{folder}/index", filename) as file:
        file.write(
            _HEADER.pack(_FORMAT_MAGIC, id_bytes, len(serialized_hash))
            + serialized_hash
            + records.tobytes()
        )
    return filename


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    """Read and concatenate byte ranges, coalescing adjacent ranges into a single request."""
    run_starts = np.flatnonzero(
        starts != np.concatenate([[-1], (starts + lengths)[:-1]])
    )
    return b"".join(
        map(
            file.read_at,
            np.add.reduceat(lengths, run_starts).tolist(),
            starts[run_starts].tolist(),
        )
    )


@dataclass(frozen=True)
class _IndexFile:
    location: str
    id_bytes: int
    function: PerfectHash
    records_start: int

    @classmethod
    @lru_cache(maxsize=64)
    def open(cls, location: str) -> Self:
        with _open_input_file(location) as file:
            magic, id_bytes, hash_size = _HEADER.unpack(file.read(_HEADER.size))
            if magic != _FORMAT_MAGIC:
                raise ValueError(f"{location} is no index file.")
            return cls(
                location,
                id_bytes,
                PerfectHash.from_bytes(file.read(hash_size)),
                file.tell(),
            )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `keys` found in this file, along with their records."""
        slots = self.function.slots(keys)
        candidates = np.flatnonzero(slots >= 0)
        candidates = candidates[np.argsort(slots[candidates])]
        starts = self.records_start + slots[candidates] * _RECORD.itemsize
        with _open_input_file(self.location) as file:
            records = np.frombuffer(
                _read_ranges(file, starts, np.full(len(candidates), _RECORD.itemsize)),
                _RECORD,
            )
        is_match = records["fingerprint"] == _fingerprints(keys[candidates])
        return candidates[is_match], records[is_match]


def _group_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        start = 0
        for filename, group in groupby(batch["file"].to_pylist()):
            length = sum(1 for _ in group)
            yield filename, batch.slice(start, length)
            start += length


def _look_up_keys(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for filename, keys in _group_by_file(batches):
        index = _IndexFile.open(f"{folder}/index/{filename}")
        row_idx, records = index.find(_encode_keys(keys["doc_id"], keys["copy"]))
        yield {
            field: records[field].astype(np.int64) for field in _RECORD.names[1:]
        } | {
            "doc_id": keys["doc_id"].take(row_idx),
            "copy": keys["copy"].take(row_idx),
            "id_bytes": np.full(len(row_idx), index.id_bytes),
        }


def _fetch_tokens(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for filename, entries in _group_by_file(batches):
        id_bytes = entries["id_bytes"][0].as_py()
        offsets = entries["offset"].to_numpy()
        lengths = entries["n_tokens"].to_numpy()
        chunk_ids = arrays.counts_to_offsets(lengths)[:-1] // _TOKENS_PER_READ
        with _open_input_file(f"{folder}/shards/{filename}") as file:
            for row_idx in np.split(
                np.arange(len(lengths)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                payload = _read_ranges(
                    file, offsets[row_idx] * id_bytes, lengths[row_idx] * id_bytes
                )
                ids = np.frombuffer(payload, f"<u{id_bytes}").astype("<u4")
                yield {
                    "doc_id": entries["doc_id"].take(row_idx),
                    "copy": entries["copy"].take(row_idx),
                    "start": entries["first_token"][0].as_py() + offsets[row_idx],
                    "n_tokens": lengths[row_idx],
                    "ids": arrays.to_binary_array(
                        ids, arrays.counts_to_offsets(lengths[row_idx])
                    ),
                }
