"""Exact deduplication of texts using content-defined chunking.

Texts are split at content-defined boundaries. Each task shuffles each of its distinct chunks once, for
a byte-for-byte comparison with all other chunks that share its fingerprint. Each document is then
represented by its `recipe`, the ordered list of its chunk IDs, which is about 1% of its original size.
"""

import hashlib
from bisect import bisect_left
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlayers.llm import arrays
from eventlayers.llm.corpus import DOC_KEY, select_keyed_texts, select_documents
from eventlayers.llm.tasks import Columns, map_texts, stage, workspace
from eventlayers.operators.keys import aggregate_by_key

# Hash window size: the number of preceding bytes that determine whether a position is a chunk boundary.
_CONTEXT_BYTES = 16


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, fingerprint_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing and mark the largest ID in each group as kept.

    Returns one row per input row with `doc_id`, `keep_id`, `group_size`, `kept`, the `text_sha256` of the
    normalised text, `n_chunks` and `text_key`. `chunk_bytes` and `fingerprint_bits` affect performance but
    not grouping, because fingerprint collisions are resolved by comparing chunk bytes.

    Null text is treated as empty, and texts are never truncated. Every row counts towards `group_size`,
    and exactly one row per group is `kept`, even if that row is duplicated. Null IDs sort before all
    other IDs. Empty input returns an empty DataFrame.
    """
    with workspace(docs.sparkSession) as persist_result:
        chunked = stage(
            chunk_texts(docs, chunk_bytes).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        fingerprinted = stage(_fingerprint_chunks(chunked, fingerprint_bits))
        canonical_row = F.max(struct(*DOC_KEY, "row")).alias("keeper")
        groups = aggregate_by_key(
            fingerprinted, ["recipe"], canonical_row, count("*").alias("group_size")
        )
        return persist_result(
            fingerprinted.join(groups, "recipe").select(
                "doc_id",
                col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (col("row") == col("keeper.row")).alias("kept"),
                "text_sha256",
                size("recipe").alias("n_chunks"),
                "text_key",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all input columns."""
    return select_documents(docs, find_exact_duplicates(docs), col("kept"))


def chunk_texts(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Return each row's key, `text_sha256` and normalised text as `chunks`. Empty text yields one empty chunk."""
    if chunk_bytes < 4 * _CONTEXT_BYTES:
        raise ValueError(f"Chunks must average at least {4 * _CONTEXT_BYTES} bytes.")
    schema = "doc_id long, text_key long, text_sha256 string, chunks array<binary>"
    return map_texts(
        select_keyed_texts(docs), partial(_chunk_batch, chunk_bytes=chunk_bytes), schema
    )


def _fingerprint_chunks(chunked: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Replace each chunk with an ID: its fingerprint, plus its raw bytes if the fingerprint has a collision."""
    chunks = chunked.select(
        "row", posexplode("chunks").alias("position", "chunk")
    ).withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
    )
    distinct_counts = (
        chunks.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    collisions = stage(distinct_counts.filter(col("count") > 1))
    chunk_id = struct(
        "position", "fingerprint", when(col("count") > 1, col("chunk")).alias("chunk")
    )
    recipes = (
        chunks.join(collisions, "fingerprint", "left")
        .groupBy("row")
        .agg(sort_array(collect_list(chunk_id)).alias("recipe"))
    )
    return chunked.select("row", *DOC_KEY, "text_sha256").join(recipes, "row")


def _find_chunk_boundaries(data: np.ndarray, avg_spacing: int) -> list[int]:
    """Return the offsets where the preceding window hashes below a threshold, about one per `avg_spacing` bytes."""
    block_hashes = arrays.sliding_uint64(data) * arrays.GOLDEN_GAMMA
    window_hashes = ((block_hashes[:-8] >> 29) ^ block_hashes[8:]) * arrays.GOLDEN_GAMMA
    return (
        np.flatnonzero(window_hashes < np.uint64((1 << 64) // avg_spacing))
        + _CONTEXT_BYTES
    ).tolist()


def _chunk_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Columns:
    data, text_offsets = arrays.get_bytes_and_offsets(pc.ascii_lower(batch["text"]))
    min_bytes = chunk_bytes // 4
    max_bytes = chunk_bytes * 8
    boundaries = [
        *_find_chunk_boundaries(data, chunk_bytes - min_bytes),
        len(data) + max_bytes,
    ]
    chunk_offsets = [0]
    list_offsets = [0]
    digests = []
    for start, stop in pairwise(text_offsets.tolist()):
        digests.append(hashlib.sha256(data[start:stop]).hexdigest())
        while (
            start := min(
                boundaries[bisect_left(boundaries, start + min_bytes)],
                start + max_bytes,
            )
        ) < stop:
            chunk_offsets.append(start)
        chunk_offsets.append(stop)
        list_offsets.append(len(chunk_offsets) - 1)
    chunks = arrays.to_list_array(
        arrays.to_binary_array(data, np.array(chunk_offsets)), np.array(list_offsets)
    )
    return {
        "doc_id": batch["doc_id"],
        "text_key": batch["text_key"],
        "text_sha256": digests,
        "chunks": chunks,
    }
