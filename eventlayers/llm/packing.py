"""Packs tokenised documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, so each group has a representative sample of
lengths regardless of input order or skew. Each group is packed with best-fit decreasing and closes its
nearly full bins. Underfull bins are promoted to items of a parent group, and so on up a tree of
logarithmic depth. Only lengths are shuffled between levels; token ids are joined back once, at the end.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from eventlayers.llm import arrays, tokenizing
from eventlayers.llm.corpus import select_keyed_texts
from eventlayers.llm.tasks import Columns, map_texts, ship_library, stage, workspace
from eventlayers.llm.tokenizing import Vocabulary

_PLACEMENT_SCHEMA = (
    "group long, item long, bin long, offset long, passed_up_length long"
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` within the document, `length`, and `ids` as little-endian
    32-bit integers. Every piece after a document's first has exactly `capacity` tokens.

    A null or empty text produces only the end id. Rows are processed independently, so duplicate rows
    produce duplicate pieces and null ids are preserved. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    split_batch = partial(
        _tokenize_and_split_batch,
        vocabulary=vocabulary,
        end_id=end_id,
        capacity=capacity,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_keyed_texts(docs).drop("text_key"),
        split_batch,
        schema,
        limit=tokenizing.SLICE_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    group_items: int = 4096,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Only `length` is read, and it must be between 1 and `capacity`. Existing `sequence_id` and `offset`
    columns are replaced; all others are preserved. A bin is closed if its fill ratio reaches `fill_threshold`.
    Each group promotes its `group_items / fan_in` emptiest underfull bins and closes the rest as they are,
    which bounds task size. Every row, including duplicates, is placed exactly once.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must lie between 2 and group_items.")
    ship_library(pieces.sparkSession)

    def pack_group(items: pa.Table) -> pa.Table:
        return _pack_group(
            items, capacity, fill_threshold * capacity, group_items // fan_in
        )

    with workspace(pieces.sparkSession) as keep_result:
        indexed = pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        )
        rows = stage(indexed)
        num_groups = max(1, math.ceil(rows.count() / group_items))
        items = rows.select(
            pmod(xxhash64("item"), lit(num_groups)).alias("group"), "item", "row.length"
        )
        levels = []
        while True:
            levels.append(
                stage(
                    items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
                )
            )
            if num_groups == 1:
                return keep_result(
                    rows.join(_resolve_placements(levels), "item").select(
                        "row.*", "sequence_id", "offset"
                    )
                )
            num_groups = math.ceil(num_groups / fan_in)
            items = (
                levels[-1]
                .filter(col("passed_up_length") > 0)
                .select(
                    (col("group") % num_groups).alias("group"),
                    "item",
                    col("passed_up_length").alias("length"),
                )
            )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, total `length` and `pieces` ordered by offset."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset. Ties keep their input order."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _pack_group(
    items: pa.Table, capacity: int, min_fill_tokens: float, max_promoted_bins: int
) -> pa.Table:
    """Assign each item to a bin. The first item of a promoted bin holds the bin's length in `passed_up_length`."""
    items = items.sort_by("item")
    lengths = items["length"].fill_null(0).to_numpy().astype(np.int64)
    ids = items["item"].to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths, len(bins)).astype(np.int64)
    underfull = np.flatnonzero((bin_lengths > 0) & (bin_lengths < min_fill_tokens))
    promoted_bins = underfull[
        np.argsort(bin_lengths[underfull], kind="stable")[:max_promoted_bins]
    ]
    promoted_lengths = np.zeros_like(bin_lengths)
    promoted_lengths[promoted_bins] = bin_lengths[promoted_bins]
    return pa.table(
        {
            "group": items["group"],
            "item": ids,
            "bin": ids[bins],
            "offset": offsets,
            "passed_up_length": promoted_lengths,
        }
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final sequence and offset by propagating bin placements from the root down."""
    placements = levels[-1].select("item", col("bin").alias("sequence_id"), "offset")
    for level in reversed(levels[:-1]):
        bin_placements = placements.select(
            col("item").alias("bin"), "sequence_id", col("offset").alias("shift")
        )
        placements = level.join(bin_placements, "bin", "left").select(
            "item",
            coalesce("sequence_id", "bin").alias("sequence_id"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return placements


def _tokenize_and_split_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, end_id: int, capacity: int
) -> Columns:
    ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    row_idx = arrays.segment_ids(piece_counts)
    piece_idx = arrays.concat_ranges(0, piece_counts)
    piece_offsets = np.concatenate(
        [
            [0],
            doc_offsets[row_idx + 1]
            - (piece_counts[row_idx] - 1 - piece_idx) * capacity,
        ]
    )
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "piece": piece_idx,
        "start": piece_offsets[:-1] - doc_offsets[row_idx],
        "length": np.diff(piece_offsets),
        "ids": arrays.to_binary_array(ids, piece_offsets),
    }
