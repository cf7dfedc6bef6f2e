"""Vectorized weighted MinHash signatures for batches of sparse sets (DartMinHash; Christiani, 2020).

For each element, a Poisson process seeded by its hash generates points ("darts") in a (height, rank) quadrant.
A dart hits a set if its height is below the set's weight for that element. The lowest-ranked dart that hits
either of two sets hits both with probability equal to their weighted Jaccard similarity.

Heights are split into regions that double in width, and regions into unit-area cells, so only cells
below a rank limit need to be evaluated. Darts are hashed to signature positions, and each position
keeps its minimum rank. A signature of length k therefore costs about n + k log k darts instead of n * k.
"""

import math

import numpy as np

from eventlayers.llm import arrays

# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

_SETS_PER_BATCH = 64


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature row per set. Set i is `elements[offsets[i]:offsets[i + 1]]`; weights must be positive."""
    total_weights = np.bincount(
        arrays.segment_ids(np.diff(offsets)), weights, len(offsets) - 1
    )
    if not (total_weights > 0).all():
        raise ValueError("A set without weight has no signature.")
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    # This many darts fill every position with probability about 6/7. Incomplete sets retry with twice as many.
    pending = np.arange(len(total_weights))
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        for batch in np.array_split(pending, math.ceil(len(pending) / _SETS_PER_BATCH)):
            sizes = offsets[batch + 1] - offsets[batch]
            element_idx = arrays.concat_ranges(offsets[batch], sizes)
            set_idx = np.repeat(batch, sizes)
            hit_idx, ranks, random_bits = _generate_darts(
                elements[element_idx],
                weights[element_idx],
                num_darts / total_weights[set_idx],
            )
            np.minimum.at(
                min_ranks.reshape(-1),
                set_idx[hit_idx] * num_hashes + (random_bits * num_hashes >> 32),
                ranks,
            )
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        num_darts = 2 * num_darts
    return arrays.mix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and 32 random bits of each dart below its element's weight and rank limit."""
    region_counts = np.maximum(1, np.ceil(np.log2(1.0 + weights))).astype(np.int64)
    element_idx = arrays.segment_ids(region_counts)
    level = arrays.concat_ranges(0, region_counts)
    widths = np.ldexp(1.0, level)
    covered_fractions = (weights[element_idx] - (widths - 1)) / widths
    region_rank_limits = rank_limits[element_idx]

    cell_counts = np.ceil(region_rank_limits * widths).astype(np.int64)
    region_idx = arrays.segment_ids(cell_counts)
    rank_step = arrays.concat_ranges(0, cell_counts)
    cell_hashes = arrays.rehash(
        arrays.rehash(elements[element_idx], level)[region_idx], rank_step
    )

    dart_counts = _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)].astype(
        np.int64
    )
    cell_idx = arrays.segment_ids(dart_counts)
    region_idx = region_idx[cell_idx]
    dart_hashes = arrays.rehash(
        cell_hashes[cell_idx], arrays.concat_ranges(0, dart_counts)
    )
    ranks = (
        rank_step[cell_idx] + (dart_hashes >> 11).view(np.int64) * 2.0**-53
    ) / widths[region_idx]
    heights, random_bits = arrays.mix64(dart_hashes).view(np.uint32).reshape(-1, 2).T
    is_hit = (heights * 2.0**-32 < covered_fractions[region_idx]) & (
        ranks < region_rank_limits[region_idx]
    )
    return (
        element_idx[region_idx[is_hit]],
        ranks[is_hit],
        random_bits[is_hit].astype(np.int64),
    )
