"""Feature extraction for the two co-training views. Their feature sets are disjoint.

The content view describes the text itself. The metadata view uses only what a crawler's index would
record about the page: its source, language, size, transfer size and layout.
All features are scaled to within a few units so that outliers cannot dominate training.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from eventlayers.llm import arrays
from eventlayers.llm.arrays import RollingHasher, Words

_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8

# Bytes not listed here fall into a final class for symbols.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\n\x0b\x0c\r",
    b".,;:?'\"()-",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Smooth ratios as if this much neutral text were appended, since short texts give noisy estimates.
_PRIOR_BYTES, _PRIOR_WORDS = 24, 4


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute relative frequencies of character classes, repeated words and trigrams, word lengths and hashed words."""
    data, offsets = arrays.get_bytes_and_offsets(texts)
    sizes, words = np.diff(offsets), Words.of(texts)
    hashes = words.hashes()
    smoothed_counts = words.counts[:, None] + _PRIOR_WORDS
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigrams = RollingHasher(hashes)(
        arrays.concat_ranges(words.bounds[:-1], trigram_counts), 3
    )
    equals_previous = np.concatenate([[False], hashes[1:] == hashes[:-1]])[
        : len(hashes)
    ] & (arrays.concat_ranges(0, words.counts) > 0)
    adjacent_repeats = _histograms(equals_previous, words.counts, 2)[:, 1]
    repeat_counts = [
        _count_duplicates(hashes, words.counts),
        _count_duplicates(trigrams, trigram_counts),
        adjacent_repeats,
    ]
    byte_class_counts = _histograms(_CLASS_OF_BYTE[data], sizes, len(_BYTE_CLASSES) + 1)
    length_bins = np.searchsorted(
        [4, 8, 16, 32], np.diff(words.letter_bounds), side="right"
    )
    return np.hstack(
        [
            4 * byte_class_counts[:, 1:] / (sizes[:, None] + _PRIOR_BYTES),
            2 * np.column_stack(repeat_counts) / smoothed_counts,
            _histograms(length_bins, words.counts, 5) / smoothed_counts,
            _histograms(
                (hashes % _WORD_BUCKETS).view(np.int64), words.counts, _WORD_BUCKETS
            )
            / smoothed_counts,
        ],
        dtype=np.float32,
    )


def extract_metadata_features(docs: pa.RecordBatch) -> np.ndarray:
    """Compute features for declared size, line count and length, compression ratio, and hashed source and language."""
    data, offsets = arrays.get_bytes_and_offsets(docs["text"])
    sizes = np.diff(offsets)
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [
            len(compressor.compress(data[start:stop]))
            for start, stop in pairwise(offsets.tolist())
        ]
    )
    declared_sizes = np.maximum(
        pc.coalesce(docs["n_chars"], pa.array(sizes)).to_numpy(), 0
    )
    line_counts = pc.count_substring(docs["text"], "\n").to_numpy() + 1
    log_size = np.log1p(declared_sizes) / 8
    ratio = (compressed_sizes + _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)
    numeric = [
        log_size,
        np.minimum(log_size, 2) ** 2,
        np.log(line_counts) / 4,
        np.log1p(sizes / line_counts) / 4,
        ratio,
        np.log(ratio),
    ]
    categorical = [
        _one_hot(docs["source"], _SOURCE_BUCKETS),
        _one_hot(docs["lang"], _LANGUAGE_BUCKETS),
    ]
    return np.hstack([np.column_stack(numeric), *categorical], dtype=np.float32)


def _histograms(bin_ids: np.ndarray, counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return a histogram of `bin_ids` for each consecutive segment, with segment lengths given by `counts`."""
    flat_indices = np.repeat(np.arange(len(counts)) * num_bins, counts) + bin_ids
    return np.bincount(flat_indices, minlength=len(counts) * num_bins).reshape(
        -1, num_bins
    )


def _count_duplicates(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count duplicate hashes within each segment, excluding first occurrences."""
    segment_bits = len(counts).bit_length()
    keys = np.sort(
        arrays.segment_ids(counts).astype(np.uint64) << (64 - segment_bits)
        | hashes >> segment_bits
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> (64 - segment_bits)).view(np.int64),
        minlength=len(counts),
    )


def _one_hot(values: pa.Array, num_buckets: int) -> np.ndarray:
    """One-hot encode values by hash bucket. Nulls are encoded as all zeros."""
    buckets = [
        num_buckets if value is None else zlib.crc32(value) % num_buckets
        for value in values.cast(pa.binary()).to_pylist()
    ]
    return np.eye(num_buckets + 1, num_buckets)[buckets]
