"""Whole-array building blocks for tasks: ragged ranges, 64-bit hashes and the words of many texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd constant with evenly spread bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def rehash(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """An independent hash of each pair of hash and integer."""
    return mix64(
        hashes + (np.atleast_1d(salts).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of `counts` items begins, and where the last one ends."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` integers from `starts`, one after another."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column without nulls, and the bounds of each value in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of `items`, cut at `bounds`, as a binary column."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(items: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def unnest(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For a column of lists of numeric structs: the row of each struct, and the values of each field."""
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
    return segment_ids(pc.list_value_length(lists).to_numpy()), fields


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the next eight bytes as one little-endian integer. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or lie between tab and carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class Words:
    """The runs of characters between ASCII white space in a column of texts, numbered throughout."""

    letters: np.ndarray
    letter_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_bounds = get_bytes_and_offsets(texts)
        space = is_whitespace(data)
        may_begin = np.concatenate([[True], space])
        may_begin[text_bounds] = True
        may_end = np.concatenate([space, [True]])
        may_end[text_bounds] = True
        starts = np.flatnonzero(may_begin[:-1] & ~space)
        stops = np.flatnonzero(may_end[1:] & ~space) + 1
        return cls(
            data[~space],
            counts_to_offsets(stops - starts),
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def column(self) -> pa.Array:
        return to_binary_array(self.letters, self.letter_bounds)

    def hashes(self) -> np.ndarray:
        """A hash of all bytes of each word."""
        starts = self.letter_bounds[:-1]
        lengths = np.diff(self.letter_bounds)
        blocks = sliding_uint64(self.letters)
        hashes = rehash(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        tails = mix64(
            rehash(
                blocks[starts[word] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)],
                offset,
            )
        )
        hashes[long] += np.add.reduceat(tails, counts_to_offsets(further)[:-1])
        return hashes


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The runs of `words` between `bounds`, each joined by single spaces."""
    return pc.binary_join(to_list_array(words, bounds), pa.scalar(b" ", words.type))


class RollingHasher:
    """Hashes any run of a sequence of hashes in constant time, as a polynomial over prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_GAMMA_INVERSE))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
