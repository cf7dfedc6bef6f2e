"""A minimal perfect hash function for pairs of 64-bit integers (Limasset et al., 2017).

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys are rehashed into
a smaller bitmap at the next level. A key's slot is the rank of its bit, so n keys map to slots 0 to
n - 1, using about 3.3 bits per key and 1.6 probes per lookup on average.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from eventlayers.llm import arrays

_BITS_PER_KEY = 2

# Each level places about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 64


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        arrays.rehash(arrays.rehash(keys[:, 0], level), keys[:, 1])
        % np.uint64(64 * num_words)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    level_words: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function from a two-column unsigned array. The rows must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError(
                    "The keys of a perfect hash function must be distinct."
                )
            num_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_words)
            collision_free = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.bitmap.tobytes()
        )

    @cached_property
    def _bits_before_word(self) -> np.ndarray:
        return arrays.counts_to_offsets(np.bitwise_count(self.bitmap).astype(np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, num_words) + 64 * word_offset, 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bitmap[word] & mask != 0
            ranks = self._bits_before_word[word] + np.bitwise_count(
                self.bitmap[word] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots
