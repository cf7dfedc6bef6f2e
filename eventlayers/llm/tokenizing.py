"""Tokenizes text with a `tokenizers` vocabulary file, caching the token ids of each distinct word per worker."""

import hashlib
import os
import zlib
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain, repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventlayers.llm import arrays

# Bytes of text per `Vocabulary.encode` call. Larger slices benefit more from word deduplication.
SLICE_BYTES = 2 << 20

# A worker clears its word cache when the cache exceeds this size.
_MEMO_BYTES = 160 << 20
_BYTES_PER_MEMO_ENTRY = 130

_PROBE = "It's  a probe.\nOf 12 words,\r\n\n  with\tgaps; and Ünïcode é   too. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with each task, so executors do not need a copy of the file."""

    version: str
    packed_definition: bytes = field(repr=False, compare=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load the file `name` from `folder` (default: TOKENIZER_DIR). The version includes a hash of its content."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        definition = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(definition).hexdigest()[:12]}",
            zlib.compress(definition, 1),
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one. This builds the tokenizer, which is otherwise only loaded in tasks."""
        return (
            max(
                Tokenizer.from_buffer(zlib.decompress(self.packed_definition))
                .get_vocab()
                .values()
            )
            + 1
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text.

        If given, `end_id` is appended to each text. No other special tokens are added.
        """
        ids, bounds = _get_encoder(self).encode(texts)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class _Encoder:
    """Encodes texts word by word using a cache. Falls back to whole texts if the tokenizer merges across words."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._by_word = True
        expected = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([_PROBE]))[0].tolist() == expected

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = arrays.get_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_bounds).dictionary_encode()
        cache_idx = self._entries(words.dictionary.to_numpy(zero_copy_only=False))
        starts = self._bounds[cache_idx]
        dictionary_idx = words.indices.to_numpy()
        token_counts = (self._bounds[cache_idx + 1] - starts)[dictionary_idx]
        ids = self._ids[arrays.concat_ranges(starts[dictionary_idx], token_counts)]
        return (
            ids,
            arrays.counts_to_offsets(token_counts)[
                np.searchsorted(word_bounds, text_bounds)
            ],
        )

    def _forget(self) -> None:
        self._entry_of: dict[bytes, int] = {}
        self._ids, self._bounds, self._bytes = (
            np.empty(0, "<u4"),
            np.zeros(1, np.int64),
            0,
        )

    def _entries(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index for each of the distinct `words`, tokenizing and caching any that are missing."""
        if self._bytes > _MEMO_BYTES:
            self._forget()
        cache_idx = np.fromiter(
            map(self._entry_of.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._entry_of) + np.arange(len(misses))
            self._entry_of.update(zip(words[misses], cache_idx[misses].tolist()))
            self._learn(words[misses])
        return cache_idx

    def _learn(self, words: np.ndarray) -> None:
        ids, lengths = array("I"), []
        for batch in batched((word.decode(errors="replace") for word in words), 256):
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(encoded))
            lengths.extend(map(len, encoded))
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids], dtype=self._ids.dtype)
        self._bytes += (
            _BYTES_PER_MEMO_ENTRY * len(words)
            + sum(map(len, words))
            + len(ids) * ids.itemsize
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte positions where a word ends.

    A word ends where whitespace follows a known non-whitespace character (visible ASCII or a two-byte
    character from U+00C0 up), or where a comma or period follows a lowercase ASCII letter. Missing a
    boundary only affects performance.
    """
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:] = data - np.uint8(0x21) <= 0x7E - 0x21
    is_word_end[2:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_word_end[:-1] &= arrays.is_whitespace(data)
    is_word_end[1:-1] |= (data[:-1] - np.uint8(ord("a")) < 26) & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_word_end


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(zlib.decompress(vocabulary.packed_definition))
