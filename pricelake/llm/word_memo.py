"""A fixed-size cache that maps words to token IDs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.words import HASH_MULTIPLIER, lengths_to_offsets, concat_ranges

# Each slot holds a key, a token count and space for the token IDs, for a total cache size of 30 MB.
_SLOT_BITS, _KEY_BYTES, _IDS_PER_SLOT = 19, 24, 8


class EncodedTexts(NamedTuple):
    """Concatenated token IDs (little-endian 32-bit integers) for a batch of texts, with each text's token count."""

    ids: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> EncodedTexts:
        """Return the texts at the given indices."""
        counts = self.counts[indices]
        return EncodedTexts(
            self.ids[concat_ranges(lengths_to_offsets(self.counts)[indices], counts)],
            counts,
        )

    @classmethod
    def interleaved(
        cls, mask: np.ndarray, first: EncodedTexts, second: EncodedTexts
    ) -> EncodedTexts:
        """Interleave two batches, taking the next text from `first` where `mask` is true and `second` otherwise."""
        indices = (
            np.where(mask, np.cumsum(mask), len(first.counts) + np.cumsum(~mask)) - 1
        )
        return cls(*map(np.concatenate, zip(first, second))).take(indices)


class WordCache:
    """A direct-mapped cache indexed by word hash. Keys are compared in full, and a collision evicts the old entry."""

    def __init__(self) -> None:
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((1 << _SLOT_BITS, _IDS_PER_SLOT), "<u4")
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)

    def recall(
        self, words: pa.BinaryArray, encode: Callable[[pa.BinaryArray], EncodedTexts]
    ) -> EncodedTexts:
        """Look up the token IDs of `words`, calling `encode` for cache misses, including words too long to cache."""
        keys = _to_fixed_width_keys(words)
        hashes = np.zeros(len(words), np.uint64)
        for key_part in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ key_part) * HASH_MULTIPLIER
        slots = (hashes >> 64 - _SLOT_BITS).astype(np.int64)
        has_key = keys[:, -1] != 0
        is_hit = has_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)

        counts = self._counts[slots[is_hit]].astype(np.int64)
        hits = EncodedTexts(
            self._ids.ravel()[concat_ranges(slots[is_hit] * _IDS_PER_SLOT, counts)],
            counts,
        )
        misses = encode(words.filter(~is_hit))
        self._store(slots[~is_hit], keys[~is_hit], misses)
        return EncodedTexts.interleaved(is_hit, hits, misses)

    def _store(
        self, slots: np.ndarray, keys: np.ndarray, encoded: EncodedTexts
    ) -> None:
        cacheable = np.flatnonzero(
            (keys[:, -1] != 0) & (encoded.counts <= _IDS_PER_SLOT)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        ids, counts = encoded.take(cacheable[first_indices])
        self._keys[slots], self._counts[slots] = keys[cacheable[first_indices]], counts
        self._ids.ravel()[concat_ranges(slots * _IDS_PER_SLOT, counts)] = ids


def _to_fixed_width_keys(words: pa.BinaryArray) -> np.ndarray:
    """Encode each word as a zero-padded key with a trailing length byte. Oversized words get an all-zero key."""
    lengths = pc.binary_length(words).to_numpy()
    is_short = lengths < _KEY_BYTES
    lengths = lengths * is_short
    keys = np.zeros((len(words), _KEY_BYTES), np.uint8)
    word_bytes = np.frombuffer(
        words.filter(is_short).buffers()[2] or b"", np.uint8, lengths.sum()
    )
    keys.ravel()[
        concat_ranges(np.arange(len(words)) * _KEY_BYTES, lengths)
    ] = word_bytes
    keys[:, -1] = lengths
    return keys.view(np.uint64)
