"""Computes the word shingle set of each text as sorted 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricelake.llm.words import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    is_run_start,
)


class ShingleSets(NamedTuple):
    """Concatenated shingle sets for a batch of texts, each sorted ascending, with their sizes and 128-bit digests."""

    shingles: np.ndarray
    sizes: np.ndarray
    digests: list[bytes]

    def keys(self) -> np.ndarray:
        """Return the first 64 bits of each digest."""
        return np.frombuffer(b"".join(self.digests), "<i8")[::2]


def shingle_sets(texts: pa.StringArray, width: int) -> ShingleSets:
    """Return the distinct `width`-word shingles of each text after ASCII lowercasing.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero padding after each text keeps shingles from spanning two texts and completes those of short texts.
    padded_offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.per_text)] = words.hashes()[
        words.codes
    ]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32

    counts = np.where(words.per_text > 0, np.maximum(words.per_text - width + 1, 1), 0)
    shingles, offsets = hashes.view(np.int64)[
        concat_ranges(padded_offsets[:-1], counts)
    ], lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    shingles, offsets = shingles[is_first], lengths_to_offsets(is_first)[offsets]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return ShingleSets(shingles, np.diff(offsets), digests)
