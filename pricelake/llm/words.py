"""Utilities for splitting Arrow text batches into size-bounded chunks, and texts into words, on Python workers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier with well-distributed bits, used to combine hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 2**20


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. `codes` indexes into the distinct `spellings`."""

    spellings: pa.BinaryArray
    codes: np.ndarray
    per_text: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.spellings.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def chunk_spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into `(start, end)` spans. A span may exceed `limit` by less than the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about 1 MB of `text` each. Individual texts are never split."""
    for batch in batches:
        for start, end in chunk_spans(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten().cast(pa.binary())
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(lengths_to_offsets(is_word)[parts.offsets.to_numpy()]),
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into segments of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `values` into segments of the given lengths, in elements."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
