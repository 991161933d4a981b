"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, vectorised over blocks.

The top four bits of each 64-bit word are a selector, giving the number of equal-width ids packed into the other 60.
Ids of `ESCAPE` or more are encoded as `ESCAPE` and stored in full in a separate array, so they never widen their
neighbours beyond 20 bits. Words never cross block boundaries, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from pricelake.llm.words import lengths_to_offsets

# Ids per word and bits per id, indexed by selector.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE = 2**20 - 1
BLOCK_IDS = 1024
_PADDING_SENTINEL = np.iinfo(np.uint32).max


class EncodedBlocks(NamedTuple):
    """Simple-8b encoded ids. `sizes` has one row per block with its id, word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    sizes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    block_count = -(-len(ids) // BLOCK_IDS)
    padded_ids = np.full(block_count * BLOCK_IDS, _PADDING_SENTINEL, np.uint32)
    np.minimum(ids, ESCAPE, out=padded_ids[: len(ids)])
    id_counts = np.minimum(len(ids) - BLOCK_IDS * np.arange(block_count), BLOCK_IDS)
    best_selectors = _densest_selectors(
        padded_ids.reshape(block_count, BLOCK_IDS)
    ).ravel()
    starts = _word_starts(best_selectors, id_counts)

    selectors = best_selectors[starts]
    words = np.empty(len(starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(_SELECTOR_BITS[selector])
        id_offsets = starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for lane in range(_SELECTOR_COUNTS[selector] if bits else 0):
            packed |= padded_ids[lane:][id_offsets].astype(np.uint64) << lane * bits
        words[word_indices] = packed

    escape_indices = np.flatnonzero(ids >= ESCAPE)
    counts_per_block = [
        np.diff(np.searchsorted(positions, lengths_to_offsets(id_counts)))
        for positions in (starts, escape_indices)
    ]
    return EncodedBlocks(
        words,
        ids[escape_indices].astype("<u4"),
        np.column_stack([id_counts, *counts_per_block]),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of consecutive blocks from their packed words and escaped values."""
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(_SELECTOR_COUNTS[selectors])
    ids = np.zeros(starts[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(_SELECTOR_BITS[selector])
        id_offsets = starts[word_indices]
        packed = words[word_indices]
        for lane in range(_SELECTOR_COUNTS[selector] if bits else 0):
            ids[lane:][id_offsets] = ((packed >> lane * bits) & (1 << bits) - 1).astype(
                np.uint32
            )
    ids[ids == ESCAPE] = escapes
    return ids


def _densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position of each block."""
    selectors = np.full(blocks.shape, len(_SELECTOR_COUNTS) - 1, np.uint8)
    window_max, window_size = blocks, 1
    for count, bits in zip(
        _SELECTOR_COUNTS[-2::-1].tolist(), _SELECTOR_BITS[-2::-1].tolist()
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover the next window.
        window_max = np.maximum(
            window_max[:, : window_size - count], window_max[:, count - window_size :]
        )
        fits, window_size = window_max < 1 << bits, count
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _word_starts(selectors: np.ndarray, id_counts: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = BLOCK_IDS * np.arange(len(id_counts))
    block_ends = positions + id_counts
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)
