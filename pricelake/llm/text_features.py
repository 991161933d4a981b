"""Fixed-width text feature vectors: surface statistics, byte frequencies and hashed word frequencies."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.words import (
    HASH_MULTIPLIER,
    Words,
    concat_ranges,
    split_words,
    is_run_start,
)

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    _SENTENCE_PUNCTUATION.encode(),
    bytes(
        byte
        for byte in string.punctuation.encode()
        if chr(byte) not in _SENTENCE_PUNCTUATION
    ),
]
_WORD_BUCKETS = 256
_SHORT_WORD_BYTES = 3

# The leading columns hold the statistics: one per byte class, plus six word-level statistics.
NUM_STATISTICS = len(_BYTE_CLASSES) + 6
NUM_FEATURES = NUM_STATISTICS + 256 + _WORD_BUCKETS


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Return one row of `NUM_FEATURES` values per text, computed over the full text.

    Texts without words get all zeros. Frequencies are square-rooted to stabilise variance across rare and common items.
    """
    words = split_words(pc.ascii_lower(texts))
    byte_counts = [
        np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
        for text in texts
    ]
    byte_freqs = _normalise_counts(np.array(byte_counts).reshape(len(texts), 256))
    buckets = (words.hashes() % _WORD_BUCKETS).astype(np.int64)[
        words.codes
    ] + _WORD_BUCKETS * words.text_numbers()
    word_freqs = _normalise_counts(
        np.bincount(buckets, minlength=len(texts) * _WORD_BUCKETS).reshape(
            len(texts), _WORD_BUCKETS
        )
    )
    class_freqs = [
        byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]
    features = np.sqrt(
        np.column_stack(
            [*class_freqs, *_word_statistics(words), byte_freqs, word_freqs]
        )
    )
    return (features * (words.per_text > 0)[:, None]).astype(np.float32)


def _word_statistics(words: Words) -> list[np.ndarray]:
    """Compute six word-level statistics for each text.

    These are the log-scaled word count and mean word length, then the fractions of words that are short, contain
    no letters, repeat the previous word, or complete a duplicate trigram.
    """
    text_indices = words.text_numbers()
    codes = words.codes.astype(np.uint64)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(words.per_text)) / np.maximum(
            words.per_text, 1
        )

    def lag(offset: int) -> np.ndarray:
        """Return the word code `offset` positions earlier in the same text, or a unique sentinel if there is none."""
        sentinels = np.arange(len(codes), dtype=np.uint64) + np.uint64(
            len(words.spellings)
        )
        return np.where(
            concat_ranges(np.zeros_like(words.per_text), words.per_text) >= offset,
            np.roll(codes, offset),
            sentinels,
        )

    lengths = pc.binary_length(words.spellings).to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(
        words.spellings.view(pa.string()), r"\pL"
    ).to_numpy(zero_copy_only=False)
    trigram_hashes = (
        (lag(2) * HASH_MULTIPLIER + lag(1)) * HASH_MULTIPLIER + codes
    ) * HASH_MULTIPLIER
    # Sorting by text index first keeps the result aligned with `text_indices`.
    is_duplicate_trigram = ~is_run_start(
        np.sort(text_indices.astype(np.uint64) << 40 | trigram_hashes >> 24)
    )
    return [
        np.log1p(words.per_text),
        np.log1p(mean_per_text(lengths)),
        mean_per_text(lengths <= _SHORT_WORD_BYTES),
        mean_per_text(~has_letter[words.codes]),
        mean_per_text(codes == lag(1)),
        mean_per_text(is_duplicate_trigram),
    ]


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
