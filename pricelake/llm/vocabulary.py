"""Exact word counts for a corpus, and the bounded symbol vocabulary that a neural model predicts over.

A symbol is the end-of-text token, one of the most frequent words, or a class of the remaining words that share a
two-byte suffix. A final catch-all class covers words with rare suffixes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.corpus import (
    Batches,
    document_text,
    map_texts,
    checkpoint_and_free_shuffles,
)
from pricelake.llm.words import Words, lengths_to_offsets, concat_ranges, split_words

SMOOTHING = 0.1
# Words are never empty, so the empty string can serve as the end-of-text token. It is always symbol 0.
END_TOKEN = b""

_SUFFIX_BYTES = 2
_MAX_COMMON_WORD_LENGTH = 64


def split_tokens(texts: pa.StringArray) -> Words:
    """Split each text into words, lower-casing ASCII letters, and append `END_TOKEN`."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.spellings))
    return Words(
        pa.concat_arrays([words.spellings, pa.array([END_TOKEN])]),
        codes,
        words.per_text + 1,
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct `token` in the documents, as bytes, with its `count`."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            tokens = split_tokens(batch["text"])
            yield pa.record_batch(
                {"token": tokens.spellings, "count": np.bincount(tokens.codes)}
            )

    partial_counts = map_texts(
        docs.select(document_text()), count_partition, "token binary, count long"
    )
    return checkpoint_and_free_shuffles(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def common_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent tokens by descending count, excluding overly long tokens.

    The frequency cutoff comes from a histogram of the counts, which has at most sqrt(2 N) rows for N tokens.
    """
    candidates = counts.filter(F.length("token") <= _MAX_COMMON_WORD_LENGTH)
    histogram = (
        candidates.groupBy(F.col("count").alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    excluded_counts = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    top_tokens = candidates.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()


@dataclass(frozen=True)
class Symbols:
    """The mapping from tokens to symbols. `masses` holds the smoothed count of each symbol's tokens."""

    words: pa.BinaryArray
    endings: pa.BinaryArray
    masses: np.ndarray

    @classmethod
    def choose(
        cls, counts: DataFrame, top_tokens: pa.Table, num_words: int, num_classes: int
    ) -> "Symbols":
        """Build up to `num_words` word symbols, including `END_TOKEN`, and `num_classes` classes for other tokens."""
        selected = top_tokens.filter(pc.field("token") != END_TOKEN).slice(
            0, num_words - 1
        )
        vocab_words = pa.array([END_TOKEN, *selected["token"].to_pylist()], pa.binary())
        suffix = F.substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("ending")
        # Safe to collect: there are at most 65,536 two-byte suffixes, regardless of vocabulary size.
        totals = counts.groupBy(suffix).agg(F.sum("count"), F.count("*")).collect()
        suffix_counts = {
            bytes(suffix): np.array([num_tokens, num_distinct])
            for suffix, num_tokens, num_distinct in totals
        }
        end_token_count = suffix_counts.pop(END_TOKEN, [0])[0]
        for word, count in zip(*selected.to_pydict().values()):
            suffix_counts[word[-_SUFFIX_BYTES:]] -= (count, 1)
        remaining_suffixes = (key for key in suffix_counts if suffix_counts[key].any())
        top_suffixes = sorted(
            remaining_suffixes, key=lambda key: (-suffix_counts[key][0], key)
        )[: num_classes - 1]
        catch_all_counts = sum(
            (suffix_counts[key] for key in suffix_counts.keys() - top_suffixes),
            np.zeros(2),
        )
        # Each class reserves smoothing mass for one unseen word.
        class_masses = [
            num_tokens + SMOOTHING * (num_distinct + 1)
            for num_tokens, num_distinct in [
                *map(suffix_counts.get, top_suffixes),
                catch_all_counts,
            ]
        ]
        masses = np.concatenate(
            [np.append(end_token_count, selected["count"]) + SMOOTHING, class_masses]
        )
        return cls(vocab_words, pa.array(top_suffixes, pa.binary()), masses)

    def trigrams(self, tokens: Words) -> np.ndarray:
        """Return the symbol trigram ending at each token. Each text is left-padded with end-of-text symbols."""
        suffixes = pc.binary_reverse(
            pc.binary_slice(pc.binary_reverse(tokens.spellings), 0, _SUFFIX_BYTES)
        )
        class_symbols = pc.add(
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)),
            len(self.words),
        )
        symbols = pc.coalesce(
            pc.index_in(tokens.spellings, self.words), class_symbols
        ).to_numpy()
        starts = lengths_to_offsets(tokens.per_text + 2)
        padded = np.zeros(starts[-1], np.int64)
        positions = concat_ranges(starts[:-1], tokens.per_text)
        padded[2:][positions] = symbols[tokens.codes]
        return np.column_stack([padded[offset:][positions] for offset in range(3)])
