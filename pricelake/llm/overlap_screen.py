"""Lossless prefilter for the Jaccard join: drops shingle sets that share too few tokens to match any other set.

This is a multi-match prefix filter in hash order, so it needs no frequency statistics. Each prefix is extended by an
eighth of the set size, so a similar set must share about that many prefix tokens. Tokens are counted without
generating pairs: they are shuffled as packed arrays and deduplicated within each chunk of texts before the shuffle.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.corpus import Batches, map_texts, shuffle_partitions
from pricelake.llm.shingles import ShingleSets, shingle_sets
from pricelake.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

_PREFIX_EXTENSION = 8
_SHINGLES_PER_BUCKET = 4_000_000
_MULTIPLE_OWNERS = 0
_COUNTS_SCHEMA = "bucket int, owners binary, counts binary"


def filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Apply the prefilter to `sets`, which has one row per distinct set in `texts` with `set_key` and `n_shingles`."""
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(total_shingles / _SHINGLES_PER_BUCKET),
    )

    def build_postings(chunks: Batches) -> Batches:
        for chunk in chunks:
            yield from _bucket_prefix_tokens(
                shingle_sets(chunk["text"], width), threshold, buckets
            )

    postings = map_texts(
        texts.select("text"), build_postings, "bucket int, tokens binary, owners binary"
    )
    partial_counts = postings.repartitionById(buckets, "bucket").mapInArrow(
        partial(_count_shared_tokens, buckets=buckets), _COUNTS_SCHEMA
    )
    merged_counts = partial_counts.repartition("bucket").mapInArrow(
        _merge_counts, "set_key long, shared long"
    )
    shared_counts = merged_counts.groupBy("set_key").agg(
        F.sum("shared").alias("shared")
    )
    # The smallest possible match has `threshold` times as many shingles, so its prefix extension is the lower bound.
    has_min_overlap = (
        F.col("shared") * _PREFIX_EXTENSION * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return (
        sets.join(shared_counts.hint("merge"), "set_key")
        .filter(has_min_overlap)
        .drop("shared")
    )


def _bucket_prefix_tokens(
    sets: ShingleSets, threshold: Fraction, buckets: int
) -> Batches:
    """Yield one row with the owners of tokens shared within this chunk, then one row of tokens and owners per bucket."""
    set_keys, unique_indices = np.unique(sets.keys(), return_index=True)
    sizes = sets.sizes[unique_indices]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(
        sizes, sizes - min_overlap + -(-sizes // _PREFIX_EXTENSION)
    )
    tokens = sets.shingles[
        concat_ranges(lengths_to_offsets(sets.sizes)[unique_indices], prefix_lengths)
    ]
    owners = np.repeat(set_keys, prefix_lengths)

    order = np.argsort(tokens)
    is_first = np.empty(len(tokens), bool)
    is_shared = np.empty(len(tokens), bool)
    is_first[order], is_shared[order] = is_run_start(
        tokens[order]
    ), _has_adjacent_duplicate(tokens[order])
    yield pa.record_batch(
        {
            "bucket": pa.array([set_keys[0] % buckets], pa.int32()),
            "tokens": pa.nulls(1, pa.binary()),
            "owners": pa.array([owners[is_shared].tobytes()]),
        }
    )

    tokens = tokens[is_first]
    owners = np.where(is_shared, _MULTIPLE_OWNERS, owners)[is_first]
    yield _pack_buckets(buckets, tokens=tokens, owners=owners)


def _count_shared_tokens(batches: Batches, buckets: int) -> Batches:
    """Count, for each owner, the tokens in one bucket that also occur in another set."""
    postings = []
    for batch in batches:
        postings.append(batch.drop_null())
        yield _count_by_owner(
            _unpack_column([batch.filter(batch["tokens"].is_null())], "owners"), buckets
        )
    tokens = _unpack_column(postings, "tokens")
    owners = _unpack_column(postings, "owners")
    order = np.argsort(tokens)
    duplicate_indices = order[_has_adjacent_duplicate(tokens[order])]
    order = duplicate_indices[
        np.lexsort((owners[duplicate_indices], tokens[duplicate_indices]))
    ]
    distinct_indices = order[is_run_start(tokens[order]) | is_run_start(owners[order])]
    yield _count_by_owner(
        owners[distinct_indices[_has_adjacent_duplicate(tokens[distinct_indices])]],
        buckets,
    )


def _merge_counts(batches: Batches) -> Batches:
    for batch in batches:
        set_keys, key_indices = np.unique(
            _unpack_column([batch], "owners"), return_inverse=True
        )
        shared_counts = np.bincount(key_indices, _unpack_column([batch], "counts"))
        yield pa.record_batch(
            {"set_key": set_keys, "shared": shared_counts.astype(np.int64)}
        )


def _has_adjacent_duplicate(values: np.ndarray) -> np.ndarray:
    run_starts = is_run_start(values)
    return ~(run_starts & np.roll(run_starts, -1))


def _count_by_owner(owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    set_keys, counts = np.unique(owners, return_counts=True)
    return _pack_buckets(buckets, owners=set_keys, counts=counts)


def _pack_buckets(buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Bucket 64-bit integer columns by the first column and pack each bucket into one row of binary values."""
    bucket_ids = (next(iter(columns.values())) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, counts = np.unique(
        bucket_ids[order].astype(np.int32), return_counts=True
    )
    return pa.record_batch(
        {"bucket": nonempty_buckets}
        | {
            name: to_binary_array(values[order], counts)
            for name, values in columns.items()
        }
    )


def _unpack_column(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed for batch in batches for packed in batch[name].to_pylist()),
        np.int64,
    )
