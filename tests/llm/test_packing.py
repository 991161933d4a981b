"""Tests best-fit packing against a linear search, and packed sequences against the documents' token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm.packing import (
    BestFitPacker,
    document_pieces,
    pack_pieces,
    assemble_sequences,
)
from pricelake.llm.queries import read_corpus_table, packed_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, token_ids
from tests.support import assert_rows, assert_same_table, collect_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (10, "a " * 127),
    (11, "a " * 128),
    *((100 + n, generate_text(n, n % 70)) for n in range(600)),
]


def split_into_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_bin(capacity):
    rng = random.Random(capacity)
    packer = BestFitPacker(capacity)
    free_space = []
    for length in (rng.randint(1, capacity) for _ in range(1500)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = packer.place(length)
        if best_fit_space == capacity:
            free_space.append(capacity)
        assert free_space[bin_index] == best_fit_space == capacity - offset
        free_space[bin_index] -= length
    with pytest.raises(ValueError, match="must have 1 to"):
        packer.place(capacity + 1)


@pytest.mark.parametrize("pieces_per_shard", [100_000, 500])
def test_sequences_contain_all_chunks_without_gaps(
    spark, tokenizer_path, pieces_per_shard
):
    def pack(partitions):
        chunks = document_pieces(
            documents(spark, ROWS, partitions), tokenizer_path, 0, 128
        )
        return pack_pieces(chunks, 128, pieces_per_shard)

    packed, sequences = pack(3), defaultdict(bytes)
    rows = sorted(collect_rows(packed), key=lambda row: row[-1])
    assert Counter(row[:5] for row in rows) == Counter(split_into_chunks(ROWS, 128))
    for *_, ids, sequence_id, offset in rows:
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert sum(map(len, sequences.values())) > 0.98 * 4 * 128 * len(sequences)
    assert_rows(
        assemble_sequences(packed).select("sequence_id", "ids"), sequences.items()
    )
    assert_same_table(pack(7), packed)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    chunks = spark.range(4000).selectExpr("7L AS doc_id", "3L AS length")
    packed = pack_pieces(chunks, 12, pieces_per_shard=500)
    rows_per_task = [
        count
        for _, count in collect_rows(packed.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 4000
    assert max(rows_per_task) < 600


def test_duplicate_documents_rarely_share_a_sequence(spark):
    packed = pack_pieces(
        spark.range(2000).selectExpr("id div 2 AS doc_id", "32L AS length"), 128
    )
    assert packed.select("doc_id", "sequence_id").distinct().count() > 1980


def test_empty_input_produces_no_sequences(spark, tokenizer_path):
    assert pack_pieces(
        document_pieces(documents(spark, []), tokenizer_path, 0, 128), 128
    ).isEmpty()


def test_packing_query_is_within_one_sequence_of_lower_bound(spark, tiny_data):
    chunks = list(
        split_into_chunks(
            collect_rows(read_corpus_table(spark, tiny_data).select("doc_id", "text")),
            2048,
        )
    )
    packed = packed_pieces(spark, tiny_data)
    assert_rows(
        packed.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        packed.select("sequence_id").distinct().count()
        < sum(chunk[3] for chunk in chunks) / 2048 + 2
    )
