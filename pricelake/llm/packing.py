"""Packs documents into training sequences by best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. Pieces are randomly partitioned into shards of bounded size, so every
shard follows the corpus's length distribution, and each shard is packed independently in a streaming pass.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.corpus import (
    Batches,
    document_id,
    document_text,
    map_texts,
    checkpoint_and_free_shuffles,
    row_struct,
)
from pricelake.llm.draws import rehash_duplicate_draws
from pricelake.llm.tokenizer import broadcast_encoder
from pricelake.llm.words import to_binary_array, concat_ranges


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity, using a segment tree of bin counts."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._opened = 0
        self._tree = [0] * (2 * self._leaves)
        self._bins_with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, opening a new one if none fits. Return the bin id and offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        free_space = self._least_room(length)
        if free_space is None:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        else:
            bin_id = self._bins_with_room[free_space].pop()
            self._count(free_space, -1)
        if free_space > length:
            self._bins_with_room[free_space - length].append(bin_id)
            self._count(free_space - length, 1)
        return bin_id, self._capacity - free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._tree[node] += delta
            node >>= 1

    def _least_room(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None if no open bin fits.

        Ascends from the leaf for `length` to the first non-empty subtree on its right, then descends to that
        subtree's leftmost non-empty leaf.
        """
        node = self._leaves + length
        while not self._tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._tree[2 * node])
        return node - self._leaves


def document_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian 32-bit integers). Null or empty text yields one piece containing only `end_id`. Duplicate
    rows yield duplicate pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_and_split(chunks: Batches) -> Batches:
        for chunk in chunks:
            ids, token_counts = encoder.value.encode(chunk["text"])
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths),
                }
            )

    texts = docs.select(document_id(), document_text())
    return map_texts(
        texts,
        encode_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = 200_000
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `document_pieces`, preserving the other columns.

    Each sequence is filled contiguously from offset 0 and holds at most `capacity` tokens. Pieces of equal length
    are ordered by row hash, so the result is deterministic. Duplicate pieces, such as those from source mixing,
    are sharded and ordered independently, so they share a shard or a sequence only by chance.
    """
    rows = checkpoint_and_free_shuffles(
        pieces.drop("sequence_id", "offset").select(row_struct())
    )
    num_shards = max(1, math.ceil(rows.count() / pieces_per_shard))
    hashed = rows.select(
        "row", "row.length", F.xxhash64(F.col("row").cast("string")).alias("draw")
    )
    sharded = rehash_duplicate_draws(hashed).withColumn(
        "shard", F.pmod("draw", F.lit(num_shards)).cast("int")
    )
    longest_first = sharded.repartitionById(num_shards, "shard").sortWithinPartitions(
        F.desc("length"), "draw"
    )

    def pack_shard(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity)
        for batch in batches:
            placements = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            ).reshape(-1, 2)
            sequence_ids = placements[:, 0] * num_shards + batch["shard"].to_numpy()
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": sequence_ids,
                    "offset": placements[:, 1],
                }
            )

    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return longest_first.mapInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    layout_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), *layout_columns)
