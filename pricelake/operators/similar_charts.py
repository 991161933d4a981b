"""Approximate nearest neighbour search over price shapes, using an inverted file (IVF) index.

A sample of shapes serves as pivots. Every shape is assigned to the cell of its nearest pivot, and a
symbol's latest shape is compared only with the shapes in its few nearest cells.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.histories import HistoryBatch, collect_histories, map_histories
from pricelake.workspace import checkpoint_eagerly

# Caps the data collected to the driver and broadcast: 10 MB of shapes at the default length.
_MAX_PIVOTS = 65_536
_DISTANCES_PER_BATCH = 4_000_000
_MATCH_SCHEMA = "symbol string, end_date date, match_symbol string, match_end_date date, distance double"


def price_shapes(bars: DataFrame, length: int = 20) -> DataFrame:
    """Split each history into z-normalised segments of `length` closes, counting back from the latest bar."""

    def extract_shapes(batch: HistoryBatch) -> pa.RecordBatch:
        symbol_ids = batch.owners
        position = np.arange(len(symbol_ids)) - batch.starts[symbol_ids]
        bars_after = batch.lengths[symbol_ids] - 1 - position
        ends = np.flatnonzero((bars_after % length == 0) & (position >= length - 1))
        closes = batch["close"][ends[:, None] + np.arange(1 - length, 1)]
        is_non_constant = np.ptp(closes, axis=1) > 0
        ends = ends[is_non_constant]
        closes = closes[is_non_constant]
        shapes = (closes - closes.mean(axis=1, keepdims=True)) / closes.std(
            axis=1, keepdims=True
        )
        return pa.record_batch(
            {
                "symbol": batch.symbols.take(symbol_ids[ends]),
                "end_date": batch["date"][ends],
                "is_latest": bars_after[ends] == 0,
                "shape": pa.ListArray.from_arrays(
                    np.arange(len(ends) + 1) * length, shapes.ravel()
                ),
            }
        )

    schema = "symbol string, end_date date, is_latest boolean, shape array<double>"
    return map_histories(collect_histories(bars, "close"), extract_shapes, schema)


def similar_charts(
    bars: DataFrame, length: int = 20, num_probes: int = 12, shard_size: int = 2_000
) -> DataFrame:
    """Find an approximate nearest neighbour for the latest shape of each symbol in `closed_bars`.

    Matches come from other symbols, at any date. Increasing `num_probes` improves recall. Large cells are
    split into query and candidate shards of about `shard_size` shapes, with one group per pair of shards.
    """
    shapes = checkpoint_eagerly(price_shapes(bars, length))
    indexed = checkpoint_eagerly(_assign_cells(shapes, length, num_probes))
    is_query = F.col("is_query")
    shard_counts = indexed.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / shard_size).alias("query_shards"),
        F.ceil(F.count_if(~is_query) / shard_size).alias("candidate_shards"),
    )

    def assign_shards(should_hash: Column, count_col: str) -> Column:
        hashed_shard = F.array(
            F.pmod(F.xxhash64("symbol", "end_date"), F.col(count_col))
        )
        return F.explode(
            F.when(should_hash, hashed_shard).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    groups = (
        indexed.join(F.broadcast(shard_counts.filter("query_shards > 0")), "cell")
        .withColumn("query_shard", assign_shards(is_query, "query_shards"))
        .withColumn("candidate_shard", assign_shards(~is_query, "candidate_shards"))
        .groupBy("cell", "query_shard", "candidate_shard")
    )
    matches = groups.applyInArrow(
        lambda group: _find_nearest_neighbours(group, length), _MATCH_SCHEMA
    )
    best_match = F.min(F.struct("distance", "match_symbol", "match_end_date")).alias(
        "best"
    )
    nearest = matches.groupBy("symbol", "end_date").agg(best_match)
    return nearest.select(
        "symbol",
        "end_date",
        "best.match_symbol",
        "best.match_end_date",
        "best.distance",
    )


def _to_shape_matrix(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return pc.list_flatten(rows["shape"]).to_numpy().reshape(-1, length)


def _assign_cells(shapes: DataFrame, length: int, num_probes: int) -> DataFrame:
    """Assign each shape to its nearest `cell`, and replicate each latest shape as a query to every cell it probes."""
    num_cells = min(_MAX_PIVOTS, max(1, math.isqrt(shapes.count())))
    sampled_shape = F.min_by(
        F.struct("symbol", "end_date", "shape"), F.xxhash64("end_date", "symbol")
    )
    cell = F.pmod(F.xxhash64("symbol"), F.lit(num_cells)).alias("cell")
    pivots = checkpoint_eagerly(
        shapes.groupBy(cell).agg(sampled_shape.alias("pivot")).select("pivot.*", "cell")
    )
    table = pivots.select("cell", "shape").toArrow()
    index = shapes.sparkSession.sparkContext.broadcast(
        (table["cell"].to_numpy(), _to_shape_matrix(table, length))
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, pivot_vectors = index.value
        k = min(num_probes, len(cells))
        for batch in batches:
            stride = _DISTANCES_PER_BATCH // len(cells)
            for chunk in (
                batch.slice(start, stride) for start in range(0, batch.num_rows, stride)
            ):
                # All shapes have the same norm, so maximising the dot product minimises the Euclidean distance.
                similarity = _to_shape_matrix(chunk, length) @ pivot_vectors.T
                queries = np.flatnonzero(chunk["is_latest"])
                top_k = np.argpartition(-similarity[queries], k - 1, axis=1)[:, :k]
                row_indices = np.r_[np.arange(chunk.num_rows), queries.repeat(k)]
                indexed = chunk.drop_columns("is_latest").take(row_indices)
                indexed = indexed.append_column(
                    "cell",
                    pa.array(cells[np.r_[similarity.argmax(axis=1), top_k.ravel()]]),
                )
                yield indexed.append_column(
                    "is_query", pa.array(np.arange(len(row_indices)) >= chunk.num_rows)
                )

    indexed = shapes.mapInArrow(
        index_batches,
        "symbol string, end_date date, shape array<double>, cell bigint, is_query boolean",
    )
    # Pivots have distinct symbols, so adding each to its own cell gives every query a candidate from another symbol.
    return indexed.unionByName(pivots.withColumn("is_query", F.lit(False)))


def _find_nearest_neighbours(group: pa.Table, length: int) -> pa.Table:
    """Return the nearest candidate from another symbol, if any, for each query in a pair of shards."""
    is_query = group["is_query"].to_numpy()
    shapes = _to_shape_matrix(group, length)
    symbol_ids = group["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    is_other_symbol = symbol_ids[queries, None] != symbol_ids[candidates]
    has_candidate = is_other_symbol.any(axis=1)
    queries = queries[has_candidate]
    is_other_symbol = is_other_symbol[has_candidate]
    similarity = np.where(
        is_other_symbol, shapes[queries] @ shapes[candidates].T, -np.inf
    )
    matches = candidates[similarity.argmax(axis=1)] if len(queries) else queries
    return pa.table(
        {
            "symbol": group["symbol"].take(queries),
            "end_date": group["end_date"].take(queries),
            "match_symbol": group["symbol"].take(matches),
            "match_end_date": group["end_date"].take(matches),
            "distance": np.linalg.norm(shapes[queries] - shapes[matches], axis=1),
        }
    )
