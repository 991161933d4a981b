"""Exact all-pairs screening of symbols without materializing a row per pair.

Symbols are hashed into groups, and each group pair (the `meeting` column) runs in its own task. The task splits the
groups into blocks, and each pair of blocks is a tile: two dense matrices whose products give the sums for all its
pairs at once. A screener keeps a running result across tiles, so each task outputs only a few rows
per symbol. Hashing keeps the group pairs balanced regardless of the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.operators.histories import HistoryBatch

BLOCK_SYMBOLS = 512
# Larger groups mean fewer copies of each history in the shuffle.
_MAX_BLOCKS_PER_GROUP = 16
# A task buffers the copies it writes to the shuffle, so more groups mean fewer input histories per task.
_COPIED_BLOCKS_PER_TASK = 64

# A difference of sums below this fraction of the sums is unreliable due to catastrophic cancellation.
CANCELLATION_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Block:
    """A symbol-by-day matrix on a group pair's calendar. `numbers` are the symbols' ascending indices in that pair.

    `values` are centred on each symbol's median to keep sums of squares small, and are 0 where missing.
    """

    numbers: np.ndarray
    values: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, histories: pa.Table, value_col: str, row_indices: np.ndarray) -> Block:
        """Build a block from `value_col`, placing `histories` at `row_indices` in batches to limit memory use."""
        batches = [HistoryBatch(batch) for batch in histories.to_batches(BLOCK_SYMBOLS)]
        calendar = np.unique(
            np.concatenate([np.unique(batch["date"]) for batch in batches])
        )
        values = np.empty((len(row_indices), len(calendar)))
        present = np.empty(values.shape, bool)
        for batch, rows in zip(
            batches, np.split(row_indices, np.cumsum([len(batch) for batch in batches]))
        ):
            matrix = batch.matrix(value_col, calendar, np.nan)
            medians = np.sort(matrix, axis=1)[np.arange(len(batch)), batch.lengths // 2]
            present[rows] = ~np.isnan(matrix)
            values[rows] = np.where(present[rows], matrix - medians[:, None], 0.0)
        return cls(np.arange(len(row_indices)), values, present)

    def parts(self, rows: np.ndarray, size: int) -> Iterator[Block]:
        """Split `rows` into blocks of at most `size` rows, copying each one lazily."""
        chunks = (rows[start : start + size] for start in range(0, len(rows), size))
        return (
            Block(self.numbers[chunk], self.values[chunk], self.present[chunk])
            for chunk in chunks
        )

    def tiles(
        self, left_rows: np.ndarray, right_rows: np.ndarray | None, size: int
    ) -> Iterator[tuple[Block, Block]]:
        """Yield the block pairs of `left_rows` with `right_rows`, or with themselves if `right_rows` is None."""
        for block_number, left in enumerate(self.parts(left_rows, size), 1):
            if right_rows is None:
                yield left, left
            for right in self.parts(
                left_rows[block_number * size :] if right_rows is None else right_rows,
                size,
            ):
                yield left, right


@dataclass(frozen=True)
class GroupPair:
    """Two groups of symbols, or one paired with itself. `symbols` is sorted, and `whole` holds all their histories.

    `tiles` yields each pair of blocks once. A block paired with itself is the same object on both sides.
    """

    symbols: pa.Array
    whole: Block
    tiles: Iterator[tuple[Block, Block]]


@dataclass(frozen=True)
class Moments:
    """One side's summary statistics for every pair of a tile, computed over the pair's common days."""

    mean: np.ndarray
    squares: np.ndarray
    variation: np.ndarray


def common_moments(
    left: Block, right: Block
) -> tuple[np.ndarray, Moments, Moments, np.ndarray]:
    """Return the common day count, each side's moments and the covariation for every pair."""
    left_mask = left.present.astype(float)
    right_mask = right.present.astype(float).T
    days = left_mask @ right_mask

    def compute_moments(sums: np.ndarray, squares: np.ndarray) -> Moments:
        mean = sums / np.maximum(days, 1)
        return Moments(mean, squares, squares - sums * mean)

    left_moments = compute_moments(
        left.values @ right_mask, left.values**2 @ right_mask
    )
    right_moments = compute_moments(
        left_mask @ right.values.T, left_mask @ (right.values**2).T
    )
    return (
        days,
        left_moments,
        right_moments,
        left.values @ right.values.T - days * left_moments.mean * right_moments.mean,
    )


def centred_pairs(
    block: Block, rows: int | np.ndarray, others: Block, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Mean-centre pairs over their common days. This is slower but more accurate than working from sums.

    Pairs one symbol with several others, or symbols with equal day counts with one partner each.
    Returns both centred sides and the common-day mask, indexed by pair and day. A side that
    is constant over the common days is exactly zero.
    """
    rows = np.atleast_1d(rows)
    days = np.nonzero(block.present[rows])[1].reshape(len(rows), -1)
    other_index = columns[:, None], days
    common = others.present[other_index]
    first = common.argmax(axis=1)[:, None]

    def centre(values: np.ndarray) -> np.ndarray:
        relative = (values - np.take_along_axis(values, first, axis=1)) * common
        return (
            relative
            - relative.sum(axis=1, keepdims=True) / common.sum(axis=1, keepdims=True)
        ) * common

    own = np.broadcast_to(block.values[rows[:, None], days], common.shape)
    return centre(own), centre(others.values[other_index]), common


GroupPairScreener = Callable[[GroupPair], dict]


def map_meetings(
    histories: DataFrame,
    value_col: str,
    min_days: int,
    screener: GroupPairScreener,
    schema: StructType,
    block_symbols: int,
) -> DataFrame:
    """Apply `screener`, which returns a dict of columns, to group pairs that together cover each symbol pair once.

    Expects checkpointed `collect_histories` output, and uses `value_col` of the histories with at least `min_days`.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_group_pair(key: tuple, table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table["symbol"]).to_numpy()
        full_block = Block.of(table, value_col, np.argsort(order))
        is_left = table["is_left"].to_numpy()[order]
        right_rows = None if key[0] == key[1] else np.flatnonzero(~is_left)
        tiles = full_block.tiles(np.flatnonzero(is_left), right_rows, block_symbols)
        symbols = table["symbol"].combine_chunks().take(order)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            return pa.table(
                screener(GroupPair(symbols, full_block, tiles)), arrow_schema
            )

    eligible = histories.where(F.size("date") >= min_days).select(
        "symbol", "date", value_col
    )
    return (
        _replicate_to_group_pairs(eligible, block_symbols)
        .groupBy("low", "high", "meeting")
        .applyInArrow(process_group_pair, schema)
    )


def _replicate_to_group_pairs(histories: DataFrame, block_symbols: int) -> DataFrame:
    """Replicate each history to every group pair (`low`, `high`) that it belongs to."""
    spark = histories.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * num_cores)
    num_blocks = math.ceil(histories.count() / block_symbols)
    num_groups = max(
        1,
        min(num_blocks, math.isqrt(2 * num_tasks)),
        math.ceil(num_blocks / _MAX_BLOCKS_PER_GROUP),
    )
    own_group = F.pmod(F.xxhash64("symbol"), F.lit(num_groups))
    other_group = F.col("other")
    repartitioned = histories.repartition(
        max(num_cores, math.ceil(num_blocks * num_groups / _COPIED_BLOCKS_PER_TASK)),
        "symbol",
    )
    replicated = repartitioned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    ).withColumns(
        {
            "low": F.least(own_group, other_group),
            "high": F.greatest(own_group, other_group),
            "is_left": own_group <= other_group,
        }
    )
    # Group pairs are compute-heavy for their size, so neither hash partitioning nor AQE may put two in one partition.
    with_pair_id = replicated.drop("other").withColumn(
        "meeting", F.expr("int(high * (high + 1) div 2 + low)")
    )
    return with_pair_id.repartitionById(num_groups * (num_groups + 1) // 2, "meeting")
