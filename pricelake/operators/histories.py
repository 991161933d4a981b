"""Per-symbol daily histories as arrays, for recurrences and linear algebra that SQL cannot express.

The input has one row per symbol and date, so history length is bounded by the number of dates. Histories
are processed in batches and vectorised across symbols, with one NumPy operation per day.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_histories(bars: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with `date` and each of `columns` collected into date-ordered arrays."""
    names = ("date", *columns)
    histories = bars.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*names))).alias("bars")
    )
    return histories.select(
        "symbol", *(F.col("bars")[name].alias(name) for name in names)
    )


class HistoryBatch:
    """An Arrow batch of `collect_histories` rows, exposed as flat arrays with one element per bar."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._batch = batch
        self.symbols = batch["symbol"]
        self.lengths = batch["date"].value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a column flattened across all bars, with numeric nulls as NaN."""
        return self._batch[name].flatten().to_numpy(zero_copy_only=False)

    @property
    def owners(self) -> np.ndarray:
        """The symbol index of each bar."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def steps(self, start: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each position from `start`, yield the symbol indices and flat indices of the bars at that position."""
        for position in range(start, self.lengths.max(initial=0)):
            symbol_idx = np.flatnonzero(self.lengths > position)
            yield symbol_idx, self.starts[symbol_idx] + position

    def matrix(self, name: str, calendar: np.ndarray, fill_value: float) -> np.ndarray:
        """Pivot a column into a symbol-by-date matrix. `calendar` must be sorted."""
        matrix = np.full((len(self), len(calendar)), fill_value)
        matrix[self.owners, np.searchsorted(calendar, self["date"])] = self[name]
        return matrix

    def per_bar(self, **columns: np.ndarray) -> pa.RecordBatch:
        """Build a record batch with each bar's symbol, date and `columns`, converting NaN to null."""
        arrays = {
            name: pa.array(column, from_pandas=True) for name, column in columns.items()
        }
        return pa.record_batch(
            {"symbol": self.symbols.take(self.owners), "date": self["date"], **arrays}
        )


def map_histories(
    histories: DataFrame, func: Callable[[HistoryBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `collect_histories` output."""
    return histories.mapInArrow(
        lambda batches: (func(HistoryBatch(batch)) for batch in batches), schema
    )


def sum_over_histories(
    histories: DataFrame, func: Callable[[HistoryBatch], np.ndarray]
) -> np.ndarray:
    """Apply `func` to each Arrow batch of `collect_histories` output and sum the resulting matrices.

    Each task computes a partial sum of its batches. The partial sums are then shuffled and added by matrix row.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = sum(func(HistoryBatch(batch)) for batch in batches)
        if isinstance(matrix, np.ndarray):
            yield pa.record_batch(
                {
                    "row": np.arange(len(matrix)),
                    "cells": [row.tobytes() for row in matrix],
                }
            )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        cells = sum(np.frombuffer(row.as_buffer()) for row in rows["cells"])
        return pa.table({"row": rows["row"][:1], "cells": [cells.tobytes()]})

    schema = "row bigint, cells binary"
    summed_rows = (
        histories.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.array(
        [np.frombuffer(cells) for _, cells in sorted(summed_rows.collect())]
    )
