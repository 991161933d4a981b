"""Ordered window operations that tolerate skewed keys.

`Window.partitionBy("symbol")` sends all rows of a hot key through a single task. `Series` splits such
a key into contiguous chunks (`pieces`) of roughly equal size and evaluates the window per chunk.
Running aggregates are then combined with partial aggregates of the earlier chunks, and bounded windows
use a few overlap rows copied from the adjacent chunks. The result matches that of a plain window.

Chunk boundaries are quantiles of the full sort order rather than time intervals, so a burst of duplicates
with the same timestamp can still be split. If no key is large, the plan is just the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike, column, with_opaque_column
from pricelake.workspace import checkpoint_eagerly

CHUNK_ROWS_SETTING = "spark.pricelake.pieceRows"
_DEFAULT_CHUNK_ROWS = 500_000
# Chunking is only worth the overhead once a key would produce more than this many chunks.
_MIN_CHUNKS = 2
# Tables with one row per chunk use a broadcast join up to this many chunks, and a sort-merge join above it.
_MAX_BROADCAST_PIECES = 200_000
_SAMPLES_PER_CHUNK = 16

_CHUNK_COL = "_piece"
_IS_SPLIT_COL = "_is_split"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over `value` that ignores nulls. If order matters, `end` selects first or last."""

    value: Column
    over_rows: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    end: Literal["first", "last"] | None = None

    def over_piece(self, position: Column, backwards: bool) -> Column:
        """Return the per-chunk aggregate expression for a `groupBy`, where row order is not guaranteed."""
        if self.end is None:
            return self.over_rows(self.value)
        agg_fn = F.max_by if (self.end == "last") != backwards else F.min_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), position))


def total(value: ColumnLike) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(
        column(value), F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def highest(value: ColumnLike) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(column(value), F.max, F.greatest)


def lowest(value: ColumnLike) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(column(value), F.min, F.least)


def earliest(value: ColumnLike) -> RunningAggregate:
    """Build a running aggregate that returns the first non-null value."""
    return RunningAggregate(
        column(value), partial(F.first, ignorenulls=True), F.coalesce, "first"
    )


def latest(value: ColumnLike) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        column(value),
        partial(F.last, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        "last",
    )


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key. Create with `Series.of`, chain transformations, then read `rows`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_pieces: bool = False
    piece_count: int = 0
    is_scanned: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_key_rows: int | None = None,
    ) -> Series:
        """Create a series from `rows`, splitting hot keys into chunks.

        Runs a Spark job to count rows per key unless `max_key_rows`, the largest key's row count, is given.
        Keys must not be null, and `order`, which sorts nulls first, must be unique within a key.
        """
        if max_key_rows is None:
            max_key_rows = (
                rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
            )
        chunk_rows = int(
            rows.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS))
        )
        series = cls(rows, tuple(keys), tuple(order))
        return (
            _assign_chunks(series, chunk_rows)
            if max_key_rows > _MIN_CHUNKS * chunk_rows
            else series
        )

    def per_piece(self, table: DataFrame) -> DataFrame:
        """Add a join hint to a table with one entry per hot-key chunk: broadcast if small, otherwise sort-merge."""
        return table.hint(
            "broadcast" if self.piece_count <= _MAX_BROADCAST_PIECES else "merge"
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal chunk columns."""
        return self.frame.drop(_CHUNK_COL, _IS_SPLIT_COL)

    @property
    def pieces(self) -> DataFrame:
        """The rows with their chunk index in `piece` and an `is_split` flag for keys with multiple chunks."""
        if not self.has_pieces:
            return self.frame.withColumns({"piece": F.lit(0), "is_split": F.lit(False)})
        return self.frame.withColumnsRenamed(
            {_CHUNK_COL: "piece", _IS_SPLIT_COL: "is_split"}
        )

    def with_columns(self, **columns: Column) -> Series:
        """Add row-wise columns between window operations."""
        return replace(self, frame=self.frame.withColumns(columns))

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates over all preceding rows and the current row."""
        return self._scan(aggregates, Window.currentRow)

    def preceding(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates over all preceding rows. They are null on a key's first row."""
        return self._scan(aggregates, -1)

    def following(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates like `preceding` but in reverse order, so `latest` returns the next non-null value."""
        return self._scan(aggregates, -1, backwards=True)

    def nearby(
        self, radius: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> Series:
        """Add window columns that read at most `radius` rows before and after the current row."""
        if radius >= _SAMPLES_PER_CHUNK:
            raise ValueError(
                f"reach must be below {_SAMPLES_PER_CHUNK}, so that adjacent pieces cover it"
            )
        if not self.has_pieces:
            return self.with_columns(**build_columns(self._window(*self.order)))
        padded = (
            self.frame.withColumn("_is_own", F.lit(True))
            .unionByName(self._lent(radius, F.asc, to=-1))
            .unionByName(self._lent(radius, F.desc, to=1))
        )
        unpadded = padded.withColumns(build_columns(self._window(*self.order))).filter(
            "_is_own"
        )
        return replace(self, frame=unpadded.drop("_is_own"))

    def _window(self, *order: ColumnLike) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([_CHUNK_COL] if self.has_pieces else [])
        ).orderBy(*order)

    def _lent(
        self, radius: int, direction: Callable[[str], Column], to: int
    ) -> DataFrame:
        """Return overlap rows: the `radius` rows at one end of each chunk, reassigned to the chunk at offset `to`."""
        ranked = self.frame.filter(_IS_SPLIT_COL).withColumn(
            "_rank", F.row_number().over(self._window(*map(direction, self.order)))
        )
        overlap = ranked.filter(F.col("_rank") <= radius).drop("_rank")
        return overlap.withColumns(
            {_CHUNK_COL: F.col(_CHUNK_COL) + to, "_is_own": F.lit(False)}
        )

    def _scan(
        self,
        aggregates: dict[str, RunningAggregate],
        frame_end: int,
        backwards: bool = False,
    ) -> Series:
        if self.is_scanned:
            # A chunked scan reads its input twice. Checkpoint so that chained scans don't double all upstream work.
            checkpointed = replace(
                self, frame=checkpoint_eagerly(self.frame), is_scanned=False
            )
            return checkpointed._scan(aggregates, frame_end, backwards)
        direction = F.desc if backwards else F.asc
        window = self._window(*map(direction, self.order)).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        local = self.with_columns(
            **{
                name: a.over_rows(a.value).over(window)
                for name, a in aggregates.items()
            }
        )
        if not self.has_pieces:
            return local

        position = F.struct(*self.order)
        partial_aggs = (
            self.frame.filter(_IS_SPLIT_COL)
            .groupBy(*self.keys, _CHUNK_COL)
            .agg(
                *(
                    a.over_piece(position, backwards).alias(name)
                    for name, a in aggregates.items()
                )
            )
        )
        prior_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_CHUNK_COL))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = partial_aggs.select(
            *self.keys,
            _CHUNK_COL,
            *(
                a.over_rows(F.col(name)).over(prior_chunks).alias(f"_carried_{name}")
                for name, a in aggregates.items()
            ),
        )
        combined = local.frame.join(
            self.per_piece(prefix_aggs), [*self.keys, _CHUNK_COL], "left"
        ).withColumns(
            {
                name: a.combine(F.col(f"_carried_{name}"), F.col(name))
                for name, a in aggregates.items()
            }
        )
        return replace(
            self, frame=combined.select(*local.frame.columns), is_scanned=True
        )


def _assign_chunks(series: Series, chunk_rows: int) -> Series:
    """Assign each row a chunk index. Boundaries are sampled, which affects only chunk balance, never results."""
    rows = series.frame
    keys = series.keys
    order = series.order
    stride = -(-chunk_rows // _SAMPLES_PER_CHUNK)
    position = F.struct(*order)
    boundaries = checkpoint_eagerly(
        rows.filter(F.pmod(F.xxhash64(*keys, *order), F.lit(stride)) == 0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_rank") % _SAMPLES_PER_CHUNK == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(position)).alias("_cuts"))
    )
    sizes = F.size("_cuts")
    max_boundaries, chunk_count = boundaries.agg(
        F.zeroifnull(F.max(sizes)), F.zeroifnull(F.sum(sizes + 1))
    ).first()
    series = replace(series, has_pieces=True, piece_count=chunk_count)

    chunked = rows.join(series.per_piece(boundaries), list(keys), "left").withColumns(
        {_IS_SPLIT_COL: F.col("_cuts").isNotNull(), _CHUNK_COL: F.lit(0)}
    )
    # Binary search for the number of boundaries at or before the row, unrolled to stay within codegen.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = F.col(_CHUNK_COL) + (1 << bit)
        chunked = chunked.withColumn(
            _CHUNK_COL,
            F.when(F.try_element_at("_cuts", probe) <= position, probe).otherwise(
                F.col(_CHUNK_COL)
            ),
        )
    # Stop Catalyst from inlining the join key's expression, which would double in size with every search step.
    return replace(
        series,
        frame=with_opaque_column(chunked, _CHUNK_COL, F.col(_CHUNK_COL)).select(
            *rows.columns, _CHUNK_COL, _IS_SPLIT_COL
        ),
    )
