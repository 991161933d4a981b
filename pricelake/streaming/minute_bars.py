"""Aggregates streaming prices into finalized one-minute bars."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.times import MINUTE, interval_start, micros_between, utc_date
from pricelake.operators.intraday import (
    PARTIAL_BAR,
    bar_columns,
    merge_bars,
    partial_bars,
)
from pricelake.operators.series import Series, highest
from pricelake.operators.ticks import filter_traded_ticks
from pricelake.schemas import BAR_VALUES, INTEGER, TABLES, TEXT, TIME, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.merged_table import MergedTable
from pricelake.streaming.batches import is_interrupted
from pricelake.streaming.live_view import LiveView
from pricelake.streaming.portions import start_ordered_stream
from pricelake.workspace import cached


@dataclass(frozen=True)
class MinuteBars(LiveView):
    """Finalized one-minute bars, each appended exactly once.

    A tick is late, and is quarantined, if its symbol has already received a tick more than `lateness`
    microseconds newer. Spark's built-in watermark is unsuitable: it is shared by all symbols and advances only
    between micro-batches, so the result would depend on batch boundaries.
    """

    name = "minute_bars"
    lateness: int = 10 * MINUTE

    _BAR = record(record(symbol=TEXT, bar_start=TIME), PARTIAL_BAR)
    _END = "end-of-stream"

    def start(self, prices: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a stream of observed prices in `seq` order. See `start_ordered_stream`."""
        state_table = self._open_bars()
        if state_table.last_label == self._END:
            raise RuntimeError(
                "The stream was finished, and further ticks could change bars that are final."
            )
        return start_ordered_stream(
            filter_traded_ticks(prices),
            partial(self._advance, state_table),
            self.progress,
            interval,
        )

    def finish(self) -> None:
        """Finalize all open bars. Call this only after the stream has stopped permanently."""
        if is_interrupted(self.progress):
            raise RuntimeError(
                "The last micro-batch was interrupted. Start the stream once more, then finish it."
            )
        state_table = self._open_bars()
        self._append(state_table.current(), self._END)
        state_table.commit(self._END, state_table.current().limit(0))

    def read(self) -> DataFrame:
        """Return the bars finalized so far."""
        return Dataset(self.location).read(
            record(record(symbol=TEXT, bar_start=TIME), BAR_VALUES, tick_count=INTEGER)
        )

    def read_late_ticks(self) -> DataFrame:
        """Return the late-arriving ticks that were excluded from the bars."""
        return self._late_ticks.read(TABLES["price_ticks"])

    @property
    def _late_ticks(self) -> Dataset:
        return Dataset(self.lake.rejected("late_ticks"))

    def _open_bars(self) -> MergedTable:
        return MergedTable(self.progress / "open_bars", self._BAR)

    def _advance(
        self,
        state_table: MergedTable,
        batch: DataFrame,
        label: str,
        max_rows_per_symbol: int,
    ) -> dict[str, int] | None:
        if label == state_table.last_label:
            return None
        open_bars = state_table.current()
        with cached(
            self._with_lateness(batch, open_bars, max_rows_per_symbol)
        ) as ticks:
            late_count = self._late_ticks.append_once(
                ticks.filter("is_late").select(*batch.columns), label
            )
            bar_start = interval_start("timestamp", MINUTE).alias("bar_start")
            combined_bars = open_bars.unionByName(
                partial_bars(ticks.filter(~F.col("is_late")), "symbol", bar_start)
            )
            with cached(
                self._with_finality(merge_bars(combined_bars, "symbol", "bar_start"))
            ) as bars:
                closed_count = self._append(bars.filter("is_final"), label)
                state_table.commit(label, bars.filter(~F.col("is_final")))
        return {"closed_bars": closed_count, "too_late": late_count}

    def _append(self, bars: DataFrame, label: str) -> int:
        output_df = bars.select(
            "symbol", "bar_start", *bar_columns(), utc_date("bar_start").alias("date")
        )
        # A chunk spans only a day or two, so rebalancing by date would send all its bars to one or two tasks.
        return Dataset(self.location, ["date"], rebalance=False).append_once(
            output_df, label
        )

    def _with_lateness(
        self, ticks: DataFrame, open_bars: DataFrame, max_rows_per_symbol: int
    ) -> DataFrame:
        # A symbol's latest bar is always still open. Prepend its last event time to the ticks as a null-`seq` row.
        max_times = open_bars.groupBy("symbol").agg(
            F.max("last.timestamp").alias("timestamp")
        )
        series = Series.of(
            ticks.unionByName(max_times, allowMissingColumns=True),
            ["symbol"],
            ["seq"],
            max_rows_per_symbol,
        )
        scanned = series.running(newest=highest("timestamp")).rows.filter(
            F.col("seq").isNotNull()
        )
        return scanned.select(
            *ticks.columns,
            (micros_between("timestamp", "newest") > self.lateness).alias("is_late")
        )

    def _with_finality(self, bars: DataFrame) -> DataFrame:
        # Window partitions stay small: a symbol has at most one bar per minute, regardless of tick volume.
        max_event_time = F.max("last.timestamp").over(Window.partitionBy("symbol"))
        return bars.withColumn(
            "is_final",
            micros_between("bar_start", max_event_time) >= MINUTE + self.lateness,
        )
