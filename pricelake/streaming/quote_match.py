"""Reconciles the live quote feed with the live price feed.

Spark's stream-stream join would pair every quote with every tick in its one-minute window, and would have to drop
late rows to finalize a quote. This module updates a quote's result when late ticks arrive instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.frames import ColumnLike
from pricelake.functions.numbers import is_positive, integer_divide
from pricelake.functions.times import MINUTE, epoch_hour, interval_start, add_micros
from pricelake.operators import quote_ranges
from pricelake.operators.quotes import filter_priced_quotes
from pricelake.schemas import INTEGER, NUMBER, TEXT, TIME, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.merged_table import MergedTable
from pricelake.streaming.batches import start_batches
from pricelake.streaming.live_view import LiveView
from pricelake.workspace import cached

_QUOTE_PARTITION_INTERVAL = 10 * MINUTE


class QuoteTickMatch(LiveView):
    """Compares each vendor quote with the tick price range of the preceding minute, regardless of arrival order.

    Both feeds are persisted. New quotes are matched against the stored ticks in their time range, and new ticks
    against the stored quotes in the ten-minute partitions they affect.
    """

    name = "quote_tick_match"
    _TICK = record(symbol=TEXT, timestamp=TIME, price=NUMBER)

    def start(
        self, payloads: DataFrame, prices: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start matching a stream of quote responses against a stream of observed prices."""
        table = MergedTable(
            self.location, quote_ranges.RANGED_QUOTE, _quote_partition_key("fetched_at")
        )

        def handle_batch(batch: DataFrame, label: str) -> None:
            if label != table.last_label:
                with cached(batch):
                    self._merge(batch, table, label)

        quotes = filter_priced_quotes(payloads).selectExpr(
            "symbol", "fetched_at AS timestamp", "price", "response_id"
        )
        ticks = prices.filter(is_positive("price")).select(*self._TICK.names)
        return start_batches(
            quotes.unionByName(ticks, allowMissingColumns=True),
            handle_batch,
            self.progress,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the quotes processed so far with their tick count, price range and `status`."""
        return quote_ranges.with_range_status(
            MergedTable(self.location, quote_ranges.RANGED_QUOTE).read()
        )

    def _merge(self, batch: DataFrame, table: MergedTable, label: str) -> None:
        is_quote = F.col("response_id").isNotNull()
        ticks = batch.filter(~is_quote).select(*self._TICK.names)
        quotes = batch.filter(is_quote).withColumnsRenamed(
            {"timestamp": "fetched_at", "price": "quote_price"}
        )
        tick_store = Dataset(self.progress / "ticks", ["hour"])
        # Store the time as an integer so the files have column statistics for any session timestamp output type.
        time_columns = {
            "hour": epoch_hour("timestamp"),
            "micros": F.unix_micros("timestamp"),
        }
        tick_store.append_once(ticks.withColumns(time_columns), label)

        # A quote looks back one minute, so a tick affects quotes up to one minute later.
        window_start, window_end = (
            add_micros("timestamp", sign * quote_ranges.LOOKBACK) for sign in (-1, 1)
        )
        bounds = batch.withColumn(
            "end",
            F.explode(
                F.array(
                    "timestamp", F.when(is_quote, window_start).otherwise(window_end)
                )
            ),
        )
        quote_bound = F.when(is_quote, F.col("end"))
        partition_keys, hours, min_micros, max_micros = bounds.agg(
            F.collect_set(_quote_partition_key("end").cast("string")),
            F.collect_set(epoch_hour(quote_bound)),
            F.unix_micros(F.min(quote_bound)),
            F.unix_micros(F.max(quote_bound)),
        ).first()

        stored_ticks = tick_store.read(
            record(self._TICK, micros=INTEGER), [f"hour={hour}" for hour in hours]
        )
        candidate_ticks = stored_ticks.filter(
            F.col("micros").between(min_micros, max_micros)
        )
        matched = quote_ranges.update_tick_ranges(
            quote_ranges.init_tick_ranges(quotes), candidate_ticks
        )
        affected_partitions = set(partition_keys)
        if affected_partitions & table.parts:
            matched = matched.unionByName(
                quote_ranges.update_tick_ranges(
                    table.current(affected_partitions), ticks
                )
            )
        table.commit(label, matched, affected_partitions)


def _quote_partition_key(timestamp: ColumnLike) -> Column:
    return integer_divide(
        F.unix_micros(interval_start(timestamp, _QUOTE_PARTITION_INTERVAL)),
        _QUOTE_PARTITION_INTERVAL,
    )
