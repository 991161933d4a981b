"""Live views maintained by stateful streaming aggregations.

By default there is no watermark, so state for every key is retained on the executors' disks. Setting
`watermark_delay`, such as "3 days", drops data that arrives later than that and evicts older state.
"""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricelake.functions.numbers import percent_change
from pricelake.functions.times import epoch_hour, utc_date
from pricelake.operators.daily import daily_change
from pricelake.operators.intraday import partial_bars
from pricelake.operators.messages import (
    decode_messages,
    decode_ticks,
    filter_identified_ticks,
)
from pricelake.operators.tallies import cycle_tally
from pricelake.operators.ticks import filter_traded_ticks
from pricelake.schemas import (
    DAILY_METRICS,
    DATE,
    INTEGER,
    NUMBER,
    TEXT,
    TICK,
    TIME,
    record,
)
from pricelake.sources.datasets import Dataset
from pricelake.sources.merged_table import MergedTable
from pricelake.streaming.batches import start_updates
from pricelake.streaming.live_view import LiveView


class AggregateView(LiveView):
    """A streaming aggregation whose changed rows are upserted into a table after each micro-batch."""

    schema: ClassVar[StructType]
    keys: ClassVar[Sequence[str]]

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return MergedTable(self.location, self.schema).read()

    def _start(
        self,
        aggregated_df: DataFrame,
        partition_expr: Column | None,
        interval: str | None,
    ) -> StreamingQuery:
        table = MergedTable(self.location, self.schema, partition_expr)
        changes = aggregated_df.select(*self.schema.names)
        return start_updates(
            changes,
            lambda batch, label: table.upsert(label, batch, self.keys),
            self.progress,
            interval,
        )


def _with_optional_watermark(
    stream: DataFrame, time_column: str, watermark_delay: str | None
) -> DataFrame:
    return (
        stream.withWatermark(time_column, watermark_delay)
        if watermark_delay
        else stream
    )


def _decode_priced_ticks(messages: DataFrame, *extra_fields: str) -> DataFrame:
    schema = record(
        symbol=TEXT, timestamp=TIME, price=NUMBER, **dict.fromkeys(extra_fields, NUMBER)
    )
    return filter_identified_ticks(decode_messages(messages, schema)).filter(
        F.col("price") > 0
    )


class PollingCycleCounts(AggregateView):
    """Counts of successful and failed quote responses per polling interval."""

    name = "cycle_tally"
    schema = record(cycle_start=TIME, successful=INTEGER, failed=INTEGER)
    keys = ("cycle_start",)

    def start(
        self,
        payloads: DataFrame,
        interval: str | None = None,
        watermark_delay: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of quote responses."""
        return self._start(
            cycle_tally(
                _with_optional_watermark(payloads, "fetched_at", watermark_delay)
            ),
            utc_date("cycle_start"),
            interval,
        )


class LatestPrices(AggregateView):
    """The latest price per symbol by event time, so a late tick never overwrites a newer one."""

    name = "price_board"
    schema = record(
        symbol=TEXT,
        price=NUMBER,
        change=NUMBER,
        percent_change=NUMBER,
        timestamp=TIME,
        seq=INTEGER,
        updates=INTEGER,
    )
    keys = ("symbol",)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume the tick topic."""
        latest_tick = F.max(
            F.struct("timestamp", "seq", "price", "change", "percent_change")
        ).alias("newest")
        ticks = _decode_priced_ticks(messages, "change", "percent_change")
        latest_prices = ticks.groupBy("symbol").agg(
            latest_tick, F.count("*").alias("updates")
        )
        return self._start(
            latest_prices.select("symbol", "newest.*", "updates"), None, interval
        )

    def watched(self, watchlist: DataFrame) -> DataFrame:
        """Return the latest prices for a watchlist, including symbols with no ticks."""
        return (
            watchlist.select("symbol")
            .join(self.read(), "symbol", "left")
            .fillna(0, ["updates"])
        )


class DailyMetrics(AggregateView):
    """Daily metrics per symbol from live ticks. A late tick updates the metrics for its event date."""

    name = "live_daily_metrics"
    schema = record(record(symbol=TEXT, date=DATE), DAILY_METRICS, tick_count=INTEGER)
    keys = ("symbol", "date")

    def start(
        self,
        prices: DataFrame,
        interval: str | None = None,
        watermark_delay: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of observed prices."""
        ticks = _with_optional_watermark(
            filter_traded_ticks(prices), "timestamp", watermark_delay
        )
        daily_bars = partial_bars(
            ticks, "symbol", F.window("timestamp", "1 day")
        ).select(
            "symbol",
            utc_date("window.start").alias("date"),
            F.col("first.price").alias("daily_open"),
            *(F.col(name).alias(f"daily_{name}") for name in ("high", "low", "volume")),
            F.col("last.price").alias("daily_close"),
            "tick_count",
        )
        return self._start(daily_change(daily_bars), F.col("date"), interval)


class SlidingStats(AggregateView):
    """Price statistics and tick counts per symbol over 15-minute windows that slide every 5 minutes."""

    name = "sliding_stats"
    schema = record(
        symbol=TEXT,
        window_start=TIME,
        tick_count=INTEGER,
        mean_price=NUMBER,
        low_price=NUMBER,
        high_price=NUMBER,
        range_percent=NUMBER,
    )
    keys = ("symbol", "window_start")

    def start(
        self,
        messages: DataFrame,
        interval: str | None = None,
        watermark_delay: str | None = None,
    ) -> StreamingQuery:
        """Consume the tick topic."""
        ticks = _with_optional_watermark(
            _decode_priced_ticks(messages), "timestamp", watermark_delay
        )
        window_stats = ticks.groupBy(
            "symbol", F.window("timestamp", "15 minutes", "5 minutes")
        ).agg(
            F.count("*").alias("tick_count"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        derived_columns = {
            "window_start": F.col("window.start"),
            "range_percent": percent_change("high_price", "low_price"),
        }
        return self._start(
            window_stats.withColumns(derived_columns),
            epoch_hour("window_start"),
            interval,
        )


class DistinctTicks(LiveView):
    """Deduplicated ticks from the topic, regardless of how often or how late they are redelivered."""

    name = "distinct_ticks"

    def start(
        self,
        messages: DataFrame,
        interval: str | None = None,
        watermark_delay: str | None = None,
    ) -> StreamingQuery:
        """Consume the tick topic, appending the first occurrence of each tick."""
        ticks = _with_optional_watermark(
            filter_identified_ticks(decode_ticks(messages)),
            "timestamp",
            watermark_delay,
        )
        # Unlike `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle. In a
        # stream, `current_timestamp` is the micro-batch timestamp, which stays the same on replay.
        is_new = F.min("batch_time") == F.max("batch_time")
        distinct_ticks = (
            ticks.withColumn("batch_time", F.current_timestamp())
            .groupBy(*TICK.names)
            .agg(is_new.alias("is_new"))
        )

        def append_new_ticks(changes: DataFrame, label: str) -> dict[str, int]:
            new_ticks = changes.filter("is_new").select(
                *TICK.names, utc_date("timestamp").alias("date")
            )
            return {"appended": self._ticks.append_once(new_ticks, label)}

        return start_updates(distinct_ticks, append_new_ticks, self.progress, interval)

    def read(self) -> DataFrame:
        """Read the deduplicated ticks written so far."""
        return self._ticks.read(TICK)

    @property
    def _ticks(self) -> Dataset:
        return Dataset(self.location, ["date"])
