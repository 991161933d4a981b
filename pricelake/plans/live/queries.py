"""Streaming views. Each query streams its input to completion and returns the view's final contents."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans.inputs import read_daily_bars, create_scratch_lake
from pricelake.sources.tables import read_table, replay_table, stream_table
from pricelake.streaming.activity import BusiestSymbols, FeedSessions
from pricelake.streaming.aggregates import (
    PollingCycleCounts,
    DailyMetrics,
    DistinctTicks,
    LatestPrices,
    SlidingStats,
)
from pricelake.streaming.alerts import PriceAlerts
from pricelake.streaming.minute_bars import MinuteBars
from pricelake.streaming.quote_match import QuoteTickMatch


def cycle_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed quote responses per minute of polling."""
    view = PollingCycleCounts(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "quote_payloads")).awaitTermination()
    return view.read()


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick topic so that redelivered ticks appear exactly once."""
    view = DistinctTicks(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "tick_messages")).awaitTermination()
    return view.read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each watchlist symbol."""
    view = LatestPrices(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "tick_messages")).awaitTermination()
    return view.watched(read_table(spark, data_dir, "watchlist"))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLCV and price change from the tick stream, updating them for late-arriving ticks."""
    view = DailyMetrics(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "price_ticks")).awaitTermination()
    return view.read()


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finalized one-minute bars, dropping ticks that arrive more than ten minutes late."""
    view = MinuteBars(create_scratch_lake(spark))
    view.start(replay_table(spark, data_dir, "price_ticks")).awaitTermination()
    view.finish()
    return view.read()


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price range and activity over 15-minute windows that slide every five minutes."""
    view = SlidingStats(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "tick_messages")).awaitTermination()
    return view.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the first tick per symbol, day and direction that moves 3% from the previous close."""
    view = PriceAlerts(create_scratch_lake(spark))
    view.start(
        replay_table(spark, data_dir, "price_ticks"), read_daily_bars(spark, data_dir)
    ).awaitTermination()
    return view.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks and report the halts and outages between sessions."""
    view = FeedSessions(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "price_ticks")).awaitTermination()
    return view.read()


def stream_quote_tick_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor quote with the price feed's range over the preceding minute."""
    payloads = stream_table(spark, data_dir, "quote_payloads")
    prices = stream_table(spark, data_dir, "price_ticks")
    view = QuoteTickMatch(create_scratch_lake(spark))
    view.start(payloads, prices).awaitTermination()
    return view.read()


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most active symbols (heavy hitters) using fixed-size state per day."""
    view = BusiestSymbols(create_scratch_lake(spark))
    view.start(stream_table(spark, data_dir, "price_ticks")).awaitTermination()
    return view.read()
