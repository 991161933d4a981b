"""Data quality reports on feed deliveries and failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs import audit
from pricelake.operators import bar_quality, quote_quality, tallies, tick_quality
from pricelake.operators.messages import split_malformed
from pricelake.operators.quotes import parse_quotes
from pricelake.operators.raw_files import layout_drift
from pricelake.plans.inputs import read_daily_bars, create_scratch_lake, quotes
from pricelake.sources.tables import read_table, read_tables


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dead-letter table for both topics and return it without the binary key and value columns."""
    topics = read_tables(spark, data_dir, "bar_messages", "tick_messages")
    return audit.collect_dead_letters(*topics, create_scratch_lake(spark)).drop(
        "key", "value"
    )


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected quote responses with a reason that distinguishes rate limiting from malformed data."""
    _, rejected = split_malformed(
        parse_quotes(read_table(spark, data_dir, "quote_payloads"))
    )
    return rejected.select("response_id", "symbol", "fetched_at", "reason")


def record_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed bar messages per symbol."""
    return tallies.count_bar_outcomes(read_table(spark, data_dir, "bar_messages"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols have bars and which are missing for each ingestion day."""
    return tallies.symbol_coverage(
        *read_tables(spark, data_dir, "landed_bars", "watchlist")
    )


def misspelt_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed bars and ticks per spelling that differs from a watchlist symbol only by case or padding."""
    bars, ticks, watchlist = read_tables(
        spark, data_dir, "landed_bars", "price_ticks", "watchlist"
    )
    return tallies.find_misspelt_symbols(
        bars.select("symbol").union(ticks.select("symbol")), watchlist
    )


def landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tick topic's consumed messages, rows written per feed, and rejects by hourly partition."""
    return tallies.landing_counts(read_table(spark, data_dir, "tick_messages"))


def raw_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in both raw zones by CSV header, including empty files and malformed lines."""
    bar_files, tick_files = read_tables(
        spark, data_dir, "raw_bar_files", "raw_tick_files"
    )
    files = bar_files.withColumn("zone", F.lit("historical")).unionByName(
        tick_files.withColumn("zone", F.lit("realtime"))
    )
    return layout_drift(files)


def relanding_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate bars inflate each ingestion day's row count and volume."""
    return bar_quality.duplicate_inflation(read_table(spark, data_dir, "landed_bars"))


def reconcile_landed_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mismatches between landed and vendor bars, and return the counts per trading day."""
    return audit.reconcile_bars(
        *read_tables(spark, data_dir, "landed_bars", "vendor_history"),
        create_scratch_lake(spark)
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days missing from each symbol's history, as date ranges to backfill."""
    return bar_quality.missing_trading_days(read_daily_bars(spark, data_dir))


def missing_exchange_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history on days when its own exchange was open."""
    return bar_quality.missing_trading_days_by_exchange(
        read_daily_bars(spark, data_dir)
    )


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's ticks with the vendor's daily bar."""
    bars = read_daily_bars(spark, data_dir, "high", "low")
    return tick_quality.reconcile_with_bars(
        read_table(spark, data_dir, "price_ticks"), bars
    )


def quotes_asof_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match vendor quotes to price feed ticks with an as-of join and compute the gap between them."""
    return quote_quality.quotes_asof_ticks(
        quotes(spark, data_dir), read_table(spark, data_dir, "price_ticks")
    )


def tick_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and how far out of order ticks reach the topic, per hour."""
    return tick_quality.arrival_lag(read_table(spark, data_dir, "tick_messages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which the price feed delivered no ticks while the market was active."""
    return tick_quality.detect_feed_outages(read_table(spark, data_dir, "price_ticks"))


def tick_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible message loss: ticks whose reported change is inconsistent with the previous price."""
    return tick_quality.detect_chain_breaks(
        read_table(spark, data_dir, "tick_messages")
    )


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five minutes or more in which the vendor kept returning the same quote."""
    return quote_quality.find_stale_runs(quotes(spark, data_dir))


def quote_volume_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the vendor's cumulative daily volume into additive per-quote increments."""
    return quote_quality.volume_increments(quotes(spark, data_dir))
