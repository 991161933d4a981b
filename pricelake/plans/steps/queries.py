"""Individual steps of the ingestion pipelines, each run in isolation to inspect its output on real input."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import daily, messages, quotes, ticks, vendor
from pricelake.operators.raw_files import sound_lines
from pricelake.plans.inputs import (
    HISTORY_YEAR,
    INGESTION_DAY,
    RUN_TIME,
    create_scratch_lake,
    restore_lake,
)
from pricelake.schemas import STAMPED_BAR, TICK
from pricelake.sources import processed_zone, raw_zone
from pricelake.sources.tables import read_table, read_tables


def normalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven bar columns from vendor rows with a valid date."""
    return vendor.normalize_history(read_table(spark, data_dir, "vendor_history"))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one year of vendor bars, pushing the date filter down to the scan."""
    filtered_history = vendor.filter_date_range(
        read_table(spark, data_dir, "vendor_history"), *HISTORY_YEAR
    )
    return vendor.normalize_history(filtered_history)


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the vendor's bars to watchlist symbols."""
    return vendor.filter_watchlist(
        normalize_history(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one run's ingestion time, batch ID and batch date to the vendor's bars."""
    return vendor.add_batch_metadata(normalize_history(spark, data_dir), RUN_TIME)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each bar with its batch metadata to a message key and JSON value, both cast to strings."""
    encoded = messages.encode_messages(stamp_batch(spark, data_dir), STAMPED_BAR)
    return encoded.selectExpr(
        "string(key) AS message_key", "string(value) AS message_value"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each tick message into typed fields, or a rejection reason if decoding fails."""
    decoded = messages.decode_ticks(read_table(spark, data_dir, "tick_messages"))
    return decoded.select("seq", "message_key", *TICK.names, "reason")


def split_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bar messages as typed rows. See `rejected_messages` for the invalid ones."""
    valid_bars, _ = messages.split_malformed(
        messages.decode_bars(read_table(spark, data_dir, "bar_messages"))
    )
    return valid_bars.select("seq", *STAMPED_BAR.names)


def filter_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote responses that contain a valid tick, unchanged."""
    payloads = read_table(spark, data_dir, "quote_payloads")
    return quotes.filter_valid_quotes(payloads).select(*payloads.columns)


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid quote response into a tick, keyed by the requested symbol."""
    return quotes.flatten_quotes(
        quotes.filter_valid_quotes(read_table(spark, data_dir, "quote_payloads"))
    )


def tick_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored tick's change and percent change from the previous price in event-time order."""
    return ticks.tick_change(*read_tables(spark, data_dir, "price_ticks", "watchlist"))


def union_tick_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the price feed and the vendor feed into the common tick schema."""
    return ticks.union_tick_feeds(
        tick_change(spark, data_dir), flatten_quotes(spark, data_dir)
    )


def day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw zone's daily partition columns to each landed bar."""
    return raw_zone.with_day_partitions(read_table(spark, data_dir, "landed_bars"))


def hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hourly partition columns to each stored tick, based on its event time."""
    return raw_zone.with_hour_partitions(read_table(spark, data_dir, "price_ticks"))


def read_raw_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed bars from one ingestion day's partition of the raw zone."""
    return sound_lines(
        raw_zone.read_raw_day(
            restore_lake(spark, data_dir, "raw_bar_files"), INGESTION_DAY
        )
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed bars."""
    return daily.record_count(read_table(spark, data_dir, "landed_bars"))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the open, high, low, volume, last close and percent change per symbol and day to each landed bar."""
    return daily.daily_metrics(read_table(spark, data_dir, "landed_bars"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed bar's symbol, date and daily metrics, using the first close to match the batch job."""
    return daily.daily_summary(
        daily.daily_metrics(read_table(spark, data_dir, "landed_bars"), close="first")
    )


def daily_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows of the daily summary, latest day first, with the landed bar count."""
    return daily.summary_preview(
        read_table(spark, data_dir, "landed_bars"), close="first"
    )


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the landed bars to one OHLCV row per symbol and trading day."""
    return daily.daily_ohlcv(read_table(spark, data_dir, "landed_bars"))


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed bars, keeping the latest record of each so that volume is not double-counted."""
    return daily.dedupe_bars(read_table(spark, data_dir, "landed_bars"))


def write_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed bars and their metrics to the processed zone as one run, and read them back."""
    lake = create_scratch_lake(spark)
    processed_zone.write_processed(
        daily_metrics(spark, data_dir), lake, RUN_TIME.date()
    )
    return processed_zone.read_processed(lake)
