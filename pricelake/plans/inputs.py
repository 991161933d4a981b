"""Shared inputs and run dates for the named queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.quotes import filter_priced_quotes
from pricelake.operators.ticks import filter_traded_ticks
from pricelake.operators.vendor import closed_bars, filter_watchlist
from pricelake.sources.archive import restore_files
from pricelake.sources.lake import Lake
from pricelake.sources.tables import read_table, read_tables
from pricelake.workspace import new_scratch_path

# The named queries run the scheduled jobs for fixed dates, so that their results can be compared.
TRADING_DAY = date(2025, 12, 22)
RUN_TIME = datetime(2026, 1, 6, 6, 30, tzinfo=UTC)
INGESTION_DAY = date(2025, 12, 16)
HISTORY_YEAR = (date(2025, 1, 1), date(2026, 1, 1))
LAST_LOAD = datetime(2025, 12, 16, tzinfo=UTC)
# Arrival-time cutoffs for the first two of the three scheduled consumer runs.
CONSUMER_RUNS = (datetime(2025, 12, 31, tzinfo=UTC), datetime(2026, 1, 2, tzinfo=UTC))
# Train/test split date: models with a test set are trained only on bars before this date.
TEST_START = date(2025, 10, 1)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def restore_lake(spark: SparkSession, data_dir: str, archive_table: str) -> Lake:
    """Restore the raw files in `archive_table` into a new lake."""
    lake = create_scratch_lake(spark)
    restore_files(read_table(spark, data_dir, archive_table), lake)
    return lake


def read_daily_bars(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the vendor's latest bar per symbol and date, with `close` and `extra_columns`."""
    return closed_bars(read_table(spark, data_dir, "vendor_history"), *extra_columns)


def read_watched_bars(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the same bars as `read_daily_bars`, filtered to watchlist symbols."""
    history, watchlist = read_tables(spark, data_dir, "vendor_history", "watchlist")
    return closed_bars(filter_watchlist(history, watchlist), *extra_columns)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ticks that have a valid price."""
    return filter_traded_ticks(read_table(spark, data_dir, "price_ticks"))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored quote responses that have a valid price and volume."""
    return filter_priced_quotes(read_table(spark, data_dir, "quote_payloads"))
