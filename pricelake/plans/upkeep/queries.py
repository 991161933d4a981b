"""Maintenance jobs that repair the lake zones and update derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs import repair
from pricelake.jobs.daily import catch_up
from pricelake.jobs.revisions import merge_fetches, version_table
from pricelake.operators import revisions
from pricelake.plans.inputs import LAST_LOAD, create_scratch_lake, restore_lake
from pricelake.schemas import DAILY_METRICS
from pricelake.sources.processed_zone import read_processed
from pricelake.sources.tables import read_table, stream_table
from pricelake.streaming.current_bars import CurrentBars


def read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bar zone into one typed DataFrame, handling files with different columns and column order."""
    return repair.parse_raw_bar_zone(restore_lake(spark, data_dir, "raw_bar_files"))


def catch_up_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all incomplete ingestion days and return the metrics per run date, symbol and date."""
    lake = restore_lake(spark, data_dir, "raw_bar_files")
    catch_up(lake)
    metrics = (F.any_value(name).alias(name) for name in DAILY_METRICS.names)
    return (
        read_processed(lake)
        .groupBy("run_date", "symbol", "date")
        .agg(F.count("*").alias("row_count"), *metrics)
    )


def compact_raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw tick zone into a typed, deduplicated table partitioned by event date, and return it."""
    return repair.compact_ticks(restore_lake(spark, data_dir, "raw_tick_files"))


def refile_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw bar zone without duplicate or mispartitioned rows, and return its rows with their lineage."""
    return repair.refile_bars(
        restore_lake(spark, data_dir, "raw_bar_files"), create_scratch_lake(spark)
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed bars into clean and quarantine tables, and return the quarantined rows."""
    quarantine_df, _ = repair.validate_bars(
        read_table(spark, data_dir, "landed_bars"), create_scratch_lake(spark)
    )
    return quarantine_df


def bad_tick_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ticks into a clean table and local price outliers, and return the outliers."""
    _, spikes_df = repair.remove_tick_spikes(
        read_table(spark, data_dir, "price_ticks"), create_scratch_lake(spark)
    )
    return spikes_df.select("seq", "symbol", "timestamp", "price", "local_median")


def upsert_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar topic into the landed history and return the current bar per symbol and date."""
    view = CurrentBars(create_scratch_lake(spark))
    landed_df = read_table(spark, data_dir, "landed_bars")
    messages_df = stream_table(spark, data_dir, "bar_messages")
    view.start(messages_df, landed_df).awaitTermination()
    return view.read()


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the bar version table from an initial load and an incremental merge of later fetches."""
    lake = create_scratch_lake(spark)
    vendor_df = read_table(spark, data_dir, "vendor_history")
    merge_fetches(vendor_df.filter(F.col("fetched_at") < LAST_LOAD), lake, "first-load")
    merge_fetches(
        vendor_df.filter(F.col("fetched_at") >= LAST_LOAD), lake, "later-fetches"
    )
    return version_table(lake).read()


def bars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor history as of the last load, so later restatements do not leak into backtests."""
    return revisions.bars_as_of(
        read_table(spark, data_dir, "vendor_history"), LAST_LOAD
    )


def history_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added or restated since the last load, for incremental loading."""
    return revisions.changes_since(
        read_table(spark, data_dir, "vendor_history"), LAST_LOAD
    )


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar adjusted for the stock splits that occurred after it was fetched."""
    return revisions.adjust_for_splits(read_table(spark, data_dir, "vendor_history"))
