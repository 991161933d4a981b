"""Pipelines that ingest vendor bars and ticks into the lake."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs import consumers, warehouse
from pricelake.jobs import daily as jobs
from pricelake.operators.messages import decode_messages
from pricelake.plans.inputs import (
    CONSUMER_RUNS,
    HISTORY_YEAR,
    INGESTION_DAY,
    RUN_TIME,
    TRADING_DAY,
    create_scratch_lake,
    restore_lake,
)
from pricelake.schemas import STAMPED_BAR, TICK, VENDOR_TICK
from pricelake.sources.datasets import Dataset
from pricelake.sources.processed_zone import read_processed
from pricelake.sources.raw_zone import read_landed_bars, read_landed_ticks
from pricelake.sources.tables import read_table, read_tables, replay_table, stream_table
from pricelake.sources.topics import FileTopic
from pricelake.streaming import feeds, landing, replay

log = logging.getLogger(__name__)


def publish_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one trading day's watchlist bars and return the topic's messages with their decoded fields."""
    lake = create_scratch_lake(spark)
    topic = FileTopic(lake.topic("bars"))
    history, watchlist = read_tables(spark, data_dir, "vendor_history", "watchlist")
    jobs.publish_bars(
        history, watchlist, topic, lake.report("coverage"), TRADING_DAY, RUN_TIME
    )
    message_value = F.col("value").cast("string").alias("message_value")
    return decode_messages(topic.read(), STAMPED_BAR, keep_empty=True).select(
        "message_key", message_value, *STAMPED_BAR.names
    )


def land_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bar topic as CSV partitioned by ingestion day and return the rows with their partition columns."""
    lake = create_scratch_lake(spark)
    messages = stream_table(spark, data_dir, "bar_messages")
    landing.land_bars(messages, lake, lake.progress("land_bars")).awaitTermination()
    return read_landed_bars(lake)


def process_raw_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on one ingestion day of the raw bar zone and return its output."""
    lake = restore_lake(spark, data_dir, "raw_bar_files")
    jobs.process_day(lake, INGESTION_DAY)
    return read_processed(lake)


def publish_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish watchlist prices as ticks with price changes and return the ticks on the topic."""
    lake = create_scratch_lake(spark)
    topic = FileTopic(lake.topic("ticks"))
    prices = replay_table(spark, data_dir, "price_ticks")
    watchlist = read_table(spark, data_dir, "watchlist")
    feeds.publish_prices(
        prices, watchlist, topic, lake.progress("publish_prices"), interval=None
    ).awaitTermination()
    return decode_messages(topic.read(), TICK, keep_empty=True).select(
        "message_key", *TICK.names
    )


def publish_vendor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid quote responses for watchlist symbols and return the ticks on the topic."""
    lake = create_scratch_lake(spark)
    topic = FileTopic(lake.topic("ticks"))
    payloads = stream_table(spark, data_dir, "quote_payloads")
    watchlist = read_table(spark, data_dir, "watchlist")
    checkpoint = lake.progress("publish_quotes")
    dead_letters = lake.rejected("quotes")
    feeds.publish_quotes(
        payloads, watchlist, topic, checkpoint, dead_letters, interval=None
    ).awaitTermination()
    return decode_messages(topic.read(), VENDOR_TICK, keep_empty=True).select(
        "message_key", *VENDOR_TICK.names
    )


def land_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tick topic as CSV partitioned by arrival hour and return the rows with their partition columns."""
    lake = create_scratch_lake(spark)
    messages = stream_table(spark, data_dir, "tick_messages")
    landing.land_ticks(
        messages, lake, lake.progress("land_ticks"), interval=None
    ).awaitTermination()
    return read_landed_ticks(lake)


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for two consecutive days on the same topic and lake, and return the processed zone."""
    lake = create_scratch_lake(spark)
    topic = FileTopic(lake.topic("bars"))
    history, watchlist = read_tables(spark, data_dir, "vendor_history", "watchlist")
    for day_offset in (timedelta(days=0), timedelta(days=1)):
        jobs.run_daily(
            history,
            watchlist,
            topic,
            lake,
            TRADING_DAY + day_offset,
            RUN_TIME + day_offset,
        )
    return read_processed(lake)


def run_tick_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both tick feeds into one raw zone and aggregate the landed ticks by hourly partition and symbol."""
    lake = create_scratch_lake(spark)
    prices = replay_table(spark, data_dir, "price_ticks")
    payloads = stream_table(spark, data_dir, "quote_payloads")
    watchlist = read_table(spark, data_dir, "watchlist")
    feeds.run_tick_feeds(
        prices, payloads, watchlist, FileTopic(lake.topic("ticks")), lake
    )
    return (
        read_landed_ticks(lake)
        .groupBy("year", "month", "day", "hour", "symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count("volume").alias("with_volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.max("timestamp").alias("last_time"),
        )
    )


def backfill_history_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of watchlist bars into both zones and return each processed bar with its daily change."""
    lake = create_scratch_lake(spark)
    jobs.backfill(
        *read_tables(spark, data_dir, "vendor_history", "watchlist"),
        lake,
        RUN_TIME,
        *HISTORY_YEAR,
    )
    return read_processed(lake).select(*STAMPED_BAR.names, "daily_change")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and preview every ingestion day, then load and return the warehouse's daily metrics table."""
    lake = restore_lake(spark, data_dir, "raw_bar_files")
    for run in jobs.catch_up(lake):
        for preview in jobs.preview_run(lake, run.run_date):
            log.info(
                "First rows of %s:\n%s", run.run_date, preview.toPandas().to_string()
            )
    warehouse.load_warehouse(lake)
    return warehouse.read_warehouse(lake)


def replay_rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bar topic, replay its dead letters, and return each with its recovered bar."""
    lake = create_scratch_lake(spark)
    messages = stream_table(spark, data_dir, "bar_messages")
    landing.land_bars(messages, lake, lake.progress("land_bars")).awaitTermination()
    replay.replay_rejected_bars(lake).awaitTermination()
    return replay.read_replayed_bars(lake)


def run_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers three times as their topics grow and return the run log. Bars start at the latest offset."""
    lake = create_scratch_lake(spark)
    for name, table, starting_offsets in [
        ("bars", "bar_messages", "latest"),
        ("ticks", "tick_messages", "earliest"),
    ]:
        messages = read_table(spark, data_dir, table)
        topic = FileTopic(lake.topic(name))
        seqs_before_cutoff = (
            F.when(F.col("arrived_at") < cutoff, F.col("seq"))
            for cutoff in CONSUMER_RUNS
        )
        end_seqs = messages.agg(*map(F.max, seqs_before_cutoff)).first()
        first_run = F.coalesce(
            *(
                F.when(F.col("seq") <= end_seq, run)
                for run, end_seq in enumerate(end_seqs)
            ),
            F.lit(len(end_seqs)),
        )
        for run in range(len(end_seqs) + 1):
            Dataset(topic.location).append_once(
                messages.where(first_run == run), f"before-run-{run}"
            )
            consumers.run_consumer(name, topic, lake, starting_offsets)
    return consumers.consumer_runs(lake)
