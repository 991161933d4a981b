"""Verify that larger inputs increase task count rather than task size. All prices are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricelake.operators.messages import decode_messages
from pricelake.plans.inputs import read_daily_bars
from pricelake.schemas import TICK
from pricelake.session import scoped_settings
from pricelake.sources.raw_zone import read_landed_ticks
from pricelake.sources.tables import read_table, replay_table
from pricelake.sources.topics import FileTopic
from pricelake.streaming.alerts import PriceAlerts
from pricelake.streaming.batches import read_batch_reports
from pricelake.streaming.feeds import publish_prices
from pricelake.streaming.landing import land_ticks
from pricelake.streaming.portions import start_ordered_stream
from tests.support import assert_rows, parse_utc, day, frame, write_tables

SYMBOLS = [f"S{i}" for i in range(300)]
NOW = parse_utc("2025-01-30 10:00")
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def scaled_down(spark, monkeypatch):
    """Lower thresholds so a few thousand rows count as large, and make AQE coalesce by size, not parallelism."""
    monkeypatch.setattr("pricelake.session._SMALL_TASK_BYTES", 4096, raising=False)
    monkeypatch.setattr("pricelake.session._ROWS_PER_SHUFFLE_PART", 100, raising=False)
    settings = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": False,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with scoped_settings(spark, settings):
        yield


def ticks(count, price):
    return [(seq, SYMBOLS[seq % len(SYMBOLS)], price, 1, NOW) for seq in range(count)]


def rows_per_file(location):
    return [
        pq.read_metadata(file).num_rows
        for file in Path(location.path).rglob("part-*.parquet")
    ]


def test_alerts_preprocess_large_history_in_small_tasks(
    spark, lake, tmp_path, scaled_down
):
    history_rows = (
        {
            "row_id": i,
            "symbol": SYMBOLS[i % 300],
            "date": str(day(i // 300)),
            "close": 100.0,
            "fetched_at": NOW,
        }
        for i in range(6000)
    )
    data_dir = write_tables(
        tmp_path / "tables", vendor_history=history_rows, price_ticks=ticks(600, 104.0)
    )
    view = PriceAlerts(lake)
    view.start(
        replay_table(spark, data_dir, "price_ticks"), read_daily_bars(spark, data_dir)
    ).awaitTermination()
    assert max(rows_per_file(view.progress / "closes")) <= 2000
    expected = [
        (symbol, NOW.date(), "up", seq, NOW, 104.0, 100.0, 4.0)
        for seq, symbol in enumerate(SYMBOLS)
    ]
    assert_rows(view.read(), expected)


def test_stream_caps_partition_sizes_and_restores_session_settings(
    spark, lake, tmp_path
):
    data_dir = write_tables(tmp_path / "tables", price_ticks=ticks(1, 1.0))
    observed_sizes = []

    def get_size_settings(session):
        return [
            session.conf.get(name)
            for name in (MAX_PARTITION_BYTES_SETTING, ADVISORY_PARTITION_SIZE_SETTING)
        ]

    def process_batch(batch_df, label, max_rows_per_symbol):
        observed_sizes.extend(
            [get_size_settings(batch_df.sparkSession), get_size_settings(spark)]
        )

    with scoped_settings(
        spark,
        {MAX_PARTITION_BYTES_SETTING: "1GB", ADVISORY_PARTITION_SIZE_SETTING: "2m"},
    ):
        start_ordered_stream(
            replay_table(spark, data_dir, "price_ticks"),
            process_batch,
            lake.progress("sizes"),
            None,
        ).awaitTermination()
        assert get_size_settings(spark) == ["1GB", "2m"]
    assert observed_sizes == [[str(16 * 2**20), str(2 * 2**20)]] * 2


def test_large_price_batch_is_published_in_small_tasks(
    spark, lake, tmp_path, scaled_down
):
    watchlist_rows = [(symbol, 100.0) for symbol in SYMBOLS]
    data_dir = write_tables(
        tmp_path / "tables", price_ticks=ticks(6000, 104.0), watchlist=watchlist_rows
    )
    prices = replay_table(spark, data_dir, "price_ticks")
    watchlist = read_table(spark, data_dir, "watchlist")
    topic = FileTopic(lake.topic("ticks"))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        publish_prices(
            prices, watchlist, topic, lake.progress("prices"), None
        ).awaitTermination()
    assert max(rows_per_file(topic.location)) <= 1000
    change_counts = decode_messages(topic.read(), TICK).groupBy("change").count()
    assert_rows(change_counts, [(4.0, 300), (0.0, 5700)])


def test_backlog_without_offsets_is_landed_in_batches_without_sorting(
    spark, lake, monkeypatch
):
    topic = FileTopic(lake.topic("ticks"))
    progress = lake.progress("land_ticks")
    messages = frame(
        spark,
        "tick_messages",
        ({"value": b'{"volume": %d}' % volume} for volume in range(20)),
    )
    topic.publish(messages, "backlog")
    monkeypatch.setattr(type(messages), "sortWithinPartitions", None)
    land_ticks(topic.stream(), lake, progress, None, batch_limit=16).awaitTermination()
    assert max(report["consumed"] for report in read_batch_reports(progress)) <= 16
    assert_rows(
        read_landed_ticks(lake).select("volume"), [(volume,) for volume in range(20)]
    )
