"""Tests for the scheduled jobs: reports, rejected records, and retry behaviour."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricelake.jobs import audit, consumers, daily, repair, warehouse
from pricelake.jobs.revisions import merge_fetches
from pricelake.operators.daily import daily_metrics
from pricelake.operators.raw_files import sound_lines
from pricelake.plans.ingest.queries import publish_daily_bars
from pricelake.plans.inputs import RUN_TIME, restore_lake
from pricelake.schemas import STAMPED_BAR
from pricelake.session import scoped_settings
from pricelake.sources.datasets import Dataset
from pricelake.sources.processed_zone import (
    list_finished_runs,
    read_processed,
    write_processed,
)
from pricelake.sources.raw_zone import read_landed_bars, read_raw_bars
from pricelake.sources.tables import read_table
from pricelake.sources.topics import FileTopic
from pricelake.streaming.replay import read_replayed_bars, replay_rejected_bars
from tests.support import (
    assert_rows,
    assert_same_table,
    parse_utc,
    day,
    frame,
    collect_rows,
)

RUN_DATE = RUN_TIME.date()


@pytest.fixture
def history(spark):
    fetches = [
        ("A", "2025-01-01", 1.0),
        ("A", "2025-01-01", math.nan),
        ("A", "2025-01-02", 3.0),
        ("A", "NaT", 4.0),
    ]
    fetches.append(("unwatched", "2025-01-01", 5.0))
    rows = (
        {
            "row_id": row_id,
            "symbol": symbol,
            "date": date_str,
            "close": close,
            "fetched_at": RUN_TIME,
        }
        for row_id, (symbol, date_str, close) in enumerate(fetches)
    )
    return frame(spark, "vendor_history", rows), frame(
        spark, "watchlist", [("A", None), ("silent", None)]
    )


def get_file_mtimes(dataset):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(dataset.path).rglob("*")
        if path.is_file()
    }


def test_publish_bars_reports_symbols_with_and_without_data(spark, lake, history):
    coverage = daily.publish_bars(
        *history,
        FileTopic(lake.topic("bars")),
        lake.report("coverage"),
        day(0),
        RUN_TIME,
    )
    assert (
        coverage.records,
        coverage.symbols_with_data,
        coverage.symbols_without_data,
    ) == (2, 1, 1)
    assert_rows(
        spark.read.parquet(coverage.per_symbol), [("A", 2, True), ("silent", 0, False)]
    )


def test_daily_run_aborts_on_stage_failure_and_retries_are_idempotent(
    lake, history, break_storage
):
    def run(offset=timedelta()):
        return daily.run_daily(
            *history,
            FileTopic(lake.topic("bars")),
            lake,
            day(0) + offset,
            RUN_TIME + offset,
        )

    break_storage("raw/historical/year=")
    with pytest.raises(StreamingQueryException, match="storage failed"):
        run()
    assert list_finished_runs(lake) == []

    assert run() == run() == daily.ProcessedDay(RUN_DATE, records=2, skipped_lines=0)
    initial_mtimes = get_file_mtimes(lake.processed_bars)
    run(timedelta(days=1))
    assert initial_mtimes.items() <= get_file_mtimes(lake.processed_bars).items()
    expected = [(RUN_DATE, 1.0), (RUN_DATE, None), (RUN_DATE + timedelta(days=1), 3.0)]
    assert_rows(read_processed(lake).select("run_date", "close"), expected)


def test_daily_run_writes_raw_files_in_parallel(spark, lake):
    symbols = [f"S{i}" for i in range(200)]
    rows = (
        {"row_id": n, "symbol": s, "date": "2025-01-01", "fetched_at": RUN_TIME}
        for n, s in enumerate(symbols)
    )
    vendor_df = frame(spark, "vendor_history", rows)
    watchlist_df = frame(spark, "watchlist", zip(symbols))
    daily.run_daily(
        vendor_df, watchlist_df, FileTopic(lake.topic("bars")), lake, day(0), RUN_TIME
    )
    assert len(lake.raw_bars.glob("*/*/*/*.csv")) >= min(
        4, spark.sparkContext.defaultParallelism
    )
    assert_rows(read_processed(lake).select("symbol"), zip(symbols))


def test_backfill_keeps_latest_fetch_and_is_idempotent(lake, history):
    results = [daily.backfill(*history, lake, RUN_TIME, day(0)) for _ in range(2)]
    assert results[0] == results[1]
    assert (results[0].invalid_dates, results[0].coverage.symbols_without_data) == (
        1,
        1,
    )
    assert_rows(read_landed_bars(lake).select("date", "close"), [(day(0), None)])
    assert_rows(read_processed(lake).select("date", "close"), [(day(0), None)])


def test_backfill_writes_raw_files_in_parallel(spark, lake, tiny_data):
    vendor_df, watchlist_df = (
        read_table(spark, tiny_data, name) for name in ("vendor_history", "watchlist")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = daily.backfill(
            vendor_df, watchlist_df, lake, RUN_TIME, day(0), day(60)
        )
    assert len(lake.raw_bars.glob("*/*/*/*.csv")) >= 4
    assert (
        result.coverage.records
        == read_landed_bars(lake).count()
        == read_processed(lake).count()
    )


def test_malformed_backfill_line_is_quarantined_with_source_path(spark, lake, history):
    daily.backfill(*history, lake, RUN_TIME, day(0))
    (file,) = Path(lake.raw_bars.path).rglob("*.csv")
    # Append a synthetic truncated line.
    file.write_text(f"{file.read_text()}cut")
    assert daily.process_day(lake, RUN_DATE) == daily.ProcessedDay(
        RUN_DATE, records=1, skipped_lines=1
    )
    rejected_df = spark.read.parquet(lake.rejected("raw_bar_lines").path)
    assert_rows(
        rejected_df.select("path", "line"), [(str(file.relative_to(lake.root)), "cut")]
    )


def test_missing_or_empty_partition_leaves_existing_output_unchanged(spark, lake):
    assert daily.process_day(lake).records == 0
    assert not lake.processed_bars.exists()

    file = Path(lake.raw_bars.path, "year=2025/month=01/day=01/bars.csv")
    file.parent.mkdir(parents=True)
    # End the file with a synthetic truncated line.
    file.write_text("symbol,open\nA,1\ncut")
    assert daily.process_day(lake, day(0)) == daily.ProcessedDay(
        day(0), records=1, skipped_lines=1
    )
    assert_rows(
        spark.read.parquet(lake.rejected("raw_bar_lines").path).select(
            "line", "run_date"
        ),
        [("cut", day(0))],
    )

    initial_mtimes = get_file_mtimes(lake.processed_bars)
    file.write_text("symbol,open\n")
    assert daily.process_day(lake, day(0)).records == 0
    assert get_file_mtimes(lake.processed_bars) == initial_mtimes


def test_process_day_packs_small_files_into_few_partitions(spark, lake, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    partition_dir = Path(lake.raw_bars.path, "year=2025/month=01/day=01")
    partition_dir.mkdir(parents=True)
    for i in range(20 * cores):
        (partition_dir / f"{i}.csv").write_text("symbol,open\nA,1")

    def sound_lines_spy(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return sound_lines(lines_df)

    monkeypatch.setattr(daily, "sound_lines", sound_lines_spy)
    with scoped_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.files.maxPartitionBytes": "8m",
        },
    ):
        assert (
            daily.process_day(lake, day(0)).records
            == read_processed(lake).count()
            == 20 * cores
        )
    assert partition_counts[0] <= 3 * cores


def test_catch_up_reprocesses_only_partially_written_day(
    spark, tiny_data, break_storage
):
    lake = restore_lake(spark, tiny_data, "raw_bar_files")
    failed_date = date(2025, 12, 17)
    break_storage(f"run_date={failed_date}/_finished")
    with pytest.raises(OSError, match="storage failed"):
        daily.catch_up(lake)
    finished_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.processed_bars).items()
        if str(failed_date) not in str(path)
    }

    assert [result.run_date for result in daily.catch_up(lake)] == [failed_date]
    assert daily.catch_up(lake) == []
    assert finished_mtimes.items() <= get_file_mtimes(lake.processed_bars).items()
    assert read_processed(lake).count() == sound_lines(read_raw_bars(lake)).count()


def test_preview_reads_only_first_symbol_partitions(spark, lake):
    bars_df = frame(
        spark,
        STAMPED_BAR,
        ({"symbol": symbol, "date": day(0)} for symbol in [*"GFEDCBBA", "A\n", None]),
    )
    write_processed(daily_metrics(bars_df), lake, day(1))
    for file in Path(lake.processed_bars.path).glob("*/symbol=[FG]/*.parquet"):
        # Deliberately corrupt the file so that reading it would fail.
        file.write_text("unreadable")
    for preview_df in daily.preview_run(lake, day(1)):
        assert collect_rows(preview_df.select("symbol")) == [
            (None,),
            ("A",),
            ("A\n",),
            ("B",),
            ("B",),
        ]


def test_compaction_is_idempotent_and_leaves_raw_files_unchanged(spark, tiny_data):
    lake = restore_lake(spark, tiny_data, "raw_tick_files")
    raw_mtimes = get_file_mtimes(lake.raw_ticks)
    first_result = repair.compact_ticks(lake).toArrow()
    assert_same_table(repair.compact_ticks(lake), first_result)
    assert get_file_mtimes(lake.raw_ticks) == raw_mtimes


def test_refile_bars_writes_reported_rows_to_target_zone(spark, small_data, lake):
    source_lake = restore_lake(spark, small_data, "raw_bar_files")
    raw_mtimes = get_file_mtimes(source_lake.raw_bars)
    repair.refile_bars(source_lake, lake)
    report_df = repair.refile_bars(source_lake, lake)
    assert_same_table(
        sound_lines(read_raw_bars(lake)).drop("path"),
        report_df.drop("copies", "misfiled_copies"),
    )
    assert get_file_mtimes(source_lake.raw_bars) == raw_mtimes
    for lake_pair in [(lake, lake), (lake, source_lake)]:
        with pytest.raises(ValueError, match="already has a raw bar zone"):
            repair.refile_bars(*lake_pair)


def test_validation_counts_violations_per_rule_and_preserves_all_rows(
    spark, small_data, lake
):
    bars_df = read_table(spark, small_data, "landed_bars")
    quarantine_df, violation_counts = repair.validate_bars(bars_df, lake)
    reasons = [
        text.split(",") for (text,) in collect_rows(quarantine_df.select("reasons"))
    ]
    assert violation_counts == {
        rule: sum(rule in failed_rules for failed_rules in reasons)
        for rule in violation_counts
    }
    assert_same_table(
        spark.read.parquet(lake.curated("clean_bars").path).union(
            quarantine_df.drop("reasons")
        ),
        bars_df,
    )


def test_remove_tick_spikes_separates_spikes_from_clean_ticks(spark, lake):
    prices = [10.0, 10.1, 50.0, 10.2, 10.3, -1.0]
    ticks_df = frame(
        spark,
        "price_ticks",
        (
            (n, "A", price, None, parse_utc("2025-12-30"))
            for n, price in enumerate(prices)
        ),
    )
    clean_df, spikes_df = repair.remove_tick_spikes(ticks_df, lake)
    assert_rows(spikes_df.select("seq", "local_median"), [(2, 10.2)])
    assert_same_table(clean_df, ticks_df.filter("seq IN (0, 1, 3, 4)"))


def test_dead_letters_preserve_raw_bytes(spark, lake):
    # Synthetic message whose key and value are invalid UTF-8.
    malformed_df = frame(spark, "bar_messages", [(1, b"\xfe", b"\xff{", RUN_TIME)])
    dead_letters_df = audit.collect_dead_letters(
        malformed_df, malformed_df, lake
    ).select("topic", "key", "value", "reason")
    assert_rows(
        dead_letters_df,
        [(topic, b"\xfe", b"\xff{", "not_utf8") for topic in ("bars", "ticks")],
    )


def test_reconciliation_reports_bars_to_refetch(spark, lake, history):
    landed_rows = [
        {"symbol": "A", "date": day(n), "close": close}
        for n, close in enumerate([None, 3.5, 1.0])
    ]
    audit.reconcile_bars(frame(spark, STAMPED_BAR, landed_rows), history[0], lake)
    mismatched_df = spark.read.parquet(lake.report("mismatched_bars").path).select(
        "symbol", "date", "status"
    )
    expected = [
        ("A", day(1), "differing"),
        ("A", day(2), "only_landed"),
        ("unwatched", day(0), "only_vendor"),
    ]
    assert_rows(mismatched_df, expected)


@pytest.mark.parametrize("failing_step", ["_commits", "counts.json"])
def test_warehouse_upsert_never_overwrites_newer_run_with_older(
    spark, lake, break_storage, failing_step
):
    def write_run(run_day, *symbols):
        bars_df = frame(
            spark,
            STAMPED_BAR,
            (
                {"symbol": symbol, "date": day(0), "volume": run_day}
                for symbol in symbols
            ),
        )
        write_processed(daily_metrics(bars_df), lake, day(run_day))

    write_run(5, "A", "A", "B", None)
    assert warehouse.load_warehouse(lake) == [
        warehouse.LoadResult([day(5)], inserted=2, updated=0, set_aside=1)
    ]
    write_run(3, "A", "C")
    break_storage(failing_step)
    with pytest.raises(OSError, match="storage failed"):
        warehouse.load_warehouse(lake)
    assert warehouse.read_warehouse(lake).count() == (
        2 if failing_step == "_commits" else 3
    )

    write_run(7, "B")
    assert warehouse.load_warehouse(lake) == [
        warehouse.LoadResult([day(3)], 1, 0, 0),
        warehouse.LoadResult([day(7)], 0, 1, 0),
    ]
    assert warehouse.load_warehouse(lake) == []
    loaded_df = warehouse.read_warehouse(lake).select(
        "symbol", "run_date", "runs", "daily_volume"
    )
    assert_rows(
        loaded_df, [("A", day(5), 2, 10), ("B", day(7), 2, 7), ("C", day(3), 1, 3)]
    )


def test_replay_repairs_dead_letters_from_message_content_exactly_once(
    spark, lake, break_storage
):
    # Synthetic malformed messages as (key, value, recoverable symbol or None).
    dead_letters = [
        (None, b'{"symbol": "\xc9", "batch_date": "2025-01-01"}', "\xc9"),
        (None, b' [ {"symbol": "A", "batch_date": "2025-01-01"} ]\n', "A"),
        (
            b" k ",
            b'[{"symbol": 5, "batch_id": "20250101235959", "note": "\xff"}]',
            " k ",
        ),
        (b"\xff", b'{"batch_date": "2025-01-01"}', None),
        (b"", b'{"batch_date": "2025-01-01"}', None),
        (b"A", b'[{"batch_date": "2025-01-01"}, {}]', None),
        (b"A", b'[[{"batch_date": "2025-01-01"}]]', None),
        (b"A", b'{"batch_id": "20250101240000"}', None),
        (b"A", b'{"batch_id": "2025-01-01 10:00:00"}', None),
        (b"A", b'{"batch_date": "2025-01-01"', None),
        (b"A", None, None),
    ]
    topic = FileTopic(lake.topic("bars"))
    messages_df = frame(
        spark,
        "bar_messages",
        ((seq, key, value) for seq, (key, value, _) in enumerate(dead_letters)),
    )
    Dataset(topic.location).append_once(messages_df, "sent")
    consumers.run_consumer("bars", topic, lake, batch_limit=8)
    assert_rows(consumers.consumer_runs(lake), [("bars", 1, 0, 11, 0, 11, 10, 8, 8)])

    break_storage("replayed_bars")
    with pytest.raises(StreamingQueryException, match="storage failed"):
        replay_rejected_bars(lake).awaitTermination()
    for _ in range(2):
        replay_rejected_bars(lake).awaitTermination()
    expected = [
        (seq, symbol is not None, symbol)
        for seq, (_, _, symbol) in enumerate(dead_letters)
    ]
    assert_rows(read_replayed_bars(lake).select("seq", "recovered", "symbol"), expected)
    assert_rows(
        read_landed_bars(lake).select("symbol", "batch_date"),
        [(message[2], day(0)) for message in dead_letters[:3]],
    )
    assert spark.read.parquet(lake.rejected("bar_messages").path).count() == len(
        dead_letters
    )
