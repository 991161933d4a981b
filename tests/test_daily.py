"""Test daily metrics and vendor history processing against hand-calculated results."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from pricelake.operators.daily import (
    daily_metrics,
    daily_ohlcv,
    daily_summary,
    dedupe_bars,
)
from pricelake.operators.vendor import (
    closed_bars,
    filter_date_range,
    normalize_history,
    add_batch_metadata,
)
from pricelake.schemas import OHLCV, STAMPED_BAR
from tests.support import assert_rows, parse_utc, day, frame

BARS = {
    "one": [(100.0, 112.0, 95.0, 110.0, 1000)],
    "two": [(80.0, 99.5, 9.5, 90.0, 10), (90.0, 100.5, 10.5, 100.0, 20)],
    "zero open": [(0.0, 1.0, 0.0, 1.0, 5)],
    "null open": [(None, 2.0, 1.0, 2.0, 5), (2.0, 3.0, 1.0, 3.0, None)],
    "not finite": [(1.0, math.inf, -math.inf, math.nan, None)],
    None: [(1.0, 1.0, 1.0, 2.0, 1), (1.0, 1.0, 1.0, 2.0, 1)],
}
EXPECTED_METRICS = {
    "one": (100.0, 112.0, 95.0, 1000, 110.0, 10.0),
    "two": (80.0, 100.5, 9.5, 30, 100.0, 25.0),
    "zero open": (0.0, 1.0, 0.0, 5, 1.0, None),
    "null open": (None, 3.0, 1.0, 5, 3.0, None),
    "not finite": (1.0, None, None, None, None, None),
    None: (1.0, 1.0, 1.0, 2, 2.0, 100.0),
}


@pytest.fixture
def bars(spark):
    rows = [
        (day(0), symbol, *values, parse_utc(f"2025-01-02 0{hour}:00"), "id", day(1))
        for symbol, versions in BARS.items()
        for hour, values in enumerate(versions)
    ]
    return frame(spark, STAMPED_BAR, reversed(rows))


def test_adds_daily_metrics_to_every_row(bars):
    expected = [
        (symbol, day(0), *EXPECTED_METRICS[symbol])
        for symbol, versions in BARS.items()
        for _ in versions
    ]
    assert_rows(daily_summary(daily_metrics(bars)), expected)


def test_first_close_mode_uses_first_row(bars):
    daily_df = daily_ohlcv(bars.filter("symbol = 'two'"), close="first")
    assert_rows(daily_df, [("two", day(0), 80.0, 100.5, 9.5, 30, 90.0, 12.5, 2)])


def test_rejects_unknown_close_mode(bars):
    with pytest.raises(ValueError, match="close"):
        daily_metrics(bars, close="middle")


def test_reingested_bars_count_once_after_deduplication(bars):
    original_df = bars.filter("symbol = 'one'")
    duplicated_df = original_df.union(original_df).union(original_df)
    assert_rows(daily_ohlcv(duplicated_df).select("daily_volume"), [(3000,)])
    assert_rows(dedupe_bars(duplicated_df).select("volume", "copies"), [(1000, 3)])


def test_deduplication_keeps_latest_record_including_nulls(bars):
    assert_rows(
        dedupe_bars(bars.filter("symbol = 'null open'")).select(*OHLCV),
        [(2.0, 3.0, 1.0, 3.0, None)],
    )


def make_vendor_history(spark, *rows):
    records = (
        dict(zip(("date", "close", "fetched_at"), row), row_id=n, symbol="A")
        for n, row in enumerate(rows)
    )
    return frame(spark, "vendor_history", records)


def test_uses_vendor_local_date(spark):
    date_strings = [
        "2025-12-21T23:00:00-05:00",
        "2025-12-22T00:00:00+09:00",
        "2025-12-22 00:00",
        "2025-12-23",
        "NaT",
        None,
    ]
    vendor_df = make_vendor_history(spark, *((text,) for text in date_strings))
    target_date = date(2025, 12, 22)
    assert_rows(
        normalize_history(filter_date_range(vendor_df, target_date)).select("date"),
        [(target_date,)] * 2,
    )
    assert_rows(
        filter_date_range(normalize_history(vendor_df), target_date).select("date"),
        [(target_date,)] * 2,
    )


def test_invalid_latest_fetch_supersedes_older_valid_fetch(spark):
    earlier_time = parse_utc("2025-02-01")
    later_time = parse_utc("2025-02-02")
    vendor_df = make_vendor_history(
        spark,
        ("2025-01-01", 1.0, earlier_time),
        ("2025-01-01", math.nan, later_time),
        ("2025-01-02", 2.0, later_time),
        ("2025-01-02", 3.0, later_time),
        ("2025-01-02", 4.0, earlier_time),
    )
    assert_rows(closed_bars(vendor_df), [("A", day(1), 3.0)])


def test_batch_metadata_uses_utc(spark):
    run_time = datetime(2026, 1, 6, 1, 30, tzinfo=timezone(timedelta(hours=9)))
    metadata_df = add_batch_metadata(spark.range(1), run_time).drop("id")
    assert_rows(
        metadata_df,
        [(parse_utc("2026-01-05 16:30"), "20260105163000", date(2026, 1, 5))],
    )
