"""Test reports on synthetic data against hand-computed expected results."""

import math
from datetime import timedelta

from pricelake.operators.bar_quality import missing_trading_days_by_exchange
from pricelake.operators.revisions import bars_as_of
from pricelake.operators.tallies import find_misspelt_symbols
from pricelake.operators.tick_quality import detect_feed_outages
from tests.support import assert_rows, parse_utc, make_daily_bars, day, frame


def test_point_in_time_read_ignores_later_fetches(spark):
    def read_snapshot(fetches):
        rows = (
            {
                "row_id": row_id,
                "symbol": symbol,
                "date": str(day(0)),
                "close": close,
                "fetched_at": parse_utc(f"2025-{fetched_at}"),
            }
            for row_id, (symbol, close, fetched_at) in enumerate(fetches)
        )
        return bars_as_of(frame(spark, "vendor_history", rows), parse_utc("2025-03-01"))

    known_fetches = [
        ("A", 1.0, "01-02"),
        ("A", 2.0, "02-01"),
        ("A", 2.0, "02-15"),
        ("B", 5.0, "03-01"),
    ]
    later_fetches = [
        ("A", 3.0, "03-01 00:00:00.000001"),
        ("B", 5.0, "04-01"),
        ("C", 7.0, "04-01"),
    ]
    expected = [
        ("A", day(0), 2, None, None, None, 2.0, None, parse_utc("2025-02-01")),
        ("B", day(0), 1, None, None, None, 5.0, None, parse_utc("2025-03-01")),
    ]
    assert_rows(read_snapshot(known_fetches), expected)
    assert_rows(read_snapshot(known_fetches + later_fetches), expected)


def make_ticks_for_intervals(spark, *intervals):
    """Build ten ticks per minute for each `("DD HH:MM", duration in minutes)` interval in December 2025."""
    timestamps = (
        parse_utc(f"2025-12-{start}") + timedelta(minutes=offset)
        for start, minutes in intervals
        for offset in range(minutes)
    )
    return frame(
        spark,
        "price_ticks",
        [{"timestamp": timestamp} for timestamp in timestamps] * 10,
    )


def test_detects_outage_spanning_midnight(spark):
    outages = detect_feed_outages(
        make_ticks_for_intervals(spark, ("01 23:00", 50), ("02 00:10", 50))
    )
    assert_rows(
        outages,
        [(parse_utc("2025-12-01 23:50"), parse_utc("2025-12-02 00:10"), 20, 200.0)],
    )


def test_outage_detection_ignores_session_breaks_nights_and_weekends(spark):
    sessions = [("09:00", 180), ("12:20", 40), ("18:00", 60)]
    regular_intervals = [
        (f"{day_of_month:02d} {start}", minutes)
        for day_of_month in (3, 4, 5, 8)
        for start, minutes in sessions
    ]
    assert_rows(
        detect_feed_outages(make_ticks_for_intervals(spark, *regular_intervals)), []
    )
    assert_rows(
        detect_feed_outages(
            make_ticks_for_intervals(spark, ("03 09:00", 240), ("03 18:00", 60))
        ),
        [],
    )

    outage_day_intervals = [
        ("09 09:00", 30),
        ("09 11:30", 30),
        ("09 12:20", 40),
        ("09 18:00", 60),
    ]
    outages = detect_feed_outages(
        make_ticks_for_intervals(spark, *regular_intervals, *outage_day_intervals)
    )
    assert_rows(
        outages,
        [(parse_utc("2025-12-09 09:30"), parse_utc("2025-12-09 11:30"), 120, 1200.0)],
    )


def test_misspelt_symbols_map_to_watchlist_spelling(spark):
    observed_symbols = [
        "Brk.b",
        "BRK.B",
        "BRK.B",
        " Brk.b\N{NO-BREAK SPACE}",
        "BRK B",
        "x",
        "other",
        None,
    ]
    watchlist = frame(spark, "watchlist", [("Brk.b",), (" X",), ("X",)])
    misspelt_df = find_misspelt_symbols(
        frame(spark, "watchlist", zip(observed_symbols)), watchlist
    )
    assert_rows(
        misspelt_df,
        [
            ("Brk.b", "BRK.B", 2),
            ("Brk.b", observed_symbols[3], 1),
            (" X", "x", 1),
            ("X", "x", 1),
        ],
    )


def test_missing_trading_days_exclude_exchange_holidays(spark):
    missing = math.nan
    closes = {
        "HOME": [1, 2, 3, 4, 5, 6],
        "HALTED": [1, missing, missing, 4, 5, 6],
        "ABROAD.XE": [1, 2, missing, 4, 5, 6],
        "HALTED.XE": [1, missing, missing, missing, 5, 6],
    }
    expected = [
        ("HALTED", day(1), day(2), 2, 1.0, 4.0),
        ("HALTED.XE", day(1), day(3), 2, 1.0, 5.0),
    ]
    assert_rows(
        missing_trading_days_by_exchange(make_daily_bars(spark, closes)), expected
    )
