"""Test tick changes, price move events and boundary conditions of time-based operators."""

import math
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import numpy as np
import pytest

from pricelake.operators import intraday, quote_ranges, sessions
from pricelake.operators.move_events import price_move_events
from pricelake.operators.quote_quality import find_stale_runs, volume_increments
from pricelake.operators.ticks import (
    LATEST_TICK,
    live_tick_change,
    tick_change,
    filter_traded_ticks,
)
from pricelake.plans.inputs import ticks as stored_ticks
from pricelake.schemas import INTEGER, NUMBER, TEXT, TIME, record
from tests.support import assert_rows, parse_utc, frame, collect_rows

START = parse_utc("2025-12-30 10:00")
QUOTE_SCHEMA = record(
    response_id=INTEGER, symbol=TEXT, fetched_at=TIME, price=NUMBER, volume=INTEGER
)


def after(seconds):
    return START + timedelta(seconds=seconds)


def make_ticks(spark, *ticks):
    """Build a tick DataFrame from `(symbol, price, seconds after START)` tuples given in arrival order."""
    rows = (
        (seq, symbol, price, 100, after(seconds))
        for seq, (symbol, price, seconds) in enumerate(ticks)
    )
    return frame(spark, "price_ticks", rows)


def compute_changes_from_seed_prices(spark, price_pairs):
    watchlist = frame(
        spark,
        "watchlist",
        ((str(i), seed_price) for i, (seed_price, _) in enumerate(price_pairs)),
    )
    ticks = make_ticks(
        spark, *((str(i), price, 0) for i, (_, price) in enumerate(price_pairs))
    )
    return collect_rows(
        tick_change(ticks, watchlist).orderBy("seq").select("change", "percent_change")
    )


def test_changes_are_exact_in_cents(spark):
    cases = {
        (100.0, 101.0): (1.0, 1.0),
        (101.0, 99.99): (-1.01, -1.0),
        (200.0, 200.25): (0.25, 0.13),
        (200.0, 199.75): (-0.25, -0.13),
        (400.0, 399.99): (-0.01, 0.0),
        (1.0, 1.005): (0.01, 1.0),
        (-1.0, 5.0): (6.0, -600.0),
        (-1.0, -1.0): (0.0, 0.0),
        (0.004, 5.0): (5.0, None),
        (1e15, 2e15): (1e15, 100.0),
        (None, 5.0): (None, None),
        (math.nan, 5.0): (None, None),
        (5.0, math.inf): (None, None),
    }
    assert repr(compute_changes_from_seed_prices(spark, cases)) == repr(
        list(cases.values())
    )


def test_changes_match_decimal_arithmetic(spark):
    def round_to_two_places(value):
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)

    def compute_expected(prev_price, price):
        prev_price = round_to_two_places(Decimal(repr(prev_price)))
        price = round_to_two_places(Decimal(repr(price)))
        return float(price - prev_price), float(
            round_to_two_places((price - prev_price) / prev_price * 100)
        )

    rng = random.Random(2)
    price_pairs = [
        tuple(rng.randrange(10, 10 ** rng.randint(2, 12)) / 1000 for _ in "ab")
        for _ in range(3000)
    ]
    assert compute_changes_from_seed_prices(spark, price_pairs) == [
        compute_expected(*pair) for pair in price_pairs
    ]


def test_tick_change_skips_missing_prices_and_orders_by_event_time(spark):
    ticks = make_ticks(spark, ("A", 12.0, 2), ("A", math.nan, 1), ("A", 10.0, 0))
    assert_rows(
        tick_change(ticks).select("seq", "price", "change"),
        [(0, 12.0, 2.0), (1, None, None), (2, 10.0, None)],
    )


def test_late_live_tick_has_null_change_and_does_not_update_last_price(spark):
    state_df = frame(spark, LATEST_TICK, [("A", after(5), -1, 10.0)])
    ticks = make_ticks(
        spark,
        ("A", 50.0, 4),
        ("A", 11.0, 5),
        ("A", 13.0, 9),
        ("A", 70.0, 8),
        ("A", 16.0, 9),
    )
    changes = live_tick_change(ticks, state_df).select("seq", "change")
    assert_rows(changes, enumerate([None, 1.0, 2.0, None, 3.0]))


def brute_force_events(ticks):
    sorted_rows = sorted(
        collect_rows(ticks.select("symbol", "timestamp", "seq", "price"))
    )
    for symbol, rows in groupby(sorted_rows, lambda row: row[0]):
        anchor_price = None
        event_number = 0
        ticks_since_event = 0
        for _, timestamp, seq, price in rows:
            ticks_since_event += 1
            if anchor_price is None or abs(price / anchor_price - 1) >= 0.005:
                event_number += 1
                yield symbol, event_number, seq, timestamp, price, anchor_price, anchor_price and ticks_since_event
                anchor_price, ticks_since_event = price, 0


def test_move_events_match_brute_force_on_stored_ticks(spark, small_data):
    ticks = stored_ticks(spark, small_data)
    assert_rows(price_move_events(ticks), brute_force_events(ticks))


def test_move_events_match_brute_force_across_chunks(spark, small_pieces):
    rng = np.random.default_rng(3)
    price_paths = {
        **{
            f"walk {sigma}": 100 * np.exp(rng.normal(0, sigma, 1500).cumsum())
            for sigma in (1e-4, 1e-3, 1e-2)
        },
        "flat": np.full(500, 7.0),
        "drift": np.linspace(100, 103, 1500),
        "swing": np.tile([100.0, 100.5, 100.0, 99.5], 200),
        "single": [1.0],
        "unusable": [0.0, math.nan],
    }
    rows = (
        (symbol, float(price), i // 7)
        for symbol, prices in price_paths.items()
        for i, price in enumerate(prices)
    )
    ticks = filter_traded_ticks(make_ticks(spark, *rows))
    assert_rows(price_move_events(ticks), brute_force_events(ticks))


def test_time_weighted_price_carries_last_price_across_hours(spark):
    ticks = make_ticks(
        spark, ("A", 5.0, 1800), ("A", 10.0, 1800), ("A", 20.0, 2700), ("A", 99.0, 7200)
    )
    expected = [
        ("A", after(0), 1_800_000_000, 15.0),
        ("A", after(3600), 3_600_000_000, 20.0),
    ]
    assert_rows(intraday.time_weighted_price(ticks), expected)


def test_gap_of_exactly_ten_minutes_does_not_end_session(spark):
    ticks = make_ticks(spark, ("A", None, 0), ("A", None, 600), ("A", None, 1201))
    expected = [
        ("A", after(0), after(600), 2, None),
        ("A", after(1201), after(1201), 1, 601_000_000),
    ]
    assert_rows(
        sessions.finalize_sessions(sessions.build_partial_sessions(ticks)), expected
    )


@pytest.mark.parametrize("hot", [False, True])
def test_quote_ranges_match_brute_force_range_join(spark, request, hot):
    if hot:
        request.getfixturevalue("small_pieces")
    rng = random.Random(4)
    ticks = [
        (rng.choice("AAB"), rng.uniform(1, 9), rng.randrange(200)) for _ in range(400)
    ]
    quotes = [(i, rng.choice("AABC"), rng.randrange(-5, 280)) for i in range(500)]

    def compute_expected(response_id, symbol, quote_time):
        prices = [
            price
            for tick_symbol, price, tick_time in ticks
            if tick_symbol == symbol and quote_time - 60 < tick_time <= quote_time
        ]
        return (
            response_id,
            symbol,
            after(quote_time),
            5.0,
            len(prices),
            min(prices, default=None),
            max(prices, default=None),
        )

    quotes_df = frame(
        spark,
        QUOTE_SCHEMA,
        ((i, symbol, after(quote_time), 5.0, 0) for i, symbol, quote_time in quotes),
    )
    unmatched_df = quote_ranges.init_tick_ranges(
        quotes_df.withColumnRenamed("price", "quote_price")
    )
    assert_rows(
        quote_ranges.update_tick_ranges(unmatched_df, make_ticks(spark, *ticks)),
        [compute_expected(*quote) for quote in quotes],
    )


def test_stale_runs_and_volume_increments_for_skewed_symbol(spark, small_pieces):
    volumes = [100] * 301 + [90] * 300 + [250] * 400
    quotes = frame(
        spark,
        QUOTE_SCHEMA,
        ((i, "A", after(i), 5.0, volume) for i, volume in enumerate(volumes)),
    )
    expected_runs = [
        ("A", after(0), after(300), 301, 5.0, 100),
        ("A", after(601), after(1000), 400, 5.0, 250),
    ]
    assert_rows(find_stale_runs(quotes), expected_runs)
    increments = volume_increments(quotes).select(
        "response_id", "volume_increment", "fell"
    )
    assert_rows(
        increments,
        [
            (i, {0: 100, 601: 150}.get(i, 0), volume == 90)
            for i, volume in enumerate(volumes)
        ],
    )
