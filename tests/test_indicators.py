"""Test recursive indicators against reference implementations that process each symbol's bars sequentially."""

from itertools import accumulate

from pricelake.operators import indicators, returns
from tests.support import assert_rows, make_daily_bars, day, collect_symbol_histories


def compute_ema(values, span):
    return list(
        accumulate(
            values, lambda average, value: average + 2 / (span + 1) * (value - average)
        )
    )


def test_macd_lines(market):
    def generate_expected_rows():
        for symbol, bars in collect_symbol_histories(market).items():
            fast_ema, slow_ema = compute_ema(bars.close, 12), compute_ema(
                bars.close, 26
            )
            macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
            yield from (
                (symbol, *row)
                for row in zip(
                    bars.index,
                    bars.close,
                    fast_ema,
                    slow_ema,
                    macd,
                    compute_ema(macd, 9),
                )
            )

    assert_rows(indicators.macd_lines(market), generate_expected_rows())


def compute_wilder_average(values):
    if len(values) < 14:
        return [None] * 14
    smoothed = accumulate(
        values[14:],
        lambda average, value: (13 * average + value) / 14,
        initial=sum(values[:14]) / 14,
    )
    return [None] * 14 + list(smoothed)


def test_wilder_rsi_atr(market):
    def generate_expected_rows():
        for symbol, bars in collect_symbol_histories(market).items():
            daily_prices = list(
                zip(bars.close, bars.close[1:], bars.high[1:], bars.low[1:])
            )
            avg_gains = compute_wilder_average(
                [max(close - prev_close, 0) for prev_close, close, *_ in daily_prices]
            )
            avg_losses = compute_wilder_average(
                [max(prev_close - close, 0) for prev_close, close, *_ in daily_prices]
            )
            valid_prices = (
                [price for price in prices if price > 0] for prices in daily_prices
            )
            atr_values = compute_wilder_average(
                [max(prices) - min(prices) for prices in valid_prices]
            )
            for date, gain, loss, atr in zip(
                bars.index, avg_gains, avg_losses, atr_values
            ):
                rsi = (
                    None
                    if gain is None
                    else 100 * gain / (gain + loss) if gain + loss else 50.0
                )
                yield symbol, date, rsi, atr

    assert_rows(indicators.wilder_rsi_atr(market), generate_expected_rows())


def test_breakout_trades(market):
    def generate_expected_rows():
        for symbol, bars in collect_symbol_histories(market).items():
            closes = list(bars.close)
            entry = None
            peak_close = 0
            for i, (date, close) in enumerate(bars.close.items()):
                if entry:
                    peak_close = max(peak_close, close)
                    if close <= 0.9 * peak_close:
                        yield symbol, *entry, date, close, False, close / entry[1] - 1
                        entry = None
                elif i >= 20 and close > max(closes[i - 20 : i]):
                    entry, peak_close = (date, close), close
            if entry:
                yield symbol, *entry, None, closes[-1], True, closes[-1] / entry[1] - 1

    assert_rows(indicators.breakout_trades(market), generate_expected_rows())


def test_no_breakout_produces_no_trades(spark):
    assert_rows(
        indicators.breakout_trades(make_daily_bars(spark, {"flat": [1.0] * 30})), []
    )


def test_lookback_window_spans_exact_number_of_days(spark):
    closes = [9.0, 1.0, 5.0, 5.0, 6.0, 2.0, 6.0]
    highs_lows_df = indicators.year_highs_lows(
        make_daily_bars(spark, {"A": closes}), days=3
    )
    expected = [
        (0, 9.0, False),
        (0, 1.0, False),
        (0, 1.0, False),
        (0, 1.0, False),
        (4, 1.0, True),
        (4, 2.0, False),
    ]
    expected.append((6, 2.0, False))
    expected_rows = [
        (day(offset), day(high_day), low, is_new_high)
        for offset, (high_day, low, is_new_high) in enumerate(expected)
    ]
    assert_rows(
        highs_lows_df.select("date", "year_high_date", "year_low", "new_high"),
        expected_rows,
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    bars = make_daily_bars(
        spark, {"twice": [10, 10, 5, 5, 10, 6, 5, 7, 8], "rising": [1, 2, 2]}
    )
    expected = [
        ("twice", 0.5, day(1), day(2), day(4), 4),
        ("rising", 0.0, None, None, None, 0),
    ]
    assert_rows(returns.max_drawdown(bars), expected)
