"""Technical indicators and screens over `closed_bars`. Window sizes are bounded by the number of dates."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import positive_or_null
from pricelake.operators.histories import HistoryBatch, collect_histories, map_histories
from pricelake.operators.returns import (
    TRADING_DAYS_PER_YEAR,
    bar_number,
    symbol_date_window,
    preceding_window,
    trailing_window,
    with_returns,
)


def moving_average_crossovers(
    bars: DataFrame, short_period: int = 20, long_period: int = 50
) -> DataFrame:
    """Find the days when the short moving average of the close crosses the long one, rather than just touching it."""
    averages = bars.withColumns(
        {
            "short_average": F.avg("close").over(trailing_window(short_period)),
            "long_average": F.when(
                bar_number() >= long_period,
                F.avg("close").over(trailing_window(long_period)),
            ),
        }
    )
    spread = F.col("short_average") - F.col("long_average")
    tolerance = 1e-9 * F.col("long_average")
    with_direction = averages.withColumn(
        "direction", F.when(spread > tolerance, "up").when(-spread > tolerance, "down")
    )
    with_prev_direction = with_direction.dropna(subset="direction").withColumn(
        "before", F.lag("direction").over(symbol_date_window())
    )
    return with_prev_direction.filter(F.col("direction") != F.col("before")).select(
        "symbol", "date", "direction", "close", "short_average", "long_average"
    )


def rolling_bands(bars: DataFrame, period: int = 20, num_std: float = 2.0) -> DataFrame:
    """Compute Bollinger bands on the close and annualised return volatility over the last `period` bars."""
    window = trailing_window(period)
    middle_band = F.when(bar_number() >= period, F.avg("close").over(window))
    band_offset = num_std * F.stddev_pop("close").over(window)
    volatility = F.stddev_samp("daily_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return with_returns(bars).select(
        *("symbol", "date", "close"),
        middle_band.alias("middle"),
        (middle_band + band_offset).alias("upper_band"),
        (middle_band - band_offset).alias("lower_band"),
        F.when(bar_number() > period, volatility).alias("volatility"),
    )


def year_highs_lows(bars: DataFrame, days: int = 364) -> DataFrame:
    """Compute the highest and lowest close over each bar and the preceding `days`, flagging new highs and lows.

    Spark recomputes a sliding frame for every row, so dates are bucketed into blocks of `days` instead. A
    lookback is then a prefix of the current block plus a suffix of the previous block, both of which are
    running aggregates. Each bar is replicated into the next block to provide that suffix.
    """
    epoch_day = F.unix_date("date")
    close = F.col("close")
    is_original = F.col("lent") == 0
    replicated = bars.withColumn("lent", F.explode(F.lit([0, 1]))).withColumns(
        {
            "block": F.floor(epoch_day / days) + F.col("lent"),
            "offset": F.pmod(epoch_day, F.lit(days)),
        }
    )
    block_window = Window.partitionBy("symbol", "block")
    prefix_window = block_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("offset"), F.desc("lent")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = ((is_original, prefix_window), (~is_original, suffix_window))
    close_with_date = F.struct(close, "date")
    with_prior_extremes = replicated.withColumns(
        {
            "top": F.greatest(
                *(
                    F.max(F.when(in_segment, close_with_date)).over(window)
                    for in_segment, window in segments
                )
            ),
            "bottom": F.least(
                *(
                    F.min(F.when(in_segment, close)).over(window)
                    for in_segment, window in segments
                )
            ),
        }
    )
    year_high = F.greatest("top", close_with_date)
    return with_prior_extremes.filter(is_original).select(
        *("symbol", "date", "close"),
        year_high["close"].alias("year_high"),
        F.least("bottom", close).alias("year_low"),
        year_high["date"].alias("year_high_date"),
        F.coalesce(close > F.col("top.close"), F.lit(False)).alias("new_high"),
        F.coalesce(close < F.col("bottom"), F.lit(False)).alias("new_low"),
    )


def volume_spikes(bars: DataFrame, period: int = 20, factor: float = 3.0) -> DataFrame:
    """Return bars whose volume is at least `factor` times the median of the previous `period` bars."""
    volume = F.col("volume")
    median_volume = F.col("usual_volume")
    prev_volumes = F.array(
        *(
            F.lag(volume, offset).over(symbol_date_window())
            for offset in range(1, period + 1)
        )
    )
    with_prev_volumes = bars.filter(volume >= 0).withColumn(
        "earlier", F.when(bar_number() > period, prev_volumes)
    )
    # The minimum is a lower bound on the median, so filtering on it first skips the sort for many rows.
    candidates = with_prev_volumes.filter(
        volume >= factor * F.array_min("earlier")
    ).withColumn("earlier", F.sort_array("earlier"))
    middle_values = (
        F.col("earlier")[index].cast("double")
        for index in ((period - 1) // 2, period // 2)
    )
    spikes = candidates.withColumn("usual_volume", sum(middle_values) / 2).filter(
        (median_volume > 0) & (volume >= factor * median_volume)
    )
    return spikes.select(
        "symbol",
        "date",
        "close",
        volume,
        median_volume,
        (volume / median_volume).alias("volume_ratio"),
    )


def _exponential_moving_average(
    batch: HistoryBatch, values: np.ndarray, alpha: float, start: int = 0
) -> np.ndarray:
    """Compute each symbol's EMA, seeded with the value at position `start`. Earlier positions are NaN."""
    ema = np.full(len(values), np.nan)
    seed_idx = batch.starts[batch.lengths > start] + start
    ema[seed_idx] = values[seed_idx]
    for _, bar_idx in batch.steps(start + 1):
        prev_ema = ema[bar_idx - 1]
        ema[bar_idx] = prev_ema + alpha * (values[bar_idx] - prev_ema)
    return ema


def macd_lines(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line over each symbol's full history."""

    def compute_macd(batch: HistoryBatch) -> pa.RecordBatch:
        close = batch["close"]
        emas = {
            f"ema_{span}": _exponential_moving_average(batch, close, 2 / (span + 1))
            for span in (fast, slow)
        }
        macd = emas[f"ema_{fast}"] - emas[f"ema_{slow}"]
        return batch.per_bar(
            close=close,
            **emas,
            macd=macd,
            signal_line=_exponential_moving_average(batch, macd, 2 / (signal + 1)),
        )

    metric_cols = ("close", f"ema_{fast}", f"ema_{slow}", "macd", "signal_line")
    schema = "symbol string, date date, " + ", ".join(
        f"{name} double" for name in metric_cols
    )
    return map_histories(collect_histories(bars, "close"), compute_macd, schema)


def wilder_rsi_atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range; null until `period` changes are available."""
    close = F.col("close")
    prices = (positive_or_null("high"), positive_or_null("low"), close)
    with_range = bars.withColumns(
        {"top": F.greatest(*prices), "bottom": F.least(*prices)}
    )

    def compute_rsi_atr(batch: HistoryBatch) -> pa.RecordBatch:
        def smooth(values: np.ndarray) -> np.ndarray:
            seed_idx = batch.starts[batch.lengths > period] + period
            values[seed_idx] = values[seed_idx[:, None] - np.arange(period)].mean(
                axis=1
            )
            return _exponential_moving_average(batch, values, 1 / period, period)

        # The first element of each history gets another symbol's close here, but `smooth` never reads it.
        prev_close = np.roll(batch["close"], 1)
        change = batch["close"] - prev_close
        avg_gain = smooth(np.maximum(change, 0))
        avg_loss = smooth(np.maximum(-change, 0))
        rsi = np.divide(
            100 * avg_gain,
            avg_gain + avg_loss,
            out=np.full(len(change), 50.0),
            where=avg_gain + avg_loss != 0,
        )
        true_range = np.maximum(batch["top"], prev_close) - np.minimum(
            batch["bottom"], prev_close
        )
        return batch.per_bar(rsi=rsi, atr=smooth(true_range))

    histories = collect_histories(with_range, "close", "top", "bottom")
    return map_histories(
        histories, compute_rsi_atr, "symbol string, date date, rsi double, atr double"
    )


def breakout_trades(
    bars: DataFrame, period: int = 20, stop_ratio: float = 0.9
) -> DataFrame:
    """Backtest entries above the previous `period` closes, with a trailing stop at `stop_ratio` times the peak close."""
    is_breakout = (bar_number() > period) & (
        F.col("close") > F.max("close").over(preceding_window(period))
    )

    def simulate_trades(batch: HistoryBatch) -> pa.RecordBatch:
        close = batch["close"]
        breakout = batch["is_breakout"]
        dates = batch["date"]
        # Track the entry bar of each symbol's open position (-1 if none) and the exit bar of each entry.
        open_entry_idx = np.full(len(batch), -1)
        peak_close = np.zeros(len(batch))
        is_entry = np.zeros(len(close), bool)
        exit_by_entry = np.full(len(close), -1)
        for symbol_idx, bar_idx in batch.steps(period):
            in_position = open_entry_idx[symbol_idx] >= 0
            peak_close[symbol_idx] = np.where(
                in_position,
                np.maximum(peak_close[symbol_idx], close[bar_idx]),
                close[bar_idx],
            )
            should_exit = in_position & (
                close[bar_idx] <= stop_ratio * peak_close[symbol_idx]
            )
            should_enter = ~in_position & breakout[bar_idx]
            exit_by_entry[open_entry_idx[symbol_idx[should_exit]]] = bar_idx[
                should_exit
            ]
            is_entry[bar_idx[should_enter]] = True
            (
                open_entry_idx[symbol_idx[should_exit]],
                open_entry_idx[symbol_idx[should_enter]],
            ) = (-1, bar_idx[should_enter])

        entry_idx = np.flatnonzero(is_entry)
        trade_symbol_idx = batch.owners[entry_idx]
        is_open = exit_by_entry[entry_idx] < 0
        exit_idx = np.where(
            is_open,
            (batch.starts + batch.lengths - 1)[trade_symbol_idx],
            exit_by_entry[entry_idx],
        )
        return pa.record_batch(
            {
                "symbol": batch.symbols.take(trade_symbol_idx),
                "entry_date": dates[entry_idx],
                "entry_price": close[entry_idx],
                "exit_date": pa.array(dates[exit_idx], mask=is_open),
                "exit_price": close[exit_idx],
                "is_open": is_open,
            }
        )

    schema = "symbol string, entry_date date, entry_price double, exit_date date, exit_price double, is_open boolean"
    histories = collect_histories(
        bars.withColumn("is_breakout", is_breakout), "close", "is_breakout"
    )
    return map_histories(histories, simulate_trades, schema).withColumn(
        "trade_return", F.expr("exit_price / entry_price - 1")
    )
