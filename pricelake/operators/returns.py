"""Per-symbol return and risk metrics. All take `closed_bars`, so window partitions hold at most one row per date."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike
from pricelake.functions.numbers import percent_change, positive_or_null

TRADING_DAYS_PER_YEAR = 252


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window over a symbol's bars up to and including the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_history_window() -> WindowSpec:
    """Return a window over all of a symbol's bars. It shares its sort with the other windows in this module."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def trailing_window(size: int) -> WindowSpec:
    """Return a window over the last `size` bars, including the current row."""
    return symbol_date_window().rowsBetween(1 - size, Window.currentRow)


def preceding_window(size: int) -> WindowSpec:
    """Return a window over the previous `size` bars, excluding the current row."""
    return symbol_date_window().rowsBetween(-size, -1)


def bar_number() -> Column:
    """Return each bar's 1-based row number within its symbol's history."""
    return F.row_number().over(symbol_date_window())


def is_non_constant(value: ColumnLike) -> Column:
    """Check whether a group's values differ. Uses min and max because rounding can make a variance nonzero."""
    return F.min(value) < F.max(value)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `daily_return`, the unadjusted close-to-close simple return. It is null on a symbol's first bar."""
    return bars.withColumn(
        "daily_return", F.col("close") / F.lag("close").over(symbol_date_window()) - 1
    )


def select_returns(bars: DataFrame) -> DataFrame:
    """Select symbol, date and `daily_return` for bars with a non-null return."""
    return (
        with_returns(bars)
        .filter(F.col("daily_return").isNotNull())
        .select("symbol", "date", "daily_return")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's overnight gap, price return, total return (with `dividends`) and cumulative growth factor."""
    prev_close = F.col("previous_close")
    gain = F.col("close") - prev_close
    returns = bars.withColumn(
        "previous_close", F.lag("close").over(symbol_date_window())
    ).select(
        *("symbol", "date", "close", "previous_close"),
        (gain / prev_close).alias("price_return"),
        ((positive_or_null("open") - prev_close) / prev_close).alias("overnight_gap"),
        (
            (gain + F.coalesce(positive_or_null("dividends"), F.lit(0.0))) / prev_close
        ).alias("total_return"),
    )
    return returns.withColumn(
        "growth",
        F.product(1 + F.coalesce("total_return", F.lit(0.0))).over(cumulative_window()),
    )


def period_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Resample daily bars to calendar periods. Weeks start on Monday."""
    starts = (
        F.struct(
            F.lit(unit).alias("period"), F.trunc("date", unit).alias("period_start")
        )
        for unit in periods
    )
    resampled = (
        bars.select("*", F.inline(F.array(*starts)))
        .groupBy("period", "symbol", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )
    return resampled.withColumn("change_percent", percent_change("close", "open"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's max drawdown, its peak, trough and recovery dates, and the longest underwater period."""
    peaks = bars.withColumn("peak", F.max("close").over(cumulative_window()))
    peak_date = F.max(F.when(F.col("close") == F.col("peak"), F.col("date"))).over(
        cumulative_window()
    )
    drawdowns = peaks.withColumns(
        {"drawdown": 1 - F.col("close") / F.col("peak"), "peak_date": peak_date}
    )
    # A drawdown episode runs from one close at the running peak to the next, which marks its recovery.
    episodes = (
        drawdowns.groupBy("symbol", "peak_date")
        .agg(
            F.max("drawdown").alias("depth"),
            F.min_by("date", F.struct(-F.col("drawdown"), "date")).alias("trough_date"),
            F.count_if(F.col("drawdown") > 0).alias("underwater"),
        )
        .withColumn(
            "recovery_date",
            F.lead("peak_date").over(Window.partitionBy("symbol").orderBy("peak_date")),
        )
    )
    depth_sort_key = F.when(F.col("depth") > 0, F.struct(-F.col("depth"), "peak_date"))
    return episodes.groupBy("symbol").agg(
        F.max("depth").alias("max_drawdown"),
        *(
            F.min_by(name, depth_sort_key).alias(name)
            for name in ("peak_date", "trough_date", "recovery_date")
        ),
        F.max("underwater").alias("longest_underwater"),
    )


def risk_summary(
    bars: DataFrame, min_returns: int = 20, tail_divisor: int = 20
) -> DataFrame:
    """Compute annualised return, volatility and Sharpe ratio, plus historical VaR and expected shortfall.

    The tail metrics use the worst `1 / tail_divisor` of each symbol's daily returns.
    """
    ret = F.col("daily_return")
    by_return = Window.partitionBy("symbol").orderBy(ret)
    count = F.count("*").over(
        by_return.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    in_tail = (F.row_number().over(by_return) - 1) * tail_divisor < count
    volatility = F.when(is_non_constant(ret), F.stddev_samp(ret)).otherwise(
        0.0
    ) * math.sqrt(TRADING_DAYS_PER_YEAR)
    annual_return = F.avg(ret) * TRADING_DAYS_PER_YEAR
    return (
        select_returns(bars)
        .withColumn("tail_loss", F.when(in_tail, 0.0 - ret))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            annual_return.alias("annual_return"),
            volatility.alias("annual_volatility"),
            F.try_divide(annual_return, volatility).alias("sharpe"),
            F.min("tail_loss").alias("value_at_risk"),
            F.greatest(F.avg("tail_loss"), F.min("tail_loss")).alias(
                "expected_shortfall"
            ),
        )
        .filter(F.col("observations") >= min_returns)
    )
