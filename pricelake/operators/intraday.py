"""Intraday bars and metrics, computed from the output of `filter_traded_ticks`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike
from pricelake.functions.numbers import percent_change, integer_divide
from pricelake.functions.times import HOUR, MINUTE, interval_start, add_micros, utc_date
from pricelake.operators.series import earliest, highest, latest, lowest, total
from pricelake.operators.ticks import trading_days
from pricelake.schemas import INTEGER, NUMBER, TIME, record

_BOUNDARY_TICK_SCHEMA = record(timestamp=TIME, seq=INTEGER, price=NUMBER)

# A partially aggregated bar. It keeps its first and last ticks so that it can be merged with other bars.
PARTIAL_BAR = record(
    first=_BOUNDARY_TICK_SCHEMA,
    last=_BOUNDARY_TICK_SCHEMA,
    high=NUMBER,
    low=NUMBER,
    volume=INTEGER,
    tick_count=INTEGER,
    turnover=NUMBER,
)


def partial_bars(ticks: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Aggregate ticks into one partial bar per group. `ticks` may be a streaming DataFrame."""
    tick_struct = F.struct(*_BOUNDARY_TICK_SCHEMA.names)
    return ticks.groupBy(*keys).agg(
        F.min(tick_struct).alias("first"),
        F.max(tick_struct).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("tick_count"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
    )


def merge_bars(bars: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Merge partial bars into one partial bar per group."""
    return bars.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *(F.sum(name).alias(name) for name in ("volume", "tick_count", "turnover")),
    )


def bar_columns() -> list[ColumnLike]:
    """Return the OHLCV and tick count columns of a partial bar."""
    open_price = F.col("first.price").alias("open")
    close_price = F.col("last.price").alias("close")
    return [open_price, "high", "low", close_price, "volume", "tick_count"]


def time_bars(ticks: DataFrame, minutes: Sequence[int] = (1, 5, 60)) -> DataFrame:
    """Build bars with VWAP for each interval in `minutes`. Ticks are scanned once and rolled up via one-minute bars."""
    minute_bars = partial_bars(
        ticks, "symbol", interval_start("timestamp", MINUTE).alias("bar_start")
    )
    bar_start = interval_start(
        "bar_start", F.col("minutes").cast("bigint") * MINUTE
    ).alias("bar_start")
    bars = merge_bars(
        minute_bars.withColumn("minutes", F.explode(F.lit(list(minutes)))),
        "minutes",
        "symbol",
        bar_start,
    )
    vwap = F.try_divide("turnover", "volume").alias("vwap")
    return bars.select("minutes", "symbol", "bar_start", *bar_columns(), vwap)


def volume_bars(ticks: DataFrame, shares_per_bar: int = 250_000) -> DataFrame:
    """Build bars that close each time a symbol's cumulative daily volume reaches a multiple of `shares_per_bar`."""
    with_prior_volume = trading_days(ticks).preceding(traded=total("volume")).rows
    bar_number = integer_divide(F.coalesce("traded", F.lit(0)), shares_per_bar).alias(
        "bar_number"
    )
    return partial_bars(with_prior_volume, "symbol", "date", bar_number).select(
        "symbol",
        "date",
        "bar_number",
        F.col("first.timestamp").alias("start_time"),
        F.col("last.timestamp").alias("end_time"),
        *bar_columns(),
    )


def _last_tick_per_slot(ticks: DataFrame, interval_micros: int) -> DataFrame:
    """Return the last tick in each time slot. A day has few slots, so windows over them cannot be skewed."""
    slots = partial_bars(
        ticks, "symbol", interval_start("timestamp", interval_micros).alias("slot")
    )
    return slots.select(
        "symbol",
        utc_date("slot").alias("date"),
        "slot",
        "tick_count",
        "last.price",
        "last.timestamp",
    )


def _explode_interval_starts(
    start: ColumnLike, end: ColumnLike, interval_micros: int
) -> Column:
    return F.explode(
        F.sequence(F.unix_micros(start), F.unix_micros(end), F.lit(interval_micros))
    )


def forward_fill_slots(
    ticks: DataFrame, interval_micros: int = 5 * MINUTE
) -> DataFrame:
    """Resample to fixed time slots from each day's first tick to its last, forward-filling prices in empty slots."""
    next_slot = F.lead("slot").over(
        Window.partitionBy("symbol", "date").orderBy("slot")
    )
    fill_ranges = _last_tick_per_slot(ticks, interval_micros).withColumn(
        "last_slot", F.coalesce(add_micros(next_slot, -interval_micros), "slot")
    )
    slot_start = F.timestamp_micros("start")
    return fill_ranges.withColumn(
        "start", _explode_interval_starts("slot", "last_slot", interval_micros)
    ).select(
        "symbol",
        slot_start.alias("slot_start"),
        F.when(slot_start == F.col("slot"), F.col("tick_count"))
        .otherwise(0)
        .alias("tick_count"),
        "price",
        F.col("timestamp").alias("price_time"),
    )


def realized_volatility(
    ticks: DataFrame, interval_micros: int = 5 * MINUTE
) -> DataFrame:
    """Compute each symbol's daily volatility from log returns between non-empty time slots."""
    prev_price = F.lag("price").over(
        Window.partitionBy("symbol", "date").orderBy("slot")
    )
    log_return = F.col("move")
    downside_return = F.when(log_return >= 0, 0.0).otherwise(log_return)
    return (
        _last_tick_per_slot(ticks, interval_micros)
        .withColumn("move", F.ln(F.col("price") / prev_price))
        .groupBy("symbol", "date")
        .agg(
            F.count(log_return).alias("moves"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.sqrt(F.sum(downside_return * downside_return)).alias(
                "downside_volatility"
            ),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def running_day_metrics(ticks: DataFrame) -> DataFrame:
    """Return each tick with the day's open and the running high, low, volume and VWAP."""
    running_metrics = trading_days(ticks).running(
        day_open=earliest("price"),
        running_high=highest("price"),
        running_low=lowest("price"),
        running_volume=total("volume"),
        turnover=total(F.col("price") * F.col("volume")),
    )
    return running_metrics.rows.select(
        *(
            "seq",
            "symbol",
            "timestamp",
            "price",
            "day_open",
            "running_high",
            "running_low",
            "running_volume",
        ),
        F.try_divide("turnover", "running_volume").alias("running_vwap"),
        percent_change("price", "day_open").alias("change_percent"),
    )


def time_weighted_price(ticks: DataFrame) -> DataFrame:
    """Compute hourly TWAP per symbol, weighting each price by the time until the next tick of the same day."""
    price_intervals = (
        trading_days(ticks)
        .preceding(since=latest("timestamp"), standing=latest("price"))
        .rows
    )
    hour_starts = _explode_interval_starts(
        interval_start("since", HOUR), add_micros("timestamp", -1), HOUR
    )
    hour = F.col("hour")
    overlap_micros = F.least(F.unix_micros("timestamp"), hour + HOUR) - F.greatest(
        F.unix_micros("since"), hour
    )
    return (
        price_intervals.filter(F.col("since") < F.col("timestamp"))
        .withColumn("hour", hour_starts)
        .groupBy("symbol", F.timestamp_micros(hour).alias("hour_start"))
        .agg(
            F.sum(overlap_micros).alias("covered_micros"),
            (F.sum(F.col("standing") * overlap_micros) / F.sum(overlap_micros)).alias(
                "twap"
            ),
        )
    )


def signed_volume_imbalance(ticks: DataFrame) -> DataFrame:
    """Compute hourly buy/sell imbalance using the tick rule: sign each tick by the day's most recent price change."""
    direction = F.nullif(F.signum(F.col("price") - F.col("previous")), F.lit(0.0))
    signed_ticks = (
        trading_days(ticks)
        .preceding(previous=latest("price"))
        .running(side=latest(direction))
        .rows
    )
    side = F.col("side")
    side_conditions = {
        "buy_volume": side > 0,
        "sell_volume": side < 0,
        "unsigned_volume": side.isNull(),
    }
    hourly_volumes = signed_ticks.groupBy(
        "symbol", interval_start("timestamp", HOUR).alias("hour_start")
    ).agg(
        *(
            F.sum(F.when(condition, F.col("volume")).otherwise(0)).alias(name)
            for name, condition in side_conditions.items()
        )
    )
    buy_volume = F.col("buy_volume")
    sell_volume = F.col("sell_volume")
    return hourly_volumes.withColumn(
        "imbalance", F.try_divide(buy_volume - sell_volume, buy_volume + sell_volume)
    )
