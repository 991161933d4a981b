"""Analytics on stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import intraday, move_events, sketches
from pricelake.plans.inputs import create_scratch_lake, ticks
from pricelake.sources.datasets import materialize
from pricelake.sources.tables import read_table


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute and hourly bars with their volume-weighted average price (VWAP)."""
    return intraday.time_bars(ticks(spark, data_dir))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to five-minute intervals, forward-filling intervals without ticks."""
    return intraday.forward_fill_slots(ticks(spark, data_dir))


def running_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day's open and running high, low, volume and VWAP to each tick."""
    return intraday.running_day_metrics(ticks(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly time-weighted average price (TWAP)."""
    return intraday.time_weighted_price(ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns."""
    return intraday.realized_volatility(ticks(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into volume bars of about 250,000 shares each."""
    return intraday.volume_bars(ticks(spark, data_dir))


def signed_volume_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly buy/sell volume imbalance, signing each tick by the last price change (tick rule)."""
    return intraday.signed_volume_imbalance(ticks(spark, data_dir))


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to ticks that moved 0.5% from the last retained tick, for charts and event studies."""
    return move_events.price_move_events(ticks(spark, data_dir))


def approx_tick_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of price and tick size per symbol and day."""
    return sketches.tick_quantiles(read_table(spark, data_dir, "price_ticks"))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly sketches and use them to estimate distinct symbols and ticks per hour, day and overall."""
    hourly_sketches = sketches.hourly_activity_sketches(
        read_table(spark, data_dir, "price_ticks")
    )
    return sketches.activity_by_period(
        materialize(
            hourly_sketches, create_scratch_lake(spark).curated("hourly_activity")
        )
    )
