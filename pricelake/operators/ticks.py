"""Tick-to-tick price changes and the common schema of the two tick feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numbers import (
    non_negative_or_zero,
    price_change_columns,
    finite_or_null,
    is_positive,
)
from pricelake.functions.times import utc_date
from pricelake.operators.messages import coalesce_volume_columns
from pricelake.operators.series import Series, highest, latest
from pricelake.schemas import INTEGER, NUMBER, TEXT, TICK, TIME, record

TIME_ORDER = ("timestamp", "seq")

LATEST_TICK = record(symbol=TEXT, timestamp=TIME, seq=INTEGER, price=NUMBER)


def filter_traded_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite positive price, replacing null or negative volume with zero."""
    return ticks.filter(is_positive("price")).withColumn(
        "volume", non_negative_or_zero("volume")
    )


def trading_days(ticks: DataFrame) -> Series:
    """Return `ticks` as a series partitioned by symbol and UTC `date`, ordered by event time."""
    return Series.of(
        ticks.withColumn("date", utc_date("timestamp")), ["symbol", "date"], TIME_ORDER
    )


def _prepend_seed_prices(ticks: DataFrame, seed_prices: DataFrame | None) -> DataFrame:
    """Prepend each symbol's seed price as a row with a null `seq`, which avoids a join."""
    return (
        ticks
        if seed_prices is None
        else ticks.unionByName(seed_prices, allowMissingColumns=True)
    )


def _with_changes(series: Series, previous_price: Column) -> DataFrame:
    ticks = series.rows.filter(F.col("seq").isNotNull()).withColumn(
        "previous", previous_price
    )
    return ticks.withColumns(price_change_columns("price", "previous")).select(
        "seq", *TICK.names
    )


def initial_prices(watchlist: DataFrame) -> DataFrame:
    """Return the baseline `price` for the first tick of each watchlist symbol."""
    return watchlist.select("symbol", F.col("initial_price").alias("price"))


def tick_change(ticks: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Compute each stored tick's change from the previous finite price in event-time order.

    A symbol's first price is compared with its `initial_price` on the watchlist, if it has one.
    """
    seeded_ticks = _prepend_seed_prices(
        ticks, None if watchlist is None else initial_prices(watchlist)
    )
    series = Series.of(
        seeded_ticks.withColumn("price", finite_or_null("price")),
        ["symbol"],
        TIME_ORDER,
    )
    return _with_changes(
        series.preceding(earlier_price=latest("price")), F.col("earlier_price")
    )


def get_latest_ticks(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each symbol's latest tick with a finite price, plus `extra_aggs`. Reapply to merge partial results."""
    latest_tick = F.max(
        F.when(finite_or_null("price").isNotNull(), F.struct(*TIME_ORDER, "price"))
    ).alias("tick")
    return (
        ticks.groupBy("symbol")
        .agg(latest_tick, *extra_aggs)
        .select("*", "tick.*")
        .drop("tick")
    )


def live_tick_change(
    ticks: DataFrame,
    state: DataFrame,
    watchlist: DataFrame | None = None,
    max_rows_per_symbol: int | None = None,
) -> DataFrame:
    """Compute price changes in arrival order, relative to the latest price seen so far.

    `state` is the result of `get_latest_ticks` over everything that arrived before `ticks`. An
    out-of-order tick gets null changes and does not update the latest price.
    """
    if watchlist is not None:
        state = get_latest_ticks(_prepend_seed_prices(state, initial_prices(watchlist)))
    series = Series.of(
        _prepend_seed_prices(ticks, state.drop("seq")),
        ["symbol"],
        ["seq"],
        max_rows_per_symbol,
    )
    with_latest = series.preceding(newest=highest(F.struct(*TIME_ORDER, "price")))
    is_late = F.col("timestamp") < F.col("newest.timestamp")
    return _with_changes(
        with_latest, F.when(is_late, None).otherwise(F.col("newest.price"))
    )


def union_tick_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the feeds into the common tick schema, normalizing the volume column name."""
    return reduce(
        DataFrame.unionByName,
        (coalesce_volume_columns(feed).select(*TICK.names) for feed in feeds),
    )
