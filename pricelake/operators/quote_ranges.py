"""Compute the tick price range over the minute before each quote, without a range join of quotes and ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.functions.times import MINUTE, interval_start
from pricelake.operators.series import Series, highest, lowest, total
from pricelake.schemas import INTEGER, NUMBER, TEXT, TIME, record
from pricelake.workspace import checkpoint_eagerly

LOOKBACK = MINUTE

_QUOTE = record(response_id=INTEGER, symbol=TEXT, fetched_at=TIME, quote_price=NUMBER)
RANGED_QUOTE = record(_QUOTE, tick_count=INTEGER, tick_low=NUMBER, tick_high=NUMBER)


def init_tick_ranges(quotes: DataFrame) -> DataFrame:
    """Initialize an empty tick range for each quote. Expects a `quote_price` column."""
    null_price = F.lit(None).cast("double")
    empty_range = {
        "tick_count": F.lit(0).cast("bigint"),
        "tick_low": null_price,
        "tick_high": null_price,
    }
    return quotes.select(*_QUOTE.names).withColumns(empty_range)


def update_tick_ranges(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Update each quote's tick range with the `ticks` in its one-minute lookback window.

    The window covers the start of the quote's clock minute and the end of the previous one. Both feeds
    are therefore placed on two timelines per symbol and clock minute, one ascending and one
    descending, so that the running aggregates at each quote cover exactly the ticks in its window.
    """
    timelines = _build_timelines(
        checkpoint_eagerly(_build_timeline_points(quotes, ticks))
    )
    cumulative = Series.of(
        timelines,
        ["symbol", "minute", "backwards"],
        ["offset", "goes_last", "response_id"],
    ).running(
        tick_count=total("ticks"), tick_low=lowest("low"), tick_high=highest("high")
    )
    partial_ranges = cumulative.rows.filter("is_quote").select(
        "response_id", "tick_count", "tick_low", "tick_high"
    )
    return (
        quotes.unionByName(partial_ranges, allowMissingColumns=True)
        .groupBy("response_id")
        .agg(
            *(F.max(name).alias(name) for name in _QUOTE.names[1:]),
            F.sum("tick_count").alias("tick_count"),
            F.min("tick_low").alias("tick_low"),
            F.max("tick_high").alias("tick_high"),
        )
    )


def _minute() -> Column:
    return F.unix_micros(interval_start("timestamp", LOOKBACK))


def _build_timeline_points(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union quotes with ticks aggregated by symbol and timestamp, limited to each quote's minute and the one before."""
    quote_points = quotes.selectExpr(
        "symbol", "fetched_at AS timestamp", "true AS is_quote", "response_id"
    )
    minutes = quote_points.select(
        "symbol", F.explode(F.array(_minute(), _minute() - LOOKBACK)).alias("minute")
    )
    tick_stats = ticks.groupBy("symbol", "timestamp").agg(
        F.count("*").alias("ticks"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    matched = join_group_values(
        tick_stats.withColumn("minute", _minute()),
        minutes.distinct(),
        minutes.columns,
        "semi",
    )
    tick_points = matched.drop("minute").withColumn("is_quote", F.lit(False))
    return tick_points.unionByName(quote_points, allowMissingColumns=True)


def _build_timelines(points: DataFrame) -> DataFrame:
    backwards = F.col("backwards")
    is_quote = F.col("is_quote")
    offset = F.unix_micros("timestamp") - _minute()
    return points.withColumn("backwards", F.explode(F.lit([False, True]))).withColumns(
        {
            "minute": F.when(backwards & ~is_quote, _minute() + LOOKBACK).otherwise(
                _minute()
            ),
            "offset": F.when(backwards, -offset).otherwise(offset),
            # Break ties to include ticks at the quote time and exclude those exactly one minute earlier.
            "goes_last": is_quote != backwards,
        }
    )


def with_range_status(quotes: DataFrame) -> DataFrame:
    """Add a `status` column: whether the quote price is `inside` or `outside` its tick range, or has `no_ticks`."""
    in_range = F.col("quote_price").between(F.col("tick_low"), F.col("tick_high"))
    status = (
        F.when(F.col("tick_count") == 0, "no_ticks")
        .when(in_range, "inside")
        .otherwise("outside")
    )
    return quotes.withColumn("status", status)
