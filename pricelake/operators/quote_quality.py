"""Data quality checks for vendor quotes: stale values, decreasing volume and mismatches with the price feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numbers import (
    non_negative_or_zero,
    is_positive,
    percent_change,
)
from pricelake.functions.times import MINUTE, micros_between, utc_date
from pricelake.operators.series import Series, highest, latest, total
from pricelake.operators.ticks import TIME_ORDER
from pricelake.workspace import checkpoint_eagerly


def _daily_quote_series(quotes: DataFrame) -> Series:
    parsed = checkpoint_eagerly(quotes).withColumn("date", utc_date("fetched_at"))
    return Series.of(parsed, ["symbol", "date"], ["fetched_at", "response_id"])


def find_stale_runs(
    quotes: DataFrame, min_duration_micros: int = 5 * MINUTE
) -> DataFrame:
    """Find runs of unchanged price and volume lasting at least `min_duration_micros`.

    Expects the output of `filter_priced_quotes`.
    """
    quote = F.struct("price", "volume")
    with_run_id = (
        _daily_quote_series(quotes)
        .preceding(previous=latest(quote))
        .running(run=total((~quote.eqNullSafe(F.col("previous"))).cast("int")))
    )
    runs = with_run_id.rows.groupBy("symbol", "date", "run", "price", "volume").agg(
        F.min("fetched_at").alias("run_start"),
        F.max("fetched_at").alias("run_end"),
        F.count("*").alias("quotes"),
    )
    stale_runs = runs.filter(
        micros_between("run_start", "run_end") >= min_duration_micros
    )
    return stale_runs.select(
        "symbol", "run_start", "run_end", "quotes", "price", "volume"
    )


def volume_increments(quotes: DataFrame) -> DataFrame:
    """Compute each quote's increase over the highest cumulative volume quoted earlier that day.

    Expects the output of `filter_priced_quotes`.
    """
    volume = F.col("volume")
    previous_max = non_negative_or_zero("top")
    return (
        _daily_quote_series(quotes)
        .preceding(top=highest("volume"))
        .rows.select(
            "response_id",
            "symbol",
            "fetched_at",
            volume.alias("day_volume"),
            (F.greatest(volume, previous_max) - previous_max).alias("volume_increment"),
            (volume < previous_max).alias("fell"),
        )
    )


def quotes_asof_ticks(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each quote from `filter_priced_quotes` to its symbol's latest tick at or before the quote time.

    Both feeds are unioned into one timeline and the latest tick is forward-filled, which avoids a range join.
    """
    tick_events = ticks.filter(is_positive("price")).select(
        "symbol",
        "timestamp",
        F.lit(False).alias("is_quote"),
        "seq",
        F.struct(*TIME_ORDER, "price").alias("tick"),
    )
    quote_events = checkpoint_eagerly(
        quotes.selectExpr(
            "symbol",
            "fetched_at AS timestamp",
            "true AS is_quote",
            "response_id AS seq",
            "price",
        )
    )
    timeline = tick_events.unionByName(quote_events, allowMissingColumns=True)
    filled = (
        Series.of(timeline, ["symbol"], ["timestamp", "is_quote", "seq"])
        .running(last=latest("tick"))
        .rows
    )
    return filled.filter("is_quote").select(
        F.col("seq").alias("response_id"),
        "symbol",
        F.col("timestamp").alias("fetched_at"),
        F.col("price").alias("quote_price"),
        F.col("last.seq").alias("tick_seq"),
        F.col("last.price").alias("tick_price"),
        micros_between("last.timestamp", "timestamp").alias("age_micros"),
        percent_change("price", "last.price").alias("gap_percent"),
    )
