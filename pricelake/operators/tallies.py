"""Ingestion metrics: success and failure counts, watchlist coverage and dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.times import HOUR, hour_partition_columns, interval_start
from pricelake.operators.messages import BAR_ROUTING, decode_bars, decode_messages
from pricelake.operators.quotes import parse_quotes
from pricelake.schemas import MESSAGE, NUMBER, record


def outcome_counts() -> list[Column]:
    """Return aggregates that count rows with a null `reason` as `successful` and the rest as `failed`."""
    return [
        F.count_if(F.col("reason").isNull()).alias("successful"),
        F.count("reason").alias("failed"),
    ]


def count_bar_outcomes(bar_messages: DataFrame) -> DataFrame:
    """Count successful and failed bar messages per key. Undecodable keys are grouped under an empty symbol."""
    symbol = F.coalesce("message_key", F.lit("")).alias("symbol")
    return decode_bars(bar_messages, BAR_ROUTING).groupBy(symbol).agg(*outcome_counts())


def cycle_tally(payloads: DataFrame, interval: str = "60 seconds") -> DataFrame:
    """Count successful and failed quote responses per polling interval. `payloads` may be a streaming DataFrame."""
    counts = (
        parse_quotes(payloads)
        .groupBy(F.window("fetched_at", interval))
        .agg(*outcome_counts())
    )
    return counts.select(
        F.col("window.start").alias("cycle_start"), "successful", "failed"
    )


def watchlist_coverage(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return every watchlist symbol with its number of `records` in `bars` and a `has_data` flag."""
    counts = bars.groupBy("symbol").agg(F.count("*").alias("records"))
    coverage = (
        watchlist.select("symbol").join(counts, "symbol", "left").fillna(0, ["records"])
    )
    return coverage.withColumn("has_data", F.col("records") > 0)


def symbol_coverage(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report whether bars arrived for each batch date and watchlist symbol, with daily totals."""
    counts = (
        bars.filter(F.col("batch_date").isNotNull())
        .groupBy("batch_date", "symbol")
        .count()
    )
    # The set has at most one entry per calendar day, so it is small enough to attach to every watchlist row.
    dates = counts.agg(F.collect_set("batch_date")).scalar()
    expected = watchlist.select("symbol", dates.alias("runs")).select(
        "symbol", F.explode("runs").alias("batch_date")
    )
    coverage = expected.join(counts, ["batch_date", "symbol"], "left").select(
        "batch_date",
        "symbol",
        F.coalesce("count", F.lit(0)).alias("bar_rows"),
        F.col("count").isNotNull().alias("has_data"),
    )
    totals = coverage.groupBy("batch_date").agg(
        F.count_if("has_data").alias("successful_symbols"),
        F.count_if(~F.col("has_data")).alias("failed_symbols"),
    )
    return coverage.join(F.broadcast(totals), "batch_date")


def find_misspelt_symbols(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find unwatched symbols that differ from a `watched_symbol` only by case or padding, with their `row_count`.

    Symbols are matched exactly everywhere else, so these rows are silently excluded from their symbol's metrics.
    A spelling that matches several watchlist symbols is listed once per match.
    """
    unmatched = (
        df.groupBy("symbol")
        .agg(F.count("*").alias("row_count"))
        .join(watchlist, "symbol", "left_anti")
    )
    normalised = F.upper(
        F.regexp_replace("symbol", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    ).alias("tidied")
    watched = watchlist.select(F.col("symbol").alias("watched_symbol"), normalised)
    return (
        unmatched.select("*", normalised)
        .join(watched, "tidied")
        .select("watched_symbol", "symbol", "row_count")
    )


def landing_counts(tick_messages: DataFrame) -> DataFrame:
    """Count messages consumed, written per feed and rejected for each hourly partition of the raw tick zone."""
    decoded = decode_messages(tick_messages, record(volume=NUMBER, volumes=NUMBER))
    hourly_counts = decoded.groupBy(
        interval_start("arrived_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("consumed"),
        F.count_if(F.col("reason").isNull()).alias("written"),
        F.count("reason").alias("rejected"),
        F.count("volume").alias("price_feed"),
        F.count_if(F.col("volume").isNull() & F.col("volumes").isNotNull()).alias(
            "vendor_feed"
        ),
        F.sum(_value_bytes()).alias("value_bytes"),
    )
    partition_cols = (
        value.alias(name)
        for name, value in hour_partition_columns("hour_start").items()
    )
    return hourly_counts.select(*partition_cols, "*").drop("hour_start")


def dead_letters(bar_messages: DataFrame, tick_messages: DataFrame) -> DataFrame:
    """Return rejected messages from both topics with their original bytes and rejection `reason`."""

    def select_rejected(decoded: DataFrame, topic: str) -> DataFrame:
        return decoded.filter(F.col("reason").isNotNull()).select(
            F.lit(topic).alias("topic"),
            *MESSAGE.names,
            "reason",
            _value_bytes().alias("value_bytes")
        )

    return select_rejected(decode_bars(bar_messages, BAR_ROUTING), "bars").unionByName(
        select_rejected(decode_messages(tick_messages, record()), "ticks")
    )


def _value_bytes() -> Column:
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
