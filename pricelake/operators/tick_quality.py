"""Tick data quality checks: price spikes, arrival lag, outages, lost messages and reconciliation with daily bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.functions.numbers import is_positive, percent_change, integer_divide
from pricelake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    interval_start,
    micros_between,
    utc_date,
)
from pricelake.operators.messages import decode_messages, filter_identified_ticks
from pricelake.operators.series import Series, highest, latest, total
from pricelake.operators.ticks import TIME_ORDER, trading_days
from pricelake.schemas import NUMBER, TEXT, TIME, record
from pricelake.workspace import checkpoint_eagerly


def with_spike_flags(
    ticks: DataFrame, radius: int = 5, tolerance: float = 0.1
) -> DataFrame:
    """Return positive-price ticks, setting `is_spike` on those more than `tolerance` from their `local_median`.

    The rolling median covers the tick and up to `radius` same-day ticks on each side, using the lower median
    for even counts. It is left null where it cannot affect the result: in windows with fewer than three
    ticks or a narrow price range.
    """

    def collect_window_prices(by_time: WindowSpec) -> dict[str, Column]:
        neighbours = (
            F.lag("price", offset).over(by_time)
            for offset in range(-radius, radius + 1)
            if offset
        )
        return {"prices": F.array("price", *neighbours)}

    windowed = (
        trading_days(ticks.filter(is_positive("price")))
        .nearby(radius, collect_window_prices)
        .rows
    )
    has_wide_range = F.array_max("prices") > F.array_min("prices") * (1 + tolerance / 2)
    with_sorted_prices = windowed.withColumn(
        "prices", F.when(has_wide_range, F.sort_array(F.array_compact("prices")))
    )
    median = F.expr(
        "IF(size(prices) >= 3, prices[int((size(prices) - 1) div 2)], NULL)"
    )
    is_spike = F.coalesce(
        F.abs(F.col("price") / F.col("local_median") - 1) > tolerance, F.lit(False)
    )
    return with_sorted_prices.select(
        *ticks.columns, median.alias("local_median")
    ).withColumn("is_spike", is_spike)


def arrival_lag(tick_messages: DataFrame) -> DataFrame:
    """Compute exact lag percentiles per arrival hour, and count ticks that are out of order or from another hour."""
    decoded = filter_identified_ticks(
        decode_messages(tick_messages, record(symbol=TEXT, timestamp=TIME))
    )
    ticks = checkpoint_eagerly(
        decoded.select("seq", "symbol", "timestamp", "arrived_at")
    ).withColumns(
        {
            "arrival_hour": interval_start("arrived_at", HOUR),
            "lag": micros_between("timestamp", "arrived_at"),
        }
    )
    in_arrival_order = (
        Series.of(ticks, ["symbol"], ["seq"])
        .preceding(newest=highest("timestamp"))
        .rows
    )
    hourly_counts = in_arrival_order.groupBy("arrival_hour").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("timestamp") < F.col("newest")).alias("out_of_order"),
        F.count_if(interval_start("timestamp", HOUR) != F.col("arrival_hour")).alias(
            "other_hour"
        ),
    )
    ranked = (
        Series.of(ticks, ["arrival_hour"], ["lag", "seq"])
        .running(rank=total(F.lit(1)))
        .rows
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("messages") * percent, F.col("lag"))
        )

    # `hourly_counts` has at most one row per hour, so it is safe to broadcast.
    return (
        ranked.join(F.broadcast(hourly_counts), "arrival_hour")
        .groupBy(*hourly_counts.columns)
        .agg(
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def detect_feed_outages(
    ticks: DataFrame, context_minutes: int = 15, min_expected: int = 50, days: int = 7
) -> DataFrame:
    """Find whole-minute gaps with no ticks for any symbol where at least `min_expected` ticks were expected.

    `expected_ticks` is the lower of two estimates. One extrapolates the lower tick rate of the `context_minutes`
    before and after the gap. The other is a baseline: the median count for the same time of day over the surrounding
    `days`, using only days when the feed was active on both sides of the interval. Regular breaks between sessions
    therefore expect no ticks. Without a baseline, only gaps of at most `2 * context_minutes` are reported.
    Gaps of a day or more are treated as holidays.
    """
    minute = integer_divide(
        F.unix_micros(interval_start("timestamp", MINUTE)), MINUTE
    ).alias("minute")
    minute_counts = checkpoint_eagerly(ticks.groupBy(minute).count())
    gaps = _find_feed_gaps(minute_counts, context_minutes).filter(
        F.col("by_context") >= min_expected
    )
    baseline = _baseline_tick_counts(gaps, minute_counts, context_minutes, days)
    gap_minutes = F.col("end") - F.col("start")
    fallback_estimate = F.when(
        gap_minutes <= 2 * context_minutes, F.col("by_context")
    ).otherwise(0.0)
    outages = gaps.join(baseline, "start", "left").select(
        F.timestamp_micros(F.col("start") * MINUTE).alias("outage_start"),
        F.timestamp_micros(F.col("end") * MINUTE).alias("outage_end"),
        gap_minutes.alias("silent_minutes"),
        F.least("by_context", F.coalesce("usual", fallback_estimate)).alias(
            "expected_ticks"
        ),
    )
    return outages.filter(F.col("expected_ticks") >= min_expected)


def _find_feed_gaps(minute_counts: DataFrame, context_minutes: int) -> DataFrame:
    # An unpartitioned window is safe here because there is at most one row per minute.
    by_minute = Window.orderBy("minute")
    radius = context_minutes - 1
    context_counts = minute_counts.select(
        "minute",
        F.sum("count").over(by_minute.rangeBetween(-radius, 0)).alias("before"),
        F.sum("count").over(by_minute.rangeBetween(0, radius)).alias("after"),
    )
    start = F.col("minute") + 1
    end = F.lead("minute").over(by_minute)
    context_estimate = (
        (end - start)
        * F.least("before", F.lead("after").over(by_minute))
        / context_minutes
    )
    gaps = context_counts.select(
        start.alias("start"), end.alias("end"), context_estimate.alias("by_context")
    )
    return gaps.filter((F.col("end") - F.col("start")).between(1, DAY // MINUTE - 1))


def _baseline_tick_counts(
    gaps: DataFrame, minute_counts: DataFrame, context_minutes: int, days: int
) -> DataFrame:
    """Compute each gap's baseline: the median tick count for the same time of day on comparable days."""
    offsets = F.lit([day * DAY // MINUTE for day in range(-days, days + 1) if day])
    padded_minutes = F.sequence(
        F.col("start") - context_minutes, F.col("end") + context_minutes - 1
    )
    exploded = gaps.withColumn("shift", F.explode(offsets)).withColumn(
        "own", F.explode(padded_minutes)
    )
    matched = exploded.withColumn("minute", F.col("own") + F.col("shift")).join(
        minute_counts, "minute"
    )
    baseline_days = matched.groupBy("start", "shift").agg(
        F.expr("sum(if(own >= start AND own < end, count, 0))").alias("ticks"),
        F.expr("any(own < start) AND any(own >= end)").alias("compares"),
    )
    return (
        baseline_days.filter("compares")
        .groupBy("start")
        .agg(F.median("ticks").alias("usual"))
    )


def detect_chain_breaks(
    tick_messages: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Find price-feed ticks whose reported `change` is inconsistent with the previous tick's price."""
    schema = record(
        symbol=TEXT, timestamp=TIME, price=NUMBER, change=NUMBER, volume=NUMBER
    )
    complete = decode_messages(tick_messages, schema).dropna(subset=schema.names)
    deduplicated = checkpoint_eagerly(
        complete.groupBy(*schema.names).agg(F.min("seq").alias("seq")).drop("volume")
    )
    lagged = Series.of(deduplicated, ["symbol"], TIME_ORDER).preceding(
        previous_price=latest("price"), previous_time=latest("timestamp")
    )
    breaks = lagged.rows.filter(
        F.abs(F.col("price") - F.col("change") - F.col("previous_price")) > tolerance
    )
    return breaks.select(
        "seq",
        "symbol",
        "timestamp",
        "price",
        "change",
        "previous_price",
        "previous_time",
    )


def reconcile_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile ticks against the daily bar's `high`, `low` and `close` for each symbol and date."""
    price = F.col("price")
    valid_ticks = ticks.filter(is_positive(price)).withColumn(
        "date", utc_date("timestamp")
    )
    daily_stats = (
        join_group_values(
            valid_ticks,
            bars.select("symbol", "date", "high", "low", "close"),
            ["symbol", "date"],
        )
        .groupBy("symbol", "date")
        .agg(
            F.count("*").alias("tick_count"),
            F.min(price).alias("tick_low"),
            F.max(price).alias("tick_high"),
            F.max_by(price, F.struct(*TIME_ORDER)).alias("tick_close"),
            F.max("close").alias("bar_close"),
            F.count_if((price > F.col("high")) | (price < F.col("low"))).alias(
                "outside"
            ),
        )
    )
    comparison_cols = {
        "close_gap_percent": percent_change("tick_close", "bar_close"),
        "ticks_outside": F.when(F.col("bar_close").isNotNull(), F.col("outside")),
    }
    return daily_stats.withColumns(comparison_cols).drop("outside")
