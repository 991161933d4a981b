"""Approximate tick summaries (sketches) whose size does not grow with the number of ticks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike
from pricelake.functions.numbers import is_positive
from pricelake.functions.times import HOUR, interval_start, utc_date, format_utc_hour
from pricelake.schemas import DATE, INTEGER, TEXT, record

# 2**14 registers give a standard error below one percent.
_REGISTER_BITS = 14

FREQUENT_SYMBOL = record(
    date=DATE, symbol=TEXT, day_ticks=INTEGER, estimated_ticks=INTEGER
)
COUNTERS = 1_000


def tick_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each symbol's daily price and volume percentiles, with relative rank error at most `1 / accuracy`."""
    levels = {"price": (5, 50, 95), "volume": (50, 99)}
    daily_stats = (
        ticks.filter(is_positive("price") & (F.col("volume") > 0))
        .groupBy("symbol", utc_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("tick_count"),
            *(
                F.percentile_approx(
                    name, [p / 100 for p in levels[name]], accuracy
                ).alias(name)
                for name in levels
            ),
        )
    )
    estimates = (
        F.col(name)[i].alias(f"{name}_p{p:02d}")
        for name in levels
        for i, p in enumerate(levels[name])
    )
    return daily_stats.select("symbol", "date", "tick_count", *estimates)


def hourly_activity_sketches(ticks: DataFrame) -> DataFrame:
    """Compute hourly tick counts and HyperLogLog sketches of distinct symbols and ticks."""
    # xxhash64 skips nulls, so include a null flag to distinguish a missing price from a missing volume.
    tick_hash = F.xxhash64(
        "symbol", "timestamp", "price", "volume", F.col("price").isNull()
    )
    return ticks.groupBy(interval_start("timestamp", HOUR).alias("hour_start")).agg(
        F.count("*").alias("tick_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _REGISTER_BITS).alias("symbols"),
        F.hll_sketch_agg(tick_hash, _REGISTER_BITS).alias("ticks"),
    )


def distinct_activity(sketches: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Merge any subset of `hourly_activity_sketches` and estimate distinct counts, overall or grouped by `keys`."""
    return sketches.groupBy(*keys).agg(
        F.sum("tick_count").alias("tick_count"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("active_symbols"),
        F.hll_sketch_estimate(F.hll_union_agg("ticks")).alias("distinct_ticks"),
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Compute `distinct_activity` per hour, per day and overall (period `all`)."""
    day = utc_date("hour_start").cast("string")
    periods = F.array(
        F.concat_ws(" ", day, format_utc_hour("hour_start")), day, F.lit("all")
    )
    return distinct_activity(
        sketches.withColumn("period", F.explode(periods)), "period"
    )


def symbol_counts(ticks: DataFrame) -> DataFrame:
    """Return exact tick counts per UTC date and symbol."""
    return ticks.groupBy(utc_date("timestamp").alias("date"), "symbol").agg(
        F.count("*").alias("estimated_ticks")
    )


def add_to_frequent_symbols(
    summary: DataFrame, counts: DataFrame, counters: int = COUNTERS
) -> DataFrame:
    """Merge `symbol_counts` into a Misra-Gries summary with at most `counters` rows per date.

    Estimates never overcount, and undercount by at most `day_ticks / counters`, regardless of how the
    ticks are batched. See Agarwal et al., Mergeable Summaries, PODS 2012.
    """
    estimate = F.col("estimated_ticks")
    daily_totals = (
        summary.groupBy("date")
        .agg(F.max("day_ticks").alias("estimated_ticks"))
        .unionByName(counts.drop("symbol"))
        .groupBy("date")
        .agg(F.sum(estimate).alias("day_ticks"))
    )
    unioned = summary.select(*counts.columns).unionByName(counts)
    merged = unioned.groupBy("date", "symbol").agg(
        F.sum(estimate).alias("estimated_ticks")
    )
    # Spark also applies this rank limit before the shuffle, so no single task has to process all of a day's symbols.
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(estimate.desc(), "symbol")
    )
    top_k = merged.withColumn("rank", rank).filter(F.col("rank") <= counters)
    decrement = F.max(F.when(F.col("rank") == counters, estimate).otherwise(0)).over(
        Window.partitionBy("date")
    )
    decremented = top_k.withColumn("estimated_ticks", estimate - decrement)
    return decremented.join(F.broadcast(daily_totals), "date").select(
        *FREQUENT_SYMBOL.names
    )


def busiest_symbols(summary: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the heavy hitters guaranteed to account for at least `1 / counters` of their day's ticks.

    Every symbol with at least twice that share is included.
    """
    return summary.filter(F.col("estimated_ticks") * counters >= F.col("day_ticks"))
