"""Data quality checks for daily bars: invalid values, duplicates, gaps and vendor reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import positive_or_null
from pricelake.operators.daily import BAR_KEY, clean_keyed_bars
from pricelake.operators.vendor import latest_history
from pricelake.schemas import PRICES, STAMPED_BAR

_MATCH_STATUSES = ("matching", "differing", "only_landed", "only_vendor")


def bar_rules() -> dict[str, Column]:
    """Map each validation rule to a condition that is true when a stamped bar violates it."""
    bad_price = (
        sum(positive_or_null(price).isNull().cast("int") for price in PRICES) > 0
    )
    out_of_range = (F.col("high") < F.greatest("low", "open", "close")) | (
        F.col("low") > F.least("open", "close")
    )
    return {
        "missing_key": F.expr("date IS NULL OR symbol IS NULL OR symbol = ''"),
        "bad_price": bad_price,
        "bad_range": ~bad_price & out_of_range,
        "bad_volume": F.expr("volume IS NULL OR volume < 0"),
        "missing_stamp": F.expr(
            "ingestion_time2 IS NULL OR batch_id IS NULL OR batch_date IS NULL"
        ),
    }


def with_broken_rules(bars: DataFrame) -> DataFrame:
    """Add a `reasons` column with the comma-separated names of violated rules, empty for valid bars."""
    return bars.withColumn(
        "reasons",
        F.concat_ws(
            ",",
            *(F.when(is_violated, rule) for rule, is_violated in bar_rules().items()),
        ),
    )


def duplicate_inflation(bars: DataFrame) -> DataFrame:
    """Measure how much duplicate rows inflate record counts and volume per ingestion date."""
    distinct_rows = bars.groupBy(*STAMPED_BAR.names).agg(F.count("*").alias("copies"))
    daily_stats = distinct_rows.groupBy("batch_date").agg(
        F.sum("copies").alias("record_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(F.struct(*BAR_KEY)).alias("distinct_bars"),
        F.max("copies").alias("max_copies"),
        F.coalesce(F.sum(F.col("volume") * F.col("copies")), F.lit(0)).alias(
            "landed_volume"
        ),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("distinct_volume"),
    )
    return daily_stats.withColumn(
        "inflation", F.try_divide("landed_volume", "distinct_volume")
    )


def compare_with_vendor(landed: DataFrame, vendor: DataFrame) -> DataFrame:
    """Reconcile the latest landed and vendor close and volume per symbol and date, adding a match `status`."""
    latest_values = F.max(F.struct("ingestion_time2", "close", "volume")).dropFields(
        "ingestion_time2"
    )
    latest_landed = (
        clean_keyed_bars(landed).groupBy(*BAR_KEY).agg(latest_values.alias("landed"))
    )
    latest_vendor = latest_history(vendor, "close", "volume").select(
        *BAR_KEY, F.struct("close", "volume").alias("vendor")
    )
    status = (
        F.when(F.col("vendor").isNull(), "only_landed")
        .when(F.col("landed").isNull(), "only_vendor")
        .when(F.col("landed") == F.col("vendor"), "matching")
        .otherwise("differing")
    )
    return latest_landed.join(latest_vendor, list(BAR_KEY), "full").withColumn(
        "status", status
    )


def match_counts(comparison: DataFrame) -> DataFrame:
    """Summarise `compare_with_vendor` output per date: symbol counts by status and the largest close difference."""
    return comparison.groupBy("date").agg(
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in _MATCH_STATUSES
        ),
        F.max(F.abs(F.col("landed.close") - F.col("vendor.close"))).alias(
            "max_close_gap"
        ),
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Find gaps between a symbol's consecutive `closed_bars` during which any other symbol traded."""
    # The calendar has at most one row per day, so a global window and a broadcast are safe here.
    return _find_gaps(bars.join(F.broadcast(_build_trading_calendar(bars)), "date"))


def missing_trading_days_by_exchange(bars: DataFrame) -> DataFrame:
    """Find gaps as in `missing_trading_days`, but per exchange so that local holidays are not reported.

    The exchange is the suffix after the symbol's last dot. Symbols without one belong to the home exchange.
    """
    with_exchange = bars.withColumn(
        "exchange", F.regexp_extract("symbol", r"\.([^.]*)$", 1)
    )
    return _find_gaps(
        with_exchange.join(
            _build_trading_calendar(with_exchange, "exchange"), ["exchange", "date"]
        )
    )


def _build_trading_calendar(bars: DataFrame, *partition_cols: str) -> DataFrame:
    date_window = Window.partitionBy(*partition_cols).orderBy("date")
    calendar_cols = {
        "day_number": F.row_number().over(date_window).cast("bigint"),
        "day_before": F.lag("date").over(date_window),
        "day_after": F.lead("date").over(date_window),
    }
    return bars.select(*partition_cols, "date").distinct().withColumns(calendar_cols)


def _find_gaps(numbered_bars: DataFrame) -> DataFrame:
    """Detect gaps from differences in trading day numbers, avoiding a cross join of symbols and dates."""
    date_window = Window.partitionBy("symbol").orderBy("date")
    candidate_gaps = numbered_bars.select(
        "symbol",
        F.lag("day_after").over(date_window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day_number") - F.lag("day_number").over(date_window) - 1).alias(
            "missing_days"
        ),
        F.lag("close").over(date_window).alias("close_before"),
        F.col("close").alias("close_after"),
    )
    return candidate_gaps.filter(F.col("missing_days") > 0)
