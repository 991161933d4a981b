"""Daily OHLCV and percent change aggregations for landed bars."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike, join_group_values
from pricelake.functions.numbers import finite_or_null, percent_change
from pricelake.schemas import DAILY_METRICS, PRICES, STAMPED_BAR

ClosePolicy = Literal["first", "last"]

BAR_KEY = ("symbol", "date")
_ARRIVAL_ORDER = ("ingestion_time2",)

# Sort key for versions of the same bar; the highest value is the latest version.
VERSION_ORDER = ("ingestion_time2", "open", "close", "high", "low", "volume")


def clean_keyed_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null symbol or date and replace non-finite prices with null."""
    keyed_bars = bars.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    return keyed_bars.withColumns({price: finite_or_null(price) for price in PRICES})


def daily_change(daily_bars: DataFrame) -> DataFrame:
    """Add the unrounded percent change from `daily_open` to `daily_close`; null if the open is zero."""
    return daily_bars.withColumn(
        "daily_change", percent_change("daily_close", "daily_open")
    )


def _aggregate_daily(
    bars: DataFrame, close: ClosePolicy, order_by: Sequence[str]
) -> DataFrame:
    if close not in ("first", "last"):
        raise ValueError(f"close must be 'first' or 'last', not {close!r}")
    sort_key = F.struct(
        *order_by,
        finite_or_null("open").alias("open"),
        finite_or_null("close").alias("close"),
    )
    closing_row = F.min(sort_key) if close == "first" else F.max(sort_key)
    daily_bars = bars.groupBy(*BAR_KEY).agg(
        F.min(sort_key)["open"].alias("daily_open"),
        F.max(finite_or_null("high")).alias("daily_high"),
        F.min(finite_or_null("low")).alias("daily_low"),
        F.sum("volume").alias("daily_volume"),
        closing_row["close"].alias("daily_close"),
        F.count("*").alias("row_count"),
    )
    return daily_change(daily_bars).select(*BAR_KEY, *DAILY_METRICS.names, "row_count")


def daily_metrics(
    bars: DataFrame,
    close: ClosePolicy = "last",
    order_by: Sequence[str] = _ARRIVAL_ORDER,
) -> DataFrame:
    """Add the six metrics for each symbol and date to every row, including duplicates and null keys.

    Rows within a day are ordered by `order_by`, then open and close, with nulls first. The open comes
    from the first row, and `close` selects whether the close comes from the first or the last row.
    """
    return join_group_values(
        bars, _aggregate_daily(bars, close, order_by).drop("row_count"), BAR_KEY
    )


def daily_ohlcv(
    bars: DataFrame,
    close: ClosePolicy = "last",
    order_by: Sequence[str] = _ARRIVAL_ORDER,
) -> DataFrame:
    """Aggregate to one row per symbol and date with the metrics of `daily_metrics` and a row count."""
    return _aggregate_daily(clean_keyed_bars(bars), close, order_by)


def daily_summary(processed_bars: DataFrame) -> DataFrame:
    """Select the key and metric columns of processed bars, keeping one row per bar."""
    return processed_bars.select(*BAR_KEY, *DAILY_METRICS.names)


def record_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("record_count"))


def preview(df: DataFrame, order_by: Sequence[ColumnLike], limit: int = 5) -> DataFrame:
    """Return the first `limit` rows in the given order. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(limit)


def summary_preview(
    bars: DataFrame, close: ClosePolicy = "last", limit: int = 5
) -> DataFrame:
    """Return the first `limit` rows of `daily_summary`, latest date first, with the total `record_count`.

    Only the top daily aggregates are exploded back into rows, which avoids joining the bars to their metrics.
    """
    sort_order = [F.desc_nulls_last("date"), F.asc_nulls_last("symbol")]
    top_daily_bars = preview(
        _aggregate_daily(bars, close, _ARRIVAL_ORDER), sort_order, limit
    )
    exploded = top_daily_bars.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("row_count", F.lit(limit))))
    )
    return preview(daily_summary(exploded), sort_order, limit).withColumn(
        "record_count", record_count(bars).scalar()
    )


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, keeping the entire latest record and the row count in `copies`."""
    latest_version = F.max(F.struct(*VERSION_ORDER, "batch_id", "batch_date"))
    deduplicated = (
        clean_keyed_bars(bars)
        .groupBy(*BAR_KEY)
        .agg(latest_version.alias("bar"), F.count("*").alias("copies"))
    )
    return deduplicated.select(*BAR_KEY, "bar.*", "copies").select(
        *STAMPED_BAR.names, "copies"
    )
