"""Transformations from the vendor's history export to daily bars."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values, with_opaque_column
from pricelake.functions.numbers import finite_or_null, is_positive
from pricelake.functions.times import parse_date
from pricelake.schemas import BAR, PRICES


def trading_date() -> Column:
    """Parse the calendar date from the vendor's `date` string.

    Casting through a timestamp would shift midnight in Tokyo to the previous day.
    """
    return parse_date(F.substring("date", 1, 10))


def parse_history(history: DataFrame) -> DataFrame:
    """Parse `date`, replace non-finite prices with null, and drop rows without a valid date."""
    parsed = with_opaque_column(history, "date", trading_date()).withColumns(
        {price_col: finite_or_null(price_col) for price_col in PRICES}
    )
    return parsed.filter(F.col("date").isNotNull())


def normalize_history(history: DataFrame) -> DataFrame:
    """Select the seven bar columns from rows with a valid date, without deduplicating refetched rows."""
    return parse_history(history).select(*BAR.names)


def latest_history(history: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest fetch per symbol and date, even if they are null.

    Partial aggregation deduplicates before the shuffle, so frequently refetched bars cause no skew.
    """
    latest_fetch = F.max(F.struct(*dict.fromkeys(["fetched_at", "row_id", *columns])))
    return (
        parse_history(history)
        .groupBy("symbol", "date")
        .agg(*(latest_fetch[name].alias(name) for name in columns))
    )


def closed_bars(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `close` and `extra_columns` from the latest fetch per symbol and date, if its `close` is valid.

    This is the input to all daily analytics. It has at most one row per symbol and date, so per-symbol
    windows and arrays are bounded by the number of calendar days, regardless of skew in the fetches.
    """
    return latest_history(history, "close", *extra_columns).filter(is_positive("close"))


def filter_date_range(
    bars: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Keep rows dated from `start` (inclusive) to `end` (exclusive, defaults to the next day).

    `date` may be a date column or the vendor's ISO string; predicate pushdown works for both.
    """
    end = end or start + timedelta(days=1)
    return bars.filter(
        (F.col("date") >= start.isoformat()) & (F.col("date") < end.isoformat())
    )


def filter_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose symbol exactly matches a watchlist symbol. `df` may be a streaming DataFrame."""
    return join_group_values(
        df, watchlist.select("symbol").dropna(), ["symbol"], "left_semi"
    )


def to_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC, treating naive datetimes as UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def batch_id(run_time: datetime) -> str:
    """Return the batch ID of the run that started at `run_time`."""
    return f"{to_utc(run_time):%Y%m%d%H%M%S}"


def add_batch_metadata(bars: DataFrame, run_time: datetime) -> DataFrame:
    """Add batch metadata columns derived from `run_time`, so that a retry produces the same rows."""
    run_time = to_utc(run_time)
    return bars.withColumns(
        {
            "ingestion_time2": F.lit(run_time),
            "batch_id": F.lit(batch_id(run_time)),
            "batch_date": F.lit(run_time.date().isoformat()).cast("date"),
        }
    )
