"""Track revisions to vendor bars across fetches."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import is_positive
from pricelake.functions.times import utc_date
from pricelake.operators.daily import BAR_KEY
from pricelake.operators.series import Series, latest, total
from pricelake.operators.vendor import closed_bars, to_utc, parse_history
from pricelake.schemas import OHLCV, PRICES
from pricelake.workspace import checkpoint_eagerly


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate parsed rows by symbol, date and `fetched_at`, keeping the last one written (highest `row_id`)."""
    latest_row = F.max_by(F.struct("row_id", *OHLCV), "row_id").alias("fetch")
    return (
        fetches.groupBy(*BAR_KEY, "fetched_at")
        .agg(latest_row)
        .select(*BAR_KEY, "fetched_at", "fetch.*")
    )


def bar_versions(fetches: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history from the output of `deduplicate_fetches`.

    Consecutive fetches with equal values collapse into one version with a validity interval.
    """
    values, is_new = F.struct(*OHLCV), F.col("is_new")
    versioned = (
        Series.of(checkpoint_eagerly(fetches.drop("row_id")), BAR_KEY, ["fetched_at"])
        .preceding(previous=latest(values))
        .with_columns(is_new=~values.eqNullSafe(F.col("previous")))
        .running(version=total(is_new.cast("int")))
        .following(valid_to=latest(F.when(is_new, F.col("fetched_at"))))
    )
    return versioned.rows.filter(is_new).select(
        *BAR_KEY,
        F.col("version").cast("int"),
        *OHLCV,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def bars_as_of(vendor: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each bar current at `as_of`. Later fetches are excluded first to avoid look-ahead bias."""
    fetches = parse_history(vendor.filter(F.col("fetched_at") <= to_utc(as_of)))
    return (
        bar_versions(deduplicate_fetches(fetches))
        .filter("is_current")
        .drop("valid_to", "is_current")
    )


def changes_since(vendor: DataFrame, cutoff: datetime) -> DataFrame:
    """Return inserted and updated bars by comparing their latest values with the last ones fetched before `cutoff`."""
    values = F.struct(*OHLCV)
    recency = F.struct("fetched_at", "row_id")
    bars = (
        parse_history(vendor)
        .groupBy(*BAR_KEY)
        .agg(
            F.max_by(
                values, F.when(F.col("fetched_at") < to_utc(cutoff), recency)
            ).alias("old"),
            F.max_by(values, recency).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in OHLCV)
    )
    return bars.filter(~old.eqNullSafe(new)).select(
        *BAR_KEY,
        F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        F.when(old.isNotNull(), changed_fields).alias("changed_fields"),
        old["close"].alias("old_close"),
        new["close"].alias("new_close"),
        old["volume"].alias("old_volume"),
        new["volume"].alias("new_volume"),
    )


def adjust_for_splits(vendor: DataFrame) -> DataFrame:
    """Adjust each bar for stock splits after both its date and its fetch, which the vendor could not have applied."""
    bars = closed_bars(
        vendor, "open", "high", "low", "volume", "stock_splits", "fetched_at"
    )
    split = F.when(is_positive("stock_splits"), F.struct("date", "stock_splits"))
    by_date = Window.partitionBy("symbol").orderBy("date")
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bars = bars.withColumns(
        {
            "splits": F.collect_list(split).over(full_window),
            "known_until": F.greatest("date", utc_date("fetched_at")),
        }
    )
    unapplied = F.filter("splits", lambda x: x["date"] > F.col("known_until"))
    bars = bars.withColumn(
        "split_factor",
        F.aggregate(unapplied, F.lit(1.0), lambda acc, x: acc * x["stock_splits"]),
    )
    return bars.select(
        *BAR_KEY,
        "split_factor",
        *(
            F.try_divide(price, "split_factor").alias(f"adjusted_{price}")
            for price in PRICES
        ),
        (F.col("volume") * F.col("split_factor")).alias("adjusted_volume"),
    )
