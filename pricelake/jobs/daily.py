"""The daily bar pipeline: publish a trading day, land the topic, process the ingestion day."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import vendor as history
from pricelake.operators.daily import (
    BAR_KEY,
    ClosePolicy,
    daily_metrics,
    daily_summary,
    preview,
)
from pricelake.operators.messages import encode_messages
from pricelake.operators.raw_files import (
    skipped_lines,
    sound_lines,
    drop_valid_line_text,
)
from pricelake.operators.tallies import watchlist_coverage
from pricelake.schemas import OHLCV, STAMPED_BAR
from pricelake.session import scoped_settings
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.processed_zone import (
    list_finished_runs,
    read_leading_symbols,
    write_processed,
)
from pricelake.sources.raw_zone import append_bars, list_raw_bar_days, read_raw_day
from pricelake.sources.storage import Location
from pricelake.sources.topics import Topic
from pricelake.streaming.landing import land_bars
from pricelake.workspace import cached, checkpoint_eagerly

log = logging.getLogger(__name__)

# Raw files are only a few KB. With Spark's default open cost, every scan of a day would launch one task per 32 files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


@dataclass(frozen=True)
class Coverage:
    """Watchlist coverage of a run. `per_symbol` is the path to a table of record counts per watchlist symbol."""

    records: int
    symbols_with_data: int
    symbols_without_data: int
    per_symbol: str


@dataclass(frozen=True)
class ProcessedDay:
    """Counts of processed records and skipped lines for one ingestion day."""

    run_date: date
    records: int
    skipped_lines: int


@dataclass(frozen=True)
class BackfillResult:
    """Summary of a backfill, including the number of rows for watchlist symbols that have no valid date."""

    coverage: Coverage
    invalid_dates: int
    processed: ProcessedDay


def publish_bars(
    vendor_df: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    reports: Location,
    day: date,
    run_time: datetime,
) -> Coverage:
    """Publish all fetched bars for the watchlist symbols on one trading day, tagged with `run_time`.

    A symbol without data does not fail the run; it is listed in the coverage report written under `reports`.
    """
    label = f"daily-{day}-{history.batch_id(run_time)}"
    fetched_df = history.filter_watchlist(
        history.filter_date_range(vendor_df, day), watchlist
    )
    with cached(
        history.add_batch_metadata(history.normalize_history(fetched_df), run_time)
    ) as bars:
        topic.publish(encode_messages(bars, STAMPED_BAR), label)
        return _report_coverage(bars, watchlist, reports / label)


def process_day(
    lake: Lake, day: date | None = None, close: ClosePolicy = "first"
) -> ProcessedDay:
    """Add daily metrics to every bar of one ingestion day, today by default, and overwrite that run.

    A day without bars writes no run and leaves any existing run unchanged. Malformed lines are written to
    `rejected/raw_bar_lines`.
    """
    day = day or datetime.now(UTC).date()
    with scoped_settings(lake.spark, _SMALL_FILES_CONF), cached(
        _read_day_lines(lake, day)
    ) as lines_df:
        line_count, skipped_count = lines_df.agg(
            F.count("*"), F.count("reason")
        ).first()
        rejects = lake.rejected(f"raw_bar_lines/run_date={day}")
        if skipped_count or (line_count and rejects.exists()):
            Dataset(rejects).replace(skipped_lines(lines_df))
        if line_count > skipped_count:
            write_processed(
                daily_metrics(sound_lines(lines_df).select(*STAMPED_BAR.names), close),
                lake,
                day,
            )
    result = ProcessedDay(day, line_count - skipped_count, skipped_count)
    log.info("%s", result)
    return result


def preview_run(
    lake: Lake, run_date: date, count: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the first input rows of a processed run and their daily summary rows, for manual inspection."""
    first_symbols_df = read_leading_symbols(lake, run_date, count)
    preview_df = checkpoint_eagerly(
        preview(first_symbols_df, [*BAR_KEY, *STAMPED_BAR.names[2:]], count)
    )
    return preview_df.select(*STAMPED_BAR.names), daily_summary(preview_df)


def run_daily(
    vendor_df: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    lake: Lake,
    day: date,
    run_time: datetime,
) -> ProcessedDay:
    """Publish a trading day, land the topic's backlog, then process the run's ingestion day.

    A failure in any stage aborts the run. Retry with the same arguments to resume it.
    """
    publish_bars(vendor_df, watchlist, topic, lake.report("coverage"), day, run_time)
    # A run's bars share one partition directory. Rebalancing by it would leave one task to write and one to reparse.
    land_bars(
        topic.stream(), lake, lake.progress("land_bars"), rebalance=False
    ).awaitTermination()
    return process_day(lake, history.to_utc(run_time).date())


def backfill(
    vendor_df: DataFrame,
    watchlist: DataFrame,
    lake: Lake,
    run_time: datetime,
    start: date,
    end: date | None = None,
) -> BackfillResult:
    """Load the latest fetch of each watchlist bar in `[start, end)`. `end` defaults to the day after `start`.

    Bulk loads bypass the topic: bars are written directly to the raw zone and processed from there.
    """
    end = end or start + timedelta(days=1)
    label = f"backfill-{start}-{end}-{history.batch_id(run_time)}"
    history_df = history.filter_watchlist(vendor_df, watchlist)
    reject_metrics = Dataset(lake.rejected(f"undated_history/{label}")).replace(
        history_df.filter(history.trading_date().isNull())
    )
    log.info("%d watched rows have no valid date", reject_metrics["rows"])

    latest_df = history.latest_history(
        history.filter_date_range(history_df, start, end), *OHLCV
    )
    with cached(history.add_batch_metadata(latest_df, run_time)) as bars:
        # All bars go to one partition directory, so skip the rebalance and let each task write its own rows.
        append_bars(bars, lake, label, rebalance=False)
        coverage = _report_coverage(bars, watchlist, lake.report("coverage") / label)
    return BackfillResult(
        coverage,
        reject_metrics["rows"],
        process_day(lake, history.to_utc(run_time).date()),
    )


def catch_up(lake: Lake, max_concurrent_days: int = 4) -> list[ProcessedDay]:
    """Process every raw ingestion day that has no completed run, oldest first.

    Each day is committed independently, so an interruption loses only the days in progress. Several days
    run concurrently so that small ones do not leave the cluster idle.
    """
    completed_days = set(list_finished_runs(lake))
    pending_days = [day for day in list_raw_bar_days(lake) if day not in completed_days]
    with ThreadPoolExecutor(max_concurrent_days) as pool:
        futures = [
            pool.submit(inheritable_thread_target(lake.spark)(process_day), lake, day)
            for day in pending_days
        ]
        return [future.result() for future in futures]


def _read_day_lines(lake: Lake, day: date) -> DataFrame:
    """Read a day's parsed lines. Only skipped lines keep their raw text and path, which is costly to build per row."""
    lines_df = drop_valid_line_text(read_raw_day(lake, day)).drop("folder_date")
    return lines_df.withColumn(
        "path", F.when(F.col("reason").isNotNull(), F.col("path"))
    )


def _report_coverage(
    bars: DataFrame, watchlist: DataFrame, report_dir: Location
) -> Coverage:
    totals = Dataset(report_dir).replace(
        watchlist_coverage(bars, watchlist),
        records=F.sum("records"),
        covered=F.count_if("has_data"),
    )
    coverage = Coverage(
        totals["records"] or 0,
        totals["covered"],
        totals["rows"] - totals["covered"],
        report_dir.path,
    )
    log.info("%s", coverage)
    return coverage
