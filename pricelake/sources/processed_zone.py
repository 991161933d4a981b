"""Read and write the processed zone: bars with daily metrics, as Parquet partitioned by run date and symbol."""

import time
from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.schemas import DATE, PROCESSED_BAR, TEXT, record
from pricelake.session import scoped_settings
from pricelake.sources.datasets import (
    MAX_PARALLELISM_SETTINGS,
    Dataset,
    empty_table,
    read_folders,
)
from pricelake.sources.lake import Lake
from pricelake.sources.storage import Location
from pricelake.sources.symbol_files import (
    SYMBOL_FILE,
    read_symbol_files,
    write_symbol_files,
)

_SUCCESS_MARKER = "_finished.json"
_INDEX_PATH = "_index/files"

_STORED_BAR = record(record(run_date=DATE), PROCESSED_BAR, irregular_symbol=TEXT)

_FileFilter = Callable[[DataFrame], DataFrame]

# A symbol is used as a partition value only if it is short, printable ASCII and not Spark's null partition name. Others
# would fail the write or not round-trip, so they go to the null partition and are preserved in `irregular_symbol`.
_PATH_SAFE_SYMBOL_PATTERN = r"^(?!__HIVE_DEFAULT_PARTITION__)[ -~]{1,80}\z"


def write_processed(bars_df: DataFrame, lake: Lake, run_date: date) -> int:
    """Overwrite one run date partition, write its success marker and return its row count.

    A rerun is staged next to the completed run and swapped in on success. The previous run moves to
    `processed/superseded`, where it serves reads until the new success marker is written. Partial output
    from a failed write is also moved there, without a marker.
    """
    symbol = F.col("symbol")
    is_path_safe = symbol.rlike(_PATH_SAFE_SYMBOL_PATTERN)
    output_df = bars_df.select(*PROCESSED_BAR.names).withColumns(
        {
            "symbol": F.when(is_path_safe, symbol),
            "irregular_symbol": F.when(~is_path_safe, symbol),
        }
    )
    run_folder = lake.processed_bars / f"run_date={run_date}"
    is_rerun = (run_folder / _SUCCESS_MARKER).exists()
    output_folder = (
        lake.processed_bars / f"_rerun-{run_date}" if is_rerun else run_folder
    )
    if output_folder.exists():
        _archive_superseded_run(output_folder, lake, f"unfinished-{run_date}")
    index_df = write_symbol_files(output_df, output_folder).withColumn(
        "run_date", F.lit(str(run_date)).cast("date")
    )
    with scoped_settings(bars_df.sparkSession, MAX_PARALLELISM_SETTINGS):
        index_metrics = Dataset(output_folder / _INDEX_PATH).replace(
            index_df, bars=F.sum("row_count")
        )
    run_metrics = {"rows": index_metrics["bars"] or 0, "files": index_metrics["rows"]}
    if is_rerun:
        _archive_superseded_run(run_folder, lake, f"run_date={run_date}")
        output_folder.move_to(run_folder)
    (run_folder / _SUCCESS_MARKER).write_record(run_metrics)
    return run_metrics["rows"]


def list_finished_runs(lake: Lake) -> list[date]:
    """List the dates of completed runs, oldest first."""
    return sorted(_run_parents(lake))


def read_processed(lake: Lake, run_dates: Collection[date] | None = None) -> DataFrame:
    """Read completed runs with their `run_date` column, optionally restricted to `run_dates`."""
    return _read(lake, run_dates, lambda index_df: index_df)


def read_leading_symbols(lake: Lake, run_date: date, num_symbols: int) -> DataFrame:
    """Read at least all rows for a run's first `num_symbols` symbols, using the index to skip other symbols' files."""

    def prune_files(index_df: DataFrame) -> DataFrame:
        max_symbol = (
            index_df.select("symbol")
            .dropna()
            .distinct()
            .orderBy("symbol")
            .limit(num_symbols)
            .agg(F.max("symbol"))
            .scalar()
        )
        return index_df.filter(
            F.col("symbol").isNull() | (F.col("symbol") <= max_symbol)
        )

    return _read(lake, [run_date], prune_files)


def _read(
    lake: Lake, run_dates: Collection[date] | None, file_filter: _FileFilter
) -> DataFrame:
    runs_by_parent = defaultdict(list)
    for run_date, parent in _run_parents(lake).items():
        if run_dates is None or run_date in run_dates:
            runs_by_parent[parent].append(f"run_date={run_date}")
    run_dfs = [
        _read_runs(Location(lake.spark, parent), folders, file_filter)
        for parent, folders in runs_by_parent.items()
    ]
    bars_df = reduce(DataFrame.union, run_dfs or [empty_table(lake.spark, _STORED_BAR)])
    return bars_df.withColumn("symbol", F.coalesce("symbol", "irregular_symbol")).drop(
        "irregular_symbol"
    )


def _read_runs(
    parent: Location, runs: list[str], file_filter: _FileFilter
) -> DataFrame:
    """Read the given completed runs under `parent`. Only runs written without an index require a file listing."""
    markers = {run: (parent / run / _SUCCESS_MARKER).read_record() for run in runs}
    indexed_runs = {run: marker for run, marker in markers.items() if "files" in marker}
    unindexed_df = Dataset(parent).read(
        _STORED_BAR, [run for run in runs if run not in indexed_runs]
    )
    if not indexed_runs:
        return unindexed_df
    index_df = read_folders(
        parent.spark,
        [parent / run / _INDEX_PATH for run in indexed_runs],
        record(SYMBOL_FILE, run_date=DATE),
    )
    index_df = file_filter(index_df).withColumn(
        "name", F.concat(F.lit("run_date="), "run_date", F.lit("/"), "name")
    )
    file_count, row_count = (
        sum(marker[key] for marker in indexed_runs.values())
        for key in ("files", "rows")
    )
    return unindexed_df.union(
        read_symbol_files(index_df, parent, _STORED_BAR, file_count, row_count)
    )


def _archive_superseded_run(folder: Location, lake: Lake, name: str) -> None:
    folder.move_to(lake.superseded_runs / f"{time.time_ns()}/{name}")


def _run_parents(lake: Lake) -> dict[date, str]:
    """Map each run date to the parent folder of its latest completed version."""
    pattern = f"run_date=*/{_SUCCESS_MARKER}"
    markers = [
        *lake.superseded_runs.glob(f"*/{pattern}"),
        *lake.processed_bars.glob(pattern),
    ]
    split_paths = (marker.path.rsplit("/", 2) for marker in markers)
    return {
        date.fromisoformat(run.removeprefix("run_date=")): parent
        for parent, run, _ in split_paths
    }
