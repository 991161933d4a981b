"""Raw zone I/O: date-partitioned CSV with headers. Writes use a fixed schema; reads tolerate schema drift."""

import re
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions.frames import with_opaque_column
from pricelake.functions.numbers import finite_or_null
from pricelake.functions.times import (
    TEXT_FORMATS,
    day_partition_columns,
    hour_partition_columns,
)
from pricelake.operators.messages import coalesce_volume_columns
from pricelake.operators.raw_files import DAY_FOLDER_PATTERN, parse_lines, folder_date
from pricelake.schemas import ANY_TICK, DATE, NUMBER, STAMPED_BAR, TEXT, TICK, record
from pricelake.sources.archive import unescape_path
from pricelake.sources.csv_lines import LINE_OPTIONS, attach_headers
from pricelake.sources.datasets import Dataset, empty_table, read_folders
from pricelake.sources.lake import Lake
from pricelake.sources.storage import SCHEME_AND_HOST, Location

ROWS_PER_FILE = 500_000

# Naming convention for native files, those written by this library. Only they may contain multiline records.
_NATIVE_FILE_PREFIX = "pricelake"
_NATIVE_FILE_GLOB = (
    f"{_NATIVE_FILE_PREFIX}-*-????????-????-????-????-????????????.c*.csv"
)

_DAY_PARTITION_SCHEMA = record(year=TEXT, month=TEXT, day=TEXT)
_HOUR_PARTITION_SCHEMA = record(year=TEXT, month=TEXT, day=TEXT, hour=TEXT)

# Standard CSV that round-trips strings unchanged: no trimming, and embedded quotes are doubled.
_CSV_OPTIONS = {
    **TEXT_FORMATS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null sentinel that matches no real value, unquoted empty fields read as null and quoted ones as empty strings.
_KEEP_EMPTY_OPTIONS = {"nullValue": uuid.uuid4().hex}


def with_day_partitions(bars_df: DataFrame) -> DataFrame:
    """Add partition columns derived from each bar's ingestion day, not its trading day."""
    return bars_df.withColumns(day_partition_columns("batch_date"))


def with_hour_partitions(
    ticks_df: DataFrame, time_column: str = "timestamp"
) -> DataFrame:
    """Add partition columns derived from the UTC hour of `time_column`."""
    return ticks_df.withColumns(hour_partition_columns(time_column))


def _zone_dataset(
    location: Location, partition_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> Dataset:
    file_options = {
        "maxRecordsPerFile": rows_per_file,
        "mapreduce.output.basename": _NATIVE_FILE_PREFIX,
    }
    return Dataset(location, partition_by, "csv", {**_CSV_OPTIONS, **file_options})


def bar_zone(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> Dataset:
    """Return the raw bar zone as a `Dataset` in the library's native format."""
    return _zone_dataset(lake.raw_bars, _DAY_PARTITION_SCHEMA.names, rows_per_file)


def append_bars(
    bars_df: DataFrame,
    lake: Lake,
    label: str,
    rows_per_file: int = ROWS_PER_FILE,
    rebalance: bool = True,
) -> int:
    """Append bars partitioned by `batch_date`, using `label` as the idempotency key. See `Dataset` for `rebalance`."""
    dataset = replace(bar_zone(lake, rows_per_file), rebalance=rebalance)
    return dataset.append_once(
        with_day_partitions(bars_df.select(*STAMPED_BAR.names)), label
    )


def append_ticks(
    ticks_df: DataFrame,
    lake: Lake,
    label: str,
    time_column: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Append ticks partitioned by the hour of `time_column`, using `label` as the idempotency key."""
    partitioned_df = with_hour_partitions(ticks_df, time_column).select(
        *TICK.names, *_HOUR_PARTITION_SCHEMA.names
    )
    return _zone_dataset(
        lake.raw_ticks, _HOUR_PARTITION_SCHEMA.names, rows_per_file
    ).append_once(partitioned_df, label)


def read_landed_bars(lake: Lake) -> DataFrame:
    """Read a raw bar zone containing only native files, with its partition columns. See also `read_raw_bars`."""
    return bar_zone(lake).read(
        record(STAMPED_BAR, _DAY_PARTITION_SCHEMA), **_KEEP_EMPTY_OPTIONS
    )


def read_landed_ticks(lake: Lake) -> DataFrame:
    """Read a raw tick zone containing only native files, with its partition columns. See also `read_raw_ticks`."""
    return _zone_dataset(lake.raw_ticks, _HOUR_PARTITION_SCHEMA.names).read(
        record(TICK, _HOUR_PARTITION_SCHEMA), **_KEEP_EMPTY_OPTIONS
    )


def list_raw_bar_days(lake: Lake) -> list[date]:
    """List the ingestion days that have a partition in the raw bar zone, oldest first."""
    days = set()
    for folder in lake.raw_bars.glob("year=*/month=*/day=*"):
        if match := re.search(f"{DAY_FOLDER_PATTERN}$", f"{folder.path}/"):
            with suppress(ValueError):
                days.add(date(*map(int, match.groups())))
    return sorted(days)


def read_raw_bars(lake: Lake) -> DataFrame:
    """Read all data lines in the raw bar zone, parsed as described in `parse_lines`."""
    return _read_lines(lake, [lake.raw_bars], STAMPED_BAR, STAMPED_BAR)


def read_raw_day(lake: Lake, day: date) -> DataFrame:
    """Read and parse the data lines for one ingestion day, without listing files in other partitions."""
    pattern = f"year={day.year:04d}/month={{{day.month:02d},{day.month}}}/day={{{day.day:02d},{day.day}}}"
    return _read_lines(lake, lake.raw_bars.glob(pattern), STAMPED_BAR, STAMPED_BAR)


def read_raw_ticks(lake: Lake) -> DataFrame:
    """Read and parse all data lines in the raw tick zone, coalescing the `volume` and `volumes` columns."""
    return coalesce_volume_columns(_read_lines(lake, [lake.raw_ticks], ANY_TICK, TICK))


def _read_lines(
    lake: Lake,
    folders: Sequence[Location],
    schema: StructType,
    native_schema: StructType,
) -> DataFrame:
    """Read native files with `native_schema` and parse external files according to their headers.

    Most zones contain only one kind of file, in which case the listing or header scan for the other is skipped.
    """
    lines_df = empty_table(
        lake.spark,
        record(record(path=TEXT, folder_date=DATE), schema, line=TEXT, reason=TEXT),
    )
    folders = [folder for folder in folders if folder.exists()]
    if not folders:
        return lines_df
    text_df = read_folders(
        lake.spark,
        folders,
        record(value=TEXT),
        "text",
        recursiveFileLookup=True,
        **LINE_OPTIONS,
    )
    is_native = F.col("_metadata.file_name").like(
        _NATIVE_FILE_GLOB.replace("*", "%").replace("?", "_")
    )
    if not (external_df := text_df.filter(~is_native)).isEmpty():
        lines_df = parse_lines(
            attach_headers(external_df, _relative_path(lake), schema), schema
        )
    if text_df.filter(is_native).isEmpty():
        return lines_df
    return lines_df.unionByName(
        _read_native_records(lake, folders, native_schema), allowMissingColumns=True
    )


def _read_native_records(
    lake: Lake, folders: Sequence[Location], schema: StructType
) -> DataFrame:
    read_options = {
        "columnNameOfCorruptRecord": "line",
        "pathGlobFilter": _NATIVE_FILE_GLOB,
        "recursiveFileLookup": True,
    }
    csv_df = read_folders(
        lake.spark,
        folders,
        record(schema, line=TEXT),
        "csv",
        **_CSV_OPTIONS,
        **_KEEP_EMPTY_OPTIONS,
        **read_options,
    )
    value_columns = (
        (
            finite_or_null(field.name).alias(field.name)
            if field.dataType == NUMBER
            else field.name
        )
        for field in schema
    )
    reason = F.when(F.col("line").isNotNull(), "damaged_line").alias("reason")
    # Prevent column pruning, which would stop the parser from detecting truncated records.
    unpruned_df = with_opaque_column(
        csv_df.select("*", "_metadata.file_path"), "record", F.struct(*csv_df.columns)
    )
    records_df = unpruned_df.select("record.*", _relative_path(lake).alias("path"))
    return records_df.select(
        "path", folder_date().alias("folder_date"), *value_columns, "line", reason
    )


def _relative_path(lake: Lake) -> Column:
    """Return the unescaped `file_path` relative to the lake root."""
    root = re.sub(SCHEME_AND_HOST, "", Location(lake.spark, lake.root).uri).rstrip("/")
    encoded_path = F.regexp_replace("file_path", SCHEME_AND_HOST, "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return unescape_path(F.substr(absolute_path, F.lit(len(root) + 2)))
