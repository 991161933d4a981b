"""Parquet files partitioned by symbol, with an index table containing one row per file.

A run has many symbols with few rows each. With Spark's built-in writer and reader, per-file overhead would dominate,
and a single process would rename and list all directories. Instead, Spark only distributes the rows or
the index, and each task writes or reads its files with Arrow. The directory layout matches `partitionBy`.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.schemas import INTEGER, TEXT, record
from pricelake.sources.storage import Location

SYMBOL_FILE = record(symbol=TEXT, name=TEXT, row_count=INTEGER)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""["#%'*/:=?\\{\[\]^]""")

_BATCH_ROWS = 10_000
_BATCH_FILES = 500
_BATCHES_PER_ROW_GROUP = 16
_FILES_PER_TASK = 5_000
_ROWS_PER_TASK = 1_000_000

# For files this small, dictionary encoding and compression only increase size and slow down reads and writes.
_SMALL_FILE_ROWS = 4
_PLAIN_WRITE_OPTIONS = {"use_dictionary": False, "compression": "none"}


def write_symbol_files(df: DataFrame, location: Location) -> DataFrame:
    """Lazily write `df` to a new `location` and return the file index. Evaluating the index triggers the write.

    `symbol` must be null or valid in a directory name. Symbols too large for one task are split across tasks.
    """
    location.make_folder()
    folder = location.for_tasks()
    index_schema = to_arrow_schema(SYMBOL_FILE)

    def write_file(symbol: str | None, slices: Iterator[pa.RecordBatch]) -> dict:
        name = (
            f"{_folder_name(symbol)}/part-{TaskContext.get().partitionId():05d}.parquet"
        )
        row_group = list(islice(slices, _BATCHES_PER_ROW_GROUP))
        row_count = 0
        options = {
            "store_schema": False,
            **(
                _PLAIN_WRITE_OPTIONS
                if sum(map(len, row_group)) <= _SMALL_FILE_ROWS
                else {}
            ),
        }
        with folder.create(name) as file, pq.ParquetWriter(
            file, row_group[0].schema, **options
        ) as writer:
            while row_group:
                writer.write_table(pa.Table.from_batches(row_group))
                row_count += sum(map(len, row_group))
                row_group = list(islice(slices, _BATCHES_PER_ROW_GROUP))
        return {"symbol": symbol, "name": name, "row_count": row_count}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_symbol = groupby(_symbol_slices(batches), itemgetter(0))
        files = (
            write_file(symbol, map(itemgetter(1), slices))
            for symbol, slices in by_symbol
        )
        while entries := list(islice(files, _BATCH_FILES)):
            yield pa.RecordBatch.from_pylist(entries, index_schema)

    return (
        df.hint("rebalance", "symbol")
        .sortWithinPartitions("symbol")
        .mapInArrow(write_partition, SYMBOL_FILE)
    )


def read_symbol_files(
    index_df: DataFrame,
    location: Location,
    schema: StructType,
    max_files: int,
    max_rows: int,
) -> DataFrame:
    """Read the files listed in `index_df` from `location`.

    `max_files` and `max_rows` are upper bounds on the input size, used to choose the number of tasks.
    Columns of `schema` that exist in the index, such as `symbol`, are populated from the index.
    """
    folder = location.for_tasks()
    index_columns = [name for name in schema.names if name in index_df.columns]

    def add_index_columns(
        entries: pa.RecordBatch,
        data_batches: list[pa.RecordBatch],
        file_indices: list[int],
    ) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(data_batches).combine_chunks()
        for name in index_columns:
            table = table.append_column(name, entries[name].take(file_indices))
        return table.select(schema.names).to_batches()

    def read_partition(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in index_batches:
            data_batches, file_indices = [], []
            for file_index, name in enumerate(entries["name"].to_pylist()):
                with folder.open(name) as file:
                    for batch in pq.ParquetFile(file).iter_batches(
                        _BATCH_ROWS, use_threads=False
                    ):
                        data_batches.append(batch)
                        file_indices += [file_index] * len(batch)
                        if (
                            len(file_indices) >= _BATCH_ROWS
                            or len(data_batches) >= _BATCH_FILES
                        ):
                            yield from add_index_columns(
                                entries, data_batches, file_indices
                            )
                            data_batches, file_indices = [], []
            if data_batches:
                yield from add_index_columns(entries, data_batches, file_indices)

    num_cores = index_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(max_files, num_cores),
        math.ceil(max_files / _FILES_PER_TASK + max_rows / _ROWS_PER_TASK),
    )
    return index_df.repartition(num_tasks, "name").mapInArrow(read_partition, schema)


def _folder_name(symbol: str | None) -> str:
    value = (
        _NULL_PARTITION
        if symbol is None
        else _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", symbol)
    )
    return f"symbol={value}"


def _symbol_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Yield `(symbol, slice)` for each run of consecutive rows with the same symbol, dropping the `symbol` column."""
    for batch in batches:
        runs = pc.run_end_encode(batch["symbol"])
        values = batch.drop_columns("symbol")
        start = 0
        for symbol, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield symbol, values[start:end]
            start = end
