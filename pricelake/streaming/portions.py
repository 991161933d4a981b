"""Processes a backlog in chunks with a bounded row count, in `seq` order, on any storage backend.

A source can at best limit its micro-batches by file count or bytes, and orders files by timestamp rather than
content. An oversized micro-batch is therefore sorted once, staged in the stream's progress directory and processed
one chunk at a time. Each chunk has its own label and report, so a restart resumes partway through the backlog.
"""

import math
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.schemas import INTEGER, TEXT, record
from pricelake.session import limit_task_size
from pricelake.sources.datasets import Dataset, read_folders
from pricelake.sources.merged_table import MergedTable
from pricelake.sources.storage import Location
from pricelake.streaming.batches import (
    BatchHandler,
    is_reported,
    report_batch,
    start_batches,
)

CHUNK_ROWS_SETTING = "spark.pricelake.portionRows"
_CHUNK_ROWS_PER_CORE = 2_000_000
# These cap the rows sorted by one task, regardless of backlog and chunk size.
_MAX_ROWS_PER_FILE = 250_000
_FILES_PER_SORT_TASK = 4

# Per symbol: the last `seq` seen and the row count in the latest micro-batch.
_ARRIVAL_STATS_SCHEMA = record(symbol=TEXT, last_seq=INTEGER, arrived=INTEGER)

OrderedHandler = Callable[[DataFrame, str, int], dict[str, int] | None]


class MicroBatchChunker:
    """Splits the micro-batches of one stream into chunks of at most `max_rows` rows."""

    def __init__(self, progress_dir: Location, max_rows: int):
        if max_rows < 1:
            raise ValueError("A portion must be allowed at least one row")
        self._progress = progress_dir
        self._limit = max_rows
        cores = progress_dir.spark.sparkContext.defaultParallelism
        self._files_per_portion = max(
            min(max_rows, cores), math.ceil(max_rows / _MAX_ROWS_PER_FILE)
        )
        self._rows_per_file = max_rows // self._files_per_portion
        self._last_plan: Location | None = None

    def run(
        self,
        batch: DataFrame,
        row_count: int,
        label: str,
        handler: BatchHandler,
        has_seq: bool = True,
    ) -> dict[str, int] | None:
        """Call `handler` on each unfinished chunk of `batch`. A batch within the row limit is a single chunk.

        If no row has a `seq`, there is no order to preserve; pass `has_seq=False` to skip the shuffle and sort.
        """
        # Persist the chunking plan so that a replay uses the same labels even if the row limit has changed.
        plan_file = self._progress / f"portions/{label}.json"
        staging_path = f"portions/{uuid.uuid4().hex}"
        if not plan_file.exists():
            if row_count > self._limit:
                write = self._write_slices if has_seq else self._write_unsorted_slices
                write(batch, row_count, self._progress / staging_path)
            plan_file.write_record(
                {
                    "slices": staging_path if row_count > self._limit else None,
                    "files": self._files_per_portion,
                }
            )
            if self._last_plan:
                self._last_plan.remove()
            self._last_plan = plan_file

        plan = plan_file.read_record()
        if plan["slices"] is None:
            return handler(batch, label)
        files = sorted(
            (self._progress / plan["slices"]).glob("part-*"),
            key=_parse_task_and_file_number,
        )
        for chunk_index, start in enumerate(range(0, len(files), plan["files"])):
            chunk_label = f"{label}-{chunk_index:08d}"
            if not is_reported(self._progress, chunk_label):
                chunk = read_folders(
                    batch.sparkSession,
                    files[start : start + plan["files"]],
                    batch.schema,
                )
                report_batch(
                    self._progress, chunk_label, handler(chunk, chunk_label) or {}
                )
        if plan["slices"] == staging_path:
            (self._progress / staging_path).remove()
        return None

    def _write_slices(
        self, batch: DataFrame, row_count: int, staging_dir: Location
    ) -> None:
        num_tasks = math.ceil(row_count / (self._rows_per_file * _FILES_PER_SORT_TASK))
        # The hash distributes rows with a null `seq` across partitions.
        sorted_df = batch.repartitionByRange(
            num_tasks, "seq", F.xxhash64(*batch.columns)
        ).sortWithinPartitions("seq")
        Dataset(
            staging_dir, options={"maxRecordsPerFile": self._rows_per_file}
        ).replace(sorted_df)

    def _write_unsorted_slices(
        self, batch: DataFrame, row_count: int, staging_dir: Location
    ) -> None:
        # Each task's last file is only partially filled, so many small tasks would produce many small chunks.
        num_tasks = math.ceil(row_count / (self._rows_per_file * _FILES_PER_SORT_TASK))
        Dataset(
            staging_dir, options={"maxRecordsPerFile": self._rows_per_file}
        ).replace(batch.coalesce(num_tasks))


def start_ordered_stream(
    stream: DataFrame,
    handler: OrderedHandler,
    progress_dir: Location,
    interval: str | None,
) -> StreamingQuery:
    """Call `handler(chunk, label, max_rows_per_symbol)` on bounded chunks, in `seq` order for each symbol.

    Rows within a micro-batch may be in any order. If a later micro-batch contains a `seq` at or below the last
    one seen for that symbol, the stream fails before that batch has any effect.
    """
    spark = stream.sparkSession
    stats_table = MergedTable(progress_dir / "arrivals", _ARRIVAL_STATS_SCHEMA)
    default_max_rows = _CHUNK_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    max_rows = int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_max_rows)))
    chunker = MicroBatchChunker(progress_dir, max_rows)

    def handle_batch(batch: DataFrame, label: str) -> dict[str, int] | None:
        metrics = stats_table.commit(
            label,
            _merge_arrival_stats(stats_table.current(), batch),
            total=F.sum("arrived"),
            most=F.max("arrived"),
        )
        row_count = metrics["total"] or 0
        max_rows_per_symbol = metrics["most"] or 0
        chunk_rows = min(row_count, max_rows)
        # A micro-batch has its own session, while state tables are read through the caller's session.
        with limit_task_size(batch.sparkSession, chunk_rows), limit_task_size(
            spark, chunk_rows
        ):
            return chunker.run(
                batch,
                row_count,
                label,
                lambda chunk, chunk_label: handler(
                    chunk, chunk_label, max_rows_per_symbol
                ),
            )

    return start_batches(stream, handle_batch, progress_dir, interval)


def _merge_arrival_stats(previous_stats: DataFrame, batch: DataFrame) -> DataFrame:
    combined_df = previous_stats.drop("arrived").unionByName(
        batch.select("symbol", "seq"), allowMissingColumns=True
    )
    error_msg = F.format_string(
        "%s is out of order: seq %d came after %d",
        "symbol",
        F.min("seq"),
        F.max("last_seq"),
    )
    last_seq = F.when(
        F.min("seq") <= F.max("last_seq"), F.raise_error(error_msg)
    ).otherwise(F.greatest(F.max("seq"), F.max("last_seq")))
    return combined_df.groupBy("symbol").agg(
        last_seq.alias("last_seq"), F.count("seq").alias("arrived")
    )


def _parse_task_and_file_number(file: Location) -> tuple[int, ...]:
    return tuple(
        map(int, re.search(r"/part-(\d+)-[^/]*-c(\d+)\.[^/]*$", file.path).groups())
    )
