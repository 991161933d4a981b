"""Consumers that ingest each topic message into a raw zone exactly once."""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.messages import decode_bars, decode_ticks, split_malformed
from pricelake.schemas import MESSAGE, TEXT, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.raw_zone import ROWS_PER_FILE, append_bars, append_ticks
from pricelake.sources.storage import Location
from pricelake.sources.topics import BATCH_MESSAGES
from pricelake.streaming.batches import repartition_across_cores, start_batches
from pricelake.streaming.portions import MicroBatchChunker
from pricelake.workspace import cached

REJECTED_MESSAGE_SCHEMA = record(MESSAGE, reason=TEXT)

StartPosition = Literal["earliest", "latest"]


def initialize_start_position(
    messages: DataFrame, progress: Location, position: StartPosition
) -> None:
    """Set the start position of a new consumer. With `latest`, all existing messages are reported as skipped.

    Saved progress takes precedence over `position`, even if the consumer has not processed any messages yet.
    """

    def skip_batch(batch: DataFrame, label: str) -> dict[str, int]:
        return (
            batch.selectExpr("count(*) AS skipped", "max(seq) AS end_seq")
            .first()
            .asDict()
        )

    position_file = progress / "start.json"
    initialized_marker = progress / "started.json"
    if not progress.exists():
        position_file.write_record({"position": position})
    if position_file.exists() and not initialized_marker.exists():
        if position_file.read_record()["position"] == "latest":
            start_batches(messages, skip_batch, progress, None).awaitTermination()
        initialized_marker.write_record({})


def land_bars(
    messages: DataFrame,
    lake: Lake,
    progress: Location,
    interval: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    batch_limit: int = BATCH_MESSAGES,
    rebalance: bool = True,
) -> StreamingQuery:
    """Ingest a stream of bar messages as CSV partitioned by ingestion date, at most `batch_limit` at a time.

    Malformed messages are written to `rejected/bar_messages` with a rejection reason. Without an `interval`,
    the consumer stops once it has caught up. See `Dataset` for `rebalance`.
    """

    def append_batch(bars: DataFrame, label: str) -> int:
        return append_bars(bars, lake, label, rows_per_file, rebalance)

    return _start_ingestion(
        messages,
        decode_bars,
        append_batch,
        lake.rejected("bar_messages"),
        progress,
        interval,
        batch_limit,
    )


def land_ticks(
    messages: DataFrame,
    lake: Lake,
    progress: Location,
    interval: str | None = "60 seconds",
    rows_per_file: int = ROWS_PER_FILE,
    time_column: str = "arrived_at",
    batch_limit: int = BATCH_MESSAGES,
    keep_empty: bool = False,
) -> StreamingQuery:
    """Ingest a stream of tick messages from either feed as CSV partitioned by hour, every `interval`.

    Partitioning uses arrival time by default. With `time_column="timestamp"` it uses event time, so a replay
    writes to the same partitions; ticks without a timestamp fall back to arrival time. Messages that are
    not JSON objects go to `rejected/tick_messages`. Empty symbols are written as null unless `keep_empty` is set.
    """

    def append_batch(ticks: DataFrame, label: str) -> int:
        timestamped_df = ticks.withColumn(
            "folder_time", F.coalesce(time_column, "arrived_at")
        )
        return append_ticks(timestamped_df, lake, label, "folder_time", rows_per_file)

    decode = partial(decode_ticks, keep_empty=keep_empty)
    return _start_ingestion(
        messages,
        decode,
        append_batch,
        lake.rejected("tick_messages"),
        progress,
        interval,
        batch_limit,
    )


def drop_accepted_payloads(decoded_df: DataFrame) -> DataFrame:
    """Keep the key and value only for rejected messages, which halves the size of a cached batch."""
    payload_columns = {
        name: F.when(F.col("reason").isNotNull(), F.col(name))
        for name in ("key", "value")
    }
    return decoded_df.withColumns(payload_columns).drop("message_key")


def set_aside(rejected_df: DataFrame, location: Location, label: str) -> int:
    """Quarantine rejected messages byte for byte, once per batch label, and return the row count."""
    return Dataset(location).append_once(
        rejected_df.select(*REJECTED_MESSAGE_SCHEMA.names), label
    )


def _start_ingestion(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    append_batch: Callable[[DataFrame, str], int],
    rejected_location: Location,
    progress: Location,
    interval: str | None,
    batch_limit: int,
) -> StreamingQuery:
    chunker = MicroBatchChunker(progress, batch_limit)

    def write_chunk(
        end_seq: int | None, chunk: DataFrame, label: str
    ) -> dict[str, int]:
        with cached(
            drop_accepted_payloads(decode(repartition_across_cores(chunk)))
        ) as decoded_df:
            valid_df, malformed_df = split_malformed(decoded_df)
            written_count = append_batch(valid_df, label)
            rejected_count = set_aside(malformed_df, rejected_location, label)
        return {
            "consumed": written_count + rejected_count,
            "written": written_count,
            "rejected": rejected_count,
            "end_seq": end_seq,
        }

    def process_batch(batch: DataFrame, label: str) -> dict[str, int] | None:
        row_count, end_seq = batch.agg(F.count("*"), F.max("seq")).first()
        return chunker.run(
            batch,
            row_count,
            label,
            partial(write_chunk, end_seq),
            has_seq=end_seq is not None,
        )

    return start_batches(messages, process_batch, progress, interval)
