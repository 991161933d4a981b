"""Helpers for running `foreachBatch` handlers with support for exactly-once processing."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.session import scoped_settings
from pricelake.sources.storage import Location
from pricelake.workspace import cached

log = logging.getLogger(__name__)

# Defaults that the session can override: keep state on local disk instead of the heap, with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], dict[str, int] | None]


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    progress: Location,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch, label)` on each micro-batch of `stream`.

    The query triggers every `interval`; if None, it processes the available data and stops. Spark commits
    a batch under `progress` only after `handler` returns, and otherwise replays it with the same
    label, which sinks use as an idempotency key. Counts returned by `handler` are
    logged and saved for `read_batch_reports`.
    """
    checkpoint = progress / "checkpoint"
    writer_id = _writer_id(checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{writer_id}-{batch_id:010d}"
        if counts := handler(batch, label):
            report_batch(progress, label, counts)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return stream_writer.option("checkpointLocation", checkpoint.path).start()


def start_updates(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    progress: Location,
    interval: str | None,
) -> StreamingQuery:
    """Run an aggregation through `start_batches` in update mode. `handler` receives the groups changed by each batch."""

    def handle_changes(batch: DataFrame, label: str) -> dict[str, int] | None:
        with _materialize_batch(batch) as changes:
            return handler(changes, label)

    spark = aggregated_df.sparkSession
    missing_settings = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with scoped_settings(spark, missing_settings):
        return start_batches(
            aggregated_df, handle_changes, progress, interval, "update"
        )


def repartition_across_cores(batch: DataFrame) -> DataFrame:
    """Repartition messages across all cores, since a topic may have one partition and parsing costs more than a shuffle."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)


def is_interrupted(progress: Location) -> bool:
    """Return whether a stopped query has an uncommitted micro-batch that will be replayed on restart."""
    started_ids, committed_ids = (
        {
            entry.path.rpartition("/")[2]
            for entry in progress.glob(f"checkpoint/{log_name}/[0-9]*")
        }
        for log_name in ("offsets", "commits")
    )
    return bool(started_ids) and max(started_ids, key=int) not in committed_ids


def is_reported(progress: Location, label: str) -> bool:
    """Return whether a report exists for this label, which means the batch was fully processed."""
    return (progress / f"reports/{label}.json").exists()


def report_batch(progress: Location, label: str, counts: dict[str, int]) -> None:
    """Log and save counts once per label. Labels are `<writer>-<batch>` or `<writer>-<batch>-<chunk>`."""
    if not is_reported(progress, label):
        report = (
            dict(zip(("batch", "portion"), map(int, label.split("-")[1:]))) | counts
        )
        (progress / f"reports/{label}.json").write_record(report)
        log.info("%s: %s", progress.path, report)


def read_batch_reports(progress: Location, skip: int = 0) -> list[dict[str, int]]:
    """Return the reports of a query's completed micro-batches or chunks in order, omitting the first `skip`."""
    return [report.read_record() for report in progress.glob("reports/*.json")[skip:]]


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, or raise the error of the first one that fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


@contextmanager
def _materialize_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Fully evaluate an aggregation's batch, so the state store is updated even if the sink skips a replayed batch."""
    # The no-op coalesce hides the batch's sort order, which can reference dropped columns and break caching.
    state_partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(batch.coalesce(state_partitions)) as cached_df:
        cached_df.count()
        yield cached_df


def _writer_id(checkpoint: Location) -> str:
    """Get or create the ID that distinguishes this query's batches from those of other queries or earlier checkpoints."""
    id_file = checkpoint / "writer.json"
    if not id_file.exists():
        id_file.write_record({"id": uuid.uuid4().hex})
    return id_file.read_record()["id"]
