"""Replays the bar topic's dead-letter queue, recovering messages that can be repaired from their own payload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from pricelake.operators.messages import recover_rejected_bars
from pricelake.schemas import INTEGER, STAMPED_BAR, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.raw_zone import append_bars
from pricelake.sources.topics import FileTopic
from pricelake.streaming.batches import start_batches
from pricelake.workspace import cached

_REPLAY_RESULT_SCHEMA = record(
    record(seq=INTEGER, recovered=BooleanType()), STAMPED_BAR
)


def replay_rejected_bars(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Idempotently ingest every message in `rejected/bar_messages` that `recover_rejected_bars` recovers.

    The dead-letter queue is streamed but never modified, so unrecovered messages remain with their rejection reason.
    """

    def replay_batch(batch: DataFrame, label: str) -> dict[str, int]:
        with cached(recover_rejected_bars(batch)) as results:
            recovered_count = append_bars(
                results.filter(F.col("recovered")), lake, label
            )
            return {
                "replayed": _get_replay_dataset(lake).append_once(results, label),
                "recovered": recovered_count,
            }

    dead_letters = FileTopic(lake.rejected("bar_messages")).stream()
    return start_batches(
        dead_letters, replay_batch, lake.progress("replay_rejected_bars"), interval
    )


def read_replayed_bars(lake: Lake) -> DataFrame:
    """Return each replayed message's `seq`, its `recovered` flag and, if recovered, its bar."""
    return _get_replay_dataset(lake).read(_REPLAY_RESULT_SCHEMA)


def _get_replay_dataset(lake: Lake) -> Dataset:
    return Dataset(lake.report("replayed_bars"))
