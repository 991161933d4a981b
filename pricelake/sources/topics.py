"""Topics of keyed messages, backed by Kafka or by files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import MESSAGE
from pricelake.sources.datasets import Dataset
from pricelake.sources.storage import Location

BATCH_MESSAGES = 5_000_000
_BATCH_BYTES = 256 * 2**20


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame, label: str) -> int:
        """Publish `(key, value)` rows and return the row count. `label` identifies the batch across retries."""

    def stream(self) -> DataFrame:
        """Return a message stream with columns `seq`, `key`, `value` and `arrived_at`."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a directory of Parquet files. Supports multiple publishers.

    Each batch label is published exactly once. There are no offsets, so `seq` is null. Micro-batches
    have a byte limit, unless the file source `options` override it.
    """

    location: Location
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str) -> int:
        """Append the messages, unless this batch label was already published."""
        timestamped_df = messages.select(
            "key", "value", F.current_timestamp().alias("arrived_at")
        )
        return Dataset(self.location).append_once(timestamped_df, label)

    def stream(self) -> DataFrame:
        """Stream the messages, starting from the earliest."""
        self.location.make_folder()
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": _BATCH_BYTES}
        )
        reader = self.location.spark.readStream.schema(MESSAGE).options(
            **{**rate_limit, **self.options}
        )
        return reader.parquet(self.location.literal)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return Dataset(self.location).read(MESSAGE)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to the connector.

    A commit marker under `receipts` prevents a completed batch from being republished. A batch that fails midway
    is resent in full, because Spark's Kafka sink provides at-least-once delivery.
    """

    spark: SparkSession
    servers: str
    name: str
    receipts: Location
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    batch_limit: int = BATCH_MESSAGES

    @property
    def connection(self) -> dict[str, str]:
        """Connector options shared by the reader and writer."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def publish(self, messages: DataFrame, label: str) -> int:
        """Publish the messages, unless this batch label already has a commit marker."""
        commit_marker = self.receipts / f"{label}.json"
        if not commit_marker.exists():
            observation = Observation()
            observed_df = messages.select("key", "value").observe(
                observation, F.count("*").alias("rows")
            )
            observed_df.write.format(self.connector).options(
                **self.connection, topic=self.name
            ).mode("append").save()
            commit_marker.write_record(observation.get)
        return commit_marker.read_record()["rows"]

    def stream(self) -> DataFrame:
        """Stream messages from `starting_offsets`, at most `batch_limit` per micro-batch.

        `seq` is the Kafka offset, which orders messages with the same key.
        """
        read_options = {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
        }
        reader = self.spark.readStream.format(self.connector).option(
            "maxOffsetsPerTrigger", self.batch_limit
        )
        reader = reader.options(**{**read_options, **self.connection})
        return reader.load().selectExpr(
            "offset AS seq", "key", "value", "timestamp AS arrived_at"
        )
