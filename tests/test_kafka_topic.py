"""Tests for KafkaTopic using a fake connector data source. No broker is required."""

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from pricelake.operators.messages import encode_messages
from pricelake.schemas import TICK
from pricelake.sources.raw_zone import read_landed_ticks
from pricelake.sources.topics import BATCH_MESSAGES, KafkaTopic
from pricelake.streaming.landing import land_ticks
from tests.support import assert_rows, parse_utc, frame


def fake_kafka_connector():
    """Return a data source with Kafka's options and columns that stores each topic as a file in the "server" directory."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.log = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, rows):
            with self.log.open("a") as log_file:
                log_file.writelines(
                    json.dumps([row.key.decode(), row.value.decode()]) + "\n"
                    for row in rows
                )
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            assert int(options["maxOffsetsPerTrigger"]) == BATCH_MESSAGES
            self.log = Path(options["kafka.bootstrap.servers"], options["subscribe"])

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            messages = list(
                enumerate(map(json.loads, self.log.read_text().splitlines()))
            )
            broker_timestamp = datetime(2025, 12, 30, 11, tzinfo=UTC)
            rows = [
                (key.encode(), value.encode(), offset, broker_timestamp)
                for offset, (key, value) in messages
            ]
            return iter(rows[start["offset"] :]), {"offset": len(rows)}

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "key binary, value binary, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    return FakeKafkaDataSource


def test_publish_is_idempotent_and_landing_partitions_by_broker_timestamp(
    spark, lake, tmp_path
):
    spark.dataSource.register(fake_kafka_connector())
    topic = KafkaTopic(
        spark,
        str(tmp_path),
        "ticks",
        lake.progress("receipts"),
        connector="kafka_stand_in",
    )
    tick = ("A", 1.5, 0.5, 50.0, 100, parse_utc("2025-12-30 10:00"))
    messages_df = encode_messages(frame(spark, TICK, [tick]), TICK)
    assert [topic.publish(messages_df, "first") for _ in range(2)] == [1, 1]
    land_ticks(
        topic.stream(), lake, lake.progress("land_ticks"), interval=None
    ).awaitTermination()
    assert_rows(read_landed_ticks(lake), [(*tick, "2025", "12", "30", "11")])
