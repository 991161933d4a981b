"""Spark session creation and configuration."""

import math
import re
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text is expensive to parse, so allow small file splits and shuffle partitions to spread the work across cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SMALL_TASK_BYTES = 16 * 2**20
_ROWS_PER_SHUFFLE_PART = 250_000

_scopes_lock = threading.Lock()
_replaced_values: defaultdict[tuple[int, str], list[str | None]] = defaultdict(list)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("pricelake").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def object_store_settings(endpoint: str, *, path_style: bool = True) -> dict[str, str]:
    """Return session settings that point `s3a://` paths at an S3-compatible store.

    TLS is enabled unless the endpoint starts with `http://`. Credentials come from Hadoop's default
    provider chain, such as the environment or an instance role, and never pass through the library.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings within a `with` block.

    Streams and jobs may share a session across threads, so a setting's original value is restored only
    when the last scope overriding it exits.
    """
    with _scopes_lock:
        for key, value in settings.items():
            _replaced_values[id(spark), key].append(spark.conf.get(key, None))
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _scopes_lock:
            for key in settings:
                _restore_setting(spark, key)


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager that caps task size for sorting narrow rows, so task count grows with the input.

    Spark sizes tasks by compressed bytes, but ticks and bars expand about tenfold in a sort. Shuffles get
    enough partitions for `row_count` rows, if provided. Smaller task sizes set on the session are preserved.
    """
    size_settings = {
        key: min(_parse_byte_size(spark.conf.get(key)), _SMALL_TASK_BYTES)
        for key in _TASK_SIZE_SETTINGS
    }
    num_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return scoped_settings(
        spark,
        {
            **size_settings,
            _SHUFFLE_PARTITIONS_SETTING: max(
                num_partitions, math.ceil(row_count / _ROWS_PER_SHUFFLE_PART)
            ),
        },
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _restore_setting(spark: SparkSession, key: str) -> None:
    previous_values = _replaced_values[id(spark), key]
    if (value := previous_values.pop()) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if not previous_values:
        del _replaced_values[id(spark), key]
