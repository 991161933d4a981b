"""Column and join helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.llm.words import text_chunks
from pricelake.session import scoped_settings
from pricelake.sources.storage import Location
from pricelake.workspace import checkpoint_eagerly

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_ROWS_SETTING = "spark.pricelake.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

Batches = Iterator[pa.RecordBatch]


def document_id() -> Column:
    """Return the `doc_id` column as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a `row` struct so they cannot collide with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MB, unless a size is already configured.

    Executors and Python workers both retain the buffers of their largest batch, which by default is 64 MB of text.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, "4m")


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` via `mapInArrow` to a DataFrame with a `text` column, rebatching the input with `text_chunks`."""
    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: func(text_chunks(batches)), schema)


def create_output_dir(spark: SparkSession, path: str) -> Location:
    """Create an output directory. Raises `FileExistsError` if it exists and is not empty."""
    output_dir = Location(spark, str(path))
    if output_dir.glob("*"):
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    return output_dir


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark delete the upstream shuffle files it no longer needs."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint_eagerly(df.select("*"))


def materialize_for_join(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table of fixed-width columns and hint how to join it to the documents.

    If its row count is within the broadcast threshold, it is broadcast to avoid shuffling the document text.
    Otherwise a sort-merge join is used, with the same result.
    """
    keys = checkpoint_and_free_shuffles(keys)
    broadcast_threshold = int(
        keys.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return keys.hint("broadcast" if keys.count() <= broadcast_threshold else "merge")


class _PickleByValue:
    """Pickles an object together with its class definition, which Spark does for task closures but not broadcasts."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size once per Python worker, whether or not this library is installed there."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
