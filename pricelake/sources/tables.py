"""Readers for the input tables, each stored as a Parquet file or dataset named `<name>.parquet` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import TABLES
from pricelake.sources.storage import Location

BATCH_BYTES_SETTING = "spark.pricelake.batchBytes"
_BATCH_BYTES_PER_CORE = 64 * 2**20


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of table `name` in `data_dir`."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        table_location(spark, data_dir, name).literal
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that also picks up new files.

    Files are processed in arrival order, with a byte limit per micro-batch.
    """
    default_max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return _file_stream(
        spark,
        data_dir,
        name,
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes)),
    )


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table for queries that process rows in `seq` order, regardless of file layout.

    Each trigger includes all available files, and `start_ordered_stream` splits their rows into bounded chunks.
    """
    return _file_stream(spark, data_dir, name)


def _file_stream(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    location = table_location(spark, data_dir, name)
    if not location.exists():
        raise FileNotFoundError(f"There is no table at {location.path}")
    # The file source accepts a single file only if it is given as a glob pattern.
    pattern = f"{Location(spark, str(data_dir)).literal}/{{{name}.parquet}}"
    return spark.readStream.schema(TABLES[name]).options(**options).parquet(pattern)
