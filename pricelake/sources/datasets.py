"""Plain Parquet or CSV datasets with idempotent writes."""

import dataclasses
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions.frames import ColumnLike, column
from pricelake.session import scoped_settings
from pricelake.sources.storage import Location

_MAX_PARTITIONS = 1_000_000

# Each task commits its own files, avoiding renames at job commit. This is safe for paths that have no readers yet.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}
# On a mounted disk, Hadoop's checksum files would double the number of files.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# With many output partitions, opening files costs more than writing them, so use every core.
MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


@dataclass(frozen=True)
class Dataset:
    """A file-based dataset that any Spark or Arrow reader can open, with optional Hive-style partitioning.

    With `rebalance`, each partition is written by one task, or by several if it is too large
    for one. This adds a shuffle, which is not worthwhile for a few large partitions.
    """

    location: Location
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)
    rebalance: bool = True

    def replace(self, rows: DataFrame, **measures: Column) -> dict:
        """Overwrite the dataset with `rows`. Return the row count and `measures` observed during the write."""
        observation = Observation()
        measures = {"rows": F.count("*"), **measures}
        if self.partition_by and self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        observed_df = rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
        writer = (
            observed_df.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )
        with scoped_settings(
            rows.sparkSession, MAX_PARALLELISM_SETTINGS if self.partition_by else {}
        ):
            writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
                self.location.path
            )
        return observation.get

    def append_once(self, rows: DataFrame, label: str) -> int:
        """Append `rows` using `label` as the idempotency key. Return the row count committed for that label.

        Files are staged in a hidden folder, a commit marker is written, and the executors move the files into place.
        A retry rewrites the files if the marker is missing; otherwise it only moves those still in staging.
        """
        commit_marker = self.location / f"_sealed/{label}.json"
        staging_path = f"_staging/{uuid.uuid4().hex}"
        if not commit_marker.exists():
            options = {**self.options, **_COMMIT_IN_TASKS, **NO_CHECKSUM_FILES}
            staging_dataset = dataclasses.replace(
                self, location=self.location / staging_path, options=options
            )
            commit_marker.write_record(
                {**staging_dataset.replace(rows), "staging": staging_path}
            )
        commit = commit_marker.read_record()
        if commit["rows"] and (self.location / commit["staging"]).exists():
            self.location.move_files_up(commit["staging"])
        if commit["staging"] == staging_path:
            (self.location / staging_path).remove()
        return commit["rows"]

    def read(
        self,
        schema: StructType,
        folders: Sequence[str] | None = None,
        **options: object,
    ) -> DataFrame:
        """Read the dataset, or only the given partition `folders`. Missing paths are treated as empty."""
        roots = (
            [self.location]
            if folders is None
            else [self.location / folder for folder in folders]
        )
        roots = [root for root in roots if root.exists()]
        options = {"basePath": self.location.path, **self.options, **options}
        return read_folders(
            self.location.spark, roots, schema, self.file_format, **options
        )


def partition_values(rows: DataFrame, partition_col: ColumnLike) -> set[str]:
    """Return the distinct values of a partition column, such as a date or hour, formatted as in partition paths."""
    distinct_df = (
        rows.select(column(partition_col).alias("value"))
        .distinct()
        .selectExpr("string(value)")
    )
    values = {value for (value,) in distinct_df.head(_MAX_PARTITIONS + 1)}
    if len(values) > _MAX_PARTITIONS:
        raise ValueError(
            f"The rows span more than {_MAX_PARTITIONS} partitions; choose coarser ones."
        )
    return values


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty and can eliminate from joins and unions."""
    return (
        spark.range(0)
        .select(
            *(
                F.lit(None).cast(schema_field.dataType).alias(schema_field.name)
                for schema_field in schema
            )
        )
        .limit(0)
    )


def read_folders(
    spark: SparkSession,
    folders: Sequence[Location],
    schema: StructType,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read the files in `folders` into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return empty_table(spark, schema)
    # Spark would otherwise start one listing task for each of thousands of symbol partitions.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with scoped_settings(spark, listing_settings):
        reader = spark.read.format(file_format).schema(schema).options(**options)
        return reader.load([folder.literal for folder in folders]).select(*schema.names)


def materialize(rows: DataFrame, location: Location) -> DataFrame:
    """Overwrite the Parquet table at `location` with `rows` and read it back."""
    dataset = Dataset(location)
    dataset.replace(rows)
    return dataset.read(rows.schema)
