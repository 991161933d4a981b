"""Path operations for any file system that Spark supports. Handles only file names and small metadata records."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.task_files import TaskFolder

SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


@dataclass(frozen=True)
class Location:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def literal(self) -> str:
        """The path with glob characters escaped for Spark's readers."""
        return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete this path. Callers should only delete paths they created in the same run."""
        self._file_system.delete(self._hadoop_path, True)

    def for_tasks(self) -> TaskFolder:
        """Return an executor-side handle to this folder, resolving mount table links. The folder must exist."""
        resolved_path = self._file_system.resolvePath(
            self._file_system.makeQualified(self._hadoop_path)
        )
        return TaskFolder(
            resolved_path.toString(),
            self.spark._jsc.hadoopConfiguration().get("fs.s3a.endpoint"),
        )

    def file_names(self, pattern: str = "*") -> DataFrame:
        """Recursively list the data files under this folder, with their relative paths in a `name` column."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=pattern
        )
        name_start = len(re.sub(SCHEME_AND_HOST, "", self.uri).rstrip("/")) + 2
        name = F.substr(
            F.regexp_replace("path", SCHEME_AND_HOST, ""), F.lit(name_start)
        )
        return reader.load(self.literal).select(name.alias("name"))

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this folder that match `pattern`, sorted by path."""
        statuses = (
            self._file_system.globStatus(
                (Location(self.spark, self.literal) / pattern)._hadoop_path
            )
            or []
        )
        return [
            Location(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def read_record(self) -> dict:
        """Read the JSON object written to this path by `write_record`."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, content: dict) -> None:
        """Atomically write a small JSON object to this path, which must not already exist."""
        folder, _, name = self.path.rpartition("/")
        temp_path = Location(
            self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}"
        )._hadoop_path
        stream = self._file_system.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self._rename(temp_path, self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to `target`, creating parent folders as needed."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        self._rename(self._hadoop_path, target._hadoop_path)

    def move_files_up(self, subfolder: str) -> None:
        """Move each data file in `subfolder` to the same relative path under this folder, using the executors."""
        task_folder = self.for_tasks()

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in batch["name"].to_pylist():
                    task_folder.move(f"{subfolder}/{name}", name)
                yield batch

        (self / subfolder).file_names().mapInArrow(
            move_files, "name string"
        ).write.format("noop").mode("append").save()

    def _rename(self, source: Any, target: Any) -> None:
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}")
