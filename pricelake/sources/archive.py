"""Restore a raw zone from an archive table that has one (`path`, `content`) row per file."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.sources.lake import Lake
from pricelake.sources.storage import Location

# File names are derived from symbols. Spark skips names starting with `_` or `.`, Hadoop rejects colons,
# and `..` allows path traversal out of the lake, so these are percent-encoded, as is the percent sign itself.
_UNSAFE_PATH_CHARS = re.compile(r"[%:]|(?<![^/])[._]")


def _escape_path(path: str) -> str:
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", path)


def unescape_path(escaped_path: Column) -> Column:
    """Decode a path that was percent-encoded by `restore_files`."""
    return F.coalesce(
        F.try_url_decode(F.replace(escaped_path, F.lit("+"), F.lit("%2B"))),
        escaped_path,
    )


def restore_files(archive_df: DataFrame, lake: Lake) -> None:
    """Write each archived file atomically to its path under the lake root. Writes run on the executors."""
    root = Location(lake.spark, lake.root)
    root.make_folder()
    task_folder = root.for_tasks()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with task_folder.create(_escape_path(path)) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    archive_df.select("path", "content").mapInArrow(
        write_files, "path string"
    ).write.format("noop").mode("append").save()
