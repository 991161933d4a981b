"""Executor-side file operations that Spark's readers and writers lack: custom file names, moves and byte-range reads.

Tasks use Arrow's file systems, which support shared mounts, HDFS, S3, GCS and Azure, and read credentials from the
executor's environment. As with Spark itself, a `file:` directory must be mounted on every node.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyarrow import fs


@dataclass(frozen=True)
class TaskFolder:
    """A serializable directory handle for tasks; see `Location.for_tasks`. File names are relative to the directory."""

    uri: str
    s3_endpoint: str | None = None

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access with `read_at(length, offset)`."""
        filesystem, root = self._store
        return filesystem.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that a retried task can safely overwrite it."""
        # Keep the temp file next to its target to avoid lock contention on a directory shared by all tasks.
        (filesystem, root), temp_path = self._store, posixpath.join(
            posixpath.dirname(name), f".{uuid.uuid4().hex}"
        )
        filesystem.create_dir(f"{root}/{name}".rpartition("/")[0])
        with filesystem.open_output_stream(
            f"{root}/{temp_path}", compression=None, buffer_size=2**16
        ) as stream:
            yield stream
        self.move(temp_path, name)

    def move(self, source: str, target: str) -> None:
        """Move a file, unless a previous task attempt already moved it."""
        filesystem, root = self._store
        if posixpath.dirname(source) != posixpath.dirname(target):
            filesystem.create_dir(f"{root}/{target}".rpartition("/")[0])
        try:
            filesystem.move(f"{root}/{source}", f"{root}/{target}")
        except OSError:
            source_file, target_file = filesystem.get_file_info(
                [f"{root}/{source}", f"{root}/{target}"]
            )
            if source_file.is_file or not target_file.is_file:
                raise

    @property
    def arrow_uri(self) -> str:
        """The Arrow-compatible URI, with a percent-encoded path and the endpoint of any S3-compatible store."""
        scheme, _, raw_path = self.uri.partition(":")
        path = quote(raw_path, safe="/:@")
        if scheme == "file":
            return f"file:///{path.lstrip('/')}"
        if scheme != "s3a":
            return f"{scheme}:{path}"
        protocol, _, host = (self.s3_endpoint or "").rpartition("://")
        endpoint_query = urlencode(
            {"endpoint_override": host, "scheme": protocol or "https"}
        )
        return f"s3:{path}?{endpoint_query}" if host else f"s3:{path}"

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.arrow_uri)
