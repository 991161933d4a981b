"""A Parquet table that supports streaming upserts without a table format on the classpath."""

import time
from collections import deque
from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from pricelake.sources.datasets import Dataset, partition_values, read_folders
from pricelake.sources.storage import Location

RETENTION_SETTING = "spark.pricelake.versionRetentionSeconds"
_DEFAULT_RETENTION_SECONDS = 600
_DEFAULT_PARTITION = "all"


class MergedTable:
    """A single-writer, copy-on-write table in which a merge rewrites only the affected partitions.

    Each merge writes new folders and then commits a small manifest mapping every partition to its current
    folder. Files are immutable, so readers see a consistent snapshot even if a merge fails partway.
    The manifest also stores the merge's label, which makes replaying the last micro-batch a no-op.

    `partition_expr` maps a row to its partition value, a date or an integer. Without it, every merge
    rewrites the whole table, which suits state with only a few rows per symbol.

    The writer deletes the versions it created once they have been superseded for the retention period,
    which limits how long a read may take. Versions left by earlier runs are listed by `superseded_folders`.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_expr: Column | None = None,
    ) -> None:
        self.location = location
        self.schema = schema
        self._part = partition_expr
        self._own: set[str] = set()
        self._retiring: deque[tuple[float, str]] = deque()

    @cached_property
    def _head(self) -> dict:
        """The latest commit, loaded once and then updated in memory by the writer."""
        return self._last_commit()

    def _last_commit(self) -> dict:
        commits = self.location.glob("_commits/[0-9]*.json")
        return (
            commits[-1].read_record()
            if commits
            else {"version": 0, "label": None, "folders": {}}
        )

    @property
    def last_label(self) -> str | None:
        """The label of the last committed merge, or None for a new table."""
        return self._head["label"]

    @property
    def parts(self) -> set[str]:
        """The partitions in the current snapshot."""
        return set(self._head["folders"])

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, regardless of which writer committed it."""
        return self._rows(self._last_commit()["folders"].values())

    def current(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read this writer's current snapshot, optionally restricted to `partitions`."""
        folders = self._head["folders"]
        return self._rows(
            [
                folders[partition]
                for partition in folders
                if partitions is None or partition in partitions
            ]
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return (
            {_DEFAULT_PARTITION}
            if self._part is None
            else partition_values(df, self._part)
        )

    def commit(
        self,
        label: str,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        **measures: Column,
    ) -> dict:
        """Overwrite `partitions`, or the whole table, with `df`. Return the row count and observed `measures`."""
        if label == self.last_label:
            return self._head["measures"]
        version = self._head["version"] + 1
        version_folder = f"v{version:012d}"
        commit_path = f"_commits/{version:012d}.json"
        if self._part is None:
            metrics = Dataset(self.location / version_folder).replace(
                df.select(*self.schema.names), **measures
            )
            new_folders = {_DEFAULT_PARTITION: version_folder}
        else:
            partitioned_df = df.select(*self.schema.names, self._part.alias("part"))
            metrics = Dataset(self.location / version_folder, ["part"]).replace(
                partitioned_df, **measures
            )
            written_partitions = (
                folder.path.rpartition("=")[2]
                for folder in (self.location / version_folder).glob("part=*")
            )
            new_folders = {
                partition: f"{version_folder}/part={partition}"
                for partition in written_partitions
            }
        retained_folders = {
            partition: folder
            for partition, folder in self._head["folders"].items()
            if partitions is not None and partition not in partitions
        }
        head = {
            "version": version,
            "label": label,
            "folders": {**retained_folders, **new_folders},
            "measures": metrics,
        }
        (self.location / commit_path).write_record(head)
        self._head = head
        self._own |= {version_folder, commit_path}
        self._retire(needed={commit_path, *_version_folders(head)})
        return metrics

    def merge(
        self,
        label: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `merge_fn(existing_df, updates_df)`."""
        if label != self.last_label:
            partitions = self.parts_of(updates_df)
            self.commit(
                label, merge_fn(self.current(partitions), updates_df), partitions
            )

    def upsert(
        self, label: str, updates_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Insert `updates_df`, replacing existing rows that match on `key_columns`."""
        self.merge(
            label,
            updates_df,
            lambda target_df, source_df: target_df.join(
                source_df, list(key_columns), "left_anti"
            ).unionByName(source_df),
        )

    def superseded_folders(self) -> list[Location]:
        """List the superseded version folders that a retention job may delete once their readers finish."""
        head = self._last_commit()
        referenced_folders = _version_folders(head)
        versions = {
            folder.path.rpartition("/")[2]: folder
            for folder in self.location.glob("v[0-9]*")
        }
        return [
            folder
            for name, folder in versions.items()
            if name not in referenced_folders and int(name[1:]) < head["version"]
        ]

    def _retire(self, needed: set[str]) -> None:
        now = time.monotonic()
        retention_seconds = self.location.spark.conf.get(
            RETENTION_SETTING, str(_DEFAULT_RETENTION_SECONDS)
        )
        self._retiring.extend(
            (now + float(retention_seconds), name) for name in self._own - needed
        )
        self._own &= needed
        while self._retiring and self._retiring[0][0] <= now:
            (self.location / self._retiring.popleft()[1]).remove()

    def _rows(self, folders: Collection[str]) -> DataFrame:
        return read_folders(
            self.location.spark,
            [self.location / folder for folder in folders],
            self.schema,
        )


def _version_folders(commit: dict) -> set[str]:
    return {folder.partition("/")[0] for folder in commit["folders"].values()}
