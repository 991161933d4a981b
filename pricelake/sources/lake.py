"""Directory layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pricelake.sources.storage import Location


@dataclass(frozen=True)
class Lake:
    """Zone locations for a data lake rooted at a local path or an object-store URI such as `s3a://prices`."""

    spark: SparkSession
    root: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    @property
    def raw_bars(self) -> Location:
        """Location of raw bars: CSV with headers, partitioned by ingestion day."""
        return self / "raw/historical"

    @property
    def raw_ticks(self) -> Location:
        """Location of raw ticks: CSV with headers, partitioned by hour."""
        return self / "raw/realtime"

    @property
    def processed_bars(self) -> Location:
        """Location of processed bars: Parquet, partitioned by run date and symbol."""
        return self / "processed/historical"

    @property
    def superseded_runs(self) -> Location:
        """Location of processed runs that were replaced by a rerun."""
        return self / "processed/superseded"

    def curated(self, name: str) -> Location:
        """Return the location of a cleaned or derived table."""
        return self / f"curated/{name}"

    def rejected(self, name: str) -> Location:
        """Return the location of a job's rejected input, retained for inspection and replay."""
        return self / f"rejected/{name}"

    def report(self, name: str) -> Location:
        """Return the location of a job's audit report table."""
        return self / f"reports/{name}"

    def progress(self, name: str) -> Location:
        """Return the location of a stream's checkpoint state."""
        return self / f"progress/{name}"

    def topic(self, name: str) -> Location:
        """Return the location of a file-backed topic, used in place of a message broker."""
        return self / f"topics/{name}"

    def models(self, name: str) -> Location:
        """Return the location of a model's saved versions."""
        return self / f"models/{name}"
