"""Scheduled topic consumers, with a run log that records the metrics of each run."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from pricelake.schemas import INTEGER, TEXT, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.topics import BATCH_MESSAGES, Topic
from pricelake.streaming.batches import read_batch_reports
from pricelake.streaming.landing import (
    StartPosition,
    land_bars,
    land_ticks,
    initialize_start_position,
)

_CONSUMERS = {"bars": land_bars, "ticks": land_ticks}
_COUNTS_SCHEMA = record(
    skipped=INTEGER, consumed=INTEGER, written=INTEGER, rejected=INTEGER
)
_RUN_SCHEMA = record(
    record(topic=TEXT, run=IntegerType()),
    _COUNTS_SCHEMA,
    end_seq=INTEGER,
    largest_batch=INTEGER,
    batch_limit=INTEGER,
)


def run_consumer(
    name: str,
    topic: Topic,
    lake: Lake,
    start_position: StartPosition = "earliest",
    batch_limit: int = BATCH_MESSAGES,
) -> None:
    """Land the backlog of the `bars` or `ticks` topic and record the run in the run log.

    `start_position` applies only to a consumer's first run. Counts from an interrupted run are included in the next.
    """
    progress = lake.progress(f"land_{name}")
    run_log_dir = lake.report("consumer_runs")
    initialize_start_position(topic.stream(), progress, start_position)
    _CONSUMERS[name](
        topic.stream(), lake, progress, interval=None, batch_limit=batch_limit
    ).awaitTermination()

    run_files = run_log_dir.glob(f"{name}-*.json")
    prev_run = (
        run_files[-1].read_record()
        if run_files
        else {"run": 0, "reports": 0, "end_seq": None}
    )
    reports = read_batch_reports(progress, skip=prev_run["reports"])
    run = {
        "topic": name,
        "run": prev_run["run"] + 1,
        **{
            metric: sum(report.get(metric, 0) for report in reports)
            for metric in _COUNTS_SCHEMA.names
        },
        "end_seq": max(
            {entry["end_seq"] for entry in [prev_run, *reports]} - {None}, default=None
        ),
        "largest_batch": max(
            (report.get("consumed", 0) for report in reports), default=0
        ),
        "batch_limit": batch_limit,
        "reports": prev_run["reports"] + len(reports),
    }
    (run_log_dir / f"{name}-{run['run']:08d}.json").write_record(run)


def consumer_runs(lake: Lake) -> DataFrame:
    """Read the run log: skipped, consumed, written and rejected message counts and the last `seq` per topic and run."""
    return Dataset(lake.report("consumer_runs"), file_format="json").read(_RUN_SCHEMA)
