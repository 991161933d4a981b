"""Repair jobs for badly ingested raw data. They write new tables and never modify their input."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.times import day_partition_columns, utc_date
from pricelake.operators.bar_quality import bar_rules, with_broken_rules
from pricelake.operators.raw_files import (
    skipped_lines,
    sound_lines,
    drop_valid_line_text,
)
from pricelake.operators.tick_quality import with_spike_flags
from pricelake.schemas import STAMPED_BAR, TICK
from pricelake.sources.datasets import Dataset, materialize
from pricelake.sources.lake import Lake
from pricelake.sources.raw_zone import (
    bar_zone,
    list_raw_bar_days,
    read_raw_bars,
    read_raw_ticks,
)
from pricelake.workspace import cached

log = logging.getLogger(__name__)

_REPARTITION_JOB = "refile"


class RowsLostError(RuntimeError):
    """Raised when a job's output row counts do not add up to its input row count."""


def _reconcile_row_counts(
    job: str, input_count: int, valid_count: int, rejected_count: int
) -> None:
    if input_count != valid_count + rejected_count:
        raise RowsLostError(
            f"{job} read {input_count} rows, but kept {valid_count} and set aside {rejected_count}"
        )
    log.info(
        "%s read %d rows, kept %d and set aside %d",
        job,
        input_count,
        valid_count,
        rejected_count,
    )


def parse_raw_bar_zone(lake: Lake) -> DataFrame:
    """Parse the entire raw bar zone into one typed table. Malformed lines go to `rejected/raw_bar_zone`.

    The parsed lines are materialized in `curated/raw_bar_lines`, so the zone is parsed only once.
    """
    lines = materialize(
        drop_valid_line_text(read_raw_bars(lake)), lake.curated("raw_bar_lines")
    )
    Dataset(lake.rejected("raw_bar_zone")).replace(skipped_lines(lines))
    return sound_lines(lines)


def compact_ticks(lake: Lake) -> DataFrame:
    """Compact the raw tick zone's small files into `curated/ticks`, deduplicated and partitioned by event date.

    `copies` counts how many times a tick was ingested. Lines that are malformed or lack a symbol or timestamp go
    to `rejected/raw_tick_zone`.
    """
    no_symbol = F.col("symbol").isNull()
    no_timestamp = F.col("timestamp").isNull()
    reason = F.coalesce(
        "reason", F.when(no_symbol, "no_symbol").when(no_timestamp, "no_timestamp")
    )
    table = Dataset(lake.curated("ticks"), ["event_date"])
    with cached(
        drop_valid_line_text(read_raw_ticks(lake).withColumn("reason", reason))
    ) as lines:
        deduplicated = (
            sound_lines(lines).groupBy(*TICK.names).agg(F.count("*").alias("copies"))
        )
        ticks = deduplicated.select(utc_date("timestamp").alias("event_date"), "*")
        valid_metrics = table.replace(ticks, copies=F.sum("copies"))
        rejected_metrics = Dataset(lake.rejected("raw_tick_zone")).replace(
            skipped_lines(lines)
        )
        _reconcile_row_counts(
            "compact_ticks",
            lines.count(),
            valid_metrics["copies"] or 0,
            rejected_metrics["rows"],
        )
    return table.read(ticks.schema)


def refile_bars(source: Lake, target: Lake) -> DataFrame:
    """Rebuild the raw bar zone of `source` in `target` with one layout, no duplicates and correct date partitions.

    A row without a `batch_date` goes to the earliest partition it was found in. Returns the rows with
    their `copies` and `misfiled_copies` counts, as stored in the target's `reports/refiled_bars`.

    The target must not have raw bars of its own. A rerun only completes the first run's repair.
    """
    report = Dataset(target.report("refiled_bars"))
    if source.raw_bars.uri == target.raw_bars.uri or (
        list_raw_bar_days(target) and not report.location.exists()
    ):
        raise ValueError(
            f"{target.root} already has a raw bar zone; repair into a new lake."
        )
    with cached(drop_valid_line_text(read_raw_bars(source))) as lines:
        Dataset(target.rejected("refiled_lines")).append_once(
            skipped_lines(lines), _REPARTITION_JOB
        )
        bars = sound_lines(lines)
        has_folder_date = F.col("folder_date").isNotNull()
        Dataset(target.rejected("undated_folders")).append_once(
            bars.filter(~has_folder_date), _REPARTITION_JOB
        )
        deduplicated = _assign_partition_dates(bars.filter(has_folder_date))
        report.append_once(deduplicated, _REPARTITION_JOB)
    repaired = report.read(deduplicated.schema)
    partition_cols = day_partition_columns("folder_date")
    bar_zone(target).append_once(
        repaired.withColumns(partition_cols).select(
            *STAMPED_BAR.names, *partition_cols
        ),
        _REPARTITION_JOB,
    )
    return repaired


def _assign_partition_dates(bars: DataFrame) -> DataFrame:
    partition_counts = bars.groupBy(*STAMPED_BAR.names, "folder_date").count()
    bar_counts = partition_counts.groupBy(*STAMPED_BAR.names).agg(
        F.sum("count").alias("copies"),
        F.min("folder_date").alias("earliest"),
        F.min_by("count", "folder_date").alias("in_earliest"),
        F.sum(
            F.when(
                F.col("folder_date") == F.col("batch_date"), F.col("count")
            ).otherwise(0)
        ).alias("in_own"),
    )
    correct_partition_copies = F.when(
        F.col("batch_date").isNull(), F.col("in_earliest")
    ).otherwise(F.col("in_own"))
    return bar_counts.select(
        F.coalesce("batch_date", "earliest").alias("folder_date"),
        *STAMPED_BAR.names,
        "copies",
        (F.col("copies") - correct_partition_copies).alias("misfiled_copies"),
    )


def validate_bars(bars: DataFrame, lake: Lake) -> tuple[DataFrame, dict[str, int]]:
    """Split bars into `curated/clean_bars` and `rejected/quarantined_bars`.

    Returns the quarantine, whose `reasons` list every broken rule, and the number of rows per rule.
    """
    checked = with_broken_rules(bars)
    is_clean = F.col("reasons") == ""
    clean_metrics = Dataset(lake.curated("clean_bars")).replace(
        checked.filter(is_clean).drop("reasons")
    )
    quarantine = Dataset(lake.rejected("quarantined_bars"))
    violation_counts = quarantine.replace(
        checked.filter(~is_clean),
        **{rule: F.count_if(is_violated) for rule, is_violated in bar_rules().items()},
    )
    _reconcile_row_counts(
        "validate_bars",
        bars.count(),
        clean_metrics["rows"],
        violation_counts.pop("rows"),
    )
    log.info("Rows per broken rule: %s", violation_counts)
    return quarantine.read(checked.schema), violation_counts


def remove_tick_spikes(ticks: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Split priced ticks into clean ticks and spikes, and return both.

    They are written in one pass, as the `verdict=clean` and `verdict=spike` partitions of `curated/screened_ticks`.
    """
    flagged = with_spike_flags(ticks)
    table = Dataset(lake.curated("screened_ticks"), ["verdict"], rebalance=False)
    table.replace(
        flagged.withColumn(
            "verdict", F.when(F.col("is_spike"), "spike").otherwise("clean")
        ).drop("is_spike")
    )
    return table.read(ticks.schema, ["verdict=clean"]), table.read(
        flagged.drop("is_spike").schema, ["verdict=spike"]
    )
