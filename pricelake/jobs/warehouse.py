"""Loads the finished runs of the processed zone into one table of daily metrics for analysts."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricelake.operators.daily import BAR_KEY
from pricelake.schemas import DAILY_METRICS, DATE, TEXT, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.merged_table import MergedTable
from pricelake.sources.processed_zone import list_finished_runs, read_processed
from pricelake.workspace import cached

log = logging.getLogger(__name__)

# `run_dates` lists every run that contains the symbol and date; the metrics come from the latest run.
_DAY_SCHEMA = record(
    record(symbol=TEXT, date=DATE, run_dates=ArrayType(DATE)), DAILY_METRICS
)


@dataclass(frozen=True)
class LoadResult:
    """The run dates of one load and its row counts. `updated` counts existing rows whose metrics were overwritten."""

    run_dates: list[date]
    inserted: int
    updated: int
    set_aside: int


def load_warehouse(lake: Lake) -> list[LoadResult]:
    """Upsert the finished runs that have not been loaded yet into `curated/daily_metrics_warehouse`.

    Each load is logged in `reports/warehouse_loads` before it starts, so a failed load is retried with the
    same runs. Runs may arrive in any order. Rows without a symbol or a date go to `rejected/warehouse_rows`.
    """
    load_log = lake.report("warehouse_loads")
    plans = [
        list(map(date.fromisoformat, plan.read_record()["run_dates"]))
        for plan in load_log.glob("*/plan.json")
    ]
    if pending := sorted(set(list_finished_runs(lake)).difference(*plans)):
        (load_log / f"{len(plans):08d}/plan.json").write_record(
            {"run_dates": list(map(str, pending))}
        )
        plans.append(pending)

    results = []
    completed_count = len(load_log.glob("*/counts.json"))
    for load_number, run_dates in enumerate(plans[completed_count:], completed_count):
        counts = _upsert_runs(lake, run_dates, f"load-{load_number:08d}")
        (load_log / f"{load_number:08d}/counts.json").write_record(counts)
        results.append(LoadResult(run_dates, **counts))
        log.info("%s", results[-1])
    return results


def read_warehouse(lake: Lake) -> DataFrame:
    """Return one row per symbol and date, with its number of `runs`, latest `run_date` and that run's metrics."""
    run_cols = F.array_max("run_dates").alias("run_date"), F.size("run_dates").cast(
        "bigint"
    ).alias("runs")
    return _table(lake).read().select(*BAR_KEY, *run_cols, *DAILY_METRICS.names)


def _table(lake: Lake) -> MergedTable:
    return MergedTable(
        lake.curated("daily_metrics_warehouse"), _DAY_SCHEMA, F.trunc("date", "month")
    )


def _upsert_runs(lake: Lake, run_dates: list[date], load_id: str) -> dict[str, int]:
    has_key = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    table = _table(lake)
    incoming_runs = F.lit(list(map(str, run_dates))).cast("array<date>")
    is_new = F.size(F.array_except("run_dates", incoming_runs)) == 0
    is_updated = ~is_new & F.array_contains(incoming_runs, F.array_max("run_dates"))
    with cached(read_processed(lake, run_dates)) as rows:
        rejected_count = Dataset(lake.rejected("warehouse_rows")).append_once(
            rows.filter(~has_key), load_id
        )
        # Within a run, all rows for a symbol and date have the same metrics.
        valid_rows = rows.filter(has_key).withColumn("run_dates", F.array("run_date"))
        daily_metrics = valid_rows.select(*_DAY_SCHEMA.names).distinct()
        months = table.parts_of(daily_metrics)
        merged = _newest(table.current(months).unionByName(daily_metrics))
        counts = table.commit(
            load_id,
            merged,
            months,
            inserted=F.count_if(is_new),
            updated=F.count_if(is_updated),
        )
    return {
        "inserted": counts["inserted"],
        "updated": counts["updated"],
        "set_aside": rejected_count,
    }


def _newest(daily_metrics: DataFrame) -> DataFrame:
    run_dates = F.array_distinct(F.flatten(F.collect_list("run_dates"))).alias(
        "run_dates"
    )
    latest_metrics = F.max_by(
        F.struct(*DAILY_METRICS.names), F.array_max("run_dates")
    ).alias("metrics")
    return (
        daily_metrics.groupBy(*BAR_KEY)
        .agg(run_dates, latest_metrics)
        .select(*BAR_KEY, "run_dates", "metrics.*")
    )
