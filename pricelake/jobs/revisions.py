"""Keeps every version of each vendor bar in the lake, for point-in-time reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from pricelake.functions.frames import join_group_values
from pricelake.operators.daily import BAR_KEY
from pricelake.operators.revisions import bar_versions, deduplicate_fetches
from pricelake.operators.vendor import parse_history
from pricelake.schemas import BAR_VALUES, DATE, INTEGER, TEXT, TIME, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.merged_table import MergedTable

_FETCH_SCHEMA = record(
    record(symbol=TEXT, date=DATE, fetched_at=TIME, row_id=INTEGER), BAR_VALUES
)
_VERSION_SCHEMA = record(
    record(symbol=TEXT, date=DATE, version=IntegerType()),
    BAR_VALUES,
    valid_from=TIME,
    valid_to=TIME,
    is_current=BooleanType(),
)


def version_table(lake: Lake) -> MergedTable:
    """`curated/bar_versions`, in parts by month of trading."""
    return MergedTable(
        lake.curated("bar_versions"), _VERSION_SCHEMA, F.trunc("date", "month")
    )


def merge_fetches(vendor_rows: DataFrame, lake: Lake, load_id: str) -> None:
    """Incrementally merge newly fetched rows into the version table, with the same result as a full rebuild.

    A late-arriving fetch can split a version, and the versions that follow can only be recovered from the fetches
    that were collapsed into it. All fetches are therefore retained in `curated/bar_fetches` and used to recompute
    the bars affected by `vendor_rows`. `load_id` identifies the load across retries.
    """
    table = version_table(lake)
    fetch_table = Dataset(lake.curated("bar_fetches"), ["month"])
    fetches = parse_history(vendor_rows).select(*_FETCH_SCHEMA.names)
    fetch_table.append_once(
        fetches.withColumn("month", F.trunc("date", "month")), load_id
    )

    months = table.parts_of(fetches)
    affected_keys = fetches.select(*BAR_KEY).distinct()
    fetch_history = fetch_table.read(
        _FETCH_SCHEMA, [f"month={month}" for month in months]
    )
    if months & table.parts:
        fetch_history = join_group_values(
            fetch_history, affected_keys, BAR_KEY, "left_semi"
        )
    unaffected_versions = table.current(months).join(
        affected_keys, list(BAR_KEY), "left_anti"
    )
    table.commit(
        load_id,
        unaffected_versions.unionByName(
            bar_versions(deduplicate_fetches(fetch_history))
        ),
        months,
    )
