"""Audit jobs that report the messages to replay and the bars to refetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.bar_quality import compare_with_vendor, match_counts
from pricelake.operators.tallies import dead_letters
from pricelake.sources.datasets import Dataset, materialize
from pricelake.sources.lake import Lake
from pricelake.workspace import cached


def collect_dead_letters(
    bar_messages_df: DataFrame, tick_messages_df: DataFrame, lake: Lake
) -> DataFrame:
    """Write and return `rejected/dead_letters`, whose `key` and `value` can be republished unchanged."""
    return materialize(
        dead_letters(bar_messages_df, tick_messages_df), lake.rejected("dead_letters")
    )


def reconcile_bars(landed_df: DataFrame, vendor_df: DataFrame, lake: Lake) -> DataFrame:
    """Write the bars that do not match the vendor's to `reports/mismatched_bars`; return counts per day."""
    with cached(compare_with_vendor(landed_df, vendor_df)) as comparison_df:
        Dataset(lake.report("mismatched_bars")).replace(
            comparison_df.filter(F.col("status") != "matching")
        )
        return materialize(match_counts(comparison_df), lake.report("reconciliation"))
