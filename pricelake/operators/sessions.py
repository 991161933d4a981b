"""Gap-based sessionisation of ticks per symbol. Partial sessions allow late ticks to be merged at any time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike
from pricelake.functions.times import MINUTE, interval_start, micros_between
from pricelake.schemas import INTEGER, TEXT, TIME, record

PARTIAL_SESSION = record(
    symbol=TEXT, session_start=TIME, session_end=TIME, tick_count=INTEGER
)
SESSION_GAP = 10 * MINUTE


def build_partial_sessions(ticks: DataFrame, pause: int = SESSION_GAP) -> DataFrame:
    """Build one partial session per symbol and time bucket of length `pause`, which cannot contain a longer gap.

    A symbol's row count is bounded by the number of time buckets, regardless of how many ticks it has.
    """
    partial_sessions = ticks.groupBy("symbol", interval_start("timestamp", pause)).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("tick_count"),
    )
    return partial_sessions.select(*PARTIAL_SESSION.names)


def merge_partial_sessions(
    partial_sessions: DataFrame, *group_keys: ColumnLike, pause: int = SESSION_GAP
) -> DataFrame:
    """Merge a symbol's partial sessions that overlap or are at most `pause` apart, optionally within `group_keys`."""
    by_start = Window.partitionBy("symbol", *group_keys).orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(max_previous_end, "session_start") <= pause
    with_starts = partial_sessions.withColumn(
        "opens_at", F.when(is_same_session, None).otherwise(F.col("session_start"))
    )
    return (
        with_starts.withColumn("opened_at", F.max("opens_at").over(by_start))
        .groupBy("symbol", F.col("opened_at").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def finalize_sessions(
    partial_sessions: DataFrame, pause: int = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions into complete ones and add the gap since the symbol's previous session."""
    previous_end = F.lag("session_end").over(
        Window.partitionBy("symbol").orderBy("session_start")
    )
    gap_micros = micros_between(previous_end, "session_start")
    return merge_partial_sessions(partial_sessions, pause=pause).withColumn(
        "silence_before_micros", gap_micros
    )
