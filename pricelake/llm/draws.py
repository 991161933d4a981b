"""Deterministic random draws for duplicate rows, using only DataFrame functions.

A row's `draw` is a hash of its content, which makes reruns reproducible. Duplicate rows therefore share a draw: they
would be adjacent when sorting by it, and cause skew when partitioning by it. This module salts those draws in a way
that does not depend on the order or partitioning of the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.corpus import (
    materialize_for_join,
    checkpoint_and_free_shuffles,
    exclusive_running_sum,
)

_ROWS_PER_BLOCK = 2**20


def rehash_duplicate_draws(rows: DataFrame) -> DataFrame:
    """Number the rows that share each `draw`, and salt the draw with that row number for all but the first.

    `rows` must be checkpointed. Rows are numbered in blocks, so no single task has to process all rows of a hot key.
    """
    if _frequent_draws(rows, 1).isEmpty():
        return rows
    with_ids = rows.withColumn("serial", F.monotonically_increasing_id())
    with_blocks = with_ids.withColumn("block", F.expr(f"serial div {_ROWS_PER_BLOCK}"))
    offset = exclusive_running_sum("count", Window.partitionBy("draw").orderBy("block"))
    block_offsets = (
        with_blocks.groupBy("draw", "block")
        .count()
        .select("draw", "block", offset.alias("before"))
    )
    row_number = F.col("before") + F.row_number().over(
        Window.partitionBy("draw", "block").orderBy("serial")
    )
    numbered = with_blocks.join(
        block_offsets.hint("merge"), ["draw", "block"], "left"
    ).withColumn("number", row_number)
    return numbered.withColumn(
        "draw", F.expr("if(number = 1, draw, xxhash64(draw, number))")
    ).select(*rows.columns)


def rehash_frequent_draws(rows: DataFrame, tolerated: int) -> DataFrame:
    """Apply `rehash_duplicate_draws` to draws with over `tolerated` rows, checkpointing and numbering only those."""
    frequent = checkpoint_and_free_shuffles(_frequent_draws(rows, tolerated))
    if frequent.isEmpty():
        return rows
    hot_keys = materialize_for_join(frequent)
    rehashed = rehash_duplicate_draws(
        checkpoint_and_free_shuffles(rows.join(hot_keys, "draw", "left_semi"))
    )
    return rehashed.unionByName(rows.join(hot_keys, "draw", "left_anti")).select(
        *rows.columns
    )


def _frequent_draws(rows: DataFrame, tolerated: int) -> DataFrame:
    return (
        rows.groupBy("draw").count().filter(F.col("count") > tolerated).select("draw")
    )
