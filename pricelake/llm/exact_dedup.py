"""Exact deduplication: group by a 128-bit content hash, then compare the bytes inside each group.

Only hashes are shuffled to find the groups. Text is shuffled only for groups with several members, after a partial
aggregation that reduces it to one copy per task. A hash collision therefore never merges different texts, and a huge
group is never shuffled in full to a single task.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.llm.corpus import (
    document_id,
    document_text,
    materialize_for_join,
    row_struct,
)
from pricelake.workspace import checkpoint_eagerly

KeepPolicy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 hash of `text` as binary."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text` for each document.

    Among rows with identical text, the one with the smallest (or largest) id is kept. Null text is treated as empty.
    A null id is kept only if its group has no non-null id. If several rows tie, exactly one is marked `kept`.
    """
    unique_docs, candidates = _split_by_hash_uniqueness(docs, content_hash)
    candidates = checkpoint_eagerly(
        candidates.drop("row").withColumn("serial", F.monotonically_increasing_id())
    )
    groups = candidates.groupBy("hash", "text").agg(
        F.min(F.struct(*_keep_order_columns(keep), "doc_id", "serial")).alias("winner"),
        F.count("*").alias("group_size"),
    )
    marked_candidates = join_group_values(
        candidates, groups.hint("merge"), ["hash", "text"]
    ).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
        "text",
    )
    marked_unique = unique_docs.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text"
    )
    return marked_unique.unionByName(marked_candidates)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all columns. A row hash breaks ties on text and id."""
    unique_docs, candidates = _split_by_hash_uniqueness(docs, content_hash)
    sort_key = F.struct(
        *_keep_order_columns(keep), F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = candidates.groupBy("hash", "text").agg(
        F.min_by("row", sort_key).alias("row")
    )
    return unique_docs.select("row").union(deduplicated.select("row")).select("row.*")


def _split_by_hash_uniqueness(
    docs: DataFrame, content_hash: ContentHash
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those with a unique content hash and duplicate candidates that share a hash."""
    hashed = docs.select(row_struct(), document_id(), document_text()).withColumn(
        "hash", content_hash(F.col("text"))
    )
    duplicate_hashes = materialize_for_join(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return hashed.join(duplicate_hashes, "hash", "left_anti"), hashed.join(
        duplicate_hashes, "hash", "left_semi"
    )


def _keep_order_columns(keep: KeepPolicy) -> list[Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    return [F.isnull("doc_id").alias("lacks_id"), rank.alias("rank")]
