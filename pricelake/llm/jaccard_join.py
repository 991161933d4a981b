"""An exact Jaccard self-join of documents on their word shingles, which are compared by 64-bit hashes.

Documents with identical shingle sets are collapsed before the join. `overlap_screen` prunes sets that overlap too
little with the corpus to have a match, and `prefix_index` finds the similar pairs among the remaining candidates.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.llm.corpus import (
    Batches,
    document_id,
    document_text,
    materialize_for_join,
    map_texts,
    checkpoint_and_free_shuffles,
    row_struct,
)
from pricelake.llm.overlap_screen import filter_candidate_sets
from pricelake.llm.prefix_index import PrefixIndex
from pricelake.llm.shingles import shingle_sets
from pricelake.llm.words import to_list_array

_ROW_KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"


class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width` words is one shingle.
    A null or blank text has an empty set and matches nothing, not even other empty sets. Duplicate rows match each
    other. A component's id is null only if it has no non-null id. The constructor reads and indexes the corpus.
    """

    def __init__(self, docs: DataFrame, threshold: float = 0.75, width: int = 5):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width at least 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        self._docs = docs.select(row_struct(), document_text(), _row_key())
        self._members = checkpoint_and_free_shuffles(
            _compute_set_digests(self._docs, width)
        )
        by_set = self._members.filter("n_shingles > 0").groupBy(
            "digest", "set_key", "n_shingles"
        )
        self._sets = checkpoint_and_free_shuffles(
            by_set.agg(F.min("row_key").alias("first"))
        )

        candidates = filter_candidate_sets(
            self._docs, self._sets, width, exact_threshold
        )
        candidate_docs = self._docs.join(
            materialize_for_join(candidates.selectExpr("first AS row_key")),
            "row_key",
            "left_semi",
        )
        nodes = checkpoint_and_free_shuffles(
            _build_shingle_sets(
                candidate_docs.select("row_key", "text").distinct(), width
            )
        )
        self._nodes = checkpoint_and_free_shuffles(nodes.select("node", "first"))
        self._index = PrefixIndex.build(nodes, exact_threshold)

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (smallest id in its connected component)."""
        component_id = F.coalesce("leader.doc_id", "row_key.doc_id").alias(
            "component_id"
        )
        return self._with_leaders().select("row_key.doc_id", "n_shingles", component_id)

    def survivors(self) -> DataFrame:
        """Return the document with the smallest id in each connected component, with all its columns."""
        key_counts = (
            self._with_leaders()
            .filter("leader IS NOT NULL")
            .groupBy("row_key", "leader")
            .count()
        )
        duplicates = key_counts.filter("row_key != leader OR count > 1")
        keep_flags = duplicates.selectExpr(
            "stack(2, row_key, row_key = leader, leader, true) AS (row_key, stays)"
        )
        flagged = self._docs.join(
            materialize_for_join(keep_flags.distinct()), "row_key", "left"
        )
        first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        representatives = flagged.filter("stays").groupBy("row_key").agg(first_row)
        return (
            flagged.filter("stays IS NULL")
            .select("row")
            .union(representatives.select("row"))
            .select("row.*")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: representatives `doc_id` and `other_id`, and their `similarity`.

        A cluster of near-duplicates has quadratically many pairs; `components` avoids enumerating them.
        """
        pairs = self._index.pairs()
        for side in ("one", "other"):
            pairs = pairs.join(
                self._nodes.toDF(side, f"{side}_key").hint("merge"), side
            )
        id_exprs = (
            "least(one_key, other_key).doc_id AS doc_id",
            "greatest(one_key, other_key).doc_id AS other_id",
        )
        return pairs.selectExpr(*id_exprs, "similarity")

    def membership(self) -> DataFrame:
        """Return each document's `doc_id` and the `representative_id` that identifies its shingle set in `links`."""
        members = join_group_values(
            self._members, self._sets.select("digest", "first"), ["digest"]
        )
        return members.selectExpr(
            "row_key.doc_id",
            "coalesce(first.doc_id, row_key.doc_id) AS representative_id",
        )

    def _with_leaders(self) -> DataFrame:
        """Add `leader` to each member: the smallest row key in its component, or null for an empty shingle set."""
        with_roots = self._nodes.join(self._index.roots(), "node", "left")
        nodes = with_roots.select("first", F.coalesce("root", "node").alias("root"))
        labeled = join_group_values(
            nodes, nodes.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
        )
        leaders = self._sets.join(labeled, "first", "left").selectExpr(
            "digest", "coalesce(leader, first) AS leader"
        )
        return join_group_values(self._members, leaders, ["digest"])


def _row_key() -> Column:
    """Build a composite key that distinguishes rows by id and text, and sorts by id with nulls last."""
    fields = (
        F.isnull("doc_id").alias("lacks_id"),
        document_id(),
        F.xxhash64(document_text()).alias("text_hash"),
    )
    return F.struct(*fields).cast(_ROW_KEY_TYPE).alias("row_key")


def _compute_set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Compute the `digest`, `set_key` (64 bits of the digest) and size of each document's shingle set."""

    def digest_chunks(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = shingle_sets(chunk["text"], width)
            columns = {
                "digest": sets.digests,
                "set_key": sets.keys(),
                "n_shingles": sets.sizes,
            }
            yield pa.record_batch({"row_key": chunk["row_key"], **columns})

    schema = f"row_key {_ROW_KEY_TYPE}, digest binary, set_key long, n_shingles long"
    return map_texts(docs.select("row_key", "text"), digest_chunks, schema)


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Build each shingle set as `tokens`, with the row key of its `first` document and a unique `node` id."""

    def shingle_chunks(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {
                    "first": chunk["row_key"],
                    "tokens": to_list_array(sets.shingles, sets.sizes),
                }
            )

    shingled = map_texts(
        docs, shingle_chunks, f"first {_ROW_KEY_TYPE}, tokens array<long>"
    )
    return shingled.withColumn("node", F.monotonically_increasing_id())
