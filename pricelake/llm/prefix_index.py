"""Set similarity join using adaptive multi-match prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With tokens sorted by ascending frequency, two sets with an overlap of `a` tokens share at least `m` of their first
`size - a + m`. Each set's `m` is chosen by the estimated cost of its candidates, and a pair is verified only if its
number of prefix matches reaches the smaller of the two values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import (
    ColumnLike,
    column,
    join_group_values,
    with_opaque_column,
)
from pricelake.llm.corpus import (
    Batches,
    materialize_for_join,
    checkpoint_and_free_shuffles,
)
from pricelake.llm.words import to_list_array, lengths_to_offsets
from pricelake.operators.components import component_roots

_INDEXED_SET_SCHEMA = (
    "node long, size long, shared array<long>, matches long, typicality double"
)
_MAX_MATCHES = 16
# Verification cost per candidate token, relative to the cost of one prefix match.
_VERIFY_COST = 0.1


@dataclass(frozen=True)
class PrefixIndex:
    """Index of token sets for a Jaccard self-join at `threshold`.

    `sets` stores only the `shared` tokens that also occur in another set, rarest first. Unique tokens would sort
    before them and can never match, so they only count towards `size`. `typicality` is high for a set whose tokens
    occur in many other sets, such as the original in a cluster of near-duplicates.
    """

    sets: DataFrame
    threshold: Fraction

    @classmethod
    def build(cls, sets: DataFrame, threshold: Fraction) -> PrefixIndex:
        """Build the index from a checkpointed table of `node` ids and their distinct `tokens`."""

        def index_batches(batches: Batches) -> Batches:
            return (
                _sort_tokens_and_choose_prefixes(batch, threshold) for batch in batches
            )

        tokens = sets.selectExpr(
            "node", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
        )
        frequencies = tokens.groupBy("token").count().filter("count > 1")
        shared_tokens = join_group_values(
            tokens, frequencies.hint("merge"), ["token"], "inner"
        ).repartition("node")
        tokens_by_node = shared_tokens.groupBy("node", "size").agg(
            F.collect_list(F.struct("token", "count")).alias("counted")
        )
        # Prune by upper bound: a set's best possible match consists of exactly its shared tokens.
        candidate_sets = tokens_by_node.filter(
            _meets_threshold(threshold, F.size("counted"), "size", F.size("counted"))
        )
        return cls(
            checkpoint_and_free_shuffles(
                candidate_sets.mapInArrow(index_batches, _INDEXED_SET_SCHEMA)
            ),
            threshold,
        )

    def pairs(self) -> DataFrame:
        """Return every node pair (`one`, `other`) that meets the threshold, with its `similarity`."""
        postings = self._postings(self.sets)
        return self._verified(
            self._candidates(
                _join_postings(postings, postings).filter("one.node < other.node")
            )
        )

    def roots(self) -> DataFrame:
        """Compute the `component_roots` of `pairs` without enumerating all pairs in each near-duplicate cluster.

        The first pass compares each set with the most typical set for each of its prefix tokens, which connects
        most of a cluster in linear time. The second checks all remaining cross-component pairs, so no connection
        is missed.
        """
        postings = self._postings(self.sets, "typicality")
        anchors = postings.groupBy("token").agg(
            F.max_by("one", F.struct("one.typicality", "one.node")).alias("other")
        )
        anchor_matches = join_group_values(
            postings, anchors.hint("merge"), ["token"]
        ).filter("one.node != other.node")
        anchor_pairs = checkpoint_and_free_shuffles(self._candidates(anchor_matches))
        roots = component_roots(
            checkpoint_and_free_shuffles(
                self._verified(anchor_pairs).select("one", "other")
            )
        )

        sets_with_roots = self.sets.join(
            materialize_for_join(roots), "node", "left"
        ).withColumn("root", F.coalesce("root", "node"))
        candidates = self._candidates(
            self._across_components(self._postings(sets_with_roots, "root"))
        )
        unchecked_pairs = candidates.join(
            anchor_pairs.union(anchor_pairs.select("other", "one")).hint("merge"),
            ["one", "other"],
            "anti",
        )
        return component_roots(
            roots.union(
                self._verified(checkpoint_and_free_shuffles(unchecked_pairs)).select(
                    "one", "other"
                )
            )
        )

    def _postings(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per shared prefix `token`, with the set metadata needed for filtering in the `one` struct."""
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_length = F.expr(
            f"int(size(shared) - (size * {numerator} + {denominator - 1}) div {denominator} + matches)"
        )
        prefix = F.posexplode(F.slice("shared", 1, prefix_length)).alias(
            "place", "token"
        )
        suffix_length = (F.col("n_shared") - F.col("place")).alias("from_here")
        set_metadata = F.struct(
            "node", "size", "n_shared", "matches", suffix_length, *extra_columns
        ).alias("one")
        return (
            sets.withColumn("n_shared", F.size("shared"))
            .select("*", prefix)
            .select("token", set_metadata)
        )

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """Return each cross-component match once. Each token's largest component is excluded from the probe side."""
        component_stats = postings.groupBy("token", "one.root").agg(
            F.count("*").alias("sets"), F.min("one.size").alias("least")
        )
        token_stats = component_stats.groupBy("token").agg(
            F.max_by("root", F.struct("sets", "root")).alias("major"),
            F.min("least").alias("least_size"),
            F.count("*").alias("components"),
        )
        cross_component = join_group_values(
            postings,
            token_stats.filter("components > 1").hint("merge"),
            ["token"],
            "inner",
        )
        max_overlap = F.least(
            F.col("one.from_here") + F.col("one.matches") - 1, "one.n_shared"
        )
        candidate_postings = checkpoint_and_free_shuffles(
            cross_component.filter(
                _meets_threshold(self.threshold, max_overlap, "one.size", "least_size")
            )
        )
        probes = candidate_postings.filter("one.root != major")
        return _join_postings(probes, candidate_postings).filter(
            "other.root = major OR one.root < other.root"
        )

    def _candidates(self, token_matches: DataFrame) -> DataFrame:
        """Return node pairs with enough prefix matches that pass the positional filter for their set sizes."""
        required_matches = F.least("one.matches", "other.matches")
        max_overlap = F.least(
            F.least("one.from_here", "other.from_here") + required_matches - 1,
            "one.n_shared",
            "other.n_shared",
        )
        filtered_matches = token_matches.filter(
            _meets_threshold(self.threshold, max_overlap, "one.size", "other.size")
        )
        # The probe side can differ between tokens, so group by the unordered pair to count both directions.
        group_keys = (
            F.least("one.node", "other.node"),
            F.greatest("one.node", "other.node"),
            required_matches.alias("needed"),
        )
        pair = F.max(
            F.struct(F.col("one.node").alias("one"), F.col("other.node").alias("other"))
        )
        match_counts = filtered_matches.groupBy(*group_keys).agg(
            F.count("*").alias("hits"), pair.alias("pair")
        )
        return match_counts.filter("hits >= needed").select("pair.*")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold.

        The side that may have hot keys is joined last, where its skewed partitions can be split.
        """
        for side in ("one", "other"):
            sets = self.sets.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            pairs = pairs.join(sets.hint("merge"), side)
        with_overlap = with_opaque_column(
            pairs, "overlap", F.size(F.array_intersect("one_shared", "other_shared"))
        )
        similar_pairs = with_overlap.filter(
            _meets_threshold(self.threshold, "overlap", "one_size", "other_size")
        )
        return similar_pairs.selectExpr(
            "one", "other", "overlap / (one_size + other_size - overlap) AS similarity"
        )


def choose_required_matches(
    frequencies: np.ndarray, size: int, threshold: Fraction
) -> int:
    """Choose the number of prefix matches to require for a set, given its shared tokens' ascending frequencies.

    Each additional match extends the prefix by one token and adds a hit for every other set containing that token,
    but `hits` can produce at most `hits / matches` candidates. The cost estimate assumes sets of equal size.
    """
    min_overlap = math.ceil(2 * threshold / (1 + threshold) * size)
    matches = np.arange(1, min(_MAX_MATCHES, math.ceil(threshold * size)) + 1)
    hits = lengths_to_offsets(frequencies - 1)[
        np.maximum(len(frequencies) - min_overlap + matches, 0)
    ]
    return int(matches[np.argmin(hits + hits / matches * size * _VERIFY_COST)])


def _sort_tokens_and_choose_prefixes(
    batch: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    tokens, frequencies = (
        field.to_numpy() for field in batch["counted"].flatten().flatten()
    )
    lengths = batch["counted"].value_lengths().to_numpy()
    sorted_tokens = np.empty_like(tokens)
    required_matches = []
    typicality = []
    for (start, end), size in zip(
        pairwise(lengths_to_offsets(lengths).tolist()), batch["size"].to_pylist()
    ):
        order = start + np.lexsort((tokens[start:end], frequencies[start:end]))
        sorted_tokens[start:end] = tokens[order]
        required_matches.append(
            choose_required_matches(frequencies[order], size, threshold)
        )
        typicality.append(np.log(frequencies[order]).sum() / size)
    index_columns = {
        "shared": to_list_array(sorted_tokens, lengths),
        "matches": required_matches,
        "typicality": typicality,
    }
    return pa.record_batch(
        {"node": batch["node"], "size": batch["size"], **index_columns}
    )


def _join_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    return probes.join(
        postings.select("token", F.col("one").alias("other")).hint("merge"), "token"
    )


def _meets_threshold(
    threshold: Fraction, overlap: ColumnLike, size: ColumnLike, other_size: ColumnLike
) -> Column:
    """Check whether `overlap` meets the Jaccard threshold for the given set sizes, using exact integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        column(overlap).cast("long") * (numerator + denominator)
        >= (column(size) + column(other_size)) * numerator
    )
