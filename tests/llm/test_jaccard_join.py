"""Tests the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricelake.llm import words
from pricelake.llm.jaccard_join import JaccardJoin
from pricelake.llm.prefix_index import PrefixIndex, choose_required_matches
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    split_lowercase_words,
)
from tests.support import assert_rows


def get_shingles(text, width):
    tokens = split_lowercase_words(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force(rows, threshold, width):
    """Return each row's shingle set, the similarity links between rows, and each row's connected component."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    threshold = Fraction(str(threshold))
    links = {}
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and (
                similarity := Fraction(
                    overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
                )
            )
            >= threshold
        ):
            links[i, j] = float(similarity)
            for index in (merged := groups[i] | groups[j]):
                groups[index] = merged
    return shingle_sets, links, groups


def min_doc_id(rows, group):
    return min((rows[index][0] for index in group), key=nulls_last)


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = rng.choices(
            ["so", "very", "odd"], k=rng.randrange(2)
        )
    return " ".join(tokens)


def generate_near_duplicates(seed):
    """Generate near-duplicates around the threshold, a transitive chain, truncated copies and a shared passage."""
    rng = random.Random(seed)
    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(rng, generate_text(size, size), rng.randrange(5))
        for size in (12, 30, 70, 150)
        for _ in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [
        " ".join(f"w{i}" for i in range(size))
        for size in (1, 4, 5, 7, 8, 34, 44, 78, 104)
    ]
    texts += [
        f"{generate_text((seed, size), size)} {passage}" for size in range(0, 120, 3)
    ]
    texts += ["SHORT  Text", "short\ntext", "É a", "é a"]
    return [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(100, 2000), len(texts)), texts),
        (None, texts[60]),
        (7, texts[160]),
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "chunk_bytes"),
    [(0.75, 5, 2**20), (0.5, 2, 1), (0.9, 1, 2000), (1, 3, 2000)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, threshold, width, chunk_bytes
):
    monkeypatch.setattr(words, "_CHUNK_BYTES", chunk_bytes)
    rows = generate_near_duplicates(width)
    shingle_sets, links, groups = brute_force(rows, threshold, width)
    join = JaccardJoin(documents(spark, rows), threshold, width)
    components = [
        (row[0], len(shingles), min_doc_id(rows, group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]
    assert_rows(join.components(), components)

    duplicate_groups = (
        (
            [j for j, other in enumerate(shingle_sets) if other == shingles]
            if shingles
            else [i]
        )
        for i, shingles in enumerate(shingle_sets)
    )
    representatives = [min_doc_id(rows, group) for group in duplicate_groups]
    assert_rows(
        join.membership(),
        [
            (row[0], representative)
            for row, representative in zip(rows, representatives)
        ],
    )
    expected_links = {
        frozenset({shingle_sets[i], shingle_sets[j]}): (
            *sorted([representatives[i], representatives[j]], key=nulls_last),
            similarity,
        )
        for (i, j), similarity in links.items()
        if shingle_sets[i] != shingle_sets[j]
    }
    assert_rows(join.links(), expected_links.values())


def test_keeps_one_document_per_component(spark, either_join):
    rows = generate_near_duplicates(0)
    components = {frozenset(group) for group in brute_force(rows, 0.75, 5)[2]}
    deduplicated = JaccardJoin(documents(spark, rows)).survivors()
    assert_rows(
        deduplicated.drop("text"),
        [
            (min_doc_id(rows, group), None, *CONFLICTING_COLUMN_NAMES)
            for group in components
        ],
    )


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    original_verify = PrefixIndex._verified
    pair_counts = []

    def count_and_verify(self, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(PrefixIndex, "_verified", count_and_verify)
    base_words = generate_text("hot", 120).split()
    texts = (
        " ".join([*base_words[: n % 120], f"edit{n}", *base_words[n % 120 :]])
        for n in range(3000)
    )
    components = JaccardJoin(documents(spark, enumerate(texts))).components()
    assert_rows(components.groupBy("component_id").count(), [(0, 3000)])
    assert sum(pair_counts) < 10 * 3000


def test_prefix_extends_over_rare_shingles_but_not_frequent_ones():
    threshold = Fraction(3, 4)
    assert choose_required_matches(np.full(140, 2), 140, threshold) == 16
    assert (
        choose_required_matches(
            np.r_[np.full(25, 2), np.full(115, 10_000)], 140, threshold
        )
        == 5
    )
    assert choose_required_matches(np.full(110, 10_000), 140, threshold) == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_input_without_words_has_no_links(spark, rows):
    join = JaccardJoin(documents(spark, rows))
    assert_rows(join.components(), [(doc_id, 0, doc_id) for doc_id, _ in rows])
    assert join.survivors().count() == len(rows)
