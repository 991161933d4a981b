"""Test winnowing against a reference implementation that uses a rolling hash and scans each window."""

import re

import pytest
from pyspark.sql import functions as F

from pricelake.llm.winnowing import (
    BASE,
    MODULUS,
    UNIT_PATTERN,
    fingerprint_documents,
    fingerprint_similarity,
    intersect_fingerprints,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    spark_hash,
)
from tests.support import assert_rows, collect_rows


def brute_force(text, k, window):
    token_hashes = [
        spark_hash(token) % MODULUS
        for token in re.findall(UNIT_PATTERN, (text or "").lower(), re.ASCII)
    ]
    if not token_hashes:
        return []
    kgram_hashes, rolling_hash = [], 0
    for position, token_hash in enumerate(token_hashes + [0] * (k - len(token_hashes))):
        outgoing_term = token_hashes[position - k] * BASE**k if position >= k else 0
        rolling_hash = (rolling_hash * BASE + token_hash - outgoing_term) % MODULUS
        kgram_hashes += [rolling_hash] * (position >= k - 1)
    windows = (
        range(len(kgram_hashes))[start : start + window]
        for start in range(max(len(kgram_hashes) - window, 0) + 1)
    )
    selected_positions = {
        min(positions, key=lambda position: (kgram_hashes[position], -position))
        for positions in windows
    }
    return [
        {"position": position, "hash": kgram_hashes[position]}
        for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 6), (1, 1), (2, 9)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "tie " * 30),
        (11, "to and fro " * 20),
        *((100 + n, generate_text(n, n)) for n in range(40)),
    ]
    result = fingerprint_documents(documents(spark, rows), k, window)
    assert_no_python_udfs(result)
    assert_rows(
        result, [(doc_id, brute_force(text, k, window)) for doc_id, text in rows]
    )


def test_detects_ten_word_overlap_at_correct_position(spark):
    def make_padded_text(pad_word, doc_id, word_count):
        return " ".join(
            [*[pad_word] * doc_id, generate_text(doc_id, word_count), pad_word]
        )

    pairs = [
        (
            n,
            make_padded_text("left", n, word_count),
            make_padded_text("right", n, word_count).upper(),
        )
        for n in range(150)
        for word_count in (4, 10)
    ]
    left_fingerprints = winnow(F.col("text"))
    right_fingerprints = winnow(F.col("source"))
    matches_df = documents(spark, pairs).select(
        "doc_id",
        F.size(F.split("text", " ")),
        intersect_fingerprints(left_fingerprints, right_fingerprints)["position"],
    )
    for start, length, positions in collect_rows(matches_df):
        assert bool(positions) == (length - start - 1 == 10)
        assert all(start <= position <= start + 5 for position in positions)


def test_similarity_of_identical_unrelated_and_overlapping_texts(spark):
    first, second, third = (generate_text(seed, 2000) for seed in "abc")
    pairs = [(1, first, first), (2, None, " "), (3, first, ""), (4, first, second)]
    pairs.append((5, f"{first} {second}", f"{first} {third}"))
    result = documents(spark, pairs).select(
        "doc_id", fingerprint_similarity(winnow(F.col("text")), winnow(F.col("source")))
    )
    assert_rows(
        result, [(1, 1.0), (2, 1.0), (3, 0.0), (4, 0.0), (5, 1 / 3)], tolerance=0.02
    )


def test_empty_table_produces_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
