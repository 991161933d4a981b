"""Tests exact deduplication against a reference implementation that groups by the full text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricelake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents
from tests.support import assert_rows, assert_same_table

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, "a hot text") for i in range(300)),
    (None, "a hot text"),
    (20, "A hot text"),
    (21, "a hot text "),
    (22, "two"),
    (23, "x" * 19_999 + "y"),
    (24, "x" * 20_000),
    (25, "the least id there is"),
    (26, "the greatest id there is"),
]
DIGEST_FUNCTIONS = [md5_bytes, lambda text: F.length(text) % 2]


def expected_rows(select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), text


@pytest.mark.parametrize("content_hash", DIGEST_FUNCTIONS, ids=["md5", "colliding"])
@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_text_regardless_of_hash_collisions(
    spark, either_join, content_hash, keep, pick
):
    docs = documents(spark, ROWS)
    expected = list(expected_rows(pick))
    assert_rows(mark_exact_duplicates(docs, keep, content_hash), expected)
    deduplicated = [
        (doc_id, text, None, *CONFLICTING_COLUMN_NAMES)
        for doc_id, _, _, is_kept, text in expected
        if is_kept
    ]
    assert_rows(
        drop_exact_duplicates(docs, keep, content_hash).fillna({"text": ""}),
        deduplicated,
    )


def test_empty_input_returns_empty_output(spark):
    docs = documents(spark, [])
    assert mark_exact_duplicates(docs).isEmpty()
    assert_same_table(drop_exact_duplicates(docs), docs)


def test_rejects_unknown_keep_option(spark):
    with pytest.raises(ValueError, match="keep"):
        drop_exact_duplicates(documents(spark, []), "first")
