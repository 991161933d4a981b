"""Tests for rehashing the random draws of duplicate rows."""

from pricelake.llm import draws
from pricelake.llm.draws import rehash_frequent_draws, rehash_duplicate_draws
from pricelake.workspace import checkpoint_eagerly
from tests.support import collect_rows


def make_skewed_draws(spark, partitions):
    """Build a DataFrame in which draw 0 occurs 900 times and 50 other draws occur twice each."""
    return checkpoint_eagerly(
        spark.range(0, 1000, 1, partitions).selectExpr(
            "id", "if(id < 900, 0, id div 2) AS draw"
        )
    )


def test_duplicates_get_unique_draws_regardless_of_partitioning(spark, monkeypatch):
    ids, rehashed = zip(
        *collect_rows(rehash_duplicate_draws(make_skewed_draws(spark, 1)))
    )
    assert sorted(ids) == list(range(1000))
    assert len(set(rehashed)) == 1000
    monkeypatch.setattr(draws, "_ROWS_PER_BLOCK", 64)
    assert sorted(
        draw
        for _, draw in collect_rows(rehash_duplicate_draws(make_skewed_draws(spark, 5)))
    ) == sorted(rehashed)


def test_draws_within_duplicate_limit_are_unchanged(spark, either_join):
    draw_by_id = dict(
        collect_rows(rehash_frequent_draws(make_skewed_draws(spark, 3), tolerated=2))
    )
    assert all(draw_by_id[row_id] == row_id // 2 for row_id in range(900, 1000))
    assert len(set(draw_by_id.values())) == 950
