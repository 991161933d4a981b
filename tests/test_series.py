"""Verify that Series splits skewed keys into balanced chunks and matches native window results."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators import series as series_module
from pricelake.operators.series import (
    CHUNK_ROWS_SETTING,
    Series,
    earliest,
    highest,
    latest,
    lowest,
    total,
)
from pricelake.session import scoped_settings
from tests.support import assert_same_table

AGGREGATES = {
    "total": (total, F.sum),
    "highest": (highest, F.max),
    "lowest": (lowest, F.min),
    "earliest": (earliest, lambda column: F.first(column, ignorenulls=True)),
    "latest": (latest, lambda column: F.last(column, ignorenulls=True)),
}


@pytest.fixture
def rows(spark):
    """Return skewed data with a third of the rows on one key, tied times and null runs longer than a chunk."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN -1 ELSE pmod(hash(id), 1 + id % 200) END AS key",
        "id div 500 AS time",
        "CASE WHEN pmod(hash(id, 1), 25) = 0 THEN hash(id, 2) % 100 END AS value",
    )


@pytest.mark.parametrize(
    ("step", "direction", "last_row"),
    [("running", F.asc, 0), ("preceding", F.asc, -1), ("following", F.desc, -1)],
)
def test_cumulative_aggregates_match_native_window(
    rows, small_pieces, step, direction, last_row
):
    series = Series.of(rows, ["key"], ["time", "id"])
    assert series.has_pieces
    actual = getattr(series, step)(
        **{name: series_agg("value") for name, (series_agg, _) in AGGREGATES.items()}
    )
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    window_frame = window.rowsBetween(Window.unboundedPreceding, last_row)
    expected = rows.withColumns(
        {
            name: native_agg("value").over(window_frame)
            for name, (_, native_agg) in AGGREGATES.items()
        }
    )
    assert_same_table(actual.rows, expected)


def test_chained_aggregates_do_not_multiply_input_scans(rows, small_pieces):
    series = (
        Series.of(rows, ["key"], ["id"])
        .running(first=total("value"))
        .following(second=highest("first"))
    )
    chained_df = series.preceding(third=total("second")).rows
    assert chained_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_bounded_windows_span_chunk_boundaries(rows, small_pieces):
    def build_window_columns(window):
        return {
            "back": F.lag("id", 15).over(window),
            "around": F.sum("id").over(window.rowsBetween(-15, 15)),
        }

    expected = rows.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_table(
        Series.of(rows, ["key"], ["time", "id"]).nearby(15, build_window_columns).rows,
        expected,
    )


def test_rejects_window_offset_beyond_adjacent_chunk(rows):
    with pytest.raises(ValueError, match="reach"):
        Series.of(rows, ["key"], ["id"]).nearby(16, lambda window: {})


@pytest.mark.parametrize("row_count", [600_000, 3_000_000])
def test_chunk_size_stays_bounded_with_tied_timestamps(spark, row_count):
    skewed_df = spark.range(row_count).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key", "0 AS time"
    )
    with scoped_settings(spark, {CHUNK_ROWS_SETTING: 18_750}):
        chunk_sizes = (
            Series.of(skewed_df, ["key"], ["time", "id"])
            .pieces.groupBy("key", "piece")
            .count()
        )
    assert chunk_sizes.agg(F.max("count")).first()[0] < 50_000


def test_uses_shuffle_join_when_chunks_exceed_broadcast_limit(
    rows, small_pieces, monkeypatch
):
    monkeypatch.setattr(series_module, "_MAX_BROADCAST_PIECES", 10)
    totals_df = Series.of(rows, ["key"], ["id"]).running(total=total("value")).rows
    assert_same_table(
        totals_df,
        rows.withColumn(
            "total", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
        ),
    )
    assert "Broadcast" not in totals_df._jdf.queryExecution().executedPlan().toString()


def test_planning_stays_fast_with_many_chunks_per_key(spark, small_pieces):
    series = Series.of(
        spark.range(600_000).selectExpr("id", "id % 1 AS key"), ["key"], ["id"]
    )
    ranked_df = series.running(rank=total(F.lit(1))).rows
    start_time = time.monotonic()
    ranked_df.explain()
    assert time.monotonic() - start_time < 30
    assert ranked_df.filter("rank IS DISTINCT FROM id + 1").count() == 0


def test_small_groups_are_not_chunked(rows):
    assert not Series.of(rows, ["key"], ["id"]).has_pieces
