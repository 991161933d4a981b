"""Verify that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricelake.operators import sketches
from pricelake.plans.intraday.queries import (
    approx_distinct_activity,
    approx_tick_quantiles,
)
from pricelake.sources.tables import read_table, stream_table
from pricelake.streaming.activity import BusiestSymbols
from tests.support import parse_utc, frame, collect_rows


@pytest.fixture(scope="module")
def ticks(spark, medium_data):
    return collect_rows(read_table(spark, medium_data, "price_ticks").drop("seq"))


def test_quantile_rank_error_is_within_half_a_percent(spark, medium_data, ticks):
    groups = defaultdict(list)
    for symbol, price, volume, timestamp in ticks:
        if 0 < (price or 0) < math.inf and (volume or 0) > 0:
            groups[symbol, timestamp.date()].append((price, volume))
    rows = collect_rows(approx_tick_quantiles(spark, medium_data))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for symbol, date, count, *estimates in rows:
        prices, volumes = map(sorted, zip(*groups[symbol, date]))
        for estimate, values, q in zip(
            estimates, [prices] * 3 + [volumes] * 2, (0.05, 0.5, 0.95, 0.5, 0.99)
        ):
            assert (
                estimate
                in values[
                    max(0, math.floor((q - 0.005) * count) - 1) : math.ceil(
                        (q + 0.005) * count
                    )
                    + 1
                ]
            )


def test_distinct_count_error_is_within_three_percent(spark, medium_data, ticks):
    ticks_by_period = defaultdict(list)
    for symbol, price, volume, timestamp in ticks:
        for period in (f"{timestamp:%Y-%m-%d %H}", f"{timestamp:%Y-%m-%d}", "all"):
            ticks_by_period[period].append((symbol, repr(price), volume, timestamp))
    rows = collect_rows(approx_distinct_activity(spark, medium_data))
    assert {row[0]: row[1] for row in rows} == {
        period: len(group) for period, group in ticks_by_period.items()
    }
    for period, _, distinct_symbols, distinct_ticks in rows:
        assert distinct_symbols == pytest.approx(
            len({tick[0] for tick in ticks_by_period[period]}), rel=0.03, abs=1
        )
        assert distinct_ticks == pytest.approx(
            len(set(ticks_by_period[period])), rel=0.03, abs=1
        )


def test_sketches_merge_over_time_range_and_distinguish_null_from_zero(spark):
    timestamps = [parse_utc(f"2025-12-30 1{hour}:00") for hour in range(3)]
    price_volume_pairs = [
        (0.0, None),
        (None, 0),
        (None, None),
        (math.nan, 1),
        (math.nan, 1),
    ]
    rows = [
        (0, "", *pair, timestamp)
        for timestamp in timestamps
        for pair in price_volume_pairs
    ]
    hourly_df = sketches.hourly_activity_sketches(frame(spark, "price_ticks", rows))
    assert collect_rows(
        sketches.distinct_activity(
            hourly_df.filter(F.col("hour_start") >= timestamps[1])
        )
    ) == [(10, 1, 8)]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(
    spark, lake, tmp_path
):
    view = BusiestSymbols(lake)
    exact_counts = Counter()
    for batch_id in range(3):
        symbol = (
            f"string(int(exp(pmod(hash(id, {batch_id}), 100000) / 9000))) AS symbol"
        )
        batch_df = spark.range(40_000).selectExpr(
            "id AS seq", symbol, "timestamp_micros(id) AS timestamp"
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "price_ticks.parquet"))
        exact_counts.update(name for (name,) in collect_rows(batch_df.select("symbol")))
        view.start(stream_table(spark, str(tmp_path), "price_ticks")).awaitTermination()

    total_ticks = exact_counts.total()
    assert len(exact_counts) > 10 * sketches.COUNTERS
    assert (
        spark.read.parquet(view.location.glob("v*")[-1].path).count()
        <= sketches.COUNTERS
    )
    report = {
        symbol: (day_ticks, estimate)
        for _, symbol, day_ticks, estimate in collect_rows(view.read())
    }
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.002 * total_ticks
    } <= report.keys()
    for symbol, (day_ticks, estimate) in report.items():
        assert day_ticks == total_ticks
        assert (
            exact_counts[symbol]
            >= 0.001 * total_ticks
            >= exact_counts[symbol] - estimate
            >= 0
        )
