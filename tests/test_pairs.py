"""Tests for the all-pairs symbol screens against brute-force pairwise reference implementations."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext

from pricelake.operators import correlation, mean_reversion, pair_tiles
from pricelake.operators.components import component_roots
from pricelake.operators.correlation import correlated_peers, correlation_clusters
from pricelake.operators.histories import collect_histories
from pricelake.operators.mean_reversion import mean_reverting_pairs
from pricelake.operators.similar_charts import similar_charts
from pricelake.plans.inputs import read_daily_bars
from pricelake.schemas import INTEGER, record
from pricelake.workspace import checkpoint_eagerly
from tests.support import (
    assert_rows,
    make_daily_bars,
    frame,
    collect_rows,
    collect_symbol_histories,
)


def get_aligned_pairs(series, min_days):
    """Yield each ordered pair aligned on common dates, skipping pairs with too few dates or a constant series."""
    values_by_symbol = {
        symbol: column.to_numpy()
        for symbol, column in pd.DataFrame(series).sort_index().items()
    }
    for left, right in permutations(values_by_symbol, 2):
        overlap_mask = ~np.isnan(values_by_symbol[left] + values_by_symbol[right])
        aligned_values = (
            values_by_symbol[left][overlap_mask],
            values_by_symbol[right][overlap_mask],
        )
        if overlap_mask.sum() >= min_days and all(
            np.ptp(values) > 0 for values in aligned_values
        ):
            yield left, right, *aligned_values


@pytest.fixture(scope="module")
def correlations(market):
    returns = {
        symbol: bars.close / bars.close.shift() - 1
        for symbol, bars in collect_symbol_histories(market).items()
    }
    peers_by_symbol = {symbol: [] for symbol in returns}
    for symbol, peer, symbol_returns, peer_returns in get_aligned_pairs(returns, 60):
        peers_by_symbol[symbol].append(
            (
                peer,
                float(np.corrcoef(symbol_returns, peer_returns)[0, 1]),
                len(symbol_returns),
            )
        )
    return peers_by_symbol


@pytest.mark.parametrize("block_symbols", [1000, 4])
def test_correlated_peers(market, correlations, block_symbols):
    expected = [
        (symbol, peer, rank, corr, num_days)
        for symbol, peers in correlations.items()
        for rank, (peer, corr, num_days) in enumerate(
            sorted(peers, key=lambda p: (-p[1], p[0]))[:5], 1
        )
    ]
    assert_rows(correlated_peers(market, block_symbols=block_symbols), expected)


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_correlation_clusters(market, correlations, threshold):
    adjacency = {
        symbol: {peer for peer, corr, _ in peers if corr >= threshold}
        for symbol, peers in correlations.items()
    }

    def build_expected_row(symbol):
        members = {symbol}
        while (
            expanded := members.union(*(adjacency[member] for member in members))
        ) != members:
            members = expanded
        return symbol, min(members), len(members), len(adjacency[symbol])

    assert_rows(
        correlation_clusters(market, threshold, block_symbols=4),
        map(build_expected_row, adjacency),
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(7).sample(range(600), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(999, 999)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(
        component_roots(frame(spark, record(one=INTEGER, other=INTEGER), edges * 2)),
        expected,
    )


def test_mean_reverting_pairs(market):
    log_prices = {
        symbol: np.log(bars.close)
        for symbol, bars in collect_symbol_histories(market).items()
    }
    fits = defaultdict(list)
    for symbol, partner, y, x in get_aligned_pairs(log_prices, 200):
        y, x = y - y.mean(), x - x.mean()
        hedge_ratio = y @ x / (x @ x)
        spread = y - hedge_ratio * x
        if np.abs(spread).max() > 1e-9:
            lagged, diffs = spread[:-1], np.diff(spread)
            reversion_speed = lagged @ diffs / (lagged @ lagged)
            std_error = np.sqrt(
                np.sum((diffs - reversion_speed * lagged) ** 2)
                / (len(diffs) - 1)
                / (lagged @ lagged)
            )
            fits[symbol].append(
                (
                    symbol,
                    partner,
                    len(y),
                    float(hedge_ratio),
                    float(reversion_speed),
                    float(reversion_speed / std_error),
                )
            )
    expected = [
        min(pairs, key=lambda pair: (pair[-1], pair[1])) for pairs in fits.values()
    ]
    for block_symbols in (1000, 4):
        assert_rows(
            mean_reverting_pairs(market, block_symbols=block_symbols),
            expected,
            tolerance=1e-8,
        )


def generate_random_walks(seed, num_symbols, num_days):
    """Return a block of random walks with missing-data rates ranging from 0% to 100%."""
    rng = np.random.default_rng(seed)
    present = (
        rng.random((num_symbols, num_days)) < np.linspace(0, 1, num_symbols)[:, None]
    )
    return pair_tiles.Block(
        np.arange(num_symbols),
        rng.normal(size=present.shape).cumsum(axis=1) * present,
        present,
    )


def test_diff_sums_use_common_days_when_gaps_are_misaligned():
    left = generate_random_walks(1, 30, 40)
    right = generate_random_walks(2, 25, 40)
    actual = np.stack(mean_reversion._compute_diff_sums(left, right), axis=-1)
    for row, column in np.ndindex(30, 25):
        if len(
            common_days := np.flatnonzero(left.present[row] & right.present[column])
        ):
            left_diffs = np.diff(left.values[row, common_days])
            right_diffs = np.diff(right.values[column, common_days])
            assert actual[row, column] == pytest.approx(
                [
                    left_diffs @ left_diffs,
                    right_diffs @ right_diffs,
                    left_diffs @ right_diffs,
                    common_days[0],
                    common_days[-1],
                ]
            )


def test_chunked_tile_scoring_matches_brute_force_best_partners():
    block = generate_random_walks(4, 250, 60)
    ((left, right),) = block.tiles(block.numbers[::2], block.numbers[1::2], 125)
    tracker = mean_reversion._BestPartnerTracker(block)
    expected = {}
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_reversion._score_tile(tracker, left, right, 15)
        tracker.settle()
        for symbol_idx in np.flatnonzero(block.present.any(axis=1)):
            candidates = (left if symbol_idx % 2 else right).numbers
            num_days, *_, t_stats = mean_reversion._fit(
                *pair_tiles.centred_pairs(block, symbol_idx, block, candidates)
            )
            if (num_days >= 15).any():
                expected[symbol_idx] = candidates[
                    np.where(num_days >= 15, t_stats, np.inf).argmin()
                ]
    assert {symbol_idx: fit[1] for symbol_idx, fit in tracker.best.items()} == expected


def test_tile_scoring_peak_memory_per_pair_is_bounded():
    levels = np.random.default_rng(5).normal(size=(512, 30)).cumsum(axis=1)
    block = pair_tiles.Block(np.arange(512), levels, np.ones(levels.shape, bool))
    tracemalloc.start()
    try:
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_reversion._score_tile(
                mean_reversion._BestPartnerTracker(block), block, block, 15
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes / (512 * 512 * levels.itemsize) < 18


def test_candidate_fits_are_batched_across_symbols(monkeypatch):
    original_fit = mean_reversion._fit
    fit_calls = []
    block = generate_random_walks(3, 400, 30)
    monkeypatch.setattr(
        mean_reversion,
        "_fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    tracker = mean_reversion._BestPartnerTracker(block)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_reversion._score_tile(tracker, block, block, 15)
        tracker.settle()
    assert len(tracker.best) == np.count_nonzero(block.present.sum(axis=1) >= 15)
    assert len(fit_calls) <= 16


@pytest.mark.parametrize(
    ("run", "most"),
    [(correlated_peers, 5), (correlation_clusters, 1), (mean_reverting_pairs, 1)],
)
def test_multi_tile_group_pair_emits_bounded_rows_per_symbol(
    market, monkeypatch, run, most
):
    def map_with_row_limit_check(histories_df, value_col, min_days, screen_fn, *args):
        def screen_and_check(group_pair):
            columns = screen_fn(group_pair)
            assert (
                max(Counter(columns["symbol"].to_pylist()).values(), default=0) <= most
            )
            return columns

        return pair_tiles.map_meetings(
            histories_df, value_col, min_days, screen_and_check, *args
        )

    for module in (correlation, mean_reversion):
        monkeypatch.setattr(module, "map_meetings", map_with_row_limit_check)
    assert run(market, block_symbols=3).toArrow().num_rows


def test_each_group_pair_runs_in_separate_partition(market):
    def get_partition_id(group_pair):
        return {"task": [TaskContext.get().partitionId()]}

    histories_df = checkpoint_eagerly(collect_histories(market, "close"))
    partition_ids = pair_tiles.map_meetings(
        histories_df, "close", 2, get_partition_id, record(task=INTEGER), 3
    ).toArrow()["task"]
    assert len(partition_ids.unique()) == len(partition_ids) > 8


def test_replicated_rows_per_task_are_bounded_with_many_group_pairs(spark, monkeypatch):
    histories_df = spark.range(0, 1500, numPartitions=1).selectExpr(
        "string(id) AS symbol"
    )
    monkeypatch.setattr(type(histories_df), "repartitionById", lambda df, *_: df)
    replicated = (
        pair_tiles._replicate_to_group_pairs(histories_df, 4)
        .selectExpr("symbol", "meeting", "spark_partition_id() AS task")
        .toArrow()
    )
    assert (
        len(set(collect_rows(replicated.drop_columns("task"))))
        == replicated.num_rows
        == 1500 * 24
    )
    assert max(Counter(replicated["task"].to_pylist()).values()) <= 1000


def test_group_pair_holds_single_copy_of_histories_in_memory():
    num_symbols, num_days = 12_000, 200
    offsets = np.arange(num_symbols + 1) * num_days
    dates = np.tile(np.arange(num_days), num_symbols).astype("datetime64[D]")
    values = np.arange(num_symbols * num_days) ** 0.5
    histories = pa.table(
        {
            "symbol": np.arange(num_symbols).astype(str),
            "date": pa.ListArray.from_arrays(offsets, dates),
            "level": pa.ListArray.from_arrays(offsets, values),
        }
    )
    tracemalloc.start()
    try:
        block = pair_tiles.Block.of(histories, "level", np.arange(num_symbols))
        num_tiles = sum(1 for _ in block.tiles(block.numbers, None, 500))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert num_tiles == 24 * 25 // 2
    assert peak_bytes < 1.5 * block.values.nbytes


def check_similar_charts(bars_df, **options):
    normalised_windows, latest_window_keys = {}, set()
    for symbol, history in collect_symbol_histories(bars_df).items():
        latest_window_keys.add((symbol, history.index[-1]))
        for end in range(len(history), 19, -20):
            closes = history.close.to_numpy()[end - 20 : end]
            if np.ptp(closes) > 0:
                normalised_windows[symbol, history.index[end - 1]] = (
                    closes - closes.mean()
                ) / closes.std()
    window_symbols = np.array([symbol for symbol, _ in normalised_windows])
    matrix = np.array(list(normalised_windows.values()))

    rows = collect_rows(similar_charts(bars_df, **options))
    within_tolerance = []
    assert sorted(row[:2] for row in rows) == sorted(
        latest_window_keys & normalised_windows.keys()
    )
    for symbol, end, match, match_end, distance in rows:
        assert match != symbol
        assert distance == pytest.approx(
            np.linalg.norm(
                normalised_windows[symbol, end] - normalised_windows[match, match_end]
            ),
            abs=1e-12,
        )
        min_distance = np.linalg.norm(
            matrix[window_symbols != symbol] - normalised_windows[symbol, end], axis=1
        ).min()
        within_tolerance.append(distance <= 1.2 * min_distance + 1e-12)
    assert np.mean(within_tolerance) >= 0.97


def test_similar_charts_returns_approximate_nearest_neighbours(spark, medium_data):
    check_similar_charts(read_daily_bars(spark, medium_data))


def test_similar_charts_with_cells_exceeding_shard_size(market):
    check_similar_charts(market, shard_size=10)


def test_similar_charts_excludes_same_symbol_matches(spark):
    assert_rows(
        similar_charts(make_daily_bars(spark, {"A": range(1, 61), "flat": [1] * 60})),
        [],
    )
    check_similar_charts(
        make_daily_bars(spark, {"A": range(1, 61), "B": range(21, 1, -1)})
    )
