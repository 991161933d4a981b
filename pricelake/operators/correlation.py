"""Exact pairwise Pearson correlations of symbols' daily returns over their common trading days."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.operators.components import component_roots
from pricelake.operators.histories import collect_histories
from pricelake.operators.pair_tiles import (
    BLOCK_SYMBOLS,
    CANCELLATION_TOLERANCE,
    Block,
    GroupPair,
    centred_pairs,
    common_moments,
    map_meetings,
)
from pricelake.operators.returns import with_returns
from pricelake.schemas import INTEGER, NUMBER, TEXT, record
from pricelake.workspace import checkpoint_eagerly

_PEER_DTYPE = np.dtype(
    [("peer", np.int64), ("correlation", np.float64), ("common_days", np.int64)]
)


def _return_histories(bars: DataFrame) -> DataFrame:
    """Collect each symbol's daily returns into arrays. A symbol with a single bar has an empty history."""
    histories = collect_histories(with_returns(bars), "daily_return")
    return checkpoint_eagerly(
        histories.withColumns(
            {name: F.slice(name, 2, F.size(name)) for name in ("date", "daily_return")}
        )
    )


def _correlations(
    left: Block, right: Block, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's correlations (-inf for ineligible or undefined pairs) and common day counts."""
    common_days, left_moments, right_moments, covariation = common_moments(left, right)
    is_eligible = (
        (common_days >= min_days)
        & (left_moments.squares > 0)
        & (right_moments.squares > 0)
    )
    if left is right:
        np.fill_diagonal(is_eligible, False)
    correlation = covariation / np.sqrt(
        left_moments.variation * right_moments.variation
    )

    is_ill_conditioned = is_eligible & (
        (left_moments.variation <= CANCELLATION_TOLERANCE * left_moments.squares)
        | (right_moments.variation <= CANCELLATION_TOLERANCE * right_moments.squares)
    )
    for row in np.flatnonzero(is_ill_conditioned.any(axis=1)):
        columns = np.flatnonzero(is_ill_conditioned[row])
        x, y, _ = centred_pairs(left, row, right, columns)
        correlation[row, columns] = np.vecdot(x, y) / np.sqrt(
            np.vecdot(x, x) * np.vecdot(y, y)
        )
    # Round off floating-point noise so that identical histories tie exactly across tiles.
    return (
        np.where(
            is_eligible & np.isfinite(correlation),
            correlation.clip(-1, 1).round(13),
            -np.inf,
        ),
        common_days,
    )


def correlated_peers(
    bars: DataFrame,
    count: int = 5,
    min_days: int = 60,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return the `count` peers with the highest correlation for each symbol in `closed_bars`."""

    def find_top_peers(group_pair: GroupPair) -> dict:
        top_peers = np.zeros((len(group_pair.symbols), count), _PEER_DTYPE)
        top_peers["correlation"] = -np.inf
        for left, right in group_pair.tiles:
            correlation, days = _correlations(left, right, min_days)
            top_peers[left.numbers] = _update_top_peers(
                top_peers[left.numbers], right.numbers, correlation, days
            )
            if left is not right:
                top_peers[right.numbers] = _update_top_peers(
                    top_peers[right.numbers], left.numbers, correlation.T, days.T
                )
        symbol_idx, rank_idx = np.nonzero(top_peers["correlation"] > -np.inf)
        peer_cols = {
            name: top_peers[name][symbol_idx, rank_idx] for name in _PEER_DTYPE.names
        }
        return peer_cols | {
            "symbol": group_pair.symbols.take(symbol_idx),
            "peer": group_pair.symbols.take(peer_cols["peer"]),
        }

    schema = record(symbol=TEXT, peer=TEXT, correlation=NUMBER, common_days=INTEGER)
    candidates = map_meetings(
        _return_histories(bars),
        "daily_return",
        min_days,
        find_top_peers,
        schema,
        block_symbols,
    )
    position = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    )
    ranked = candidates.select(
        "symbol", "peer", position.alias("position"), "correlation", "common_days"
    )
    return ranked.filter(F.col("position") <= count)


def _update_top_peers(
    top_peers: np.ndarray, peers: np.ndarray, correlation: np.ndarray, days: np.ndarray
) -> np.ndarray:
    """Merge a tile's candidates into each row's top peers, breaking ties by the lowest symbol index."""
    candidates = np.empty_like(top_peers)
    remaining = correlation.copy()
    rows = np.arange(len(top_peers))
    for candidate in candidates.T:
        max_idx = remaining.argmax(axis=1)
        candidate["peer"], candidate["correlation"], candidate["common_days"] = (
            peers[max_idx],
            remaining[rows, max_idx],
            days[rows, max_idx],
        )
        remaining[rows, max_idx] = -np.inf
    merged = np.hstack([top_peers, candidates])
    return np.take_along_axis(
        merged,
        np.lexsort((merged["peer"], -merged["correlation"]))[:, : top_peers.shape[1]],
        axis=1,
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components joined by edges from `src` to `dst` and return the smallest node in each node's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def correlation_clusters(
    bars: DataFrame,
    threshold: float = 0.8,
    min_days: int = 60,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with a correlation of at least `threshold`.

    Each group pair emits a spanning forest of its edges, so even a dense cluster yields one row per symbol
    rather than one per pair.
    """

    def build_spanning_forest(group_pair: GroupPair) -> dict:
        roots = np.arange(len(group_pair.symbols))
        degrees = np.zeros(len(group_pair.symbols), np.int64)
        for left, right in group_pair.tiles:
            adjacency = _correlations(left, right, min_days)[0] >= threshold
            rows, columns = np.nonzero(
                np.triu(adjacency | adjacency.T) if left is right else adjacency
            )
            endpoints = left.numbers[rows], right.numbers[columns]
            roots = _merge_components(roots, *endpoints)
            np.add.at(degrees, np.concatenate(endpoints), 1)
        nodes = np.flatnonzero(degrees)
        symbols = group_pair.symbols.take(nodes)
        root_symbols = group_pair.symbols.take(roots[nodes])
        return {"symbol": symbols, "joined_to": root_symbols, "links": degrees[nodes]}

    schema = record(symbol=TEXT, joined_to=TEXT, links=INTEGER)
    histories = _return_histories(bars)
    forests = checkpoint_eagerly(
        map_meetings(
            histories,
            "daily_return",
            min_days,
            build_spanning_forest,
            schema,
            block_symbols,
        )
    )
    roots = component_roots(forests.select("symbol", "joined_to")).toDF(
        "symbol", "cluster"
    )
    partial_results = (
        histories.select(
            "symbol", F.col("symbol").alias("cluster"), F.lit(0).alias("links")
        )
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(forests.drop("joined_to"), allowMissingColumns=True)
    )
    members = checkpoint_eagerly(
        partial_results.groupBy("symbol").agg(
            F.min("cluster").alias("cluster"), F.sum("links").alias("links")
        )
    )
    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return join_group_values(members, cluster_sizes, ["cluster"]).select(
        "symbol", "cluster", "cluster_size", "links"
    )
