"""Engle-Granger screening of all symbol pairs for mean-reverting log-price spreads.

A pair's test statistic can be estimated from a few sums, which are computed for all pairs of a tile at once. The
estimates are only used to select each symbol's candidates within a group pair, which are then fitted on daily data.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.histories import collect_histories
from pricelake.operators.pair_tiles import (
    BLOCK_SYMBOLS,
    CANCELLATION_TOLERANCE,
    Block,
    GroupPair,
    Moments,
    centred_pairs,
    common_moments,
    map_meetings,
)
from pricelake.schemas import INTEGER, NUMBER, TEXT, record
from pricelake.workspace import checkpoint_eagerly

_PAIR = record(
    symbol=TEXT,
    partner=TEXT,
    common_days=INTEGER,
    hedge_ratio=NUMBER,
    speed=NUMBER,
    t_statistic=NUMBER,
)
_ZERO_SPREAD_TOLERANCE = 1e-9
_ESTIMATE_ERROR = 1e-6
_MAX_PENDING_PAIRS = 1_000_000
_PAIRS_PER_FIT = 256
# Tiles are processed in chunks of this many rows so that intermediate results stay in the CPU cache.
_CHUNK_ROWS = 32


def mean_reverting_pairs(
    bars: DataFrame, min_days: int = 200, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """For each symbol in `closed_bars`, return the partner whose spread has the lowest t-statistic."""

    def screen_group_pair(group_pair: GroupPair) -> dict:
        tracker = _BestPartnerTracker(group_pair.whole)
        for left, right in group_pair.tiles:
            _score_tile(tracker, left, right, min_days)
        tracker.settle()
        t_stats, partners, days, hedge_ratios, speeds = (
            np.array(list(tracker.best.values())).reshape(-1, 5).T
        )
        pair = (
            group_pair.symbols.take(np.array(indices, np.int64))
            for indices in (list(tracker.best), partners)
        )
        return dict(
            zip(
                _PAIR.names,
                [*pair, days.astype(np.int64), hedge_ratios, speeds, t_stats],
            )
        )

    histories = checkpoint_eagerly(
        collect_histories(bars.withColumn("level", F.ln("close")), "level")
    )
    candidates = map_meetings(
        histories, "level", min_days, screen_group_pair, _PAIR, block_symbols
    )
    best = F.min_by(F.struct(*_PAIR.names[1:]), F.struct("t_statistic", "partner"))
    return (
        candidates.groupBy("symbol").agg(best.alias("best")).select("symbol", "best.*")
    )


class _BestPartnerTracker:
    """Tracks each symbol's `best` fit in a group pair: t-statistic, partner, common days, hedge ratio and speed."""

    def __init__(self, full_block: Block):
        self.best: dict[int, tuple] = {}
        self._whole = full_block
        self._lowest = np.full(len(full_block.numbers), np.inf)
        self._waiting: list[tuple[np.ndarray, ...]] = []

    def enter(
        self, own: Block, others: Block, eligible: np.ndarray, estimates: np.ndarray
    ) -> None:
        """Buffer the pairs of a tile that could still be their symbol's best."""
        min_estimates = np.where(
            eligible & ~np.isnan(estimates), estimates, np.inf
        ).min(axis=1)
        np.minimum.at(self._lowest, own.numbers, min_estimates)
        rows, columns = np.nonzero(
            eligible & self._contends(own.numbers[:, None], estimates)
        )
        self._waiting.append(
            (own.numbers[rows], others.numbers[columns], estimates[rows, columns])
        )
        if sum(len(owners) for owners, _, _ in self._waiting) > _MAX_PENDING_PAIRS:
            self.settle()

    def settle(self) -> None:
        """Flush the buffer, fitting the pairs that no later tile has ruled out."""
        if not self._waiting:
            return
        owners, partners, estimates = map(np.concatenate, zip(*self._waiting))
        self._waiting = []
        candidates = np.flatnonzero(self._contends(owners, estimates))
        lengths = self._whole.present.sum(axis=1)
        for length in np.unique(lengths[owners[candidates]]):
            same_length = candidates[lengths[owners[candidates]] == length]
            for pairs in np.split(
                same_length, range(_PAIRS_PER_FIT, len(same_length), _PAIRS_PER_FIT)
            ):
                self._keep_best(owners[pairs], partners[pairs])

    def _keep_best(self, owners: np.ndarray, partners: np.ndarray) -> None:
        *metrics, t_stats = _fit(
            *centred_pairs(self._whole, owners, self._whole, partners)
        )
        order = np.lexsort((partners, t_stats, owners))
        best_indices = order[np.unique(owners[order], return_index=True)[1]]
        for index in best_indices[~np.isnan(t_stats[best_indices])]:
            symbol_id = int(owners[index])
            fit = (
                t_stats[index],
                partners[index],
                *(metric[index] for metric in metrics),
            )
            self.best[symbol_id] = min(self.best.get(symbol_id, fit), fit)

    def _contends(self, owners: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        min_estimates = self._lowest[owners]
        return ~(
            estimates > min_estimates + _ESTIMATE_ERROR * (1 + np.abs(min_estimates))
        )


def _chunk_slices(row_count: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, row_count, _CHUNK_ROWS)
    ]


def _score_tile(
    tracker: _BestPartnerTracker, left: Block, right: Block, min_days: int
) -> None:
    left_sums, right_sums, cross_sums, *endpoint_days = _compute_diff_sums(left, right)
    days, left_moments, right_moments, covariation = common_moments(left, right)
    eligible = (
        (days >= min_days) & (left_moments.squares > 0) & (right_moments.squares > 0)
    )
    if left is right:
        np.fill_diagonal(eligible, False)

    def get_side_stats(
        chunk: slice,
        block: Block,
        indices: np.ndarray,
        moments: Moments,
        diff_sums: np.ndarray,
    ) -> _SideStats:
        sliced = Moments(
            moments.mean[chunk], moments.squares[chunk], moments.variation[chunk]
        )
        endpoints = [
            block.values.take(indices * block.values.shape[1] + day[chunk])
            - sliced.mean
            for day in endpoint_days
        ]
        return sliced, diff_sums[chunk], endpoints

    rows, columns = np.indices(days.shape, sparse=True)
    left_on_right, right_on_left = np.empty((2, *days.shape))
    for chunk in _chunk_slices(len(days)):
        sides = get_side_stats(
            chunk, left, rows[chunk], left_moments, left_sums
        ), get_side_stats(chunk, right, columns, right_moments, right_sums)
        shared = days[chunk], covariation[chunk], cross_sums[chunk]
        left_on_right[chunk], right_on_left[chunk] = _estimate_t_statistics(
            *sides, *shared
        ), _estimate_t_statistics(*sides[::-1], *shared)

    tracker.enter(left, right, eligible, left_on_right)
    if left is not right:
        tracker.enter(right, left, eligible.T, right_on_left.T)


def _compute_diff_sums(left: Block, right: Block) -> tuple[np.ndarray, ...]:
    """Aggregate each pair's differences between consecutive common days. Return the left and right
    sums of squares, the sum of cross products, and the first and last common day.

    Differences between adjacent days are summed with matrix products. A longer difference starts at a gap on
    one side, so it is added with that gap, or with the left side's if both gaps start on the same day.
    """

    def diff_adjacent_days(block: Block) -> tuple[np.ndarray, np.ndarray]:
        mask = (block.present[:, 1:] & block.present[:, :-1]).astype(float)
        return np.diff(block.values, axis=1) * mask, mask

    (left_diff, left_mask), (right_diff, right_mask) = diff_adjacent_days(
        left
    ), diff_adjacent_days(right)
    left_sums = left_diff**2 @ right_mask.T
    right_sums = left_mask @ (right_diff**2).T
    cross_sums = left_diff @ right_diff.T

    _add_gap_diffs(left, right, right.present, left_sums, right_sums, cross_sums)
    _add_gap_diffs(right, left, left_mask > 0, right_sums.T, left_sums.T, cross_sums.T)

    first = _first_common_days(left.present, right.present)
    last = (
        left.present.shape[1]
        - 1
        - _first_common_days(left.present[:, ::-1], right.present[:, ::-1])
    )
    return left_sums, right_sums, cross_sums, first, last


def _add_gap_diffs(
    own: Block,
    other: Block,
    starts: np.ndarray,
    own_sums: np.ndarray,
    other_sums: np.ndarray,
    cross_sums: np.ndarray,
) -> None:
    """Add the differences across gaps in `own` to the sums, for the symbols and days of `other` set in `starts`.

    A difference ends on the first day after the gap. The symbols of a chunk have few distinct gap spans, so the
    matrix products are small. Only pairs whose other symbol is missing on that day search for their next common day.
    """
    own_next = _next_present_days(own.present)
    other_next = _next_present_days(other.present)
    day_count = own.present.shape[1]
    values, present, starts = (
        np.ascontiguousarray(matrix.T)
        for matrix in (other.values, other.present, starts)
    )
    gap_rows, gap_starts = np.nonzero(
        own.present[:, :-1] & ~own.present[:, 1:] & (own_next[:, 1:-1] < day_count)
    )
    gap_ends = own_next[gap_rows, gap_starts + 1]

    for chunk in _chunk_slices(len(own_sums)):
        chunk_gaps = slice(*np.searchsorted(gap_rows, [chunk.start, chunk.stop]))
        spans, span_indices = np.unique(
            gap_starts[chunk_gaps] * day_count + gap_ends[chunk_gaps],
            return_inverse=True,
        )
        start, end = np.divmod(spans, day_count)
        gap_mask = np.zeros((len(own_sums[chunk]), len(spans)))
        other_mask = (starts[start] & present[end]).astype(float)
        gap_mask[gap_rows[chunk_gaps] - chunk.start, span_indices] = 1
        own_diff = (own.values[chunk, end] - own.values[chunk, start]) * gap_mask
        other_diff = (values[end] - values[start]) * other_mask
        own_sums[chunk] += own_diff**2 @ other_mask
        other_sums[chunk] += gap_mask @ other_diff**2
        cross_sums[chunk] += own_diff @ other_diff

    gap_indices, columns = np.divmod(
        np.flatnonzero(starts[gap_starts] & ~present[gap_ends]), present.shape[1]
    )
    rows = gap_rows[gap_indices]
    start_days = gap_starts[gap_indices]
    end_days = _next_common_days(
        own_next, rows, other_next, columns, gap_ends[gap_indices]
    )
    end_days = np.where(end_days < day_count, end_days, start_days)
    own_diff = own.values[rows, end_days] - own.values[rows, start_days]
    other_diff = values[end_days, columns] - values[start_days, columns]
    np.add.at(own_sums, (rows, columns), own_diff**2)
    np.add.at(other_sums, (rows, columns), other_diff**2)
    np.add.at(cross_sums, (rows, columns), own_diff * other_diff)


def _next_present_days(present: np.ndarray) -> np.ndarray:
    """Return each symbol's first present day at or after each day. All are present on a trailing sentinel day."""
    day_count = present.shape[1]
    days = np.where(
        np.pad(present, ((0, 0), (0, 1))),
        np.arange(day_count + 1, dtype=np.int32),
        day_count,
    )
    return np.minimum.accumulate(days[:, ::-1], axis=1)[:, ::-1]


def _next_common_days(
    own_next: np.ndarray,
    rows: np.ndarray,
    other_next: np.ndarray,
    columns: np.ndarray,
    days: np.ndarray,
) -> np.ndarray:
    """Return each (`rows`, `columns`) pair's first common day at or after `days`, given their `_next_present_days`."""
    days, unresolved = days.copy(), np.arange(len(days))
    while len(unresolved):
        own_day = own_next[rows[unresolved], days[unresolved]]
        days[unresolved] = other_next[columns[unresolved], own_day]
        unresolved = unresolved[days[unresolved] != own_day]
    return days


def _first_common_days(
    left_present: np.ndarray, right_present: np.ndarray
) -> np.ndarray:
    """Return each pair's first common day, or the last day of the calendar if there is none."""
    left_next = _next_present_days(left_present)
    right_next = _next_present_days(right_present)
    days = right_next.T[left_next[:, 0]]
    rows, columns = np.nonzero(days != left_next[:, :1])
    days[rows, columns] = _next_common_days(
        left_next, rows, right_next, columns, days[rows, columns]
    )
    return np.minimum(days, left_present.shape[1] - 1)


_SideStats = tuple[Moments, np.ndarray, list[np.ndarray]]


def _estimate_t_statistics(
    own: _SideStats,
    other: _SideStats,
    days: np.ndarray,
    covariation: np.ndarray,
    cross_sums: np.ndarray,
) -> np.ndarray:
    """Estimate the t-statistics of `own` regressed on `other`; NaN where rounding error makes them unreliable."""
    (own_moments, own_sums, own_endpoints), (
        other_moments,
        other_sums,
        other_endpoints,
    ) = (own, other)
    hedge_ratio = covariation / other_moments.variation
    first, last = (
        own_end - hedge_ratio * other_end
        for own_end, other_end in zip(own_endpoints, other_endpoints)
    )
    level_squares = own_moments.variation - hedge_ratio * covariation - last**2
    diff_squares = own_sums - 2 * hedge_ratio * cross_sums + hedge_ratio**2 * other_sums
    # The sum of lagged level times difference is a telescoping sum.
    products = (last**2 - first**2 - diff_squares) / 2
    residual_squares = diff_squares - products**2 / level_squares
    is_reliable = (
        (other_moments.variation > CANCELLATION_TOLERANCE * other_moments.squares)
        & (level_squares > CANCELLATION_TOLERANCE * own_moments.squares)
        & (residual_squares > CANCELLATION_TOLERANCE * own_sums)
    )
    return np.where(
        is_reliable,
        products * np.sqrt((days - 2) / (residual_squares * level_squares)),
        np.nan,
    )


def _fit(
    own: np.ndarray, other: np.ndarray, common: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit `centred_pairs` and return common days, hedge ratio, speed and t-statistic (NaN for a zero spread)."""

    def row_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=1)

    hedge_ratio = row_dot(own, other) / row_dot(other, other)
    spread = own - hedge_ratio[:, None] * other
    previous_common = np.maximum.accumulate(
        np.where(common, np.arange(common.shape[1]), -1), axis=1
    )[:, :-1]
    has_diff = common[:, 1:] & (previous_common >= 0)
    lagged = np.take_along_axis(spread, previous_common, axis=1) * has_diff
    diff = (spread[:, 1:] - lagged) * has_diff

    speed = row_dot(lagged, diff) / row_dot(lagged, lagged)
    residual = diff - speed[:, None] * lagged
    days = common.sum(axis=1)
    t_stat = speed / np.sqrt(
        row_dot(residual, residual) / (days - 2) / row_dot(lagged, lagged)
    )
    return (
        days,
        hedge_ratio,
        speed,
        np.where(np.abs(spread).max(axis=1) > _ZERO_SPREAD_TOLERANCE, t_stat, np.nan),
    )
