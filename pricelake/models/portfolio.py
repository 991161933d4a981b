"""Long-only minimum-variance portfolio optimisation without materialising the symbol covariance matrix.

Let row x of X hold a symbol's scaled returns. The covariance is X X' shrunk halfway towards its diagonal. The
dual problem then has one variable per date: the vector f that minimises the convex function

    g(f) = |f|^2 / 2 + sum over symbols of max(0, 2 - x.f)^2 / (2 |x|^2),

and a symbol's weight is proportional to max(0, 2 - x.f) / |x|^2. Newton's method takes one pass over the histories per
iteration, and 1 / g(f) is a lower bound on the minimum variance, which provides an optimality certificate.
"""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.models import ConvergenceWarning
from pricelake.operators.histories import (
    HistoryBatch,
    collect_histories,
    map_histories,
    sum_over_histories,
)
from pricelake.operators.returns import select_returns
from pricelake.workspace import checkpoint_eagerly

_HOLDING_SCHEMA = "symbol string, observations bigint, volatility double, weight double, portfolio_variance double"


@dataclass(frozen=True)
class _DualPoint:
    """A `dual` vector f with its objective value g(f), Newton step and implied portfolio statistics."""

    dual: np.ndarray
    value: float
    step: np.ndarray
    total_weight: float
    variance: float


def minimum_variance_portfolio(
    bars: DataFrame,
    min_nonzero_returns: int = 60,
    tolerance: float = 1e-6,
    max_passes: int = 100,
) -> DataFrame:
    """Compute weights summing to 1 for symbols in `closed_bars` with at least `min_nonzero_returns` non-zero returns.

    Emits a `ConvergenceWarning` unless `portfolio_variance` converges to within relative `tolerance` of the minimum.
    """
    nonzero_count = F.size(F.filter("daily_return", lambda value: value != 0))
    histories = checkpoint_eagerly(
        collect_histories(select_returns(bars), "daily_return").filter(
            nonzero_count >= min_nonzero_returns
        )
    )
    dates = (
        histories.select(F.explode("date").alias("date"))
        .agg(F.collect_set("date"))
        .first()[0]
    )
    if not dates:
        return histories.sparkSession.createDataFrame([], _HOLDING_SCHEMA)
    calendar = np.array(sorted(dates), dtype="datetime64[D]")
    solution = _minimise(histories, calendar, tolerance, max_passes)

    def compute_holdings(batch: HistoryBatch) -> pa.RecordBatch:
        _, variances, slack = _slack(batch, calendar, solution.dual)
        symbol_stats = {
            "symbol": batch.symbols,
            "observations": batch.lengths,
            "volatility": np.sqrt(variances),
        }
        weight = slack / variances / solution.total_weight
        variance = np.full(len(batch), solution.variance)
        return pa.record_batch(
            symbol_stats | {"weight": weight, "portfolio_variance": variance}
        )

    return map_histories(histories, compute_holdings, _HOLDING_SCHEMA)


def _minimise(
    histories: DataFrame, calendar: np.ndarray, tolerance: float, max_passes: int
) -> _DualPoint:
    """Run Newton's method with backtracking, halving any step that fails to reduce g(f) or empties the portfolio."""
    best = _evaluate_dual(histories, calendar, np.zeros(len(calendar)))
    step_size = 1.0
    for _ in range(max_passes):
        if best.variance * best.value <= 1 + tolerance:
            return best
        trial = _evaluate_dual(histories, calendar, best.dual + step_size * best.step)
        best, step_size = (
            (trial, 1.0)
            if trial.value < best.value and trial.total_weight
            else (best, step_size / 2)
        )
    warnings.warn(
        f"The portfolio did not converge in {max_passes} passes",
        ConvergenceWarning,
        stacklevel=3,
    )
    return best


def _evaluate_dual(
    histories: DataFrame, calendar: np.ndarray, dual: np.ndarray
) -> _DualPoint:
    def compute_partial_sums(batch: HistoryBatch) -> np.ndarray:
        returns, variances, slack = _slack(batch, calendar, dual)
        active_rows = np.column_stack([returns, slack, np.ones(len(batch))])[slack > 0]
        return active_rows.T @ (active_rows / variances[slack > 0, None])

    totals = sum_over_histories(histories, compute_partial_sums)
    exposure, (penalty, total_weight) = totals[-2, :-2], totals[-2, -2:]
    step = np.linalg.solve(np.eye(len(calendar)) + totals[:-2, :-2], exposure - dual)
    variance = (
        (exposure @ exposure + penalty) / (2 * total_weight**2)
        if total_weight
        else np.inf
    )
    return _DualPoint(dual, (dual @ dual + penalty) / 2, step, total_weight, variance)


def _slack(
    batch: HistoryBatch, calendar: np.ndarray, dual: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each symbol's scaled returns x, variance |x|^2 and slack max(0, 2 - x.f)."""
    raw = batch.matrix("daily_return", calendar, np.nan)
    returns = (
        np.nan_to_num(raw - np.nanmean(raw, axis=1, keepdims=True))
        / np.sqrt(batch.lengths - 1)[:, None]
    )
    # A zero-variance symbol receives the entire allocation; the variance floor keeps its weight finite.
    return (
        returns,
        np.maximum(np.vecdot(returns, returns), 1e-100),
        np.maximum(0, 2 - returns @ dual),
    )
