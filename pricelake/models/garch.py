"""A per-symbol GARCH(1,1) model with variance targeting: the long-run variance is the mean squared return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.histories import HistoryBatch, collect_histories, map_histories
from pricelake.operators.returns import select_returns

# Alpha and beta are grid-searched in thousandths: first over their full range, then on finer grids
# around the best point. Their sum stays below 0.99, which keeps the variance positive and stationary.
_PARAM_SCALE = 1_000
_MAX_PERSISTENCE = 989
_COARSE_STEP = 50
_FINE_STEPS = (15, 5, 2)

_FIT_SCHEMA = (
    "symbol string, observations bigint, base_variance double, "
    "alpha double, beta double, loss double, next_volatility double"
)


def garch_volatility(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each symbol's fitted parameters, quasi-likelihood loss and next-day volatility forecast."""
    histories = collect_histories(select_returns(bars), "daily_return")
    eligible = histories.filter(
        (F.size("date") >= min_returns)
        & F.exists("daily_return", lambda value: value != 0)
    )
    return map_histories(eligible, _fit, _FIT_SCHEMA)


def _build_param_grid(values: np.ndarray) -> np.ndarray:
    return np.stack(np.meshgrid(values, values), axis=-1).reshape(-1, 2)


def _fit(batch: HistoryBatch) -> pa.RecordBatch:
    squared_returns = batch["daily_return"] ** 2
    base_variance = np.add.reduceat(squared_returns, batch.starts) / batch.lengths
    coarse = _build_param_grid(np.arange(0, _MAX_PERSISTENCE, _COARSE_STEP))
    grids = [
        coarse[coarse.sum(axis=1) <= _MAX_PERSISTENCE],
        *(_build_param_grid(np.arange(-3, 4) * step) for step in _FINE_STEPS),
    ]

    best_params = np.zeros((len(batch), 2), dtype=int)
    for offsets in grids:
        candidates = best_params[:, None] + offsets
        is_feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= _MAX_PERSISTENCE
        )
        candidates = np.where(is_feasible[:, :, None], candidates, best_params[:, None])
        losses, variances = _evaluate_params(
            batch,
            squared_returns,
            base_variance,
            candidates[:, :, 0] / _PARAM_SCALE,
            candidates[:, :, 1] / _PARAM_SCALE,
        )
        best_idx = np.arange(len(batch)), losses.argmin(axis=1)
        best_params = candidates[best_idx]
    return pa.record_batch(
        {
            "symbol": batch.symbols,
            "observations": batch.lengths,
            "base_variance": base_variance,
            "alpha": best_params[:, 0] / _PARAM_SCALE,
            "beta": best_params[:, 1] / _PARAM_SCALE,
            "loss": losses[best_idx],
            "next_volatility": np.sqrt(variances[best_idx]),
        }
    )


def _evaluate_params(
    batch: HistoryBatch,
    squared_returns: np.ndarray,
    base_variance: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean loss and next-day variance for each symbol and candidate (alpha, beta) pair."""
    omega = (1 - alpha - beta) * base_variance[:, None]
    variance = np.repeat(base_variance[:, None], alpha.shape[1], axis=1)
    loss = np.zeros(alpha.shape)
    for symbol_idx, bar_idx in batch.steps():
        current_var = variance[symbol_idx]
        squared_return = squared_returns[bar_idx, None]
        loss[symbol_idx] += np.log(current_var) + squared_return / current_var
        variance[symbol_idx] = (
            omega[symbol_idx]
            + alpha[symbol_idx] * squared_return
            + beta[symbol_idx] * current_var
        )
    return loss / batch.lengths[:, None], variance
