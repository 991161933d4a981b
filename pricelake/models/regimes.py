"""Detect calm and turbulent regimes with a two-state hidden Markov model shared by all symbols.

Log returns are scaled by each symbol's mean non-zero absolute log return, so regimes are comparable across
low- and high-volatility symbols. Each Baum-Welch iteration sums the expected counts over all histories.
Labels use the full history, so they have look-ahead bias and must not be used as a trading signal.
"""

from __future__ import annotations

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
from pricelake.operators.returns import with_returns
from pricelake.workspace import checkpoint_eagerly

# Clip scaled returns to limit the effect of outliers such as unadjusted stock splits.
_MAX_SCALED_RETURN = 6.0


@dataclass(frozen=True)
class RegimeModel:
    """Scaled-return variances and transition probabilities for the calm and turbulent states."""

    variances: np.ndarray
    transitions: np.ndarray

    def infer(self, batch: HistoryBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-bar state probabilities and expected transition counts with the forward-backward algorithm."""
        squared_returns, is_nonzero = _scaled_squares(batch)
        likelihood = np.exp(-0.5 * squared_returns[:, None] / self.variances) / np.sqrt(
            self.variances
        )
        # Treat first bars and unchanged closes as missing observations, or a halted symbol would be labelled calm.
        likelihood[~is_nonzero] = 1.0

        switch_probs = self.transitions[[1, 0], [0, 1]]
        prior = np.empty_like(likelihood)
        posterior = np.empty_like(likelihood)
        prior[batch.starts] = switch_probs / switch_probs.sum()
        steps = [bar_idx for _, bar_idx in batch.steps()]
        for position, bar_idx in enumerate(steps):
            if position:
                prior[bar_idx] = posterior[bar_idx - 1] @ self.transitions
            joint = prior[bar_idx] * likelihood[bar_idx]
            posterior[bar_idx] = joint / joint.sum(axis=1, keepdims=True)

        transition_counts = np.zeros((2, 2))
        for bar_idx in reversed(steps[1:]):
            smoothing_ratio = posterior[bar_idx] / prior[bar_idx]
            transition_counts += self.transitions * (
                posterior[bar_idx - 1].T @ smoothing_ratio
            )
            posterior[bar_idx - 1] *= smoothing_ratio @ self.transitions.T
        return posterior, transition_counts

    def expected_counts(self, batch: HistoryBatch) -> np.ndarray:
        """Return each state's expected transition counts, non-zero return count and sum of squared scaled returns."""
        posterior, transition_counts = self.infer(batch)
        squared_returns, is_nonzero = _scaled_squares(batch)
        return np.column_stack(
            [transition_counts, is_nonzero @ posterior, squared_returns @ posterior]
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> RegimeModel:
        """Build the maximum-likelihood model from `expected_counts`, with the calm state first."""
        variances = counts[:, 3] / counts[:, 2]
        transitions = counts[:, :2] / counts[:, :2].sum(axis=1, keepdims=True)
        order = np.argsort(variances)
        return cls(variances[order], transitions[np.ix_(order, order)])


# Pseudocounts that initialise the model. Adding them to the expected counts also keeps every estimate defined.
_PRIOR_COUNTS = np.array([[9.7, 0.3, 10.0, 8.0], [0.8, 9.2, 10.0, 40.0]])


def _scaled_squares(batch: HistoryBatch) -> tuple[np.ndarray, np.ndarray]:
    abs_returns = np.abs(np.nan_to_num(np.log1p(batch["daily_return"])))
    is_nonzero = abs_returns > 0
    mean_abs = np.add.reduceat(abs_returns, batch.starts) / np.maximum(
        np.add.reduceat(is_nonzero, batch.starts), 1
    )
    scaled = np.divide(
        abs_returns,
        mean_abs[batch.owners],
        out=np.zeros_like(abs_returns),
        where=is_nonzero,
    )
    return np.minimum(scaled, _MAX_SCALED_RETURN) ** 2, is_nonzero


def return_histories(bars: DataFrame) -> DataFrame:
    """Build checkpointed per-symbol return histories from `closed_bars` for fitting and labelling."""
    return checkpoint_eagerly(collect_histories(with_returns(bars), "daily_return"))


def fit_regimes(
    histories: DataFrame, tolerance: float = 0.01, max_passes: int = 30
) -> RegimeModel:
    """Fit the model until each variance's relative change is within `tolerance`. Warn if it does not converge."""
    model = RegimeModel.from_counts(_PRIOR_COUNTS)
    for _ in range(max_passes):
        counts = sum_over_histories(histories, model.expected_counts)
        if not counts.size:
            return model
        prev_model = model
        model = RegimeModel.from_counts(counts + _PRIOR_COUNTS)
        if np.allclose(model.variances, prev_model.variances, rtol=tolerance):
            return model
    warnings.warn(
        f"The regime model did not converge in {max_passes} passes",
        ConvergenceWarning,
        stacklevel=2,
    )
    return model


def label_regimes(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the daily return, `turbulent_probability` and most likely `regime` for each symbol and date."""

    def score_batch(batch: HistoryBatch) -> pa.RecordBatch:
        turbulent_prob = model.infer(batch)[0][:, 1].clip(0, 1)
        return batch.per_bar(
            daily_return=batch["daily_return"], turbulent_probability=turbulent_prob
        )

    scored = map_histories(
        histories,
        score_batch,
        "symbol string, date date, daily_return double, turbulent_probability double",
    )
    return scored.withColumn(
        "regime",
        F.when(F.col("turbulent_probability") > 0.5, "turbulent").otherwise("calm"),
    )
