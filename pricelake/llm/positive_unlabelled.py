"""Positive-unlabelled (PU) learning: trains a linear classifier without negative examples.

The class prior (the fraction of positives in the unlabelled data) comes from best-bin estimation (Garg et al.,
NeurIPS 2021). The classifier then minimises the non-negative unbiased risk (Kiryo et al., NeurIPS 2017).
"""

from collections.abc import Callable

import numpy as np

_STEPS, _LEARNING_RATE = 250, 0.1
# L2 regularisation strength, divided by the number of positives when applied.
_PENALTY = 1.0
_FOLDS = 2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Evaluate the linear decision function. The last weight is the intercept."""
    return features @ weights[:-1] + weights[-1]


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled examples.

    Computes out-of-fold scores with a positive-versus-unlabelled classifier. Only positives score above a high
    enough threshold, so the ratio of the two samples' tail fractions at that threshold is the prior. The threshold
    is chosen to minimise an upper confidence bound on that ratio.
    """
    if min(len(positives), len(unlabelled)) < _FOLDS:
        return 1.0
    samples = positives, unlabelled
    scores = [np.empty(len(sample)) for sample in samples]
    for fold in range(_FOLDS):
        weights = _minimise_with_adam(
            *(np.delete(sample, np.s_[fold::_FOLDS], axis=0) for sample in samples),
            _logistic_loss_gradients
        )
        for sample, sample_scores in zip(samples, scores):
            sample_scores[fold::_FOLDS] = compute_margins(sample[fold::_FOLDS], weights)
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(values), scores[0]) / len(values)
        for values in scores
    )
    variance = positive_tail * (1 - positive_tail) / len(
        positives
    ) + unlabelled_tail * (1 - unlabelled_tail) / len(unlabelled)
    best_index = np.argmin(
        (unlabelled_tail + 3 * np.sqrt(variance) + 3 / len(unlabelled)) / positive_tail
    )
    return float(
        np.clip(
            unlabelled_tail[best_index] / positive_tail[best_index],
            1 / len(unlabelled),
            1.0,
        )
    )


def fit_non_negative(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise `prior * risk(positives) + max(0, risk(negatives))` under the logistic loss.

    The unbiased estimate of the negative-class risk is the unlabelled risk minus the positives' contribution to it.
    When overfitting drives the estimate below zero, the step performs gradient ascent on it instead.
    """

    def risk_gradients(
        on_positives: np.ndarray, on_unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = (
            np.logaddexp(0, on_unlabelled).mean()
            - prior * np.logaddexp(0, on_positives).mean()
        )
        if negative_risk < 0:
            return prior * sigmoid(on_positives), -sigmoid(on_unlabelled)
        return np.full_like(on_positives, -prior), sigmoid(on_unlabelled)

    return _minimise_with_adam(positives, unlabelled, risk_gradients)


def _logistic_loss_gradients(
    on_positives: np.ndarray, on_unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return -sigmoid(-on_positives), sigmoid(on_unlabelled)


def _minimise_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, gradient_fn: Callable
) -> np.ndarray:
    """Run Adam with linear learning rate decay. `gradient_fn` maps both samples' margins to their loss gradients."""
    weights, first_moment, second_moment = np.zeros(
        (3, positives.shape[1] + 1), np.float32
    )
    for step in range(1, _STEPS + 1):
        gradient = np.append(weights[:-1], 0) * _PENALTY / len(positives)
        samples = positives, unlabelled
        for sample, margin_gradient in zip(
            samples,
            gradient_fn(*(compute_margins(sample, weights) for sample in samples)),
        ):
            gradient += np.append(
                margin_gradient @ sample, margin_gradient.sum()
            ) / len(sample)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
