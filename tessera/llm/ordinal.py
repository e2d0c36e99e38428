"""Cumulative-link (ordered logistic) regression on sparse features.

One weight vector is shared by all grades; ordered thresholds cut its score into grades:
P(grade >= k) = sigmoid(score - threshold_k). With two grades this is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class OrdinalModel:
    """``grades`` ascending, one threshold for each grade but the lowest, and weights by slot."""

    grades: list[int]
    thresholds: list[float]
    weights: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(slots: list[np.ndarray], values: list[np.ndarray], grades: list[int], width: int,
                steps: int = 200, rate: float = 0.05, penalty: float = 1e-5) -> OrdinalModel:
    """Maximises the penalised likelihood by full-batch Adam steps.

    Without any graded text the model has no grades; with one grade it has no thresholds."""
    levels, grade = np.unique(np.asarray(grades, dtype=np.int64), return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(levels.tolist(), [], np.zeros(width, np.float32))
    used, cols = np.unique(np.concatenate(slots), return_inverse=True)
    vals = np.concatenate(values).astype(np.float64)
    rows = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    above = np.array([(grade > k).mean() for k in range(len(levels) - 1)])
    start = -np.log(above / (1 - above))
    # The first threshold is free, the gaps to the next ones are kept positive as exponentials.
    params = np.concatenate((np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    m, v = np.zeros_like(params), np.zeros_like(params)
    n = len(slots)
    for step in range(1, steps + 1):
        gaps = np.exp(params[len(used) + 1:])
        cuts = np.concatenate(([-np.inf], params[len(used)] + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(rows, vals * params[cols], minlength=n)
        low, high = _sigmoid(score - cuts[grade]), _sigmoid(score - cuts[grade + 1])
        mass = np.maximum(low - high, 1e-12)
        by_score = (low + high - 1) / n
        by_cut = np.bincount(grade, low * (1 - low) / mass, minlength=len(levels) + 1)
        by_cut -= np.bincount(grade + 1, high * (1 - high) / mass, minlength=len(levels) + 1)
        by_cut = by_cut[1:-1] / n
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate((np.bincount(cols, vals * by_score[rows], minlength=len(used)) + penalty * params[:len(used)],
                                   later[:1], later[1:] * gaps))
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        params -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    weights = np.zeros(width, np.float32)
    weights[used] = params[:len(used)]
    cuts = params[len(used)] + np.concatenate(([0.0], np.cumsum(np.exp(params[len(used) + 1:]))))
    return OrdinalModel(levels.tolist(), cuts.tolist(), weights)
