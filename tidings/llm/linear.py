"""Small linear models fitted with numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def support_vector_machine(x: np.ndarray, positive: np.ndarray, strength: float = 1e-4,
                           steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine; the last one is the bias.

    Minimises the squared hinge loss with an L2 penalty by accelerated
    gradient descent. Both classes weigh the same, whatever their size.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(x.dtype)
    rate = 1 / (2 * (weight * (x * x).sum(1)).sum() + strength)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + rate * (2 * (weight * y * slack) @ x - strength * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w
