"""A logistic regression fitted with plain NumPy, to compare the library's fits with."""

import numpy as np


def newton_fit(x, y, w_row, C):
    """Independent fit by Newton steps with a full Hessian and halved steps."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.append(np.ones(x.shape[1]), 0.0)
    w = np.zeros(x1.shape[1])

    def value(v):
        m = x1 @ v
        return 0.5 * (penalty * v * v).sum() + C * (w_row * (np.logaddexp(0, m) - y * m)).sum()

    for _ in range(100):
        p = 1 / (1 + np.exp(-(x1 @ w)))
        step = np.linalg.solve(np.diag(penalty + 1e-12) + C * (x1.T * (w_row * p * (1 - p))) @ x1,
                               penalty * w + C * x1.T @ (w_row * (p - y)))
        while value(w - step) > value(w) and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w - step
    return w
