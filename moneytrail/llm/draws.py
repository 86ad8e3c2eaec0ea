"""Exact random allotments: how many items of each kind a draw without replacement takes."""

from __future__ import annotations

import numpy as np

#: The largest total that numpy's generator draws from.
NUMPY_LIMIT = 10**9


def draw(rng: np.random.Generator, kinds: np.ndarray, n: int) -> np.ndarray:
    """Multivariate hypergeometric counts of ``n`` items drawn from ``kinds``, summing to ``n``.

    Totals beyond numpy's range are drawn kind by kind from the normal limit, rounded and kept
    within the possible counts; sums stay exact.
    """
    left = int(kinds.sum())
    if left < NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(kinds, n, method="marginals")
    out = np.zeros(len(kinds), np.int64)
    for i, size in enumerate(map(int, kinds)):
        others = left - size
        share = size / left if left else 0
        spread = np.sqrt(max(0.0, n * share * (1 - share) * (left - n) / max(1, left - 1)))
        out[i] = min(size, n, max(0, n - others, round(rng.normal(n * share, spread))))
        left, n = others, n - int(out[i])
    return out
