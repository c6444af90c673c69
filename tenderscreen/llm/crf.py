"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

All sequences are concatenated into one array, and ``is_start`` marks the first item of each. A
labelling scores ``weights . features`` for every item labelled 1, and ``coupling`` for every pair
of adjacent items with the same label. With binary labels, each message is a single log-odds value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tenderscreen.llm.fitting import minimise, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """Parameters of a binary linear-chain CRF."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        l2: float,
        steps: int,
    ) -> ChainCrf:
        """Maximise the conditional log-likelihood of the labels with an L2 penalty."""
        agreements = np.sum((labels[1:] == labels[:-1]) & ~is_start[1:])

        def gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected = cls(params[:-1], params[-1]).expectations(
                features, is_start
            )
            return (
                np.append((marginals - labels) @ features, expected - agreements)
                + l2 * params
            )

        fitted_params = minimise(gradient, np.zeros(features.shape[1] + 1), steps)
        return cls(fitted_params[:-1], float(fitted_params[-1]))

    def expectations(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run forward-backward; return label-1 marginals and the expected same-label pair count."""
        unary = np.einsum("ij,j->i", features, self.weights)
        forward = self._sweep(unary, is_start)
        backward = self._sweep(unary[::-1], np.roll(is_start, -1)[::-1])[::-1]
        left, right = forward[:-1], backward[1:]
        agreement_logits = (
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        return (
            sigmoid(forward + backward - unary),
            sigmoid(agreement_logits[~is_start[1:]]).sum(),
        )

    def _sweep(self, unary: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute each item's forward log-odds, advancing all sequences together at each step."""
        logits = unary.copy()
        is_end = np.append(is_start[1:], True)
        idx = np.flatnonzero(is_start)
        while len(idx := idx[~is_end[idx]]):
            prev, idx = logits[idx], idx + 1
            logits[idx] += np.logaddexp(prev + self.coupling, 0) - np.logaddexp(
                prev, self.coupling
            )
        return logits
