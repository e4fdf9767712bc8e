"""Logistic regression over hashed yes-or-no features, trained with FTRL-proximal.

Every coordinate has its own learning rate, and the L1 term keeps a weight at zero until
the evidence for its feature is clear, so the finished model is a short list of weights.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

FEATURE_BITS = 22
_INTERCEPT = 1 << FEATURE_BITS


def to_features(hashes: np.ndarray) -> np.ndarray:
    """Features of 64-bit hashes: their first ``FEATURE_BITS`` bits."""
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def by_document(features: np.ndarray, owner: np.ndarray, n_documents: int) -> list[np.ndarray]:
    """The distinct features of each document."""
    order = np.argsort(owner, kind="stable")
    return [np.unique(f) for f in np.split(features[order], np.searchsorted(owner[order], np.arange(1, n_documents)))
            ] if n_documents else []


@dataclass
class SparseWeights:
    """A finished model: its non-zero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def table(self) -> np.ndarray:
        table = np.zeros(_INTERCEPT, dtype=np.float32)
        table[self.features] = self.weights
        return table


def log_odds(table: np.ndarray, intercept: float, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Log odds of ``n`` documents; a feature that repeats within a document counts once."""
    counted = table[features] != 0
    pairs = np.unique((owner[counted].astype(np.int64) << FEATURE_BITS) | features[counted])
    return intercept + np.bincount(pairs >> FEATURE_BITS, table[pairs & (_INTERCEPT - 1)], minlength=n)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class Ftrl:
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    z: np.ndarray = field(default_factory=lambda: np.zeros(_INTERCEPT + 1))
    n: np.ndarray = field(default_factory=lambda: np.zeros(_INTERCEPT + 1))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        """One step on a document, given by its distinct features."""
        features = np.append(features, _INTERCEPT)
        w = self.weights(features)
        gradient = sigmoid(w.sum()) - label
        n = self.n[features]
        self.z[features] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.alpha * w
        self.n[features] = n + gradient ** 2

    def fit(self, examples: list[np.ndarray], labels: np.ndarray, epochs: int = 4) -> SparseWeights:
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(examples)):
                self.learn(examples[i], labels[i])
        weights = self.weights()
        kept = np.flatnonzero(weights[:-1])
        return SparseWeights(kept, weights[kept], float(weights[-1]))
