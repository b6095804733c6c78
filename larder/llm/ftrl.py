"""Multinomial logistic regression using follow-the-regularised-leader (McMahan et al., 2013)."""

from dataclasses import dataclass
from itertools import count, islice

import numpy as np

from larder.llm.char_ngrams import N_FEATURES, SparseRows

_TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with its learning rate, elastic-net penalties and training schedule."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1
    batch_size: int = 64
    epochs: int = 3
    min_steps: int = 60

    def fit(
        self,
        examples: SparseRows,
        labels: np.ndarray,
        n_classes: int,
        train_indices: np.ndarray,
    ) -> np.ndarray:
        """Fit one weight vector per class on the ``examples`` selected by ``train_indices``.

        The L1 penalty leaves most of the weights exactly zero.
        """
        linear_acc, squared_acc = np.zeros((2, n_classes, N_FEATURES), np.float32)
        rng = np.random.default_rng(0)
        n_batches = -(-len(train_indices) // self.batch_size)
        epochs = (
            np.array_split(rng.permutation(train_indices), n_batches) for _ in count()
        )
        batches = (batch_indices for epoch in epochs for batch_indices in epoch)
        for batch_indices in islice(
            batches, max(self.min_steps, self.epochs * n_batches)
        ):
            batch = examples.take(batch_indices)
            feature_ids, local_ids = np.unique(batch.features, return_inverse=True)
            batch = SparseRows(batch.offsets, local_ids, batch.values)
            old_squared = squared_acc[:, feature_ids]
            weights = self._weights(linear_acc[:, feature_ids], old_squared)
            errors = np.exp(log_softmax(batch.times(weights)))
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            gradient_terms = (
                batch.per_entry(error) * batch.values for error in errors.T
            )
            gradient = np.stack(
                [np.bincount(local_ids, terms) for terms in gradient_terms]
            )
            new_squared = old_squared + gradient**2
            linear_acc[:, feature_ids] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha * weights
            )
            squared_acc[:, feature_ids] = new_squared
        return np.stack([self._weights(*sums) for sums in zip(linear_acc, squared_acc)])

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        soft_thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out ``logits``, or 1 if empty.

    Labels are smoothed with one pseudo-example to avoid overconfidence on an error-free sample.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
