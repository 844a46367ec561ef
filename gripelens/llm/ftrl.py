"""Sparse multinomial logistic regression with follow-the-regularised-leader, and its calibration.

The update is FTRL-Proximal (McMahan et al., 2013). Each shard of the examples trains an epoch from
the same state, and the deltas are averaged (iterative parameter mixing, McDonald et al., 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.llm.arrays import flatten_lists

_TEMPERATURES = np.geomspace(0.02, 50, 161)


@dataclass(frozen=True)
class Ftrl:
    """FTRL with per-weight learning rates ``alpha / (beta + sqrt(n))`` and elastic-net penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    shard_examples: int = 2000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``.

        A weight is zero where ``abs(z) <= l1``.
        """
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, examples_df: DataFrame, n_shards: int, shape: tuple[int, int]
    ) -> np.ndarray:
        """Train the model and return its features-by-classes weight matrix.

        ``examples_df`` must be pinned and have the columns label, features, values and draw. Each
        of its ``n_shards`` partitions is a shard of about ``shard_examples`` rows. ``draw`` is a
        hash of the example, which determines the training order.
        """
        state = np.zeros((2, *shape), np.float32)
        for epoch in range(self.epochs if state.size else 0):
            shuffled_df = examples_df.withColumn(
                "draw", F.xxhash64("draw", F.lit(epoch))
            )
            deltas_df = self._epoch(shuffled_df, state)
            totals_df = deltas_df.groupBy("cell").agg(
                F.sum("z").alias("z"), F.sum("n").alias("n")
            )
            indices, z, n = (
                column.to_numpy() for column in totals_df.toArrow().columns
            )
            state.reshape(2, -1)[:, indices] += np.stack([z, n]) / n_shards
        return self.weights(*state)

    def _epoch(self, examples_df: DataFrame, initial_state: np.ndarray) -> DataFrame:
        """Train one epoch on each shard and return the sparse state deltas."""
        shape = initial_state.shape
        active_features = np.flatnonzero(initial_state[1].any(axis=1))
        active_state = initial_state[:, active_features]

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            features, offsets = flatten_lists(shard["features"])
            values, _ = flatten_lists(shard["values"])
            z, n = state = np.zeros(shape, np.float32)
            state[:, active_features] = active_state
            for label, (start, end) in zip(
                shard["label"].to_pylist(), pairwise(offsets)
            ):
                self._update(z, n, features[start:end], values[start:end], label)
            state[:, active_features] -= active_state
            indices = np.flatnonzero(state.any(axis=0))
            return pa.table(
                {"cell": indices, "z": z.ravel()[indices], "n": n.ravel()[indices]}
            )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard := list(batches):
                yield from train_shard(pa.Table.from_batches(shard)).to_batches()

        return examples_df.mapInArrow(train_partition, "cell bigint, z float, n float")

    def _update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        old_z = z.take(features, axis=0)
        old_n = n.take(features, axis=0)
        weights = self.weights(old_z, old_n)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[features] = new_n


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    The targets are smoothed with one pseudo-example per class, as in Platt scaling. Otherwise a
    perfectly classified sample would drive the temperature to zero.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=loss))
