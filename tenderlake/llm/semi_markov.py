"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over batches of sequences.

A labelling splits a sequence into segments. Label 0 marks a single non-entity token; any other
label marks an entity, which must be one of the candidate segments. The score of a labelling is
the sum of its entities' feature weights and its label transition weights.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Entity = tuple[int, int, int]

_MIN_FEATURE_COUNT = 2


class Candidates(NamedTuple):
    """The candidate entity segments of a sequence, each with one hash per feature template."""

    tokens: int
    starts: np.ndarray
    widths: np.ndarray
    features: np.ndarray


class _Batch(NamedTuple):
    """Candidates from several sequences. `rows` holds their feature indices in the weight table."""

    shape: tuple[int, int, int]
    cells: tuple[np.ndarray, np.ndarray, np.ndarray]
    rows: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Candidates], rows: np.ndarray) -> "_Batch":
        """Index the candidates by start, width and sequence. Every sequence is right-padded."""
        starts = np.concatenate([sequence.starts for sequence in sequences])
        widths = np.concatenate([sequence.widths for sequence in sequences])
        sequence_ids = np.repeat(
            np.arange(len(sequences)), [len(sequence.starts) for sequence in sequences]
        )
        length = max(sequence.tokens for sequence in sequences) + 1
        shape = length, int(widths.max(initial=1)), len(sequences)
        return cls(shape, (starts, widths - 1, sequence_ids), rows)


class SemiMarkovCRF(NamedTuple):
    """The parameters of a semi-Markov CRF.

    `weights` has one row per `known` feature hash, followed by one unknown-feature row per
    template. `steps` holds the label transition weights.
    """

    known: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def best_entities(self, sequences: Sequence[Candidates]) -> list[list[Entity]]:
        """Viterbi-decode each sequence and return its entities as (start, width, label)."""
        features = np.concatenate([sequence.features for sequence in sequences])
        scores = self._scores(_Batch.of(sequences, self.rows_of(features)))
        length, max_width, batch_size, num_labels = scores.shape
        suffix_scores = np.zeros((length + max_width, batch_size, num_labels))
        best_width, best_label = np.zeros((2, length, batch_size, num_labels), np.int8)
        for start in reversed(range(length)):
            width_scores = (
                scores[start] + suffix_scores[start + 1 : start + 1 + max_width]
            )
            label_scores = self.steps + width_scores.max(axis=0)[:, None, :]
            best_width[start] = width_scores.argmax(axis=0) + 1
            best_label[start], suffix_scores[start] = label_scores.argmax(
                axis=2
            ), label_scores.max(axis=2)

        entities: list[list[Entity]] = [[] for _ in sequences]
        for sequence_id, sequence in enumerate(sequences):
            start = label = 0
            while start < sequence.tokens:
                label = best_label.item(start, sequence_id, label)
                width = best_width.item(start, sequence_id, label)
                if label:
                    entities[sequence_id].append((start, width, label))
                start += width
        return entities

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the row index in `weights` for each feature hash."""
        rows = np.searchsorted(self.known, features).clip(max=len(self.known) - 1)
        unknown_rows = len(self.known) + np.arange(features.shape[1])
        return np.where(self.known[rows] == features, rows, unknown_rows).astype(
            np.int32
        )

    def expectations(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get candidate label marginals and expected transition counts."""
        potentials = np.exp(self._scores(batch))
        transitions = np.exp(self.steps)
        length, max_width, batch_size, num_labels = potentials.shape
        alpha = np.zeros((length + max_width, batch_size, num_labels))
        beta = np.ones_like(alpha)
        segment_beta = np.zeros((length, batch_size, num_labels))
        alpha[0, :, 0] = 1
        for start in range(length):
            alpha[start + 1 : start + 1 + max_width] += (
                alpha[start] @ transitions
            ) * potentials[start]
        for start in reversed(range(length)):
            segment_beta[start] = (
                potentials[start] * beta[start + 1 : start + 1 + max_width]
            ).sum(axis=0)
            beta[start] = segment_beta[start] @ transitions.T
        alpha = alpha[:length] / beta[0, :, :1]

        starts, width_indices, sequence_ids = batch.cells
        segment_alpha = (alpha @ transitions)[starts, sequence_ids]
        marginals = (
            segment_alpha
            * potentials[batch.cells]
            * beta[starts + width_indices + 1, sequence_ids]
        )
        return marginals, transitions * (
            alpha.reshape(-1, num_labels).T @ segment_beta.reshape(-1, num_labels)
        )

    def _scores(self, batch: _Batch) -> np.ndarray:
        scores = np.full((*batch.shape, len(self.steps)), -np.inf)
        scores[batch.cells] = sum(
            self.weights.take(rows, axis=0) for rows in batch.rows.T
        )
        scores[:, 0, :, 0] = 0
        scores[:, 1:, :, 0] = -np.inf
        return scores


def train_crf(
    examples: Sequence[tuple[Candidates, np.ndarray]],
    num_labels: int,
    epochs: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.5,
) -> SemiMarkovCRF:
    """Maximise the conditional likelihood with AdaGrad. Examples have one label per candidate.

    Only features that recur on gold entities get their own weights. The rest map to the unknown
    features, so the model learns weights for unseen shapes and words instead of ignoring them.
    """
    entity_features = np.concatenate(
        [candidates.features[labels > 0] for candidates, labels in examples]
    )
    hashes, counts = np.unique(entity_features, return_counts=True)
    vocabulary = hashes[counts >= _MIN_FEATURE_COUNT]
    if not len(vocabulary):
        raise ValueError("the examples hold too few entities to learn from")
    weights = np.zeros((len(vocabulary) + entity_features.shape[1], num_labels))
    model = SemiMarkovCRF(vocabulary, weights, np.zeros((num_labels, num_labels)))
    feature_rows = [model.rows_of(candidates.features) for candidates, _ in examples]
    accumulators = np.ones_like(model.weights), np.ones_like(model.steps)

    rng = np.random.default_rng(seed)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for batch_indices in np.array_split(order, 1 + len(order) // batch_size):
        sequences, gold_labels = zip(*[examples[i] for i in batch_indices])
        batch = _Batch.of(
            sequences, np.concatenate([feature_rows[i] for i in batch_indices])
        )
        gradients = _compute_gradient(model, batch, np.concatenate(gold_labels))
        for params, gradient, accumulator in zip(
            (model.weights, model.steps), gradients, accumulators
        ):
            accumulator += gradient**2
            params -= learning_rate * gradient / np.sqrt(accumulator)
    return model


def _compute_gradient(
    model: SemiMarkovCRF, batch: _Batch, gold_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients: expected minus observed counts."""
    segment_grad, transition_grad = model.expectations(batch)
    entities = np.flatnonzero(gold_labels)
    segment_grad[entities, gold_labels[entities]] -= 1
    feature_grad = np.zeros_like(model.weights)
    for label in range(1, len(transition_grad)):
        contributions = np.repeat(segment_grad[:, label], batch.rows.shape[1])
        feature_grad[:, label] = np.bincount(
            batch.rows.ravel(), contributions, len(feature_grad)
        )

    length, _, batch_size = batch.shape
    paths = np.zeros((batch_size, length + 1), int)
    for start, width_index, sequence_id, label in zip(
        *[axis[entities] for axis in (*batch.cells, gold_labels)]
    ):
        paths[sequence_id, start + 1 : start + 2 + width_index] = [
            label,
            *[-1] * width_index,
        ]
    for path in paths:
        path = path[path >= 0]
        np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)
    return feature_grad, transition_grad
