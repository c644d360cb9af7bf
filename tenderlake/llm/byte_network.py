"""A small byte-level convolutional neural network for binary text classification.

Each text is split into overlapping chunks. Filter activations are max-pooled over each half of a
chunk. The hidden layer takes each filter's overall maximum, plus the number of filters with equal
maxima in both halves, which signals repetitive text. Chunk logits are averaged to produce one
probability per text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenderlake.llm.batches import sizes_to_offsets, expand_run_indices, to_utf8_buffers

CHUNK_BYTES, OVERLAP_BYTES = 128, 8
FILTER_BYTES, FILTERS, HIDDEN_UNITS = 4, 32, 16

# Pads texts shorter than a chunk. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_CHUNKS_IN_CACHE = 512
_CHUNKS_PER_STEP = 3
_POOLING_REGIONS = np.array_split(np.arange(CHUNK_BYTES - FILTER_BYTES + 1), 2)


class Chunks(NamedTuple):
    """Byte chunks for a batch of texts, one per row of `data`; text i has `counts[i]` chunks."""

    data: np.ndarray
    counts: np.ndarray

    def drawn(
        self, text_indices: np.ndarray, chunks_per_text: int, rng: np.random.Generator
    ) -> "Chunks":
        """Sample `chunks_per_text` chunks from each selected text, with replacement."""
        chunk_indices = rng.integers(
            self.counts[text_indices, None], size=(len(text_indices), chunks_per_text)
        )
        rows = sizes_to_offsets(self.counts)[text_indices, None] + chunk_indices
        return Chunks(
            self.data[rows.ravel()], np.full(len(text_indices), chunks_per_text)
        )

    def means(self, chunk_values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-chunk values for each text."""
        sums = np.add.reduceat(
            chunk_values.astype(np.float64), sizes_to_offsets(self.counts)[:-1]
        )
        return sums / self.counts


def chunk_texts(texts: pa.Array, max_chunks: int | None = None) -> Chunks:
    """Split each text into one or more chunks, evenly spaced from its first byte to its last.

    Without `max_chunks`, chunks overlap so that the filters cover every position in the text.
    """
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-last_start // (CHUNK_BYTES - OVERLAP_BYTES))
    if max_chunks is not None:
        counts = np.minimum(counts, max_chunks)
    text_indices, chunk_indices = expand_run_indices(counts)
    starts = (
        offsets[text_indices]
        + last_start[text_indices]
        * chunk_indices
        // np.maximum(counts - 1, 1)[text_indices]
    )
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PADDING_BYTE
    return Chunks(chunks, counts)


class ByteNetwork(NamedTuple):
    """Network weights. `filters[k, b]` holds each filter's weight for byte b at kernel offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts 0.5 for every text."""
        weights = (
            rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*[array.astype(np.float32) for array in weights])

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        blocks = np.array_split(chunks.data, 1 + len(chunks.data) // _CHUNKS_IN_CACHE)
        pooled = (
            _pool_features(
                data, *[self._peaks(data, region) for region in _POOLING_REGIONS]
            )
            for data in blocks
        )
        chunk_logits = [self._hidden(features) @ self.output for features in pooled]
        return self._combined(chunks, np.concatenate(chunk_logits))

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
        activations = [
            np.stack(list(self._responses(chunks.data, region)))
            for region in _POOLING_REGIONS
        ]
        pooled = _pool_features(
            chunks.data, *[values.max(axis=0) for values in activations]
        )
        hidden = self._hidden(pooled)
        grad_logits = (self._combined(chunks, hidden @ self.output) - labels) / len(
            labels
        )

        grad_chunk_logits = np.repeat(grad_logits / chunks.counts, chunks.counts)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (1 - hidden**2)
        grad_pooled = (grad_hidden @ self.hidden[:FILTERS].T).ravel()
        argmax_positions = np.concatenate(activations).argmax(axis=0)
        grad_filters = []
        for offset in range(FILTER_BYTES):
            input_bytes = np.take_along_axis(
                chunks.data, argmax_positions + offset, axis=1
            ).astype(np.intp)
            flat_indices = (input_bytes * FILTERS + np.arange(FILTERS)).ravel()
            grad_filters.append(
                np.bincount(flat_indices, grad_pooled, 256 * FILTERS).reshape(
                    256, FILTERS
                )
            )
        return ByteNetwork(
            np.stack(grad_filters),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (chunks, filters) activation array for each consecutive position in `starts`."""
        bytes_by_position = data[:, starts[0] : starts[-1] + FILTER_BYTES].T.astype(
            np.intp, order="C"
        )
        for start in range(len(starts)):
            activation = self.filters[0].take(bytes_by_position[start], axis=0)
            for offset in range(1, FILTER_BYTES):
                activation += self.filters[offset].take(
                    bytes_by_position[start + offset], axis=0
                )
            yield activation

    def _peaks(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        activations = self._responses(data, starts)
        maxima = next(activations)
        for activation in activations:
            np.maximum(maxima, activation, out=maxima)
        return maxima

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)

    def _combined(self, chunks: Chunks, chunk_logits: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((chunks.means(chunk_logits) + self.output_bias) / 2)


def train_network(
    chunks: Chunks,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on sampled texts and chunks, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if len(labels) else ():
        text_indices = rng.integers(len(labels), size=batch_size)
        grads = network.gradient(
            chunks.drawn(text_indices, _CHUNKS_PER_STEP, rng), labels[text_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _pool_features(
    data: np.ndarray, first_half_max: np.ndarray, second_half_max: np.ndarray
) -> np.ndarray:
    """Build the hidden layer's input from max-pooled activations and a repetition feature.

    The repetition feature is zero for padded chunks, as repeated padding says nothing about the text.
    """
    num_equal_maxima = (first_half_max == second_half_max).sum(axis=1) * (
        data[:, -1] != _PADDING_BYTE
    )
    return np.c_[np.maximum(first_half_max, second_half_max), num_equal_maxima / 2]
