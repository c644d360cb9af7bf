"""Flat-array representation of the words in a batch of texts, and word n-gram hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tenderlake.llm.batches import sizes_to_offsets, expand_run_indices, to_list

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: text i is `ids[offsets[i]:offsets[i + 1]]` in `vocabulary`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        word_bytes = to_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.ids
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start in `ids` of each `width`-word window within a text."""
        text_indices, positions = expand_run_indices(
            np.maximum(self.counts() - width + 1, 0)
        )
        return text_indices, self.offsets[text_indices] + positions

    def where(self, mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by `mask`."""
        return self._replace(
            ids=self.ids[mask], offsets=sizes_to_offsets(mask)[self.offsets]
        )

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that become empty."""
        is_non_empty = pc.binary_length(vocabulary).to_numpy() > 0
        words = self._replace(vocabulary=vocabulary)
        return words if is_non_empty.all() else words.where(is_non_empty[self.ids])


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace (space, and tab through carriage return) without normalizing."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    words = Words(encoded.indices.to_numpy(), offsets, encoded.dictionary)
    return words.respelled(words.vocabulary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` word hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return combined
