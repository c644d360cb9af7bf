"""Order MinHash (Marçais et al., 2019) and edit similarity over word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlake.llm.edit_distance import banded_distance
from tenderlake.llm.words import GOLDEN_RATIO_64, mix64, split_words, window_hashes

_MAX_CELLS_PER_BATCH = 1 << 20


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return 32-bit hashes of the lowercased words in each text."""
    words = split_words(texts)
    hashes = words.respelled(pc.utf8_lower(words.vocabulary)).hashes().astype(np.uint32)
    return np.split(hashes, words.offsets[1:-1])


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles get distinct hashes."""
    sorted_shingles = np.sort(shingles)
    labelled_shingles = shingles.copy()
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        occurrence_indices = np.arange(len(sorted_shingles)) - np.searchsorted(
            sorted_shingles, sorted_shingles
        )
        labelled_shingles[np.argsort(shingles, kind="stable")] += mix64(
            occurrence_indices.astype(np.uint64)
        )
    return mix64(labelled_shingles)


class OrderMinHash(NamedTuple):
    """Similarity threshold and sketch parameters for near-duplicate detection.

    The similarity of two texts is 1 - d / n, where d is the edit distance between their shingle
    sequences and n is the longer sequence's length. Moving a passage therefore lowers similarity.
    Each of the LSH `tables` selects the `picks` shingles with the smallest hashes, in text order.

    An edit similarity of 0.8 implies a shingle Jaccard similarity of at least 2/3. With the default
    settings, about one such pair in 75,000 shares no bucket; at 0.9, about one in 10**11.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    tables: int = 32
    picks: int = 3
    seed: int = 0

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order. Texts with too few words are padded to one shingle."""
        pad_length = max(self.shingle_words - len(words), 0)
        return window_hashes(
            np.append(words, np.zeros(pad_length, np.uint64)), self.shingle_words
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per table.

        Texts share a key if the table selects the same shingles in the same order.
        """
        labelled_shingles = occurrence_labelled(shingles)
        first_seed = self.seed * self.tables + 1
        keys = mix64(np.arange(first_seed, first_seed + self.tables, dtype=np.uint64))
        multipliers = keys.astype(np.uint32) | np.uint32(1)
        values = labelled_shingles.astype(np.uint32)
        selected_positions = np.empty(
            (min(self.picks, len(values)), self.tables), np.intp
        )
        tables_per_batch = max(_MAX_CELLS_PER_BATCH // len(values), 1)
        for batch_start in range(0, self.tables, tables_per_batch):
            hashes = (
                multipliers[batch_start : batch_start + tables_per_batch, None] * values
            )
            for positions in selected_positions[
                :, batch_start : batch_start + tables_per_batch
            ]:
                positions[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), positions] = 2**32 - 1
        for shingle in labelled_shingles[np.sort(selected_positions, axis=0)]:
            keys = keys * GOLDEN_RATIO_64 + shingle
        return keys.view(np.int64)

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sequences meet the similarity threshold.

        The number of unmatched shingles in the longer sequence is a lower bound on the edit
        distance. It is usually tight, so a slightly wider band is tried before the full band.
        """
        max_length = max(len(left), len(right))
        max_edits = int((1 - self.similarity) * max_length + 1e-9)
        shared_shingles = np.intersect1d(
            *map(occurrence_labelled, (left, right)), assume_unique=True
        )
        lower_bound = max_length - len(shared_shingles)
        return lower_bound <= max_edits and any(
            banded_distance(left.tolist(), right.tolist(), bandwidth) is not None
            for bandwidth in sorted(
                {min(lower_bound + lower_bound // 4 + 16, max_edits), max_edits}
            )
        )
