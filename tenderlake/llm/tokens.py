"""Token encoding and counting with a byte-pair (BPE) vocabulary in tiktoken's rank format."""

import base64
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from tenderlake.llm.batches import sizes_to_offsets, to_list, to_utf8_buffers

# Pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Lookup table of the bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_START = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)


class Vocabulary(NamedTuple):
    """The contents of a rank file, serialized with tasks so executors need no local copy."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a rank file, defaulting to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a rank file, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANK_FILE}"
            ).read_bytes()
        )

    def end_of_text(self) -> int:
        """Return the end-of-text token id, one above the highest id in the vocabulary."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    def ids(self) -> dict[bytes, int]:
        """Return the mapping from token to id."""
        fields = self.ranks.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes text to token ids, with no special-token handling."""
        return _build_encoding(self.ids()).encode_ordinary


class Tokenizer:
    """A per-task tokenizer that builds its lookup tables lazily."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tables: tuple[tiktoken.Encoding, np.ndarray] | None = None

    def encode(self, text: str) -> list[int]:
        """Encode a text to token ids."""
        encoding, _ = self._loaded()
        return encoding.encode_ordinary(text)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the exact token count of each text, encoding each distinct word only once.

        A space followed by a non-whitespace character always starts a new token, so texts can be
        split before every such space and the resulting words concatenated in any order.
        """
        data, offsets = to_utf8_buffers(texts)
        is_start = np.append(
            (data[:-1] == ord(" ")) & _IS_NON_SPACE_START[data[1:]], [False] * 2
        )
        is_start[offsets - 1] = False
        is_boundary = is_start.copy()
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        words = words.dictionary_encode()
        distinct = words.dictionary
        word_ids = words.indices.to_numpy()

        is_joinable = np.zeros(len(distinct), bool)
        is_joinable[word_ids] = is_start[bounds[:-1]]
        sizes = np.zeros(len(distinct), np.int64)
        sizes[is_joinable] = self._joined_counts(distinct.filter(is_joinable))
        sizes[~is_joinable] = [
            *map(len, map(self.encode, to_list(distinct.filter(~is_joinable))))
        ]
        return np.diff(
            sizes_to_offsets(sizes[word_ids])[np.searchsorted(bounds, offsets)]
        )

    def _joined_counts(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word in one encode call, finding word boundaries from token lengths."""
        encoding, token_lengths = self._loaded()
        data, offsets = to_utf8_buffers(words)
        token_ids = encoding.encode_ordinary(data.tobytes().decode())
        return np.diff(
            np.searchsorted(sizes_to_offsets(token_lengths[token_ids]), offsets)
        )

    def _loaded(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """Return the encoding and each token's byte length by id, building them on first use."""
        if self._tables is None:
            ids = self._vocabulary.ids()
            token_lengths = np.zeros(max(ids.values()) + 1, np.int64)
            token_lengths[list(ids.values())] = list(map(len, ids))
            self._tables = _build_encoding(ids), token_lengths
        return self._tables


def _build_encoding(ids: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}
    )
