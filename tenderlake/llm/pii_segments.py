"""Candidate span generation and span-level feature extraction for PII detection.

A candidate has at most `MAX_TOKENS` tokens and `MAX_CHARS` characters, stays on one line, and never
splits a compound such as `a.b` or `12-34`. It must contain an anchor: a digit, an at sign, or an
uppercase letter after a title, greeting or common given name. Text far from any anchor has no
candidates.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from tenderlake.llm.batches import sizes_to_offsets
from tenderlake.llm.pii_patterns import is_card_number, is_iban, is_ip_address
from tenderlake.llm.semi_markov import Candidates
from tenderlake.llm.words import GOLDEN_RATIO_64, mix64

MAX_TOKENS, MAX_CHARS = 16, 64

# Titles and phrases that commonly precede a person's name.
NAME_CUES = (
    *(
        "Mr",
        "Mr.",
        "Mrs",
        "Mrs.",
        "Ms",
        "Ms.",
        "Dr",
        "Dr.",
        "Prof.",
        "Dear",
        "Name:",
        "name is",
    ),
    *("Herr", "Frau", "Monsieur", "Madame", "Mme", "Sr.", "Sra.", "Señor", "Señora"),
)
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Hans Isabel James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Karen Klaus Laura Linda Lucas Luis Manuel Maria Marie Mary Matthew Michael
    Monika Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas William
""".split()

_NAME_PREFIX_PATTERN = "|".join([*NAME_CUES, *GIVEN_NAMES]).replace(".", r"\.")
ANCHOR_PATTERN = rf"[0-9@]|[\[(]at[\])]|\b(?:{_NAME_PREFIX_PATTERN}) [A-ZÀ-Þ]"

_ANCHOR_RE = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN_RE = re.compile(r"\w+|\S|\n")
_CONNECTORS = frozenset(".-/@")
_GIVEN_NAMES = frozenset(GIVEN_NAMES)
_CONTEXT_CHARS, _CORE_CHARS = 32, 512
_HASH_POWERS = np.cumprod(np.full(MAX_TOKENS, GOLDEN_RATIO_64))


class Excerpt(NamedTuple):
    """A text range to decode. Only entities that start in `core` are kept; the rest is context."""

    start: int
    end: int
    core: range


class Segments(NamedTuple):
    """An excerpt's candidates and the start and end character offsets of its tokens."""

    candidates: Candidates
    token_starts: np.ndarray
    token_ends: np.ndarray


def iter_excerpts(text: str) -> Iterator[Excerpt]:
    """Yield bounded-length excerpts whose cores cover every possible candidate start offset."""
    merged_ranges: list[list[int]] = []
    for anchor in _ANCHOR_RE.finditer(text):
        earliest_start = max(anchor.end() - MAX_CHARS, 0)
        if merged_ranges and earliest_start <= merged_ranges[-1][1] + MAX_CHARS:
            merged_ranges[-1][1] = anchor.end()
        else:
            merged_ranges.append([earliest_start, anchor.end()])
    for range_start, range_end in merged_ranges:
        for start in range(range_start, range_end, _CORE_CHARS):
            core = range(start, min(start + _CORE_CHARS, range_end))
            margin = _CONTEXT_CHARS + (MAX_CHARS if start > range_start else 0)
            yield Excerpt(
                max(start - margin, 0), core.stop + MAX_CHARS + _CONTEXT_CHARS, core
            )


def segments(text: str) -> Segments:
    """Extract candidates from a short text, padding each side with three newline tokens."""
    matches = list(_TOKEN_RE.finditer(f"\n\n\n{text}\n\n\n"))
    tokens = [match[0] for match in matches]
    starts, ends = np.array([match.span() for match in matches]).T - 3
    is_word = np.array([token[0].isalnum() for token in tokens])
    has_space_before = starts > np.roll(ends, 1)
    is_connector = (
        np.array([token in _CONNECTORS for token in tokens]) & ~has_space_before
    )
    is_connector &= np.roll(is_word, 1) & np.roll(is_word & ~has_space_before, -1)
    can_start = np.array([token in "+(" for token in tokens]) | (
        is_word & ~np.roll(is_connector, 1)
    )
    can_end = is_word & ~np.roll(is_connector, -1)

    first = np.repeat(np.flatnonzero(can_start), MAX_TOKENS)
    last = np.minimum(first + np.arange(len(first)) % MAX_TOKENS, len(tokens) - 1)
    line_ids = np.cumsum([token == "\n" for token in tokens])
    anchors = [anchor.end() - 1 for anchor in _ANCHOR_RE.finditer(text)]
    is_valid = (
        can_end[last]
        & (line_ids[first] == line_ids[last])
        & (ends[last] - starts[first] <= MAX_CHARS)
    )
    is_valid &= (
        np.searchsorted(anchors, starts)[first] < np.searchsorted(anchors, ends)[last]
    )
    first, last = first[is_valid], last[is_valid]

    def sum_over_spans(token_values: list | np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(token_values)
        return (prefix_sums[last + 1] - prefix_sums[first]).astype(np.uint64)

    digit_counts = sum_over_spans(
        [len(token) if token.isdigit() else 0 for token in tokens]
    )
    validation_codes = np.zeros(len(first), np.uint64)
    for row in np.flatnonzero(
        sum_over_spans([token != token.upper() for token in tokens]) == 0
    ):
        validation_codes[row] = _validation_code(
            text[starts[first[row]] : ends[last[row]]]
        )
    numeric_features = [
        sum_over_spans(has_space_before) - has_space_before[first],
        digit_counts,
        validation_codes,
    ]
    features = _extract_features(
        tokens, has_space_before, first, last, numeric_features
    )
    return Segments(
        Candidates(len(tokens), first, last - first + 1, features), starts, ends
    )


def _extract_features(
    tokens: list[str],
    has_space_before: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    numeric_features: list,
) -> np.ndarray:
    """Return one hash per candidate and template, covering span, boundary and context features."""
    space_flags = has_space_before.astype(np.uint64)
    shapes = [_token_shape(token) for token in tokens]
    word_hashes = _hash_strings(token.lower() for token in tokens)
    shape_hashes = _hash_strings(shapes)
    coarse_hashes = _hash_strings(shape[0] for shape in shapes)
    punct_hashes = _hash_strings(
        "w" if token[0].isalnum() and token != "at" else token for token in tokens
    )
    is_given_name = np.array([token in _GIVEN_NAMES for token in tokens], np.uint64)

    def hash_spans(token_hashes: np.ndarray) -> np.ndarray:
        """Compute an order-sensitive hash of each span's tokens and the spacing between them."""
        indices = np.arange(len(tokens))[:, None] + np.arange(MAX_TOKENS)
        prefix_hashes = np.cumsum(
            (token_hashes + space_flags).take(indices, mode="clip") * _HASH_POWERS,
            axis=1,
        )
        return prefix_hashes[first, last - first] - space_flags[first] * _HASH_POWERS[0]

    coarse_span_hashes = hash_spans(coarse_hashes)
    templates = [
        *(
            hash_spans(shape_hashes),
            hash_spans(punct_hashes),
            coarse_span_hashes,
            coarse_span_hashes + is_given_name[first],
        ),
        *numeric_features,
        *[coarse_span_hashes + feature for feature in numeric_features[1:]],
        *(
            word_hashes[first],
            word_hashes[last],
            shape_hashes[first],
            shape_hashes[last],
        ),
        *(
            word_hashes[first - 1],
            word_hashes[first - 2],
            word_hashes[first - 1] * GOLDEN_RATIO_64 + word_hashes[first - 2],
        ),
        *(
            coarse_hashes[first - 1] + space_flags[first],
            coarse_hashes[last + 1] + space_flags[last + 1],
        ),
    ]
    salts = mix64(np.arange(1, len(templates) + 1, dtype=np.uint64))
    return np.stack(templates, axis=1) ^ salts


def _hash_strings(values: Iterator[str] | list[str]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value.encode()) for value in values), np.uint64
    )


def _token_shape(token: str) -> str:
    """Return the token's shape code, whose first character is its coarse shape."""
    if token.isdigit():
        return f"9{min(len(token), 20)}"
    if token.isalpha():
        return (
            "x"
            if token.islower()
            else "T" if token.istitle() and len(token) > 1 else "X"
        )
    return token if len(token) == 1 else "M" if token.isupper() else "m"


def _validation_code(text: str) -> int:
    if re.fullmatch("[0-9]+(?:[ -][0-9]+)*", text):
        return int(is_card_number(text))
    return 2 if is_ip_address(text) else 3 if is_iban(text) else 0
