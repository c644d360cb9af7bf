"""Detect credentials using known patterns and token randomness scores.

Two character-level Markov models are fitted on labelled tokens, one on random strings and one on
ordinary identifiers. A token is flagged when it is much more likely under the first.
"""

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import (
    sizes_to_offsets,
    private_name,
    expand_run_indices,
    to_utf8_buffers,
    with_text_columns,
)
from tenderlake.llm.spans import (
    SPANS_SCHEMA,
    Pattern,
    Span,
    filter_uncovered_spans,
    mask_texts_or_null,
    find_pattern_spans,
)

_SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
_ASSIGNMENT_RE = re.compile(
    _SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.ASCII,
)

PATTERNS = (
    Pattern(
        "assign",
        f"(?i){_SECRET_NAME_PATTERN}",
        _ASSIGNMENT_RE.finditer,
        lambda match: len(match[2]) >= 6,
    ),
    Pattern("access", "AKIA", re.compile("AKIA[A-Z0-9]{16,}").finditer),
    Pattern("hex", "[0-9a-f]{24}", re.compile("[0-9a-f]{24,}").finditer),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)
RANDOM_KIND = "random"

TOKEN_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

# Symbol 0 represents both start-of-token padding and any character outside TOKEN_CHARACTERS.
_NUM_SYMBOLS = len(TOKEN_CHARACTERS) + 1
_BYTE_TO_SYMBOL = np.array(
    [TOKEN_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_SMOOTHING_WEIGHT = 8.0
_MASKED_COL = private_name("masked")


class RandomnessModel(NamedTuple):
    """Fixed-size table of log P(random) - log P(ordinary) for a symbol given the previous two.

    A token is flagged if it has at least `min_length` characters and a mean log-likelihood ratio
    of at least `min_ratio`.
    """

    log_ratios: np.ndarray
    min_length: int = 20
    min_ratio: float = 0.5

    def mean_ratios(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the per-character log-likelihood ratio of each non-empty range of `symbols`."""
        token_indices, positions = expand_run_indices(ends - starts)
        current = symbols[starts[token_indices] + positions]
        context = [
            np.where(positions >= lag, np.roll(current, lag), 0) for lag in (2, 1)
        ]
        ratios = self.log_ratios[context[0], context[1], current]
        return np.bincount(token_indices, ratios, len(starts)) / (ends - starts)

    def random_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the maximal runs of token characters classified as random in each text."""
        data, offsets = to_utf8_buffers(texts)
        data = np.insert(data, offsets, ord(" "))
        offsets = offsets + np.arange(len(offsets)) + 1
        symbols = _BYTE_TO_SYMBOL[data]
        starts, ends = (np.flatnonzero(np.diff(symbols > 0)) + 1).reshape(-1, 2).T
        is_long = ends - starts >= self.min_length
        starts, ends = starts[is_long], ends[is_long]
        is_random = self.mean_ratios(symbols, starts, ends) >= self.min_ratio
        starts, ends = starts[is_random], ends[is_random]

        rows = np.searchsorted(offsets, starts, "right") - 1
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        char_starts = char_offsets[starts] - char_offsets[offsets[rows]]
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, start, length in np.c_[rows, char_starts, ends - starts].tolist():
            spans[row].append(Span(RANDOM_KIND, start, start + length))
        return spans


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all rows of `samples`, which has columns token and is_random.

    Trigrams are aggregated in Spark, so at most 2 * 67**3 counts are collected to the driver. Rows
    with a null or a character outside `TOKEN_CHARACTERS` are ignored. A model with no samples is
    uniform.
    """
    padded = F.concat(F.lit("  "), "token")
    trigram_counts = (
        samples.where(F.col("token").rlike(rf"\A[{TOKEN_CHARACTERS}]+\z"))
        .where(F.col("is_random").isNotNull())
        .select(
            "is_random", "token", F.explode(F.sequence(F.lit(1), F.length("token")))
        )
        .groupBy(F.col("is_random").cast("int"), padded.substr(F.col("col"), F.lit(3)))
        .count()
        .toArrow()
    )
    label, trigram, count = (
        column.combine_chunks() for column in trigram_counts.columns
    )
    first, second, third = _BYTE_TO_SYMBOL[to_utf8_buffers(trigram)[0]].reshape(-1, 3).T
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    counts[label.to_numpy(), first, second, third] = count.to_numpy()
    ordinary_log_probs, random_log_probs = map(_log_probabilities, counts)
    return RandomnessModel((random_log_probs - ordinary_log_probs).astype(np.float16))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a `spans` column of detected secrets, sorted by start and then by kind as listed below.

    - `assign`: a name such as password with a value of six characters or more, name included.
    - `access`: AKIA followed by sixteen or more upper-case letters or digits.
    - `hex`: 24 or more lower-case hexadecimal digits.
    - `random`: a token flagged by `model`, unless the spans above fully cover it.

    Spans of different kinds may overlap. Null and empty texts have no spans. No shuffle is needed.
    """
    return with_text_columns(
        docs,
        text_col,
        lambda texts: {"spans": _detect_spans(model, texts)},
        SPANS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace each `find_secrets` span with `<KIND>`. Null and secret-free texts are unchanged."""
    masked = with_text_columns(
        docs, text_col, partial(_mask_texts, model), f"{_MASKED_COL} string"
    )
    return masked.withColumn(text_col, F.coalesce(_MASKED_COL, text_col)).drop(
        _MASKED_COL
    )


def _mask_texts(model: RandomnessModel, texts: pa.Array) -> dict[str, list]:
    return {_MASKED_COL: mask_texts_or_null(texts, _detect_spans(model, texts))}


def _detect_spans(model: RandomnessModel, texts: pa.Array) -> list[list[Span]]:
    return [
        sorted(
            pattern_spans + filter_uncovered_spans(pattern_spans, random_spans),
            key=lambda span: span.start,
        )
        for pattern_spans, random_spans in zip(
            find_pattern_spans(texts, PATTERNS), model.random_spans(texts)
        )
    ]


def _log_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Return smoothed log probabilities from trigram counts.

    Each n-gram order is interpolated with the next lower one, and unigrams with a uniform prior.
    """
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        weight = _SMOOTHING_WEIGHT * (
            1 + np.count_nonzero(counts, axis=-1, keepdims=True)
        )
        context_totals = counts.sum(axis=-1, keepdims=True)
        probabilities = (counts + weight * probabilities) / (context_totals + weight)
    return np.log(probabilities)
