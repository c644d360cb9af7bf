"""Rule-based quality filtering using word statistics and compression ratio bands.

The compression ratio of prose falls within a narrow band. Repetitive text falls below it, and
encoded or random data above it. Short texts compress less well, so the band depends on length.
Fixed-size chunks are also checked, because a repetitive half and a random half can average out to
a normal ratio.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import Columns, to_list, with_text_columns
from tenderlake.llm.words import Words, split_words

# Entries are (length in bytes, min compression ratio, max compression ratio) for acceptable text.
PROSE_BANDS = (
    (64, 0.40, 1.00),
    (256, 0.38, 0.95),
    (512, 0.34, 0.81),
    (1024, 0.28, 0.76),
    (4096, 0.24, 0.68),
    (65536, 0.18, 0.56),
)
SYMBOL_PATTERN = "[#*$%&|<>]"

_ZSTD_LEVEL = 3
_ZSTD_FRAME_BYTES = 9
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    ratio double, min_ratio double, max_ratio double,
    n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint
"""


class QualityRules(NamedTuple):
    """Quality thresholds. Bands are interpolated between the listed lengths on a log scale."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 30

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max acceptable compression ratios for the given lengths in bytes."""
        sizes, min_ratios, max_ratios = np.array(sorted(self.bands)).T
        log_lengths = np.log(np.maximum(lengths, 1))
        log_sizes = np.log(sizes)
        return np.interp(log_lengths, log_sizes, min_ratios), np.interp(
            log_lengths, log_sizes, max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, a `kept` flag and the rejection `reason`, if any. Requires no shuffle.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and
      `SYMBOL_PATTERN` matches.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in trigrams that occur more than once.
    - `base_failed`: the text has too few words or too many repeated words.
    - `ratio`: Zstandard compressed size per input byte, excluding frame overhead. `min_ratio` and
      `max_ratio` give its acceptable range.
    - `n_chunks`, `n_repetitive_chunks`, `n_incompressible_chunks`: the same check per chunk. The
      last chunk is aligned to the end of the text, and a text shorter than one chunk has none.

    A null or empty text has zero counts and a ratio of 1, and is rejected for too few words. A
    value equal to a threshold passes.
    """
    with_metrics = with_text_columns(
        docs, text_col, partial(_compute_quality_metrics, rules), _METRICS_SCHEMA
    )
    is_short = F.col("n_words") < rules.min_words
    exceeds_repeat_limit = 100 * F.col(
        "n_repeat_words"
    ) > rules.max_repeat_percent * F.col("n_words")
    num_bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(is_short, "too_few_words")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            100 * num_bad_chunks > rules.max_bad_chunk_percent * F.col("n_chunks"),
            "bad_chunks",
        )
    )
    return with_metrics.withColumns(
        {
            "base_failed": is_short | exceeds_repeat_limit,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def make_compression_ratio_fn() -> Callable[[bytes], float]:
    """Return a function that computes the Zstandard compressed size per input byte.

    The ratio excludes frame overhead and is 1 for empty input.
    """
    compress = zstandard.ZstdCompressor(
        level=_ZSTD_LEVEL, write_content_size=False
    ).compress
    return lambda data: (
        (len(compress(data)) - _ZSTD_FRAME_BYTES) / len(data) if data else 1.0
    )


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> Columns:
    words = split_words(texts)
    encoded = to_list(texts.cast(pa.large_binary()))
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
    return {
        "n_words": words.counts(),
        "word_chars": words.sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": words.sums(symbol_counts.to_numpy()[words.ids]),
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": words.sums(_mark_repeated_windows(words)),
        **_compute_compression_metrics(rules, encoded),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mark_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words in repeated windows, using exact keys rather than hashes."""
    keys, starts = words.windows(_REPEAT_WINDOW)
    vocab_size = len(words.vocabulary)
    for offset in range(_REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + words.ids[starts + offset]
    _, window_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[counts[window_ids] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_repeated


def _compute_compression_metrics(rules: QualityRules, texts: list[bytes]) -> Columns:
    compute_ratio = make_compression_ratio_fn()
    chunk_size = rules.chunk_bytes

    def compute_chunk_ratios(text: bytes) -> list[float]:
        starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        return [
            compute_ratio(text[start : start + chunk_size])
            for start in starts
            if start >= 0
        ]

    min_ratios, max_ratios = rules.band(np.array([len(text) for text in texts]))
    min_chunk_ratio, max_chunk_ratio = map(float, rules.band(chunk_size))
    chunk_ratios = [compute_chunk_ratios(text) for text in texts]
    return {
        "ratio": [compute_ratio(text) for text in texts],
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_repetitive_chunks": [
            sum(ratio < min_chunk_ratio for ratio in ratios) for ratios in chunk_ratios
        ],
        "n_incompressible_chunks": [
            sum(ratio > max_chunk_ratio for ratio in ratios) for ratios in chunk_ratios
        ],
    }
