"""Unsupervised fitting of the quality rules' compression ratio bands to a corpus.

General-purpose bands have to be wide. Within a corpus, texts of similar length have similar
compression ratios, so menus and templated text can be outliers while still inside those bands.
This module builds a histogram of distinct texts by length and ratio, then sets each length bin's
lower bound a given number of robust standard deviations below its median.

Upper bounds are not fitted because names, numbers and quotations also raise the ratio of good text.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import (
    Columns,
    materialize_in_batches,
    to_list,
    sanitize_text,
    with_text_columns,
)
from tenderlake.llm.quality_rules import QualityRules, make_compression_ratio_fn

_LENGTH_BINS_PER_DOUBLING = 2
_RATIO_BINS = 1000
_NEIGHBOURS = 5
_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    deviations: float = 4.0,
    min_margin: float = 0.06,
    min_texts: int = 30,
    text_col: str = "text",
) -> QualityRules:
    """Return `rules` with lower bounds fitted to the corpus. Bands are never widened.

    Each bound is `deviations` robust standard deviations below the smoothed median ratio for its
    length, with a margin of at least `min_margin` times that ratio. Languages in different scripts
    compress differently and should be fitted separately.

    Duplicates count once; null and empty texts are ignored. Fitting requires five length bins with
    at least `min_texts` texts each. Outside the range of qualifying bins, `rules` are unchanged.
    """
    length_bins, quartiles = _compute_bin_quartiles(
        _build_ratio_histogram(docs, text_col), min_texts
    )
    if len(length_bins) < _NEIGHBOURS:
        return rules
    q1, median, q3 = quartiles.T
    smoothed_median = _smooth_along_trend(length_bins, median)
    robust_std = _smooth_along_trend(
        length_bins, np.maximum(q3 - q1, 1 / _RATIO_BINS) / _NORMAL_IQR
    )
    fitted_bounds = smoothed_median - np.maximum(
        deviations * robust_std, min_margin * smoothed_median
    )

    fitted_lengths = _bin_midpoints(length_bins)
    boundary_lengths = _bin_midpoints(length_bins[[0, -1]] + [-1, 1])
    lengths = np.unique(
        [*fitted_lengths, *boundary_lengths, *[length for length, _, _ in rules.bands]]
    )
    lower, upper = rules.band(lengths)
    candidate_lower = np.interp(
        np.log(lengths), np.log(fitted_lengths), fitted_bounds, left=0, right=0
    )
    lower = np.where(
        (lower < candidate_lower) & (candidate_lower < upper), candidate_lower, lower
    )
    return rules._replace(
        bands=tuple(zip(lengths.tolist(), lower.tolist(), upper.tolist()))
    )


def _build_ratio_histogram(docs: DataFrame, text_col: str) -> pa.Table:
    """Count distinct texts by length bin (`class`) and compression ratio bin (`step`).

    The result is sorted by both columns and has at most 63 * 1,001 rows.
    """
    texts = docs.select(sanitize_text(text_col).alias("text")).where(
        F.col("text") != ""
    )
    binned_texts = with_text_columns(
        texts, "text", _compute_compression_ratios, "ratio double"
    ).select(
        F.xxhash64("text").alias("digest"),
        F.floor(F.log2(F.octet_length("text")) * _LENGTH_BINS_PER_DOUBLING).alias(
            "class"
        ),
        F.floor(F.least("ratio", F.lit(1.0)) * _RATIO_BINS).alias("step"),
    )
    histogram = materialize_in_batches(
        binned_texts.distinct().groupBy("class", "step").count()
    )
    return histogram.toArrow().sort_by([("class", "ascending"), ("step", "ascending")])


def _compute_compression_ratios(texts: pa.Array) -> Columns:
    return {
        "ratio": list(
            map(make_compression_ratio_fn(), to_list(texts.cast(pa.large_binary())))
        )
    }


def _compute_bin_quartiles(
    histogram: pa.Table, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length bins with at least `min_texts` texts and each bin's ratio quartiles."""
    length_bins, ratio_bins, counts = (
        histogram[name].to_numpy() for name in ("class", "step", "count")
    )
    eligible_bins = np.flatnonzero(
        np.bincount(length_bins, counts) >= max(min_texts, 1)
    )

    def compute_quartiles(mask: np.ndarray) -> np.ndarray:
        cdf = np.cumsum(counts[mask]) / counts[mask].sum()
        return (
            ratio_bins[mask][np.searchsorted(cdf, [0.25, 0.5, 0.75])] + 0.5
        ) / _RATIO_BINS

    return eligible_bins, np.array(
        [compute_quartiles(length_bins == length_bin) for length_bin in eligible_bins]
    )


def _smooth_along_trend(length_bins: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Median-filter the detrended log values over the nearest bins, then restore the trend.

    A cluster of near duplicates can dominate one or two bins and must not determine their bounds.
    """
    log_values = np.log(values)
    trend = np.median(np.diff(log_values) / np.diff(length_bins)) * length_bins
    nearest_indices = np.argsort(
        abs(length_bins[:, None] - length_bins), kind="stable"
    )[:, :_NEIGHBOURS]
    return np.exp(np.median((log_values - trend)[nearest_indices], axis=1) + trend)


def _bin_midpoints(length_bins: np.ndarray) -> np.ndarray:
    return np.ceil(2 ** ((length_bins + 0.5) / _LENGTH_BINS_PER_DOUBLING)).astype(
        np.int64
    )
