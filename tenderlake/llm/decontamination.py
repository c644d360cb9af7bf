"""Benchmark contamination detection using approximate string matching with a pigeonhole filter.

A benchmark item matches a passage if they differ by at most k word insertions, deletions or
substitutions. Splitting the item into k + 1 segments guarantees that at least one appears unchanged
in any matching passage. Segments are looked up by hash, and each candidate is verified with Myers'
edit distance algorithm on the surrounding words. No match within k edits is missed.

Words are NFKC-normalized, lowercased and stripped of non-alphanumeric characters before comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import (
    Columns,
    flat_map_texts,
    private_name,
    expand_run_indices,
    sanitize_text,
)
from tenderlake.llm.edit_distance import best_occurrence
from tenderlake.llm.words import Words, split_words, window_hashes
from tenderlake.operators.joins import lookup_join

ERROR_RATE = 0.2
PASSAGE_WORDS = 64
SHARD_BYTES = 16 << 20

_DIGEST_COL = private_name("digest")
_FILTER_BITS = 23


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of (distance, item_id), closest first.

    `benchmark` needs an integer `item_id` column and a `text` column. An item of n words matches
    with up to floor(n * error_rate) edits. Items and documents with no words never match. Items
    that share an id, including a null id, are reported as one item.

    The benchmark is split by size into shards of about `shard_bytes`, which are broadcast one at a
    time. Each shard requires a full scan of the corpus.
    """
    matches = _find_matches(docs, benchmark, error_rate, shard_bytes, text_col)
    docs_with_digest = docs.withColumn(
        _DIGEST_COL, F.md5(sanitize_text(text_col))
    ).drop("matches")
    output_columns = {
        "matches": F.coalesce("matches", F.array()),
        "contaminated": F.col("matches").isNotNull(),
    }
    return (
        lookup_join(docs_with_digest, matches, [_DIGEST_COL], "left")
        .withColumns(output_columns)
        .drop(_DIGEST_COL)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    contaminated_digests = _find_matches(
        docs, benchmark, error_rate, shard_bytes, text_col
    ).select(_DIGEST_COL)
    docs_with_digest = docs.withColumn(_DIGEST_COL, F.md5(sanitize_text(text_col)))
    return lookup_join(
        docs_with_digest, contaminated_digests, [_DIGEST_COL], "left_anti"
    ).drop(_DIGEST_COL)


def split_benchmark_passages(
    benchmark: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return the benchmark items plus passages of long items, so partial quotations also match.

    Passages keep their item's id and overlap by half, so any quotation of 1.5 times the passage
    length contains a full passage. The last passage is aligned to the end of the item. Null texts
    become empty strings.
    """
    if passage_words < 2:
        raise ValueError("a passage has at least two words")
    words = F.regexp_extract_all(sanitize_text("text"), F.lit(r"[^\p{Z}\t-\r]+"), 0)
    last_start = F.greatest(F.size("words") - passage_words, F.lit(0))
    stride = passage_words // 2
    starts = F.sequence(F.lit(0), last_start + stride - 1, F.lit(stride))

    def extract_passage(start: Column) -> Column:
        return F.array_join(
            F.slice("words", F.least(start, last_start) + 1, passage_words), " "
        )

    texts = F.array_union(
        F.array(F.array_join("words", " ")), F.transform(starts, extract_passage)
    )
    tokenized_items = benchmark.select("item_id", words.alias("words"))
    return tokenized_items.select("item_id", F.explode(texts).alias("text"))


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    shard_bytes: int,
    text_col: str,
) -> DataFrame:
    """Return the benchmark matches for each distinct contaminated text, keyed by text digest."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    texts = docs.select(sanitize_text(text_col).alias("text")).withColumn(
        "digest", F.md5("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    shard_matches = [
        _search_shard(texts, items.where(shard_id == shard), error_rate)
        for shard in range(num_shards)
    ]
    return materialize_as_table(
        reduce(DataFrame.union, shard_matches)
        .groupBy(F.col("digest").alias(_DIGEST_COL), "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy(_DIGEST_COL)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "item_id"))).alias(
                "matches"
            )
        )
    )


def _search_shard(texts: DataFrame, items: DataFrame, error_rate: float) -> DataFrame:
    """Broadcast an index of one benchmark shard and scan all texts for matches."""
    items_table = items.toArrow()
    index = _PieceIndex.of(items_table["text"].combine_chunks(), error_rate)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (tuple(index), items_table["item_id"])
    )

    def search_batch(batch: pa.RecordBatch) -> Columns:
        index_fields, item_ids = broadcast_index.value
        matches = np.array(
            list(_PieceIndex(*index_fields).occurrences(batch["text"])), np.int64
        )
        text_indices, item_indices, distances = matches.reshape(-1, 3).T
        return {
            "digest": batch["digest"].take(text_indices),
            "item_id": item_ids.take(item_indices).combine_chunks(),
            "distance": distances,
        }

    try:
        return materialize_as_table(
            flat_map_texts(
                texts, search_batch, "digest string, item_id long, distance long"
            )
        )
    finally:
        broadcast_index.destroy()


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts on Unicode whitespace and normalize the words for comparison."""
    words = split_words(pc.replace_substring_regex(texts, r"[^\P{Z} ]", " "))
    lowercased = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    return words.respelled(pc.replace_substring_regex(lowercased, r"[^\pL\pN]+", ""))


class _PieceIndex(NamedTuple):
    """Index of item word hashes and hash-sorted segments (pieces), with a hash prefix filter."""

    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_places: np.ndarray
    piece_widths: list[int]
    has_prefix: np.ndarray

    @classmethod
    def of(cls, items: pa.Array, error_rate: float) -> "_PieceIndex":
        """Build the index by splitting each item into max_edits + 1 segments of near-equal length."""
        words = _normalize_words(items)
        hashes, lengths = words.hashes(), words.counts()
        max_edits = np.floor(lengths * error_rate + 1e-9).astype(np.int64)
        segment_counts = np.minimum(max_edits + 1, lengths)
        item_indices, segment_indices = expand_run_indices(segment_counts)
        segment_offsets = (
            lengths[item_indices] * segment_indices // segment_counts[item_indices]
        )
        widths = (
            lengths[item_indices]
            * (segment_indices + 1)
            // segment_counts[item_indices]
            - segment_offsets
        )
        starts = words.offsets[item_indices] + segment_offsets
        keys = np.zeros(len(item_indices), np.uint64)
        distinct_widths = np.unique(widths).tolist()
        for width in distinct_widths:
            keys[widths == width] = window_hashes(hashes, width)[
                starts[widths == width]
            ]
        has_prefix = np.zeros(1 << _FILTER_BITS, bool)
        has_prefix[_hash_prefixes(keys)] = True
        sort_order = np.argsort(keys)
        sorted_segments = (
            keys[sort_order],
            item_indices[sort_order],
            segment_offsets[sort_order],
        )
        return cls(
            hashes,
            words.offsets,
            max_edits,
            *sorted_segments,
            distinct_widths,
            has_prefix,
        )

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, minimum distance) for each match within the edit limit."""
        words = _normalize_words(texts)
        hashes = words.hashes()
        for (text_idx, item_idx), starts in self._implied_starts(
            hashes, words.offsets
        ).items():
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            document = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            max_edits = int(self.budgets[item_idx])
            distance = min(
                best_occurrence(pattern, document[max(start, 0) : stop].tolist())[0]
                for start, stop in _get_candidate_ranges(
                    starts, len(pattern), max_edits
                )
            )
            if distance <= max_edits:
                yield text_idx, item_idx, distance

    def _implied_starts(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Map (text index, item index) to candidate item starts derived from exact segment matches."""
        candidate_starts = defaultdict(set)
        for width in self.piece_widths:
            keys = window_hashes(hashes, width)
            positions = np.flatnonzero(self.has_prefix[_hash_prefixes(keys)])
            run_starts = np.searchsorted(self.piece_hashes, keys[positions], "left")
            hits, run_offsets = expand_run_indices(
                np.searchsorted(self.piece_hashes, keys[positions], "right")
                - run_starts
            )
            positions = positions[hits]
            segment_indices = run_starts[hits] + run_offsets
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            starts = (
                positions - offsets[text_indices] - self.piece_places[segment_indices]
            )
            for text_idx, item_idx, start in np.c_[
                text_indices, self.piece_items[segment_indices], starts
            ].tolist():
                candidate_starts[text_idx, item_idx].add(start)
        return candidate_starts


def _hash_prefixes(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _get_candidate_ranges(
    starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Pad each candidate range by `max_edits` on both sides and merge overlapping ranges."""
    ranges: list[list[int]] = []
    for start in sorted(starts):
        if ranges and start - max_edits <= ranges[-1][1]:
            ranges[-1][1] = start + length + max_edits
        else:
            ranges.append([start - max_edits, start + length + max_edits])
    return ranges
