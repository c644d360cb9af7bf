"""Removing passages that an earlier document already holds, with suffix automata.

The reference consists of the passages that later documents seem to repeat, cut into shards of a
fixed size. Text is streamed through a shard's suffix automaton for its matching statistics, and
every maximal span of matches above the length threshold is removed.

A reference of a few shards is broadcast, and whole documents stream through all its automata. A
larger one fits neither one machine nor a pass per shard. Each automaton is then built in a task
of its own, and only the passages that it can match are sent there. The result is the same.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import (
    Columns,
    flat_map_texts,
    private_name,
    materialize_in_batches,
    to_list,
    to_utf8_buffers,
    sanitize_text,
    with_text_columns,
)
from tenderlake.llm.repeat_routes import find_repeat_routes
from tenderlake.llm.suffix_automaton import SuffixAutomaton
from tenderlake.llm.words import split_words

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_WORD_HASH_BYTES = 8
_ROW, _FOUND, _KEPT = map(private_name, ("row", "found", "kept"))
_PASSAGE_SCHEMA = (
    "is_suspect boolean, id long, digest long, lot long, first long, words binary"
)
_RESULT_SCHEMA = f"""
    {_KEPT} string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 13,
    shard_words: int = 100_000,
    broadcast_shards: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut from each text the runs of `min_words` or more words that a smaller id holds too.

    Runs are judged on the input, and words must be equal to the byte. Adds `n_words` before the
    cut, `n_removed`, and the `removed` ranges of word numbers. Kept words keep their spacing.

    Ids are integers. A repeat within one document, or between rows of one id, stays. A row with a
    null id is neither earlier nor later than any other. A null text stays null and has no words.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    row_id = F.col(id_col).cast("bigint")
    text = sanitize_text(text_col)
    texts = docs.select(row_id.alias("id"), text.alias("text")).where(
        F.col("id").isNotNull()
    )
    routes = find_repeat_routes(texts, min_words).withColumn(
        "lot", F.xxhash64("earlier_id", "earlier_block")
    )
    repeated = routes.groupBy(F.col("earlier_id").alias("id"), "lot").agg(
        F.min("earlier_first").alias("first"), F.max("earlier_last").alias("last")
    )
    ranges = repeated.withColumn("is_suspect", F.lit(False)).unionByName(
        routes.select(*repeated.columns, F.lit(True).alias("is_suspect"))
    )
    passages = materialize_in_batches(_extract_passages(texts, ranges, min_words))
    reference = passages.where(~F.col("is_suspect"))
    size = reference.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = math.ceil(size / _WORD_HASH_BYTES / shard_words)

    if shards <= broadcast_shards:
        cut = _deduplicate_by_broadcast(
            docs, text_col, row_id, reference, shards, min_words
        )
    else:
        found = _match_in_shards(
            reference, passages.where("is_suspect"), shards, min_words
        )
        row = F.struct(row_id.alias("id"), F.xxhash64(text).alias("digest"))
        marked = docs.withColumn(_ROW, row).join(found, _ROW, "left")
        cut = with_text_columns(
            marked, text_col, _remove_matched_spans, _RESULT_SCHEMA, F.col(_FOUND)
        )
    return cut.withColumn(text_col, F.coalesce(_KEPT, text_col)).drop(
        _ROW, _FOUND, _KEPT
    )


def _extract_passages(texts: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """For each range of windows, the hashes of the `words` that it covers."""
    at = F.struct("is_suspect", "lot", "first", "last")
    wanted = ranges.groupBy("id").agg(F.collect_list(at).alias("at"))

    def extract(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        rows = np.repeat(np.arange(len(batch)), batch["at"].value_lengths())
        are_suspects, lots, firsts, lasts = batch["at"].flatten().flatten()
        starts = words.offsets[rows] + firsts.to_numpy()
        stops = np.minimum(
            words.offsets[rows] + lasts.to_numpy() + width, words.offsets[rows + 1]
        )
        hashes = words.hashes()
        return {
            "is_suspect": are_suspects,
            "id": batch["id"].take(rows),
            "digest": batch["digest"].take(rows),
            "lot": lots,
            "first": firsts,
            "words": [
                hashes[start:stop].tobytes() for start, stop in zip(starts, stops)
            ],
        }

    joined = texts.join(wanted, "id").withColumn("digest", F.xxhash64("text"))
    return flat_map_texts(joined, extract, _PASSAGE_SCHEMA)


def _deduplicate_by_broadcast(
    docs: DataFrame,
    text_col: str,
    row_id: Column,
    reference: DataFrame,
    shards: int,
    width: int,
) -> DataFrame:
    passages = reference.collect()
    automata = [
        SuffixAutomaton.of(
            (p.id, _unpack_word_hashes(p.words))
            for p in passages
            if p.lot % shards == shard
        )
        for shard in range(shards)
    ]
    shared = docs.sparkSession.sparkContext.broadcast(list(map(tuple, automata)))

    def cut(texts: pa.Array, ids: pa.Array) -> Columns:
        automata = [SuffixAutomaton(*tables) for tables in shared.value]
        words = split_words(texts)
        streams = np.split(words.hashes(), words.offsets[1:-1])
        spans: list[list[list[int]]] = [[] for _ in streams]
        for found, row, hashes in zip(spans, ids.to_pylist(), streams):
            for automaton in automata if row is not None else ():
                found += automaton.maximal_spans(hashes.tolist(), row, width)
        return _remove_spans(texts, spans)

    return with_text_columns(docs, text_col, cut, _RESULT_SCHEMA, row_id)


def _match_in_shards(
    reference: DataFrame, suspects: DataFrame, shards: int, width: int
) -> DataFrame:
    """The matched ranges of each row that has any. A task reads its shard, then its suspects."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, automaton = [], None
        for batch in batches:
            found = []
            for is_suspect, row, digest, first, words in zip(
                *map(to_list, batch.columns)
            ):
                if not is_suspect:
                    passages.append((row, _unpack_word_hashes(words)))
                    continue
                automaton = automaton or SuffixAutomaton.of(passages)
                spans = automaton.maximal_spans(_unpack_word_hashes(words), row, width)
                found += [
                    (row, digest, first + start, first + end) for start, end in spans
                ]
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.record_batch(list(columns), ["id", "digest", "start", "end"])

    return materialize_in_batches(
        reference.distinct()
        .union(suspects)
        .repartitionById(shards, F.pmod("lot", F.lit(shards)).cast("int"))
        .sortWithinPartitions("is_suspect")
        .select("is_suspect", "id", "digest", "first", "words")
        .mapInArrow(match, "id long, digest long, start long, end long")
        .groupBy(F.struct("id", "digest").alias(_ROW))
        .agg(F.collect_set(F.array("start", "end")).alias(_FOUND))
    )


def _unpack_word_hashes(words: bytes) -> list[int]:
    return np.frombuffer(words, np.uint64).tolist()


def _remove_matched_spans(texts: pa.Array, found: pa.Array) -> Columns:
    return _remove_spans(texts, [spans or [] for spans in found.to_pylist()])


def _remove_spans(texts: pa.Array, spans: list[list[list[int]]]) -> Columns:
    """Remove ranges of words, each with the space after it. Untouched texts are not sent back."""
    data, offsets = to_utf8_buffers(texts)
    is_space = _IS_SPACE[data]
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    first_words = np.searchsorted(word_starts, offsets)
    removed = [_merge_ranges(ranges) for ranges in spans]

    def kept(row: int) -> str:
        starts = np.append(
            word_starts[first_words[row] : first_words[row + 1]], offsets[row + 1]
        )
        edges = [offsets[row], *starts[np.ravel(removed[row])], offsets[row + 1]]
        return b"".join(
            data[start:end] for start, end in zip(edges[::2], edges[1::2])
        ).decode()

    return {
        _KEPT: [kept(row) if ranges else None for row, ranges in enumerate(removed)],
        "n_words": np.diff(first_words),
        "n_removed": [sum(end - start for start, end in ranges) for ranges in removed],
        "removed": removed,
    }


def _merge_ranges(ranges: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
