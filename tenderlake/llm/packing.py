"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum length. Pieces are placed longest first, each
into the open sequence with the tightest fit. If none has room, a new sequence is opened with the
length that minimizes cost per token, given the remaining pieces. Finally, each sequence is
downsized to the cheapest length that holds its contents.

Pieces are hash-partitioned into groups of a fixed expected size, and each task packs whole groups.
Planning shuffles only lengths, not text.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import Columns, to_list, sanitize_text, with_text_columns
from tenderlake.llm.tokens import Tokenizer, Vocabulary

# Cost by sequence length: one unit per token, plus a quadratic term for attention.
SEQUENCE_COSTS = {
    length: length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}


class Placement(NamedTuple):
    """The sequence index, final sequence capacity and start offset of each piece."""

    sequences: list[int]
    capacities: list[int]
    offsets: list[int]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_pieces: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a packing plan with one row per piece. `costs` maps allowed lengths to their costs.

    A piece is the `n_tokens` tokens starting at `token_start` in the document identified by
    `doc_id` and text `digest`. It is placed at `offset` in sequence `sequence_id`, whose length
    is `capacity`.

    Every document ends in an end-of-text token, so a null or empty text yields a one-token piece.
    Every row is packed: null ids stay null, and duplicate rows are numbered by `copy`. The plan is
    independent of the input partitioning and includes no other input columns.
    """
    if not costs or min(costs) < 1:
        raise ValueError("there must be a permitted length, and each must be positive")
    max_length = max(costs)
    count_tokens = partial(_count_tokens, Tokenizer(vocabulary))
    lengths = with_text_columns(
        _select_texts_with_digest(docs, id_col, text_col),
        "text",
        count_tokens,
        "total long",
    )
    starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))
    pieces = materialize_as_table(
        lengths.groupBy("doc_id", "digest", "total")
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumn("token_start", F.explode(starts))
        .withColumn(
            "n_tokens",
            F.least(F.col("total") - F.col("token_start"), F.lit(max_length)),
        )
        .drop("total", "count")
    )
    num_groups = max(math.ceil(pieces.count() / group_pieces), 1)
    costs, columns = dict(costs), pieces.columns

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
        sequences, capacities, offsets = map(
            np.array, pack_best_fit(to_list(group["n_tokens"]), costs)
        )
        sequence_ids = sequences * num_groups + group["group"].to_numpy()
        placement_columns = {
            "sequence_id": sequence_ids,
            "capacity": capacities,
            "offset": offsets,
        }
        return pa.table({name: group[name] for name in columns} | placement_columns)

    placement_schema = StructType.fromDDL(
        "sequence_id long, capacity long, offset long"
    )
    return (
        pieces.withColumn("lot", F.xxhash64(*columns))
        .withColumn("group", F.pmod("lot", F.lit(num_groups)))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, StructType([*pieces.schema, *placement_schema]))
    )


def build_sequences(
    docs: DataFrame,
    plan: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build one row per planned sequence: `capacity`, `token_ids`, `doc_ids` and `piece_lengths`.

    Token ids are padded with the end-of-text token. Piece lengths define the attention boundaries.
    """
    end = vocabulary.end_of_text()
    encode = partial(_encode_texts, Tokenizer(vocabulary), end)
    texts = _select_texts_with_digest(docs, id_col, text_col).distinct()
    encoded = with_text_columns(texts, "text", encode, "ids array<int>").select(
        F.struct("doc_id", "digest").alias("document"), "ids"
    )
    piece_tokens = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    piece = F.struct("offset", "doc_id", "n_tokens", piece_tokens.alias("ids"))
    tokens = F.flatten("pieces.ids")
    padding = F.array_repeat(F.lit(end), F.col("capacity").cast("int") - F.size(tokens))
    return (
        plan.withColumn("document", F.struct("doc_id", "digest"))
        .join(encoded, "document")
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            F.concat(tokens, padding).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.n_tokens").alias("piece_lengths"),
        )
    )


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Placement:
    """Pack pieces by best fit. `lengths` must be sorted descending and each fit an allowed length."""
    unreserved = sorted(lengths)
    open_sequences: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    sequences, offsets = [], []
    for length in lengths:
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_fit_index)
        else:
            free_space, sequence = _open_sequence(length, unreserved, costs), len(
                used_tokens
            )
            used_tokens.append(0)
        sequences.append(sequence)
        offsets.append(used_tokens[sequence])
        used_tokens[sequence] += length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence))
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    final_capacities = [
        next(size for size in capacities_by_cost if size >= used)
        for used in used_tokens
    ]
    return Placement(
        sequences, [final_capacities[sequence] for sequence in sequences], offsets
    )


def _open_sequence(
    length: int, unreserved: list[int], costs: Mapping[int, float]
) -> int:
    """Choose the capacity for a new sequence, and reserve the pieces expected to fill it.

    Reserved pieces are removed from `unreserved` in place, so no piece is counted for two sequences.
    """
    del unreserved[bisect_right(unreserved, length) :]
    if unreserved and unreserved[-1] == length:
        unreserved.pop()
    options = []
    for capacity, cost in costs.items():
        if capacity < length:
            continue
        free_space = capacity - length
        reserved_indices = []
        cursor = len(unreserved)
        while (cursor := bisect_right(unreserved, free_space, 0, cursor) - 1) >= 0:
            free_space -= unreserved[cursor]
            reserved_indices.append(cursor)
        options.append((cost / (capacity - free_space), capacity, reserved_indices))
    _, capacity, reserved_indices = min(options)
    for index in reserved_indices:
        del unreserved[index]
    return capacity


def _select_texts_with_digest(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return texts.withColumn("digest", F.xxhash64("text"))


def _count_tokens(tokenizer: Tokenizer, texts: pa.Array) -> Columns:
    return {"total": tokenizer.counts(texts) + 1}


def _encode_texts(tokenizer: Tokenizer, end: int, texts: pa.Array) -> Columns:
    return {"ids": [[*tokenizer.encode(text), end] for text in to_list(texts)]}
