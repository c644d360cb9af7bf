import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tenderlake.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    build_sequences,
    pack_documents,
)
from tenderlake.llm.tokens import Tokenizer, Vocabulary
from tests.building import rows_of
from tests.llm.corpora import make_documents_df, make_prose

COSTS = {16: 17.0, 32: 35.0, 64: 75.0}


def test_token_counts_match_full_text_encoding(vocabulary):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "word",
        "'s",
        "é",
        "📌",
        "12",
        "!",
        "<|endoftext|>",
    ]
    parts += [" ", " ", "　", "\u0085", " ", "\x1c", "漢"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    encode = vocabulary.encoder()
    counts = Tokenizer(vocabulary).counts(pa.array(texts)[1:])
    assert counts.tolist() == [len(encode(text)) for text in texts[1:]]


def test_vocabulary_load_requires_path(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary.load()


def test_packing_uses_best_fit_not_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1.0}) == (
        [0, 1, 1, 1],
        [10] * 4,
        [0, 0, 4, 8],
    )


def test_new_sequence_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([5, 5], {8: 8.0, 10: 11.0}).capacities == [10, 10]
    assert pack_best_fit([5, 5], {8: 8.0, 10: 17.0}).capacities == [8, 8]
    assert pack_best_fit([5], {8: 8.0, 10: 11.0}).capacities == [8]


def test_sequences_use_cheapest_capacity_and_cost_less_than_fixed_length():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6.5, 1)) + 1, 8192) for _ in range(2000)]
    lengths.sort(reverse=True)

    def count_packed_tokens(costs: dict) -> dict:
        token_counts = defaultdict(int)
        for length, sequence_id, capacity, offset in zip(
            lengths, *pack_best_fit(lengths, costs)
        ):
            assert offset == token_counts[sequence_id, capacity]
            token_counts[sequence_id, capacity] += length
        return token_counts

    variable = count_packed_tokens(SEQUENCE_COSTS)
    fixed = count_packed_tokens({8192: SEQUENCE_COSTS[8192]})
    for (_, capacity), used in variable.items():
        assert capacity == min(size for size in SEQUENCE_COSTS if size >= used)
    assert sum(lengths) > 0.99 * sum(capacity for _, capacity in variable)
    assert (
        sum(SEQUENCE_COSTS[size] for _, size in variable)
        < len(fixed) * SEQUENCE_COSTS[8192]
    )


def test_packed_sequences_round_trip_all_document_tokens(spark, vocabulary):
    texts = [make_prose(seed % 45, seed) for seed in range(150)] + [None]
    docs = make_documents_df(spark, texts)
    eot_token = vocabulary.end_of_text()
    plan = pack_documents(docs, vocabulary, costs=COSTS, group_pieces=60)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(docs, plan, vocabulary).collect()
    }
    for row in sequences.values():
        assert len(row.token_ids) == row.capacity and row.capacity in COSTS
        assert set(row.token_ids[sum(row.piece_lengths) :]) <= {eot_token}

    restored = defaultdict(list)
    columns = ("doc_id", "token_start", "n_tokens", "sequence_id", "offset")
    pieces = rows_of(plan, *columns)
    for doc_id, start, size, sequence_id, offset in pieces:
        assert start % 64 == 0 and doc_id in sequences[sequence_id].doc_ids
        restored[doc_id] += sequences[sequence_id].token_ids[offset : offset + size]
    encode = vocabulary.encoder()
    assert list(restored.values()) == [
        [*encode(text or ""), eot_token] for text in texts
    ]

    coalesced_plan = pack_documents(
        docs.coalesce(1), vocabulary, costs=COSTS, group_pieces=60
    )
    assert rows_of(coalesced_plan, *columns) == pieces
