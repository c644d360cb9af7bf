import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlake.llm import repeat_routes
from tenderlake.llm.substring_dedup import remove_repeated_passages
from tenderlake.llm.suffix_automaton import SuffixAutomaton
from tests.building import make_df, sort_rows, rows_of
from tests.llm.corpora import DOCS, collect_by_id, make_documents_df, make_prose

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_shards", [100, 0], ids=["broadcast", "routed"]
)


def reference_substring_dedup(rows: list[tuple[int, str]], width: int) -> list[tuple]:
    def extract_ngrams(text: str) -> list[tuple]:
        return list(zip(*[text.split()[shift:] for shift in range(width)]))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, reverse=True):
        first_doc_ids |= dict.fromkeys(extract_ngrams(text), doc_id)
    result = []
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text))
            if first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(text.split()) if i not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(text.split()),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return sort_rows(result)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(-2, 2), st.text("ab", max_size=8)), max_size=5),
    st.text("abc", max_size=12),
    st.integers(-2, 3),
)
def test_matching_statistics_agree_with_naive_substring_search(
    passages, text, cutoff_id
):
    earlier_passages = [passage for doc_id, passage in passages if doc_id < cutoff_id]
    expected = [
        max(
            size
            for size in range(end + 1)
            if text[end - size : end] in "|".join(earlier_passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(SuffixAutomaton.of(passages).matching_statistics(text, cutoff_id))
        == expected
    )


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize("width", [4, 13])
def test_dedup_matches_ngram_reference(spark, monkeypatch, width, broadcast_shards):
    # Lower the size limits so this small corpus crosses the same boundaries as a large one.
    monkeypatch.setattr(repeat_routes, "BLOCK_WORDS", 16)
    monkeypatch.setattr(repeat_routes, "_TEXT_BYTES_PER_BUCKET", 3000)
    monkeypatch.setattr(repeat_routes, "_WINDOWS_PER_MEETING", 300)
    monkeypatch.setattr(repeat_routes, "_ROUTES_PER_HOLDER", 2)
    monkeypatch.setattr(repeat_routes, "_PARCELS_PER_DEAL", 2)
    rng = random.Random(width)
    texts = [rng.choices("abcdefghé", k=40)]
    for _ in range(150):
        source = rng.choice(texts)
        copied_words = source[rng.randrange(len(source)) :][: rng.randrange(40)]
        new_words = rng.choices("abcdefghé", k=rng.randint(1, 30))
        texts.append(
            rng.choice(
                [
                    new_words + copied_words,
                    copied_words + new_words + copied_words,
                    source,
                ]
            )
        )
    rows = [(rng.randint(-60, 60) * 2**55, " ".join(text)) for text in texts]

    deduplicated = remove_repeated_passages(
        make_df(spark, DOCS, rows).repartition(4),
        min_words=width,
        shard_words=1000,
        broadcast_shards=broadcast_shards,
    )
    actual = rows_of(
        deduplicated.select("doc_id", "n_words", "n_removed", F.trim("text"))
    )
    assert actual == reference_substring_dedup(rows, width)


@PARAMETRIZE_JOIN_STRATEGIES
def test_dedup_requires_thirteen_word_match_and_preserves_whitespace(
    spark, broadcast_shards
):
    twelve_words = " ".join("abcdefghijkl")
    mixed_whitespace = twelve_words.replace(" ", " \t\r\n")
    texts = [
        f"{twelve_words} m {twelve_words} m",
        f"é\n\n{mixed_whitespace} m  📌\tx",
        f"{twelve_words} M",
        f"{twelve_words} m",
        None,
    ]
    deduplicated = remove_repeated_passages(
        make_documents_df(spark, texts), broadcast_shards=broadcast_shards
    )
    assert collect_by_id(deduplicated, "text") == [
        texts[0],
        "é\n\n📌\tx",
        texts[2],
        "",
        None,
    ]
    assert collect_by_id(deduplicated, "removed")[1] == [{"start": 1, "end": 14}]


def test_passage_shared_by_all_documents_does_not_skew_routes(spark):
    texts = make_documents_df(spark, [make_prose(20, seed=1)] * 3000).toDF("id", "text")
    routes = repeat_routes.find_repeat_routes(texts, 13)
    assert routes.count() == 2999
    assert routes.groupBy("earlier_id").count().agg(F.max("count")).first()[0] < 300
