import random

import pytest

from tenderlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    split_benchmark_passages,
)
from tests.building import make_df, rows_of
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    edit_distances,
    apply_random_edits,
    make_prose,
    words,
)

ITEMS = "item_id bigint, text string"


def collect_matches(docs, benchmark, **options) -> list[list[tuple]]:
    matches_per_doc = collect_by_id(
        find_contamination(docs, benchmark, **options), "matches"
    )
    return [
        [(match["distance"], match["item_id"]) for match in matches]
        for matches in matches_per_doc
    ]


@pytest.mark.parametrize(
    ("percent", "shard_bytes"), [(0, 10**6), (20, 10**6), (35, 150)]
)
def test_matches_agree_with_brute_force_search(spark, percent, shard_bytes):
    rng = random.Random(percent)
    items = [rng.choices("abcd", k=rng.randint(4, 24)) for _ in range(12)]
    texts = [
        rng.choices("abcd", k=rng.randrange(20))
        + apply_random_edits(rng.choice(items), rng.randrange(4), rng)
        + rng.choices("abcd", k=rng.randrange(20))
        for _ in range(120)
    ]

    def find_expected_matches(text: list[str]) -> list[tuple]:
        distances = [min(edit_distances(item, text, anywhere=True)) for item in items]
        return sorted(
            (distance, item_id)
            for item_id, distance in enumerate(distances)
            if 100 * distance <= percent * len(items[item_id])
        )

    benchmark = make_df(spark, ITEMS, enumerate(map(" ".join, items)))
    docs = make_documents_df(spark, map(" ".join, texts))
    actual = collect_matches(
        docs, benchmark, error_rate=percent / 100, shard_bytes=shard_bytes
    )
    assert actual == list(map(find_expected_matches, texts))


def test_ignores_case_punctuation_and_whitespace_and_threshold_is_inclusive(spark):
    item = "Which river flows through Paris and into the English Channel?"
    expected_by_text = {
        "so: WHICH river,\nﬂows through | Paris -- and into the (English) channel": [
            (0, 1)
        ],
        "which stream flows through Paris and into English Channel": [(2, 1)],
        "which stream flows past Paris and into English Channel": [],
        "Which river flows through Paris": [],
        "and into the English Channel?": [],
    }
    benchmark = make_df(spark, ITEMS, [(1, item), (1, item), (2, "?!")])
    assert collect_matches(
        make_documents_df(spark, expected_by_text).coalesce(1), benchmark
    ) == list(expected_by_text.values())


def test_null_item_id_still_matches_and_empty_benchmark_drops_nothing(spark):
    item = make_prose(30, seed=1)
    docs = make_documents_df(spark, [f"before {item} after", make_prose(30, seed=2)])
    assert collect_by_id(
        drop_contaminated(docs, make_df(spark, ITEMS, [(None, item)])), "text"
    ) == [make_prose(30, seed=2)]
    assert drop_contaminated(docs, make_df(spark, ITEMS, [])).count() == 2
    with pytest.raises(ValueError):
        drop_contaminated(docs, make_df(spark, ITEMS, []), error_rate=1)


def test_split_keeps_full_items_and_adds_overlapping_passages(spark):
    items = [
        (1, "a b\nc  d e f g"),
        (2, "a b c d"),
        (3, "a b c d e f"),
        (None, " a"),
        (5, None),
    ]
    assert rows_of(
        split_benchmark_passages(make_df(spark, ITEMS, items), passage_words=4)
    ) == [
        (None, "a"),
        *[(1, "a b c d"), (1, "a b c d e f g"), (1, "c d e f"), (1, "d e f g")],
        *[(2, "a b c d"), (3, "a b c d"), (3, "a b c d e f"), (3, "c d e f"), (5, "")],
    ]
    assert split_benchmark_passages(make_df(spark, ITEMS, [])).isEmpty()


def test_detects_edited_excerpt_at_any_offset_of_long_item(spark):
    rng, item = random.Random(1), words(500, seed=1)
    excerpts = [
        apply_random_edits(item[start : start + 96], 10, rng) for start in range(405)
    ]
    texts = [
        f"{make_prose(20, seed=2)} {' '.join(excerpt)}"
        for excerpt in [*excerpts, item[:40]]
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_df(spark, ITEMS, [(7, " ".join(item))])
    assert not any(collect_matches(docs, benchmark))
    matched_ids = [
        [item_id for _, item_id in matches]
        for matches in collect_matches(docs, split_benchmark_passages(benchmark))
    ]
    assert matched_ids == [[7]] * len(excerpts) + [[]]
