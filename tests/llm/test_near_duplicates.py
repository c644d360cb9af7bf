import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm import near_duplicates
from tenderlake.llm.near_duplicates import near_duplicate_classes
from tenderlake.llm.order_minhash import OrderMinHash, hash_words
from tenderlake.operators import joins
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    edit_distances,
    apply_random_edits,
    make_prose,
    words,
)

METHOD = OrderMinHash()


def shingles(*texts: str) -> list[np.ndarray]:
    return [METHOD.shingles(hashes) for hashes in hash_words(pa.array(texts))]


def reference_classes(texts: list[str]) -> list[int]:
    def to_shingles(text: str) -> list[tuple]:
        tokens = text.lower().split()
        return [
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        ]

    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(
        enumerate(map(to_shingles, texts)), 2
    ):
        if class_ids[i] == class_ids[j] or set(left).isdisjoint(right):
            continue
        if 5 * edit_distances(left, right)[-1] <= max(len(left), len(right)):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize("is_small", [True, False])
def test_classes_match_brute_force_pairwise_alignment(
    request, spark, monkeypatch, is_small
):
    if not is_small:
        request.getfixturevalue("hot_keys")
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 30)
    rng = random.Random(1)
    texts = []
    for seed in range(5):
        variants = [words(70, seed)]
        for _ in range(24):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(6), rng)
            )
        texts += variants
    texts += [
        words(50, seed=9) + words(rng.randrange(30), seed) for seed in range(100, 125)
    ]
    texts += [
        ["x"] * rng.randint(20, 40) + ["y"] * rng.randint(5, 40) for _ in range(15)
    ]
    rng.shuffle(texts)
    texts = [" ".join(text) for text in texts]

    expected = reference_classes(texts)
    assert 30 < len(set(expected)) < 120
    assert (
        collect_by_id(
            near_duplicate_classes(make_documents_df(spark, texts)), "class_id"
        )
        == expected
    )


def test_ignores_case_and_whitespace_but_not_word_order(spark):
    first = make_prose(100, seed=1)
    second = make_prose(100, seed=2)
    texts = [f"{first} {second}", f" {first.upper()}\n\n{second}", f"{second} {first}"]
    texts += ["Too short", "too  short", "too brief"]
    classes = near_duplicate_classes(make_documents_df(spark, texts))
    assert collect_by_id(classes, "class_id") == [0, 0, 2, 3, 3, 5]


def test_large_clusters_and_shared_passages_need_few_alignments(spark, monkeypatch):
    pair_counts = []
    original_alike = near_duplicates._alike

    def alike_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_alike(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_alike", alike_spy)
    rng = random.Random(1)
    original = words(150, seed=1)
    cluster = [" ".join(apply_random_edits(original, i % 5, rng)) for i in range(1000)]
    shared_prefix_texts = [
        f"{make_prose(90, seed=2)} {make_prose(60, seed)}" for seed in range(1000, 2000)
    ]
    class_ids = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, cluster + shared_prefix_texts)),
        "class_id",
    )
    assert class_ids == [0] * 1000 + list(range(1000, 2000))
    assert sum(pair_counts) < 10 * len(class_ids)


def test_similarity_threshold_is_inclusive():
    tokens = [f"w{i}" for i in range(104)]
    full, *prefixes = shingles(*[" ".join(tokens[:length]) for length in (104, 84, 83)])
    assert [METHOD.are_alike(full, prefix) for prefix in prefixes] == [True, False]


def test_sketch_collision_rate_reflects_overlap_and_order():
    minhash = OrderMinHash(tables=4000, picks=2)
    [original] = shingles(" ".join(f"w{i}" for i in range(304)))

    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        return (minhash.buckets(left) == minhash.buckets(right)).mean()

    assert collision_rate(original, original[:240]) == pytest.approx(0.8**2, abs=0.04)
    assert collision_rate(original, np.roll(original, 150)) == pytest.approx(
        0.5, abs=0.04
    )
    assert collision_rate(original, original[::-1].copy()) == 0
    assert collision_rate(original, np.tile(original, 2)) == pytest.approx(
        0.5**2, abs=0.04
    )
