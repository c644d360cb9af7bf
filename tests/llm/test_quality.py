"""Tests for the quality rules and the quality classifier. All low-quality texts are synthetic."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
)
from tenderlake.llm.quality_classifier import fit_quality_classifier, score_quality
from tenderlake.llm.quality_rules import QualityRules, apply_quality_rules
from tests.building import make_df, rows_of
from tests.llm.corpora import collect_by_id, make_documents_df, make_prose

LABELS_SCHEMA = "doc_id bigint, quality int"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def random_base64(size: int) -> str:
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def by_hand(text: str) -> tuple:
    word_pattern = r"[^ \t-\r]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_word_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "b ",
        "é📌",
        "#<",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        " ",
        "\x1c",
        "\x00",
        "c\t",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(400)]
    actual = rows_of(
        apply_quality_rules(make_documents_df(spark, texts)),
        "doc_id",
        *STATISTIC_COLUMNS,
    )
    assert [row[1:] for row in actual] == list(map(by_hand, texts))


def test_each_rule_reports_its_rejection_reason(spark):
    boilerplate = "".join(
        f"line_number_{number}_of_the_very_same_form " for number in range(120)
    )
    cases = [
        (make_prose(50, seed=1), None),
        (make_prose(20_000, seed=1), None),
        (make_prose(49, seed=1), "too_few_words"),
        (
            f"{make_prose(25, seed=2)} {make_prose(50, seed=3)} {make_prose(25, seed=2)}",
            None,
        ),
        (
            f"{make_prose(25, seed=2)} {make_prose(49, seed=3)} {make_prose(25, seed=2)}",
            "repeated_words",
        ),
        (boilerplate, "repetitive"),
        (random_base64(4000), "incompressible"),
        (boilerplate + random_base64(4000), "bad_chunks"),
        (f"{make_prose(3000, seed=4)} {random_base64(1500)}", None),
    ]
    result = apply_quality_rules(make_documents_df(spark, [text for text, _ in cases]))
    assert collect_by_id(result, "reason") == [reason for _, reason in cases]
    assert collect_by_id(result, "kept") == [reason is None for _, reason in cases]


def test_bands_are_interpolated_by_log_length():
    rules = QualityRules(bands=((100, 0.4, 1.0), (10_000, 0.2, 0.6)))
    lower, upper = rules.band(np.array([0, 1000, 10**6]))
    assert np.allclose(lower, [0.4, 0.3, 0.2]) and np.allclose(upper, [1.0, 0.8, 0.6])


@pytest.mark.parametrize(
    "size", [FILTER_BYTES, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 5000]
)
def test_chunks_cover_every_filter_window(size):
    text = random_base64(size)[:size]
    chunks = chunk_texts(pa.array(["before", text, "after"]))
    joined_chunks = b"\xff".join(map(bytes, chunks.data[1:-1]))
    assert all(
        text[i : i + FILTER_BYTES].encode() in joined_chunks for i in range(size)
    )
    assert b"after" not in joined_chunks


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *[rng.normal(0, 0.3, w.shape) for w in ByteNetwork.untrained(rng)]
    )
    chunks = chunk_texts(pa.array([make_prose(60, seed=1), "", random_base64(200)]))
    labels = np.array([1, 0, 0])

    def compute_loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(chunks))).mean()

    for name, gradient in network.gradient(chunks, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_junk_is_detected_at_any_position_and_duplicates_score_equally(
    spark, quality_network
):
    good = make_prose(2000, seed=100)
    junk = make_prose(8000, seed=101).replace(" ", "### ")
    docs = make_documents_df(spark, [good, good + junk, junk + good, good])
    scored = score_quality(docs, quality_network)
    assert collect_by_id(scored, "predicted") == [1, 0, 0, 1]
    scores = collect_by_id(scored, "score")
    assert scores[0] == scores[3]


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = make_documents_df(spark, ["some text", None])
    labels = make_df(spark, LABELS_SCHEMA, [(0, None), (None, 0), (9, 0), (1, 5)])
    assert collect_by_id(
        score_quality(docs, fit_quality_classifier(docs, labels)), "score"
    ) == [0.5, 0.5]


def test_training_averages_conflicting_labels_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["some text", "!!!"])
    labels = make_df(spark, LABELS_SCHEMA, [(0, 1), (0, 1), (0, 1), (0, 0), (1, 0)])
    model, coalesced_model = (
        fit_quality_classifier(df, labels) for df in (docs, docs.coalesce(1))
    )
    assert all(map(np.array_equal, model, coalesced_model))
    assert collect_by_id(score_quality(docs, model), "score") == pytest.approx(
        [0.75, 0], abs=0.03
    )
