"""Secret detection and redaction tests. All keys, tokens and passwords are synthetic."""

import random
import re

import numpy as np
import pytest

from tenderlake.llm.secret_samples import KEY_ALPHABETS, generate_labelled_tokens
from tenderlake.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    redact_secrets,
)
from tests.building import make_df
from tests.llm.corpora import collect_by_id, make_documents_df, make_prose

HEX = "0123456789abcdef" * 2
IDENTIFIERS = """
    internationalization getElementsByClassName AbstractSingletonProxyFactoryBean
    MAXIMUM_NUMBER_OF_RETRY_ATTEMPTS src/main/java/org/example/Widget state-of-the-art-performance
    calculate_monthly_interest_rate Donaudampfschifffahrtsgesellschaft
    ConcurrentModificationException
    test_invoice_totals_2024_final usr/local/share/applications onBeforeUnloadListener
    ------------------------------ ______________________________ 12345678901234567890123
    electroencephalography background-color-transparent 2024-01-15/2024-02-15/2024-03-15
""".split()


def detect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    detected = collect_by_id(
        find_secrets(make_documents_df(spark, texts), model), "spans"
    )
    return [[tuple(span.values()) for span in spans] for spans in detected]


def by_hand(text: str) -> list[tuple]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        rf"""(?ai){key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark, randomness_model):
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "é📌",
        "\n",
        "abc",
    ]
    parts += ["AKIA", "ABCDEFGH", "1234567", HEX[:23], HEX, "token=", "secret: '"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    detected = detect_secret_spans(spark, randomness_model, texts)
    assert [[s for s in spans if s[0] != "random"] for spans in detected] == list(
        map(by_hand, texts)
    )
    assert {span[0] for spans in detected for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_random_keys_with_code_point_offsets(spark, randomness_model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(rng.choice(KEY_ALPHABETS[:7]), k=32)) for _ in range(500)
    ]
    detected = detect_secret_spans(
        spark, randomness_model, [f"é📌 {key} fim" for key in keys]
    )
    assert sum(spans == [("random", 3, 35)] for spans in detected) >= 490


def test_identifiers_separators_and_prose_are_not_flagged(spark, randomness_model):
    texts = [*IDENTIFIERS, make_prose(5000, seed=99)]
    detected = detect_secret_spans(spark, randomness_model, texts)
    assert [text for text, spans in zip(texts, detected) if spans] == []


def test_overlapping_spans_merge_into_one_redaction(spark, randomness_model):
    docs = make_documents_df(spark, [f'é token = "{HEX}" and {HEX}.', "clean"])
    redacted = collect_by_id(redact_secrets(docs, randomness_model), "text")
    assert redacted == ['é <ASSIGN>" and <HEX>.', "clean"]


def test_model_learns_randomness_from_labelled_samples(spark):
    samples = [
        ("ab" * 20, True),
        ("cd" * 20, False),
        (None, True),
        ("cd", None),
        ("c d", True),
    ]
    model = fit_randomness_model(
        make_df(spark, "token string, is_random boolean", samples * 20)
    )
    assert detect_secret_spans(spark, model, ["AB ba" + "ba" * 9, "dc" * 10]) == [
        [("random", 3, 23)],
        [],
    ]


def test_empty_training_set_yields_zero_log_ratios(spark):
    model = fit_randomness_model(make_df(spark, "token string, is_random boolean", []))
    assert not np.any(model.log_ratios)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_generates_samples_from_empty_or_blank_corpus(spark, texts):
    samples = generate_labelled_tokens(
        make_documents_df(spark, texts), made_up_tokens=50
    )
    counts = dict(samples.groupBy("is_random").count().collect())
    assert counts[True] == 50 and counts[False] >= 50
