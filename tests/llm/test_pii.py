"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest

from tenderlake.llm.pii import find_pii, fit_pii_model, redact_pii
from tenderlake.llm.pii_examples import generate_annotated_examples
from tenderlake.llm.pii_patterns import PATTERN_KINDS
from tenderlake.llm.semi_markov import Candidates, SemiMarkovCRF, _Batch
from tenderlake.llm.spans import SPANS_SCHEMA
from tests.building import make_df
from tests.llm.corpora import collect_by_id, make_documents_df, make_prose


def detect_pii_spans(spark, model, texts) -> list[list[tuple]]:
    detected = collect_by_id(find_pii(make_documents_df(spark, texts), model), "spans")
    return [[tuple(span.values()) for span in spans] for spans in detected]


def by_hand(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes(spark, pii_model):
    parts = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "é📌",
        " ",
        "-",
        "+1",
        "(555)",
        "0",
        "255",
        "256",
    ]
    parts += ["1.2", "٣"]
    parts += [
        "4111111111111111",
        "4111 1111",
        "10.0.0.1",
        "x@y.example",
        "+44 20 7946 0000",
        "\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=10)) for _ in range(1500)]
    detected = detect_pii_spans(spark, pii_model, texts)
    pattern_spans = [
        [span for span in spans if span[0] in PATTERN_KINDS] for spans in detected
    ]
    assert pattern_spans == list(map(by_hand, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == set(PATTERN_KINDS)


def test_model_redacts_pii_missed_by_patterns_without_false_positives(spark, pii_model):
    cases = {
        "Please call (212) 555-0147 tomorrow.": "Please call <PHONE_LIKE> tomorrow.",
        "é📌 ask Dr. Quimby about it": "é📌 ask Dr. <NAME> about it",
        "a letter from Maria Exemplo, who left": "a letter from <NAME>, who left",
        "who lives at 42 Sample Street now": "who lives at <ADDRESS> now",
        "was born on 1984-03-12 and left on 1999-04-11.": (
            "was born on <BIRTH_DATE> and left on 1999-04-11."
        ),
        "SSN 000-12-3456 is on file": "SSN <NATIONAL_ID> is on file",
        "pay to DE89 3704 0044 0532 0130 00 soon": "pay to <IBAN> soon",
        "write to ana [at] example [dot] org please": "write to <EMAIL_LIKE> please",
        "cards 4111111111111111 4111111111111111 too": "cards <CARD_LIKE> <CARD_LIKE> too",
        "from 192.0.2.7, ana@mail.example.": "from <IP>, <EMAIL>.",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "In 1998 about 4,500 people paid $12.50 each, on pages 10-14.",
        "order 4111111111111112 was shipped at 12:30",
        "columns 4111    1111    1111    1111 of a table",
        "The 3 Musketeers went to New York.",
    ]
    redacted = collect_by_id(
        redact_pii(make_documents_df(spark, [*cases, *clean_texts]), pii_model), "text"
    )
    assert redacted == [*cases.values(), *clean_texts]


def test_exact_span_precision_and_recall_on_held_out_examples(spark, pii_model):
    held_out_docs = make_documents_df(
        spark, [make_prose(300, seed) for seed in range(100, 120)]
    )
    examples = generate_annotated_examples(
        held_out_docs, examples=1000, seed=7
    ).withColumnRenamed("spans", "truth")
    expected, detected = set(), set()
    for index, row in enumerate(find_pii(examples, pii_model).collect()):
        expected |= {(index, *span) for span in row.truth}
        detected |= {
            (index, kind.removesuffix("_like"), *bounds) for kind, *bounds in row.spans
        }
    assert len(expected & detected) >= 0.95 * len(expected)
    assert len(expected & detected) >= 0.95 * len(detected)


def test_long_dense_text_loses_no_spans_at_chunk_boundaries(spark, pii_model):
    line = "please call (212) 555-0147 today, "
    [spans] = detect_pii_spans(spark, pii_model, [line * 200])
    starts = range(12, 200 * len(line), len(line))
    assert spans == [("phone_like", start, start + 14) for start in starts]


def test_long_runs_of_one_character_take_linear_time(spark, pii_model):
    texts = ["a" * 300_000 + " @", "1" * 300_000 + " 1.2.3.400", "9" * 5000 + ".1.1.1"]
    assert detect_pii_spans(spark, pii_model, texts) == [[], [], []]


def test_training_accepts_empty_corpus_but_requires_entities(spark):
    examples = generate_annotated_examples(make_documents_df(spark, []), examples=50)
    assert examples.count() == 50 and fit_pii_model(examples).known.size
    with pytest.raises(ValueError):
        fit_pii_model(
            make_df(
                spark, f"text string, {SPANS_SCHEMA}", [(None, None), ("only 1", None)]
            )
        )


def test_crf_decoding_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    n_tokens, n_labels = 5, 3
    spans = [
        (start, width)
        for start in range(n_tokens)
        for width in (1, 2, 3)
        if start + width <= 5
    ]
    hashes = np.arange(len(spans), dtype=np.uint64)
    sequence = Candidates(n_tokens, *np.array(spans).T, hashes[:, None])
    crf = SemiMarkovCRF(
        hashes,
        rng.normal(size=(len(spans) + 1, n_labels)),
        rng.normal(size=(n_labels, n_labels)),
    )

    def enumerate_paths(start: int) -> list[list[tuple]]:
        if start == n_tokens:
            return [[]]
        heads = [(start, 1, 0)]
        heads += [
            (*span, label) for span in spans if span[0] == start for label in (1, 2)
        ]
        return [
            [head, *rest] for head in heads for rest in enumerate_paths(start + head[1])
        ]

    def score_path(path: list[tuple]) -> float:
        transitions = itertools.pairwise([0, *[label for _, _, label in path], 0])
        entity_scores = [
            crf.weights[spans.index((s, w)), label] for s, w, label in path if label
        ]
        return sum(crf.steps[transition] for transition in transitions) + sum(
            entity_scores
        )

    paths = enumerate_paths(0)
    assert crf.best_entities([sequence]) == [
        [segment for segment in max(paths, key=score_path) if segment[2]]
    ]

    potentials = np.exp([score_path(path) for path in paths])
    expected = [
        [
            potentials[[(*span, label) in path for path in paths]].sum()
            / potentials.sum()
            for label in (1, 2)
        ]
        for span in spans
    ]
    marginals, _ = crf.expectations(
        _Batch.of([sequence], crf.rows_of(sequence.features))
    )
    assert np.allclose(marginals[:, 1:], expected)
