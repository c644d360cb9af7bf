"""Tests for fitting compression-ratio bands to a corpus. The menus are synthetic."""

import random

import numpy as np
import pytest

from tenderlake.llm.compression_bands import fit_bands
from tenderlake.llm.quality_rules import QualityRules, apply_quality_rules
from tests.building import make_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    make_prose,
    words,
)

LENGTHS = np.geomspace(10, 10**6, 200)


def corpus(first_seed: int, count: int) -> list[str]:
    """Generate texts with log-spaced lengths from 60 to 1,500 words."""
    word_counts = np.geomspace(60, 1500, count).astype(int)
    return [
        make_prose(word_count, seed)
        for seed, word_count in enumerate(word_counts, first_seed)
    ]


CORPUS, UNSEEN = corpus(0, 600), corpus(1000, 200)
MENUS = [" | > ".join(words(size, seed=size)) for size in range(150, 700, 50)]


@pytest.fixture(scope="module")
def fitted(spark) -> QualityRules:
    return fit_bands(make_documents_df(spark, CORPUS))


def test_fitted_bands_reject_menus_accepted_by_default_bands(spark, fitted):
    docs = make_documents_df(spark, UNSEEN + MENUS)
    default_rules, fitted_rules = (
        rules._replace(max_repeat_percent=100) for rules in (QualityRules(), fitted)
    )
    assert all(collect_by_id(apply_quality_rules(docs, default_rules), "kept"))
    reasons = collect_by_id(apply_quality_rules(docs, fitted_rules), "reason")
    assert reasons == [None] * len(UNSEEN) + ["repetitive"] * len(MENUS)


def test_fit_only_raises_lower_bounds_within_corpus_length_range(fitted):
    (fitted_lower, fitted_upper), (default_lower, default_upper) = fitted.band(
        LENGTHS
    ), QualityRules().band(LENGTHS)
    assert (
        np.allclose(fitted_upper, default_upper)
        and (fitted_lower > default_lower - 1e-9).all()
    )
    out_of_range = (LENGTHS < 200) | (LENGTHS > 20_000)
    assert np.allclose(fitted_lower[out_of_range], default_lower[out_of_range])


def test_fit_ignores_duplicates_blank_texts_and_extra_columns(spark, fitted):
    texts = CORPUS + [CORPUS[300]] * 500 + [None, ""] * 50
    schema = "body string, text string, ratio string, class string"
    docs = make_df(spark, schema, [(text, *["theirs"] * 3) for text in texts])
    assert fit_bands(docs, text_col="body") == fitted


def test_large_near_duplicate_cluster_does_not_bias_bounds(spark):
    rng = random.Random(1)
    original = words(300, seed=1) + [rng.randbytes(5).hex() for _ in range(40)]
    cluster = [" ".join(apply_random_edits(original, 3, rng)) for _ in range(600)]
    rules = fit_bands(make_documents_df(spark, CORPUS + cluster))
    assert all(
        collect_by_id(
            apply_quality_rules(make_documents_df(spark, UNSEEN), rules), "kept"
        )
    )


@pytest.mark.parametrize(
    "texts", [[], [None, ""], CORPUS[::10]], ids=["none", "blank", "few"]
)
def test_insufficient_data_leaves_rules_unchanged(spark, texts):
    rules = QualityRules(min_words=7)
    assert fit_bands(make_documents_df(spark, texts), rules) == rules
