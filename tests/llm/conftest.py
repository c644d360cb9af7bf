"""Model fixtures shared across test modules, each trained once on synthetic text."""

import pytest

from tenderlake.llm.pii import fit_pii_model
from tenderlake.llm.pii_examples import generate_annotated_examples
from tenderlake.llm.quality_classifier import fit_quality_classifier
from tenderlake.llm.secret_samples import generate_labelled_tokens
from tenderlake.llm.secret_scan import fit_randomness_model
from tenderlake.llm.tokens import Vocabulary
from tests.building import make_df
from tests.llm.corpora import make_documents_df, make_prose, words


@pytest.fixture(scope="session")
def plain_docs(spark):
    return make_documents_df(spark, [make_prose(200, seed) for seed in range(60)])


@pytest.fixture(scope="session")
def randomness_model(plain_docs):
    return fit_randomness_model(generate_labelled_tokens(plain_docs))


@pytest.fixture(scope="session")
def pii_model(plain_docs):
    return fit_pii_model(generate_annotated_examples(plain_docs))


@pytest.fixture(scope="session")
def quality_network(spark):
    """Train a classifier to distinguish clean prose from symbol-heavy text."""
    texts = [(" " if seed % 2 else "### ").join(words(80, seed)) for seed in range(60)]
    labels = make_df(
        spark, "doc_id bigint, quality int", [(seed, seed % 2) for seed in range(60)]
    )
    return fit_quality_classifier(make_documents_df(spark, texts), labels, steps=100)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
