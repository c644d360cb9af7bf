import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm.edit_distance import banded_distance, best_occurrence
from tests.llm.corpora import edit_distances, apply_random_edits, words

SEQUENCES = st.text("abc", max_size=14)
thorough_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@thorough_settings
@given(SEQUENCES, SEQUENCES)
def test_best_occurrence_matches_reference_implementation(pattern, text):
    distances = edit_distances(pattern, text, anywhere=True)
    assert best_occurrence(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@thorough_settings
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_distance_is_exact_within_limit(left, right, limit):
    distance = edit_distances(left, right)[-1]
    assert banded_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_supports_bands_and_patterns_wider_than_64_bits():
    original = words(400, seed=1)
    edited = apply_random_edits(original, 120, random.Random(1))
    distance = edit_distances(original, edited)[-1]
    assert distance > 64
    assert banded_distance(original, edited, distance) == distance
    assert banded_distance(original, edited, distance - 1) is None
    assert best_occurrence(original, edited)[0] == min(
        edit_distances(original, edited, anywhere=True)
    )
