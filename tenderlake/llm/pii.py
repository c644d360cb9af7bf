"""PII detection and redaction using regexes and a semi-Markov conditional random field (CRF).

Regexes match email addresses, IP addresses, card numbers and international phone numbers in their
standard formats. The CRF adds nonstandard formats of those, and kinds identifiable only by shape
and context. It scores whole candidate spans and predicts boundaries and kinds jointly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import (
    Columns,
    private_name,
    sanitize_text,
    with_text_columns,
)
from tenderlake.llm.pii_patterns import PATTERN_KINDS, PATTERNS
from tenderlake.llm.pii_segments import ANCHOR_PATTERN, iter_excerpts, segments
from tenderlake.llm.sampling import bounded_sample
from tenderlake.llm.semi_markov import Candidates, SemiMarkovCRF, train_crf
from tenderlake.llm.spans import (
    SPANS_SCHEMA,
    Span,
    filter_uncovered_spans,
    mask_texts_or_null,
    find_pattern_spans,
    iter_matching_texts,
)

KINDS = (*PATTERN_KINDS, "name", "address", "birth_date", "national_id", "iban")
MODEL_KINDS = tuple(f"{kind}_like" if kind in PATTERN_KINDS else kind for kind in KINDS)

_EXCERPTS_PER_BATCH = 64
_MASKED_COL = private_name("masked")


def fit_pii_model(
    examples: DataFrame, *, max_examples: int = 5000, epochs: int = 4, seed: int = 0
) -> SemiMarkovCRF:
    """Train the CRF on a sample of at most `max_examples` (text, spans) rows, such as sentences.

    Spans are (kind, start, end) with a kind from `KINDS`. Null spans mean the text contains no PII.
    Spans that have an unknown kind or match no candidate segment are ignored.
    """
    sanitized = examples.select(sanitize_text("text").alias("text"), "spans")
    labelled = [
        example
        for text, spans in bounded_sample(sanitized, max_examples, seed).collect()
        for example in _label_candidates(text, spans or [])
    ]
    if not labelled:
        raise ValueError("the examples hold too few entities to learn from")
    return train_crf(labelled, len(KINDS) + 1, epochs, seed)


def find_pii(
    docs: DataFrame, model: SemiMarkovCRF, *, text_col: str = "text"
) -> DataFrame:
    """Add `spans`, ordered by kind as in `PATTERN_KINDS` and `MODEL_KINDS`, then by start offset.

    All pattern spans are kept, and those of different kinds may overlap. A model span is added
    unless pattern spans cover it. Null and empty texts have no spans. Requires no shuffle.
    """
    return with_text_columns(
        docs,
        text_col,
        lambda texts: {"spans": _detect_spans(model, texts)},
        SPANS_SCHEMA,
    )


def redact_pii(
    docs: DataFrame, model: SemiMarkovCRF, *, text_col: str = "text"
) -> DataFrame:
    """Replace each `find_pii` span with `<KIND>`. Null texts and texts without PII are unchanged."""
    masked = with_text_columns(
        docs, text_col, partial(_mask_texts, model), f"{_MASKED_COL} string"
    )
    return masked.withColumn(text_col, F.coalesce(_MASKED_COL, text_col)).drop(
        _MASKED_COL
    )


def _mask_texts(model: SemiMarkovCRF, texts: pa.Array) -> Columns:
    return {_MASKED_COL: mask_texts_or_null(texts, _detect_spans(model, texts))}


def _detect_spans(model: SemiMarkovCRF, texts: pa.Array) -> list[list[Span]]:
    return [
        pattern_spans
        + sorted(
            filter_uncovered_spans(pattern_spans, model_spans),
            key=lambda s: (MODEL_KINDS.index(s.kind), s.start),
        )
        for pattern_spans, model_spans in zip(
            find_pattern_spans(texts, PATTERNS), _predict_spans(model, texts)
        )
    ]


def _predict_spans(model: SemiMarkovCRF, texts: pa.Array) -> list[list[Span]]:
    """Predict spans for each text, decoding excerpts in batches of similar length."""
    excerpts = [
        (row, excerpt, text[excerpt.start : excerpt.end])
        for row, text in iter_matching_texts(texts, ANCHOR_PATTERN)
        for excerpt in iter_excerpts(text)
    ]
    excerpts.sort(key=lambda entry: len(entry[2]))
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for batch_start in range(0, len(excerpts), _EXCERPTS_PER_BATCH):
        batch = excerpts[batch_start : batch_start + _EXCERPTS_PER_BATCH]
        segmentations = [segments(text) for _, _, text in batch]
        decoded = model.best_entities(
            [segmentation.candidates for segmentation in segmentations]
        )
        for (row, excerpt, _), (_, starts, ends), entities in zip(
            batch, segmentations, decoded
        ):
            for first_token, width, label in entities:
                start = excerpt.start + int(starts[first_token])
                end = excerpt.start + int(ends[first_token + width - 1])
                if start in excerpt.core:
                    spans[row].append(Span(MODEL_KINDS[label - 1], start, end))
    return spans


def _label_candidates(
    text: str, spans: list
) -> Iterator[tuple[Candidates, np.ndarray]]:
    labels = {
        (start, end): KINDS.index(kind) + 1
        for kind, start, end in spans
        if kind in KINDS
    }
    for excerpt in iter_excerpts(text):
        candidates, starts, ends = segments(text[excerpt.start : excerpt.end])
        last_tokens = candidates.starts + candidates.widths - 1
        char_ranges = (
            np.c_[starts[candidates.starts], ends[last_tokens]] + excerpt.start
        ).tolist()
        yield candidates, np.array(
            [labels.get((start, end), 0) for start, end in char_ranges], int
        )
