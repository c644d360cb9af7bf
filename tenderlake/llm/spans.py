"""Pattern matching, formatting and masking for typed text spans."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A range of code points; the end is exclusive."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A detection rule for one span kind: leftmost, non-overlapping matches filtered by `accepts`.

    `hint` is an RE2 pre-filter that must occur in every accepted match. Texts without it are not
    scanned.
    """

    kind: str
    hint: str
    matches: Callable[[str], Iterable[re.Match]]
    accepts: Callable[[re.Match], bool] = bool


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and value of each text that contains a match of the RE2 pattern."""
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return ((row, texts[row].as_py()) for row in np.flatnonzero(has_match).tolist())


def find_pattern_spans(
    texts: pa.Array, patterns: Sequence[Pattern]
) -> list[list[Span]]:
    """Return the matching spans of each text, ordered by pattern and then by start."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, hint, matches, accepts in patterns:
        for row, text in iter_matching_texts(texts, hint):
            spans[row] += [
                Span(kind, *match.span()) for match in matches(text) if accepts(match)
            ]
    return spans


def filter_uncovered_spans(
    known_spans: Sequence[Span], spans: Sequence[Span]
) -> list[Span]:
    """Return the `spans` that are not fully covered by `known_spans`."""
    if not known_spans or not spans:
        return list(spans)
    covered = np.zeros(max(span.end for span in (*known_spans, *spans)), bool)
    for span in known_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `<KIND>`. Overlapping spans are merged under the first one's mask."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_texts_or_null(
    texts: pa.Array, spans: Sequence[Sequence[Span]]
) -> list[str | None]:
    """Mask each text, returning None if it has no spans to avoid serializing it back to Spark."""
    return [
        mask_spans(texts[row].as_py(), row_spans) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
