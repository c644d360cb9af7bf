"""Small helpers for free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(column: str) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def normalize_text(column: str) -> Column:
    """Trim and lowercase a column for comparing names and descriptions."""
    return F.lower(F.trim(column))


def words(text: Column, min_letters: int = 1) -> Column:
    """Tokenize into lowercase words of at least `min_letters` Unicode letters; null yields []."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercase_text, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def escape_regex(term: str) -> str:
    """Escape `term` so that it matches literally in a Java regular expression."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
