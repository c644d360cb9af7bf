"""Strict JSON parsing that never fails a job."""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tenderlake.schemas import TEXT, struct_of

# Randomly generated so that it cannot collide with input data.
_SENTINEL = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NAN = rf'\G((?:[^"N]++|{_STRING})*+)NaN'
# Skips plain text, surrogate pairs and other escapes, up to an unpaired escaped surrogate.
_UP_TO_LONE_SURROGATE = r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)\\u\p{XDigit}{4}"
# Numbers that do not round-trip through a variant: 1.0-style, exponent notation or very long.
_LOSSY_NUMBER = (
    r"(?=-?[0-9]++\.0++(?![0-9])|[-.0-9]++[eE]|[-.0-9]{39})"
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}\]])"
)
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|(?!{_LOSSY_NUMBER})[-+.eE0-9]++)*+)({_LOSSY_NUMBER})'
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.

    Tasks read this setting at execution time, so it must stay set after the plan is built.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(
    df: DataFrame,
    text: Column,
    schema: DataType,
    output_column: str,
    allow_nan: bool = False,
) -> DataFrame:
    """Parse `text` into `output_column`; null unless it is exactly one JSON value of `schema`.

    `schema` is a variant or a struct of variants. With `allow_nan`, a bare NaN parses as null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array between two sentinels, and must parse to exactly those three elements.
    """
    allow_duplicate_json_keys(df.sparkSession)
    if allow_nan:
        text = _regexp_replace_if(text.contains("NaN"), text, _UP_TO_NAN, "$1null")
    field = schema.names[0] if isinstance(schema, StructType) else None
    sentinel_json = json.dumps({field: _SENTINEL} if field else _SENTINEL)
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"framed":[{sentinel_json},'),
            _replace_lone_surrogates(text),
            F.lit(f",{sentinel_json}]}}"),
        ),
        struct_of(framed=ArrayType(schema), frame_error=TEXT),
        {
            "columnNameOfCorruptRecord": "frame_error",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )

    def unwrap_value(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["framed"], index) for index in range(3))
        is_valid = parsed["frame_error"].isNull() & (F.size(parsed["framed"]) == 3)
        for boundary in (first, last):
            is_valid &= (boundary[field] if field else boundary).try_cast(
                "string"
            ) == _SENTINEL
        return F.when(is_valid, value)

    # Exploding a single-element array blocks filter pushdown, so the parser runs once per row.
    return df.withColumn(
        output_column, F.explode(F.transform(F.array(envelope), unwrap_value))
    )


def escape_lossy_numbers(text: Column) -> Column:
    """Escape JSON numbers so `restore_original_json` can serialize them with their types intact.

    A variant serializes 1.0 as 1, and 1e999 as a string. Such numbers are encoded as
    sentinel-prefixed strings.
    """
    return F.regexp_replace(text, _UP_TO_LOSSY_NUMBER, f'$1"{_SENTINEL}$2"')


def is_escaped_number(value: Column) -> Column:
    """Check whether a value, or its string form, is a number escaped by `escape_lossy_numbers`."""
    return value.try_cast("string").startswith(_SENTINEL)


def restore_original_json(value: Column) -> Column:
    """Serialize a parsed value to JSON, restoring numbers escaped by `escape_lossy_numbers`."""

    def unescape_numbers(text: Column) -> Column:
        return _regexp_replace_if(
            text.contains(_SENTINEL), text, f'"{_SENTINEL}([^"]++)"', "$1"
        )

    return F.transform(F.array(F.to_json(value)), unescape_numbers)[0]


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace lone surrogates in JSON text with `?`, since Spark strings cannot represent them."""
    may_have_surrogate = text.contains(r"\ud") | text.contains(r"\uD")
    return _regexp_replace_if(may_have_surrogate, text, _UP_TO_LONE_SURROGATE, "$1?")


def _regexp_replace_if(
    condition: Column, text: Column, pattern: str, replacement: str
) -> Column:
    return F.when(condition, F.regexp_replace(text, pattern, replacement)).otherwise(
        text
    )
