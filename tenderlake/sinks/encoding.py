"""Serialize rows as keyed JSON messages, preserving nulls and non-ASCII characters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tenderlake.functions.dates import format_timestamp_ntz, format_utc
from tenderlake.functions.money import finite_or_null
from tenderlake.operators.notices import with_landing_version
from tenderlake.schemas import HEADERS, KEY, NOTICE_FIELDS, STAMPED_NOTICE


def to_json_text(value: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_safe(field: StructField) -> Column:
    """Make a column JSON-safe: dates and timestamps become strings, NaN and infinities null."""
    column = F.col(field.name)
    match field.dataType:
        case TimestampType():
            column = format_utc(column)
        case TimestampNTZType():
            column = format_timestamp_ntz(column)
        case DateType():
            column = column.cast("string")
        case DoubleType() | FloatType():
            column = finite_or_null(column)
    return column.alias(field.name)


def build_raw_record(
    values: Mapping[str, Column], present: Mapping[str, Column] | None = None
) -> Column:
    """Build a nested raw record from `values`, which are keyed by JSON path.

    An object listed in `present` is null unless its condition is true.
    """
    nested_fields: dict[str, list[Column]] = {}
    fields = {}
    for path, value in values.items():
        name, _, child = path.partition(".")
        if child:
            nested_fields.setdefault(name, []).append(value.alias(child))
        fields[name] = F.struct(*nested_fields[name]) if child else value
    for name, condition in (present or {}).items():
        fields[name] = F.when(condition, fields[name])
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def to_messages(df: DataFrame, value: Column) -> DataFrame:
    """Convert versioned rows to messages keyed by control number, keeping any header columns."""
    return df.select(
        F.coalesce(KEY, F.lit("")).alias("msg_key"),
        value.alias("msg_value"),
        F.col("version.seen_at").alias("msg_time"),
        *[name for name in HEADERS.names if name in df.columns],
    )


def encode_landed_records(records: DataFrame) -> DataFrame:
    """Encode each distinct landed record as a raw-topic message, leaving its values unchanged."""
    record = build_raw_record(
        {field.json_path: F.col(field.landed_path) for field in NOTICE_FIELDS},
        present={
            "orgaoEntidade": F.col("orgao_entidade").isNotNull(),
            "unidadeOrgao": F.col("unidade_orgao").isNotNull(),
        },
    )
    return to_messages(with_landing_version(records.distinct()), to_json_text(record))


def encode_silver_rows(df: DataFrame) -> DataFrame:
    """Encode each Silver row as a transformed-topic message with a flat JSON payload."""
    schema = df.schema
    payload = F.struct(*[json_safe(schema[name]) for name in STAMPED_NOTICE.names])
    return to_messages(df, to_json_text(payload))
