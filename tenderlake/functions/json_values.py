"""Safe casts for JSON values stored as variants. Incompatible values become null."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tenderlake.functions.dates import parse_utc
from tenderlake.functions.money import parse_finite_number
from tenderlake.schemas import ANY_JSON, DOUBLE, INT, TEXT, TIMESTAMP

# Integers wider than 64 bits are stored as decimals with scale 0.
_WIDE_INTEGER_PATTERN = r"\ADECIMAL\((19|[23][0-9]),0\)"


def json_literal(value: list | dict, schema: str) -> Column:
    """Build a single literal from nested Python data, avoiding codegen for each element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def json_type(value: Column) -> Column:
    """Return `string`, `number`, `boolean`, `null`, `object` or `array`; SQL null if missing."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map of field names to variants."""
    return value.try_cast(MapType(TEXT, ANY_JSON))


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast(ArrayType(ANY_JSON))


def as_strict_string(value: Column) -> Column:
    """Extract a JSON string without coercing other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_saturated_integer(value: Column) -> Column:
    """Extract a JSON integer, clamped to the 64-bit range, without coercing other types."""
    variant_type = F.schema_of_variant(value)
    number = value.try_cast("double")
    # An integer of more than 38 digits is parsed as a double.
    is_wide = variant_type.rlike(_WIDE_INTEGER_PATTERN) | (
        (variant_type == "DOUBLE") & (F.abs(number) >= 1e38)
    )
    clamped = F.when(number > 0, 2**63 - 1).otherwise(-(2**63))
    return F.when(variant_type == "BIGINT", value.try_cast("bigint")).when(
        is_wide, clamped
    )


def as_text(value: Column) -> Column:
    """Cast a JSON string or integer to a string."""
    variant_type = F.schema_of_variant(value)
    is_castable = variant_type.isin("STRING", "BIGINT") | variant_type.rlike(
        _WIDE_INTEGER_PATTERN
    )
    return F.when(is_castable, value.try_cast("string"))


def as_int(value: Column) -> Column:
    """Cast a whole number (e.g. 2026 or 2026.0) or digit string to int if it fits in 32 bits."""
    variant_type = F.schema_of_variant(value)
    is_integral = (
        F.when(variant_type == "BIGINT", True)
        .when(variant_type == "STRING", value.try_cast("string").rlike(r"\A[0-9]+\z"))
        .when(variant_type != "BOOLEAN", value.try_cast("double") % 1 == 0)
    )
    return F.when(is_integral, value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to a finite double."""
    return parse_finite_number(value.try_cast("string"))


def as_instant(value: Column) -> Column:
    """Parse a JSON string as a UTC timestamp."""
    return parse_utc(value.try_cast("string"))


_READERS = {TEXT: as_text, INT: as_int, DOUBLE: as_number, TIMESTAMP: as_instant}


def read_as(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type` using the lenient rules above."""
    return _READERS[data_type](value)
