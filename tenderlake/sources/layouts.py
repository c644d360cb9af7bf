"""Mappings from notice fields to their JSON paths in each source format."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.functions.json_values import as_text, as_strict_string, read_as
from tenderlake.operators.parsing import is_escaped_number
from tenderlake.schemas import ANY_JSON, FLAT_NOTICE, KEY, NOTICE_FIELDS, struct_of

ALL_FIELDS = tuple(FLAT_NOTICE.names)


@dataclass(frozen=True)
class Layout:
    """A mapping from flat field names to dotted JSON paths. Unmapped fields are always null.

    With `allow_nan`, an unquoted NaN is parsed as null. With `integer_keys`, a control number may
    also be a JSON integer, which is converted to a string.
    """

    paths: Mapping[str, str]
    allow_nan: bool = False
    integer_keys: bool = False

    def __post_init__(self):
        if KEY not in self.paths or not set(self.paths) <= set(ALL_FIELDS):
            raise ValueError(
                f"a layout places {KEY} and any others of {', '.join(ALL_FIELDS)}"
            )

    def schema(self, fields: Collection[str] = ALL_FIELDS) -> StructType:
        """Return the top-level schema needed to parse the control number and `fields`.

        Each field accepts any JSON value and is cast later, so a type mismatch affects no others.
        """
        paths = [
            path for name, path in self.paths.items() if name == KEY or name in fields
        ]
        return struct_of(**{path.split(".")[0]: ANY_JSON for path in paths})

    def flat_fields(
        self, record: Column, fields: Collection[str] = ALL_FIELDS
    ) -> dict[str, Column]:
        """Extract `fields` as typed columns keyed by name. Missing or invalid values are null."""
        selected_fields = [field for field in FLAT_NOTICE if field.name in fields]
        return {
            f.name: read_as(self._value(record, f.name), f.dataType)
            for f in selected_fields
        }

    def rejection_reason(self, record: Column) -> Column:
        """Return `malformed` for non-objects, `missing_key` for unusable control numbers, or null."""
        raw_key = self._value(record, KEY)
        key = as_text(raw_key) if self.integer_keys else as_strict_string(raw_key)
        has_key = (key != "") & ~is_escaped_number(raw_key)
        return (
            F.when(record.isNull(), "malformed")
            .when(has_key, None)
            .otherwise("missing_key")
        )

    def _value(self, record: Column, name: str) -> Column:
        if name not in self.paths:
            return F.lit(None).cast(ANY_JSON)
        root, *subpath = self.paths[name].split(".")
        if not subpath:
            return record[root]
        return F.try_variant_get(
            record[root], "$" + "".join(f'["{s}"]' for s in subpath), "variant"
        )


# Layouts for nested search API records and for flat records with Silver column names.
RAW_LAYOUT = Layout({field.name: field.json_path for field in NOTICE_FIELDS})
FLAT_LAYOUT = Layout({name: name for name in ALL_FIELDS}, allow_nan=True)
