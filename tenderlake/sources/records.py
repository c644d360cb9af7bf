"""Split decoded records into accepted and rejected rows, and decode stored documents."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.text import is_non_empty
from tenderlake.operators.parsing import with_parsed_json
from tenderlake.schemas import KEY
from tenderlake.sources.layouts import ALL_FIELDS, RAW_LAYOUT, Layout


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that passed validation."""
    return decoded.where(F.col("reason").isNull())


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that failed validation and should be quarantined."""
    return decoded.where(F.col("reason").isNotNull())


def decode_documents(
    documents: DataFrame,
    fields: Collection[str] = ALL_FIELDS,
    layout: Layout = RAW_LAYOUT,
) -> DataFrame:
    """Decode stored documents, adding their flat `fields` and a rejection `reason`.

    The control number comes from the storage key, regardless of the value in the document body.
    """
    record = F.col("record")
    parsed = with_parsed_json(documents, F.col("doc"), layout.schema(fields), "record")
    reason = F.when(record.isNull(), "malformed").when(
        ~is_non_empty(KEY), "missing_key"
    )
    columns = layout.flat_fields(record, set(fields) - {KEY}) | {"reason": reason}
    return parsed.withColumns(columns).drop("record")
