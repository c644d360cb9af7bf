"""Decode topic messages.

Decoding preserves the input columns and adds the control number, the requested `fields`, a
`version` and a rejection `reason`, which is null for valid messages. Only requested fields are
parsed. The message key is ignored because producers often leave it empty; the control number in
the payload is authoritative.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.functions.json_values import as_strict_string, read_as
from tenderlake.operators.parsing import (
    escape_lossy_numbers,
    is_escaped_number,
    with_parsed_json,
)
from tenderlake.operators.versions import latest_per_key, make_version
from tenderlake.schemas import (
    ANY_JSON,
    KEY,
    RAW_KEY,
    STAMPED_NOTICE,
    TRANSFORMED_RECORD,
)
from tenderlake.sources.layouts import ALL_FIELDS, FLAT_LAYOUT, RAW_LAYOUT, Layout
from tenderlake.sources.records import filter_accepted

_SILVER_FIELDS = tuple(STAMPED_NOTICE.names)


def decode_raw(messages: DataFrame, fields: Collection[str] = ALL_FIELDS) -> DataFrame:
    """Decode messages from the raw topic."""
    return decode_raw_values(messages, fields).withColumn("version", message_version())


def decode_raw_values(
    df: DataFrame, fields: Collection[str] = ALL_FIELDS, layout: Layout = RAW_LAYOUT
) -> DataFrame:
    """Decode raw records from the `msg_value` column, keeping the untyped fields in `record`."""
    record = F.col("record")
    schema = layout.schema(fields)
    parsed = with_parsed_json(
        df, F.col("msg_value"), schema, "record", layout.allow_nan
    )
    reason = layout.rejection_reason(record)
    return parsed.withColumns(
        layout.flat_fields(record, {KEY, *fields}) | {"reason": reason}
    )


def decode_transformed(
    messages: DataFrame, fields: Collection[str] = _SILVER_FIELDS
) -> DataFrame:
    """Decode messages from the transformed topic, where legacy producers wrote NaN for null."""
    schema = StructType(
        [field for field in TRANSFORMED_RECORD if field.name in {KEY, *fields}]
    )
    parsed = with_parsed_json(
        messages, F.col("msg_value"), schema, "record", allow_nan=True
    )
    record = F.col("record")
    columns = {
        name: read_as(record[name], STAMPED_NOTICE[name].dataType)
        for name in schema.names
    }
    return parsed.withColumns(
        columns
        | {"reason": FLAT_LAYOUT.rejection_reason(record), "version": message_version()}
    )


def message_version(precedence: int = 0) -> Column:
    """Return the upstream version, or build one from the message timestamp, partition and offset.

    Timestamp ties are broken first by the source's `precedence`, then by partition.
    """
    source_id = F.col("msg_partition").cast("bigint") + precedence * 2**32
    return F.coalesce("version", make_version("msg_time", source_id, "msg_offset"))


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload only for rejected messages, roughly halving the data size."""
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    return decoded.withColumn("msg_value", rejected_payload).drop("record")


def latest_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the latest valid message per control number, without merging in earlier versions."""
    return latest_per_key(filter_accepted(decoded), [KEY], ["version"])


def raw_patches(messages: DataFrame) -> DataFrame:
    """Convert valid raw messages to patches: control number, `version` and the full `content`."""
    escaped = messages.withColumn("msg_value", escape_lossy_numbers(F.col("msg_value")))
    parsed = with_parsed_json(escaped, F.col("msg_value"), ANY_JSON, "content")
    key = as_strict_string(F.try_variant_get("content", f"$.{RAW_KEY}", "variant"))
    patches = parsed.select(
        key.alias(KEY), message_version().alias("version"), "content"
    )
    return patches.where((F.col(KEY) != "") & ~is_escaped_number(F.col(KEY)))


def status_updates(messages: DataFrame) -> DataFrame:
    """Return the latest status per control number from raw messages that set it, even to null."""
    status_fields = ("situacao_id", "situacao_nome")
    with_status = decode_raw(messages, status_fields).where(
        F.col("record.situacaoCompraNome").isNotNull()
    )
    return latest_valid_messages(with_status).select(KEY, *status_fields)
