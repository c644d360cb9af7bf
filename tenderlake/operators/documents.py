"""Field-level patching of schemaless JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.functions.json_values import as_map
from tenderlake.operators.ordered import (
    with_running_aggregates,
    running_max,
    slice_hot_groups,
)
from tenderlake.operators.parsing import (
    escape_lossy_numbers,
    is_escaped_number,
    restore_original_json,
    with_parsed_json,
)
from tenderlake.operators.skew import reduce_per_key
from tenderlake.operators.versions import latest_per_key
from tenderlake.schemas import ANY_JSON, KEY


def explode_document_fields(documents: DataFrame) -> DataFrame:
    """Explode stored documents into one row per top-level field.

    Each row has `field_name`, the value as JSON text (`field_json`) and as a variant
    (`field_value`), and `set_at`. Documents that are not JSON objects produce no rows.
    """
    value = F.col("field_value")
    unescaped_number = F.when(is_escaped_number(value), F.try_parse_json("field_json"))
    return (
        _explode_fields(_with_parsed_content(documents))
        .withColumn("field_json", restore_original_json(value))
        .withColumn("field_value", unescaped_number.otherwise(value))
    )


def patch_documents(existing: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply `patches` to the `existing` documents by key and return the resulting documents.

    A patch has a key, a `version` and a JSON object as `content`. Each of its top-level fields,
    including nulls, fully replaces the existing value; other fields are unchanged. Applying patches
    sequentially is equivalent to taking each field from the latest patch that sets it, so patches
    are never collected per key. Only the final document's fields are collected into a list.

    `set_at` records when each field was last set, so that a replayed older patch does not
    overwrite a newer one. `patches` is read more than once, so cache it if it is expensive.
    """
    return reduce_per_key(
        _union_documents_and_patches(existing, patches),
        [KEY],
        _merge_latest_fields,
        probe=patches,
    )


def count_patches(existing: DataFrame, patches: DataFrame) -> tuple[int, int]:
    """Count the inserts and updates that result from applying `patches` sequentially.

    A patch is an insert if its key is new, and otherwise an update if it adds a field or changes
    a field's value. Numbers are compared by value, and the order of object keys is ignored.
    """
    keys, order = [KEY, "field_name"], ["version"]
    field_writes = materialize(
        _explode_timestamped_fields(
            _union_documents_and_patches(existing, patches)
        ).select(
            *keys,
            "set_at",
            "version",
            _canonical_digest(F.col("field_value")).alias("value")
        )
    )
    previous_write = running_max(F.struct("set_at", "version", "value"))
    with_previous = with_running_aggregates(
        slice_hot_groups(field_writes, keys, order), keys, order, last=previous_write
    )
    is_stale = (F.col("set_at") < F.col("last.set_at")).eqNullSafe(True)
    is_changed = ~F.col("value").eqNullSafe(F.col("last.value"))
    changes = with_previous.where(F.col("version").isNotNull() & ~is_stale & is_changed)
    num_inserts = (
        patches.select(KEY).distinct().join(existing, KEY, "left_anti").count()
    )
    return num_inserts, changes.select(KEY, "version").distinct().count() - num_inserts


def _canonical_digest(value: Column) -> Column:
    """Hash a JSON value in canonical form. Variants sort object keys and normalize numbers."""
    text = F.to_json(
        F.try_parse_json(F.to_json(F.try_parse_json(restore_original_json(value))))
    )
    decimal_value = F.when(
        text.rlike(r"\A-?[0-9.]+E[0-9]+\z"), text.try_cast("decimal(38, 10)")
    )
    return F.md5(F.coalesce(F.to_json(decimal_value.cast(ANY_JSON)), text))


def _union_documents_and_patches(existing: DataFrame, patches: DataFrame) -> DataFrame:
    return _with_parsed_content(existing).unionByName(
        patches.select(KEY, "version", "content"), allowMissingColumns=True
    )


def _with_parsed_content(documents: DataFrame) -> DataFrame:
    escaped = documents.withColumn("doc", escape_lossy_numbers(F.col("doc")))
    return with_parsed_json(escaped, F.col("doc"), ANY_JSON, "content").drop("doc")


def _explode_fields(df: DataFrame) -> DataFrame:
    fields = F.explode(as_map(F.col("content"))).alias("field_name", "field_value")
    exploded = df.select("*", fields).drop("content")
    return exploded.withColumn("set_at", F.try_element_at("set_at", "field_name"))


def _explode_timestamped_fields(df: DataFrame) -> DataFrame:
    return _explode_fields(df).withColumn(
        "set_at", F.coalesce("version.seen_at", "set_at")
    )


def _merge_latest_fields(df: DataFrame) -> DataFrame:
    document = F.map_from_arrays("fields.field_name", "fields.field_value")
    return (
        latest_per_key(
            _explode_timestamped_fields(df), [KEY, "field_name"], ["set_at", "version"]
        )
        .groupBy(KEY)
        .agg(
            F.collect_list(F.struct("field_name", "field_value", "set_at")).alias(
                "fields"
            )
        )
        .select(
            KEY,
            restore_original_json(document).alias("doc"),
            F.map_from_arrays("fields.field_name", "fields.set_at").alias("set_at"),
        )
    )
