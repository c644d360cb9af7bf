"""Data quality reports on incoming data: defects, duplicate keys and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.functions.dates import parse_publication_date, utc_day, utc_month
from tenderlake.functions.json_values import as_map, json_type
from tenderlake.functions.money import parse_finite_number
from tenderlake.functions.text import is_non_empty
from tenderlake.operators.notices import LANDING_ORDER
from tenderlake.operators.parsing import with_parsed_json
from tenderlake.schemas import ANY_JSON, KEY, VALUE


def defects_per_day(records: DataFrame) -> DataFrame:
    """Count distinct landed records, duplicate rows and each defect type per collection day."""
    value = F.col(VALUE)
    checks = {
        "missing_key": is_non_empty(KEY),
        "bad_agency": F.col("orgao_entidade.cnpj").rlike(r"\A[0-9]{14}\z"),
        "bad_state": F.col("unidade_orgao.uf_sigla").rlike(r"\A[A-Z]{2}\z"),
        "bad_date": parse_publication_date().isNotNull(),
        "year_mismatch": F.coalesce(
            F.year(parse_publication_date()) == F.col("ano_compra"), F.lit(True)
        ),
        "blank_text": F.trim("objeto_compra") != "",
        "missing_value": value.isNotNull(),
        "unreadable_value": value.isNull() | parse_finite_number(value).isNotNull(),
    }
    flagged = records.select(
        "record_id",
        utc_day("collected_at").alias("collection_day"),
        *[
            (~is_valid.eqNullSafe(True)).alias(defect)
            for defect, is_valid in checks.items()
        ],
    )
    return (
        flagged.groupBy(*flagged.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("collection_day")
        .agg(
            F.count("*").alias("record_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *[F.count_if(defect).alias(defect) for defect in checks],
        )
    )


def key_violations(records: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Return keys with multiple landed rows. A `version_count` of 1 means harmless duplicates.

    Rows that share a `record_id` are duplicates, so each record belongs to exactly one version.
    Only the SHA-256 digest of the content is shuffled.
    """
    content_columns = [
        name for name in records.columns if name not in (*keys, *LANDING_ORDER)
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content_columns)), 256))
    versions = records.groupBy(*keys, digest).agg(
        F.count("*").alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.min("collected_at").alias("first"),
        F.max("collected_at").alias("last"),
    )
    per_key = versions.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        F.count("*").alias("version_count"),
        F.min("first").alias("first_collected"),
        F.max("last").alias("last_collected"),
    )
    return per_key.where(F.col("row_count") > 1)


def schema_drift(messages: DataFrame) -> DataFrame:
    """List the field paths (two levels deep) and JSON types observed in raw messages per month.

    Messages are first grouped by inferred schema, so only one sample per group is flattened.
    """
    schema_counts = materialize(
        with_parsed_json(messages, F.col("msg_value"), ANY_JSON, "content")
        .groupBy(
            utc_month("msg_time").alias("month_start"),
            F.schema_of_variant("content").alias("shape"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.any_value("content").alias("example"),
        )
    ).where(F.col("shape").startswith("OBJECT"))
    field_counts = (
        schema_counts.select("*", F.inline(_extract_nested_fields(F.col("example"))))
        .groupBy("month_start", "field_path", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        schema_counts.groupBy("month_start").agg(F.sum("messages").alias("total"))
    )
    return field_counts.join(monthly_totals, "month_start").select(
        "month_start",
        "field_path",
        "json_type",
        "message_count",
        (F.col("message_count") / F.col("total")).alias("message_share"),
        "first_seen",
    )


def _extract_nested_fields(content: Column) -> Column:
    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(path.alias("field_path"), json_type(value).alias("json_type"))

    def describe_with_children(field: Column) -> Column:
        name, value = field["key"], field["value"]
        children = F.transform(
            F.map_entries(as_map(value)),
            lambda child: describe_field(
                F.concat_ws(".", name, child["key"]), child["value"]
            ),
        )
        return F.array_append(
            F.coalesce(children, F.array()), describe_field(name, value)
        )

    field_groups = F.transform(F.map_entries(as_map(content)), describe_with_children)
    return F.array_distinct(F.flatten(field_groups))
