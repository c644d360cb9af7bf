"""Queries for the Bronze documents and the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.execution import cached
from tenderlake.functions.json_values import json_type, as_strict_string
from tenderlake.lake import Lake
from tenderlake.operators.documents import explode_document_fields
from tenderlake.plans.bronze import apply_patches, run_bronze
from tenderlake.plans.dead_letters import split_messages
from tenderlake.queries.inputs import new_lake, read_payloads, read_records
from tenderlake.reports import changes
from tenderlake.schemas import FLAT_NOTICE, KEY, VALUE
from tenderlake.sinks.encoding import encode_landed_records
from tenderlake.sources.messages import decode_raw, raw_patches
from tenderlake.sources.records import filter_accepted, decode_documents
from tenderlake.sources.tables import read_table


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed pages into the existing Bronze documents and summarize each document."""
    lake = _create_lake_with_documents(spark, data_dir)
    run_bronze(lake, read_table(spark, data_dir, "api_pages"))

    message_counts = lake.raw_topic.read().groupBy(F.col("msg_key").alias(KEY)).count()
    field_names = F.array_join(
        F.array_sort(F.array_distinct(F.json_object_keys("doc"))), ","
    )
    output_fields = ("uf", "municipio_nome", "situacao_nome", VALUE)
    return (
        decode_documents(lake.bronze.read(), output_fields)
        .withColumn(
            "field_names",
            F.when(F.col("reason") == "malformed", "").otherwise(field_names),
        )
        .join(message_counts, KEY, "left")
        .select(
            KEY,
            "field_names",
            *output_fields,
            F.zeroifnull("count").alias("messages_published")
        )
    )


def patch_bronze_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the Bronze documents from the raw topic and return one row per document field."""
    lake = _create_lake_with_documents(spark, data_dir)
    with cached(raw_patches(read_payloads(spark, data_dir, "raw_messages"))) as patches:
        apply_patches(lake, patches)

    value = F.col("field_value")
    fields = explode_document_fields(lake.bronze.read()).withColumn(
        "json_type", json_type(value)
    )
    return fields.select(
        KEY,
        "field_name",
        "json_type",
        "field_json",
        as_strict_string(value).alias("string_value"),
        F.when(F.col("json_type") == "number", value.try_cast("double")).alias(
            "number_value"
        ),
        "set_at",
    )


def upsert_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notices in the raw topic that are missing from Bronze."""
    messages = read_payloads(spark, data_dir, "raw_messages")
    return changes.find_new_notices(
        messages, read_table(spark, data_dir, "bronze_docs")
    )


def upsert_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that upserting the raw topic would make to existing Bronze documents."""
    messages = read_payloads(spark, data_dir, "raw_messages")
    return changes.find_changed_notices(
        messages, read_payloads(spark, data_dir, "bronze_docs")
    )


def publish_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed records to the raw topic and read back selected fields."""
    topic = new_lake(spark).raw_topic
    topic.publish(encode_landed_records(read_records(spark, data_dir)))

    payload_schema = "unidadeOrgao struct<ufSigla: string>, objetoCompra string, valorTotalEstimado string"
    messages = topic.read().withColumn(
        "record", F.from_json("msg_value", payload_schema)
    )
    return messages.select(
        F.col("version.source_id").alias("record_id"),
        "msg_key",
        "msg_value",
        F.size(F.json_object_keys("msg_value")).alias("field_count"),
        F.col("record.unidadeOrgao.ufSigla").alias("uf"),
        F.col("record.objetoCompra").alias("objeto_compra"),
        F.col("record.valorTotalEstimado").alias("valor_text"),
    )


def decode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from the raw topic into flattened, typed notices."""
    decoded = filter_accepted(
        decode_raw(read_payloads(spark, data_dir, "raw_messages"))
    )
    return decoded.select("msg_partition", "msg_offset", *FLAT_NOTICE.names)


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw topic into accepted and quarantined messages and return the latter."""
    lake = new_lake(spark)
    split_messages(
        lake, read_payloads(spark, data_dir, "raw_messages"), lake.topic("accepted")
    )
    return lake.quarantined_messages.read().drop("source")


def _create_lake_with_documents(spark: SparkSession, data_dir: str) -> Lake:
    lake = new_lake(spark)
    lake.bronze.replace(read_payloads(spark, data_dir, "bronze_docs"))
    return lake
