"""Queries for the Silver table and the transformed topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators.notices import get_current_notices, flatten, with_sector
from tenderlake.plans import dead_letters
from tenderlake.plans.silver import (
    load_landed_records,
    rebuild_silver,
    run_silver,
    build_silver_rows,
)
from tenderlake.queries.inputs import (
    new_lake,
    read_notices,
    read_payloads,
    read_records,
    split_by_collection_day,
)
from tenderlake.schemas import FLAT_NOTICE, KEY, NOTICE, STAMPED_NOTICE, VALUE
from tenderlake.sinks.encoding import encode_silver_rows
from tenderlake.sources.messages import (
    decode_raw,
    decode_transformed,
    latest_valid_messages,
    status_updates,
)
from tenderlake.sources.records import filter_accepted
from tenderlake.sources.tables import read_table, stream_table, table_path


def flatten_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each landed record into the 13 notice fields."""
    return flatten(read_records(spark, data_dir)).select(
        "record_id", *FLAT_NOTICE.names
    )


def classify_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct landed record by sector."""
    classified = with_sector(read_records(spark, data_dir))
    return classified.select("record_id", KEY, "ramo_mei").distinct()


def silver_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from all landed records after validating the source files' schema."""
    lake = new_lake(spark)
    load_landed_records(lake, spark.read.parquet(table_path(data_dir, "raw_notices")))
    return lake.silver.read().select(*NOTICE.names)


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw topic into Silver."""
    lake = new_lake(spark)
    run_silver(
        lake, stream_table(spark, data_dir, "raw_messages", lake.batch_limit.bytes)
    )
    return lake.silver.read().select(*NOTICE.names)


def rebuild_silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the Bronze documents."""
    lake = new_lake(spark)
    rebuild_silver(lake, read_payloads(spark, data_dir, "bronze_docs"))
    return lake.silver.read().select(*NOTICE.names)


def upsert_silver(
    spark: SparkSession, data_dir: str, batch_start: date = date(2026, 5, 1)
) -> DataFrame:
    """Load records collected before `batch_start`, upsert the rest and return merge outcomes."""
    initial_records, batch = split_by_collection_day(
        read_records(spark, data_dir), batch_start
    )
    lake = new_lake(spark)
    lake.silver.replace(build_silver_rows(lake, get_current_notices(initial_records)))
    merge_label = lake.silver.merge(build_silver_rows(lake, get_current_notices(batch)))
    return lake.silver.with_outcomes(merge_label).select(*NOTICE.names, "outcome")


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed notices, merge only the raw topic's statuses and return merge outcomes."""
    lake = new_lake(spark)
    lake.silver.replace(build_silver_rows(lake, read_notices(spark, data_dir)))
    merge_label = lake.silver.merge(
        status_updates(read_payloads(spark, data_dir, "raw_messages"))
    )
    return lake.silver.with_outcomes(merge_label).select(*NOTICE.names, "outcome")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the raw topic, replay the dead letters and return the outcome of each."""
    lake = new_lake(spark)
    messages = read_payloads(spark, data_dir, "raw_messages")
    lake.silver.replace(
        build_silver_rows(lake, latest_valid_messages(decode_raw(messages)))
    )
    return dead_letters.replay_dead_letters(
        lake, read_table(spark, data_dir, "dead_letters")
    )


def publish_silver_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current notices to the transformed topic and read back selected fields."""
    topic = new_lake(spark).transformed_topic
    notices = read_notices(spark, data_dir).withColumn(
        "data_coleta", F.col("collected_at")
    )
    topic.publish(encode_silver_rows(notices))

    payload_schema = (
        f"data_coleta string, objeto_compra string, ramo_mei string, {VALUE} double"
    )
    messages = topic.read().withColumn(
        "record", F.from_json("msg_value", payload_schema)
    )
    field_count = F.size(F.json_object_keys("msg_value"))
    return messages.select(
        "msg_key", "msg_value", field_count.alias("field_count"), "record.*"
    )


def decode_transformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from the transformed topic into typed Silver rows."""
    decoded = filter_accepted(
        decode_transformed(read_payloads(spark, data_dir, "transformed_messages"))
    )
    return decoded.select("msg_partition", "msg_offset", *STAMPED_NOTICE.names)
