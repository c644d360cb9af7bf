"""Replay the failed batches parked in a stage's dead-letter topic.

A dead letter keeps its original message's version, so it never overwrites a newer version and
replays are idempotent. Each job returns the dead letters with their original position and
timestamp and an `outcome`: `recovered` (now the current version), `superseded` or `invalid`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize, repartition_small_scan
from tenderlake.lake import Lake
from tenderlake.operators.joins import salted_join
from tenderlake.plans import gold, silver
from tenderlake.schemas import KEY, PERIOD_COLUMNS
from tenderlake.sinks.encoding import encode_silver_rows
from tenderlake.sinks.log import new_label
from tenderlake.sinks.topics import Topic
from tenderlake.sources.messages import (
    decode_raw_values,
    decode_transformed,
    latest_valid_messages,
)
from tenderlake.sources.records import filter_accepted, filter_rejected


def replay_parked_silver(
    lake: Lake, topic: Topic, feed: silver.Feed = silver.Feed()
) -> DataFrame:
    """Upsert and publish the notices from one feed's dead-lettered raw messages."""
    decoded = decode_raw_values(
        repartition_small_scan(topic.read()), layout=feed.layout
    )
    dead_letters = _quarantine_invalid(lake, silver.STAGE, decoded)
    notice_keys = filter_accepted(dead_letters).select(KEY).distinct()

    existing = lake.silver.near(notice_keys).select(
        KEY, F.col("version").alias("stored")
    )
    is_newer = F.col("stored").isNull() | (F.col("version") > F.col("stored"))
    updates = (
        latest_valid_messages(dead_letters).join(existing, KEY, "left").where(is_newer)
    )
    lake.silver.upsert(silver.build_silver_rows(lake, updates))

    # A batch may have failed between upsert and publish, so also publish rows already in Silver.
    current = lake.silver.near(notice_keys)
    versions = latest_valid_messages(dead_letters).select(KEY, "version")
    recovered = current.join(versions, [KEY, "version"], "left_semi")
    lake.transformed_topic.publish(encode_silver_rows(recovered))
    return _with_outcomes(dead_letters, current.select(KEY, "version"))


def replay_parked_gold(lake: Lake, topic: Topic) -> DataFrame:
    """Aggregate dead-lettered transformed messages, each into its failed batch's period."""
    decoded = decode_transformed(
        repartition_small_scan(topic.read()), gold.MESSAGE_FIELDS
    )
    dead_letters = _quarantine_invalid(lake, gold.STAGE, decoded)
    gold.aggregate_messages(lake, filter_accepted(dead_letters), new_label())
    current_versions = lake.period_facts.near(dead_letters).select(
        KEY, *PERIOD_COLUMNS, "facts.version"
    )
    return _with_outcomes(dead_letters, current_versions)


def _quarantine_invalid(lake: Lake, stage: str, decoded: DataFrame) -> DataFrame:
    """Quarantine invalid rows and return all dead letters, materialized to avoid reparsing."""
    dead_letters = materialize(
        decoded.drop("record").withColumn("stage_name", F.lit(stage))
    )
    table = lake.quarantined_parked
    invalid = filter_rejected(dead_letters).select(
        "stage_name", "version", "origin.*", "msg_value", "reason"
    )
    table.upsert(invalid.dropDuplicates(list(table.keys)))
    return dead_letters


def _with_outcomes(dead_letters: DataFrame, current_versions: DataFrame) -> DataFrame:
    join_keys = [name for name in current_versions.columns if name != "version"]
    version_lookup = current_versions.withColumnRenamed("version", "winner")
    outcome = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(F.col("version") == F.col("winner"), "recovered")
        .otherwise("superseded")
    )
    return salted_join(dead_letters, version_lookup, join_keys, "left").select(
        "stage_name",
        "origin.*",
        F.col("msg_key").alias("letter_key"),
        "msg_value",
        outcome.alias("outcome"),
    )
