"""Quarantine invalid messages and replay valid dead letters from failed batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import cached, materialize
from tenderlake.lake import Lake
from tenderlake.operators.joins import salted_join
from tenderlake.operators.versions import make_version
from tenderlake.plans.silver import STAGE, Feed, build_silver_rows
from tenderlake.schemas import KEY, VALUE
from tenderlake.sinks.encoding import encode_silver_rows
from tenderlake.sinks.log import SegmentLog
from tenderlake.sources.layouts import RAW_LAYOUT
from tenderlake.sources.messages import (
    decode_raw_values,
    latest_valid_messages,
    drop_valid_payloads,
)
from tenderlake.sources.records import filter_accepted, filter_rejected
from tenderlake.streaming.stages import Stage


def split_messages(
    lake: Lake, messages: DataFrame, output: SegmentLog, label: str | None = None
) -> None:
    """Append valid raw `messages` to `output` and quarantine the rest, all unmodified."""
    with cached(
        decode_raw_values(messages, fields=()).drop("record", KEY)
    ) as validated:
        output.append(filter_accepted(validated), label)
        Stage(lake, STAGE, RAW_LAYOUT).quarantine(validated, label)


def replay_dead_letters(
    lake: Lake, dead_letters: DataFrame | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Upsert and publish the Silver stage's dead-lettered notices, skipping superseded ones.

    A dead letter uses its original message's version, falling back to its failure time.
    Returns each dead letter's `outcome` (`invalid`, `superseded`, `replaced` or `inserted`), with
    its notice's status and value after the replay.
    """
    dead_letters = lake.dead_letters.read() if dead_letters is None else dead_letters
    version = F.coalesce("version", make_version("failed_at", "letter_id", F.lit(0)))
    matches_feed = (F.col("stage_name") == STAGE) & F.col("source").eqNullSafe(
        feed.name
    )
    feed_dead_letters = dead_letters.where(matches_feed).withColumn("version", version)
    decoded = materialize(
        drop_valid_payloads(decode_raw_values(feed_dead_letters, layout=feed.layout))
    )
    lake.quarantined_letters.upsert(filter_rejected(decoded))

    status_and_value = F.struct("situacao_nome", VALUE)
    existing = lake.silver.lookup(
        filter_accepted(decoded).select(KEY).distinct()
    ).select(
        KEY,
        F.col("version.seen_at").alias("stored_at"),
        status_and_value.alias("stored"),
    )
    is_newer = F.coalesce(F.col("version.seen_at") > F.col("stored_at"), F.lit(True))
    joined = build_silver_rows(lake, latest_valid_messages(decoded)).join(
        existing, KEY, "left"
    )
    candidates = materialize(joined.withColumn("is_newer", is_newer))
    # Publish before the upsert: once a row is in Silver, a retried replay would skip it.
    lake.transformed_topic.publish(encode_silver_rows(candidates.where("is_newer")))
    lake.silver.upsert(candidates.where("is_newer"))

    upsert_results = candidates.select(
        KEY,
        F.when(F.col("is_newer"), F.col("letter_id")).alias("written_id"),
        F.when(F.col("stored").isNull(), "inserted")
        .otherwise("replaced")
        .alias("effect"),
        F.when(F.col("is_newer"), status_and_value)
        .otherwise(F.col("stored"))
        .alias("afterwards"),
    )
    return _letter_outcomes(decoded, upsert_results)


def _letter_outcomes(dead_letters: DataFrame, upsert_results: DataFrame) -> DataFrame:
    was_written = F.col("letter_id") == F.col("written_id")
    valid = salted_join(
        filter_accepted(dead_letters).select("letter_id", KEY), upsert_results, [KEY]
    ).select(
        "letter_id",
        F.when(was_written, F.col("effect")).otherwise("superseded").alias("outcome"),
        KEY,
        "afterwards.*",
    )
    invalid = filter_rejected(dead_letters).select(
        "letter_id", F.lit("invalid").alias("outcome")
    )
    return valid.unionByName(invalid, allowMissingColumns=True)
