"""Consumers that forward messages unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.lake import Lake
from tenderlake.operators.joins import get_min_max_bounds
from tenderlake.operators.merge import find_unmatched_rows
from tenderlake.operators.versions import earliest_per_key
from tenderlake.sinks.topics import FolderTopic
from tenderlake.streaming.drain import MicroBatch, drain

_DEDUP_KEYS = ("msg_time", "msg_partition", "msg_key", "msg_value")


def relay_messages(lake: Lake, messages: DataFrame, consumer: str) -> DataFrame:
    """Copy messages not yet delivered to `consumer` to its output topic, and return them.

    Each consumer has its own checkpoint and starts from the earliest offset.
    """
    output_topic = lake.topic(f"delivered/{consumer}")
    initial_segment_count = len(output_topic.segments())
    checkpoint_dir = lake.position(f"delivered/{consumer}")
    drain(
        messages,
        checkpoint_dir,
        lambda batch: output_topic.append(batch.rows, batch.label),
    )
    return output_topic.read(output_topic.segments()[initial_segment_count:])


def drop_redeliveries(lake: Lake, messages: DataFrame) -> FolderTopic:
    """Forward the first occurrence of each message, dropping duplicates from producer retries.

    Duplicates differ only in offset. The output topic is the only state needed, so a duplicate
    is dropped however late it arrives. Since duplicates share a timestamp, each batch is checked
    only against the output in its own time range.
    """
    output_topic = lake.topic("deduplicated")

    def deduplicate_batch(batch: MicroBatch) -> None:
        deduplicated = earliest_per_key(batch.rows, _DEDUP_KEYS, ["msg_offset"])
        existing = output_topic.read().where(
            F.col("msg_time").between(*get_min_max_bounds(batch.rows, "msg_time"))
        )
        output_topic.append(
            find_unmatched_rows(deduplicated, existing, _DEDUP_KEYS), batch.label
        )

    drain(messages, lake.position("deduplicated"), deduplicate_batch)
    return output_topic
