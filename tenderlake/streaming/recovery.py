"""Track whether notices from failed batches are redelivered."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import repartition_small_scan
from tenderlake.functions.dates import add_elapsed_time
from tenderlake.functions.text import is_non_empty
from tenderlake.lake import Lake
from tenderlake.operators.joins import get_min_max_bounds
from tenderlake.operators.ordered import join_next_event
from tenderlake.schemas import BIGINT, KEY, TEXT, TIMESTAMP, struct_of
from tenderlake.sinks.keyed_table import KeyedTable
from tenderlake.sources.messages import decode_raw_values
from tenderlake.streaming.drain import MicroBatch, drain

RECOVERY = struct_of(
    letter_id=BIGINT, msg_key=TEXT, failed_at=TIMESTAMP, recovered_at=TIMESTAMP
)

# An event is a dead letter or, if `letter_id` is null, a valid raw message.
_EVENT_SCHEMA = struct_of(letter_id=BIGINT, numero_controle=TEXT, event_time=TIMESTAMP)


def watch_recoveries(
    lake: Lake,
    messages: DataFrame,
    dead_letters: DataFrame | None = None,
    within: timedelta = timedelta(days=7),
) -> KeyedTable:
    """For each Silver dead letter, record when its notice next appeared on the raw topic.

    `recovered_at` is null unless that happened at most `within` after the failure. One query
    reads both streams and checkpoints their offsets together. Each batch recomputes the dead
    letters its events could affect, so it does not matter which stream is ahead. `dead_letters`
    defaults to the lake's dead-letter stream.
    """
    dead_letters = lake.dead_letters.stream() if dead_letters is None else dead_letters
    event_log = lake.log("recovery_events", _EVENT_SCHEMA)
    recoveries = lake.table("recoveries", RECOVERY, "letter_id")

    def upsert_recoveries(batch: MicroBatch) -> None:
        event_log.append(
            _extract_events(repartition_small_scan(batch.rows)), batch.label
        )
        min_time, max_time = get_min_max_bounds(
            event_log.written_by(batch.label), "event_time"
        )
        event_time = F.col("event_time")
        is_dead_letter = F.col("letter_id").isNotNull()
        in_window = event_log.read().where(
            event_time.between(
                add_elapsed_time(min_time, -within), add_elapsed_time(max_time, within)
            )
        )
        affected = in_window.where(is_dead_letter & (event_time <= max_time))
        recoveries.upsert(
            _match_recoveries(affected, in_window.where(~is_dead_letter), within),
            batch.label,
        )

    failures = dead_letters.where(
        (F.col("stage_name") == "silver") & is_non_empty("msg_key")
    )
    combined_stream = failures.select("letter_id", "msg_key", "failed_at").unionByName(
        messages.select("msg_time", "msg_value"), allowMissingColumns=True
    )
    drain(combined_stream, lake.position("recoveries"), upsert_recoveries)
    return recoveries


def _extract_events(df: DataFrame) -> DataFrame:
    """Key dead letters by message key, and valid messages by their payload's control number."""
    decoded = decode_raw_values(df, fields=())
    return decoded.where(
        F.col("letter_id").isNotNull() | F.col("reason").isNull()
    ).select(
        "letter_id",
        F.coalesce("msg_key", KEY).alias(KEY),
        F.coalesce("failed_at", "msg_time").alias("event_time"),
    )


def _match_recoveries(
    dead_letters: DataFrame, notice_events: DataFrame, within: timedelta
) -> DataFrame:
    event_micros = F.unix_micros("event_time").alias("micros")
    with_next_event = join_next_event(
        dead_letters.select("*", event_micros),
        notice_events.select(KEY, event_micros),
        [KEY],
        "micros",
    )
    next_event_time = F.timestamp_micros("next_event.micros")
    return with_next_event.select(
        "letter_id",
        F.col(KEY).alias("msg_key"),
        F.col("event_time").alias("failed_at"),
        F.when(
            next_event_time <= add_elapsed_time("event_time", within), next_event_time
        ).alias("recovered_at"),
    )
