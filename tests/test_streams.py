"""Test that streaming consumers match one uninterrupted run regardless of batching or restarts."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlake.operators.gold import BY_MONTH
from tenderlake.plans.gold import run_gold, read_stored_cells
from tenderlake.plans.silver import run_silver
from tenderlake.queries.statements import load_statements
from tenderlake.schemas import MESSAGE, NOTICE, SUBSCRIPTION
from tenderlake.sources.tables import read_table
from tenderlake.streaming.drain import drain
from tenderlake.streaming.intake import monitor_intake
from tenderlake.streaming.lateness import (
    BACKFILL_TOPIC,
    ON_TIME_TOPIC,
    route_late_messages,
)
from tenderlake.streaming.opportunities import ALERT, alert_subscribers
from tenderlake.streaming.recovery import watch_recoveries
from tenderlake.streaming.relay import relay_messages, drop_redeliveries
from tenderlake.streaming.status_changes import watch_status_changes
from tests.building import at_hour, make_df, message, messages, make_raw_record, rows_of
from tests.comparing import assert_same_result, run_sql


def silver(lake, data_dir):
    run_silver(lake)
    return lake.silver.read().select(*NOTICE.names)


def silver_to_gold(lake, data_dir):
    run_silver(lake)
    run_gold(lake, targets=[BY_MONTH])
    return BY_MONTH.pick(read_stored_cells(lake))


def gold(lake, data_dir):
    run_gold(lake, lake.raw_topic.stream(), 2026, 5, 10)
    return read_stored_cells(lake)


def intake(lake, data_dir):
    return monitor_intake(lake, lake.raw_topic.stream()).read()


def alerts(lake, data_dir):
    subscriptions_df = read_table(lake.spark, data_dir, "alert_subscriptions")
    table = alert_subscribers(lake, lake.raw_topic.stream(), subscriptions_df)
    return table.read().select(*ALERT.names)


def first_copies(lake, data_dir):
    return (
        drop_redeliveries(lake, lake.raw_topic.stream()).read().select(*MESSAGE.names)
    )


def status_changes(lake, data_dir):
    return watch_status_changes(lake, lake.raw_topic.stream()).read()


def routing(lake, data_dir):
    return route_late_messages(lake, lake.raw_topic.stream())


ORDER_INDEPENDENT_STREAMS = {
    "transform_silver": silver,
    "stream_silver_to_gold": silver_to_gold,
    "build_gold": gold,
    "stream_hourly_intake": intake,
    "stream_opportunity_alerts": alerts,
}
ORDER_DEPENDENT_STREAMS = {
    "stream_drop_redeliveries": first_copies,
    "stream_status_changes": status_changes,
    "stream_late_message_routing": routing,
}


def delete_last_checkpoint_commits(lake) -> None:
    """Simulate each consumer crashing between its last write and the checkpoint commit."""
    for commits_dir in Path(lake.root).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS | ORDER_DEPENDENT_STREAMS)
def test_incremental_batches_with_crash_match_single_run(
    spark, lake, small_tables, name
):
    consume = (ORDER_INDEPENDENT_STREAMS | ORDER_DEPENDENT_STREAMS)[name]
    sort_key = (
        F.hash("msg_offset")
        if name in ORDER_INDEPENDENT_STREAMS
        else F.col("msg_offset")
    )
    source_table = "transformed_messages" if consume is gold else "raw_messages"
    batched_df = read_table(spark, small_tables, source_table).withColumn(
        "third", F.ntile(3).over(Window.partitionBy("msg_partition").orderBy(sort_key))
    )
    for batch_number in (1, 2, 3):
        lake.raw_topic.append(batched_df.where(F.col("third") == batch_number))
        result_df = consume(lake, small_tables)
        if batch_number == 2:
            delete_last_checkpoint_commits(lake)
    assert_same_result(result_df, run_sql(load_statements()[name], small_tables))


def test_dead_letter_recovery_is_independent_of_stream_arrival_order(
    spark, lake, small_tables
):
    dead_letters_df = read_table(spark, small_tables, "dead_letters")
    messages_df = read_table(spark, small_tables, "raw_messages")
    batches = [
        (lake.dead_letters, dead_letters_df.where(F.hash("letter_id") < 0)),
        (lake.raw_topic, messages_df.where(F.month("msg_time") == 3)),
        (lake.raw_topic, messages_df.where(F.month("msg_time") != 3)),
        (lake.dead_letters, dead_letters_df.where(F.hash("letter_id") >= 0)),
    ]
    for log, batch_df in batches:
        log.append(batch_df)
        table = watch_recoveries(lake, lake.raw_topic.stream())
        delete_last_checkpoint_commits(lake)
    expected = run_sql(load_statements()["stream_dead_letter_recovery"], small_tables)
    assert_same_result(table.read(), expected)


def test_each_consumer_receives_every_message_once(spark, lake):
    def consume_offsets(consumer: str) -> list[tuple]:
        return rows_of(
            relay_messages(lake, lake.raw_topic.stream(), consumer), "msg_offset"
        )

    assert consume_offsets("early") == []
    lake.raw_topic.append(messages(spark, message(1, "x")))
    assert (consume_offsets("early"), consume_offsets("early")) == ([(1,)], [])
    lake.raw_topic.append(messages(spark, message(5, None)))
    assert (consume_offsets("early"), consume_offsets("late")) == ([(5,)], [(1,), (5,)])


def test_drain_respects_max_files_per_trigger(spark, lake):
    for offset in (1, 2):
        lake.raw_topic.append(messages(spark, message(offset, "x")).coalesce(1))
    stream_df = lake.raw_topic.stream(maxFilesPerTrigger=1)
    batch_sizes = []
    drain(
        stream_df,
        lake.position("bounded"),
        lambda batch: batch_sizes.append(batch.rows.count()),
    )
    assert batch_sizes == [1, 1]


def test_batch_labels_are_unique_across_checkpoints(spark, lake):
    lake.raw_topic.append(messages(spark, message(1, "x")))
    labels = set()
    for checkpoint in map(lake.position, ("old", "new")):
        drain(
            lake.raw_topic.stream(), checkpoint, lambda batch: labels.add(batch.label)
        )
    assert len(labels) == 2


def test_deduplication_drops_late_duplicates_and_keeps_late_unique_messages(
    spark, lake
):
    for batch in (
        [message(1, None, hours=0), message(2, "x", hours=9000)],
        [
            message(3, None, hours=0),
            message(4, None, hours=1),
            message(5, None, 0, partition=1),
        ],
    ):
        lake.raw_topic.append(messages(spark, *batch))
        result_df = first_copies(lake, None)
    assert rows_of(result_df, "msg_offset") == [(1,), (2,), (4,), (5,)]


def test_status_changes_ignore_stale_and_null_status_messages(spark, lake):
    for batch in (
        [
            message(1, make_raw_record("a"), hours=5),
            message(2, make_raw_record("a", "Anulada"), hours=4),
        ],
        [
            message(3, make_raw_record("a", "Revogada"), hours=4.5),
            message(4, make_raw_record("a", None), hours=9),
        ],
        [
            message(5, make_raw_record("a", "Suspensa"), hours=5),
            message(6, make_raw_record("a")),
        ],
    ):
        lake.raw_topic.append(messages(spark, *batch))
        result_df = status_changes(lake, None)
    assert rows_of(result_df, "msg_offset", "old_situacao", "new_situacao") == [
        (5, "Divulgada", "Suspensa"),
        (6, "Suspensa", "Divulgada"),
    ]


def test_subscription_alerts_on_first_match_in_active_period(spark, lake, either_path):
    input_messages = [
        message(hour, make_raw_record("a", value=None)) for hour in (1, 5, 9)
    ]
    lake.raw_topic.append(messages(spark, *input_messages))
    active_periods = [(0, 2), (0, 1), (2, 5), (2, 6), (5, 99), (9, 99), (10, 99)]
    location_filter = {"uf": "sp", "municipio_nome": "EXEMPLO"}
    subscriptions = [
        location_filter
        | {
            "subscription_id": i,
            "active_from": at_hour(start),
            "active_to": at_hour(end),
        }
        for i, (start, end) in enumerate(active_periods)
    ]
    table = alert_subscribers(
        lake, lake.raw_topic.stream(), make_df(spark, SUBSCRIPTION, subscriptions)
    )
    alert_rows = rows_of(table.read(), "subscription_id", "matched_at")
    assert alert_rows == [
        (0, at_hour(1)),
        (3, at_hour(5)),
        (4, at_hour(5)),
        (5, at_hour(9)),
    ]


def test_message_is_late_only_beyond_allowed_lateness_in_its_partition(spark, lake):
    late_message = message(3, "x", hours=5.999)
    for batch in (
        [message(1, "x", hours=30)],
        [message(2, "x", hours=6), late_message, message(4, "x", hours=0, partition=1)],
    ):
        lake.raw_topic.append(messages(spark, *batch))
        routing(lake, None)
    assert rows_of(lake.topic(ON_TIME_TOPIC).read(), "msg_offset") == [(1,), (2,), (4,)]
    assert rows_of(lake.topic(BACKFILL_TOPIC).read(), *late_message) == [
        tuple(late_message.values())
    ]


def test_watermark_propagates_across_sparse_and_negative_offsets(
    spark, lake, either_path
):
    hours_by_offset = {
        -20_001: 0,
        -5: 50,
        5: 20,
        10_000: 30,
        50_000: 25,
        50_001: 90,
        2**62: 60,
    }
    lake.raw_topic.append(
        messages(
            spark,
            *[
                message(offset, "x", hours_by_offset[offset])
                for offset in hours_by_offset
            ],
        )
    )
    routing(lake, None)
    assert rows_of(lake.topic(BACKFILL_TOPIC).read(), "msg_offset") == [
        (5,),
        (50_000,),
        (2**62,),
    ]
