"""Integration tests for multiple jobs sharing one lake. Malformed messages are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tenderlake.lake import BRONZE, SILVER, Lake
from tenderlake.operators.gold import BY_MONTH, BY_SECTOR, BY_STATE, BY_STATUS, TARGETS
from tenderlake.operators.notices import get_current_notices
from tenderlake.plans.backfill import backfill
from tenderlake.plans.daily import catch_up, run_day
from tenderlake.plans.gold import run_gold, store_history, read_stored_cells
from tenderlake.plans.parked import replay_parked_gold, replay_parked_silver
from tenderlake.plans.rollout import roll_out_rules
from tenderlake.plans.silver import Feed, load_landed_records, run_silver
from tenderlake.schemas import KEY, RUN_REQUEST, SECTOR_RULE
from tenderlake.sinks.topics import BatchLimit
from tenderlake.sources.layouts import FLAT_LAYOUT, Layout
from tenderlake.streaming.stages import DeadLetterConfig
from tests.building import (
    Outage,
    at_hour,
    fail,
    files_under,
    make_df,
    message,
    messages,
    page,
    pages,
    make_raw_record,
    record,
    records,
    rows_of,
)


def counts(lake: Lake, target, *dimensions: str) -> list[tuple]:
    return rows_of(lake.gold(target).read(), *dimensions, "total_contratacoes")


def run_silver_and_gold(lake: Lake, *rows: dict, targets=TARGETS) -> None:
    """Process raw messages through Silver and Gold for the period 10 May 2026."""
    lake.raw_topic.append(messages(lake.spark, *rows))
    run_silver(lake)
    run_gold(lake, ano=2026, mes=5, dia=10, targets=targets)


def test_gold_run_increments_history_and_backfill_counts(spark, lake):
    store_history(
        lake,
        get_current_notices(records(spark, record(1, "old", published="2026-05-02"))),
    )
    landed_df = records(spark, record(2, "a"), record(3, "b"), record(4, "c", uf="BA"))
    backfill(lake, landed_df, 2026, 5, 10)
    run_silver_and_gold(lake, message(1, make_raw_record("new")))
    assert counts(lake, BY_STATE, "periodo_inicio", "uf") == [
        ("20260502", "SP", 1),
        ("20260510", "BA", 1),
        ("20260510", "SP", 3),
    ]
    assert counts(lake, BY_MONTH, "uf") == [("BA", 1), ("SP", 4)]


def test_batch_does_not_read_or_rewrite_unaffected_partitions(spark, lake):
    days = [f"2025-{month:02}-{day:02}" for month in (1, 2) for day in range(1, 21)]
    old_records = [
        record(n, f"{n}/2025", published=day, ano_compra=2025)
        for n, day in enumerate(days)
    ]
    targets = [BY_STATE, BY_MONTH]
    for _ in range(2):
        load_landed_records(lake, records(spark, *old_records, record(50, "1/2026")))
        store_history(lake, lake.silver.read(), targets)
    for table in (
        lake.silver,
        lake.period_facts,
        lake.monthly_facts,
        lake.monthly_shares,
    ):
        table.compact()

    def list_2025_files() -> set[Path]:
        return {file for file in files_under(lake.root) if "=2025" in file.parent.name}

    # Corrupt the 2025 partitions so that any attempt to read them fails.
    corrupted_files = list_2025_files()
    assert len({file.parent.name for file in corrupted_files}) == 41
    for file in corrupted_files:
        file.write_bytes(b"spoiled on purpose")
    run_silver_and_gold(lake, message(1, make_raw_record("2/2026")), targets=targets)
    lake.period_facts.compact()

    assert list_2025_files() == corrupted_files
    assert counts(lake, BY_STATE, "periodo_inicio")[-2:] == [
        ("20250220", 1),
        ("20260510", 2),
    ]
    assert counts(lake, BY_MONTH, "ano", "mes") == [
        (2025, 1, 20),
        (2025, 2, 20),
        (2026, 5, 2),
    ]
    assert (
        lake.silver.lookup(make_df(spark, f"{KEY} string", [("2/2026",)])).count() == 1
    )


def test_run_chain_counts_notice_once_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path), batch_limit=BatchLimit(bytes=1))
    requests_df = make_df(
        spark, RUN_REQUEST, [(run, at_hour(0), 2026, 1, run) for run in (1, 2, 3)]
    )
    landed_pages = [page(1, [make_raw_record("a", "from an earlier chain")])]
    catch_up(lake, requests_df, pages(spark, *landed_pages))

    landed_pages += [
        page(
            2, [make_raw_record("a", "superseded"), make_raw_record(123, "superseded")]
        )
    ]
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.transformed_topic, "publish", fail)
        catch_up(lake, requests_df, pages(spark, *landed_pages))
    landed_pages += [
        page(
            3, [make_raw_record("a", "last"), make_raw_record("123", "last")], run_id=2
        )
    ]
    catch_up(lake, requests_df, pages(spark, *landed_pages))

    assert len(lake.period_facts.labels()) > 2
    assert rows_of(
        read_stored_cells(lake, [BY_STATUS]), *BY_STATUS.keys[1:], "total_contratacoes"
    ) == [
        ("20260101", "SP", "from an earlier chain", 1),
        ("20260102", "SP", "last", 2),
    ]
    assert lake.bronze.count() == lake.silver.count() == 2
    assert counts(lake, BY_MONTH) == [(2,)]


def test_custom_layout_loads_to_gold_and_each_stage_reports_counts(spark, lake):
    layout = Layout(
        {KEY: "meta.long id", "uf": "place.state.code", "situacao_nome": "status"}
    )

    def make_custom_record(key: str, status: str, **extra_fields) -> dict:
        return dict(
            meta={"long id": key},
            place={"state": {"code": "AC"}},
            status=status,
            **extra_fields,
        )

    first_page = page(
        1, [make_custom_record("a", "open", n=number) for number in (1, 1.0, None)]
    )
    second_page = page(
        2,
        [
            make_custom_record("a", "shut"),
            make_custom_record("b", "open"),
            make_raw_record("in the usual layout"),
        ],
    )
    run_metrics = [
        run_day(lake, pages(spark, *landed_pages), 2026, 5, 10, layout)
        for landed_pages in ([first_page], [first_page, second_page])
    ]
    tables = (BRONZE, SILVER, BY_STATE.name, BY_STATUS.name)
    assert [[metrics[table] for table in tables] for metrics in run_metrics] == [
        [(1, 1), (1, 0), (1, 0), (1, 0)],
        [(1, 1), (1, 1), (0, 1), (1, 0)],
    ]
    assert counts(lake, BY_STATE, "uf") == [("AC", 2)]
    with pytest.raises(ValueError):
        Layout({"uf": "state"})


def test_each_feed_has_its_own_checkpoint_and_precedence(spark, lake):
    flat_topic = lake.topic("flat")
    lake.raw_topic.append(messages(spark, message(1, make_raw_record("a"), hours=0)))
    flat_topic.append(
        messages(
            spark, message(9, {KEY: "a"}, hours=0, partition=9), message(10, "{cut")
        )
    )
    for _ in range(2):
        run_silver(lake, feed=Feed("nested", precedence=1))
        run_silver(lake, flat_topic.stream(), Feed("flat", FLAT_LAYOUT))
    assert rows_of(lake.silver.read(), "uf") == [("SP",)]
    assert rows_of(lake.quarantined_messages.read(), "source", "msg_value") == [
        ("flat", "{cut")
    ]


def test_restart_resumes_from_failed_batch(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path), batch_limit=BatchLimit(bytes=1))
    for offset, key in enumerate("abca"):
        lake.raw_topic.append(
            messages(
                spark, message(offset, make_raw_record(key, str(offset)))
            ).coalesce(1)
        )
    original_upsert = lake.silver.upsert

    def fail_third_batch(df, label: str) -> None:
        return fail() if label.endswith("-2") else original_upsert(df, label)

    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.silver, "upsert", fail_third_batch)
        run_silver(lake)
    assert rows_of(lake.dead_letters.read(), "msg_value") == [
        (json.dumps(make_raw_record("c", "2")),)
    ]

    assert run_silver(lake)[SILVER] == (1, 1)
    assert rows_of(lake.silver.read(), KEY, "situacao_nome") == [
        ("a", "3"),
        ("b", "1"),
        ("c", "2"),
    ]
    assert lake.transformed_topic.read().count() == 4


def test_dead_lettered_batch_blocks_stage_until_skipped(spark, lake, monkeypatch):
    dlq_config = DeadLetterConfig(lake.topic("parked"))
    batch = [
        message(5, make_raw_record("a")),
        message(6, make_raw_record("b")),
        message(7, "{cut"),
    ]
    lake.raw_topic.append(messages(spark, *batch))
    with monkeypatch.context() as patch:
        patch.setattr(lake.silver, "upsert", fail)
        for _ in range(2):
            with pytest.raises(Outage):
                run_silver(lake, parking=dlq_config)
    lake.raw_topic.append(
        messages(
            spark,
            message(8, make_raw_record("a", "newer")),
            message(9, make_raw_record("b"), 0),
        )
    )
    run_silver(lake, parking=replace(dlq_config, move_on=True))

    snapshots = []
    for _ in range(2):
        replayed_df = replay_parked_silver(lake, dlq_config.topic)
        assert rows_of(replayed_df, "msg_offset", "letter_key", "outcome") == [
            (5, "a", "superseded"),
            (6, "b", "recovered"),
            (7, "", "invalid"),
        ]
        snapshots.append(
            rows_of(lake.silver.read(), KEY, "version.seen_at", "data_coleta")
        )
    assert snapshots[0] == snapshots[1] and [row[1] for row in snapshots[0]] == [
        at_hour(8),
        at_hour(6),
    ]
    assert lake.quarantined_parked.count() == 1 and lake.dead_letters.read().isEmpty()


def test_replayed_gold_messages_count_in_original_batch_period(
    spark, lake, monkeypatch
):
    dlq_config = DeadLetterConfig(lake.topic("parked"), move_on=True)
    lake.transformed_topic.append(messages(spark, message(1, {KEY: "a"})))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.quarantined_messages, "append", fail)
        run_gold(lake, ano=2026, mes=1, dia=2, parking=dlq_config)
    run_gold(lake, parking=dlq_config)
    assert read_stored_cells(lake).isEmpty()
    for _ in range(2):
        replay_parked_gold(lake, dlq_config.topic)
        assert counts(lake, BY_STATE, "periodo_fim") == [("20260102", 1)]
        assert counts(lake, BY_MONTH) == [(1,)]


def test_rule_rollout_applies_to_stored_pending_and_future_notices(
    spark, lake, monkeypatch
):
    rules_df = make_df(spark, SECTOR_RULE, [(1, "new", 1, "Copa", "café", "word")])
    run_silver_and_gold(
        lake, message(1, make_raw_record("counted")), targets=[BY_SECTOR]
    )
    lake.raw_topic.append(messages(spark, message(2, make_raw_record("pending"))))
    run_silver(lake)
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake, "gold", fail)
        roll_out_rules(lake, rules_df, "new")
    for _ in range(2):
        cells_df = roll_out_rules(lake, rules_df, "new")
        assert rows_of(cells_df, "ramo_mei", "total_contratacoes") == [
            ("Compras", 0),
            ("Copa", 1),
        ]

    run_silver_and_gold(lake, message(3, make_raw_record("later")), targets=[BY_SECTOR])
    assert counts(lake, BY_SECTOR, "ramo_mei") == [("Compras", 0), ("Copa", 3)]
    assert rows_of(lake.silver.read(), "ramo_mei") == [("Copa",)] * 3
    assert lake.transformed_topic.read().where("is_reclassified").count() == 2
