"""Tests for the Silver jobs. Malformed messages and documents are synthetic."""

import json

import pytest

from tenderlake.lake import SILVER
from tenderlake.plans.dead_letters import replay_dead_letters, split_messages
from tenderlake.plans.silver import load_landed_records, rebuild_silver, run_silver
from tenderlake.reports.agencies import build_agency_profiles
from tenderlake.schemas import (
    DEAD_LETTER,
    DOCUMENT,
    KEY,
    STAMPED_NOTICE,
    SchemaMismatch,
)
from tenderlake.sources.messages import decode_transformed
from tests.building import (
    Outage,
    at_hour,
    fail,
    files_under,
    make_df,
    message,
    messages,
    make_raw_record,
    record,
    records,
    rows_of,
)


def load_and_run_silver(lake, *rows: dict) -> int:
    lake.raw_topic.append(messages(lake.spark, *rows))
    run_silver(lake)
    return lake.silver.count()


def read_silver_statuses(lake) -> dict:
    return dict(rows_of(lake.silver.read(), KEY, "situacao_nome"))


def test_latest_message_replaces_whole_row_regardless_of_batch_order(lake):
    assert (
        load_and_run_silver(
            lake,
            message(1, make_raw_record("a", "Anulada"), hours=9),
            message(2, make_raw_record("b")),
        )
        == 2
    )
    assert (
        load_and_run_silver(
            lake,
            message(3, make_raw_record("a"), hours=1),
            message(4, {"numeroControle": "b"}),
        )
        == 2
    )
    assert rows_of(lake.silver.read(), KEY, "situacao_nome", "uf", "ramo_mei") == [
        ("a", "Anulada", "SP", "Compras"),
        ("b", None, None, "Outros"),
    ]


def test_reports_accept_silver_table_as_current_notices(lake):
    renamed_agency_record = make_raw_record(
        "a", value=300, orgaoEntidade={"cnpj": "11", "razaoSocial": "Novo Nome"}
    )
    load_and_run_silver(
        lake,
        message(1, renamed_agency_record, hours=9),
        message(2, make_raw_record("b")),
    )
    profiles_df = build_agency_profiles(lake.silver.read())
    assert rows_of(profiles_df, "razao_social", "valor_mediano") == [
        ("Novo Nome", 200.0)
    ]


def test_published_messages_decode_to_stored_rows(lake):
    load_and_run_silver(
        lake,
        message(1, make_raw_record("a", objetoCompra='Obra "á"\n📌')),
        message(2, make_raw_record("b", value=None)),
    )
    stored_rows = rows_of(lake.silver.read(), *STAMPED_NOTICE.names)
    published_df = decode_transformed(lake.transformed_topic.read())
    assert rows_of(published_df, *STAMPED_NOTICE.names) == stored_rows
    assert rows_of(published_df, "msg_key") == [("a",), ("b",)]
    assert len({row[-1] for row in stored_rows} - {None}) == 1


def test_invalid_messages_are_quarantined_and_idle_run_writes_nothing(lake):
    load_and_run_silver(
        lake, message(1, "{cut"), message(2, "{}"), message(3, make_raw_record("a"))
    )
    assert rows_of(
        lake.quarantined_messages.read(), "msg_value", "stage_name", "reason"
    ) == [
        ("{cut", "silver", "malformed"),
        ("{}", "silver", "missing_key"),
    ]
    files_before = files_under(lake.root)
    assert dict(run_silver(lake)) == {SILVER: (0, 0)}
    assert files_under(lake.root) == files_before


def test_failed_batch_is_dead_lettered_once_and_replayed_once(lake, monkeypatch):
    load_and_run_silver(lake, message(1, make_raw_record("a")))
    lake.raw_topic.append(
        messages(
            lake.spark, message(2, make_raw_record("a", "Anulada")), message(3, "{cut")
        )
    )
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(Outage):
            patch.setattr(lake.transformed_topic, "publish", fail)
            run_silver(lake)
        assert read_silver_statuses(lake) == {"a": "Anulada"}

    load_and_run_silver(lake, message(4, make_raw_record("b")))
    assert rows_of(lake.transformed_topic.read(), "msg_key") == [("a",), ("a",), ("b",)]
    assert lake.quarantined_messages.read().count() == 1
    dead_letters_df = lake.dead_letters.read()
    assert rows_of(
        dead_letters_df, "stage_name", "batch_id", "error_text", "msg_value"
    ) == [
        (
            "silver",
            1,
            "Outage: down on purpose",
            json.dumps(make_raw_record("a", "Anulada")),
        ),
        ("silver", 1, "Outage: down on purpose", "{cut"),
    ]


def test_internal_dead_letter_replay_uses_message_time(lake, monkeypatch):
    load_and_run_silver(lake, message(1, make_raw_record("a", "Anulada"), hours=9))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.silver, "upsert", fail)
        load_and_run_silver(
            lake,
            message(2, make_raw_record("a"), hours=1),
            message(3, make_raw_record("b", "Suspensa"), hours=5),
            message(4, make_raw_record("b"), hours=2),
        )
    outcomes = rows_of(replay_dead_letters(lake), KEY, "outcome")
    assert outcomes == [("a", "superseded"), ("b", "inserted"), ("b", "superseded")]
    assert read_silver_statuses(lake) == {"a": "Anulada", "b": "Suspensa"}


def test_external_dead_letter_replay_uses_failure_time_and_is_idempotent(spark, lake):
    load_and_run_silver(
        lake, message(5, make_raw_record("a")), message(6, make_raw_record("b"))
    )
    payloads = [
        json.dumps(make_raw_record("a", "Anulada")),
        json.dumps(make_raw_record("b", "Anulada")),
        "{cut",
    ]
    dead_letters_df = make_df(
        spark,
        DEAD_LETTER,
        [
            {
                "letter_id": letter_id,
                "stage_name": "silver",
                "failed_at": at_hour(6),
                "msg_value": payload,
            }
            for letter_id, payload in enumerate(payloads)
        ],
    )
    for first_outcome in ("replaced", "superseded"):
        outcomes = rows_of(
            replay_dead_letters(lake, dead_letters_df), "letter_id", "outcome"
        )
        assert outcomes == [(0, first_outcome), (1, "superseded"), (2, "invalid")]
        assert read_silver_statuses(lake) == {"a": "Anulada", "b": "Divulgada"}
        assert rows_of(lake.quarantined_letters.read(), "msg_value") == [("{cut",)]
        assert lake.transformed_topic.read().count() == 3


def test_interrupted_replay_publishes_on_retry(spark, lake, monkeypatch):
    dead_letters_df = make_df(
        spark,
        DEAD_LETTER,
        [(1, "silver", 1, at_hour(1), None, "a", json.dumps(make_raw_record("a")))],
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.transformed_topic, "publish", fail)
        replay_dead_letters(lake, dead_letters_df)
    replay_dead_letters(lake, dead_letters_df)
    assert read_silver_statuses(lake) == {"a": "Divulgada"}
    assert rows_of(lake.transformed_topic.read(), "msg_key") == [("a",)]


def test_split_routes_each_message_unchanged_to_one_output(spark, lake):
    valid_message = message(1, make_raw_record("a"), key="None")
    invalid_message = message(2, "42", key="b")
    split_messages(
        lake, messages(spark, valid_message, invalid_message), lake.topic("accepted")
    )
    assert rows_of(lake.topic("accepted").read(), *valid_message) == [
        tuple(valid_message.values())
    ]
    assert rows_of(lake.quarantined_messages.read(), *invalid_message) == [
        tuple(invalid_message.values())
    ]


def test_load_deduplicates_by_time_then_id_and_quarantines_keyless_records(spark, lake):
    landed_df = records(
        spark,
        record(9, "a", hours=1),
        record(2, "a", hours=5),
        record(3, "a", hours=5, status=None),
        record(4, "A "),
        record(5, None),
        record(5, None),
        record(6, ""),
    )
    for _ in range(2):
        load_landed_records(lake, landed_df)
        assert read_silver_statuses(lake) == {"a": None, "A ": "Divulgada"}
        assert rows_of(lake.quarantined_records.read(), "record_id") == [(5,), (6,)]
    with pytest.raises(SchemaMismatch):
        load_landed_records(lake, landed_df.drop("objeto_compra"))


def test_rebuild_overwrites_silver_with_valid_bronze_documents(spark, lake):
    load_and_run_silver(lake, message(1, make_raw_record("gone")))
    bronze_docs = [
        ("a", json.dumps(make_raw_record("other number", "Suspensa"))),
        ("b", "{cut"),
        ("", "{}"),
    ]
    lake.bronze.replace(make_df(spark, DOCUMENT, bronze_docs))
    for _ in range(2):
        rebuild_silver(lake)
        assert read_silver_statuses(lake) == {"a": "Suspensa"}
        assert rows_of(lake.quarantined_documents.read(), KEY, "doc", "reason") == [
            ("", "{}", "missing_key"),
            ("b", "{cut", "malformed"),
        ]
