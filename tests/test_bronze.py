"""Tests for the Bronze stage. The malformed pages and documents are synthetic."""

import json
from datetime import date

import pytest

from tenderlake.functions.json_values import json_type
from tenderlake.operators.documents import explode_document_fields
from tenderlake.plans.bronze import run_bronze
from tenderlake.schemas import DOCUMENT, KEY
from tenderlake.sources.messages import decode_raw
from tests.building import (
    Outage,
    fail,
    files_under,
    make_df,
    page,
    pages,
    make_raw_record,
    rows_of,
)


def read_bronze_documents(lake) -> dict:
    return {
        key: json.loads(doc) for key, doc in rows_of(lake.bronze.read(), KEY, "doc")
    }


def test_records_patch_documents_field_by_field_in_order(spark, lake):
    existing_doc = {
        "kept": [1, {"é": None}],
        "nulled": 1,
        "nested": {"x": 1, "y": 2},
        "a.b": 0.5,
    }
    seed_rows = [{KEY: "a", "doc": json.dumps(existing_doc)}, {KEY: "b", "doc": "[1]"}]
    lake.bronze.replace(make_df(spark, DOCUMENT, seed_rows))
    first = {
        "numeroControle": "a",
        "nulled": None,
        "nested": {"x": 3},
        "turn": 1,
        "Turn": 1,
    }
    second = {"numeroControle": "a", "turn": 2}
    third = {"numeroControle": "a", "turn": 3}

    run_bronze(
        lake,
        pages(spark, page(2, [second, third]), page(1, [first, make_raw_record("b")])),
    )

    assert read_bronze_documents(lake) == {
        "a": existing_doc | first | third,
        "b": make_raw_record("b"),
    }
    published = rows_of(
        lake.raw_topic.read(), "msg_time", "version.position", "msg_value"
    )
    assert [json.loads(row[2]) for row in published] == [
        first,
        make_raw_record("b"),
        second,
        third,
    ]


def test_preserves_json_types_in_documents_and_messages(spark, lake):
    fields = {"situacaoCompraId": "1.0", "huge": "1e999", "long": "9" * 50}
    fields["list"] = '[-0.00,"1.0 ,"]'
    fields_json = ",".join(f'"{name}": {value} ' for name, value in fields.items())
    run_bronze(
        lake,
        pages(
            spark, page(1, f'{{"data": [{{"numeroControle": "a", {fields_json}}}]}}')
        ),
    )
    assert rows_of(decode_raw(lake.raw_topic.read()), "situacao_id") == [(None,)]

    later_page = page(2, [{"numeroControle": "a"}, {"numeroControle": 1.0}])
    run_bronze(lake, pages(spark, later_page, page(3, '{"data": [01.0]}')))
    fields_df = explode_document_fields(lake.bronze.read())
    assert dict(rows_of(fields_df, "field_name", "field_json")) == fields | {
        "numeroControle": '"a"'
    }
    assert fields_df.where(json_type(fields_df.field_value) == "number").count() == 3
    reasons = rows_of(lake.quarantined_pages.read(), "reason")
    assert reasons == [("malformed_page",), ("missing_key",)]


def test_backfilling_an_older_day_only_adds_missing_fields(spark, lake):
    old = make_raw_record("a", "Divulgada", observacao="x")
    new = make_raw_record("a", "Anulada")
    pages_df = pages(
        spark, page(1, [old], day="20260509"), page(2, [new], day="20260510")
    )
    run_bronze(lake, pages_df, date(2026, 5, 10))
    assert read_bronze_documents(lake) == {"a": new}
    run_bronze(lake, pages_df, date(2026, 5, 9))
    assert read_bronze_documents(lake) == {"a": old | new}


def test_writes_only_to_quarantine_when_no_records_are_valid(spark, lake):
    run_bronze(lake, pages(spark, page(1, []), page(2, "<html>"), page(3, [{"x": 1}])))
    assert not files_under(f"{lake.root}/tables") and not files_under(
        f"{lake.root}/topics"
    )
    assert rows_of(lake.quarantined_pages.read()) == [
        (2, None, "<html>", "malformed_page"),
        (3, 1, '{"x":1}', "missing_key"),
    ]


def test_failed_run_resumes_without_duplicates_after_new_pages_land(
    spark, lake, monkeypatch
):
    first_page = page(1, [make_raw_record("a"), make_raw_record(None)])
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.raw_topic, "publish", fail)
        run_bronze(lake, pages(spark, first_page))

    pages_df = pages(spark, first_page, page(2, [make_raw_record("b")]))
    run_bronze(lake, pages_df)
    assert rows_of(lake.raw_topic.read(), "msg_key") == [("a",), ("b",)]
    assert lake.quarantined_pages.read().count() == 1

    files_before = files_under(lake.root)
    run_bronze(lake, pages_df)
    assert files_under(lake.root) == files_before
