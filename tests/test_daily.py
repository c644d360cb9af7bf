import pytest

from tenderlake.operators.gold import BY_STATUS
from tenderlake.plans.daily import catch_up
from tenderlake.plans.gold import read_stored_cells
from tenderlake.schemas import RUN_REQUEST
from tests.building import (
    Outage,
    at_hour,
    fail,
    files_under,
    make_df,
    page,
    pages,
    make_raw_record,
    rows_of,
)

GOLD_COLUMNS = ("periodo_inicio", "situacao_nome", "total_contratacoes")


def test_catch_up_resumes_after_failure_and_is_idempotent(spark, lake, monkeypatch):
    request_rows = [
        (1, at_hour(1)),
        (2, at_hour(2), 2026, 1, 5),
        (3, at_hour(3), 2026, 2, 31),
    ]
    requests_df = make_df(spark, RUN_REQUEST, request_rows)
    pages_df = pages(
        spark,
        page(
            1,
            [
                make_raw_record("a"),
                make_raw_record("b"),
                make_raw_record("b", "Suspensa"),
                make_raw_record(""),
            ],
        ),
        page(2, [make_raw_record("a", "Anulada")], run_id=2),
        page(3, [make_raw_record("rejected run")], run_id=3),
        page(4, [make_raw_record("unknown run")], run_id=9),
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.transformed_topic, "publish", fail)
        catch_up(lake, requests_df, pages_df)
    assert read_stored_cells(lake).isEmpty()

    catch_up(lake, requests_df, pages_df)
    assert rows_of(lake.gold(BY_STATUS).read(), *GOLD_COLUMNS) == [
        ("20260105", "Anulada", 1),
        ("20260510", "Suspensa", 1),
    ]
    assert lake.bronze.count() == lake.silver.count() == 2
    assert lake.raw_topic.read().count() == 4

    files_before = files_under(lake.root)
    catch_up(lake, requests_df, pages_df)
    assert files_under(lake.root) == files_before
