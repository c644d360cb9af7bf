from datetime import date, datetime, timezone

import pytest

from tenderlake.operators.gold import BY_MONTH, BY_SECTOR, BY_STATE, BY_STATUS, TARGETS
from tenderlake.operators.notices import get_current_notices
from tenderlake.operators.periods import resolve_collection_day, resolve_windows
from tenderlake.plans.backfill import backfill, store_on_time_records
from tenderlake.plans.gold import (
    add_to_monthly_series,
    run_gold,
    store_period,
    read_stored_cells,
)
from tenderlake.schemas import AGENCY, KEY, RUN_REQUEST, VALUE
from tests.building import (
    Outage,
    at_hour,
    fail,
    files_under,
    make_df,
    message,
    messages,
    record,
    records,
    rows_of,
)

METRIC_COLUMNS = ("uf", "total_contratacoes", "valor_total", "orgaos_distintos")


def make_notice(
    key: str, uf: str | None = "SP", value: float = 100, agency: str = "11"
) -> dict:
    publication_fields = {"data_publicacao": "2026-05-10", "ano_compra": 2026}
    return {KEY: key, "uf": uf, VALUE: value, AGENCY: agency} | publication_fields


def load_and_run_gold(lake, day: int, *rows: dict, **options) -> None:
    lake.transformed_topic.append(messages(lake.spark, *rows))
    run_gold(lake, ano=2026, mes=5, dia=day, **options)


@pytest.mark.parametrize(
    ("zero_emptied", "emptied"), [(True, ("BA", 0, 0.0, 0)), (False, ("BA", 1, 7.0, 1))]
)
def test_correction_moves_notice_between_aggregate_cells(lake, zero_emptied, emptied):
    first_batch = [
        message(1, make_notice("a", None)),
        message(2, make_notice("b", "BA", 7)),
    ]
    second_batch = [
        message(3, make_notice("b", None, 8)),
        message(4, make_notice("a", "RJ"), hours=0),
    ]
    for batch in (first_batch, second_batch):
        load_and_run_gold(
            lake, 10, *batch, targets=[BY_STATE, BY_MONTH], zero_emptied=zero_emptied
        )
    for target in (BY_STATE, BY_MONTH):
        assert rows_of(lake.gold(target).read(), *METRIC_COLUMNS) == [
            (None, 2, 108.0, 1),
            emptied,
        ]


def test_periods_aggregate_independently_and_monthly_series_deduplicates_notices(lake):
    load_and_run_gold(
        lake,
        10,
        message(1, make_notice("a")),
        message(2, make_notice("b", agency="22")),
    )
    load_and_run_gold(lake, 11, message(3, make_notice("b", value=5)))
    assert rows_of(lake.gold(BY_STATE).read(), "periodo_fim", *METRIC_COLUMNS) == [
        ("20260510", "SP", 2, 200.0, 2),
        ("20260511", "SP", 1, 5.0, 1),
    ]
    assert rows_of(lake.gold(BY_MONTH).read(), *METRIC_COLUMNS) == [("SP", 2, 105.0, 1)]


def test_restart_completes_remaining_targets_with_original_period(lake, monkeypatch):
    original_gold = lake.gold
    healthy_targets = TARGETS[:2]
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(
            lake,
            "gold",
            lambda target: (
                original_gold(target) if target in healthy_targets else fail()
            ),
        )
        # The second message is deliberately truncated.
        load_and_run_gold(lake, 10, message(1, make_notice("a")), message(2, "{cut"))
    assert read_stored_cells(lake).count() == 2
    assert rows_of(lake.dead_letters.read(), "stage_name") == [("gold",), ("gold",)]

    run_gold(lake, ano=2026, mes=5, dia=11)
    assert rows_of(read_stored_cells(lake), "periodo_inicio", "total_contratacoes") == [
        (None, 1),
        *[("20260510", 1)] * 4,
    ]
    assert rows_of(lake.quarantined_messages.read(), "stage_name") == [("gold",)]
    assert all(lake.gold(target).read().first().data_atualizacao for target in TARGETS)

    files_before = files_under(lake.root)
    run_gold(lake)
    assert files_under(lake.root) == files_before


def test_store_period_supports_date_ranges_and_defaults_missing_totals_to_zero(
    spark, lake
):
    records_df = records(
        spark, record(1, "a", value="NaN"), record(2, "b", uf=None, value="-0.125")
    )
    store_period(
        lake, get_current_notices(records_df), date(2026, 5, 1), date(2026, 5, 31)
    )
    assert rows_of(BY_SECTOR.report(lake.gold(BY_SECTOR).read())) == [
        ("20260501", "20260531", None, "Compras", 1, -0.13, -0.13),
        ("20260501", "20260531", "SP", "Compras", 1, 0.0, 0.0),
    ]


def test_monthly_series_rewrites_only_affected_cells_and_is_idempotent(spark, lake):
    add_to_monthly_series(
        lake, records(spark, record(1, "a", uf="BA"), record(2, "b", uf="RJ"))
    )
    for affected_states in ([("BA",), ("SP",)], [("SP",)]):
        label = add_to_monthly_series(lake, records(spark, record(3, "a")))
        assert rows_of(lake.gold(BY_MONTH).written_by(label), "uf") == affected_states
        assert rows_of(lake.gold(BY_MONTH).read(), *METRIC_COLUMNS) == [
            ("BA", 0, 0.0, 0),
            ("RJ", 1, 100.0, 1),
            ("SP", 1, 100.0, 1),
        ]


def test_failed_monthly_refresh_completes_on_retry(spark, lake, monkeypatch):
    records_df = records(spark, record(1, "a"))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(lake.monthly_shares, "upsert", fail)
        add_to_monthly_series(lake, records_df)
    add_to_monthly_series(lake, records_df)
    assert rows_of(lake.gold(BY_MONTH).read(), *METRIC_COLUMNS) == [("SP", 1, 100.0, 1)]


def test_backfill_overwrites_one_day_and_is_idempotent(spark, lake):
    records_df = records(
        spark,
        record(1, "a"),
        record(2, "b", uf="BA"),
        record(3, "b", uf=None, hours=30),
        record(4, "late", hours=30),
        record(5, "next day", hours=30, published="2026-05-11"),
        record(6, "next day but late", hours=60, published="2026-05-11"),
    )
    store_on_time_records(lake, records_df)
    for expected_outcome in ("inserted", "overwritten"):
        result_df = backfill(lake, records_df, 2026, 5, 10)[BY_STATUS]
        assert rows_of(
            result_df, "periodo_inicio", "uf", "total_contratacoes", "outcome"
        ) == [
            ("20260510", None, 1, expected_outcome),
            ("20260510", "BA", 1, "stale"),
            ("20260510", "SP", 2, "overwritten"),
            ("20260511", "SP", 1, "other_day"),
        ]
    with pytest.raises(ValueError):
        backfill(lake, records_df, 2026, 2, 31)


def test_date_parameters_resolve_consistently_for_single_runs_and_logged_requests(
    spark,
):
    cases = {
        (2028, 2, 29): ("explicit", "20280229"),
        (2026, None, 3): ("today", "20260510"),
        (None, None, None): ("today", "20260510"),
        (2026, 2, 29): ("impossible_date", None),
        (2019, 1, 1): ("out_of_range", None),
        (None, 0, None): ("out_of_range", None),
    }
    requests_df = make_df(
        spark,
        RUN_REQUEST,
        [(run_id, at_hour(1), *date_parts) for run_id, date_parts in enumerate(cases)],
    )
    resolved = rows_of(
        resolve_windows(requests_df), "run_id", "verdict", "periodo_inicio"
    )
    assert [row[1:] for row in resolved] == list(cases.values())

    start_date = datetime.now(timezone.utc).date()
    for date_parts, (verdict, period) in cases.items():
        if period is None:
            with pytest.raises(ValueError):
                resolve_collection_day(*date_parts)
        elif verdict == "today":
            assert (
                start_date
                <= resolve_collection_day(*date_parts)
                <= datetime.now(timezone.utc).date()
            )
        else:
            assert resolve_collection_day(*date_parts) == date(*date_parts)
