"""Boundary tests for report queries, using small inputs and hand-computed expected results.

All rows, including the malformed ones, are synthetic.
"""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from tenderlake.operators.notices import get_current_notices
from tenderlake.plans.export import export_pages
from tenderlake.queries.catalog import all_queries
from tenderlake.schemas import FLAT_NOTICE, KEY
from tenderlake.sources.pages import page_records
from tests.building import (
    at_hour,
    sort_rows,
    message,
    page,
    pages,
    make_raw_record,
    record,
    records,
    rows_of,
    write_tables,
)


class Example(NamedTuple):
    """A query's input `tables` and expected `rows`, with an optional projection and filter."""

    tables: dict[str, list]
    rows: list[tuple]
    columns: str = ""
    where: str = "true"


def day(offset: int) -> date:
    """Return the date `offset` days after 10 May 2026."""
    return date(2026, 5, 10) + timedelta(offset)


def make_notices(**overrides_by_key: dict) -> list[dict]:
    """Build one record per control number. A `day` override offsets the publication date."""
    return [
        record(i, key, **{"published": str(day(overrides.pop("day", 0)))} | overrides)
        for i, (key, overrides) in enumerate(overrides_by_key.items())
    ]


def make_envelope(item_count: int, total_pages, total_records: int) -> dict:
    return {
        "data": [make_raw_record("a")] * item_count,
        "totalPaginas": total_pages,
        "totalRegistros": total_records,
    }


APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))
LOW = "Ate R$17.600"
SECOND = "R$17.601 a R$80.000"
TAX_ID = "00000000000191"

EXAMPLES = {
    "fetch_failure_report": Example(
        {
            "api_pages": [
                page(1, None, http_status=None),
                page(2, "", http_status=500),
                page(3, []),
                page(4, "", http_status=503),
                page(5, "", http_status=499, pagina=2),
                page(6, "{}", run_id=2),
                page(7, "<html>", run_id=3),
                page(30, "", http_status=204, run_id=2),
            ]
        },
        [
            (day(0), "timeout", 1, 1, 1),
            (day(0), "server_error", 2, 1, 1),
            (day(0), "client_error", 1, 0, 1),
            (day(0), "bad_body", 2, 1, 2),
        ],
    ),
    "topic_partition_health": Example(
        {
            "raw_messages": [
                message(3, make_raw_record("a"), key="a"),
                message(4, make_raw_record("a"), key="None"),
                message(9, "{cut"),
            ],
            "transformed_messages": [message(0, {KEY: "a"}, partition=2)],
        },
        [("raw", 0, 3, 3, 9, 4, 1, 1), ("transformed", 2, 1, 0, 0, 0, 0, 1)],
    ),
    "collection_coverage": Example(
        {
            "run_requests": [
                (1, at_hour(0)),
                (2, at_hour(48), None, None, None, "sp"),
                (3, at_hour(72)),
            ],
            "api_pages": [
                page(1, make_envelope(1, 1, 1)),
                page(2, make_envelope(1, 1, 1), run_id=2),
                page(3, make_envelope(1, 2**32 + 1, 1), run_id=3),
            ],
        },
        [
            (day(0), 1, 1, False),
            (day(1), 0, 0, True),
            (day(2), 1, 0, True),
            (day(3), 1, 0, True),
        ],
    ),
    "page_completeness": Example(
        {
            "api_pages": [
                page(run_id, make_envelope(1, total_pages, 1), run_id=run_id)
                for run_id, total_pages in enumerate(
                    [1, "7", 2.5, 2**31, 10**25, 10**50]
                )
            ]
        },
        [(run_id, 1, True) for run_id in (0, 1, 2)]
        + [(run_id, 2**31 - 1, False) for run_id in (3, 4, 5)],
        "run_id total_paginas is_complete",
    ),
    "value_revisions": Example(
        {
            "raw_notices": [
                *[
                    record(i, "raised", value=value)
                    for i, value in enumerate(["17600", "17600.5", None])
                ],
                *[
                    record(5 + i, "restored", value=value)
                    for i, value in enumerate(["1", "2", "1.0"])
                ],
            ]
        },
        [("raised", 17600.0, 17600.5, LOW, SECOND)],
    ),
    "cancellation_curve": Example(
        {
            "raw_notices": [
                *[record(i, key, 0) for i, key in enumerate("abc")],
                record(4, "a", 24, "Revogada"),
                record(5, "d", 24),
                record(6, "b", 72, "Anulada"),
            ]
        },
        [("Compras", 1, 4, 1, 0.75), ("Compras", 3, 2, 1, 0.375)],
    ),
    "search_notices": Example(
        {
            "raw_notices": [
                *make_notices(
                    before={"published": "2025-12-31T23:59:59"},
                    first={"published": "2026-01-01"},
                    last={"published": "2026-03-31 à tarde"},
                    after={"published": "2026-04-01"},
                    unreal={"published": "2026-02-30"},
                    lower={"published": "2026-02-01", "uf": "sp"},
                    auction={"published": "2026-02-01", "modalidade_id": 6},
                    moved={"published": "2026-02-01"},
                ),
                record(20, "moved", published="2026-02-01", uf="BA"),
            ]
        },
        [("first",), ("last",)],
        KEY,
    ),
    "export_search_pages": Example(
        {
            "raw_notices": [
                *[record(i, f"n{i:02}") for i in range(50)],
                record(50, "undated", published=None),
                record(51, "auction", modalidade_id=6),
            ]
        },
        [("undated", 1, 1, 2, 51), ("n48", 1, 50, 2, 51), ("n49", 2, 1, 2, 51)],
        where="item_position in (1, 50)",
    ),
    "collect_requested_days": Example(
        {
            "raw_notices": [
                *[record(i, f"n{i}") for i in range(50)],
                record(50, "stateless", uf=None),
                record(51, "auction", modalidade_id=6),
            ],
            "run_requests": [
                (1, at_hour(0)),
                (2, at_hour(99), 2026, 5, 10, "sp"),
                (3, at_hour(24)),
                (4, at_hour(0), 1999),
            ],
        },
        [
            (1, "20260510", None, 51, 2),
            (2, "20260510", "SP", 50, 1),
            (3, "20260511", None, 0, 0),
        ],
    ),
    "late_arrivals": Example(
        {
            "raw_notices": [
                record(1, "changed", 23.99),
                record(2, "changed", 24, "Anulada"),
                record(3, "late", 24),
                record(4, "later", 72),
                record(5, "early", 0, published="2026-05-12"),
            ]
        },
        [(day(0), 3, 2, 3, 1, True), (day(2), 1, 0, 0, 0, False)],
    ),
    "upsert_new_rows": Example(
        {
            "raw_messages": [
                message(1, make_raw_record("A", "Anulada"), hours=5),
                message(2, make_raw_record("A")),
                message(3, make_raw_record("a")),
            ],
            "bronze_docs": [("a", "{cut")],
        },
        [("A", "Anulada", at_hour(2))],
        f"{KEY} situacao_nome first_seen",
    ),
    "upsert_changed_rows": Example(
        {
            "raw_messages": [
                message(1, make_raw_record("same", value="1e2", observacao="x")),
                message(2, make_raw_record("changed", None, value=5)),
                message(3, make_raw_record("new")),
            ],
            "bronze_docs": [
                (key, json.dumps(make_raw_record(key))) for key in ("same", "changed")
            ],
        },
        [
            (
                "changed",
                "situacao_nome,valor_total_estimado",
                "Divulgada",
                None,
                100.0,
                5.0,
            )
        ],
    ),
    "upsert_outcomes": Example(
        {
            "raw_notices": [
                *[record(1, "a")] * 2,
                record(2, "a", value="1e2"),
                record(3, ""),
                record(24, "a", status=None),
                record(25, "a"),
                record(26, "b"),
            ]
        },
        [(day(0), 1, 0, 2, 1), (day(1), 1, 2, 0, 2)],
    ),
    "key_violations": Example(
        {
            "raw_notices": [
                *[record(1, "a")] * 2,
                record(2, "a"),
                record(3, None, orgao_entidade=None),
                record(4, None, agency=None, name=None),
                record(5, ""),
            ]
        },
        [
            ("a", 3, 2, 1, at_hour(1), at_hour(2)),
            (None, 2, 2, 2, at_hour(3), at_hour(4)),
        ],
    ),
    "layer_counts": Example(
        {
            "raw_notices": [
                record(1, "a"),
                record(1, "a"),
                record(2, "A"),
                record(3, ""),
            ],
            "raw_messages": [
                message(1, make_raw_record("a")),
                message(2, "x", key="None"),
            ],
        },
        [("raw_notices", 4, 1, 2), ("raw_messages", 2, 1, 1)]
        + [
            (name, 0, 0, 0)
            for name in ("bronze_docs", "transformed_messages", "dead_letters")
        ],
    ),
    "reconcile_layers": Example(
        {
            "api_pages": [
                page(
                    1,
                    [
                        make_raw_record("all"),
                        make_raw_record("paged"),
                        make_raw_record("paged"),
                        make_raw_record(7),
                    ],
                )
            ],
            "bronze_docs": [("all", "{}"), ("stored", "{}")],
            "raw_messages": [
                message(1, make_raw_record("all")),
                message(2, make_raw_record("stored"), key="paged"),
            ],
        },
        [("paged", 2, False, 0, "bronze,topic"), ("stored", 0, True, 1, "pages")],
    ),
    "stale_gold_rows": Example(
        {
            "raw_notices": [
                record(1, "a", status=None, value="17601"),
                record(2, "a", value="17600"),
                record(3, "b", value="1"),
            ]
        },
        [
            ("gold_faixa_de_valor", SECOND, 1, 17601.0),
            ("gold_situacao", None, 1, 17601.0),
        ],
        "target faixa_valor total_contratacoes valor_total",
    ),
    "dead_letter_summary": Example(
        {
            "dead_letters": [
                (1, "silver", 1, at_hour(1), " Down \n at x", None, "v"),
                (2, "silver", 1, at_hour(2), "Down", None, "v"),
                (3, "silver", 1, at_hour(2), "Down", "k", "v"),
                (4, "silver", 2, at_hour(24), None, None, None),
            ]
        },
        [
            ("silver", day(0), "Down", 3, 1, 2, 2, at_hour(1), at_hour(2)),
            ("silver", day(1), None, 1, 1, 1, 1, at_hour(24), at_hour(24)),
        ],
    ),
    "notice_quality_report": Example(
        {
            "raw_notices": [
                *[record(1, "sound", agency=TAX_ID)] * 3,
                record(2, "", uf="sp", value="1,5", published="2025-12-31", text="  "),
                record(
                    3, "b", agency=f"{TAX_ID}\n", value=None, published="2026-02-30"
                ),
            ]
        },
        [(day(0), 3, 2, 1, 2, 1, 1, 1, 1, 1, 1)],
    ),
    "schema_drift": Example(
        {
            "raw_messages": [
                message(1, {"a": {"b": {"c": 1}}, "A": None}),
                message(2, {"a": [{"x": 1}], "A": None}),
                message(3, "[]"),
            ]
        },
        [
            (MAY, "A", "null", 2, 1.0, at_hour(1)),
            (MAY, "a", "object", 1, 0.5, at_hour(1)),
            (MAY, "a", "array", 1, 0.5, at_hour(2)),
            (MAY, "a.b", "object", 1, 0.5, at_hour(1)),
        ],
    ),
    "keyword_hit_audit": Example(
        {
            "raw_notices": make_notices(
                a={"text": "COBRANÇA de item"},
                b={"text": "sobra da obra e reforma"},
                c={"text": None},
            )
        },
        [
            ("obra", "Obras", 2, 1, 0, 1),
            ("item", "Compras", 1, 0, 1, 0),
            ("ti ", "TI", 0, 0, 0, 0),
        ],
        where="stem in ('obra', 'item', 'ti ')",
    ),
    "sector_rule_accuracy": Example(
        {
            "raw_notices": make_notices(
                a={}, b={}, c={"text": "software"}, unlabelled={}
            ),
            "sector_reviews": [
                (1, "a", at_hour(1), "TI"),
                (2, "a", at_hour(1), "Compras"),
                (3, "a", at_hour(2), None),
                *[(4 + i, key, at_hour(1), "TI") for i, key in enumerate("bcx")],
            ],
        },
        [
            ("Compras", "Compras", 1, 1.0, 0.5),
            ("TI", "Compras", 1, 0.5, 0.5),
            ("TI", "TI", 1, 0.5, 1.0),
        ],
    ),
    "reclassification_impact": Example(
        {
            "raw_notices": make_notices(
                a={"text": "Obra", "value": "0.005"}, b={"text": "cobrança"}
            ),
            "sector_rules": [
                (1, "estrito", 1, "Obras", "OBRA", "word"),
                (2, "other", 1, "TI", "cobrança", "word"),
            ],
        },
        [("SP", "Obras", "Obras", 1, 0.01), ("SP", "Obras", "Outros", 1, 100.0)],
    ),
    "unclassified_terms": Example(
        {
            "raw_notices": [
                record(i, f"n{i}", text=text)
                for i, text in enumerate(
                    ["TENDA tenda palco lona som"] * 4
                    + ["tenda palco som"]
                    + ["obra tenda palco"] * 5
                    + ["obra palco"]
                )
            ]
        },
        [("tenda", 10, 5, 0.5)],
    ),
    "gold_dashboard_cube": Example(
        {
            "raw_notices": make_notices(
                a={"uf": None}, b={"value": None}, c={"agency": None}
            )
        },
        [("", None, 3, 200.0, 1), ("uf", None, 1, 100.0, 1), ("uf", "SP", 2, 100.0, 1)],
        "grouped_by uf total_contratacoes valor_total orgaos_distintos",
        "grouped_by in ('', 'uf')",
    ),
    "monthly_trend": Example(
        {
            "raw_notices": [
                record(i, f"n{i}", published=published)
                for i, published in enumerate(
                    ["2025-12-31", "2026-01-01", "2026-01-31", "2026-04-01", None]
                )
            ]
        },
        [
            ("SP", "Compras", date(2025, 12, 1), 1, 100.0, 0, None, 100.0),
            ("SP", "Compras", date(2026, 1, 1), 2, 200.0, 1, 2.0, 200.0),
            ("SP", "Compras", APRIL, 1, 100.0, 0, None, 300.0),
        ],
    ),
    "rolling_state_activity": Example(
        {"raw_notices": make_notices(a={"agency": "22"}, b={"day": 29}, c={"day": 30})},
        [
            ("SP", day(0), 1, 100.0, 1),
            ("SP", day(29), 2, 200.0, 2),
            ("SP", day(30), 2, 200.0, 1),
        ],
    ),
    "top_agencies": Example(
        {
            "raw_notices": [
                *[record(i, f"n{i}", agency=str(i), value="5") for i in range(1, 12)],
                record(20, "large", agency="x", value="45"),
                record(21, "negative", agency="x", value="-45"),
                record(22, "anonymous", agency=None),
            ]
        },
        [(1, "x", 1, 45.0, 0.45), (3, "10", 1, 5.0, 0.05), (10, "7", 1, 5.0, 0.05)],
        "market_rank cnpj_orgao total_contratacoes valor_total market_share",
        "market_rank in (1, 3) or market_rank >= 10",
    ),
    "status_history": Example(
        {
            "raw_notices": [
                *[record(1, "a")] * 2,
                record(2, "a"),
                record(3, "a", 5, None),
                record(4, "a", 5),
            ]
        },
        [
            ("a", 1, "Divulgada", at_hour(1), at_hour(5), 2),
            ("a", 2, None, at_hour(5), at_hour(5), 1),
            ("a", 3, "Divulgada", at_hour(5), None, 1),
        ],
    ),
    "status_at_month_end": Example(
        {
            "raw_notices": [
                record(1, "a", -9 * 24 - 0.01),
                record(2, "a", -9 * 24, "Anulada", value="7"),
                record(3, None, 22 * 24),
            ]
        },
        [(APRIL, "SP", "Divulgada", 1, 100.0)]
        + [(month, "SP", "Anulada", 1, 7.0) for month in (MAY, JUNE)],
    ),
    "agency_identity_groups": Example(
        {
            "raw_notices": make_notices(
                a={"agency": "9", "name": "Câmara"},
                b={"agency": "1.0", "name": " CÂMARA "},
                c={"agency": "10", "name": "Fundo"},
                d={"agency": "2", "name": "Fundo"},
                e={"agency": "3", "name": "Fundo", "town": "Outra"},
                f={"agency": "4", "name": "Camara"},
                g={"agency": "none", "name": "Camara"},
            )
        },
        [("9", "10", 3), ("10", "10", 3), ("2", "10", 3), ("3", "3", 1), ("4", "4", 1)],
    ),
    "value_outliers": Example(
        {
            "raw_notices": [
                record(i, f"n{i}", value=value)
                for i, value in enumerate(["0", "1", "2", "2", "3", "200", "201"])
            ]
        },
        [("n6", "Compras", 8, 201.0, 6, 2.0, 100.5)],
    ),
    "split_purchases": Example(
        {
            "raw_notices": make_notices(
                at_limit={"value": "17600"},
                within={"value": "0.01", "day": 29},
                outside={"value": "17599.99", "day": 30},
                large={"value": "17600.01", "day": 30},
                elsewhere={"value": "5", "town": "Outra"},
            )
        },
        [("within", "11", "Exemplo", "Compras", day(29), 2, 17600.01)],
    ),
    "republished_notices": Example(
        {
            "raw_notices": make_notices(
                too_early={"status": "Revogada", "day": -61},
                cancelled={"status": "Anulada"},
                same_day={},
                second={"day": 60},
                first={"day": 60, "text": " AQUISIÇÃO DE CAFÉ ", "value": "7"},
            )
        },
        [("too_early", None, None, None), ("cancelled", "first", 60, 7.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the examples concurrently, since a single query leaves most cores idle."""

    def run_example(name: str, data_dir: str) -> list[tuple]:
        example = EXAMPLES[name]
        result_df = all_queries()[name](spark, data_dir).where(example.where)
        return rows_of(result_df, *example.columns.split())

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                run_example, name, write_tables(tmp_path_factory.mktemp(name), **tables)
            )
            for name, (tables, *_) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == sort_rows(EXAMPLES[name].rows)


def test_page_export_round_trip_preserves_notices(spark, tmp_path):
    notices_df = get_current_notices(
        records(spark, *make_notices(c={}, a={"uf": None}, b={"value": "0.5"}))
    )
    export_pages(notices_df, str(tmp_path / "pages"), page_size=2)
    bodies = sorted(
        row.value for row in spark.read.text(str(tmp_path / "pages")).collect()
    )
    pagination_fields = ("pagina", "totalPaginas", "totalRegistros")
    pagination_values = [
        [json.loads(body)[name] for name in pagination_fields] for body in bodies
    ]
    assert pagination_values == [[1, 2, 3], [2, 2, 3]]

    parsed_df = page_records(pages(spark, *map(page, (1, 2), bodies)))
    item_positions = rows_of(parsed_df, KEY, "fetch_id", "item_position")
    assert item_positions == [("a", 1, 1), ("b", 1, 2), ("c", 2, 1)]
    assert rows_of(parsed_df, *FLAT_NOTICE.names) == rows_of(
        notices_df, *FLAT_NOTICE.names
    )
