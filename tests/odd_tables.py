"""Random input tables sampled from small sets of edge cases to force ties and key collisions.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tenderlake.schemas import AGENCY, KEY, VALUE
from tests.building import at_hour, message, page, make_raw_record, record, write_tables

_KEYS = [None, "", *["hot"] * 25, *[f"k{number}" for number in range(50)], "K1", "k1 "]
_STATUSES = [
    None,
    "",
    "Divulgada",
    "Divulgada",
    "Divulgada",
    "Revogada",
    "Anulada",
    "anulada",
]
_STATES = [None, "", "SP", "SP", "SP", "SP", "sp", "BA"]
_MUNICIPALITIES = [None, "", "Exemplo", "Exemplo", "Exemplo", " EXEMPLO"]
_AGENCIES = [None, "", "11", "11", "11", "1.1", "22", "00000000000033"]
_TEXTS = [
    None,
    " ",
    "Cobrança",
    "locação de tendas",
    " LOCAÇÃO de tendas ",
    "ti e compra de item",
]
_VALUES = [
    None,
    "0",
    "-0.125",
    "0.005",
    "1",
    "9000",
    "17600",
    " 17600.01 ",
    "8.6e3",
    "1,5",
    "9e8",
]
_HOUR_OFFSETS = [
    -24 * days + hour for days in (130, 71, 70, 40, 9, 7, 0, -1) for hour in (-1, 0, 12)
]
_DAYS = [
    date(2026, 5, 10) - timedelta(days) for days in (0, 0, 1, 29, 30, 60, 61, 129, 130)
]
_PUBLICATION_TIMESTAMPS = [
    None,
    "2026-02-30",
    *[f"{day}T23:00:00-03:00" for day in _DAYS],
]
_MISSING_FIELD_OVERRIDES = [
    *[{}] * 8,
    {"orgao_entidade": None},
    {"modalidade_id": None, "ano_compra": 26},
]


def write_edge_case_tables(directory: Path, seed: int) -> str:
    """Write tables where a third of the rows share one key and any optional field may be null."""
    choice = random.Random(seed).choice

    def random_raw_record() -> dict:
        value = choice([choice(_VALUES), 250.5, 80000, {}])
        document = make_raw_record(
            choice(_KEYS), choice(_STATUSES), choice(_STATES), value, choice(_AGENCIES)
        )
        document |= {
            "dataPublicacao": choice(_PUBLICATION_TIMESTAMPS),
            "objetoCompra": choice(_TEXTS),
        }
        document |= {
            choice(["observacao", "anoCompra", "orgaoEntidade"]): choice(
                [None, "25", [1]]
            )
        }
        del document[choice(list(document))]
        return document

    def random_flat_record() -> dict:
        return {
            KEY: choice(_KEYS),
            AGENCY: choice(_AGENCIES),
            VALUE: choice([float("nan"), 0.005, 500000, "7"]),
            "uf": choice(_STATES),
            "ano_compra": choice([2026.0, 2026, float("nan")]),
            "data_publicacao": choice(_PUBLICATION_TIMESTAMPS),
            "ramo_mei": choice([None, "TI"]),
        }

    def random_payload(record_factory) -> str | None:
        text = json.dumps(record_factory())
        return choice([*[text] * 25, None, "", text[:-3], f"[{text}]", "42"])

    def random_messages(record_factory) -> list[dict]:
        offsets = range(0, 900, 3)
        originals = [
            message(
                offset,
                random_payload(record_factory),
                choice(_HOUR_OFFSETS),
                choice([0, 0, 7]),
            )
            for offset in offsets
        ]
        return originals + [
            choice(originals) | {"msg_offset": 1000 + i} for i in range(40)
        ]

    def random_page(fetch_id: int) -> dict:
        items = [
            choice([random_raw_record(), random_raw_record(), None])
            for _ in range(choice([0, 2, 6]))
        ]
        body = {
            "data": items,
            "totalPaginas": choice([0, 1, 4, "2"]),
            "totalRegistros": choice([0, 6]),
        }
        return page(
            fetch_id,
            choice([body, body, body, {}, {"data": None}, "<html>", None]),
            run_id=choice(range(16)),
            pagina=choice([1, 1, 2, 5]),
            fetched_at=at_hour(choice(_HOUR_OFFSETS[-3:])),
            http_status=choice([200, 200, 200, 200, 200, 204, 404, 503, None]),
        )

    landed_records = [
        record(
            record_id,
            choice(_KEYS + [f"single{record_id}"] * 40),
            *map(choice, (_HOUR_OFFSETS, _STATUSES, _STATES, _VALUES)),
            agency=choice(_AGENCIES),
            name=choice([None, "", "Câmara", " câmara ", f"Fundo {record_id}"]),
            town=choice(_MUNICIPALITIES),
            text=choice(_TEXTS),
            published=choice(_PUBLICATION_TIMESTAMPS),
            **choice(_MISSING_FIELD_OVERRIDES),
        )
        for record_id in range(1200)
    ]
    return write_tables(
        directory,
        raw_notices=landed_records + [choice(landed_records) for _ in range(100)],
        api_pages=[random_page(fetch_id) for fetch_id in range(90)],
        run_requests=[
            (
                run_id,
                at_hour(choice(_HOUR_OFFSETS)),
                choice([None, 2026, 2026, 1]),
                5,
                choice([9, 10]),
                choice(_STATES),
            )
            for run_id in range(14)
        ],
        bronze_docs=[
            (key, random_payload(random_raw_record) or "")
            for key in ["", "hot", *_KEYS[-30:]]
        ],
        raw_messages=random_messages(random_raw_record),
        transformed_messages=random_messages(random_flat_record),
        dead_letters=[
            (
                letter_id,
                choice(["silver", "silver", "gold"]),
                choice([1, 2]),
                at_hour(choice(_HOUR_OFFSETS)),
            )
            + (
                choice([None, "", " down \n at x", "down"]),
                choice(_KEYS),
                random_payload(random_raw_record),
            )
            for letter_id in range(120)
        ],
        sector_reviews=[
            (
                review_id,
                choice(_KEYS[1:]),
                at_hour(choice(_HOUR_OFFSETS)),
                choice([None, "TI", "Outros"]),
            )
            for review_id in range(80)
        ],
        sector_rules=[
            (rule_id, choice(["estrito", "outro"]), choice([1, 2]), f"label {rule_id}")
            + (
                choice([None, "", "TI", "obra", "tenda"]),
                choice([None, "word", "word_start"]),
            )
            for rule_id in range(12)
        ],
        alert_subscriptions=[
            (
                subscription_id,
                choice(_STATES),
                choice(_MUNICIPALITIES),
                choice([None, None, "Outros", "ti"]),
            )
            + (
                choice([None, "", "TENDAS"]),
                choice([None, 250.5]),
                choice([None, 0.0, 80000.0]),
            )
            + (
                at_hour(choice(_HOUR_OFFSETS)),
                choice([None, at_hour(choice(_HOUR_OFFSETS))]),
            )
            for subscription_id in range(60)
        ],
    )
