"""Tests for JSON decoding. All malformed and mistyped payloads are synthetic."""

import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tenderlake.schemas import (
    DOUBLE,
    FLAT_NOTICE,
    INT,
    KEY,
    LANDED_RECORD,
    NOTICE_FIELDS,
    VALUE,
    SchemaMismatch,
    require_schema,
)
from tenderlake.sources.json_files import read_record_files
from tenderlake.sources.messages import decode_raw, decode_transformed, status_updates
from tenderlake.sources.pages import explode_page_items
from tests.building import (
    at_hour,
    sort_rows,
    message,
    messages,
    page,
    pages,
    make_raw_record,
    records,
    rows_of,
)

VALID_PAYLOAD = '{"numeroControle": "a"}'
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "plain text",
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD[:-1],
    f"{VALID_PAYLOAD} x",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},null",
    f"{VALID_PAYLOAD}]",
    f'{VALID_PAYLOAD}],"more":[1',
    f'{VALID_PAYLOAD},null],"x":[1',
    f'{VALID_PAYLOAD},null],"frame_end":true}} junk',
    f"{VALID_PAYLOAD},{{}}]}} junk",
    f'{{}}],"framed":[{{}},{VALID_PAYLOAD}',
    "{'numeroControle': 'a'}",
    '{"numeroControle": "a",}',
    '{"numeroControle": "a", "anoCompra": NaN}',
    '{"numeroControle": "a", "anoCompra": 01}',
    '{"objetoCompra": [tru], "numeroControle": "a"}',
    '{"unknown": "\\q", "numeroControle": "a"}',
]
MISSING_KEY_PAYLOADS = [
    "{}",
    '{"NUMEROCONTROLE": "a"}',
    *[
        json.dumps({"numeroControle": key})
        for key in (None, "", 7, True, ["a"], {"a": 1})
    ],
    '{"numeroControle": "a", "numeroControle": null}',
]
VALID_PAYLOADS = [
    VALID_PAYLOAD,
    f" \n{VALID_PAYLOAD}\t",
    '{"numeroControle": 1, "numeroControle": " "}',
]


@pytest.mark.parametrize("fields", [(), FLAT_NOTICE.names])
def test_decode_raw_requires_single_object_with_string_key(spark, fields):
    cases = [(payload, "malformed") for payload in MALFORMED_PAYLOADS]
    cases += [(payload, "missing_key") for payload in MISSING_KEY_PAYLOADS] + [
        (payload, None) for payload in VALID_PAYLOADS
    ]
    messages_df = messages(
        spark, *[message(offset, payload) for offset, (payload, _) in enumerate(cases)]
    )
    assert rows_of(decode_raw(messages_df, fields), "msg_value", "reason") == sort_rows(
        cases
    )


def reference_parse_value(value, data_type):
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    if data_type == INT:
        is_integral = is_number and value == int(value)
        is_digit_string = isinstance(value, str) and re.fullmatch("[0-9]+", value)
        return (
            int(value)
            if (is_integral or is_digit_string) and -(2**31) <= int(value) < 2**31
            else None
        )
    if data_type == DOUBLE:
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r" *-?[0-9.]+(e[0-9]+)? *", value
        )
        return (
            float(value)
            if (is_number or is_numeric_string) and math.isfinite(float(value))
            else None
        )
    return str(value) if isinstance(value, str) or type(value) is int else None


def test_field_parsing_matches_reference_for_all_json_types(spark):
    values = [
        None,
        True,
        0,
        -5,
        2026,
        2026.0,
        2026.5,
        1e22,
        2**31,
        -(2**31),
        10**25,
        [],
        [1],
    ]
    values += [
        "",
        " 7 ",
        "007",
        "-5",
        "2026.0",
        "1e3",
        "1e999",
        "NaN",
        "true",
        'açaí 📌\n"',
        {},
    ]
    values += [{"cnpj": 1}, '{"cnpj": "1"}', "99999999999"]
    choose = random.Random(1).choice
    documents = []
    for _ in range(300):
        document = {
            field.json_path.split(".")[0]: choose(values) for field in NOTICE_FIELDS
        }
        document["unidadeOrgao"] = {
            "municipioNome": choose(values),
            "ufSigla": choose(values),
        }
        del document[choose(list(document))]
        documents.append(document)

    def get_expected_value(document, field):
        value = document
        for name in field.json_path.split("."):
            value = value.get(name) if isinstance(value, dict) else None
        return reference_parse_value(value, field.kind)

    decoded_df = decode_raw(messages(spark, *map(message, range(300), documents)))
    assert rows_of(decoded_df, "msg_offset", *FLAT_NOTICE.names) == [
        (offset, *[get_expected_value(document, field) for field in NOTICE_FIELDS])
        for offset, document in enumerate(documents)
    ]


def test_duplicate_json_keys_use_last_value_at_any_depth(spark):
    payload = '{"anoCompra": 1, "anoCompra": 2, "unidadeOrgao": {"ufSigla": "SP", "ufSigla": "BA"}}'
    assert rows_of(
        decode_raw(messages(spark, message(0, payload))), "ano_compra", "uf"
    ) == [(2, "BA")]


def test_unpaired_surrogates_are_replaced_without_corrupting_other_text(spark):
    text = '📌 \\ud800 \ud83d \udccc"' + "\n" * 50_000 + "\ud83d"
    record = make_raw_record(
        "a", objetoCompra=text, modalidadeNome={"\ud800": 1, "?": 2, "a": 3}
    )
    decoded_df = decode_raw(messages(spark, message(0, record)))
    assert rows_of(decoded_df, "reason", "modalidade_nome", "objeto_compra") == [
        (None, None, text.encode(errors="replace").decode())
    ]


def test_legacy_nans_become_nulls_and_float_years_become_integers(spark):
    legacy_record = {
        KEY: "a",
        "ano_compra": 2026.0,
        VALUE: math.nan,
        "uf": math.nan,
        "objeto_compra": "NaN",
    }
    legacy_record |= {"ramo_mei": "Antigo", "data_coleta": "2026-05-10 01:00:00.000000"}
    decoded_df = decode_transformed(messages(spark, message(0, legacy_record)))
    assert rows_of(decoded_df, "reason", *legacy_record) == [
        (None, "a", 2026, None, None, "NaN", "Antigo", at_hour(1))
    ]


def test_nan_is_the_only_accepted_non_finite_literal(spark):
    literals = [
        "NaN",
        "[NaN, NaN]",
        '"Infinity"',
        "Infinity",
        "-Infinity",
        "-INF",
        "-NaN",
        "NaNa",
    ]
    payloads = [
        f'{{"x": "\\" NaN", "{KEY}": "NaN", "y": {literal}}}' for literal in literals
    ]
    decoded_df = decode_transformed(
        messages(spark, *map(message, range(len(payloads)), payloads))
    )
    outcomes = [row[1:] for row in rows_of(decoded_df, "msg_offset", KEY, "reason")]
    assert outcomes == [("NaN", None)] * 3 + [(None, "malformed")] * 5


def test_status_updates_apply_explicit_nulls_and_ignore_missing_fields(spark):
    messages_df = messages(
        spark,
        message(0, make_raw_record("a")),
        message(1, {"numeroControle": "a", "situacaoCompraId": 4}),
        message(2, make_raw_record("b")),
        message(3, {"numeroControle": "b", "situacaoCompraNome": None}),
    )
    assert rows_of(status_updates(messages_df)) == [
        ("a", None, "Divulgada"),
        ("b", None, None),
    ]


def test_explode_page_items_reports_positions_and_rejection_reasons(spark):
    pages_df = pages(
        spark,
        page(
            1,
            [
                None,
                make_raw_record("a", anoCompra={}),
                json.dumps(make_raw_record("x")),
                make_raw_record(""),
                make_raw_record("b"),
            ],
        ),
        page(2, []),
        page(3, "", http_status=204),
        page(4, {"data": {"numeroControle": "x"}}),
        page(
            5, json.dumps({"data": [make_raw_record("x"), make_raw_record("y")]})[:-20]
        ),
        page(6, [make_raw_record("x")], http_status=500),
        page(7, None, http_status=None),
    )
    assert rows_of(
        explode_page_items(pages_df), "fetch_id", "item_position", KEY, "reason"
    ) == [
        (1, 1, None, "malformed"),
        (1, 2, "a", None),
        (1, 3, None, "malformed"),
        (1, 4, "", "missing_key"),
        (1, 5, "b", None),
        (4, None, None, "no_data"),
        (5, None, None, "malformed_page"),
        (6, None, None, "failed_fetch"),
        (7, None, None, "failed_fetch"),
    ]


def test_read_record_files_handles_objects_arrays_and_corrupt_lines(spark, tmp_path):
    corrupt_lines = [
        f"[{VALID_PAYLOAD}, 1]",
        f"[{VALID_PAYLOAD}, null]",
        f"[[{VALID_PAYLOAD}]]",
        "null",
        f"{VALID_PAYLOAD} x",
        "{",
    ]
    lines = [
        VALID_PAYLOAD,
        VALID_PAYLOAD,
        "{}",
        '[{"numeroControle": 7}, {}]',
        "[]",
        "",
        " \t",
        *corrupt_lines,
    ]
    (tmp_path / "records.json").write_text("\n".join(lines))
    expected = [("a", None), ("a", None), (None, None), ("7", None), (None, None)]
    assert rows_of(
        read_record_files(spark, str(tmp_path)), KEY, "corrupt_text"
    ) == sort_rows(expected + [(None, line) for line in corrupt_lines])


def test_whole_file_mode_reads_multiline_json_array(spark, tmp_path):
    (tmp_path / "batch.json").write_text(
        json.dumps([make_raw_record("a"), make_raw_record("b")], indent=2)
    )
    records_df = read_record_files(spark, str(tmp_path), whole_files=True)
    assert rows_of(records_df, KEY, "uf") == [("a", "SP"), ("b", "SP")]


def test_require_schema_reports_missing_fields_and_type_mismatches(spark):
    landed_df = records(spark).withColumn("extra", F.lit(1))
    require_schema(landed_df.schema, LANDED_RECORD)
    drifted_df = landed_df.withColumns(
        {
            "ano_compra": F.lit("x"),
            "unidade_orgao": F.col("unidade_orgao").dropFields("uf_sigla"),
        }
    )
    with pytest.raises(
        SchemaMismatch, match="uf_sigla .* absent; ano_compra should be int"
    ):
        require_schema(drifted_df.schema, LANDED_RECORD)
