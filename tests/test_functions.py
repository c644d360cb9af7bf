from datetime import date, datetime, timedelta, timezone
from itertools import permutations

from pyspark.sql import functions as F

from tenderlake.functions import dates, money
from tenderlake.functions.sectors import SECTOR_STEMS, classify_sector
from tenderlake.functions.text import escape_regex, words
from tenderlake.operators.notices import with_sector
from tests.building import make_df, sort_rows, rows_of

NAN = float("nan")


def assert_maps(spark, data_type: str, expression, cases: list[tuple]) -> None:
    """Assert that `expression` on column `x` maps each case's input to its expected output."""
    input_df = make_df(
        spark, f"place int, x {data_type}", enumerate(value for value, _ in cases)
    )
    results = rows_of(input_df.select("place", expression.alias("y")))
    assert [(value, actual) for (value, _), (_, actual) in zip(cases, results)] == cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_parses_only_plain_finite_numbers(spark):
    valid_cases = [
        ("12.5", 12.5),
        ("  -3 ", -3.0),
        ("+1.2E+04", 12000.0),
        ("7.", 7.0),
        (".5", 0.5),
    ]
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "12,50",
        "R$ 5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
    ]
    invalid_inputs += ["1 2", "5\n", "\t5", "１２", "1e", "--1"]
    cases = valid_cases + [(text, None) for text in invalid_inputs]
    assert_maps(spark, "string", money.parse_finite_number(F.col("x")), cases)


def test_band_bounds_are_inclusive_and_unrounded(spark):
    cases = [
        *[(value, "Sem valor informado") for value in (None, NAN)],
        *[(value, "Ate R$17.600") for value in (-1.0, 0.0, 17600.0)],
        *[(value, "R$17.601 a R$80.000") for value in (17600.0001, 80000.0)],
        *[(value, "R$80.001 a R$500.000") for value in (80000.01, 500000.0)],
        (500000.01, "Acima de R$500.000"),
    ]
    assert_maps(spark, "double", money.value_band(F.col("x")), cases)


def test_sums_are_exact_and_round_half_away_from_zero(spark):
    groups = {
        "half": ([2.675], 2.68),
        "negative half": ([-0.125], -0.13),
        "rounded once": ([0.004, 0.004], 0.01),
        "no drift": ([1e15, 0.01, -1e15], 0.01),
        "no values": ([None, None], 0.0),
        "just below half": ([0.0049999999999996], 0.0),
        "half less a trace": ([20000.005, -1e-20], 20000.0),
        "across magnitudes": ([1e16, -9999999999999998.0, 0.125], 2.13),
        "across the largest": ([1e28, -9e27, -1e27, 0.01], 0.01),
        **{
            f"order {order}": (order, 2e16)
            for order in permutations([1e33, 2e16, -1e33])
        },
        "too large for cents": ([3e37, 1.0], 3e37),
        "beyond decimals": ([1e300, 5.0], 1e300),
    }
    rows = [(name, value) for name, (values, _) in groups.items() for value in values]
    grouped = make_df(spark, "name string, x double", rows).groupBy("name")
    result = rows_of(
        grouped.agg(money.round_to_cents(money.sum_values("x")).alias("total"))
    )
    assert dict(result) == {name: total for name, (_, total) in groups.items()}


def test_assigns_first_sector_whose_stem_matches_a_substring(spark):
    cases = [
        *[
            (stem.upper(), sector)
            for sector, stems in SECTOR_STEMS.items()
            for stem in stems
        ],
        ("Reforma do sistema elétrico", "Obras"),
        ("AQUISIÇÃO DE MATERIAL DE LIMPEZA", "Serviços"),
        ("Cobrança bancária", "Obras"),
        ("polpa de buriti congelada", "TI"),
        ("x" * 20_000 + "\nsoftware", "TI"),
        *[(text, "Outros") for text in (None, "", "servico", "serviço", "TI", "ti x")],
    ]
    classified_df = with_sector(
        make_df(spark, "objeto_compra string, expected string", cases)
    )
    assert rows_of(classified_df, "objeto_compra", "ramo_mei") == sort_rows(cases)


def test_custom_stems_support_special_characters(spark):
    stems = {"Caixa d'água": ["d'água"], "Barra": ["a\\n%"], "Modelo": ["${x}"]}
    cases = [("caixa d'água", "Caixa d'água"), ("a\\n%", "Barra"), ("a\nb", "Outros")]
    cases += [("texto ${x}", "Modelo")]
    assert_maps(spark, "string", classify_sector("x", stems), cases)


def test_publication_date_requires_valid_iso_date_prefix(spark):
    valid_inputs = ["2024-02-29", "2024-02-29T23:59:59-03:00", "2024-02-29 lixo"]
    invalid_inputs = [
        None,
        "",
        "2026-02-29",
        "2026-5-1",
        "10/05/2026",
        " 2026-05-10",
        "2026",
        "0000-01-01",
    ]
    cases = [(text, date(2024, 2, 29)) for text in valid_inputs] + [
        (text, None) for text in invalid_inputs
    ]
    assert_maps(spark, "string", dates.parse_publication_date("x"), cases)


def test_parses_timestamps_as_utc(spark):
    cases = [
        ("2026-03-08 02:30:00", utc(2026, 3, 8, 2, 30)),
        ("2026-05-10 23:59:59.25", utc(2026, 5, 10, 23, 59, 59, 250_000)),
        *[
            (text, None)
            for text in ("2026-02-30 10:00:00", "2026-05-10T10:00:00", "2026-05-10")
        ],
        ("2026-05-10 24:00:00", None),
    ]
    assert_maps(spark, "string", dates.parse_utc(F.col("x")), cases)


def test_timestamp_functions_use_utc_across_session_dst_transitions(spark):
    dst_gap = utc(2026, 3, 8, 2, 30)
    after_midnight = utc(2026, 6, 1, 0, 59, 59, 120_000)
    cases = [
        (
            dates.format_utc("x"),
            "2026-03-08 02:30:00.000000",
            "2026-06-01 00:59:59.120000",
        ),
        (dates.utc_day("x"), date(2026, 3, 8), date(2026, 6, 1)),
        (dates.utc_month("x"), date(2026, 3, 1), date(2026, 6, 1)),
        (dates.utc_hour("x"), utc(2026, 3, 8, 2), utc(2026, 6, 1, 0)),
        (
            dates.add_elapsed_time("x", timedelta(1)),
            dst_gap + timedelta(1),
            after_midnight + timedelta(1),
        ),
    ]
    for expression, *expected in cases:
        assert_maps(
            spark,
            "timestamp",
            expression,
            list(zip((dst_gap, after_midnight), expected)),
        )


def test_words_tokenizes_on_non_letters(spark):
    cases = [
        (None, []),
        ("MEIO-fio 2026, Ação", ["meio", "ação"]),
        ("serviços", ["servic"]),
    ]
    assert_maps(spark, "string", words(F.col("x"), min_letters=4), cases)


def test_escape_regex_treats_metacharacters_as_literals(spark):
    term = r"c++ (\E.x"
    cases = [(f"a {term} b", True), (r"c++ (\Eyx", False)]
    assert_maps(spark, "string", F.col("x").rlike(escape_regex(term)), cases)
