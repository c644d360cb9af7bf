"""Edge cases for every operator: nulls, duplicates, very long texts, extra columns, empty input."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tenderlake.llm.batches import SLICE_BYTES
from tenderlake.llm.decontamination import drop_contaminated, find_contamination
from tenderlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tenderlake.llm.packing import pack_documents
from tenderlake.llm.pii import find_pii, redact_pii
from tenderlake.llm.quality_classifier import drop_low_quality, score_quality
from tenderlake.llm.quality_rules import apply_quality_rules
from tenderlake.llm.secret_scan import find_secrets, redact_secrets
from tenderlake.llm.sharding import assign_shards
from tenderlake.llm.substring_dedup import remove_repeated_passages
from tenderlake.llm.url_filter import judge_urls, build_rule_table
from tests.building import make_df
from tests.llm.corpora import make_prose

ITEM = make_prose(20, seed=1)
TEXT = make_prose(60, seed=2)
# The email address and password are synthetic.
LONG_TEXT = f"{make_prose(400_000, seed=3)} {TEXT} {ITEM} ana@mail.example password=made-up-value"
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, TEXT),
    (4, TEXT),
    (None, TEXT),
    (4, "other"),
    (5, LONG_TEXT),
]

# Column names that collide with the operators' output or internal columns, or that need quoting.
EXTRA_COLUMNS = """
    score predicted spans matches contaminated class_id class_size shard slot host path rule verdict
    n_words kept reason removed id digest node key class count rank lot total copy first last labels
    length prefix words row item_id distance _salt a.b Größe
""".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    assert len(LONG_TEXT) > SLICE_BYTES
    rows = [
        (position, doc_id, text, None) for position, (doc_id, text) in enumerate(ROWS)
    ]
    docs = make_df(spark, "place int, doc_id bigint, text string, source string", rows)
    return docs.select("*", *[F.lit("theirs").alias(name) for name in EXTRA_COLUMNS])


@pytest.fixture(scope="module")
def operators(spark, randomness_model, pii_model, quality_network):
    benchmark = make_df(
        spark, "item_id bigint, text string", [(7, ITEM), (8, None), (None, "")]
    )
    rules = build_rule_table(spark, [("block", "example", "/")])
    return {
        "find_contamination": partial(find_contamination, benchmark=benchmark),
        "drop_contaminated": partial(drop_contaminated, benchmark=benchmark),
        "find_secrets": partial(find_secrets, model=randomness_model),
        "redact_secrets": partial(redact_secrets, model=randomness_model),
        "assign_shards": partial(assign_shards, shards=1),
        "near_duplicate_classes": near_duplicate_classes,
        "drop_near_duplicates": drop_near_duplicates,
        "find_pii": partial(find_pii, model=pii_model),
        "redact_pii": partial(redact_pii, model=pii_model),
        "judge_urls": partial(judge_urls, rules=rules, id_col="doc_id", url_col="text"),
        "score_quality": partial(score_quality, network=quality_network),
        "drop_low_quality": partial(
            drop_low_quality, network=quality_network, threshold=0
        ),
        "apply_quality_rules": apply_quality_rules,
        "remove_by_broadcast": remove_repeated_passages,
        "remove_in_shards": partial(remove_repeated_passages, broadcast_shards=0),
    }


def kinds(row: dict) -> list[str]:
    return [span["kind"] for span in row["spans"]]


def ending(row: dict) -> str | None:
    return row["text"] and row["text"][-30:]


TEXT_SUFFIXES = [text and text[-30:] for _, text in ROWS]
REMOVED = ("n_words removed", lambda row: row["n_removed"], [0] * 7 + [60])

# Per operator: the extra columns it overwrites, a row projection, and the expected projected rows.
EXPECTED = {
    "find_contamination": (
        "matches contaminated",
        lambda row: row["matches"],
        [[]] * 7 + [[{"distance": 0, "item_id": 7}]],
    ),
    "drop_contaminated": ("", ending, TEXT_SUFFIXES[:7]),
    "find_secrets": ("spans", kinds, [[]] * 7 + [["assign"]]),
    "redact_secrets": (
        "",
        ending,
        [*TEXT_SUFFIXES[:7], f"{ITEM} ana@mail.example <ASSIGN>"[-30:]],
    ),
    "assign_shards": (
        "shard slot",
        lambda row: (row["shard"], row["slot"] < 8),
        [(0, True)] * 8,
    ),
    "near_duplicate_classes": (
        "class_id class_size",
        lambda row: (row["class_id"], row["class_size"]),
        [(1, 3)] * 3 + [(4, 3)] * 3 + [(4, 1), (5, 1)],
    ),
    "drop_near_duplicates": (
        "",
        lambda row: (row["doc_id"], ending(row)),
        [(1, None), (4, TEXT_SUFFIXES[3]), (4, "other"), (5, TEXT_SUFFIXES[7])],
    ),
    "find_pii": ("spans", kinds, [[]] * 7 + [["email"]]),
    "redact_pii": ("", ending, [*TEXT_SUFFIXES[:7], "<EMAIL> password=made-up-value"]),
    "judge_urls": (
        "host path rule verdict",
        lambda row: (row["host"], row["path"], row["rule"], row["verdict"]),
        [("", "", None, "allow")] * 8,
    ),
    "score_quality": (
        "score predicted",
        lambda row: 0 <= row["score"] <= 1,
        [True] * 8,
    ),
    "drop_low_quality": ("", ending, TEXT_SUFFIXES),
    "apply_quality_rules": (
        "n_words kept reason",
        lambda row: (row["n_words"], row["kept"]),
        [(0, False)] * 3 + [(60, True)] * 3 + [(1, False), (400_082, True)],
    ),
    "remove_by_broadcast": REMOVED,
    "remove_in_shards": REMOVED,
}


@pytest.mark.parametrize("name", EXPECTED)
def test_operator_handles_edge_case_rows_extra_columns_and_empty_input(
    odd_docs, operators, name
):
    overwritten, project, expected = EXPECTED[name]
    result = operators[name](odd_docs).toArrow().sort_by("place")
    assert [project(row) for row in result.to_pylist()] == expected

    columns = result.column_names
    assert len(set(columns)) == len(columns) and set(odd_docs.columns) <= set(columns)
    assert [column for column in columns if column.startswith("_")] == ["_salt"]
    preserved = {
        column for column in EXTRA_COLUMNS if result[column][0].as_py() == "theirs"
    }
    assert set(EXTRA_COLUMNS) - preserved == set(overwritten.split())

    empty_result = operators[name](odd_docs.limit(0)).toArrow()
    assert empty_result.num_rows == 0 and empty_result.column_names == columns


def test_packing_includes_all_edge_case_rows(odd_docs, vocabulary):
    plan = pack_documents(odd_docs, vocabulary).toArrow()
    encode = vocabulary.encoder()
    assert sum(plan["n_tokens"].to_pylist()) == sum(
        len(encode(text or "")) + 1 for _, text in ROWS
    )
    first_pieces = [
        (row["doc_id"], row["copy"])
        for row in plan.to_pylist()
        if not row["token_start"]
    ]
    assert sorted(first_pieces, key=str) == [
        *[(1, 0), (2, 0), (3, 0)],
        *[(4, 0), (4, 0), (4, 1), (5, 0), (None, 0)],
    ]
    empty_plan = pack_documents(odd_docs.limit(0), vocabulary).toArrow()
    assert empty_plan.num_rows == 0 and empty_plan.column_names == plan.column_names


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # This text is intentionally invalid UTF-8.
    docs = spark.range(1).select(F.lit(b"a\xff b").cast("string").alias("text"))
    assert apply_quality_rules(docs).select("n_words", "word_chars").first() == (2, 3)
