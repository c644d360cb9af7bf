"""Tests for the corpus queries and pipeline. All personal data and credentials are synthetic."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenderlake.execution import materialize_as_table
from tenderlake.llm import queries
from tenderlake.llm.tables import read_corpus_table
from tenderlake.queries.statements import load_statements
from tests.building import Outage, fail, rows_of
from tests.comparing import assert_same_result
from tests.llm.corpora import run_corpus_sql, make_prose, write_corpus

STATEMENTS = load_statements(queries.SQL_FOLDER)
BENCHMARK_TEXT = make_prose(30, seed=500)
SENSITIVE_TEXT = f'é 192.0.2.1 ana@mail.example token="{"0123456789abcdef" * 2}" {make_prose(90, seed=501)}'


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write 40 labelled texts of alternating quality, plus a test case for each later stage."""
    texts = [
        make_prose(100, seed).replace(" ", " " if seed % 2 else "### ")
        for seed in range(40)
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (40, texts[1]),
        (41, f"{texts[1]} one more word"),
    ]
    rows += [
        (42, f"{make_prose(80, seed=502)} {BENCHMARK_TEXT}"),
        (43, SENSITIVE_TEXT),
        (None, make_prose(70, seed=503)),
    ]
    blank_rows = [(44, None), (45, "")]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(doc_id, text, None, None, len(text)) for doc_id, text in rows]
        + blank_rows,
        labels=[(seed, seed % 2) for seed in range(40)]
        + [(45, 0), (None, 1), (1, None)],
        benchmark=[(7, BENCHMARK_TEXT), (8, None)],
        pages=[
            (1, "https://a.example.org/es/1"),
            (1, "https://a.example.org/es/1"),
            (None, None),
        ],
    )


@pytest.mark.parametrize("tables", ["small_tables", "corpus"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_queries_match_reference_sql(request, spark, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_corpus_sql(STATEMENTS[name], data_dir)
    assert_same_result(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "counts", "spans"),
    [
        (queries.secret_findings, (1, 0, 1), "assign:29:68,hex:36:68"),
        (queries.personal_data_findings, (1, 1, 0, 0), "email:12:28,ip:2:11"),
    ],
)
def test_span_reports_include_counts_digest_and_spans(
    spark, corpus, query, counts, spans
):
    report = {row[0]: row[1:] for row in rows_of(query(spark, corpus))}
    assert report[43] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert report[44] == (*[0] * len(counts), hashlib.sha256().hexdigest(), "")


def test_shard_records_include_size_and_checksum(spark, corpus):
    shards = queries.stratified_shards(spark, corpus).where("doc_id >= 43")
    assert rows_of(shards, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (
            43,
            len(SENSITIVE_TEXT.encode()) + 8,
            zlib.crc32(SENSITIVE_TEXT.encode()),
            "rows",
            None,
        ),
        (44, 8, 0, "rows", None),
        (45, 8, 0, "rows", None),
    ]


def test_contamination_reports_closest_benchmark_item(spark, corpus):
    report = queries.benchmark_contamination(spark, corpus).where("doc_id in (42, 44)")
    assert rows_of(report) == [(42, True, 1, 7, 0), (44, False, 0, None, None)]


def test_classifier_predicts_held_out_quality_labels(spark, small_tables):
    labels = read_corpus_table(spark, small_tables, "labels")
    scored = (
        queries.quality_scores(spark, small_tables).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in scored if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = [(doc_id, make_prose(30, doc_id)) for doc_id in range(20)]

    def compute_scores(held_out_label: int) -> list[tuple]:
        labels = [
            (doc_id, doc_id % 2 if zlib.crc32(b"%d" % doc_id) % 5 else held_out_label)
            for doc_id in range(20)
        ]
        (folder := tmp_path / str(held_out_label)).mkdir()
        data_dir = write_corpus(folder, documents=texts, labels=labels)
        return rows_of(queries.quality_scores(spark, data_dir))

    assert compute_scores(0) == compute_scores(1)


def test_each_stage_processes_previous_stage_output(spark, corpus, vocabulary):
    extra_columns = dict.fromkeys(
        ["score", "class_id", "matches", "spans", "digest"], F.lit("theirs")
    )
    docs = read_corpus_table(spark, corpus, "documents").withColumns(extra_columns)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], corpus)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    high_quality_ids = [None, *range(1, 40, 2)]
    ids = [
        [doc_id for (doc_id,) in rows_of(result, "doc_id")] for result in results[1:]
    ]
    assert ids[0] == [None, 1, 3, *range(3, 40, 2), 40, 41, 42, 43]
    assert ids[1:] == [
        [*high_quality_ids, 42, 43],
        [*high_quality_ids, 43],
        [*high_quality_ids, 43],
        [*high_quality_ids, 43],
    ]

    masked = SENSITIVE_TEXT.replace("192.0.2.1", "<IP>").replace(
        "ana@mail.example", "<EMAIL>"
    )
    redacted_row, packed_row = (
        result.where("doc_id = 43").first() for result in results[-2:]
    )
    assert (redacted_row.text, redacted_row.n_chars, redacted_row.spans) == (
        masked,
        len(masked),
        "theirs",
    )
    assert packed_row.n_tokens == len(vocabulary.encoder()(masked)) + 1


def test_pipeline_handles_empty_tables(spark, tmp_path):
    plan = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert plan.isEmpty() and "sequence_id" in plan.columns


def test_cli_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    def select_first_two_docs(spark, docs, data_dir):
        return docs.where("doc_id < 2")

    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", corpus, str(tmp_path)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", select_first_two_docs), ("second", fail)]
    )
    with pytest.raises(Outage):
        corpus_pipeline.main()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", select_first_two_docs)]
    )
    corpus_pipeline.main()
    assert rows_of(spark.read.parquet(str(tmp_path / "second")), "doc_id") == [
        (0,),
        (1,),
    ]
