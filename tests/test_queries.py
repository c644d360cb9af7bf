"""Compare each query with its reference SQL on typical, edge-case and empty tables.

A query over small tables leaves most cores idle, so the comparisons for each dataset run
concurrently and each test waits for its own result.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tenderlake.operators.gold import TARGETS
from tenderlake.operators.skew import HOT_ROWS_SETTING
from tenderlake.queries.catalog import all_queries
from tenderlake.queries.statements import load_statements
from tests.comparing import assert_same_result, run_sql

QUERIES = all_queries()
STATEMENTS = load_statements()
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - STATEMENTS.keys())
SORTED_REPORTS = [target.name for target in TARGETS]
JSON_OUTPUT_QUERIES = [
    "publish_raw_messages",
    "publish_silver_messages",
    "patch_bronze_docs",
]


def assert_as_stated(spark, name: str, data_dir: str) -> None:
    assert_same_result(
        QUERIES[name](spark, data_dir),
        run_sql(STATEMENTS[name], data_dir),
        ordered=name in SORTED_REPORTS,
        free_json=name in JSON_OUTPUT_QUERIES,
    )


def start_comparisons(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Submit a comparison for each selected test that uses the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    executor = ThreadPoolExecutor(max_workers=6)
    yield {
        name: executor.submit(assert_as_stated, spark, name, data_dir)
        for name in query_names
    }
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_ordinary(request, spark, small_tables):
    yield from start_comparisons(request, spark, small_tables)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_tables):
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_ROWS_SETTING, "3")
    yield from start_comparisons(request, skew_session, odd_tables)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_tables):
    yield from start_comparisons(request, spark, empty_tables)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_tables(on_ordinary, name):
    on_ordinary[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_hot_keys(on_odd, name):
    on_odd[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_have_same_schema_on_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables, name
):
    edge_case_result, empty_result = (
        QUERIES[name](spark, data_dir).toArrow()
        for data_dir in (odd_tables, empty_tables)
    )
    assert edge_case_result.num_rows > 0 and empty_result.num_rows == 0
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
