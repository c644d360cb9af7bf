"""Check query plan and file properties that only affect performance at scale."""

import json
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from tenderlake.execution import setting
from tenderlake.queries.catalog import all_queries
from tenderlake.queries.inputs import read_notices
from tenderlake.queries.statements import load_statements
from tenderlake.reports.markets import dashboard_cube
from tenderlake.streaming.relay import drop_redeliveries
from tests.building import (
    at_hour,
    files_under,
    message,
    messages,
    make_raw_record,
    record,
    rows_of,
    write_tables,
)
from tests.comparing import assert_same_result, run_sql

QUERIES = all_queries()

# Expected number of hash-partitioned shuffles in each query plan when there are no hot keys.
EXPECTED_SHUFFLE_COUNTS = {
    "resolve_collection_windows": 0,
    "flatten_notices": 0,
    "decode_raw_messages": 0,
    "scan_paged_envelopes": 0,
    "classify_sector": 1,
    "classify_by_rule_table": 1,
    "search_notices": 1,
    "status_history": 1,
    "reconcile_layers": 1,
    "late_arrivals": 2,
    "stale_gold_rows": 2,
    "forecast_state_volume": 2,
}


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plans_avoid_python_udfs_extra_shuffles_and_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("hashpartitioning(") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_partial_deduplication_precedes_shuffle_and_columns_are_pruned(plan_of):
    plan = plan_of("derive_gold_dimensions")
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning(")
    assert "PushedFilters: [IsNotNull(numero_controle)" in plan
    assert "objeto_compra" not in plan and "orgao_entidade" not in plan


def test_search_pushes_down_all_filters(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of("search_notices"))
    )
    assert (
        "EqualTo(modalidade_id,8)" in pushed_filters
        and "EqualTo(unidade_orgao.uf_sigla,SP)" in pushed_filters
    )
    assert "GreaterThanOrEqual(data_publicacao,2026-01-01)" in pushed_filters
    assert "LessThan(data_publicacao,2026-03-31)" in pushed_filters


def test_missing_pages_query_partitions_by_run_and_block(plan_of):
    assert re.search(
        r"hashpartitioning\(run_id#\w+, block_start#", plan_of("missing_pages")
    )


def test_cube_avoids_shuffle_by_agency_and_grouping_set(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", plan_of("gold_dashboard_cube")
    )
    assert [
        re.sub(r"#\w+", "", key) for key in shuffle_keys if "cnpj_orgao" in key
    ] == ["cnpj_orgao"]


@pytest.mark.parametrize("rows_per_task", [2, 6])
def test_cube_counts_agencies_exactly_with_configured_rows_per_task(
    spark, tmp_path, capsys, rows_per_task
):
    agencies = [None, *map(str, range(1, 2 * spark.sparkContext.defaultParallelism))]
    cells = list(product(agencies, ["SP", "RJ", None], ["Divulgada", None]))
    landed_records = [
        record(record_id, f"n{record_id}", agency=agency, uf=uf, status=status)
        for record_id, (agency, uf, status) in enumerate(cells * 2)
    ]
    data_dir = write_tables(tmp_path, raw_notices=landed_records)
    cube_df = dashboard_cube(read_notices(spark, data_dir), rows_per_task)
    cube_df.explain()
    assert (
        f", {len(cells) // rows_per_task}), REPARTITION_BY_NUM"
        in capsys.readouterr().out
    )
    assert_same_result(
        cube_df, run_sql(load_statements()["gold_dashboard_cube"], data_dir)
    )


@pytest.mark.parametrize(
    "name", ["decode_raw_messages", "scan_paged_envelopes", "upsert_new_rows"]
)
def test_json_is_parsed_once_per_row(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_merge_preview_does_not_broadcast_tables_above_threshold(
    spark, tmp_path, capsys
):
    keys = [f"n{number}" for number in range(200)]
    data_dir = write_tables(
        tmp_path,
        raw_messages=[
            message(offset, make_raw_record(key, "Revogada"))
            for offset, key in enumerate(keys)
        ],
        bronze_docs=[(key, json.dumps(make_raw_record(key))) for key in keys],
    )
    threshold_bytes = (tmp_path / "bronze_docs.parquet").stat().st_size // 2
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(threshold_bytes)):
        changed_df = QUERIES["upsert_changed_rows"](spark, data_dir)
        changed_df.explain()
        assert "BroadcastExchange" not in capsys.readouterr().out
        assert rows_of(changed_df, "changed_fields") == [("situacao_nome",)] * len(keys)


def test_stream_output_has_timestamp_statistics_for_data_skipping(spark, lake):
    conf_key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(conf_key)
    lake.raw_topic.append(messages(spark, message(3, "x")))
    output = drop_redeliveries(lake, lake.raw_topic.stream())
    [metadata] = [
        metadata
        for metadata in map(pq.read_metadata, files_under(output.path))
        if metadata.num_rows
    ]
    time_stats = (
        metadata.row_group(0).column(metadata.schema.names.index("msg_time")).statistics
    )
    assert time_stats.min == time_stats.max == at_hour(3)
    assert spark.conf.get(conf_key) == original_value
