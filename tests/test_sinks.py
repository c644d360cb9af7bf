import json
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.operators.merge import DuplicateKeyError
from tenderlake.sinks.encoding import encode_landed_records, json_safe
from tenderlake.sinks.keyed_table import KeyedTable
from tenderlake.sinks.topics import from_kafka_records, to_kafka_records
from tests.building import (
    at_hour,
    files_under,
    make_df,
    message,
    messages,
    record,
    records,
    rows_of,
)

ROW_SCHEMA = "k string, a int, b int"


@pytest.fixture(params=[False, True], ids=["whole", "partitioned"])
def partition(request, spark) -> Column | None:
    """Run each test on both an unpartitioned table and a table partitioned by key."""
    return F.coalesce("k", F.lit("none")) if request.param else None


@pytest.fixture
def table(spark, tmp_path, partition) -> KeyedTable:
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(ROW_SCHEMA), ["k"], partition, 3
    )
    table.upsert(
        make_df(spark, ROW_SCHEMA, [("x", 1, 1), ("y", 2, 2), (None, 3, 3)]), "first"
    )
    return table


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark, table):
    table.upsert(
        make_df(spark, ROW_SCHEMA, [("x", None, 9), (None, 4, 4), ("z", 5, 5)]),
        "second",
    )
    assert rows_of(table.read()) == [
        (None, 4, 4),
        ("x", None, 9),
        ("y", 2, 2),
        ("z", 5, 5),
    ]
    assert table.count() == 4
    assert rows_of(table.read(before="second"), "a") == [(1,), (2,), (3,)]
    assert rows_of(table.lookup(make_df(spark, "k string", [(None,), ("q",)]))) == [
        (None, 4, 4)
    ]


def test_merge_preserves_omitted_columns_and_records_outcomes(spark, table):
    label = table.merge(
        make_df(spark, "k string, a int", [("x", None), (None, 3), ("z", 5)])
    )
    assert rows_of(table.with_outcomes(label)) == [
        (None, 3, 3, "unchanged"),
        ("x", None, 1, "updated"),
        ("y", 2, 2, "kept"),
        ("z", 5, None, "inserted"),
    ]
    assert table.outcome_counts(label) == {"inserted": 1, "updated": 1, "unchanged": 1}


def test_reused_labels_empty_batches_and_duplicate_keys_write_nothing(
    spark, table, tmp_path
):
    files_before = files_under(tmp_path)
    table.upsert(make_df(spark, ROW_SCHEMA, [("x", 7, 7)]), "first")
    table.merge(make_df(spark, ROW_SCHEMA, []))
    with pytest.raises(DuplicateKeyError):
        table.merge(make_df(spark, ROW_SCHEMA, [(None, 1, 1), (None, 2, 2)]))
    assert files_under(tmp_path) == files_before


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    rows_before = rows_of(table.read())
    failing_df = spark.range(0, 4, 1, 4).select(
        F.col("id").cast("string").alias("k"),
        F.when(F.col("id") == 3, F.raise_error("down on purpose"))
        .otherwise(0)
        .alias("a"),
    )
    with pytest.raises(SparkRuntimeException, match="on purpose"):
        getattr(table, write)(failing_df)
    assert rows_of(table.read()) == rows_before


def test_compaction_retains_superseded_files(spark, table, tmp_path):
    initial_files = files_under(tmp_path)
    for batch_id in range(3):
        table.upsert(
            make_df(spark, ROW_SCHEMA, [("x", batch_id, batch_id)]), f"turn{batch_id}"
        )
    assert len(table.superseded_paths()) == 3
    assert initial_files <= files_under(tmp_path)
    assert rows_of(table.read()) == [(None, 3, 3), ("x", 2, 2), ("y", 2, 2)]
    assert ("x", 1, 1) in rows_of(table.read(before="turn2"))


def test_replace_with_empty_dataframe_truncates_table(spark, table):
    table.replace(make_df(spark, ROW_SCHEMA, []))
    assert table.count() == 0


def test_highest_version_wins_regardless_of_write_order(spark, tmp_path, partition):
    schema = StructType.fromDDL("k string, a int, version int")
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], partition)
    table.upsert(make_df(spark, schema, [("x", 1, 5), ("y", 1, 5)]))
    label = table.merge(make_df(spark, schema, [("x", 2, 4), ("y", 2, 6)]))
    assert rows_of(table.read(), "k", "a") == [("x", 1), ("y", 2)]
    assert table.outcome_counts(label) == {"outdated": 1, "updated": 1}


def test_publish_partitions_by_key_with_increasing_offsets(spark, lake):
    for label in ("1", "2", "2"):
        batch_df = messages(spark, *[message(0, label, key=key) for key in "aabbcc"])
        lake.raw_topic.publish(batch_df.repartition(3), label=label)
    columns = ("msg_offset", "msg_value", "msg_key", "msg_partition")
    published_rows = rows_of(lake.raw_topic.read(), *columns)
    assert [row[1] for row in published_rows] == ["1"] * 6 + ["2"] * 6
    assert len({row[0] for row in published_rows}) == 12
    assert len({row[2:] for row in published_rows}) == 3


def test_kafka_round_trip_preserves_messages_and_headers(spark):
    version = {
        "seen_at": at_hour(1).replace(microsecond=123456),
        "source_id": 2**60,
        "position": 3,
    }
    headers = {
        "version": version,
        "periodo_inicio": "20260510",
        "periodo_fim": "20260510",
    }
    sent_df = messages(spark, message(7, "açaí", key="a") | headers, message(7, None))
    received_df = to_kafka_records(sent_df).withColumns(
        {
            "partition": F.lit(0),
            "offset": F.lit(7).cast("bigint"),
            "timestamp": F.lit(at_hour(7)),
        }
    )
    assert rows_of(from_kafka_records(received_df)) == rows_of(sent_df)


def test_json_safe_formats_datetimes_and_nulls_non_finite_values(spark):
    row = (
        at_hour(1.5),
        datetime(2026, 3, 8, 2, 30),
        date(2026, 5, 1),
        float("nan"),
        float("-inf"),
        1.5,
    )
    df = make_df(
        spark,
        "a timestamp, b timestamp_ntz, c date, d double, e float, f double",
        [row],
    )
    assert rows_of(df.select(*map(json_safe, df.schema))) == [
        (
            "2026-05-10 01:30:00.000000",
            "2026-03-08 02:30:00.000000",
            "2026-05-01",
            None,
            None,
            1.5,
        )
    ]


def test_encoded_records_preserve_null_fields_and_accents(spark):
    keyless_record = record(1, None, uf=None, orgao_entidade=None)
    encoded_df = encode_landed_records(records(spark, keyless_record, keyless_record))
    [(key, payload)] = rows_of(encoded_df, "msg_key", "msg_value")
    assert key == ""
    assert "Aquisição de café" in payload
    assert json.loads(payload)["orgaoEntidade"] is None
    assert json.loads(payload)["unidadeOrgao"] == {
        "municipioNome": "Exemplo",
        "ufSigla": None,
    }
