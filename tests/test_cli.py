import json
from pathlib import Path

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tenderlake.cli import main
from tenderlake.operators.gold import BY_MONTH, BY_STATUS
from tenderlake.plans.gold import add_to_monthly_series
from tenderlake.schemas import KEY
from tenderlake.sources.tables import table_path
from tests.building import (
    files_under,
    message,
    messages,
    page,
    pages,
    make_raw_record,
    record,
    records,
    rows_of,
    write_tables,
)

GOLD_COLUMNS = ("periodo_inicio", "situacao_nome", "total_contratacoes")


def test_daily_command_processes_consecutive_days(lake, tmp_path):
    landed_pages = [
        page(1, [make_raw_record("a")]),
        page(
            2, [make_raw_record("a", "Anulada"), make_raw_record("b")], day="20260511"
        ),
    ]
    data_dir = write_tables(tmp_path / "data", api_pages=landed_pages)
    for day in ("10", "11"):
        path_args = ["--lake", lake.root, "--pages", table_path(data_dir, "api_pages")]
        main(["daily", *path_args, "--ano", "2026", "--mes", "5", "--dia", day])
    assert rows_of(lake.gold(BY_STATUS).read(), *GOLD_COLUMNS) == [
        ("20260510", "Divulgada", 1),
        ("20260511", "Anulada", 1),
        ("20260511", "Divulgada", 1),
    ]
    assert rows_of(lake.gold(BY_MONTH).read(), "mes", "total_contratacoes") == [(5, 2)]


def test_query_command_writes_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_notices=[record(1, "a")])
    output = str(tmp_path / "result")
    main(["query", "classify_sector", "--data-dir", data_dir, "--output", output])
    assert rows_of(spark.read.parquet(output)) == [(1, "a", "Compras")]


def test_stage_commands_run_end_to_end_from_landed_pages_to_report(
    spark, lake, tmp_path, capsys
):
    lake.landed_pages.append(
        pages(spark, page(1, [make_raw_record("a"), make_raw_record("b")]))
    )
    bronze_args = ["--lake", lake.root, "--ano", "2026", "--mes", "5", "--dia", "10"]
    output = str(tmp_path / "report")

    main(["bronze", *bronze_args])
    main(["silver", "--lake", lake.root, "--counts"])
    assert (
        capsys.readouterr().out == "contratacoes_processadas: 2 inserted, 0 updated\n"
    )
    main(["gold", "--lake", lake.root])
    main(["report", "gold_situacao", "--lake", lake.root, "--output", output])
    assert rows_of(spark.read.parquet(output), *GOLD_COLUMNS) == [
        ("20260510", "Divulgada", 2)
    ]


def test_compact_command_preserves_rows_and_lists_obsolete_directories(
    lake, tmp_path, capsys
):
    for record_id, key in enumerate("abc"):
        data_dir = write_tables(tmp_path / key, raw_notices=[record(record_id, key)])
        main(
            [
                "load",
                "--lake",
                lake.root,
                "--records",
                table_path(data_dir, "raw_notices"),
            ]
        )
    main(["compact", "--lake", lake.root])
    obsolete_dirs = capsys.readouterr().out.splitlines()
    assert len(obsolete_dirs) == 2 and all(
        Path(path).is_dir() for path in obsolete_dirs
    )
    for file in set().union(*map(files_under, obsolete_dirs)):
        file.write_bytes(b"spoiled on purpose")
    assert rows_of(lake.silver.read(), KEY) == [("a",), ("b",), ("c",)]
    assert rows_of(lake.silver.written_by(lake.silver.labels()[-1]), KEY) == [("c",)]


def test_watch_command_consumes_and_deduplicates_raw_topic(spark, lake):
    lake.raw_topic.append(
        messages(spark, message(1, "x", hours=0), message(2, "x", hours=0))
    )
    main(["watch", "redeliveries", "--lake", lake.root])
    assert rows_of(lake.topic("deduplicated").read(), "msg_offset") == [(1,)]


def test_mirror_command_passes_rows_and_key_columns_to_connector(spark, lake, tmp_path):
    received_path = tmp_path / "received.jsonl"

    class FakeMongoConnector(DataSource, DataSourceWriter):
        """Test double for the MongoDB connector that records the options and rows it receives."""

        @classmethod
        def name(cls):
            return "mongodb"

        def writer(self, schema, overwrite):
            assert not overwrite
            return self

        def write(self, rows):
            with open(received_path, "a") as file:
                for row in rows:
                    print(json.dumps([dict(self.options), row.asDict()]), file=file)
            return WriterCommitMessage()

    spark.dataSource.register(FakeMongoConnector)
    add_to_monthly_series(lake, records(spark, record(1, "a", uf=None)))
    main(["mirror", "gold_por_mes", "--lake", lake.root, "--database", "reports"])

    options, document = json.loads(received_path.read_text())
    assert (options["collection"], options["idfieldlist"]) == (
        "gold_por_mes",
        "uf,ano,mes",
    )
    assert (document["uf"], document["valor_total"]) == (None, 100.0)
    assert isinstance(document["data_atualizacao"], str)

    received_path.write_text("")
    add_to_monthly_series(lake, records(spark, record(2, "b", uf="BA")))
    for _ in range(2):
        main(["mirror", "gold_por_mes", "--lake", lake.root, "--database", "reports"])
    assert json.loads(received_path.read_text())[1]["uf"] == "BA"
