"""Test data builders. All notices, agencies and tax IDs are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake.schemas import LANDED_PAGE, LANDED_RECORD, TOPIC_MESSAGE
from tenderlake.sources.tables import TABLE_SCHEMAS, table_path


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2026-05-10 00:00 UTC."""
    return datetime(2026, 5, 10, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_raw_record(
    key, status="Divulgada", uf="SP", value=100, agency="11", **overrides
) -> dict:
    """Build a raw JSON record."""
    return {
        "numeroControle": key,
        "orgaoEntidade": {"cnpj": agency, "razaoSocial": "Prefeitura de Exemplo"},
        "unidadeOrgao": {"municipioNome": "Exemplo", "ufSigla": uf},
        "dataPublicacao": "2026-05-10T09:00:00",
        "anoCompra": 2026,
        "objetoCompra": "Aquisição de café",
        "modalidadeId": 8,
        "situacaoCompraNome": status,
        "valorTotalEstimado": value,
    } | overrides


def message(
    offset: int, value, hours: float | None = None, partition: int = 0, key=None
) -> dict:
    """Build a topic message, sent at hour `offset` by default. A dict `value` is JSON-encoded."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at_hour(offset if hours is None else hours),
        "msg_key": key,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
    }


def page(fetch_id: int, body, day: str = "20260510", **overrides) -> dict:
    """Build a landed page fetched at hour `fetch_id`. A list `body` becomes its `data` array."""
    body = {"data": body} if isinstance(body, list) else body
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "fetched_at": at_hour(fetch_id),
        "data_inicial": day,
        "data_final": day,
        "modalidade": 8,
        "pagina": 1,
        "tamanho_pagina": 50,
        "attempt": 1,
        "http_status": 200,
        "body_text": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def record(
    record_id: int,
    key,
    hours=None,
    status="Divulgada",
    uf="SP",
    value="100",
    **overrides
):
    """Build a landed record, collected at hour `record_id` by default."""
    agency = overrides.pop("agency", "11")
    agency_name = overrides.pop("name", "Prefeitura de Exemplo")
    return {
        "record_id": record_id,
        "collected_at": at_hour(record_id if hours is None else hours),
        "numero_controle": key,
        "orgao_entidade": {"cnpj": agency, "razao_social": agency_name},
        "unidade_orgao": {
            "municipio_nome": overrides.pop("town", "Exemplo"),
            "uf_sigla": uf,
        },
        "data_publicacao": overrides.pop("published", "2026-05-10T09:00:00"),
        "ano_compra": 2026,
        "objeto_compra": overrides.pop("text", "Aquisição de café"),
        "modalidade_id": 8,
        "situacao_compra_nome": status,
        "valor_total_estimado": value,
    } | overrides


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, TOPIC_MESSAGE, rows)


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, LANDED_PAGE, rows)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, LANDED_RECORD, rows)


def files_under(directory: str) -> set[Path]:
    """Recursively list the Parquet files in `directory`."""
    return set(Path(directory).rglob("*.parquet"))


class Outage(RuntimeError):
    """A failure injected by a test."""


def fail(*args, **kwargs):
    raise Outage("down on purpose")


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
