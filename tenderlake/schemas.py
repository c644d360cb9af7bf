"""Explicit schemas. Schema inference is not used, so missing fields are read as null."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
ANY_JSON = VariantType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `bases`, followed by the named nullable `fields`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


KEY = "numero_controle"
RAW_KEY = "numeroControle"
AGENCY = "cnpj_orgao"
VALUE = "valor_total_estimado"
PERIOD_COLUMNS = ("periodo_inicio", "periodo_fim")

# The procurement method code for direct purchases, and the source's default page size.
DIRECT_PURCHASE = 8
PAGE_SIZE = 50

OPEN_STATUS = "Divulgada"
CANCELLED_STATUSES = ("Revogada", "Anulada")


class NoticeField(NamedTuple):
    """A flattened notice column and its source paths in raw JSON and landed records."""

    name: str
    kind: DataType
    json_path: str
    landed_path: str


NOTICE_FIELDS = (
    NoticeField(KEY, TEXT, RAW_KEY, "numero_controle"),
    NoticeField(AGENCY, TEXT, "orgaoEntidade.cnpj", "orgao_entidade.cnpj"),
    NoticeField(
        "razao_social", TEXT, "orgaoEntidade.razaoSocial", "orgao_entidade.razao_social"
    ),
    NoticeField(
        "municipio_nome",
        TEXT,
        "unidadeOrgao.municipioNome",
        "unidade_orgao.municipio_nome",
    ),
    NoticeField("uf", TEXT, "unidadeOrgao.ufSigla", "unidade_orgao.uf_sigla"),
    NoticeField("data_publicacao", TEXT, "dataPublicacao", "data_publicacao"),
    NoticeField("ano_compra", INT, "anoCompra", "ano_compra"),
    NoticeField("objeto_compra", TEXT, "objetoCompra", "objeto_compra"),
    NoticeField("modalidade_id", INT, "modalidadeId", "modalidade_id"),
    NoticeField("modalidade_nome", TEXT, "modalidadeNome", "modalidade_nome"),
    NoticeField("situacao_id", TEXT, "situacaoCompraId", "situacao_compra_id"),
    NoticeField("situacao_nome", TEXT, "situacaoCompraNome", "situacao_compra_nome"),
    NoticeField(VALUE, DOUBLE, "valorTotalEstimado", "valor_total_estimado"),
)

FLAT_NOTICE = struct_of(**{field.name: field.kind for field in NOTICE_FIELDS})
NOTICE = struct_of(FLAT_NOTICE, ramo_mei=TEXT)
STAMPED_NOTICE = struct_of(NOTICE, data_coleta=TIMESTAMP)

# Sort key for notice versions: observation time, then position in the source feed.
VERSION = struct_of(seen_at=TIMESTAMP, source_id=BIGINT, position=BIGINT)

# JSON payloads. Field names are fixed; each value is parsed as a variant and cast later,
# so a type mismatch in one field does not affect the others.
TRANSFORMED_RECORD = struct_of(**dict.fromkeys(STAMPED_NOTICE.names, ANY_JSON))
ENVELOPE = struct_of(data=ANY_JSON, totalPaginas=ANY_JSON, totalRegistros=ANY_JSON)

MESSAGE = struct_of(
    msg_partition=INT,
    msg_offset=BIGINT,
    msg_time=TIMESTAMP,
    msg_key=TEXT,
    msg_value=TEXT,
)
# Message metadata passed to the next stage. Null on messages from external producers.
HEADERS = struct_of(version=VERSION, periodo_inicio=TEXT, periodo_fim=TEXT)
# Additional headers: the original partition, offset and timestamp of a dead-lettered message,
# and whether a message is only a sector reclassification.
ORIGIN = struct_of(msg_partition=INT, msg_offset=BIGINT, msg_time=TIMESTAMP)
TOPIC_HEADERS = struct_of(HEADERS, origin=ORIGIN, is_reclassified=BooleanType())
TOPIC_MESSAGE = struct_of(MESSAGE, TOPIC_HEADERS)

DOCUMENT = struct_of(numero_controle=TEXT, doc=TEXT, set_at=MapType(TEXT, TIMESTAMP))

LANDED_RECORD = struct_of(
    record_id=BIGINT,
    collected_at=TIMESTAMP,
    numero_controle=TEXT,
    orgao_entidade=struct_of(cnpj=TEXT, razao_social=TEXT),
    unidade_orgao=struct_of(municipio_nome=TEXT, uf_sigla=TEXT),
    data_publicacao=TEXT,
    ano_compra=INT,
    objeto_compra=TEXT,
    modalidade_id=INT,
    modalidade_nome=TEXT,
    situacao_compra_id=TEXT,
    situacao_compra_nome=TEXT,
    valor_total_estimado=TEXT,
)

LANDED_PAGE = struct_of(
    fetch_id=BIGINT,
    run_id=BIGINT,
    fetched_at=TIMESTAMP,
    data_inicial=TEXT,
    data_final=TEXT,
    modalidade=INT,
    uf=TEXT,
    pagina=INT,
    tamanho_pagina=INT,
    attempt=INT,
    http_status=INT,
    body_text=TEXT,
)

RUN_REQUEST = struct_of(
    run_id=BIGINT, triggered_at=TIMESTAMP, ano=INT, mes=INT, dia=INT, uf=TEXT
)

DEAD_LETTER = struct_of(
    struct_of(
        letter_id=BIGINT,
        stage_name=TEXT,
        batch_id=BIGINT,
        failed_at=TIMESTAMP,
        error_text=TEXT,
        msg_key=TEXT,
        msg_value=TEXT,
    ),
    HEADERS,
    source=TEXT,
)

SECTOR_REVIEW = struct_of(
    review_id=BIGINT, numero_controle=TEXT, reviewed_at=TIMESTAMP, ramo_revisado=TEXT
)

SECTOR_RULE = struct_of(
    rule_id=BIGINT,
    rule_set=TEXT,
    priority=INT,
    rule_label=TEXT,
    term=TEXT,
    match_mode=TEXT,
)

SUBSCRIPTION = struct_of(
    subscription_id=BIGINT,
    uf=TEXT,
    municipio_nome=TEXT,
    ramo_desejado=TEXT,
    search_term=TEXT,
    valor_min=DOUBLE,
    valor_max=DOUBLE,
    active_from=TIMESTAMP,
    active_to=TIMESTAMP,
)


class SchemaMismatch(ValueError):
    """Raised when a declared field is missing from an input or has a different type."""


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` if an expected field is missing or mistyped. Allow extra fields."""
    actual_types = _leaf_types(actual)
    mismatches = [
        f"{path} should be {expected_type} but is {actual_types.get(path, 'absent')}"
        for path, expected_type in _leaf_types(expected).items()
        if actual_types.get(path) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _leaf_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    types_by_path = {}
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            types_by_path |= _leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            types_by_path[prefix + field.name] = field.dataType.simpleString()
    return types_by_path
