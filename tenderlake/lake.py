"""Data lake layout: all tables, topics and consumer checkpoints under one root directory."""

from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.functions.money import AMOUNT_TYPE
from tenderlake.operators.gold import TARGETS, Target
from tenderlake.schemas import (
    BIGINT,
    DEAD_LETTER,
    DOCUMENT,
    DOUBLE,
    HEADERS,
    INT,
    KEY,
    LANDED_PAGE,
    LANDED_RECORD,
    MESSAGE,
    ORIGIN,
    PERIOD_COLUMNS,
    SECTOR_RULE,
    STAMPED_NOTICE,
    TEXT,
    TIMESTAMP,
    VERSION,
    struct_of,
)
from tenderlake.sinks.keyed_table import KeyedTable
from tenderlake.sinks.log import SegmentLog
from tenderlake.sinks.topics import BatchLimit, FolderTopic, Topic

BRONZE = "contratacoes_raw"
SILVER = "contratacoes_processadas"
LAYER_NAMES = (BRONZE, SILVER, *[target.name for target in TARGETS])

_FALLBACK_PARTITION = "other"
_COMMON_FIELDS = struct_of(
    version=VERSION, uf=TEXT, cnpj_orgao=TEXT, valor_total_estimado=DOUBLE
)


def year_partition() -> Column:
    """Partition by the control number's year suffix. A day's notices span one or two partitions."""
    suffix = F.right(F.col(KEY), F.lit(5))
    return F.when(suffix.rlike("/20[0-9][0-9]"), F.substring(suffix, 2, 4)).otherwise(
        _FALLBACK_PARTITION
    )


def period_partition() -> Column:
    """Partition by the period start date."""
    start_date = F.col(PERIOD_COLUMNS[0])
    return F.when(
        start_date.rlike(r"\A20[0-9]{2}[01][0-9][0-3][0-9]\z"), start_date
    ).otherwise(_FALLBACK_PARTITION)


def _purchase_year_partition() -> Column:
    year = F.col("ano")
    return F.when(year.between(2000, 2099), year.cast("string")).otherwise(
        _FALLBACK_PARTITION
    )


class Lake:
    """Catalog of the datasets under a root directory. Each is created on first write.

    The raw and transformed topics are file-backed unless others, e.g. Kafka topics, are passed in.
    `batch_limit` caps the batch size of the Bronze, Silver and Gold stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_topic: Topic | None = None,
        transformed_topic: Topic | None = None,
        batch_limit: BatchLimit = BatchLimit(),
    ):
        self.batch_limit = batch_limit
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw_topic = raw_topic or self.topic("raw")
        self.transformed_topic = transformed_topic or self.topic("transformed")

    def table(
        self, name: str, schema: StructType, *keys: str, partition: Column | None = None
    ) -> KeyedTable:
        """Return the keyed table with the given name."""
        return KeyedTable(
            self.spark, f"{self.root}/tables/{name}", schema, keys, partition
        )

    def log(self, name: str, schema: StructType) -> SegmentLog:
        """Return the append-only log with the given name."""
        return SegmentLog(self.spark, f"{self.root}/logs/{name}", schema)

    def topic(self, name: str) -> FolderTopic:
        """Return the file-backed topic with the given name."""
        return FolderTopic(self.spark, f"{self.root}/topics/{name}")

    def position(self, consumer: str) -> str:
        """Return the checkpoint location where a consumer stores its offsets."""
        return f"{self.root}/positions/{consumer}"

    @cached_property
    def landed_pages(self) -> SegmentLog:
        """All page responses from the source, whether successful or not."""
        return self.log("landed_pages", LANDED_PAGE)

    @cached_property
    def bronze(self) -> KeyedTable:
        """Raw records stored as JSON documents, preserving unknown fields."""
        return self.table(BRONZE, DOCUMENT, KEY, partition=year_partition())

    @cached_property
    def silver(self) -> KeyedTable:
        """The latest flattened, classified record for each notice."""
        schema = struct_of(STAMPED_NOTICE, HEADERS)
        return self.table(SILVER, schema, KEY, partition=year_partition())

    def gold(self, target: Target) -> KeyedTable:
        """Return a Gold table. Each gets a few hundred rows a day and uses a single partition."""
        schema = struct_of(target.schema, data_atualizacao=TIMESTAMP)
        return self.table(target.name, schema, *target.keys)

    def layers(self) -> dict[str, KeyedTable]:
        """Return Bronze, Silver and the five Gold tables, keyed by name."""
        return dict(
            zip(LAYER_NAMES, (self.bronze, self.silver, *map(self.gold, TARGETS)))
        )

    @cached_property
    def admitted_pages(self) -> SegmentLog:
        """Page fetches accepted for Bronze ingestion, each with its assigned period."""
        schema = struct_of(fetch_id=BIGINT, periodo_inicio=TEXT, periodo_fim=TEXT)
        return self.log("admitted_pages", schema)

    @cached_property
    def period_facts(self) -> KeyedTable:
        """Inputs to the Gold aggregates per notice and assigned period, excluding free text."""
        facts_schema = struct_of(
            _COMMON_FIELDS, ramo_mei=TEXT, faixa_valor=TEXT, situacao_nome=TEXT
        )
        schema = struct_of(
            **dict.fromkeys((*PERIOD_COLUMNS, KEY), TEXT),
            facts=facts_schema,
            before=facts_schema,
            sweep=TEXT,
            swept_version=VERSION,
        )
        return self.table(
            "period_facts", schema, *PERIOD_COLUMNS, KEY, partition=period_partition()
        )

    @cached_property
    def monthly_facts(self) -> KeyedTable:
        """Inputs to the monthly series per notice, with the previous values in `before`."""
        facts_schema = struct_of(_COMMON_FIELDS, ano=INT, mes=INT)
        schema = struct_of(
            numero_controle=TEXT, facts=facts_schema, before=facts_schema
        )
        return self.table("monthly_facts", schema, KEY, partition=year_partition())

    @cached_property
    def monthly_shares(self) -> KeyedTable:
        """Per-agency subtotals of each monthly aggregate."""
        key_schema = struct_of(uf=TEXT, ano=INT, mes=INT, cnpj_orgao=TEXT)
        schema = struct_of(key_schema, notices=BIGINT, amount=AMOUNT_TYPE)
        partition_expr = _purchase_year_partition()
        return self.table(
            "monthly_shares", schema, *key_schema.names, partition=partition_expr
        )

    @cached_property
    def sector_rules(self) -> KeyedTable:
        """The active sector rules. The built-in stems apply until the first rollout."""
        return self.table("sector_rules", SECTOR_RULE, "rule_id")

    @cached_property
    def sector_corrections(self) -> KeyedTable:
        """Sector overrides from rule rollouts, valid up to the notice's version at rollout time."""
        schema = struct_of(numero_controle=TEXT, ramo_mei=TEXT, version=VERSION)
        return self.table("sector_corrections", schema, KEY, partition=year_partition())

    @cached_property
    def dead_letters(self) -> SegmentLog:
        """Original messages from failed batches, for stages without a dead-letter topic."""
        return self.log("dead_letters", DEAD_LETTER)

    @cached_property
    def quarantined_messages(self) -> SegmentLog:
        """Messages rejected by a stage, stored unchanged."""
        schema = struct_of(MESSAGE, stage_name=TEXT, reason=TEXT, source=TEXT)
        return self.log("quarantined_messages", schema)

    @cached_property
    def quarantined_pages(self) -> SegmentLog:
        """Invalid pages, plus invalid items from valid pages (identified by `item_position`)."""
        schema = struct_of(
            fetch_id=BIGINT, item_position=INT, payload=TEXT, reason=TEXT
        )
        return self.log("quarantined_pages", schema)

    @cached_property
    def quarantined_records(self) -> KeyedTable:
        """Landed records without a control number."""
        return self.table(
            "quarantined_records", struct_of(LANDED_RECORD, reason=TEXT), "record_id"
        )

    @cached_property
    def quarantined_documents(self) -> KeyedTable:
        """Bronze documents rejected by the latest rebuild."""
        return self.table(
            "quarantined_documents", struct_of(DOCUMENT, reason=TEXT), KEY
        )

    @cached_property
    def quarantined_letters(self) -> KeyedTable:
        """Dead letters that cannot be recovered by replay."""
        return self.table(
            "quarantined_letters", struct_of(DEAD_LETTER, reason=TEXT), "letter_id"
        )

    @cached_property
    def quarantined_parked(self) -> KeyedTable:
        """Unrecoverable messages from dead-letter topics."""
        schema = struct_of(
            ORIGIN, stage_name=TEXT, version=VERSION, msg_value=TEXT, reason=TEXT
        )
        return self.table(
            "quarantined_parked", schema, "stage_name", "version", *ORIGIN.names
        )
