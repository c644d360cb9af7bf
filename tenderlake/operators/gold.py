"""Definitions of the five Gold aggregate tables, and a single-pass aggregation to compute them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.functions.dates import period_label, parse_publication_date
from tenderlake.functions.money import (
    sum_amounts,
    sum_values,
    round_to_cents,
    value_band,
)
from tenderlake.schemas import (
    AGENCY,
    BIGINT,
    DOUBLE,
    INT,
    PERIOD_COLUMNS,
    TEXT,
    VALUE,
    struct_of,
)

# A cell is one aggregate row of one target table. Cells of all targets share this schema.
CELL_KEY_SCHEMA = struct_of(
    target=TEXT,
    periodo_inicio=TEXT,
    periodo_fim=TEXT,
    uf=TEXT,
    ramo_mei=TEXT,
    faixa_valor=TEXT,
    situacao_nome=TEXT,
    ano=INT,
    mes=INT,
)
CELL_MEASURES_SCHEMA = struct_of(
    total_contratacoes=BIGINT,
    valor_total=DOUBLE,
    valor_maximo=DOUBLE,
    orgaos_distintos=BIGINT,
)
CELL_SCHEMA = struct_of(CELL_KEY_SCHEMA, CELL_MEASURES_SCHEMA)


@dataclass(frozen=True)
class Target:
    """A Gold table definition. Every table has a count and a total measure.

    `shown_by` lists the report's sort columns; a `-` prefix means descending.
    """

    name: str
    keys: tuple[str, ...]
    shown_by: tuple[str, ...]
    extra_measures: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        columns = (
            *self.keys,
            "total_contratacoes",
            "valor_total",
            *self.extra_measures,
        )
        return StructType([CELL_SCHEMA[column] for column in columns])

    def pick(self, cells: DataFrame) -> DataFrame:
        """Select this target's rows and columns from the combined cells."""
        return cells.where(F.col("target") == self.name).select(*self.schema.names)

    def report(self, df: DataFrame) -> DataFrame:
        """Sort this target's rows for display. Stored tables are keyed and need no sort."""
        order = [
            F.desc(name[1:]) if name[0] == "-" else F.asc(name)
            for name in self.shown_by
        ]
        return df.select(*self.schema.names).orderBy(*order, *self.keys)


BY_SECTOR = Target(
    "gold_area_de_servico",
    keys=(*PERIOD_COLUMNS, "uf", "ramo_mei"),
    shown_by=("uf", "-total_contratacoes"),
    extra_measures=("valor_maximo",),
)
BY_STATE = Target(
    "gold_estado",
    keys=(*PERIOD_COLUMNS, "uf"),
    shown_by=("-total_contratacoes",),
    extra_measures=("orgaos_distintos",),
)
BY_BAND = Target(
    "gold_faixa_de_valor",
    keys=(*PERIOD_COLUMNS, "uf", "faixa_valor"),
    shown_by=("uf", "faixa_valor"),
)
BY_STATUS = Target(
    "gold_situacao",
    keys=(*PERIOD_COLUMNS, "uf", "situacao_nome"),
    shown_by=("uf", "-total_contratacoes"),
)
BY_MONTH = Target(
    "gold_por_mes",
    keys=("uf", "ano", "mes"),
    shown_by=("uf", "ano", "mes"),
    extra_measures=("orgaos_distintos",),
)
PERIOD_TARGETS = (BY_SECTOR, BY_STATE, BY_BAND, BY_STATUS)
TARGETS = (*PERIOD_TARGETS, BY_MONTH)


def with_dimensions(notices: DataFrame) -> DataFrame:
    """Add the value band, the purchase year `ano` and the publication month `mes`."""
    return notices.withColumns(
        {
            "faixa_valor": value_band(F.col(VALUE)),
            "ano": F.col("ano_compra"),
            "mes": F.month(parse_publication_date()),
        }
    )


def with_period(
    notices: DataFrame, first_day: Column, last_day: Column | None = None
) -> DataFrame:
    """Label rows with a collection period (one day by default), without filtering them."""
    days = (first_day, first_day if last_day is None else last_day)
    return notices.withColumns(dict(zip(PERIOD_COLUMNS, map(period_label, days))))


def with_update_timestamp(cells: DataFrame) -> DataFrame:
    """Add the write timestamp as `data_atualizacao`."""
    return cells.withColumn("data_atualizacao", F.current_timestamp())


def grouping_set_name(
    grouping_sets: dict[str, Sequence[str]], columns: Sequence[str]
) -> Column:
    """Return an aggregate expression for the name of a row's grouping set over `columns`."""
    entries = []
    for name, members in grouping_sets.items():
        bitmask = "".join("0" if column in members else "1" for column in columns)
        entries += [F.lit(int(bitmask, 2)), F.lit(name)]
    return F.create_map(*entries)[F.grouping_id().cast("int")]


def aggregate_gold_cells(
    notices: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Aggregate notices with dimension and period columns into the combined cells of `targets`.

    The notices are scanned once. Only targets that count distinct agencies are first grouped by
    agency; map-side aggregation reduces the others to a few cells before the shuffle.
    """
    agency_count_targets = [
        target.name for target in targets if "orgaos_distintos" in target.extra_measures
    ]
    max_value_targets = [
        target.name for target in targets if "valor_maximo" in target.extra_measures
    ]
    grouping_sets = {
        target.name: (
            (*target.keys, AGENCY)
            if target.name in agency_count_targets
            else target.keys
        )
        for target in targets
    }
    columns = list(
        dict.fromkeys(
            column for members in grouping_sets.values() for column in members
        )
    )
    cells = notices.groupingSets(list(grouping_sets.values()), *columns).agg(
        grouping_set_name(grouping_sets, columns).alias("target"),
        F.count("*").alias("total_contratacoes"),
        sum_values(VALUE).alias("amount"),
        F.max(VALUE).alias("largest"),
    )
    target = F.col("target")
    if agency_count_targets:
        cells = cells.groupBy(
            "target", *[column for column in columns if column != AGENCY]
        ).agg(
            F.sum("total_contratacoes").alias("total_contratacoes"),
            sum_amounts(F.col("amount")).alias("amount"),
            F.max("largest").alias("largest"),
            F.when(target.isin(agency_count_targets), F.count(AGENCY)).alias(
                "orgaos_distintos"
            ),
        )
    measures = {"valor_total": round_to_cents(F.col("amount"))}
    if max_value_targets:
        measures["valor_maximo"] = F.when(
            target.isin(max_value_targets), F.zeroifnull(F.round("largest", 2))
        )
    return cells.withColumns(measures).to(CELL_SCHEMA)
