"""Profiles, entity resolution and distinct counts for purchasing agencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tenderlake.execution import materialize
from tenderlake.functions.money import sum_values, round_to_cents
from tenderlake.functions.sectors import SECTORS
from tenderlake.functions.text import normalize_text, is_non_empty
from tenderlake.lake import Lake
from tenderlake.operators.components import find_component_roots
from tenderlake.operators.gold import grouping_set_name
from tenderlake.operators.joins import salted_join
from tenderlake.operators.notices import filter_dated_notices, flatten
from tenderlake.operators.ordered import compute_median_bounds
from tenderlake.schemas import (
    AGENCY,
    BIGINT,
    CANCELLED_STATUSES,
    DATE,
    TEXT,
    VALUE,
    struct_of,
)
from tenderlake.sinks.keyed_table import KeyedTable

DAILY_SKETCH = struct_of(
    uf=TEXT, publication_day=DATE, notices=BIGINT, agencies=BinaryType()
)

# 2^14 registers: 16 kB per sketch at most, and a standard error of 0.8 percent.
_SKETCH_BITS = 14
_GROUPING_SETS = {
    "uf,month": ("uf", "month_start"),
    "uf": ("uf",),
    "month": ("month_start",),
    "all": (),
}


def build_agency_profiles(notices: DataFrame) -> DataFrame:
    """Build one agency profile per tax ID.

    Each profile has the latest non-empty name, notice, cancellation and state counts, total and
    exact median value, and most frequent sector.
    """
    facts = materialize(
        notices.where(F.col(AGENCY).isNotNull()).select(
            AGENCY, "razao_social", "uf", "situacao_nome", "ramo_mei", VALUE, "version"
        )
    )
    name_version = F.when(is_non_empty("razao_social"), F.col("version"))
    sector_ranks = [
        F.struct(
            (-F.count_if(F.col("ramo_mei") == name)).alias("rank"),
            F.lit(name).alias("name"),
        )
        for name in SECTORS
    ]
    totals = facts.groupBy(AGENCY).agg(
        F.max_by("razao_social", name_version).alias("razao_social"),
        F.count("*").alias("total_contratacoes"),
        F.count_if(F.col("situacao_nome").isin(*CANCELLED_STATUSES)).alias("cancelled"),
        F.count_distinct("uf").alias("state_count"),
        round_to_cents(sum_values(VALUE)).alias("valor_total"),
        F.least(*sector_ranks)["name"].alias("main_sector"),
    )
    median = F.col("lower_middle") / 2 + F.col("upper_middle") / 2
    return totals.join(
        compute_median_bounds(facts, [AGENCY], VALUE), AGENCY, "left"
    ).select(*totals.columns[:-1], median.alias("valor_mediano"), "main_sector")


def resolve_agency_identities(records: DataFrame) -> DataFrame:
    """Group tax IDs into connected components, linking those that share a name and municipality."""
    identities = materialize(
        flatten(records)
        .select(AGENCY, "razao_social", "municipio_nome")
        .distinct()
        .select(
            F.regexp_replace(AGENCY, "[^0-9]", "").alias("tax_id"),
            normalize_text("razao_social").alias("name"),
            normalize_text("municipio_nome").alias("town"),
        )
        .where(is_non_empty("tax_id"))
    )
    # Edges to the minimum tax ID per name and municipality give the same components as all pairs.
    matchable = identities.where(is_non_empty("name") & is_non_empty("town"))
    min_tax_ids = matchable.groupBy("name", "town").agg(F.min("tax_id").alias("anchor"))
    edges = salted_join(matchable, min_tax_ids, ["name", "town"]).select(
        "tax_id", "anchor"
    )
    roots = find_component_roots(edges).toDF("tax_id", "group_id")

    members = materialize(
        roots.union(identities.select("tax_id", "tax_id"))
        .groupBy("tax_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"]).select(
        "tax_id", "group_id", "group_size"
    )


def store_daily_sketches(lake: Lake, notices: DataFrame) -> KeyedTable:
    """Upsert a notice count and a mergeable agency HLL sketch per state and publication date."""
    # Sketches ignore empty strings, so hash the tax IDs to count an empty one as an agency too.
    sketch = F.hll_sketch_agg(
        F.when(F.col(AGENCY).isNotNull(), F.xxhash64(AGENCY)), _SKETCH_BITS
    )
    table = lake.table("agency_sketches", DAILY_SKETCH, "uf", "publication_day")
    table.upsert(
        filter_dated_notices(notices)
        .groupBy(*table.keys)
        .agg(F.count("*").alias("notices"), sketch.alias("agencies"))
    )
    return table


def estimate_distinct_agencies(sketches: DataFrame) -> DataFrame:
    """Count notices and estimate distinct agencies by state and month, state, month and overall."""
    dimensions = ("uf", "month_start")
    aggregates = (
        sketches.withColumn("month_start", F.trunc("publication_day", "month"))
        .groupingSets(list(_GROUPING_SETS.values()), *dimensions)
        .agg(
            grouping_set_name(_GROUPING_SETS, dimensions).alias("grouped_by"),
            F.sum("notices").alias("total_contratacoes"),
            F.hll_sketch_estimate(F.hll_union_agg("agencies")).alias("orgaos_aprox"),
        )
    )
    return aggregates.select(
        "grouped_by", *dimensions, "total_contratacoes", "orgaos_aprox"
    )
