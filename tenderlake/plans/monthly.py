"""Incrementally maintain the cumulative monthly Gold series.

Each batch subtracts its notices from their previous cells and adds them to their current ones.
Subtotals (shares) are stored per cell and agency, so rolling them up gives exact totals and
distinct agency counts without re-aggregating a month's notices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.money import to_amount, sum_amounts, round_to_cents
from tenderlake.lake import Lake
from tenderlake.operators.gold import BY_MONTH, with_update_timestamp
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.versions import pick_newer_version
from tenderlake.schemas import AGENCY, KEY, VALUE


def record_in_months(
    lake: Lake, notices: DataFrame, label: str, zero_emptied: bool
) -> None:
    """Upsert `notices` into the monthly facts and refresh the affected cells.

    `notices` must be unique by control number. An interrupted previous write is completed first.
    """
    table = lake.monthly_facts
    for previous_label in table.labels()[-1:]:
        _refresh_monthly_series(lake, previous_label, zero_emptied)
    updates = notices.select(
        KEY, F.struct(*table.schema["facts"].dataType.names).alias("facts")
    )
    if table.exists():
        existing = table.near(notices).select(KEY, F.col("facts").alias("before"))
        latest_facts = pick_newer_version(F.col("facts"), F.col("before"))
        updates = updates.join(existing, KEY, "left").withColumn("facts", latest_facts)
    table.upsert(updates, label)
    _refresh_monthly_series(lake, label, zero_emptied)


def _refresh_monthly_series(lake: Lake, label: str, zero_emptied: bool) -> None:
    subtotals = lake.monthly_shares
    series = lake.gold(BY_MONTH)
    if label in series.labels():
        return
    has_existing_subtotals = subtotals.exists()
    subtotals.upsert(_recompute_affected_shares(lake, label), label)
    current_subtotals = subtotals.written_by(label)
    if has_existing_subtotals:
        month_subtotals = subtotals.read(
            partitions=subtotals.partitions_written_by(label)
        )
        affected_keys = current_subtotals.select(*BY_MONTH.keys).distinct()
        current_subtotals = join_null_safe(
            month_subtotals, affected_keys, BY_MONTH.keys, "left_semi"
        )
    cells = current_subtotals.groupBy(*BY_MONTH.keys).agg(
        F.sum("notices").alias("total_contratacoes"),
        round_to_cents(sum_amounts(F.col("amount"))).alias("valor_total"),
        F.count(F.when(F.col("notices") > 0, F.col(AGENCY))).alias("orgaos_distintos"),
    )
    if not zero_emptied:
        cells = cells.where(F.col("total_contratacoes") > 0)
    series.upsert(with_update_timestamp(cells), label)


def _recompute_affected_shares(lake: Lake, label: str) -> DataFrame:
    """Return updated subtotals for each cell and agency that gained or lost a notice in this write."""
    subtotals = lake.monthly_shares
    signed_facts = F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "facts"))
    amount = to_amount(F.col("notices") * F.col(VALUE))
    deltas = (
        lake.monthly_facts.written_by(label)
        .select(signed_facts.alias("notices", "facts"))
        .where(F.col("facts").isNotNull())
        .select("notices", "facts.*")
        .select(*subtotals.keys, "notices", amount.alias("amount"))
    )
    if subtotals.exists():
        deltas = deltas.unionByName(
            subtotals.lookup(deltas.select(*subtotals.keys).distinct())
        )
    return deltas.groupBy(*subtotals.keys).agg(
        F.sum("notices").alias("notices"), sum_amounts(F.col("amount")).alias("amount")
    )
