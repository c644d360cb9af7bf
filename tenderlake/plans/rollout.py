"""Roll out a new sector rule set to an already populated lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.lake import Lake
from tenderlake.operators.gold import BY_SECTOR
from tenderlake.operators.joins import join_null_safe
from tenderlake.plans.period_facts import refresh_periods
from tenderlake.plans.silver import ACTIVE_RULE_SET, build_silver_rows
from tenderlake.schemas import KEY, PERIOD_COLUMNS
from tenderlake.sinks.encoding import encode_silver_rows
from tenderlake.sinks.log import new_label


def roll_out_rules(lake: Lake, rules: DataFrame, rule_set: str) -> DataFrame:
    """Activate `rule_set` and reclassify every stored notice.

    Notices keep their periods and other fields. Returns the sector table with the number of
    notices that each cell gained (`moved_in`) and lost (`moved_out`); emptied cells are zeroed.

    Silver is written last because it determines which notices still need reclassifying, so an
    interrupted rollout can be completed by rerunning it.
    """
    selected_rules = rules.where(F.col("rule_set") == rule_set)
    lake.sector_rules.replace(
        selected_rules.withColumn("rule_set", F.lit(ACTIVE_RULE_SET))
    )
    reclassified = build_silver_rows(
        lake, lake.silver.read().withColumn("old_sector", F.col("ramo_mei"))
    )
    changed = materialize_as_table(
        reclassified.where(~F.col("ramo_mei").eqNullSafe(F.col("old_sector")))
    )

    lake.sector_corrections.upsert(changed)
    move_counts = _reclassify_gold(lake, changed.select(KEY, "ramo_mei"))
    messages = encode_silver_rows(changed).withColumn("is_reclassified", F.lit(True))
    lake.transformed_topic.publish(messages)
    lake.silver.upsert(changed)

    cells = lake.gold(BY_SECTOR).read().select(*BY_SECTOR.schema.names)
    return join_null_safe(cells, move_counts, BY_SECTOR.keys, "left").fillna(
        0, ["moved_in", "moved_out"]
    )


def _reclassify_gold(lake: Lake, new_sectors: DataFrame) -> DataFrame:
    """Update each notice's sector in every period and return the move counts per cell."""
    table = lake.period_facts
    label = new_label()
    sector = F.col("ramo_mei")
    active_facts = table.read().where(F.col("facts").isNotNull())
    affected_facts = materialize_as_table(active_facts.join(new_sectors, KEY))
    corrected_columns = {
        name: F.col(name).withField("ramo_mei", sector) for name in ("facts", "before")
    }
    table.upsert(affected_facts.withColumns(corrected_columns), label)
    refresh_periods(
        lake, table.partitions_written_by(label), label, [BY_SECTOR], zero_emptied=True
    )

    is_move_in = F.col("enters")
    sector_by_direction = F.create_map(
        F.lit(True), sector, F.lit(False), "facts.ramo_mei"
    )
    return (
        affected_facts.where(~sector.eqNullSafe(F.col("facts.ramo_mei")))
        .select(
            *PERIOD_COLUMNS,
            "facts.uf",
            F.explode(sector_by_direction).alias("enters", "ramo_mei")
        )
        .groupBy(*BY_SECTOR.keys)
        .agg(
            F.count_if(is_move_in).alias("moved_in"),
            F.count_if(~is_move_in).alias("moved_out"),
        )
    )
