"""Reports on the notice history that upserts overwrite. All reports take landed records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import utc_day, utc_month
from tenderlake.functions.money import (
    sum_amounts,
    sum_values,
    round_to_cents,
    value_band,
)
from tenderlake.operators.notices import LANDING_ORDER, get_notice_versions, with_sector
from tenderlake.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_sum,
    slice_hot_groups,
)
from tenderlake.operators.skew import reduce_per_key
from tenderlake.operators.versions import latest_per_key
from tenderlake.schemas import CANCELLED_STATUSES, KEY, VALUE


def build_status_intervals(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 status intervals per notice, each valid until the next status change."""
    versions = get_notice_versions(records).select(KEY, *LANDING_ORDER, "situacao_nome")
    with_previous = with_running_aggregates(
        slice_hot_groups(versions, [KEY], LANDING_ORDER),
        [KEY],
        LANDING_ORDER,
        previous=running_max(F.struct(*LANDING_ORDER, "situacao_nome")),
    )
    is_duplicate = F.col("record_id").eqNullSafe(F.col("previous.record_id"))
    is_same_status = F.col("previous").isNotNull() & (
        F.col("situacao_nome").eqNullSafe(F.col("previous.situacao_nome"))
    )
    numbered = with_running_aggregates(
        with_previous.where(~is_duplicate).withColumn(
            "opens", (~is_same_status).cast("int")
        ),
        [KEY],
        LANDING_ORDER,
        earlier_spells=running_sum(F.col("opens")),
    )

    # Also assign the first row of each interval to the previous interval to set its `valid_to`.
    interval_number = F.col("earlier_spells") + F.col("opens")
    exploded = numbered.withColumn(
        "spell_no",
        F.explode(F.sequence(F.greatest("earlier_spells", F.lit(1)), interval_number)),
    )
    is_in_interval = F.col("spell_no") == interval_number
    intervals = exploded.groupBy(KEY, "spell_no").agg(
        F.max(F.when(is_in_interval, F.col("situacao_nome"))).alias("situacao_nome"),
        F.min("collected_at").alias("valid_from"),
        F.max(F.when(~is_in_interval, F.col("collected_at"))).alias("valid_to"),
        F.count_if(is_in_interval).alias("sightings"),
    )
    return intervals.withColumn("spell_no", F.col("spell_no").cast("int"))


def value_revisions(records: DataFrame) -> DataFrame:
    """Return notices whose first and last non-null values differ, with the band of each value."""
    sort_key = F.struct(*LANDING_ORDER)
    first_value = F.col("first_valor")
    last_value = F.col("last_valor")
    return (
        get_notice_versions(records)
        .where(F.col(VALUE).isNotNull())
        .groupBy(KEY)
        .agg(F.min_by(VALUE, sort_key), F.max_by(VALUE, sort_key))
        .toDF(KEY, "first_valor", "last_valor")
        .where(first_value != last_value)
        .withColumns(
            {
                "first_faixa": value_band(first_value),
                "last_faixa": value_band(last_value),
            }
        )
    )


def cancellation_curve(records: DataFrame) -> DataFrame:
    """Estimate the share of notices not yet cancelled, by sector and days since first collection.

    Uses the Kaplan-Meier estimator: notices not cancelled by the last collection day are
    right-censored on that day. Returns one row per sector and age with at least one cancellation.
    """
    day = utc_day("collected_at")
    is_cancelled = F.col("situacao_nome").isin(*CANCELLED_STATUSES)
    observation_end = F.coalesce("cancelled_on", records.agg(F.max(day)).scalar())
    counts_by_age = (
        with_sector(get_notice_versions(records))
        .groupBy(KEY)
        .agg(
            F.min_by("ramo_mei", F.struct(*LANDING_ORDER)).alias("ramo_mei"),
            F.min(day).alias("first_seen"),
            F.min(F.when(is_cancelled, day)).alias("cancelled_on"),
        )
        .withColumn("age_days", F.datediff(observation_end, "first_seen"))
        .groupBy("ramo_mei", "age_days")
        .agg(F.count("*").alias("leaving"), F.count("cancelled_on").alias("cancelled"))
    )
    # Window partitions stay small: one row per day of age.
    sector_window = Window.partitionBy("ramo_mei")
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(
        sector_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("leaving").over(sector_window.orderBy(F.desc("age_days")))
        )
        .where(F.col("cancelled") > 0)
        .select(
            "ramo_mei",
            "age_days",
            "at_risk",
            "cancelled",
            survival.alias("standing_share"),
        )
    )


def status_at_month_end(records: DataFrame) -> DataFrame:
    """Return totals by state and status as of the end of each month with collected records."""
    versions = get_notice_versions(records).withColumn(
        "known_from", utc_month("collected_at")
    )
    intervals = (
        reduce_per_key(versions, [KEY], _month_end_versions)
        .groupBy("uf", "situacao_nome", "known_from", "replaced_in")
        .agg(F.count("*").alias("notices"), sum_values(VALUE).alias("amount"))
    )

    def is_current_as_of(month: Column) -> Column:
        still_current = F.col("replaced_in").isNull() | (month < F.col("replaced_in"))
        return (month >= F.col("known_from")) & still_current

    report_months = records.agg(F.collect_set(utc_month("collected_at"))).scalar()
    return (
        intervals.withColumn("months", report_months)
        .withColumn("month_start", F.explode(F.filter("months", is_current_as_of)))
        .groupBy("month_start", "uf", "situacao_nome")
        .agg(
            F.sum("notices").alias("total_contratacoes"),
            round_to_cents(sum_amounts(F.col("amount"))).alias("valor_total"),
        )
    )


def _month_end_versions(versions: DataFrame) -> DataFrame:
    monthly_latest = latest_per_key(versions, [KEY, "known_from"], LANDING_ORDER)
    # Each window partition has at most one row per month, however often a notice was collected.
    replaced_in = F.lead("known_from").over(
        Window.partitionBy(KEY).orderBy("known_from")
    )
    return monthly_latest.withColumn("replaced_in", replaced_in)
