"""Anomaly detection reports. All functions expect the current version of each notice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.execution import materialize
from tenderlake.functions.dates import parse_publication_date
from tenderlake.functions.money import (
    LOWEST_BAND_LIMIT,
    as_double,
    sum_amounts,
    sum_values,
    round_to_cents,
)
from tenderlake.functions.text import normalize_text, is_non_empty
from tenderlake.operators.joins import broadcast_if_small, join_null_safe, salted_join
from tenderlake.operators.notices import filter_dated_notices
from tenderlake.operators.ordered import join_next_event, compute_median_bounds
from tenderlake.schemas import AGENCY, CANCELLED_STATUSES, DIRECT_PURCHASE, KEY, VALUE

# Allow for floating-point error: in double precision, 115 / 1.15 is slightly above 100.
_DIVISION_TOLERANCE = 1e-15


def value_outliers(notices: DataFrame, factor: float = 100) -> DataFrame:
    """Find notices whose value exceeds `factor` times their peer group's exact lower median.

    Peers share a sector and procurement method. Only positive values are considered.
    """
    group_keys = ("ramo_mei", "modalidade_id")
    positive_values = materialize(
        notices.where(F.col(VALUE) > 0).select(KEY, *group_keys, VALUE)
    )
    medians = compute_median_bounds(positive_values, group_keys, VALUE).select(
        *group_keys,
        F.col("value_count").alias("peer_count"),
        F.col("lower_middle").alias("peer_median"),
    )
    return (
        join_null_safe(
            positive_values, broadcast_if_small(medians), group_keys, "inner"
        )
        .withColumn("times_median", F.col(VALUE) / F.col("peer_median"))
        .where(F.col("times_median") > factor * (1 + _DIVISION_TOLERANCE))
    )


def split_purchases(
    notices: DataFrame, limit: float = LOWEST_BAND_LIMIT, window_days: int = 30
) -> DataFrame:
    """Find direct purchases of at most `limit` whose rolling total over `window_days` exceeds it.

    Purchases are summed per agency, municipality and sector. The window runs over daily totals, so
    each partition has at most one row per calendar day, regardless of purchase volume.
    """
    group_keys = [AGENCY, "municipio_nome", "ramo_mei"]
    is_within_limit = (F.col(VALUE) > 0) & (F.col(VALUE) <= limit)
    purchases = materialize(
        filter_dated_notices(notices)
        .where((F.col("modalidade_id") == DIRECT_PURCHASE) & is_within_limit)
        .select(KEY, *group_keys, "publication_day", VALUE)
        .dropna()
    )
    rolling_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.unix_date("publication_day"))
        .rangeBetween(1 - window_days, 0)
    )
    flagged_days = (
        purchases.groupBy(*group_keys, "publication_day")
        .agg(F.count("*").alias("notices"), sum_values(VALUE).alias("amount"))
        .withColumns(
            {
                "notices": F.sum("notices").over(rolling_window),
                "amount": sum_amounts(F.col("amount"), rolling_window),
            }
        )
        .where(as_double(F.col("amount")) > limit)
    )
    return salted_join(
        purchases, flagged_days, [*group_keys, "publication_day"]
    ).select(
        KEY,
        *group_keys,
        "publication_day",
        F.col("notices").alias("window_count"),
        round_to_cents(F.col("amount")).alias("window_total"),
    )


def republished_notices(notices: DataFrame, max_gap_days: int = 60) -> DataFrame:
    """Match each cancelled notice to its `successor`, if one was published within `max_gap_days`.

    The successor is the next notice with the same agency, municipality and normalized description.
    """
    join_keys = (AGENCY, "municipio_nome", "description")
    facts = materialize(
        notices.select(
            KEY,
            AGENCY,
            "municipio_nome",
            normalize_text("objeto_compra").alias("description"),
            F.unix_date(parse_publication_date()).alias("day"),
            F.col("situacao_nome").isin(*CANCELLED_STATUSES).alias("is_cancelled"),
            VALUE,
        )
    )
    is_candidate = F.col("day").isNotNull()
    for column in join_keys:
        is_candidate &= is_non_empty(column)
    with_next_event = join_next_event(
        facts.where("is_cancelled").select(KEY, *join_keys, "day"),
        facts.where(is_candidate).select(*join_keys, "day", KEY, VALUE),
        join_keys,
        "day",
    )
    gap_days = F.col("next_event.day") - F.col("day")
    successor = F.struct(
        F.col(f"next_event.{KEY}").alias("successor"),
        gap_days.alias("days_later"),
        F.col(f"next_event.{VALUE}").alias("successor_valor"),
    )
    with_successor = with_next_event.withColumn(
        "link", F.when(gap_days <= max_gap_days, successor)
    )
    return with_successor.select(KEY, "link.*")
