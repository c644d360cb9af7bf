"""State and sector metrics beyond the five Gold tables. All reports take current notices."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.execution import materialize, materialize_as_table
from tenderlake.functions.money import (
    to_amount,
    as_double,
    sum_amounts,
    sum_values,
    round_to_cents,
)
from tenderlake.operators.gold import with_dimensions
from tenderlake.operators.joins import join_null_safe
from tenderlake.operators.notices import filter_dated_notices
from tenderlake.operators.versions import top_per_group
from tenderlake.schemas import AGENCY, VALUE

MARKET_KEYS = ("uf", "ramo_mei")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_CUBE_DIMENSIONS = ("uf", "ramo_mei", "faixa_valor", "situacao_nome")


def dashboard_cube(notices: DataFrame, rows_per_task: int = 50_000) -> DataFrame:
    """Build a cube of totals and exact distinct agency counts by state, sector, band and status.

    Notices are pre-aggregated per agency and cell, then materialized to shared storage. Totals for
    all 16 grouping sets are rolled up from the finest grain. Distinct counts cannot be rolled up,
    so the data is repartitioned by agency into tasks of about `rows_per_task` pre-aggregated rows,
    making the per-task counts additive. Larger inputs increase the task count, not the task size.
    """
    per_agency = materialize_as_table(
        with_dimensions(notices)
        .groupBy(*_CUBE_DIMENSIONS, AGENCY)
        .agg(F.count("*").alias("notices"), sum_values(VALUE).alias("amount"))
    )
    totals = per_agency.groupBy(*_CUBE_DIMENSIONS).agg(
        F.sum("notices").alias("notices"), sum_amounts(F.col("amount")).alias("amount")
    )
    # By default, Spark would size these partitions for the row count before the 16x expansion.
    default_parallelism = notices.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, ceil(per_agency.count() / rows_per_task))
    agency_counts = (
        _expand_grouping_sets(
            per_agency.select(*_CUBE_DIMENSIONS, AGENCY).repartition(
                num_partitions, AGENCY
            )
        )
        .distinct()
        .groupBy("subset", *_CUBE_DIMENSIONS)
        .agg(F.count(AGENCY).alias("agencies"))
    )
    cube = (
        _expand_grouping_sets(totals)
        .unionByName(agency_counts, allowMissingColumns=True)
        .groupBy("subset", *_CUBE_DIMENSIONS)
        .agg(
            F.sum("notices").alias("total_contratacoes"),
            round_to_cents(sum_amounts(F.col("amount"))).alias("valor_total"),
            F.sum("agencies").alias("orgaos_distintos"),
        )
    )
    grouped_by = F.concat_ws(
        ",", *[F.when(_is_in_grouping_set(name), name) for name in _CUBE_DIMENSIONS]
    )
    return cube.select(grouped_by.alias("grouped_by"), *cube.drop("subset").columns)


def monthly_trend(notices: DataFrame) -> DataFrame:
    """Compute totals, month-over-month growth and YTD value per market and publication month."""
    monthly_totals = (
        filter_dated_notices(notices)
        .groupBy(*MARKET_KEYS, F.trunc("publication_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("total_contratacoes"),
            round_to_cents(sum_values(VALUE)).alias("valor_total"),
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy(*MARKET_KEYS).orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(*MARKET_KEYS, F.year("month_start")).orderBy(
        "month_start"
    )
    previous_total = F.zeroifnull(
        F.sum("total_contratacoes").over(previous_month_window)
    )
    year_to_date = sum_amounts(to_amount(F.col("valor_total")), ytd_window)
    return monthly_totals.withColumn("previous_total", previous_total).withColumns(
        {
            "growth_ratio": F.try_divide("total_contratacoes", "previous_total"),
            "valor_year_to_date": round_to_cents(year_to_date),
        }
    )


def rolling_state_activity(notices: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling totals and exact distinct agency counts per state and publication day.

    The window covers the trailing `days`. To avoid collecting sets of agencies, the distinct count
    is a running sum of deltas: +1 on each day an agency publishes, and -1 when it publishes again
    or that day falls out of the window.
    """
    activity = (
        filter_dated_notices(notices)
        .groupBy("uf", AGENCY, F.unix_date("publication_day").alias("day"))
        .agg(F.count("*").alias("notices"), sum_values(VALUE).alias("amount"))
    )
    # The window partitions below have at most one row per calendar day.
    next_day = F.lead("day").over(Window.partitionBy("uf", AGENCY).orderBy("day"))
    agency_delta = F.col(AGENCY).isNotNull().cast("int")
    start_event = F.struct("day", agency_delta.alias("step"), "notices", "amount")
    end_event = F.struct(
        F.least("next_day", F.col("day") + days).alias("day"),
        (-agency_delta).alias("step"),
        F.lit(0).alias("notices"),
        F.lit(None).alias("amount"),
    )
    daily_totals = (
        activity.withColumn("next_day", next_day)
        .select("uf", F.inline(F.array(start_event, end_event)))
        .groupBy("uf", "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum("notices").alias("notices"),
            sum_amounts(F.col("amount")).alias("amount"),
        )
    )
    cumulative_window = Window.partitionBy("uf").orderBy("day")
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    report = daily_totals.select(
        "uf",
        F.date_from_unix_date("day").alias("publication_day"),
        F.sum("notices").over(rolling_window).alias("total_contratacoes"),
        round_to_cents(sum_amounts(F.col("amount"), rolling_window)).alias(
            "valor_total"
        ),
        F.sum("step").over(cumulative_window).alias("orgaos_distintos"),
        "notices",
    )
    return report.where(F.col("notices") > 0).drop("notices")


def top_agencies(notices: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` agencies per market by total positive value, with market share."""
    agency_totals = materialize(
        notices.where(F.col(AGENCY).isNotNull() & (F.col(VALUE) > 0))
        .groupBy(*MARKET_KEYS, AGENCY)
        .agg(
            F.count("*").alias("total_contratacoes"), sum_values(VALUE).alias("amount")
        )
        .withColumn("valor_total", round_to_cents(F.col("amount")))
    )
    market_totals = agency_totals.groupBy(*MARKET_KEYS).agg(
        as_double(sum_amounts(F.col("amount"))).alias("size")
    )
    order_by = [F.desc("valor_total"), F.asc(AGENCY)]
    top_ranked = top_per_group(
        agency_totals, MARKET_KEYS, order_by, count, "market_rank"
    )
    return join_null_safe(top_ranked, market_totals, MARKET_KEYS, "inner").select(
        *MARKET_KEYS,
        "market_rank",
        AGENCY,
        "total_contratacoes",
        "valor_total",
        F.try_divide(as_double(F.col("amount")), "size").alias("market_share"),
    )


def value_quantiles(
    notices: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of non-null values per market using bounded-size sketches.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the count.
    """
    estimates = F.percentile_approx(
        VALUE, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        notices.where(F.col(VALUE).isNotNull())
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping set (`subset`), nulling the dimensions outside that set.

    Unlike `cube`, this lets Spark reuse the partitioning of `df` on any non-dimension column.
    """
    expanded = df.withColumn(
        "subset", F.explode(F.lit(list(range(2 ** len(_CUBE_DIMENSIONS)))))
    )
    return expanded.withColumns(
        {
            name: F.when(_is_in_grouping_set(name), F.col(name))
            for name in _CUBE_DIMENSIONS
        }
    )


def _is_in_grouping_set(dimension: str) -> Column:
    """Check whether the bit for `dimension` is set in the `subset` bitmask."""
    return F.col("subset").bitwiseAND(1 << _CUBE_DIMENSIONS.index(dimension)) != 0
