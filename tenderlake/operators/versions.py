"""Version comparison and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.schemas import VERSION


def make_version(
    seen_at: Column | str, source_id: Column | str, position: Column | str
) -> Column:
    """Build a `version` struct. Records seen later compare greater."""
    return F.struct(seen_at, source_id, position).cast(VERSION)


def pick_newer_version(incoming: Column, existing: Column) -> Column:
    """Return `incoming`, unless both structs have a `version` and `existing` is newer."""
    return F.when(incoming["version"] < existing["version"], existing).otherwise(
        incoming
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by `order_by`. Nulls sort as oldest."""
    return top_per_group(
        df, keys, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the earliest row per key by `order_by`."""
    return top_per_group(
        df, keys, [F.asc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark plans this with a partial group limit: each map task emits at most `limit` rows per
    key, so the rows of a heavily skewed key are never all shuffled to one task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)
