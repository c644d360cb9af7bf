"""Detect hot keys, which have too many rows for one task, and process them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_SETTING = "spark.tenderlake.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

# A key outside the top 1,000 has under 0.1% of the rows and does not need splitting.
_MAX_HOT_KEYS = 1000
_PROBED_ROWS_PER_HOT_KEY = 100


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    Key counts are estimated from a sample. The predicate only affects how rows are partitioned,
    never which rows are processed, so an inaccurate estimate cannot change a result.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _PROBED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    hot_keys = key_counts.where(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    hashes = [row.key_hash for row in hot_keys.take(_MAX_HOT_KEYS)]
    return key_hash.isin(hashes) if hashes else None


def reduce_per_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply `aggregate`, whose steps group by `keys` plus progressively fewer other columns.

    Non-hot keys are repartitioned first so that all steps share one shuffle. Hot keys are
    shuffled at each step, after partial aggregation has reduced them. Hot keys are detected in
    `probe`, which defaults to `df`.
    """
    is_hot = build_hot_key_predicate(df if probe is None else probe, keys)
    if is_hot is None:
        return aggregate(df.repartition(*keys))
    return aggregate(df.where(~is_hot).repartition(*keys)).union(
        aggregate(df.where(is_hot))
    )
