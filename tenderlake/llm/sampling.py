"""Bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most `max_rows` distinct rows by hash, independently of partitioning.

    Rows are pre-filtered on the hash, so all tasks together emit about twice the sample size
    instead of a full sample each.
    """
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE))
    sampled = df.where(row_hash < int(fraction * _HASH_RANGE)).distinct()
    return sampled.orderBy(row_hash, *df.columns).limit(max_rows)
