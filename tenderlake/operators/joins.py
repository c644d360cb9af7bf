"""Join helpers for nullable keys, inputs of unknown size and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tenderlake.execution import materialize
from tenderlake.operators.skew import build_hot_key_predicate

MAX_BROADCAST_ROWS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns of `left`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def lookup_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `right` has few enough rows, and a salted join otherwise.

    `right` should be narrow and already materialized.
    """
    if right.count() <= MAX_BROADCAST_ROWS:
        return left.join(F.broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left` across all cores.

    Only `right` rows with hot keys are replicated. `left` is read twice, so cache it if it is
    expensive to compute.
    """
    is_hot_key = build_hot_key_predicate(left, keys)
    if is_hot_key is None:
        return left.join(right, list(keys), how)
    num_salts = F.when(
        is_hot_key, left.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salt_column = "_salt" + "_" * max(map(len, left.columns + right.columns))
    salted_left = left.withColumn(
        salt_column, F.pmod(F.hash(*_hashable_columns(left)), num_salts)
    )
    replicated_right = right.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, salt_column], how).drop(
        salt_column
    )


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return quoted column names, excluding columns containing unhashable map or variant types."""
    names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return ["`" + name.replace("`", "``") + "`" for name in names]


def get_min_max_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the min and max of an integer or timestamp column as literals, or nulls if empty.

    Filtering the stored side of a join by a batch's bounds lets the scan skip out-of-range files.
    """
    is_timestamp = isinstance(rows.schema[column].dataType, TimestampType)
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    bounds = [
        F.lit(bound).cast("bigint")
        for bound in rows.agg(F.min(value), F.max(value)).first()
    ]
    lower_bound, upper_bound = (
        map(F.timestamp_micros, bounds) if is_timestamp else bounds
    )
    return lower_bound, upper_bound
