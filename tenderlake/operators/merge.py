"""Change detection and upsert logic for incoming and stored rows. Key matching is null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.joins import join_null_safe


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with a few examples if any key is duplicated."""
    duplicates = df.groupBy(*keys).count().where(F.col("count") > 1).take(3)
    if duplicates:
        raise DuplicateKeyError(
            f"({', '.join(keys)}) is not unique, for example: {duplicates}"
        )


def find_unmatched_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `left` rows whose key is not in `right`, such as new incoming or stale stored rows."""
    return join_null_safe(left, right.select(*keys), keys, "left_anti")


def compare_with_stored(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Add the matching `stored` row as a struct, and the sorted names of the `changed_fields`.

    `stored` is null for a new key. The comparison is null-safe and covers only the columns of
    `incoming` that are not in `ignore`.

    Both sides are shuffled by key and never broadcast. Spark greatly underestimates the size of
    rows decoded from JSON, and would otherwise broadcast even a large table through the driver.
    """
    stored_structs = stored.select(
        *keys, F.struct(*stored.columns).alias("stored")
    ).hint("merge")
    differences = [
        F.when(~F.col(column).eqNullSafe(F.col(f"stored.{column}")), column)
        for column in sorted(set(incoming.columns) - {*keys, *ignore})
    ]
    return join_null_safe(incoming, stored_structs, keys, "left").withColumn(
        "changed_fields", F.array_compact(F.array(*differences))
    )


def merge_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the full upserted row for each incoming key, with its `outcome`.

    Columns in `incoming` overwrite stored values, even with nulls; other columns keep their
    stored value. The outcome is `inserted`, `updated` or `unchanged`, or `outdated` if the
    incoming `version` is older than the stored one.
    """
    is_outdated = F.lit(False)
    if "version" in incoming.columns:
        is_outdated = F.col("version") < F.col("stored.version")
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(is_outdated, "outdated")
        .when(F.size("changed_fields") > 0, "updated")
        .otherwise("unchanged")
    )
    merged_columns = [
        name if name in incoming.columns else f"stored.{name}"
        for name in stored.columns
    ]
    return compare_with_stored(incoming, stored, keys, ignore).select(
        *merged_columns, outcome.alias("outcome")
    )
