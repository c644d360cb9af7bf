"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Row r of a source with n rows
stands at (r + phase) / n on a common line, where the phase is a fixed fraction per source. Each
source is thus spread evenly over the line, and any stretch of it holds the corpus's mixture.

Both rankings sort short slices and add the counted sizes of the slices before them, so no task
ever sorts a whole source. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import private_name

_SLICE_ROWS = 100_000
_MIN_SLICE_BITS, _MAX_SLICE_BITS = 10, 20

_STRATUM, _LOT, _SLICE, _ROWS, _BEFORE, _TOTAL, _PLACE = map(
    private_name, ("stratum", "lot", "slice", "rows", "before", "total", "place")
)


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    source_col: str = "source",
    identity_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard`, and its `slot` there, which counts from 0 without gaps.

    Shard sizes differ by at most one row, and some shards stay empty only if there are fewer rows
    than shards. The result depends on `seed` and the values of `identity_cols`, which may be null,
    and not on the partitioning. Rows that agree in all of them take consecutive ranks of their
    source. The rows with a null source form a source of their own.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    total = max(docs.count(), 1)
    bits = min(
        max((total // _SLICE_ROWS).bit_length(), _MIN_SLICE_BITS), _MAX_SLICE_BITS
    )
    lot = F.xxhash64(F.lit(seed), *identity_cols)
    stratum = F.coalesce(
        F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null")
    )
    shuffled = docs.withColumns({_STRATUM: stratum, _LOT: lot}).withColumn(
        _SLICE, F.shiftright(_LOT, 64 - bits)
    )
    cells = materialize_as_table(_compute_source_offsets(shuffled))

    in_source = Window.partitionBy(_STRATUM, _SLICE).orderBy(_LOT, *identity_cols)
    rank = F.col(_BEFORE) + F.row_number().over(in_source) - 1
    placed = (
        shuffled.join(cells, [_STRATUM, _SLICE])
        .withColumn(_PLACE, _fractional_rank(rank, seed))
        .withColumn(_SLICE, F.floor(F.col(_PLACE) * 2**bits))
        .drop(_LOT, _ROWS, _BEFORE, _TOTAL)
    )

    on_line = Window.partitionBy(_SLICE).orderBy(_PLACE, _STRATUM)
    position = F.col(_BEFORE) + F.row_number().over(on_line) - 1
    shard = _integer_divide(F.col("slot") * shards, total)
    return (
        placed.join(F.broadcast(_compute_global_offsets(cells, bits, seed)), _SLICE)
        .withColumn("slot", position)
        .withColumns(
            {
                "shard": shard.cast("int"),
                "slot": F.col("slot")
                - _integer_divide(shard * total + shards - 1, shards),
            }
        )
        .drop(_STRATUM, _SLICE, _PLACE, _BEFORE)
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, whose files are in slot order when taken by name.

    A large shard is written by many tasks. The path must not exist yet.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_source_offsets(shuffled: DataFrame) -> DataFrame:
    """Per slice of a source: its rows, the source's rows before it, and all the source's rows."""
    source = Window.partitionBy(_STRATUM)
    sizes = shuffled.groupBy(_STRATUM, _SLICE).agg(F.count("*").alias(_ROWS))
    return sizes.withColumns(
        {
            _BEFORE: F.sum(_ROWS).over(source.orderBy(_SLICE)) - F.col(_ROWS),
            _TOTAL: F.sum(_ROWS).over(source),
        }
    )


def _compute_global_offsets(cells: DataFrame, bits: int, seed: int) -> DataFrame:
    """The rows before each of the line's 2**bits slices, worked out from the counts alone."""
    ranks = F.explode(F.sequence(_BEFORE, F.col(_BEFORE) + F.col(_ROWS) - 1))
    cores = cells.sparkSession.sparkContext.defaultParallelism
    sizes = (
        cells.repartition(cores, _STRATUM, _SLICE)
        .select(_STRATUM, _TOTAL, ranks.alias("rank"))
        .groupBy(F.floor(_fractional_rank(F.col("rank"), seed) * 2**bits).alias(_SLICE))
        .count()
    )
    before = F.sum("count").over(Window.orderBy(_SLICE)) - F.col("count")
    return sizes.select(_SLICE, before.alias(_BEFORE))


def _fractional_rank(rank: Column, seed: int) -> Column:
    """The fractional rank. The phase keeps many small sources from piling up at one half."""
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), _STRATUM), 32) / 2**32
    return (rank + phase) / F.col(_TOTAL)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
