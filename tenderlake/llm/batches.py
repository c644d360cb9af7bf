"""Helpers for applying vectorized functions to a text column in size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake.execution import setting, materialize_as_table

SLICE_BYTES = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def materialize_in_batches(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, capping the size of Arrow batches sent to Python."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with setting(df.sparkSession, config_key, str(4 * SLICE_BYTES)):
        return materialize_as_table(df)


def sanitize_text(column: str) -> Column:
    """Coerce a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def private_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid5(uuid.NAMESPACE_OID, f'{__package__}.{prefix}').hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Much faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers, where text i spans `offsets[i]:offsets[i + 1]`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of at most `SLICE_BYTES`. An oversized text gets its own slice.

    After the last slice, release unused Arrow memory, which an idle worker would otherwise retain.
    """
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    batch_fn: Callable[..., Columns],
    ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add columns computed by `batch_fn`, sending only `text_col` and `extra_cols` to Python."""
    schema = arrow_schema(ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                batch_fn(*[column[row_slice] for column in columns]), schema
            )
            for row_slice in iter_text_slices(columns[0])
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it twice.
    batch_udf = F.arrow_udf(process_batch, StructType.fromDDL(ddl)).asNondeterministic()
    result_col = private_name("result")
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    result_df = docs.withColumn(
        result_col, batch_udf(sanitize_text(text_col), *extra_cols)
    )
    return result_df.withColumns(output_cols).drop(result_col)


def flat_map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Flat-map `batch_fn` over size-limited slices of `df`. The `text` column must not be null."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(batch_fn(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, ddl)
