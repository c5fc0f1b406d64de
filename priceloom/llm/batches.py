"""Helpers for applying Python functions to a column in Arrow batches of bounded byte size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.joins import broadcast_if_small

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Size of one `row_key` in a broadcast hash table.
_ROW_KEY_BYTES = 160


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    Splitting a text uses about 20 times its size in memory, which is too much for Spark's default batch size.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def with_arrow_column(
    df: DataFrame,
    output_col: str,
    data_type: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    input_col: Column,
) -> DataFrame:
    """Add or replace `output_col` by applying `batch_fn` to Arrow batches of `input_col`, without a shuffle."""

    def apply(values: pa.Array) -> pa.Array:
        return batch_fn(values)

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter and projection that uses it.
    return limit_arrow_batch_size(df).withColumn(
        output_col, F.arrow_udf(apply, data_type).asNondeterministic()(input_col)
    )


def to_valid_utf8(column: str) -> Column:
    """Cast a column to valid UTF-8 for Python, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that sorts by id first and distinguishes texts even if their ids are null or equal."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def anti_join_row_keys(
    df: DataFrame, excluded_df: DataFrame, key_col: str
) -> DataFrame:
    """Drop rows whose `row_key` is in the materialized `excluded_df`, via broadcast if it is small or one shuffle."""
    return df.join(
        broadcast_if_small(
            excluded_df.select(key_col), excluded_df.count(), _ROW_KEY_BYTES
        ),
        key_col,
        "left_anti",
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without nulls. Inverse of `to_binary_array`."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)
