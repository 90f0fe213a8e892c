"""Helpers for processing text with NumPy inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from connsift.functions.expressions import quoted, unique_column_name

# Bytes of text per chunk, sized so that the derived arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 18


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8 and replace nulls with empty strings, as the UDFs expect."""
    return expr(f"make_valid_utf8(coalesce(string({quoted(column)}), ''))")


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``input_col``."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def to_struct(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct)
    def compute_batch(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                to_struct(compute(values[chunk]))
                for chunk in chunk_slices(values, chunk_size)
            ]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in every filter on its result.
    result_col = unique_column_name("computed", [*df.columns, *struct.names])
    result_df = df.withColumn(result_col, compute_batch.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in struct.names}
    ).drop(result_col)


def release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise retain their peak allocation across jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Return consecutive slices of about ``chunk_size`` text bytes or list elements, never splitting a value."""
    lengths = _lengths(values) + 1
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_lengths, values.flatten()))
    return (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets delimiting each value."""
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` delimited by ``offsets`` into a binary value, which Spark transfers cheaply."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`packed` back into a flat array and its offsets."""
    data, offsets = flatten_bytes(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, with 0 for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums
