"""Executor-side feature encoding: one byte per feature, called a *code*.

A numeric feature's code is its bin index, and an indicator's is 0 or 1. A node routes a row to its
right child when the code of its ``feature`` is greater than its ``cut``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BIN_BITS = 7
BINS = 1 << BIN_BITS
# Sentinel ``feature`` value for a leaf node.
LEAF = -1
# Maximum rows and codes per scoring chunk. Batching rows amortises the cost of tree traversal, and the
# limit on codes bounds memory regardless of vocabulary size.
CHUNK_ROWS = 220_000
CHUNK_CODES = 1 << 24


def as_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix; nulls become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bins(
    values: pa.ListArray, medians: list[float], edges: list[np.ndarray]
) -> pa.BinaryArray:
    """Encode each row's bin indices as bytes, imputing null and non-finite values with the feature's median."""
    matrix = as_matrix(values, len(edges))
    imputed = np.where(np.isfinite(matrix), matrix, medians)
    bins = np.empty(matrix.shape, np.int8)
    for feature_no, feature_edges in enumerate(edges):
        bins[:, feature_no] = feature_edges.searchsorted(imputed[:, feature_no])
    packed_rows = pa.Array.from_buffers(
        pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins.tobytes())]
    )
    return packed_rows.cast(pa.binary())


def to_codes(
    bins: pa.BinaryArray,
    positions: pa.ListArray,
    num_numeric: int,
    index_map: np.ndarray,
) -> np.ndarray:
    """Build a (features, rows) code matrix: ``num_numeric`` bins, then indicators set to 1 at ``positions``.

    ``index_map`` maps each feature to its output index, or to ``LEAF`` for an excluded indicator.
    """
    codes = np.zeros((int(index_map.max()) + 1, len(bins)), np.int8)
    codes[:num_numeric] = padded_bins(bins, num_numeric, num_numeric).T
    row_indices = np.repeat(np.arange(len(bins)), positions.value_lengths().to_numpy())
    feature_indices = index_map[num_numeric + positions.flatten().to_numpy()]
    codes[
        feature_indices[feature_indices != LEAF], row_indices[feature_indices != LEAF]
    ] = 1
    return codes


def padded_bins(bins: pa.BinaryArray, num_numeric: int, width: int) -> np.ndarray:
    """Unpack the bins of ``num_numeric`` features into a matrix, zero-padded to ``width`` columns."""
    fixed_bins = bins.cast(pa.binary(num_numeric))
    data = np.frombuffer(
        fixed_bins.buffers()[1],
        np.int8,
        len(fixed_bins) * num_numeric,
        fixed_bins.offset * num_numeric,
    )
    return np.pad(data.reshape(-1, num_numeric), ((0, 0), (0, width - num_numeric)))


def active_features(positions: pa.ListArray, num_numeric: int) -> np.ndarray:
    """Return the feature indices of the active indicators, one column per input row, padded with -1."""
    counts = positions.value_lengths().to_numpy()
    indices = np.full((len(counts), counts.max(initial=0)), -1, np.int32)
    indices[np.arange(indices.shape[1]) < counts[:, None]] = (
        num_numeric + positions.flatten().to_numpy()
    )
    return indices.T.copy()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into scoring chunks sized for ``width`` codes per row, preserving their order."""
    chunk_size = max(1, min(CHUNK_ROWS, CHUNK_CODES // width))
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= chunk_size:
            combined = pa.concat_batches(pending)
            remainder_start = len(combined) - len(combined) % chunk_size
            pending = [combined[remainder_start:]]
            yield from (
                combined[start : start + chunk_size]
                for start in range(0, remainder_start, chunk_size)
            )
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise retain each job's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
