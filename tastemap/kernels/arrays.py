"""Array helpers shared by the kernels."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FRACTION_SCALE = 1e10


def stable_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """NumPy counterpart of :func:`tastemap.functions.numbers.stable_divide`."""
    return np.rint(numerator * FRACTION_SCALE) / (denominator * FRACTION_SCALE)


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_list_columns(
    table: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Flatten list columns, returning the parent row indices followed by each column's values.

    Within a row, all lists must have the same length.
    """
    lengths = pc.list_value_length(table[names[0]]).fill_null(0).to_numpy()
    elements = (pc.list_flatten(table[name]).to_numpy() for name in names)
    return [np.arange(len(table)).repeat(lengths), *elements]


def spans(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given exclusive ends and sizes."""
    indices = (ends - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a compressed Arrow IPC stream, avoiding per-row overhead in Spark."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_all()


def sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed weights. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        order = np.argsort(keys)
    else:
        # Sorting keys with indices packed into the low bits is several times faster than argsort.
        order = np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)
    keys = keys.take(order)
    is_group_start = np.diff(keys, prepend=-1) != 0
    return keys[is_group_start], np.bincount(
        is_group_start.cumsum(), weights.take(order)
    )[1:].astype(float)
