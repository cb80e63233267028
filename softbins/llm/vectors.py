"""Conversions between embedding columns and matrices."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, lit

from softbins.functions.numeric import all_finite


def is_usable(vector: str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce((array_size(vector) == 0) | all_finite(vector), lit(False))


def to_padded_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = lists.flatten().to_numpy().astype(dtype)
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def pack_vectors(vectors: pa.ListArray) -> pa.BinaryArray:
    """Serialize each float or double vector as a one-byte component size followed by the components.

    Spark groups, stores and transfers binary as a single value, but arrays element by element.
    Equal vectors serialize to equal bytes. Invalid, empty and zero vectors become null.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False) + 0.0
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    is_valid = np.zeros(len(vectors), bool)
    is_valid[row_idx[values != 0]] = True
    is_valid[row_idx[~np.isfinite(values)]] = False
    header = bytes([values.itemsize])
    payload = values.tobytes()
    bounds = pairwise([0, *(np.cumsum(lengths) * values.itemsize).tolist()])
    return pa.array(
        [header + payload[start:stop] for start, stop in bounds],
        pa.binary(),
        mask=~is_valid,
    )


def unpack_vectors(vectors: pa.BinaryArray | pa.ChunkedArray) -> pa.ListArray:
    """Deserialize ``pack_vectors`` output. The input must be non-empty, have no nulls and come from one column."""
    blobs = vectors.to_numpy(zero_copy_only=False)
    item_size = blobs[0][0]
    offsets = np.cumsum(
        [0, *(len(blob) // item_size for blob in blobs)], dtype=np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(blob[1:] for blob in blobs), f"f{item_size}")
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a padded matrix of L2-normalized rows, avoiding overflow and underflow. Zero rows stay zero.

    Accepts list arrays or the output of ``pack_vectors``.
    """
    matrix = to_padded_matrix(
        vectors if pa.types.is_nested(vectors.type) else unpack_vectors(vectors), width
    )
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def quantize_unit_vectors(vectors: pa.ListArray, width: int) -> pa.StructArray:
    """Quantize each non-zero vector's direction to an int8 ``sketch`` and report its angular ``error``."""
    unit_vectors = to_unit_vectors(vectors, width)
    quantized = np.rint(
        unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    chord_lengths = np.linalg.norm(
        unit_vectors - quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
        axis=1,
    )
    sketches = pa.array(map(bytes, quantized.astype(np.int8)), pa.binary())
    return pa.StructArray.from_arrays(
        [sketches, 2 * np.arcsin(chord_lengths / 2)], ["sketch", "error"]
    )


def dequantize_unit_vectors(sketches: pa.BinaryArray) -> np.ndarray:
    """Decode int8 sketches into a float32 matrix with one unit vector per row."""
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    matrix = (
        np.frombuffer(buffer, np.int8).reshape(len(sketches), -1).astype(np.float32)
    )
    matrix /= np.sqrt(np.vecdot(matrix, matrix))[:, None]
    return matrix
