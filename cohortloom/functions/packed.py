"""Pack numeric arrays as binary values, which Spark copies in bulk rather than per element."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ``packed`` arrays and the length of each array."""
    buffers = packed.to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(buffers.tolist()), dtype)
    return values, np.fromiter(map(len, buffers), int) // values.itemsize
