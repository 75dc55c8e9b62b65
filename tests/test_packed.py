"""Round-trip tests for lists packed into binary arrays."""

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.functions.packed import pack_binary_array, unpack


@pytest.mark.parametrize("dtype", [np.int64, np.float32])
def test_packed_lists_round_trip_after_slicing_and_chunking(dtype):
    packed = pack_binary_array(np.array([0, 2, 2, 5]), np.arange(10, dtype=dtype)[::2])
    values, sizes = unpack(pa.chunked_array([packed[1:], packed[:1]]), dtype)
    assert values.tolist() == [4, 6, 8, 0, 2] and sizes.tolist() == [0, 3, 2]
    assert [
        len(array) for array in unpack(pa.chunked_array([], pa.binary()), dtype)
    ] == [0, 0]
