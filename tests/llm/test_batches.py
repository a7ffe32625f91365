"""Round-trip tests for binary serialisation of ragged arrays."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.batches import Ragged


@pytest.mark.parametrize("dtype", [np.uint8, np.uint32])
@settings(deadline=None, database=None)
@given(rows=st.lists(st.lists(st.integers(0, 255))), cut=st.integers(0, 5))
def test_rows_round_trip_through_chunked_binary_array(dtype, rows, cut):
    packed = Ragged.from_arrow(
        pa.array(rows, pa.list_(pa.from_numpy_dtype(dtype)))
    ).to_bytes()
    assert packed.to_pylist() == [np.array(row, dtype).tobytes() for row in rows]
    unpacked = Ragged.from_bytes(pa.chunked_array([packed[cut:], packed[:cut]]), dtype)
    assert [row.tolist() for row in unpacked.rows()] == rows[cut:] + rows[:cut]


def test_empty_chunked_array_returns_no_rows():
    assert not list(
        Ragged.from_bytes(pa.chunked_array([], pa.binary()), np.uint8).rows()
    )
