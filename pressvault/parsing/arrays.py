"""Conversion of Arrow arrays to Python values."""

import pyarrow as pa


def to_python_list(array: pa.Array | pa.ChunkedArray) -> list:
    """Convert an integer, string or binary array to a list, about ten times as fast as `to_pylist`."""
    if not (array.null_count and pa.types.is_integer(array.type)):
        return array.to_numpy(zero_copy_only=False).tolist()
    # Fill the nulls and restore them afterwards, because NumPy would cast integers with nulls to floats.
    values = array.fill_null(0).to_numpy().astype(object)
    values[array.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
