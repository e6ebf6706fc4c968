"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def get_data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and the zero-based value offsets. `texts` must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(
        texts.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a strided view of the uint64 value starting at each byte offset."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given per-row item counts, return each item's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def build_list_array(
    items: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `items` into one list per row. `row_indices` gives each item's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), items
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `size` bytes of `text`. A larger row gets a batch of its own."""
    for batch in batches:
        offsets = get_data_and_offsets(batch["text"])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about `size` rows without splitting a group. Input must be sorted by the integer column `key`."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= size:
                combined = pa.concat_batches(buffer)
                keys = combined[key].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                buffer = [combined.slice(last_group_start)]
                buffered_rows = combined.num_rows - last_group_start
                if last_group_start:
                    yield combined.slice(0, last_group_start)
    if buffered_rows:
        yield pa.concat_batches(buffer)
