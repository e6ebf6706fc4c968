"""Remove byte ranges from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, when

from pressvault.llm.arrays import get_data_and_offsets, build_list_array
from pressvault.llm.tables import (
    KEY,
    row_key_columns,
    unpack_row_struct,
    pack_row_struct,
)

# Zero-based byte offsets; `stop` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build an Arrow array of `SPANS_TYPE` from spans sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return build_list_array(spans, row_indices, row_count)


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Offsets are relative to the concatenation of all rows."""
    order = np.argsort(starts)
    row_indices = row_indices[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(row_indices), bool)
    is_new_span[1:] = (starts[1:] > max_stops[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return (
        row_indices[is_new_span],
        starts[is_new_span],
        max_stops[np.roll(is_new_span, -1)],
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, offsets: np.ndarray, step: int
) -> np.ndarray:
    """Shift offsets that fall inside a UTF-8 character by `step` until they reach a character boundary."""
    for _ in range(3):
        offsets = offsets + step * (
            (data.take(offsets, mode="clip") & 0xC0 == 0x80) & (offsets < len(data))
        )
    return offsets


def _cut_spans(
    texts: pa.Array, spans: pa.ListArray, min_bytes: int, whole_characters: bool
) -> pa.StructArray:
    data, row_offsets = get_data_and_offsets(texts)
    row_indices, flat_spans = spans.value_parent_indices().to_numpy(), spans.flatten()
    starts, stops = (
        flat_spans.field(name).to_numpy() + row_offsets[row_indices]
        for name in ("start", "stop")
    )
    if whole_characters:
        starts = np.maximum(
            _align_to_utf8_boundaries(data, starts, -1), row_offsets[row_indices]
        )
        stops = np.minimum(
            _align_to_utf8_boundaries(data, stops, 1), row_offsets[row_indices + 1]
        )
    row_indices, starts, stops = _merge_spans(row_indices, starts, stops)
    meets_min_length = stops - starts >= min_bytes
    row_indices, starts, stops = (
        row_indices[meets_min_length],
        starts[meets_min_length],
        stops[meets_min_length],
    )

    run_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
    )
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_before_row = np.concatenate([[0], np.cumsum(stops - starts)])[
        np.searchsorted(row_indices, np.arange(len(row_offsets)))
    ]
    buffers = [
        None,
        pa.py_buffer(row_offsets - removed_before_row),
        pa.py_buffer(remaining_bytes),
    ]
    remaining_texts = pa.Array.from_buffers(
        pa.large_binary(), len(texts), buffers
    ).cast(texts.type)
    merged_spans = build_span_lists(
        row_indices,
        starts - row_offsets[row_indices],
        stops - row_offsets[row_indices],
        len(texts),
    )
    return pa.StructArray.from_arrays(
        [remaining_texts, merged_spans], ["kept", "spans"]
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, min_bytes: int = 1, as_bytes: bool = False
) -> DataFrame:
    """Remove spans from `text` and list them in `removed_spans`, preserving all rows and columns of `docs`.

    `spans` must have at most one row per `KEY`, and its `spans` column may contain overlaps. Spans are merged into
    maximal runs, and runs shorter than `min_bytes` are not removed. Partially covered characters are removed entirely
    so that the text stays valid UTF-8. With `as_bytes`, `text` is binary and holds exactly the remaining bytes. Null
    text stays null.
    """

    @arrow_udf(f"struct<kept: binary, spans: {SPANS_TYPE}>")
    def cut_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _cut_spans(texts, span_lists, min_bytes, whole_characters=not as_bytes)

    text = col("row.text").cast("binary")
    has_spans = isnotnull("spans")
    joined = pack_row_struct(docs, *row_key_columns()).join(spans, KEY, "left")
    result = joined.withColumn(
        "cut", cut_spans(when(has_spans, text).otherwise(lit(b"")), "spans")
    )
    remaining_text = when(has_spans, col("cut.kept")).otherwise(text)
    return unpack_row_struct(
        result,
        text=remaining_text if as_bytes else remaining_text.cast("string"),
        removed_spans=col("cut.spans"),
    )
