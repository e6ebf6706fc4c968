"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima. A boundary depends
only on the surrounding few dozen bytes, not on earlier boundaries, so an insertion changes only the chunks it touches.
Text that repeats a short byte pattern has no such minima and falls back to fixed-size chunks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, monotonically_increasing_id

from pressvault.llm.arrays import (
    expand_counts,
    get_data_and_offsets,
    run_start_mask,
    sliding_minimum,
    split_batches_by_bytes,
)
from pressvault.llm.spans import remove_spans
from pressvault.llm.tables import (
    KEY,
    KEY_SCHEMA,
    materialize_with_cleanup,
    join_lookup_table,
    row_key_columns,
    text_bytes,
    unpack_row_struct,
    working_tables,
    pack_row_struct,
)
from pressvault.operators.frames import aggregate
from pressvault.scratch import Materializer

# The 32-bit update is `hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`, so only the last GEAR_WINDOW bytes affect it.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT

# Added to the halved hash so that boundaries fall after whitespace whenever the search window contains any.
_NON_WHITESPACE_PENALTY = np.array(
    [0 if bytes([byte]).isspace() else 1 << 31 for byte in range(256)], np.uint32
)
_BATCH_BYTES = 1 << 17
_LONG_CHUNK_PARTS = 3
_CHUNK_KEY = ["digest", "size"]
_DOCUMENT_COLUMNS = [*KEY, "has_id"]


def remove_duplicate_chunks(
    docs: DataFrame,
    chunk_bytes: int = 48,
    min_bytes: int = 100,
    materialize: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Keep the first occurrence of each chunk and remove runs of duplicate chunks that span at least `min_bytes`.

    Occurrences are ordered by document id, then by offset. Chunks average `chunk_bytes`; about one chunk at each end
    of a duplicate passage overlaps the surrounding text and is retained. Returns all rows and columns, with duplicate
    spans removed from `text` and their UTF-8 offsets in `removed_spans`, which overwrites any column of that name.

    Null and empty texts, and those shorter than `min_bytes`, are unchanged. Among rows with the same id and text, an
    arbitrary one counts as the first and the rest are emptied. Different texts that share an id are not deduplicated
    against each other. Rows with a null id sort last, by text hash. Texts are processed in blocks, so they can be of
    any length. Empty input returns an empty DataFrame.
    """
    with working_tables(docs.sparkSession) as scratch:
        chunks = scratch(chunk_documents(docs, chunk_bytes))
        first_owner_expr = "nvl(min(owner) FILTER (WHERE has_id), min(owner))"
        chunk_stats = aggregate(
            chunks.groupBy(_CHUNK_KEY),
            any_id="max(has_id)",
            first_owner=first_owner_expr,
            n_rows="count(*)",
        )
        repeated_chunks = join_lookup_table(
            chunks,
            scratch(chunk_stats.where("n_rows > 1")),
            _CHUNK_KEY,
            [*KEY, "start"],
        )
        duplicates_by_doc = repeated_chunks.where(
            "has_id != any_id OR owner > first_owner OR seen_before"
        ).groupBy(KEY)
        spans = materialize(
            aggregate(
                duplicates_by_doc,
                spans="collect_set(struct(start, start + size AS stop))",
            )
        )

        # Exactly one chunk matches for each text of at least `min_bytes`, so counting matches counts rows per key.
        eligible_docs = chunks.where(
            f"{max(min_bytes, 1):d} BETWEEN start + 1 AND start + size"
        )
        duplicate_keys = materialize(
            eligible_docs.groupBy(KEY).count().where("count > 1").select(KEY)
        )
    if duplicate_keys.isEmpty():
        return remove_spans(docs, spans, min_bytes)
    unique_docs, emptied_docs = _split_duplicate_keys(docs, duplicate_keys, materialize)
    return remove_spans(unique_docs, spans, min_bytes).union(emptied_docs)


def _split_duplicate_keys(
    docs: DataFrame, duplicate_keys: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the documents deduplicated on `duplicate_keys`, and the remaining duplicate rows with empty text."""
    keyed_docs = pack_row_struct(docs, *row_key_columns())
    # Only the generated id distinguishes duplicate rows, so materialise it to keep it stable across task retries.
    duplicates = materialize(
        keyed_docs.join(duplicate_keys, KEY, "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    first_copies = materialize(
        aggregate(duplicates.groupBy(KEY), first_copy="min(copy)", n_rows="count(*)")
    )
    duplicates = join_lookup_table(duplicates, first_copies, KEY, ["copy"])
    unique_docs = unpack_row_struct(
        keyed_docs.join(duplicate_keys, KEY, "left_anti")
    ).union(unpack_row_struct(duplicates.where("copy = first_copy")))
    full_text_span = expr("array(struct(0 AS start, octet_length(row.text) AS stop))")
    return unique_docs, unpack_row_struct(
        duplicates.where("copy > first_copy"),
        text=lit(""),
        removed_spans=full_text_span,
    )


def chunk_documents(docs: DataFrame, chunk_bytes: int = 48) -> DataFrame:
    """Return one row per chunk with `_DOCUMENT_COLUMNS`, `start`, `size`, `digest` and `seen_before`.

    `seen_before` is true if the same chunk occurs earlier in the same text.
    """
    if chunk_bytes < 2:
        raise ValueError("chunk_bytes must be 2 or more.")
    schema = f"{KEY_SCHEMA}, has_id boolean, start int, size int, digest long, seen_before boolean"
    texts = docs.select(
        *row_key_columns(),
        isnotnull("doc_id").alias("has_id"),
        text_bytes().alias("text"),
    )
    return texts.mapInArrow(partial(_chunk_batches, reach=chunk_bytes // 2), schema)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash ending at each byte. Each vectorised pass doubles the window size."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << GEAR_SHIFT * window_size
        window_size *= 2
    return hashes


def _find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, reach: int
) -> np.ndarray:
    """Return chunk boundary offsets: text boundaries, plus local hash minima whose window lies within a single text."""
    lookback = GEAR_WINDOW + reach - 1
    boundary_arrays = [text_offsets]
    for block_start in range(lookback, len(data) - reach, _BATCH_BYTES):
        block = data[block_start - lookback : block_start + _BATCH_BYTES + reach]
        scores = (
            (compute_gear_hashes(block) >> 1) + _NON_WHITESPACE_PENALTY.take(block)
        )[GEAR_WINDOW - 1 :]
        candidate_scores = scores[reach:-reach]
        window_min = sliding_minimum(scores, reach)
        minima_offsets = block_start + np.flatnonzero(
            (candidate_scores < window_min[: len(candidate_scores)])
            & (candidate_scores <= window_min[reach + 1 :])
        )
        row_indices = np.searchsorted(text_offsets, minima_offsets, "right") - 1
        boundary_arrays.append(
            minima_offsets[
                (minima_offsets - lookback >= text_offsets[row_indices])
                & (minima_offsets + reach < text_offsets[row_indices + 1])
            ]
            + 1
        )
    boundaries = np.sort(np.concatenate(boundary_arrays))
    # An odd stride is coprime with most periods, so the chunks of periodic text start at every phase of the pattern.
    return _split_long_chunks(boundaries[run_start_mask(boundaries)], 2 * reach - 1)


def _split_long_chunks(boundaries: np.ndarray, stride: int) -> np.ndarray:
    sizes = np.diff(boundaries)
    chunk_indices, part_indices = expand_counts(
        np.where(sizes >= _LONG_CHUNK_PARTS * stride, sizes // stride, 1)
    )
    return np.append(boundaries[chunk_indices] + part_indices * stride, boundaries[-1])


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 8 * _BATCH_BYTES):
        data, text_offsets = get_data_and_offsets(batch["text"])
        boundaries = _find_chunk_boundaries(data, text_offsets, reach)
        text, starts, row_indices = (
            data.tobytes(),
            boundaries[:-1],
            np.searchsorted(text_offsets, boundaries[:-1], "right") - 1,
        )
        chunks = (
            text[start:stop]
            for start, stop in zip(starts.tolist(), boundaries[1:].tolist())
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(starts)
        ).view(np.int64)

        sort_order = np.argsort(digests, kind="stable")
        seen_before = np.empty(len(digests), bool)
        seen_before[sort_order] = ~(
            run_start_mask(digests[sort_order])
            | run_start_mask(row_indices[sort_order])
        )
        span_columns = [
            values.astype(np.int32)
            for values in (starts - text_offsets[row_indices], np.diff(boundaries))
        ]
        columns = [
            *batch.select(_DOCUMENT_COLUMNS).take(row_indices).columns,
            *span_columns,
            digests,
            seen_before,
        ]
        yield pa.record_batch(
            columns, [*_DOCUMENT_COLUMNS, "start", "size", "digest", "seen_before"]
        )
