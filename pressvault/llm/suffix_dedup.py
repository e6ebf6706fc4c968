"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is a minimizer: a substring selected only by the
window's content, so equal windows have equal anchors at equal offsets. Consecutive windows usually share an anchor and
are shuffled together as one *segment*. This keeps the cost of building the suffix array low:

1. Count anchors by hash. If an anchor occurs once, its suffixes cannot be duplicates and are never shuffled.
2. Extract the remaining segments and deduplicate them, keeping an occurrence count for each.
3. Sort each anchor's suffixes in a single task (`suffix_sort`). Suffixes tied over the whole window are duplicates.
4. Split hot anchors, which have too many distinct segments (e.g. boilerplate), using longer anchors. The longest
   anchor is the whole window, which leaves a single segment in each bucket.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pressvault.llm.arrays import (
    sliding_uint64_view,
    expand_counts,
    get_data_and_offsets,
    run_start_mask,
    sliding_minimum,
    rebatch_by_group,
)
from pressvault.llm.spans import SPANS_TYPE, remove_spans, build_span_lists
from pressvault.llm.suffix_sort import rank_suffixes
from pressvault.llm.tables import (
    KEY,
    KEY_SCHEMA,
    materialize_with_cleanup,
    join_lookup_table,
    row_key_columns,
    text_bytes,
    working_tables,
)
from pressvault.operators.frames import aggregate
from pressvault.scratch import Materializer

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_SEGMENTS_PER_BATCH = 2048
# Trie insertion is vectorized across a batch, so large batches need far fewer iterations overall.
_SORT_BATCH_BYTES = 4 << 20
_SEGMENT_KEY = ["segment_owner", "segment_tag"]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    as_bytes: bool = False,
    bucket_segments: int = 1024,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Returns all rows and columns, with the duplicates removed from `text` and the maximal removed
    ranges in `removed_spans`, which overwrites any existing column of that name. See `remove_spans` for `as_bytes`.
    `bucket_segments` limits how many segments are sorted together and does not affect the result.

    Null and empty texts, and texts shorter than `min_bytes`, are unchanged. IDs may be null or non-unique. Duplicate
    rows match each other, so their text is removed. Texts are processed in chunks and may be of any length. Empty input
    produces empty output.
    """
    if not 8 <= min_bytes <= _WINDOWS_PER_BATCH:
        raise ValueError(f"min_bytes must be from 8 to {_WINDOWS_PER_BATCH}.")
    anchor_lengths = sorted(
        {max(8, min_bytes // 3), max(8, min_bytes * 9 // 10), min_bytes}
    )
    texts = docs.select(*row_key_columns(), text_bytes().alias("text"))
    with working_tables(docs.sparkSession) as scratch:
        spans = keep(
            _RepeatFinder(min_bytes, bucket_segments, scratch).repeated_spans(
                texts, anchor_lengths
            )
        )
    return remove_spans(docs, spans, as_bytes=as_bytes)


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    bucket_segments: int
    scratch: Materializer

    def repeated_spans(
        self, texts: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the `spans` covered by repeated windows in each `text`, keyed by `KEY`."""
        candidates = self._shared_segments(texts, anchor_lengths[0])
        segments = self.scratch(
            aggregate(candidates.groupBy("anchor", "lead", "text"), n_rows="count(*)")
        )
        segments = segments.selectExpr(
            "*", "xxhash64(text) AS owner", "hash(text) AS tag"
        )
        repeats = self.scratch(self._repeats_in(segments, anchor_lengths[1:]))
        repeats = repeats.withColumnsRenamed(dict(zip(KEY, _SEGMENT_KEY)))
        occurrences = join_lookup_table(
            candidates.select(*KEY, "start", *_SEGMENT_KEY),
            repeats,
            _SEGMENT_KEY,
            [*KEY, "start"],
        )
        spans = occurrences.selectExpr(*KEY, "start AS shift", "inline(spans)").groupBy(
            KEY
        )
        return aggregate(
            spans,
            spans="collect_set(struct(start + shift AS start, stop + shift AS stop))",
        )

    def _shared_segments(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the offset and bytes of every segment whose anchor occurs more than once."""
        locate_fn = partial(
            _locate_segments, window=self.window, anchor_length=anchor_length
        )
        with working_tables(texts.sparkSession) as scratch:
            locations = scratch(
                texts.mapInArrow(
                    locate_fn,
                    f"{KEY_SCHEMA}, start int, size int, lead int, anchor long",
                )
            )
            repeated_anchors = scratch(
                aggregate(locations.groupBy("anchor"), n_rows="count(*)").where(
                    "n_rows > 1"
                )
            )
            candidates = join_lookup_table(
                locations, repeated_anchors, ["anchor"], [*KEY, "start"]
            ).groupBy(KEY)
            candidates = scratch(
                aggregate(
                    candidates,
                    wanted="sort_array(collect_set(struct(start, size, lead, anchor)))",
                )
            )
            schema = f"{KEY_SCHEMA}, start int, lead int, anchor long, text binary"
            segments = texts.join(candidates, KEY).mapInArrow(_extract_segments, schema)
            return self.scratch(
                segments.selectExpr(
                    "*", "xxhash64(text) AS segment_owner", "hash(text) AS segment_tag"
                )
            )

    def _repeats_in(
        self, segments: DataFrame, longer_anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the repeated `spans` within deduplicated segments, each of which occurs `n_rows` times."""
        if not longer_anchor_lengths:
            return self._sorted_repeats(segments)
        anchor_counts = aggregate(segments.groupBy("anchor"), n_rows="count(*)")
        hot_anchors = self.scratch(
            anchor_counts.where(col("n_rows") > self.bucket_segments).withColumn(
                "crowded", lit(True)
            )
        )
        if hot_anchors.isEmpty():
            return self._sorted_repeats(segments)
        flagged_segments = join_lookup_table(
            segments, hot_anchors, ["anchor"], KEY, "left"
        )
        hot_segments = self.scratch(flagged_segments.where("crowded"))
        texts_with_duplicates = hot_segments.union(
            hot_segments.where("n_rows > 1")
        ).select(*KEY, "text")
        hot_repeats = self.repeated_spans(
            texts_with_duplicates, longer_anchor_lengths
        ).join(hot_segments.select(*KEY, "n_rows"), KEY)
        return self._sorted_repeats(
            flagged_segments.where("crowded IS NULL")
        ).unionByName(hot_repeats)

    def _sorted_repeats(self, segments: DataFrame) -> DataFrame:
        # Ordering segments by hash randomizes the quicksort pivots.
        bucketed = segments.repartition("anchor").sortWithinPartitions(
            "anchor", "owner"
        )
        schema = f"{KEY_SCHEMA}, n_rows long, spans {SPANS_TYPE}"
        return bucketed.mapInArrow(
            partial(_find_repeats_in_buckets, window=self.window), schema
        )


def _locate_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's start, size, anchor hash and anchor offset within the segment (`lead`)."""
    for batch in batches:
        data, offsets = get_data_and_offsets(batch["text"])
        boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window - 1]
            words = sliding_uint64_view(chunk)
            num_windows = len(chunk) - window + 1
            minimizer_positions = _find_minimizer_positions(
                words[: len(chunk) - anchor_length + 1], window - anchor_length + 1
            )
            is_segment_start = run_start_mask(minimizer_positions)
            is_segment_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + num_windows]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_segment_start)
            sizes = np.diff(starts, append=num_windows) + window - 1
            row_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + window <= offsets[row_indices + 1]
            row_indices, starts, sizes = (
                row_indices[in_bounds],
                starts[in_bounds],
                sizes[in_bounds],
            )

            anchor_starts = minimizer_positions[starts].astype(np.int64)
            hashes = np.zeros(len(anchor_starts), np.uint64)
            for word_offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
                hashes = (
                    hashes ^ hashes >> 29 ^ words[anchor_starts + word_offset]
                ) * _HASH_MULTIPLIER
            int_columns = [
                values.astype(np.int32)
                for values in (
                    chunk_start + starts - offsets[row_indices],
                    sizes,
                    anchor_starts - starts,
                )
            ]
            columns = [
                *batch.select(KEY).take(row_indices).columns,
                *int_columns,
                hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, [*KEY, "start", "size", "lead", "anchor"])


def _find_minimizer_positions(words: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the leftmost position of the minimum word hash in each sliding window of `num_candidates` positions."""
    sort_keys = (words * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    return sliding_minimum(sort_keys, num_candidates) & _POSITION_MASK


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = get_data_and_offsets(batch["text"])
        view, parent_indices, locations = (
            memoryview(data),
            batch["wanted"].value_parent_indices(),
            batch["wanted"].flatten(),
        )
        for chunk_start in range(0, len(locations), _SEGMENTS_PER_BATCH):
            row_indices = parent_indices.slice(
                chunk_start, _SEGMENTS_PER_BATCH
            ).to_numpy()
            starts, sizes, anchor_offsets, anchor_hashes = locations.slice(
                chunk_start, _SEGMENTS_PER_BATCH
            ).flatten()
            byte_ranges = zip(
                (offsets[row_indices] + starts.to_numpy()).tolist(),
                sizes.to_numpy().tolist(),
            )
            texts = pa.array(
                [bytes(view[start : start + size]) for start, size in byte_ranges],
                batch["text"].type,
            )
            columns = [
                *batch.select(KEY).take(row_indices).columns,
                starts,
                anchor_offsets,
                anchor_hashes,
                texts,
            ]
            yield pa.record_batch(columns, [*KEY, "start", "lead", "anchor", "text"])


def _find_repeats_in_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the segments' suffixes and yield the spans of duplicate windows. The input must be sorted by anchor."""
    for batch in rebatch_by_group(batches, "anchor", _SORT_BATCH_BYTES // window):
        data, offsets = get_data_and_offsets(batch["text"])
        row_indices, positions = expand_counts(np.diff(offsets) - window + 1)
        anchor_ids = np.cumsum(run_start_mask(batch["anchor"].to_numpy())) - 1
        bucket_ids = (anchor_ids * window + batch["lead"].to_numpy())[
            row_indices
        ] - positions
        ranks = rank_suffixes(
            data, offsets[row_indices] + positions, bucket_ids, window
        )

        duplicate_indices = np.flatnonzero(
            np.bincount(ranks, batch["n_rows"].to_numpy()[row_indices])[ranks] > 1
        )
        row_indices = row_indices[duplicate_indices]
        positions = positions[duplicate_indices]
        is_span_start = run_start_mask(
            duplicate_indices - np.arange(len(duplicate_indices))
        ) | run_start_mask(row_indices)
        spans = build_span_lists(
            row_indices[is_span_start],
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)] + window,
            batch.num_rows,
        )
        yield batch.select([*KEY, "n_rows"]).append_column("spans", spans).take(
            np.unique(row_indices[is_span_start])
        )
