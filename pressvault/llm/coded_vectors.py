"""Lossless dictionary encoding of quantised vectors, for iterative jobs that repeatedly compute distances on them.

Dimensions are split into blocks. Within a segment of several thousand rows, each block has a dictionary of distinct
subvectors and one code per row. As in Parquet, dictionaries are local to their segment, so encoding needs no shuffle
and dictionary size does not grow with the table.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    struct,
)
from pyspark.sql.types import StructType

from pressvault.llm.tables import repartition_small_input, unpack_row_struct

_SEGMENT_ROWS = 1 << 14
# Maximum number of elements in any matrix that a task allocates for one segment.
_VALUES_PER_SEGMENT = 1 << 22


class EncodedBlock(NamedTuple):
    """A dictionary-encoded range of consecutive dimensions in a segment. Row `n` decodes to `distinct[codes[n]]`."""

    distinct: np.ndarray
    codes: np.ndarray


Segment = list[EncodedBlock]


def is_finite_embedding() -> Column:
    """Check that `embedding` is non-null and contains only finite values."""
    vector = col("embedding").cast("array<double>")
    # array_contains returns null when there is no match and the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


@dataclass(frozen=True)
class Lattice:
    """An integer lattice that quantises vectors of length `dimensions`, mapping component `x` to `floor(scale * x)`."""

    dimensions: int
    scale: int

    def holds(self) -> Column:
        """Check that `embedding` is finite, has the expected length, and cannot overflow a 64-bit distance."""
        vector = col("embedding").cast("array<double>")
        limit = (math.isqrt(2**61 // self.dimensions) - 1) / self.scale
        is_in_range = (array_max(vector) < limit) & (array_min(vector) > -limit)
        return (
            is_finite_embedding()
            & (array_size(vector) == self.dimensions)
            & is_in_range
        )

    def points(self, components: Sequence) -> np.ndarray:
        """Quantise the components of complete vectors into an integer matrix with one vector per row."""
        return (
            np.floor(self.scale * np.asarray(components, np.float64))
            .astype(np.int64)
            .reshape(-1, self.dimensions)
        )

    def first_points(
        self, vectors: DataFrame, sort_key: Column, count: int
    ) -> np.ndarray:
        """Quantise the first `count` valid vectors by `sort_key`. Null keys sort last; ties are broken by embedding."""
        candidates = vectors.where(self.holds()).select(
            sort_key.alias("place"), "embedding"
        )
        first_rows = candidates.orderBy(asc_nulls_last("place"), "embedding").take(
            count
        )
        return self.points([row.embedding for row in first_rows])

    def encode(
        self,
        vectors: DataFrame,
        block_width: int,
        num_centroids: int,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Return one row per segment, with `passthrough_cols` in `rows` and encoded blocks of `block_width` dimensions.

        Segments are sized so that their distances to `num_centroids` centroids fit in memory.
        """
        segment_size = max(
            1,
            min(
                _SEGMENT_ROWS,
                _VALUES_PER_SEGMENT
                // max(num_centroids * block_width, self.dimensions),
            ),
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch(batches, segment_size):
                points = self.points(batch["embedding"].flatten().to_numpy())
                blocks = [
                    _encode_block(points[:, start_dim : start_dim + block_width])
                    for start_dim in range(0, self.dimensions, block_width)
                ]
                dictionaries, codes = (
                    [[array.tobytes() for array in arrays]] for arrays in zip(*blocks)
                )
                rows = pa.ListArray.from_arrays([0, batch.num_rows], batch["row"])
                yield pa.record_batch(
                    {"rows": rows, "distinct": dictionaries, "codes": codes}
                )

        valid_vectors = repartition_small_input(vectors.where(self.holds()))
        valid_vectors = valid_vectors.select(
            struct(*passthrough_cols).alias("row"),
            col("embedding").cast("array<double>"),
        )
        schema_template = valid_vectors.selectExpr(
            "array(row) AS rows", "array(X'') AS `distinct`", "array(X'') AS codes"
        )
        return valid_vectors.mapInArrow(
            encode_batches, schema_template.schema.toNullable()
        )

    def results(
        self,
        vectors: DataFrame,
        segments: DataFrame,
        compute: Callable[[Segment], Sequence],
        result_ddl: str,
    ) -> DataFrame:
        """Return each row's passthrough columns and the `result_ddl` columns from `compute` (null for invalid rows)."""
        passthrough_schema = segments.schema["rows"].dataType.elementType
        result_schema = StructType.fromDDL(result_ddl)
        schema = StructType(
            [*StructType().add("row", passthrough_schema), *result_schema]
        )

        def compute_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, segment in zip(batch["rows"], _iter_segments(batch)):
                    yield pa.record_batch(
                        [rows.values, *compute(segment)], schema.names
                    )

        invalid_rows = vectors.where(~self.holds()).select(
            struct(*passthrough_schema.names).alias("row")
        )
        all_rows = segments.mapInArrow(compute_batches, schema).unionByName(
            invalid_rows, allowMissingColumns=True
        )
        return unpack_row_struct(
            all_rows, **{name: col(name) for name in result_schema.names}
        )


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def _encode_block(values: np.ndarray) -> EncodedBlock:
    """Dictionary-encode a block one dimension at a time, since sorting integers is much faster than sorting rows."""
    codes = np.zeros(len(values), np.int64)
    for column in values.T:
        _, codes = np.unique(
            codes * (np.ptp(column) + 1) + column - column.min(), return_inverse=True
        )
    dictionary = np.empty((codes.max() + 1, values.shape[1]), np.int32)
    dictionary[codes] = values
    return EncodedBlock(dictionary, codes.astype(np.uint16))


def _iter_segments(batch: pa.RecordBatch) -> Iterator[Segment]:
    def deserialize_block(dictionary_bytes: bytes, code_bytes: bytes) -> EncodedBlock:
        indices = np.frombuffer(code_bytes, np.uint16).astype(np.intp)
        return EncodedBlock(
            np.frombuffer(dictionary_bytes, np.int32)
            .astype(np.int64)
            .reshape(indices.max() + 1, -1),
            indices,
        )

    for dictionaries, codes in zip(batch["distinct"], batch["codes"]):
        yield list(map(deserialize_block, dictionaries.as_py(), codes.as_py()))


def sum_by_cluster(
    blocks: Sequence[EncodedBlock], cluster_ids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return each cluster's vector sum over the dimensions of `blocks`, with its row count as the last column.

    Each dictionary entry is added once, weighted by the number of rows in the cluster that have its code.
    """
    sums = [
        np.bincount(
            cluster_ids * len(dictionary) + codes,
            minlength=num_clusters * len(dictionary),
        ).reshape(num_clusters, -1)
        @ dictionary
        for dictionary, codes in blocks
    ]
    return np.column_stack([*sums, np.bincount(cluster_ids, minlength=num_clusters)])


def update_centroids(
    segments: DataFrame,
    centroids: np.ndarray,
    compute_totals: Callable[[Segment], np.ndarray],
) -> np.ndarray:
    """Update each centroid to the floor of its cluster's mean. Centroids of empty clusters are unchanged.

    `compute_totals` returns a segment's `sum_by_cluster` totals. Each partition is pre-aggregated into a single set
    of totals regardless of its row count, so skewed cluster sizes add no cost.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.ravel(
            sum(
                compute_totals(segment)
                for batch in batches
                for segment in _iter_segments(batch)
            )
        )
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    partition_totals = segments.select("distinct", "codes").mapInArrow(
        aggregate_partition, "slot long, total long"
    )
    slot_totals = sorted(
        partition_totals.groupBy("slot")
        .agg(F.sum(col("total").cast("decimal(28)")))
        .collect()
    )
    totals = np.array([int(total) for _, total in slot_totals], object).reshape(
        *centroids.shape[:-1], -1
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
