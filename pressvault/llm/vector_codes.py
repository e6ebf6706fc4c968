"""Product quantisation (Jégou et al., 2011) of dictionary-encoded vectors.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
codebook. Vectors are dictionary-encoded once per dimension. Each iteration builds a lookup table of squared differences
between a dimension's distinct integers and all centroids, so subvector distances need only gathers and additions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    desc,
    flatten,
    from_json,
    lit,
    substring,
    transform,
)

from pressvault.llm.coded_vectors import (
    Lattice,
    Segment,
    is_finite_embedding,
    sum_by_cluster,
    update_centroids,
)
from pressvault.llm.tables import materialize_with_cleanup, working_tables
from pressvault.scratch import Materializer

_CODE_SCHEMA = "code binary, error long"


@dataclass(frozen=True)
class Quantizer:
    """Codebook training parameters. Each component `x` is quantised to the integer `floor(scale * x)`."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if (
            min(self.parts, self.scale) < 1
            or self.rounds < 0
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                "Parts and scale must be positive, rounds not negative, and entries from 1 to 256."
            )


@dataclass(frozen=True)
class CompressionResult:
    """The trained `codebooks`, indexed by subvector, centroid and dimension, and the `codes` of the input rows.

    A row's `code` has one byte per subvector, and its `error` is the squared distance to the assigned centroids.
    """

    lattice: Lattice
    codebooks: np.ndarray
    codes: DataFrame

    def encode(
        self, vectors: DataFrame, passthrough_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode new vectors in the same format as `codes`, without retraining the codebooks."""
        if not self.codebooks.size:
            raise ValueError(
                "There are no codebooks, as no vector took part in the training."
            )
        segments = self.lattice.encode(
            vectors, 1, self.codebooks.shape[1], passthrough_cols
        )
        return self.lattice.results(
            vectors,
            segments,
            partial(_encode_rows, codebooks=self.codebooks),
            _CODE_SCHEMA,
        )

    def decode(self, code_col: str) -> Column:
        """Reconstruct the approximate vector from a code, on the original embedding scale."""
        centroids = from_json(
            lit(str((self.codebooks / self.lattice.scale).tolist())),
            "array<array<array<double>>>",
        )

        def lookup_centroid(codebook: Column, subvector_idx: Column) -> Column:
            return codebook[
                conv(F.hex(substring(code_col, subvector_idx + 1, 1)), 16, 10).cast(
                    "int"
                )
            ]

        return flatten(transform(centroids, lookup_centroid))


def compress_vectors(
    vectors: DataFrame,
    quantizer: Quantizer = Quantizer(),
    passthrough_cols: Sequence[str] = ("vec_id",),
    materializer: Materializer = materialize_with_cleanup,
) -> CompressionResult:
    """Train codebooks on a full table of `vec_id` and `embedding`, and encode it, retaining only `passthrough_cols`.

    Codebooks are initialised from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the floor of its
    mean. A final assignment produces the codes.

    The codebooks use the most common dimension divisible by the number of subvectors, or the smallest on a tie. A row
    is excluded from training and gets nulls if its vector is null, has a different dimension, or contains a value that
    is null, non-finite, or large enough for the error to overflow 64 bits. Duplicate rows are not removed. Rows with a
    null id are included, but sort last for initialisation. The centroid count is capped at the vector count, so an
    empty table has no centroids.
    """
    lattice = Lattice(_most_common_dimension(vectors, quantizer.parts), quantizer.scale)
    initial_centroids = lattice.first_points(vectors, col("vec_id"), quantizer.entries)
    codebooks = np.stack(np.hsplit(initial_centroids, quantizer.parts))
    with working_tables(vectors.sparkSession) as materialize_temp:
        segments = materialize_temp(
            lattice.encode(vectors, 1, len(initial_centroids), passthrough_cols)
        )
        for _ in range(quantizer.rounds if len(initial_centroids) else 0):
            prev_codebooks, codebooks = codebooks, update_centroids(
                segments,
                codebooks,
                partial(_compute_cluster_totals, codebooks=codebooks),
            )
            if np.array_equal(prev_codebooks, codebooks):
                break
        codes = materializer(
            lattice.results(
                vectors,
                segments,
                partial(_encode_rows, codebooks=codebooks),
                _CODE_SCHEMA,
            )
        )
    return CompressionResult(lattice, codebooks, codes)


def _most_common_dimension(vectors: DataFrame, num_subvectors: int) -> int:
    lengths = vectors.where(is_finite_embedding()).selectExpr(
        "array_size(embedding) AS length"
    )
    counts = (
        lengths.where(f"length > 0 AND length % {num_subvectors:d} = 0")
        .groupBy("length")
        .count()
    )
    most_common = counts.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else num_subvectors


def _subvector_distances(
    segment: Segment, codebooks: np.ndarray
) -> Iterator[tuple[Segment, np.ndarray]]:
    """Yield each subvector's dimensions and the squared distances from every row to every centroid."""
    subvector_dim = codebooks.shape[2]
    for subvector_idx, codebook in enumerate(codebooks):
        dimensions = segment[
            subvector_idx * subvector_dim : (subvector_idx + 1) * subvector_dim
        ]
        distances = np.zeros((len(segment[0].codes), len(codebook)), np.int64)
        for (values, codes), components in zip(dimensions, codebook.T):
            distances += np.square(values - components).take(codes, axis=0)
        yield dimensions, distances


def _compute_cluster_totals(segment: Segment, codebooks: np.ndarray) -> np.ndarray:
    subvectors = _subvector_distances(segment, codebooks)
    num_centroids = codebooks.shape[1]
    return np.stack(
        [
            sum_by_cluster(dimensions, distances.argmin(axis=1), num_centroids)
            for dimensions, distances in subvectors
        ]
    )


def _encode_rows(
    segment: Segment, codebooks: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    subvectors = _subvector_distances(segment, codebooks)
    nearest, errors = zip(
        *(
            (distances.argmin(axis=1), distances.min(axis=1))
            for _, distances in subvectors
        )
    )
    centroid_ids = np.column_stack(nearest).astype(np.uint8)
    codes = pa.Array.from_buffers(
        pa.binary(len(codebooks)),
        len(centroid_ids),
        [None, pa.py_buffer(centroid_ids.tobytes())],
    )
    return codes.cast(pa.binary()), sum(errors)
