"""Partition vectors into regions by cosine similarity, so that a search can prune most regions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, size, xxhash64

from pressvault.llm.arrays import build_list_array

_SAMPLE_ROWS_PER_REGION = 256
_KMEANS_ITERATIONS = 10
_DOT_PRODUCTS_PER_BATCH = 1 << 22


def _units(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise the vectors, which must be non-zero and have the same dimension."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    matrix = (matrix / np.abs(matrix).max(axis=1, keepdims=True)).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    batches = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(centroids) // _DOT_PRODUCTS_PER_BATCH
    )
    similarities = (batch @ centroids.T for batch in batches)
    return np.vstack(
        [
            scores.argmax(1)[:, None] if k == 1 else np.argsort(-scores)[:, :k]
            for scores in similarities
        ]
    )


@dataclass(frozen=True)
class Regions:
    """One region per centroid, plus a final fallback region for vectors of a different dimension."""

    centroids: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, num_regions: int, max_sample_values: int, seed: int
    ) -> "Regions":
        """Fit up to `num_regions` centroids by spherical k-means on a sample of the `vector` column.

        `max_sample_values` limits the total number of vector components in the sample.
        """
        if num_regions < 2:
            return cls(np.zeros((0, 0)))
        dimension = df.selectExpr("mode(size(vector), true)").first()[0]
        shuffled = (
            df.where(size("vector") == dimension)
            .select("vector")
            .orderBy(xxhash64(lit(seed), "vector"))
        )
        sample = shuffled.limit(
            max(
                1,
                min(
                    num_regions * _SAMPLE_ROWS_PER_REGION,
                    max_sample_values // dimension,
                ),
            )
        )
        unit_vectors = _units(sample.toArrow()["vector"].combine_chunks())
        centroids = unit_vectors[:num_regions].copy()
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(
                sums,
                _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0],
                unit_vectors,
            )
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, out=centroids, where=norms > 0)
        return cls(centroids)

    def nearest(self, k: int) -> Column:
        """Return the ids of the `k` regions nearest to the `vector` column, nearest first."""
        centroids, k = self.centroids, min(k, len(self.centroids))

        @arrow_udf("array<int>")
        def nearest_regions(vectors: pa.Array) -> pa.Array:
            matches_dimension = vectors.value_lengths().to_numpy() == centroids.shape[1]
            row_indices = np.repeat(
                np.arange(len(vectors)), np.where(matches_dimension, k, 1)
            )
            region_ids = np.full(len(row_indices), len(centroids), np.int32)
            if matches_dimension.any():
                region_ids[matches_dimension[row_indices]] = _find_nearest_centroids(
                    _units(vectors.filter(matches_dimension)), centroids, k
                ).ravel()
            return build_list_array(pa.array(region_ids), row_indices, len(vectors))

        # Nondeterministic so that Catalyst doesn't evaluate the UDF twice or before the filters that drop invalid vectors.
        return nearest_regions.asNondeterministic()("vector") if k else array(lit(0))
