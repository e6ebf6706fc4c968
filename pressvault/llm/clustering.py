"""Exact k-means on quantised integer vectors, using dictionary-encoded subvectors to compute distances.

Vectors are encoded once, with one code per block of a few dimensions. Each iteration computes the partial distance
from every distinct subvector to every centroid once, then looks up and sums each vector's partial distances by code.
All arithmetic uses integers, so the result does not depend on partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2

from pressvault.llm.coded_vectors import (
    Lattice,
    Segment,
    sum_by_cluster,
    update_centroids,
)
from pressvault.llm.tables import materialize_with_cleanup, working_tables
from pressvault.operators.frames import aggregate
from pressvault.scratch import Materializer
from pressvault.sources.tables import create_literal_df

_ASSIGNMENT_SCHEMA = "cluster int, distance long"


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Each vector component `x` is quantised to the integer `floor(scale * x)`.

    Centroids are initialised to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. `block_width` only affects
    performance: wider blocks need fewer lookups, but have more distinct subvectors.
    """

    dimensions: int = 64
    clusters: int = 16
    rounds: int = 3
    scale: int = 64
    seed: int = 1
    block_width: int = 2

    def __post_init__(self):
        if (
            min(self.dimensions, self.clusters, self.scale, self.block_width) < 1
            or self.rounds < 0
        ):
            raise ValueError(
                "Dimensions, clusters, scale and block_width must be positive, and rounds not negative."
            )

    @property
    def lattice(self) -> Lattice:
        return Lattice(self.dimensions, self.scale)


@dataclass(frozen=True)
class ClusteringResult:
    """The fitted `centroids`, one per row, and `members`, with each input row's `cluster` and squared `distance`."""

    method: KMeansConfig
    centroids: np.ndarray
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return each `cluster` with its `centroid`, `n_vectors` and `inertia` (decimal sum of squared distances)."""
        rows = (
            {"cluster": cluster_id, "centroid": centroid}
            for cluster_id, centroid in enumerate(self.centroids.tolist())
        )
        centroids = create_literal_df(
            self.members.sparkSession,
            {"cluster": "int", "centroid": "array<bigint>"},
            rows,
        )
        totals = aggregate(
            self.members.groupBy("cluster"),
            n="count(*)",
            total="sum(CAST(distance AS decimal(20)))",
        )
        select_exprs = [
            "cluster",
            "centroid",
            "nvl(n, 0) AS n_vectors",
            "nvl(total, 0) AS inertia",
        ]
        return centroids.join(totals, "cluster", "left").selectExpr(*select_exprs)

    def assign(
        self, vectors: DataFrame, passthrough_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Assign new vectors to their nearest centroids without refitting. The output has the form of `members`."""
        if not len(self.centroids):
            raise ValueError(
                "There are no centroids, as no vector took part in the clustering."
            )
        lattice = self.method.lattice
        segments = lattice.encode(
            vectors, self.method.block_width, len(self.centroids), passthrough_cols
        )
        return lattice.results(
            vectors,
            segments,
            partial(_find_nearest_centroids, centroids=self.centroids),
            _ASSIGNMENT_SCHEMA,
        )


def cluster_vectors(
    vectors: DataFrame,
    config: KMeansConfig = KMeansConfig(),
    passthrough_cols: Sequence[str] = ("vec_id",),
    materialize: Materializer = materialize_with_cleanup,
) -> ClusteringResult:
    """Run k-means on a DataFrame of `vec_id` and `embedding`. Of the input columns, `members` keeps `passthrough_cols`.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each
    non-empty cluster's centroid to the floor of its mean. A final assignment step produces `members`.

    A row is excluded and gets null results if its vector is null, has the wrong length, or contains a value that is
    null, non-finite, or large enough that a distance could overflow 64 bits. Duplicate rows each count. Rows with a
    null id are included, but are chosen last as initial centroids. The number of centroids is capped at the number of
    valid vectors, so empty input has none.
    """
    lattice = config.lattice
    sampling_key = sha2(
        concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256
    )
    centroids = lattice.first_points(vectors, sampling_key, config.clusters)
    with working_tables(vectors.sparkSession) as scratch:
        segments = scratch(
            lattice.encode(
                vectors, config.block_width, len(centroids), passthrough_cols
            )
        )
        for _ in range(config.rounds if len(centroids) else 0):
            previous_centroids, centroids = centroids, update_centroids(
                segments,
                centroids,
                partial(_compute_cluster_totals, centroids=centroids),
            )
            if np.array_equal(previous_centroids, centroids):
                break
        assignments = materialize(
            lattice.results(
                vectors,
                segments,
                partial(_find_nearest_centroids, centroids=centroids),
                _ASSIGNMENT_SCHEMA,
            )
        )
    return ClusteringResult(config, centroids, assignments)


def _find_nearest_centroids(
    segment: Segment, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centroid and the squared distance to it."""
    distances = np.zeros((len(segment[0].codes), len(centroids)), np.int64)
    start_dim = 0
    for subvectors, codes in segment:
        differences = (
            subvectors[:, None]
            - centroids[:, start_dim : start_dim + subvectors.shape[1]]
        )
        distances += np.einsum("scd,scd->sc", differences, differences).take(
            codes, axis=0
        )
        start_dim += subvectors.shape[1]
    return distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)


def _compute_cluster_totals(segment: Segment, centroids: np.ndarray) -> np.ndarray:
    return sum_by_cluster(
        segment, _find_nearest_centroids(segment, centroids)[0], len(centroids)
    )
