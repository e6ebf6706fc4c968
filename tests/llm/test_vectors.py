"""Test k-means clustering and product quantization against Python and SQL reference implementations."""

import hashlib
import math
import random

import pytest

from pressvault.llm import queries, sql
from pressvault.llm.clustering import KMeansConfig, cluster_vectors
from pressvault.llm.vector_codes import Quantizer, compress_vectors
from tests.llm.corpus import assert_matches_sql, table
from tests.support import collect_rows, collect_sorted_tuples

COLUMNS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
SQL_BY_QUERY = {
    queries.centroid_clusters: sql.CENTROID_CLUSTERS,
    queries.vector_codes: sql.VECTOR_CODES,
}
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0] * 5,
    *(
        [0.0] * 5 + [invalid_value]
        for invalid_value in (None, math.nan, math.inf, -math.inf, 1e30, -1e300)
    ),
]


def run_lloyd_kmeans(points, centroids, iterations):
    """Return the final centroids and each point's (nearest centroid index, squared distance)."""

    def find_nearest(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(iterations):
        assignments = [find_nearest(point)[0] for point in points]
        clusters = [
            [point for point, cluster_id in zip(points, assignments) if cluster_id == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, list(map(find_nearest, points))


def integers(vector, scale):
    return [math.floor(scale * x) for x in vector]


@pytest.fixture
def rows():
    """Vector rows with many ties once quantized: a third share one vector, some are duplicates and two have null IDs."""
    rng = random.Random(1)
    vectors = [
        [rng.uniform(-1, 1) for _ in range(6)] if n % 3 else [0.3] * 6
        for n in range(150)
    ]
    base_rows = [
        (n - 20 if n < 148 else None, vector, n % 4 or None)
        for n, vector in enumerate(vectors)
    ]
    return base_rows + base_rows[:5]


@pytest.fixture
def vectors(spark, rows, monkeypatch):
    monkeypatch.setattr("pressvault.llm.coded_vectors._SEGMENT_ROWS", 32)
    return table(
        spark,
        COLUMNS,
        rows + [(1000 + n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS)],
    )


def assert_same_results(actual, expected):
    invalid_rows = [(1000 + n, None, None) for n in range(len(INVALID_EMBEDDINGS))]
    assert sorted(actual, key=repr) == sorted(expected + invalid_rows, key=repr)


@pytest.mark.parametrize("block_width", [1, 4])
def test_clusters_match_brute_force_at_any_block_width(vectors, rows, block_width):
    seed_candidates = sorted(
        (hashlib.sha256(f"1:{n}".encode()).hexdigest(), vector)
        for n, vector, _ in rows
        if n is not None
    )
    points = [integers(vector, 2) for _, vector, _ in rows]
    centroids, assignments = run_lloyd_kmeans(
        points, [integers(vector, 2) for _, vector in seed_candidates[:9]], 3
    )
    expected = [(row[0], *assignment) for row, assignment in zip(rows, assignments)]

    result = cluster_vectors(
        vectors,
        KMeansConfig(dimensions=6, clusters=9, scale=2, block_width=block_width),
    )
    assert result.centroids.tolist() == centroids
    for members in (result.members, result.assign(vectors)):
        assert_same_results(
            collect_sorted_tuples(members, "vec_id", "cluster", "distance"), expected
        )
    distances_by_cluster = [
        [distance for cluster_id, distance in assignments if cluster_id == n]
        for n in range(9)
    ]
    expected_stats = [
        (n, len(distances), sum(distances))
        for n, distances in enumerate(distances_by_cluster)
    ]
    assert (
        collect_sorted_tuples(result.clusters(), "cluster", "n_vectors", "inertia")
        == expected_stats
    )


def test_codes_match_brute_force_and_decode_to_codebook_entries(vectors, rows):
    seeds = [
        integers(vector, 3)
        for _, vector in sorted(row[:2] for row in rows if row[0] is not None)[:20]
    ]
    points = [integers(vector, 3) for _, vector, _ in rows]
    subspaces = [slice(n, n + 2) for n in (0, 2, 4)]
    codebooks, assignments = zip(
        *(
            run_lloyd_kmeans(
                [p[subspace] for p in points], [s[subspace] for s in seeds], 4
            )
            for subspace in subspaces
        )
    )
    expected = [
        (
            row[0],
            bytes(n for n, _ in row_assignments),
            sum(d for _, d in row_assignments),
        )
        for row, row_assignments in zip(rows, zip(*assignments))
    ]

    result = compress_vectors(
        vectors, Quantizer(parts=3, entries=20, rounds=4, scale=3)
    )
    assert result.codebooks.tolist() == list(codebooks)
    for codes in (result.codes, result.encode(vectors)):
        assert_same_results(
            collect_sorted_tuples(codes, "vec_id", "code", "error"), expected
        )
    for row in collect_rows(result.codes.withColumn("decoded", result.decode("code"))):
        assert row["decoded"] == (
            row["code"]
            and [
                x / 3
                for codebook, n in zip(codebooks, row["code"])
                for x in codebook[n]
            ]
        )


def test_distances_stay_exact_beyond_double_precision(spark):
    vectors = table(spark, COLUMNS, [(1, [1e9, 1.0], 0), (2, [-1e9, 0.0], 0)])
    result = cluster_vectors(
        vectors, KMeansConfig(dimensions=2, clusters=1, rounds=0, scale=1)
    )
    assert collect_sorted_tuples(result.members, "distance") == [
        (0,),
        (4 * 10**18 + 1,),
    ]


def test_output_column_replaces_passthrough_column_with_same_name(vectors):
    conflicting_df = vectors.withColumnsRenamed({"label": "cluster", "place": "code"})
    members = cluster_vectors(
        conflicting_df, KMeansConfig(dimensions=6, rounds=0), ["row", "cluster"]
    ).members
    codes = compress_vectors(
        conflicting_df, Quantizer(parts=2, rounds=0), ["code", "row"]
    ).codes
    assert members.dtypes == [
        ("row", "string"),
        ("cluster", "int"),
        ("distance", "bigint"),
    ]
    assert codes.dtypes == [("code", "binary"), ("row", "string"), ("error", "bigint")]


@pytest.mark.parametrize("count", [0, 3, 40])
def test_queries_match_sql_on_small_inputs_with_invalid_rows(
    spark, tmp_path, skewed, count
):
    rng = random.Random(count)
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(64)], n % 3 or None)
        for n in range(count)
    ]
    rows += (
        [(-1, None, 1), (-2, [None] * 64, None), (-3, [math.nan] * 64, 2)]
        if count
        else []
    )
    table(spark, COLUMNS, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    for query, statement in SQL_BY_QUERY.items():
        assert (
            assert_matches_sql(
                query(spark, str(tmp_path)), statement, tmp_path, "embeddings"
            )
            == count
        )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_sql_on_sample(spark, sample_dir, query):
    assert assert_matches_sql(
        query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir, "embeddings"
    )
