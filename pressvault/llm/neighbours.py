"""Approximate maximum inner product search over a k-NN graph built with NN-descent (Dong et al., 2011).

The graph is initialised with random edges. Each iteration joins every node to the neighbours of some of its neighbours
and keeps the best candidates seen so far. Only paths containing a new edge are explored, and the descent converges once
few edges are new. Queries run a greedy beam search over the finished graph.

Vectors are clustered by direction into regions. Each region is one shard that fits in a task's memory, or several if it
is oversized. Edges never cross shards. A query probes only its nearest regions. The number of probes required depends
on how clustered the vectors are, so it is calibrated against exact results for a sample of the queries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pressvault.llm.arrays import expand_counts, build_list_array, run_start_mask
from pressvault.llm.regions import Regions
from pressvault.llm.tables import materialize_with_cleanup, working_tables
from pressvault.operators.frames import aggregate
from pressvault.operators.ranking import top_n_per_group
from pressvault.scratch import Materializer
from pressvault.session import parallelism
from pressvault.sources.tables import create_literal_df

_NODE_KEY = ["shard", "node"]
# Each edge is packed into an int64: a random sort key in the upper 32 bits, then the target node, then an is-new bit.
_EDGES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "node": pa.int32(),
        "is_own": pa.bool_(),
        "drawn": pa.list_(pa.int64()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "region": pa.int32(),
    }
)
# To use idle cores, up to this many tasks score a shard's candidates, each with its own copy of the vectors.
_MAX_BLOCKS_PER_SHARD = 8
_FEWEST_QUERIES_PER_TASK = 128
_MOST_QUERIES_PER_TASK = 16_384
_EXPANSION_BATCH_SIZE = 16


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the graph.

    Each node keeps `degree` neighbours and at most as many reverse edges. In each of `steps` iterations, it explores
    the edges of `pivots` of those nodes. Iteration stops early once the fraction of new edges is at most `settled`.
    `max_results` is the maximum number of results a search can request.

    One region is created per `shard_rows` vectors, up to `max_regions`; a region over twice that size is split into
    random shards. Regions are fitted on a sample of at most `sample_numbers` components, then all vectors are indexed.
    """

    degree: int = 32
    pivots: int = 16
    steps: int = 4
    shard_rows: int = 65_536
    max_results: int = 100
    seed: int = 0
    max_regions: int = 16_384
    sample_numbers: int = 1 << 24
    settled: float = 0.01

    def __post_init__(self):
        if not 2 <= self.max_regions < 1 << 16:
            raise ValueError("max_regions must be from 2 to 65,535.")


@dataclass(frozen=True)
class NeighbourGraph:
    """Sharded k-NN graph. `nodes` has one row per distinct `vector`: `region`, `shard`, `node`, `ids` and `links`.

    `node` is the index within the shard. `shards` maps each region to its shard count.
    """

    nodes: DataFrame
    regions: Regions
    shards: Mapping[int, int]
    max_results: int

    def search(
        self,
        queries: DataFrame,
        results: int = 20,
        beam: int | None = 400,
        num_probes: int | None = None,
    ) -> DataFrame:
        """Return the top `results` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        The score is the double-precision inner product of the input vectors, with ties broken by smaller ID. A query
        never matches its own ID. It probes `num_probes` regions (default: `probes_needed`) with a beam search of width
        `beam` in each. With `beam=None`, the search is exact and scores every node in every region. Queries are
        validated like the input to `build_graph`, and queries with the same ID share one ranking.
        """
        if not 1 <= results <= self.max_results:
            raise ValueError(f"This graph gives from 1 to {self.max_results} results.")
        num_probes = (
            len(self.regions.centroids)
            if beam is None
            else num_probes or self.probes_needed(queries, results)
        )
        return self._visit(
            _filter_valid_vectors(queries).distinct(), results, beam, num_probes
        ).drop("region")

    def probes_needed(
        self,
        queries: DataFrame,
        results: int = 20,
        coverage: float = 0.97,
        sample_size: int = 200,
    ) -> int:
        """Return the minimum probe count that reaches `coverage` of the exact results for `sample_size` queries."""
        num_regions = len(self.regions.centroids)
        if num_regions < 2:
            return 1
        with working_tables(queries.sparkSession) as materialize_temp:
            sample = materialize_temp(
                _filter_valid_vectors(queries)
                .orderBy(xxhash64("vec_id", "vector"))
                .limit(sample_size)
                .distinct()
            )
            probe_order = sample.select(
                "vec_id", posexplode(self.regions.nearest(num_regions))
            ).toDF("query_id", "turn", "region")
            exact_matches = self._visit(sample, results, None, num_regions).join(
                probe_order, ["query_id", "region"]
            )
            return 1 + (
                exact_matches.select(percentile_approx("turn", coverage)).first()[0]
                or 0
            )

    def _visit(
        self, queries: DataFrame, results: int, beam: int | None, num_probes: int
    ) -> DataFrame:
        """Hash-partition each region's queries into blocks and search a replica of each of its shards per block."""
        spark, queries = queries.sparkSession, queries.withColumn(
            "region", explode(self.regions.nearest(num_probes))
        )
        target_blocks = math.ceil(parallelism(spark) / sum(self.shards.values()))

        def count_blocks(num_queries: int) -> int:
            return max(
                min(target_blocks, num_queries // _FEWEST_QUERIES_PER_TASK),
                math.ceil(num_queries / _MOST_QUERIES_PER_TASK),
            )

        # Safe to collect: there are at most `max_regions` rows.
        query_counts = [
            (region, n)
            for region, n in queries.groupBy("region").count().collect()
            if region in self.shards
        ]
        region_layout = (
            {"region": region, "shards": self.shards[region], "blocks": count_blocks(n)}
            for region, n in query_counts
        )
        region_layout = broadcast(
            create_literal_df(
                spark,
                dict.fromkeys(["region", "shards", "blocks"], "int"),
                region_layout,
            )
        )
        queries = queries.join(region_layout, "region").withColumn(
            "block", pmod(F.hash("vec_id"), "blocks")
        )
        queries = queries.withColumn("shard", _explode_range(col("shards"))).withColumn(
            "shard", _shard_id(col("shard"))
        )
        queries = queries.select("shard", "block", "vec_id", "vector")
        nodes = self.nodes.join(region_layout, "region").withColumn(
            "block", _explode_range(col("blocks"))
        )
        cogrouped = queries.groupBy("shard", "block").cogroup(
            nodes.drop("shards", "blocks").groupBy("shard", "block")
        )
        beam_width = None if beam is None else max(beam, results + 1)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, results, beam_width)

        candidates = cogrouped.applyInArrow(
            search_shard, from_arrow_schema(_RESULT_SCHEMA)
        )
        top_matches = top_n_per_group(
            candidates, "query_id", [desc("score"), "vec_id"], results
        )
        return top_matches.selectExpr(
            "query_id", "int(place) AS rank", "vec_id", "score", "region"
        )

    def recall(self, queries: DataFrame, results: int = 20, beam: int = 400) -> float:
        """Return the fraction of exact results that `search` finds, or 1 if there are none."""
        exact = self.search(queries, results, beam=None).select("query_id", "vec_id")
        joined = exact.join(
            self.search(queries, results, beam), ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("nvl(try_divide(count(rank), count(*)), 1)").first()[0]


def build_graph(
    vectors: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    materialize: Materializer = materialize_with_cleanup,
) -> NeighbourGraph:
    """Build a graph index from `vec_id` and `embedding`, ignoring other columns. Empty input gives an empty index.

    Rows are skipped if the ID or vector is null, or if the vector is empty, all zeros, or contains a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate rows count once. Identical vectors share a node,
    which stores as many of their smallest IDs as any search can return.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_regions = min(
        math.ceil(valid_vectors.count() / config.shard_rows), config.max_regions
    )
    ranked = valid_vectors.withColumn(
        "copy", dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    )
    retrievable = ranked.where(col("copy") <= config.max_results + 1)
    distinct_vectors = aggregate(
        retrievable.groupBy("vector"), ids="sort_array(collect_set(vec_id))"
    )

    with working_tables(vectors.sparkSession) as materialize_temp:
        distinct_vectors = (
            materialize_temp(distinct_vectors) if num_regions > 1 else distinct_vectors
        )
        regions = Regions.fit(
            distinct_vectors, num_regions, config.sample_numbers, config.seed
        )
        assigned, shard_counts = distinct_vectors.withColumn(
            "region", regions.nearest(1)[0]
        ), {0: 1}
        if num_regions > 1:
            assigned = materialize_temp(assigned)
            region_sizes = assigned.groupBy("region").count().collect()
            shard_counts = {
                region: math.ceil(size / (2 * config.shard_rows))
                for region, size in region_sizes
            }
        shard_counts_sql = ", ".join(
            str(shard_counts.get(region, 1)) for region in range(max(shard_counts) + 1)
        )
        vector_hash = xxhash64(lit(config.seed), "vector")
        sharded = assigned.withColumn(
            "shard",
            _shard_id(pmod(vector_hash, expr(f"array({shard_counts_sql})[region]"))),
        )
        node_index = (
            row_number().over(
                Window.partitionBy("shard").orderBy(vector_hash, "vector")
            )
            - 1
        )
        shard_size = F.count("*").over(Window.partitionBy("shard"))
        nodes = materialize_temp(
            sharded.withColumns({"node": node_index, "shard_size": shard_size})
        )
        random_node_expr = f"int(pmod(xxhash64({config.seed:d}, node, n), shard_size))"
        random_edges_expr = f"array_distinct(transform(sequence(1, {2 * config.degree:d}), n -> {random_node_expr})) AS links"
        adjacency = materialize_temp(
            nodes.selectExpr(*_NODE_KEY, random_edges_expr).withColumn(
                "n_new", F.size("links")
            )
        )
        num_blocks = min(
            _MAX_BLOCKS_PER_SHARD,
            math.ceil(parallelism(vectors.sparkSession) / sum(shard_counts.values())),
        )
        for step in range(config.steps):
            if step and _new_edge_fraction(adjacency) <= config.settled:
                break
            adjacency = materialize_temp(
                _add_reverse_edges(
                    _run_descent_step(nodes, adjacency, config, step, num_blocks),
                    config.degree,
                )
            )
        adjacency = materialize(
            nodes.drop("shard_size").join(adjacency.drop("n_new"), _NODE_KEY, "left")
        )
    return NeighbourGraph(adjacency, regions, shard_counts, config.max_results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    return typed_vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _shard_id(shard_index: Column) -> Column:
    """Pack the vector dimension, region and shard index into one ID, so different dimensions never share a shard."""
    return (
        shiftleft(F.size("vector").cast("long"), 40)
        + shiftleft(col("region").cast("long"), 24)
        + shard_index
    )


def _explode_range(count: int | Column) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _new_edge_fraction(adjacency: DataFrame) -> float:
    return adjacency.selectExpr(
        "nvl(try_divide(sum(n_new), sum(size(links))), 0)"
    ).first()[0]


def _add_reverse_edges(edges: DataFrame, degree: int) -> DataFrame:
    """Build each node's `links` from its nearest neighbours and up to `degree` reverse neighbours.

    The first `n_new` entries have not been explored yet. The order is otherwise random.
    """
    edges_by_node = aggregate(
        edges.repartition(*_NODE_KEY).groupBy(_NODE_KEY),
        own="flatten(collect_list(drawn) FILTER (WHERE is_own))",
        back="sort_array(flatten(collect_list(drawn) FILTER (WHERE NOT is_own)))",
    )
    merged = edges_by_node.selectExpr(
        *_NODE_KEY, f"sort_array(own || slice(back, 1, {degree:d})) AS drawn"
    )
    decode_targets = "array_distinct(transform({}, link -> shiftright(int(link & 2147483647), 1)))".format
    new_edges = "filter(drawn, link -> link % 2 = 1)"
    return merged.selectExpr(
        *_NODE_KEY,
        f"{decode_targets(new_edges + ' || drawn')} links",
        f"size({decode_targets(new_edges)}) n_new",
    )


def _run_descent_step(
    nodes: DataFrame,
    adjacency: DataFrame,
    config: NNDescentConfig,
    step: int,
    num_blocks: int,
) -> DataFrame:
    """Select each node's nearest neighbours from its own edges, all edges of new pivots and new edges of old pivots.

    A pivot's adjacency list is shuffled once per block, along with its requesting nodes (at most one shard's worth).
    """
    self_and_pivots_expr = f"posexplode(array_prepend(slice(links, 1, {config.pivots:d}), node)) AS (place, pivot)"
    requests = adjacency.selectExpr(
        *_NODE_KEY, "n_new", f"node % {num_blocks:d} AS block", self_and_pivots_expr
    )
    requests_by_pivot = aggregate(
        requests.repartition("shard", "pivot").groupBy("shard", "pivot", "block"),
        want_all="collect_list(node) FILTER (WHERE place <= n_new)",
        want_new="collect_list(node) FILTER (WHERE place > n_new)",
    )
    pivot_edges = requests_by_pivot.join(
        adjacency.withColumnRenamed("node", "pivot"), ["shard", "pivot"]
    )
    vectors = nodes.select(*_NODE_KEY, "vector").withColumn(
        "block", _explode_range(num_blocks)
    )
    cogrouped = pivot_edges.groupBy("shard", "block").cogroup(
        vectors.groupBy("shard", "block")
    )

    def select_nearest(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _select_nearest_candidates(block, shard, config, step)

    return cogrouped.applyInArrow(select_nearest, from_arrow_schema(_EDGES_SCHEMA))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _rescale_vector(vector: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale so that inner products cannot overflow, preserving their ranking."""
    return vector.astype(np.float64) / np.abs(vector).max() / len(vector)


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Convert adjacency lists to matrix rows, padded with `fill_value`."""
    lists = lists.combine_chunks()
    rows, positions = expand_counts(lists.value_lengths().fill_null(0).to_numpy())
    matrix = np.full((len(lists), positions.max(initial=0) + 1), fill_value, np.int32)
    matrix[rows, positions] = lists.flatten().to_numpy()
    return matrix


def _sample_adjacency_lists(
    shard_id: pa.Scalar,
    is_forward: bool,
    sources: np.ndarray,
    packed_edges: np.ndarray,
    degree: int,
) -> pa.Table:
    """Keep the `degree` edges with the lowest random keys per source node, so that hub nodes do not cause skew."""
    order = np.lexsort((packed_edges, sources))
    nodes, counts = np.unique(sources, return_counts=True)
    rows, positions = expand_counts(counts)
    lists = build_list_array(
        pa.array(packed_edges[order][positions < degree]),
        rows[positions < degree],
        len(nodes),
    )
    return pa.table(
        [
            pa.repeat(shard_id, len(nodes)),
            nodes,
            pa.repeat(is_forward, len(nodes)),
            lists,
        ],
        schema=_EDGES_SCHEMA,
    )


def _select_nearest_candidates(
    pivot_edges: pa.Table, shard: pa.Table, config: NNDescentConfig, step: int
) -> pa.Table:
    if not pivot_edges.num_rows:
        return _EDGES_SCHEMA.empty_table()
    vectors, pivot_edges = _to_matrix(shard.sort_by("node")).astype(
        np.float64
    ), pivot_edges.sort_by("pivot")
    adjacency = _pad_to_matrix(pivot_edges["links"], -1)
    positions = np.arange(adjacency.shape[1])
    is_new = positions < pivot_edges["n_new"].to_numpy()[:, None]
    # Stack the candidate rows and requester lists in the same order: all edges first, then only the new edges.
    candidate_matrix = np.vstack([adjacency, np.where(is_new, adjacency, -1)])
    requester_lists = pa.concat_arrays(
        [pivot_edges[name].combine_chunks() for name in ("want_all", "want_new")]
    )
    order = np.argsort(requester_lists.flatten().to_numpy())
    requesters = requester_lists.flatten().to_numpy()[order]
    requested_rows = requester_lists.value_parent_indices().to_numpy()[order]
    group_starts = np.flatnonzero(run_start_mask(requesters))
    nodes = requesters[group_starts]
    explored_edges = np.where(is_new & (positions >= config.pivots), -1, adjacency)[
        np.searchsorted(pivot_edges["pivot"], nodes)
    ]

    nearest = []
    new_flags = []
    explored_by = np.full(len(vectors) + 1, -1)
    for node, rows, explored in zip(
        nodes.tolist(), np.split(requested_rows, group_starts[1:]), explored_edges
    ):
        candidates = np.sort(candidate_matrix[rows], axis=None)
        candidates = candidates[
            run_start_mask(candidates) & (candidates != node) & (candidates >= 0)
        ]
        if len(candidates) > config.degree:
            scores = vectors.take(candidates, axis=0) @ _rescale_vector(vectors[node])
            candidates = candidates[
                np.argpartition(scores, -config.degree)[-config.degree :]
            ]
        explored_by[explored] = node
        nearest.append(candidates)
        new_flags.append(explored_by[candidates] != node)

    sources = np.repeat(nodes, list(map(len, nearest)))
    targets = np.concatenate(nearest)
    random_keys = np.random.default_rng([abs(config.seed), step, nodes[0]]).integers(
        1 << 16, size=len(sources)
    )
    edge_metadata = (random_keys << 32) + np.concatenate(new_flags)
    forward_edges = _sample_adjacency_lists(
        pivot_edges["shard"][0],
        True,
        sources,
        edge_metadata + 2 * targets,
        config.degree,
    )
    return pa.concat_tables(
        [
            forward_edges,
            _sample_adjacency_lists(
                pivot_edges["shard"][0],
                False,
                targets,
                edge_metadata + 2 * sources,
                config.degree,
            ),
        ]
    )


def _beam_search(
    vectors: np.ndarray, adjacency: np.ndarray, query: np.ndarray, beam: int
) -> np.ndarray:
    """Start from arbitrary entry nodes and expand the best candidates until the top `beam` have all been expanded."""
    candidates = np.arange(min(beam, len(vectors)))
    scores = vectors[candidates] @ query
    visited = np.zeros(len(vectors), bool)
    expanded = np.zeros(len(vectors), bool)
    visited[candidates] = True
    while True:
        order = np.argsort(-scores)[:beam]
        candidates = candidates[order]
        scores = scores[order]
        frontier = candidates[~expanded[candidates]][:_EXPANSION_BATCH_SIZE]
        if not len(frontier):
            return candidates
        neighbours = np.sort(adjacency[frontier], axis=None)
        neighbours = neighbours[run_start_mask(neighbours) & ~visited[neighbours]]
        expanded[frontier], visited[neighbours] = True, True
        candidates = np.concatenate([candidates, neighbours])
        scores = np.concatenate([scores, vectors.take(neighbours, axis=0) @ query])


def _search_shard(
    queries: pa.Table, shard: pa.Table, results: int, beam: int | None
) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    # Padding with node 0 is safe because every beam search marks it as visited at the start.
    adjacency = _pad_to_matrix(shard["links"], 0)
    vectors = _to_matrix(shard).astype(np.float64)
    ids = shard["ids"].combine_chunks()
    matches = []
    for query_id, query in zip(queries["vec_id"].to_numpy(), _to_matrix(queries)):
        nodes = (
            _beam_search(vectors, adjacency, _rescale_vector(query), beam)
            if beam
            else np.arange(shard.num_rows)
        )
        ids_by_node = ids.take(nodes)
        scores = (vectors[nodes] * query.astype(np.float64)).sum(axis=1)[
            ids_by_node.value_parent_indices().to_numpy()
        ]
        candidate_ids = ids_by_node.flatten().to_numpy()
        order = np.lexsort((candidate_ids, -scores))
        order = order[candidate_ids[order] != query_id][:results]
        matches.append(
            (np.full(len(order), query_id), candidate_ids[order], scores[order])
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(
        [*columns, pa.repeat(shard["region"][0], len(columns[0]))],
        schema=_RESULT_SCHEMA,
    )
