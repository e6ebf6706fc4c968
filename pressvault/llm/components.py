"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each pair of steps, every partition's edges are contracted locally to stars, resolving most small components.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pressvault.llm.tables import join_lookup_table
from pressvault.operators.frames import aggregate
from pressvault.scratch import Materializer

# Each edge points from `node` to a smaller node id, `root`.
EDGE_SCHEMA = "node long, root long"
EDGE_BATCH_SIZE = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, scratch: Materializer, edges_per_partition: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each `node` in `edges` to the smallest node in its component, `root`. Root nodes have no row of their own."""
    edges = scratch(edges)
    while edge_count := edges.count():
        partitioned_edges = edges.repartition(
            math.ceil(edge_count / edges_per_partition)
        )
        edges = scratch(
            partitioned_edges.mapInArrow(
                partial(_contract_batches_to_stars, limit=edges_per_partition),
                EDGE_SCHEMA,
            )
        )
        neighbourhoods = scratch(_aggregate_neighbourhoods(edges))
        if neighbourhoods.where("n_rows > 1 AND smallest < centre").isEmpty():
            break
        large_star_edges = join_lookup_table(
            edges.selectExpr("root AS centre", "node"),
            neighbourhoods,
            ["centre"],
            ["node"],
        )
        edges = scratch(
            large_star_edges.selectExpr("node", "smallest AS root").distinct()
        )

        neighbourhoods = scratch(_aggregate_neighbourhoods(edges))
        small_star_edges = join_lookup_table(
            edges.selectExpr("node AS centre", "root"),
            neighbourhoods,
            ["centre"],
            ["root"],
        )
        edges = scratch(
            small_star_edges.selectExpr(
                "if(root = smallest, centre, root) AS node", "smallest AS root"
            ).distinct()
        )
    return edges


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node as `centre`, with its degree (`n_rows`) and the `smallest` id of itself and its neighbours."""
    endpoints = edges.selectExpr("explode(array(node, root)) AS centre", "root")
    return aggregate(
        endpoints.groupBy("centre"), smallest="min(root)", n_rows="count(*)"
    )


def contract_to_stars(
    edges: Iterable[Edges], limit: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, in batches of about `limit` edges."""
    buffer, edge_count = [], 0
    for src, dst in edges:
        buffer.append(np.stack([src, dst]))
        edge_count += len(src)
        if edge_count >= limit:
            yield _build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_star_edges(np.hstack(buffer))


def _contract_batches_to_stars(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
        limit,
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots[is_non_root]]], ["node", "root"]
    )
