"""Depth-first (preorder) numbering of tree nodes, including trees too large for a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from pressvault.llm.arrays import rebatch_by_group
from pressvault.llm.tables import join_lookup_table
from pressvault.operators.frames import aggregate
from pressvault.operators.skew import get_hot_key_threshold
from pressvault.scratch import Materializer

_NODE_KEY = ["tree", "place"]
_BATCH_ROWS = 1 << 14


def compute_preorder(nodes: DataFrame, scratch: Materializer) -> DataFrame:
    """Return each node's `tree`, `place`, `depth` and zero-based preorder `position`, ordering siblings by `place`.

    `nodes` must be materialized, with `place` numbering each tree's nodes consecutively from 1. The root (`place` 1)
    has a null `parent`, and every other node's `parent` is the `place` of an earlier node. Trees up to the hot key
    threshold are traversed within a single task, and larger ones use pointer jumping.
    """
    tree_sizes = aggregate(nodes.groupBy("tree"), n_rows="count(*)").withColumn(
        "is_large", lit(True)
    )
    large_trees = scratch(
        tree_sizes.where(col("n_rows") > get_hot_key_threshold(nodes.sparkSession))
    )
    if large_trees.isEmpty():
        return _preorder_by_traversal(nodes)
    flagged_nodes = join_lookup_table(nodes, large_trees, ["tree"], ["place"], "left")
    return _preorder_by_traversal(flagged_nodes.where("is_large IS NULL")).unionByName(
        _preorder_by_pointer_jumping(flagged_nodes.where("is_large"), scratch)
    )


def _preorder_by_traversal(nodes: DataFrame) -> DataFrame:
    parent_offsets = nodes.selectExpr(
        *_NODE_KEY, "nvl(place - parent, 0) AS back", "xxhash64(tree) AS bucket"
    )
    schema = nodes.selectExpr(
        *_NODE_KEY, "bigint(NULL) AS depth", "bigint(NULL) AS position"
    ).schema
    return (
        parent_offsets.repartition("bucket")
        .sortWithinPartitions("bucket", *_NODE_KEY)
        .mapInArrow(_traverse_batches, schema)
    )


def _traverse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket", _BATCH_ROWS):
        num_nodes = batch.num_rows
        edges = [
            (row, row - parent_offset)
            for row, parent_offset in enumerate(batch["back"].to_numpy().tolist())
            if parent_offset
        ]
        subtree_sizes = [1] * num_nodes
        next_child_offsets = [1] * num_nodes
        depths = [0] * num_nodes
        positions = [0] * num_nodes
        for child, parent in reversed(edges):
            subtree_sizes[parent] += subtree_sizes[child]
        for child, parent in edges:
            depths[child], positions[child] = (
                depths[parent] + 1,
                positions[parent] + next_child_offsets[parent],
            )
            next_child_offsets[parent] += subtree_sizes[child]
        columns = [
            *batch.select(_NODE_KEY).columns,
            np.array(depths),
            np.array(positions),
        ]
        yield pa.record_batch(columns, [*_NODE_KEY, "depth", "position"])


def _preorder_by_pointer_jumping(nodes: DataFrame, scratch: Materializer) -> DataFrame:
    """Compute preorder positions by summing offsets along each node's path from the root.

    A node's offset from its parent is 1 plus the subtree sizes of its preceding siblings.
    """
    node_counts = _sum_along_paths(
        nodes.selectExpr(*_NODE_KEY, "parent", "1L AS value"), scratch
    )
    # Compute the prefix sum over siblings in chunks to avoid skew, since most of a tree may share one parent.
    siblings = node_counts.selectExpr(
        "*", f"place DIV {get_hot_key_threshold(nodes.sparkSession):d} AS stretch"
    )
    chunk_sizes = aggregate(
        siblings.groupBy("tree", "parent", "stretch"), size="sum(below)"
    )
    chunk_offset_sql = (
        "sum(size) OVER (PARTITION BY tree, parent ORDER BY stretch) - size AS earlier"
    )
    sibling_offset_sql = (
        "sum(below) OVER (PARTITION BY tree, parent, stretch ORDER BY place) - below"
    )
    siblings = siblings.join(
        chunk_sizes.selectExpr("*", chunk_offset_sql),
        ["tree", "parent", "stretch"],
        "left",
    )
    offsets = siblings.selectExpr(
        *_NODE_KEY,
        "parent",
        "above - 1 AS depth",
        f"nvl(1 + earlier + {sibling_offset_sql}, 0) AS value",
    )
    return _sum_along_paths(offsets, scratch).selectExpr(
        *_NODE_KEY, "depth", "above AS position"
    )


def _sum_along_paths(nodes: DataFrame, scratch: Materializer) -> DataFrame:
    """Sum `value` over each node and its ancestors (`above`), and over each node and its descendants (`below`).

    `up` points to the nearest ancestor not yet included in the sums. Its distance doubles on each iteration.
    """
    state = scratch(
        nodes.selectExpr("*", "parent AS up", "value AS above", "value AS below")
    )
    while not state.where("up IS NOT NULL").isEmpty():
        by_ancestor = state.where("up IS NOT NULL").groupBy(
            "tree", col("up").alias("place")
        )
        descendant_sums = aggregate(by_ancestor, deeper="sum(below)", n_rows="count(*)")
        updated = scratch(
            state.join(descendant_sums, _NODE_KEY, "left").withColumn(
                "below", expr("below + nvl(deeper, 0)")
            )
        )
        ancestors = updated.where("n_rows > 0").selectExpr(
            "tree", "place AS up", "up AS next", "above AS higher", "n_rows"
        )
        nodes = updated.select(*state.columns)
        advanced = join_lookup_table(nodes, ancestors, ["tree", "up"], ["place"])
        advanced = advanced.withColumns(
            {"up": col("next"), "above": expr("above + higher")}
        ).select(*state.columns)
        state = scratch(nodes.where("up IS NULL").union(advanced))
    return state
