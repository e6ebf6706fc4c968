"""Exact Jaccard similarity self-join on word shingles, using dual-tree traversal of signature trees.

A single tree over the whole corpus would have saturated signatures a few levels up and prune nothing. The distinct
sets are therefore partitioned into trees that each fit in one task, and an equi-join selects the trees to compare:

1. The shingle hash space is split into more ranges than two similar sets can have differences, so they must agree on
   at least one range. A range together with its contents is a *cell*, which serves as the blocking key. A set that
   shares no cell with another set has no matches.
2. Each remaining set is assigned to a tree of its largest cell, and each tree is traversed against itself.
3. Trees that share a cell are traversed against each other, using only the sets in the shared cells.

Candidate pairs that survive pruning are verified against their full sets. Shingles are represented by 64-bit hashes;
for two texts of 20,000 words, the collision probability is 1 in 10^10.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pressvault.llm.arrays import split_batches_by_bytes
from pressvault.llm.components import connected_components
from pressvault.llm.signature_tree import LeafGroups, iter_candidate_pairs
from pressvault.llm.tables import (
    KEY,
    repartition_small_input,
    materialize_with_cleanup,
    join_lookup_table,
    row_key_columns,
    text_bytes,
    working_tables,
)
from pressvault.operators.frames import aggregate
from pressvault.operators.selection import apply_bloom_filter
from pressvault.parsing.arrays import to_python_list
from pressvault.scratch import Materializer

_SET_SUMMARY_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "cells": pa.list_(pa.int64())}
)
_EDGE_SCHEMA = pa.schema(
    dict.fromkeys(["node", "root", "n_common", "n_union"], pa.int64())
)
_TEXT_BATCH_BYTES = 4 << 20
# Number of sets sampled from a hot cell and replicated to all its trees, to connect trees of near-duplicates early.
_GUESTS = 6
# A cell or component is considered hot once it fills at least this fraction of a tree.
_HOT_CELL_FRACTION = 1 / 16


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings. Two texts match if the Jaccard similarity of their shingle sets is at least `percent` percent.

    A tree holds about `tree_sets` sets or `tree_shingles` shingles, whichever limit is reached first. These two
    settings affect only performance, not results.
    """

    shingle_words: int = 5
    percent: int = 80
    tree_sets: int = 1024
    tree_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            not 1 <= self.percent <= 100
            or min(self.shingle_words, self.tree_sets, self.tree_shingles) < 1
        ):
            raise ValueError(
                "The percentage is from 1 to 100, and shingles and trees cannot be empty."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order.

        The text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words for a full
        shingle produces one shorter shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _splitmix64_mix(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def cells(self, shingles: np.ndarray) -> np.ndarray:
        """Return the blocking keys of a set. Two matching sets always share at least one key.

        Sets with fewer than `count` differences disagree on fewer than `count` hash ranges, so they share a range even
        if each keeps only its `count` fullest. Dropping the rest avoids pairing sets that agree only on empty ranges.
        """
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        keys = [shingles[:0]]
        for count in self._cell_counts(len(shingles)):
            range_ids = np.arange(count + (count + 2) // 3, dtype=np.uint64)
            bounds = np.append(
                np.searchsorted(shingles, range_ids * (2**64 // len(range_ids))),
                len(shingles),
            )
            top_ranges = np.argsort(bounds[:-1] - bounds[1:], kind="stable")[:count]
            checksums = (
                prefix_sums[bounds[top_ranges + 1]] - prefix_sums[bounds[top_ranges]]
            )
            keys.append(
                checksums + _splitmix64_mix(range_ids[top_ranges] + (count << 32))
            )
        return np.concatenate(keys).view(np.int64)

    def _cell_counts(self, size: int) -> Iterator[int]:
        """Yield the cell counts needed to cover every possible match of a set with `size` shingles.

        A pair's count is one more than the number of differences allowed by its smaller set. Counts are rounded up to
        three significant bits, so each set has only one or two.
        """

        def round_up(count: int) -> int:
            return count + -count % (1 << max(count.bit_length() - 3, 0))

        min_match_size = -(-size * self.percent // 100)
        count, max_count = (
            round_up(n * (100 - self.percent) // self.percent + 1)
            for n in (min_match_size, size)
        )
        while size and count <= max_count:
            yield count
            count = round_up(count + 1)


def find_jaccard_groups(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `set_id` for each input row.

    `component_id` is the smallest id in the connected component, and `set_id` is the smallest id with an identical
    shingle set. Already connected sets are not compared, so the cost of a large cluster is roughly linear in its size.

    A null text, or one without words, has no shingles and matches nothing. Texts are never truncated, and the threshold
    is inclusive. Duplicate rows produce duplicate results, and rows that share only an id are separate documents. Rows
    with a null id are included; a group's id is null only if all ids in the group are null. Other columns are ignored,
    and empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as scratch:
        forest = _SignatureForest(docs, config, scratch)
        components = connected_components(
            forest.links_within_trees(spanning=True).select("node", "root"), scratch
        )
        cross_tree_edges = scratch(
            forest.links_between_trees(components).select("node", "root")
        )
        if not cross_tree_edges.isEmpty():
            components = connected_components(
                components.union(cross_tree_edges), scratch
            )

        set_roots = forest.sets.join(components, "node", "left")
        set_roots = scratch(
            set_roots.selectExpr(
                "digest", "set_id", "n_rows", "nvl(root, node) AS root"
            )
        )
        component_ids = scratch(
            aggregate(
                set_roots.groupBy("root"), component_id="min(set_id)", n_rows="count(*)"
            )
        )
        labels = scratch(
            join_lookup_table(set_roots, component_ids, ["root"], ["digest"])
        )
        id_exprs = [
            f"if(n_shingles = 0, doc_id, {name}) AS {name}"
            for name in ("component_id", "set_id")
        ]
        return keep(
            join_lookup_table(forest.rows, labels, ["digest"], ["serial"]).selectExpr(
                "doc_id", "n_shingles", *id_exprs
            )
        )


def find_jaccard_pairs(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Return each matching pair of distinct sets once: `set_id`, the larger `other_id`, `n_common` and `n_union`.

    Input is handled as in `find_jaccard_groups`, which maps each document to its `set_id`. Null ids sort last.
    """
    with working_tables(docs.sparkSession) as scratch:
        forest = _SignatureForest(docs, config, scratch)
        edges = forest.links_within_trees(spanning=False).union(
            forest.links_between_trees()
        )
        for endpoint in ("node", "root"):
            edges = edges.join(
                forest.sets.selectExpr(
                    f"node AS {endpoint}", f"set_id AS {endpoint}_id"
                ),
                endpoint,
            )
        other_id_expr = "if(node_id IS NULL OR root_id IS NULL, NULL, greatest(node_id, root_id)) AS other_id"
        return keep(
            edges.selectExpr(
                "least(node_id, root_id) AS set_id",
                other_id_expr,
                "n_common",
                "n_union",
            )
        )


class _SignatureForest:
    """Partitions the shingle sets that have candidate matches into signature trees.

    `rows` has one row per document, and `sets` has one row per distinct shingle set, identified by `node`.
    """

    def __init__(self, docs: DataFrame, config: JaccardConfig, scratch: Materializer):
        self._method, self._scratch = config, scratch
        texts = repartition_small_input(docs.select("doc_id", "text")).select(
            "doc_id", *row_key_columns(), text_bytes().alias("text")
        )
        self.rows = scratch(
            _summarize_shingle_sets(texts, config).withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        sets = aggregate(
            self.rows.groupBy("digest", "n_shingles"),
            set_id="min(doc_id)",
            n_rows="count(*)",
            holder="min(struct(owner, tag))",
            cells="any_value(cells)",
        )
        share_expr = f"greatest(1D / {config.tree_sets:d}, n_shingles / {config.tree_shingles:d}) AS share"
        self.sets = scratch(
            sets.selectExpr("*", share_expr, "monotonically_increasing_id() AS node")
        )

        set_cells = self.sets.selectExpr("node", "share", "explode(cells) AS cell")
        shared_cells = scratch(
            aggregate(set_cells.groupBy("cell"), n_rows="count(*)").where("n_rows > 1")
        )
        cell_sizes = shared_cells.withColumn("cell_size", col("n_rows"))
        self._members = scratch(
            join_lookup_table(
                apply_bloom_filter(set_cells, shared_cells, ["cell"]),
                cell_sizes,
                ["cell"],
                ["node"],
            )
        )
        primary_cells = aggregate(
            self._members.groupBy("node", "share"),
            family="max(struct(cell_size, cell)).cell",
        )
        self._trees = scratch(self._dealt_into_trees(scratch(primary_cells)))

        @arrow_udf("binary")
        def compute_shingles(column: pa.Array) -> pa.Array:
            return pa.array(
                [config.shingles(text).tobytes() for text in to_python_list(column)],
                pa.binary(),
            )

        # Rehashing the few texts with candidate matches is cheaper than materialising the shingles of every text.
        candidate_keys = scratch(
            self.sets.join(self._trees, "node", "left_semi").select("node", "holder.*")
        )
        candidate_texts = (
            apply_bloom_filter(texts, candidate_keys, KEY)
            .select(*KEY, "text")
            .dropDuplicates(KEY)
            .join(candidate_keys, KEY)
        )
        self._shingles = scratch(
            candidate_texts.select("node", compute_shingles("text").alias("shingles"))
        )

    def _dealt_into_trees(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each `family` into trees, adding `tree` and `load` (the family's total size in trees)."""
        loads = self._scratch(
            aggregate(sets.groupBy("family"), load="sum(share)", n_rows="count(*)")
        )
        tree_id = expr("struct(family, pmod(xxhash64(node), ceil(load)) AS number)")
        return join_lookup_table(sets, loads, ["family"], ["node"]).withColumn(
            "tree", tree_id
        )

    def links_within_trees(self, spanning: bool) -> DataFrame:
        """Return the edges within each tree or, if `spanning`, only enough edges to connect the same sets."""
        assignments = self._trees.select("tree", "node")
        if spanning:
            hot_trees = (
                self._trees.where(f"load >= {_HOT_CELL_FRACTION}")
                .selectExpr("family AS cell", "tree")
                .distinct()
            )
            sample_exprs = ", ".join(
                f"min_by(node, xxhash64(node, {seed}))" for seed in range(_GUESTS)
            )
            samples = aggregate(
                self._members.groupBy("cell"), guests=f"array({sample_exprs})"
            )
            assignments = assignments.union(
                hot_trees.join(samples, "cell").selectExpr("tree", "explode(guests)")
            ).distinct()
        return self._traverse(
            assignments.selectExpr(
                "tree AS meeting", "node", "node AS side", "node AS root"
            ),
            spanning,
        )

    def links_between_trees(self, components: DataFrame | None = None) -> DataFrame:
        """Return the edges between trees or, given the `components` found so far, only enough edges to complete them.

        Within a cell, trees that lie entirely in its largest component (`is_settled`) are compared only with trees
        that do not.
        """
        assignments = (
            self._trees.selectExpr("node", "tree", "node AS root")
            if components is None
            else self._regrown(components)
        )
        members = self._scratch(
            self._members.join(assignments, "node").select(
                "cell", "node", "tree", "root"
            )
        )
        component_sizes = aggregate(members.groupBy("cell", "root"), size="count(*)")
        cells = aggregate(
            component_sizes.groupBy("cell"),
            main="max_by(root, size)",
            n_rows="sum(size)",
            n="count(*)",
        )
        cells = self._scratch(
            cells.where("n > 1").selectExpr(
                "cell", "main", "n_rows", "n_rows AS cell_size"
            )
        )
        members = self._scratch(join_lookup_table(members, cells, ["cell"], ["node"]))

        target_trees = aggregate(
            members.groupBy("cell", col("tree").alias("host")),
            is_settled="every(root = main)",
            only_root="if(min(root) = max(root), min(root), NULL)",
            n_rows="max(cell_size)",
        )
        probes = members.selectExpr(
            "*",
            "explode(if(root = main, array(false), array(false, true))) AS is_settled",
        )
        candidates = join_lookup_table(
            probes, self._scratch(target_trees), ["cell", "is_settled"], ["node"]
        )
        candidates = candidates.where(
            "host != tree AND NOT only_root <=> root"
        ).selectExpr(
            "array(least(tree, host), greatest(tree, host)) AS meeting",
            "node",
            "bigint(tree < host) AS side",
            "root",
        )
        return self._traverse(candidates.distinct(), spanning=components is not None)

    def _regrown(self, components: DataFrame) -> DataFrame:
        """Return each set's `root` and `tree`, moving hot components to dedicated trees with negative numbers."""
        set_roots = self._trees.join(components, "node", "left")
        set_roots = self._scratch(
            set_roots.selectExpr(
                "node", "share", "tree AS home", "nvl(root, node) AS family"
            )
        )
        tree_expr = f"if(load >= {_HOT_CELL_FRACTION}, struct(family, ~tree.number AS number), home) AS tree"
        return self._dealt_into_trees(set_roots).selectExpr(
            "node", tree_expr, "family AS root"
        )

    def _traverse(self, candidates: DataFrame, spanning: bool) -> DataFrame:
        """Group the candidates by `meeting` and return the edges between sets that differ in both `side` and `root`."""
        percent = self._method.percent

        def find_edges(group: pa.Table) -> pa.Table:
            return _find_edges_in_group(group, percent, spanning)

        return (
            candidates.join(self._shingles, "node")
            .groupBy("meeting")
            .applyInArrow(find_edges, from_arrow_schema(_EDGE_SCHEMA))
        )


def _summarize_shingle_sets(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Replace the `text` column with the size, digest and cells of its shingle set."""

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _TEXT_BATCH_BYTES):
            sets = [config.shingles(text) for text in to_python_list(batch["text"])]
            summary = batch.drop_columns("text")
            for field, summary_fn in zip(
                _SET_SUMMARY_SCHEMA, (len, xxhash.xxh3_128_digest, config.cells)
            ):
                summary = summary.append_column(
                    field, pa.array(map(summary_fn, sets), field.type)
                )
            yield summary

    return texts.mapInArrow(
        summarize_batches,
        StructType(
            [*texts.drop("text").schema, *from_arrow_schema(_SET_SUMMARY_SCHEMA)]
        ),
    )


def _find_edges_in_group(group: pa.Table, percent: int, spanning: bool) -> pa.Table:
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in group["shingles"].to_pylist()
    ]
    # Sets with the same minimum hash are likely to be similar, so sorting by it keeps parent signatures sparse.
    order = sorted(range(len(sets)), key=lambda row: (sets[row][0], len(sets[row])))
    sets = [sets[row] for row in order]
    nodes, sides, roots = (
        group[name].to_numpy()[order] for name in ("node", "side", "root")
    )
    components, edges = LeafGroups(roots), []
    for left, right in iter_candidate_pairs(
        sets, percent, components, LeafGroups(sides)
    ):
        if components.labels[left] != components.labels[right]:
            n_common = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            n_union = len(sets[left]) + len(sets[right]) - n_common
            if 100 * n_common >= percent * n_union:
                edges.append(
                    (
                        max(nodes[left], nodes[right]),
                        min(nodes[left], nodes[right]),
                        n_common,
                        n_union,
                    )
                )
                if spanning:
                    components.unite(left, right)
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, len(_EDGE_SCHEMA)).T),
        schema=_EDGE_SCHEMA,
    )
