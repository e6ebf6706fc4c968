"""Near-duplicate detection by SimHash, using a range join on the popcounts of fingerprint segments.

Each fingerprint maps to a point with one axis per segment, whose coordinate is that segment's popcount. Flipping a bit
moves the point by one unit, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints.

Points within distance `d` differ on at most `d` axes. The axes are split round-robin into `g` groups, and each
combination of `g - d` groups defines a grid with one cell per position on those axes. Any two points within range
therefore share a cell in at least one grid. Within a cell, pairs are filtered by the Manhattan bound and then verified
by exact Hamming distance. There are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
)

from pressvault.llm.arrays import rebatch_by_group
from pressvault.llm.components import (
    EDGE_SCHEMA,
    Edges,
    contract_to_stars,
    connected_components,
)
from pressvault.llm.tables import (
    KEY,
    repartition_small_input,
    materialize_with_cleanup,
    join_lookup_table,
    row_key_columns,
    text_bytes,
    unpack_row_struct,
    working_tables,
    pack_row_struct,
)
from pressvault.operators.frames import aggregate
from pressvault.parsing.arrays import to_python_list
from pressvault.scratch import Materializer

# Shuffling a point costs about as much as comparing this many pairs.
_PAIRS_PER_SHUFFLED_ROW = 150
_MAX_GRIDS = 2000
_BATCH_ROWS = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing and matching SimHash fingerprints.

    `segment_bits` (2, 4 or 8) and `cell_rows` only affect performance. Wider segments give fewer likely positions and
    therefore larger cells. A cell with more than `cell_rows` points is split into tiles, which run in different tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segment_bits: int = 2
    cell_rows: int = 2048

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance < 64 // self.segment_bits
        ):
            raise ValueError(
                "Segments have 2, 4 or 8 bits, and there must be more of them than max_distance."
            )
        if self.shingle_words < 1 or self.cell_rows < 2:
            raise ValueError("A shingle needs a word, and a cell two rows.")

    def fingerprint(self, text: bytes) -> int:
        """Compute the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

        The text is ASCII-lowercased and split on ASCII whitespace. A text with too few words yields one shorter shingle.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _BATCH_ROWS):
            bits = np.unpackbits(hashes[start : start + _BATCH_ROWS].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    def point(self, fingerprint_col: str) -> Column:
        """Encode each segment's popcount in unary, so that Manhattan distance is the number of differing bits."""
        segment_mask = (1 << self.segment_bits) - 1
        popcounts = {
            shift: f"bit_count({fingerprint_col} >>> {shift} & {segment_mask})"
            for shift in range(0, 64, self.segment_bits)
        }
        return expr(
            " | ".join(
                f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
                for shift, count in popcounts.items()
            )
        )

    def grids(self, num_points: int) -> list[int]:
        """Return one bitmask per grid that extracts a point's cell key. Larger inputs use more and finer grids."""
        segment_bits = self.segment_bits
        max_distance = self.max_distance
        num_axes = 64 // segment_bits
        match_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

        def estimate_cost(num_groups: int) -> float:
            expected_cell_size = num_points * match_probability ** (
                num_axes * (num_groups - max_distance) / num_groups
            )
            return math.comb(num_groups, max_distance) * (
                _PAIRS_PER_SHUFFLED_ROW + expected_cell_size / 2
            )

        candidates = [
            num_groups
            for num_groups in range(max_distance + 2, num_axes + 1)
            if math.comb(num_groups, max_distance) <= _MAX_GRIDS
        ]
        num_groups = min(candidates, key=estimate_cost, default=max_distance + 1)
        group_masks = [
            sum(
                (1 << segment_bits) - 1 << segment_bits * axis
                for axis in range(group, num_axes, num_groups)
            )
            for group in range(num_groups)
        ]
        grid_masks = [
            sum(masks) for masks in combinations(group_masks, num_groups - max_distance)
        ]
        return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    materialize: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (long) and `component_id`, the smallest id in the connected component, per row.

    Text that is null or has no words gets fingerprint 0 and is matched like any other. Texts are never truncated.
    Duplicate input rows produce duplicate output rows. Rows with a null id are included, and `component_id` is null
    only if every id in the group is null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, config, materialize).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    materialize: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id, with all columns.

    Null ids sort last. Ties are broken by text hash; among rows with the same id and text, an arbitrary one is kept.
    """
    groups = (
        _assign_components(docs, config, materialize)
        .where("doc_id <=> component_id")
        .groupBy("root")
    )
    representative_keys = materialize(
        aggregate(groups, chosen="min(struct(owner, tag))").select("chosen.*")
    )
    return unpack_row_struct(
        pack_row_struct(docs, *row_key_columns())
        .dropDuplicates(KEY)
        .join(representative_keys, KEY, "left_semi")
    )


def _assign_components(
    docs: DataFrame, config: SimHashConfig, materialize: Materializer
) -> DataFrame:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.fingerprint(text) for text in to_python_list(texts)], pa.int64()
        )

    texts = repartition_small_input(docs.select("doc_id", "text"))
    doc_fingerprints = materialize(
        texts.select(
            "doc_id", *row_key_columns(), simhash(text_bytes()).alias("fingerprint")
        )
    )
    with working_tables(docs.sparkSession) as materialize_temp:
        distinct_fingerprints = materialize_temp(
            aggregate(
                doc_fingerprints.groupBy("fingerprint"),
                first_id="min(doc_id)",
                n_rows="count(*)",
            )
        )
        components = connected_components(
            link_fingerprints(distinct_fingerprints, config, materialize_temp),
            materialize_temp,
        )
        with_roots = distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = materialize_temp(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_ids = materialize_temp(
            aggregate(
                with_roots.groupBy("root"),
                component_id="min(first_id)",
                n_rows="count(*)",
            )
        )
        labels = materialize(
            join_lookup_table(
                with_roots.drop("first_id"), component_ids, ["root"], ["fingerprint"]
            )
        )
    return join_lookup_table(doc_fingerprints, labels, ["fingerprint"], KEY)


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    config: SimHashConfig,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return edges with the same connected components as all in-range `fingerprint` pairs, without emitting them all."""
    points = distinct_fingerprints.select(
        "fingerprint", config.point("fingerprint").alias("point")
    )
    grids = explode(
        array(
            *(
                lit(mask).cast("long")
                for mask in config.grids(distinct_fingerprints.count())
            )
        )
    )
    cell_points = points.select("*", grids.alias("grid"))
    cell_points = cell_points.selectExpr(
        "fingerprint", "point", "xxhash64(grid, point & grid) AS cell"
    )
    skewed_counts = aggregate(cell_points.groupBy("cell"), n_rows="count(*)").where(
        col("n_rows") > config.cell_rows
    )
    skewed_cells = materialize_temp(
        skewed_counts.withColumn("blocks", ceil(2 * col("n_rows") / config.cell_rows))
    )
    if not skewed_cells.isEmpty():
        cell_points = _tile_skewed_cells(
            join_lookup_table(
                cell_points, skewed_cells, ["cell"], ["fingerprint"], "left"
            )
        )
    cells = cell_points.repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(
        partial(_link_cells, max_distance=config.max_distance), EDGE_SCHEMA
    )


def _tile_skewed_cells(cell_points: DataFrame) -> DataFrame:
    """Hash-partition each skewed cell's points into `blocks` blocks, and create one cell per pair of blocks."""
    block_pairs = cell_points.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode_outer(sequence(0, blocks - 1)) AS other",
    )
    tile_expr = "xxhash64(cell, least(own, other), greatest(own, other)) AS cell"
    return block_pairs.where("blocks IS NULL OR own != other").selectExpr(
        "fingerprint", "point", tile_expr
    )


def _link_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    cell_batches = rebatch_by_group(batches, "cell", _BATCH_ROWS)
    return contract_to_stars(
        edges
        for batch in cell_batches
        for edges in _find_pairs_in_range(batch, max_distance)
    )


def _find_pairs_in_range(batch: pa.RecordBatch, max_distance: int) -> Iterator[Edges]:
    """Yield the pairs in each cell that are within `max_distance`, comparing rows at offset 1, then 2, and so on."""
    fingerprints, points, cells = (
        batch[name].to_numpy() for name in ("fingerprint", "point", "cell")
    )
    row_indices, offset = np.arange(len(cells)), 1
    remaining_in_cell = np.searchsorted(cells, cells, "right") - row_indices - 1

    def filter_by_distance(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        differing_bits = (values[candidates] ^ values[candidates + offset]).view(
            np.uint64
        )
        return candidates[np.bitwise_count(differing_bits) <= max_distance]

    while len(row_indices := row_indices[remaining_in_cell[row_indices] >= offset]):
        if len(
            matches := filter_by_distance(
                fingerprints, filter_by_distance(points, row_indices)
            )
        ):
            yield fingerprints[matches], fingerprints[matches + offset]
        offset += 1
