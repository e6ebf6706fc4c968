"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards, each of which has the
same length distribution as the corpus and is packed by one task. Pieces in underfilled sequences are then repacked
across shards. The packing algorithm uses only lengths and never reads the tokens.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pressvault.llm.arrays import expand_counts, split_batches_by_bytes
from pressvault.llm.tables import (
    repartition_small_input,
    materialize_with_cleanup,
    unpack_row_struct,
    valid_text,
    pack_row_struct,
)
from pressvault.llm.tokenizer import TEXT_BATCH_BYTES, Tokenizer, distribute_tokenizer
from pressvault.scratch import Materializer

# Sequences below this fill ratio are marked as underfilled (`is_loose`).
_MIN_FILL_RATIO = 0.99


class OpenBins:
    """Open bins indexed by free space. A segment tree tracks the largest free space available in each range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space:
            self._bins[free_space].append(bin_id)
            self._offer(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `length` and return its ID and free space, or None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._offer(free_space, 0)
        return bin_id, free_space

    def _offer(self, free_space: int, max_free_space: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != max_free_space:
            self._most[node] = max_free_space
            node, max_free_space = node // 2, max(max_free_space, self._most[node ^ 1])


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length, in order, to the fullest bin it fits in, and yield the bin ID and offset."""
    bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        bin_id, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.add(bin_id, free_space - length)
        yield bin_id, capacity - free_space


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). A null or empty text produces only the end token. Each row is treated as a separate document, including
    duplicates and rows with a null ID. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        load=distribute_tokenizer(docs.sparkSession, tokenizer_file),
        size=capacity,
        end_id=end_id,
    )
    texts = repartition_small_input(
        docs.select(col("doc_id").cast("long").alias("doc_id"), valid_text())
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 200_000,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting any columns with those names.

    Every `length` must be between 1 and `capacity`. Sequences are filled contiguously from offset 0. Pieces of equal
    length are placed in input order. Each task packs about `shard_pieces` rows.
    """
    indexed_pieces = keep(
        pack_row_struct(pieces, monotonically_increasing_id().alias("serial"))
    )
    lengths = indexed_pieces.selectExpr("serial", "bigint(row.length) AS length")
    num_pieces, num_valid = lengths.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity:d})"
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}."
        )
    placements = _assign_placements(lengths, num_pieces, capacity, shard_pieces, keep)
    return unpack_row_struct(
        indexed_pieces.join(placements, "serial"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def _assign_placements(
    lengths: DataFrame,
    num_pieces: int,
    capacity: int,
    shard_pieces: int,
    keep: Materializer,
) -> DataFrame:
    """Pack the (`serial`, `length`) rows within each shard, then repack underfilled sequences across shards."""
    num_shards = max(1, math.ceil(num_pieces / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
        piece_lengths = shard["length"].to_numpy()
        bin_ids, offsets = np.fromiter(
            pack_best_fit(piece_lengths.tolist(), capacity), (np.int64, 2)
        ).T
        is_underfilled = (
            np.bincount(bin_ids, piece_lengths)[bin_ids] < _MIN_FILL_RATIO * capacity
        )
        placement_columns = {
            "sequence_id": bin_ids * num_shards + key[0].as_py(),
            "offset": offsets,
            "is_loose": is_underfilled,
        }
        return pa.table(
            {"serial": shard["serial"], "length": piece_lengths, **placement_columns}
        )

    sharded = lengths.select(
        "serial", "length", pmod(xxhash64("serial"), lit(num_shards)).alias("shard")
    )
    schema = "serial long, length long, sequence_id long, offset long, is_loose boolean"
    placements = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    if num_shards == 1:
        return placements
    placements = keep(placements)
    num_to_repack, max_sequence_id = placements.selectExpr(
        "count_if(is_loose)", "max(sequence_id)"
    ).first()
    # If most pieces are in underfilled sequences, the cause is the length distribution rather than the sharding.
    if not 0 < num_to_repack <= num_pieces / 2:
        return placements
    repacked = _assign_placements(
        placements.where("is_loose"), num_to_repack, capacity, shard_pieces, keep
    )
    return placements.where("NOT is_loose").union(
        repacked.withColumn("sequence_id", col("sequence_id") + max_sequence_id + 1)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the `doc_ids`, `offsets` and concatenated token `ids` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concat_ids_expr = (
        "reduce(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        concat_ids_expr,
    )


def _tokenize_and_split_batches(
    batches: Iterable[pa.RecordBatch],
    load: Callable[[], Tokenizer],
    size: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    for batch in split_batches_by_bytes(batches, TEXT_BATCH_BYTES):
        encoded = tokenizer.encode(batch["text"])
        doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
        token_counts = np.diff(doc_offsets) + 1
        rows, piece_indices = expand_counts(-(-token_counts // size))
        lengths = np.minimum(size, token_counts[rows] - piece_indices * size)
        byte_offsets = 4 * np.concatenate([[0], np.cumsum(lengths)])
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(token_ids.astype("<u4", copy=False)),
        ]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
            pa.binary()
        )
        columns = [
            batch["doc_id"].take(rows),
            piece_indices.astype(np.int32),
            piece_indices * size,
            lengths,
            token_bytes,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
