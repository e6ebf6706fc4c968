"""Per-document token counts, computed without fully tokenizing each document.

A document's token count is the sum of frequency times subword piece count over its distinct pre-tokens. Piece counts
are computed once per distinct pre-token in the corpus. The most frequent pre-tokens, which include all hot keys, are
broadcast and joined map-side, so only the remaining ones need a shuffle join.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    length,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from pressvault.llm.arrays import build_list_array, split_batches_by_bytes
from pressvault.llm.tables import (
    repartition_small_input,
    materialize_with_cleanup,
    join_lookup_table,
    text_bytes,
    valid_text,
    working_tables,
)
from pressvault.llm.tokenizer import TEXT_BATCH_BYTES, Tokenizer, distribute_tokenizer
from pressvault.operators.frames import aggregate
from pressvault.parsing.arrays import to_python_list
from pressvault.scratch import Materializer

_MAX_COMMON_BYTES = 48
_FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: long>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    common_pre_tokens: int = 500_000,
    keep: Materializer = materialize_with_cleanup,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row, matching the tokenizer library's counts.

    No special tokens are added and texts are never truncated. A special token that appears in the text counts as one
    token. Up to `common_pre_tokens` short pre-tokens are broadcast, which does not affect the counts. Null and empty
    texts have 0 tokens. IDs may be null, duplicate rows are counted separately, and other columns are ignored. Empty
    input produces empty output.
    """
    spark = docs.sparkSession
    load = distribute_tokenizer(spark, tokenizer_file)
    byte_length = length(text_bytes()).cast("long").alias("n_bytes")
    texts = repartition_small_input(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), byte_length, valid_text()
        )
    )
    with working_tables(spark) as scratch:
        partial_counts = texts.select("text").mapInArrow(
            partial(_count_pre_tokens, load=load), "pre_token string, n_rows long"
        )
        pre_token_counts = aggregate(
            partial_counts.groupBy("pre_token"), n_rows="sum(n_rows)"
        )
        piece_counts = pre_token_counts.mapInArrow(
            partial(_count_pieces, load=load),
            "pre_token string, n_rows long, pieces long",
        )
        vocabulary = scratch(piece_counts)

        is_common = _build_common_token_filter(vocabulary, common_pre_tokens)
        common = spark.sparkContext.broadcast(
            vocabulary.where(is_common).drop("n_rows").toArrow().combine_chunks()
        )
        doc_counts = texts.mapInArrow(
            partial(_sum_common_token_counts, load=load, common=common),
            _FREQUENCIES_SCHEMA,
        )
        doc_counts = scratch(
            doc_counts.withColumn("serial", monotonically_increasing_id())
        )
        common.destroy()

        rare_counts = doc_counts.selectExpr("serial", "inline(rare)")
        rare_counts = join_lookup_table(
            rare_counts, vocabulary.where(~is_common), ["pre_token"], ["serial"]
        )
        totals = doc_counts.join(
            aggregate(rare_counts.groupBy("serial"), n_rare="sum(frequency * pieces)"),
            "serial",
            "left",
        )
        return keep(
            totals.selectExpr(
                "doc_id", "n_bytes", "n_common + nvl(n_rare, 0) AS n_tokens"
            )
        )


def _build_common_token_filter(vocabulary: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most `limit` of the most frequent short pre-tokens.

    The cutoff comes from a log-scale frequency histogram of at most about 500 bins.
    """
    frequency_bin = when(
        octet_length("pre_token") <= _MAX_COMMON_BYTES, floor(8 * log2("n_rows"))
    ).otherwise(-1)
    for bin_index, count in sorted(
        vocabulary.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return frequency_bin > bin_index
    return frequency_bin >= 0


def _count_pre_tokens(
    batches: Iterable[pa.RecordBatch], load: Callable[[], Tokenizer]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    for batch in split_batches_by_bytes(batches, TEXT_BATCH_BYTES):
        indices, pre_tokens = tokenizer.split(batch["text"])
        counts = np.bincount(indices.values.to_numpy(), minlength=len(pre_tokens))
        yield pa.record_batch([pre_tokens, counts], ["pre_token", "n_rows"])


def _count_pieces(
    batches: Iterable[pa.RecordBatch], load: Callable[[], Tokenizer]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load()
    for batch in batches:
        piece_counts = [
            len(tokenizer.ids(pre_token))
            for pre_token in to_python_list(batch["pre_token"])
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _sum_common_token_counts(
    batches: Iterable[pa.RecordBatch], load: Callable[[], Tokenizer], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the piece counts of common pre-tokens and list the frequencies of the rare ones."""
    tokenizer = load()
    for batch in split_batches_by_bytes(batches, TEXT_BATCH_BYTES):
        indices, pre_tokens = tokenizer.split(batch["text"])
        packed_keys = (
            indices.value_parent_indices().to_numpy() << 32 | indices.values.to_numpy()
        )
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        row_indices = packed_keys >> 32
        indices = packed_keys.astype(np.int32)

        common_piece_counts = common.value["pieces"].take(
            pc.index_in(pre_tokens, common.value["pre_token"])
        )
        piece_counts = common_piece_counts.fill_null(-1).to_numpy()[indices]
        common_totals = np.bincount(
            row_indices, frequencies * piece_counts.clip(0), batch.num_rows
        ).astype(np.int64)
        is_rare = piece_counts < 0
        fields = [pre_tokens.take(indices[is_rare]), frequencies[is_rare]]
        rare_entries = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
        columns = [
            batch["doc_id"],
            batch["n_bytes"],
            common_totals,
            build_list_array(rare_entries, row_indices[is_rare], batch.num_rows),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_common", "rare"])
