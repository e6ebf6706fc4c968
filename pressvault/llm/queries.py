"""Predefined queries over the corpus operators. Each takes `(spark, data_dir)` and processes a full table there."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, broadcast, col, expr, length, struct

from pressvault.llm.chunk_dedup import remove_duplicate_chunks
from pressvault.llm.clustering import cluster_vectors
from pressvault.llm.coded_vectors import is_finite_embedding
from pressvault.llm.jaccard import find_jaccard_groups
from pressvault.llm.neighbours import build_graph
from pressvault.llm.quality import METRICS, apply_rules, plan_cascade
from pressvault.llm.quotations import format_chats, link_replies
from pressvault.llm.recipe import (
    SIMHASH_CONFIG,
    MIN_REPEAT_BYTES,
    SEQUENCE_TOKENS,
    JACCARD_CONFIG,
    TOKENIZER_FILE,
    KMEANS_CONFIG,
    QUANTIZER_CONFIG,
    build_packing_manifest,
    plan_source_mix,
)
from pressvault.llm.simhash import find_near_duplicate_groups
from pressvault.llm.suffix_dedup import remove_repeated_substrings
from pressvault.llm.tables import (
    materialize_with_cleanup,
    join_lookup_table,
    text_bytes,
)
from pressvault.llm.token_counts import count_tokens
from pressvault.llm.vector_codes import compress_vectors
from pressvault.operators.frames import aggregate

_REMOVAL_STATS_EXPRS = [
    "reduce(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
    "bigint(size(removed_spans)) AS n_spans",
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _sha256_digest(values: np.ndarray) -> str:
    return hashlib.sha256(
        ",".join(map(str, values.ravel().tolist())).encode()
    ).hexdigest()


def _read_texts_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir).select(
        "doc_id", "text", length(text_bytes()).cast("long").alias("n_bytes")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self, of each embedding whose id is a multiple of 20."""
    embeddings = _read_embeddings(spark, data_dir)
    return build_graph(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), results=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, data_dir), SIMHASH_CONFIG)
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document by the default mix, along with its source's size and target."""
    return plan_source_mix(_documents(spark, data_dir)).report()


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    counts = count_tokens(_documents(spark, data_dir), TOKENIZER_FILE)
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document removal stats and the remainder's SHA-256."""
    deduped = remove_repeated_substrings(
        _read_texts_with_size(spark, data_dir), MIN_REPEAT_BYTES, as_bytes=True
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        *_REMOVAL_STATS_EXPRS,
        "sha2(nvl(text, X''), 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    return apply_rules(docs, plan_cascade(docs), METRICS).selectExpr(
        "doc_id", *METRICS, base_failed, "kept"
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that occur earlier in the corpus and return each document's remaining text and removal stats."""
    return remove_duplicate_chunks(_read_texts_with_size(spark, data_dir)).selectExpr(
        "doc_id", "n_bytes", *_REMOVAL_STATS_EXPRS, "text"
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as chats in reply order, with quoted text removed."""
    return format_chats(
        link_replies(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster, distance, inertias and centroid digest for each finite 64-dimensional embedding.

    An inertia that overflows 64 bits is null.
    """
    valid_embeddings = _read_embeddings(spark, data_dir).where(
        is_finite_embedding() & (array_size("embedding") == KMEANS_CONFIG.dimensions)
    )
    clustering = cluster_vectors(valid_embeddings, KMEANS_CONFIG)
    # The unpartitioned window and the broadcast are safe: there is only one row per cluster.
    clusters = clustering.clusters().selectExpr(
        "cluster",
        "try_cast(inertia AS bigint) AS cluster_inertia",
        "try_cast(sum(inertia) OVER () AS bigint) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    members = clustering.members.join(broadcast(clusters), "cluster", "left")
    return members.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's hex code and quantization error, its label's total error and the codebook digest.

    Rows with a null label form one group. A label's error is null if it overflows 64 bits.
    """
    compressed = compress_vectors(
        _read_embeddings(spark, data_dir).where(is_finite_embedding()),
        QUANTIZER_CONFIG,
        ["vec_id", "label"],
    )
    codes = compressed.codes.withColumn("label", struct("label"))
    label_errors = materialize_with_cleanup(
        aggregate(
            codes.groupBy("label"), label_error="try_sum(error)", n_rows="count(*)"
        )
    )
    digest_expr = f"'{_sha256_digest(compressed.codebooks)}' AS codebooks_sha256"
    joined = join_lookup_table(codes, label_errors, ["label"], ["vec_id"])
    return joined.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", digest_expr
    )


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and the smallest id in its component at Jaccard >= 0.9."""
    return find_jaccard_groups(_documents(spark, data_dir), JACCARD_CONFIG).drop(
        "set_id"
    )
