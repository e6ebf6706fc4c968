"""Streaming queries that replay the recorded crawls in order, restarting the stream between crawls."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pressvault.operators.frames import aggregate
from pressvault.operators.responses import RESPONSE_MIME
from pressvault.operators.skew import input_bytes
from pressvault.queries.inputs import (
    read_current_records,
    load_german_analyzer,
    create_imported_store,
)
from pressvault.schemas import ARRIVAL_COLUMNS
from pressvault.scratch import new_folder
from pressvault.session import parallelism
from pressvault.sources.tables import read_table
from pressvault.store.buckets import buckets_for
from pressvault.store.table_set import TableSet
from pressvault.streaming import captures
from pressvault.streaming.archives import (
    read_streamed_records,
    start_ingest_stream,
    start_record_stream,
)
from pressvault.streaming.common import read_capture_stream
from pressvault.streaming.replay import replay_archives, replay_captures
from pressvault.streaming.versions import VERSION_FEED, start_version_feed

# Target input bytes (pages and captures) per state group in the version feed. This gives a few hundred pages per group.
_GROUP_BYTES = 256 << 10
_MIN_GROUPS_PER_PARTITION = 16


def stream_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each compressed archive in a watched folder exactly once and return per-file record statistics."""
    files = read_table(spark, data_dir, "archive_files")
    table_path = new_folder(spark, "records")
    replay_archives(
        files, lambda folder: start_record_stream(spark, folder, table_path)
    )
    return aggregate(
        read_streamed_records(spark, table_path)
        .withColumnRenamed("source_file", "file_name")
        .groupBy("file_name"),
        record_count="count_if(damage IS NULL)",
        response_count=f"count_if(mime = '{RESPONSE_MIME}')",
        block_bytes="coalesce(sum(declared_length), 0)",
        damaged="count(damage) > 0",
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the imported store and its index as archives arrive, and return the indexed documents."""
    store = create_imported_store(spark, data_dir)
    replay_archives(
        read_table(spark, data_dir, "archive_files"),
        lambda folder: start_ingest_stream(store, folder),
    )
    index = store.index()
    term_counts = aggregate(index.entries(["body"]).groupBy("url"), terms="sum(tf)")
    output_cols = [
        "url",
        "version_no",
        "capture_ts",
        "content_type",
        "size_bytes",
        "headline",
        "postings",
    ]
    return index.documents.join(term_counts, "url", "left").selectExpr(
        *output_cols, "coalesce(terms, 0) AS body_terms"
    )


def _run_capture_replay(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *args: object,
) -> TableSet:
    tables = TableSet(spark, new_folder(spark, "stream"))
    recorded_captures = read_table(spark, data_dir, "captures")
    replay_captures(
        recorded_captures,
        lambda folder: start_query(read_capture_stream(spark, folder), tables, *args),
    )
    return tables


def stream_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of new page versions detected in a stream of captures."""
    current_records = read_current_records(spark, data_dir)
    expected_bytes = input_bytes(current_records) + input_bytes(
        read_table(spark, data_dir, "captures")
    )
    num_partitions = max(
        parallelism(spark), buckets_for(spark, expected_bytes, indexable=False)
    )
    num_groups = max(
        _MIN_GROUPS_PER_PARTITION * num_partitions, expected_bytes // _GROUP_BYTES
    )
    tables = _run_capture_replay(
        spark,
        data_dir,
        partial(start_version_feed, partitions=num_partitions, groups=num_groups),
        current_records,
    )
    return tables.read(VERSION_FEED).select(
        "url", "version_no", *ARRIVAL_COLUMNS, "capture_ts", "reason"
    )


def stream_crawl_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of captures into hourly capture, byte and article counts per host."""
    return _run_capture_replay(spark, data_dir, captures.start_activity_monitor).read(
        captures.HOURLY_ACTIVITY
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and page, triggered by the first matching article in a stream of captures."""
    forms = read_table(spark, data_dir, "search_forms")
    analyzer = load_german_analyzer(spark, data_dir)
    tables = _run_capture_replay(
        spark, data_dir, captures.start_search_alerts, forms, analyzer
    )
    return tables.read(captures.ALERTS).select(
        "form_id", "url", "batch_id", "capture_ts", "headline"
    )
