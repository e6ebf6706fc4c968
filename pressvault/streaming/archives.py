"""Streaming jobs over archive files. A file must be complete when it gets its `.warc.gz` name, as crawlers guarantee."""

import hashlib
import json
import logging
import re
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pressvault.plans.ingest import IngestOptions, ingest_files
from pressvault.sources.archives import (
    COMPRESSED_SUFFIX,
    RECORD_SCHEMA,
    parse_path_columns,
    scan_archives,
)
from pressvault.sources.filesystem import (
    create_file,
    create_folder,
    entries,
    exists,
    qualify_location,
)
from pressvault.store.pages import PageStore
from pressvault.streaming.common import FILE_SOURCE_OPTIONS, start, compact_tables

_log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark's file source skips files and directories whose names start with an underscore or a dot.
_HIDDEN_PATH_PATTERN = "/[_.]"


def _write_hidden_archive_markers(folder: str, notices: str) -> None:
    """Write a marker file for each archive with a hidden path. Markers are named by path hash to avoid duplicates."""
    for name, entry in entries(folder, recursive=True):
        if (
            entry.is_file
            and name.endswith(COMPRESSED_SUFFIX)
            and re.search(_HIDDEN_PATH_PATTERN, f"/{name}")
        ):
            marker_path = f"{notices}/{hashlib.sha256(name.encode()).hexdigest()}.json"
            if not exists(marker_path):
                with create_file(marker_path) as file:
                    file.write(
                        json.dumps(
                            {"path": f"{folder}/{name}", "byte_count": entry.size}
                        ).encode()
                    )


def _poll_hidden_archives(
    query: StreamingQuery, folder: str, notices: str, seconds: float
) -> None:
    while query.isActive:
        try:
            _write_hidden_archive_markers(folder, notices)
        except OSError as error:
            _log.warning("Could not list %s and will try again: %s", folder, error)
        time.sleep(seconds)


def _start_archive_stream(
    spark: SparkSession,
    folder: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes a streaming listing of a folder's compressed archives to `build_writer`.

    This is the streaming counterpart of `list_archives`. File contents are not loaded.
    """
    folder = qualify_location(spark, folder)
    markers_dir = qualify_location(spark, f"{checkpoint}/notices")
    create_folder(markers_dir)
    _write_hidden_archive_markers(folder, markers_dir)
    hidden_df = (
        spark.readStream.schema("path string, byte_count bigint")
        .options(**FILE_SOURCE_OPTIONS)
        .json(markers_dir)
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
    )
    listing_df = reader.load(folder, pathGlobFilter=f"*{COMPRESSED_SUFFIX}").selectExpr(
        "path", "length AS byte_count"
    )
    visible_df = listing_df.where(
        ~substr("path", lit(len(folder) + 1)).rlike(_HIDDEN_PATH_PATTERN)
    )
    query = start(
        build_writer(visible_df.union(hidden_df).withColumns(parse_path_columns())),
        checkpoint,
        every,
    )
    if every is not None:
        (interval_micros,) = spark.sql(
            "SELECT unix_micros(timestamp_micros(0) + CAST(? AS interval))", [every]
        ).first()
        poll_args = query, folder, markers_dir, max(interval_micros / 1e6, 1)
        threading.Thread(
            target=_poll_hidden_archives, args=poll_args, daemon=True
        ).start()
    return query


def start_record_stream(
    spark: SparkSession, folder: str, table: str, every: str | None = None
) -> StreamingQuery:
    """Append the records of each new archive under a folder to a Parquet table, exactly once."""

    def build_writer(files_df: DataFrame) -> DataStreamWriter:
        return (
            scan_archives(files_df).writeStream.format("parquet").option("path", table)
        )

    return _start_archive_stream(spark, folder, build_writer, f"{table}/_stream", every)


def read_streamed_records(spark: SparkSession, table: str) -> DataFrame:
    """Read the records that `start_record_stream` has committed to a table so far."""
    if not exists(qualify_location(spark, table)):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(table)


def start_ingest_stream(
    store: PageStore,
    folder: str,
    options: IngestOptions = IngestOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new archives into a store and its indexes. The store tracks ingested files, so replays are idempotent."""

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_files(store, batch_df, options)
        compact_tables(store, store.all_tables())

    checkpoint = f"{store.root}/_streams/ingest"
    return _start_archive_stream(
        store.spark,
        folder,
        lambda files_df: files_df.writeStream.foreachBatch(ingest_batch),
        checkpoint,
        every,
    )
