"""List folders of WARC files and read their records as DataFrames.

Each crawl is stored in a `batch_id=<n>` subfolder. A file's name is its unique key across all crawls.
"""

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pressvault.parsing.warc import DamagedRecordError, read_records
from pressvault.session import parallelism
from pressvault.sources.files import list_files, force_evaluation, write_files
from pressvault.sources.filesystem import (
    create_folder,
    entries,
    exists,
    open_file,
    qualify_location,
)

COMPRESSED_SUFFIX = ".warc.gz"
UNCOMPRESSED_SUFFIX = ".warc"

_BATCH_ID_PATTERN = ".*/batch_id=(-?[0-9]+)/"

_MIN_TASK_BYTES = 64 << 10
_FULL_TASK_BYTES = 128 << 20
_SMALL_FILE_BYTES = 256 << 10
_MAX_BATCH_BYTES = 16 << 20
_MAX_BATCH_ROWS = 10_000

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "source_file": pa.string(),
        "record_index": pa.int64(),
        "warc_type": pa.string(),
        "mime": pa.string(),
        "url": pa.string(),
        "warc_date": pa.string(),
        "declared_length": pa.int64(),
        "block": pa.binary(),
        "truncated": pa.bool_(),
        "path": pa.string(),
        "file_offset": pa.int64(),
        "inner_offset": pa.int64(),
        "record_length": pa.int64(),
        "damage": pa.string(),
    }
)
RECORD_SCHEMA = from_arrow_schema(_RECORD_ARROW_SCHEMA)
RECORD_LOCATION_COLUMNS = ("file_offset", "inner_offset", "record_length")


def get_crawl_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def parse_path_columns() -> dict[str, Column]:
    """Derive `file_name` and `batch_id` from the `path` column. `batch_id` defaults to 0 outside a crawl folder."""
    return {
        "file_name": expr("substring_index(path, '/', -1)"),
        "batch_id": expr(
            f"coalesce(try_cast(regexp_extract(path, '{_BATCH_ID_PATTERN}', 1) AS bigint), 0)"
        ),
    }


def list_archives(
    spark: SparkSession, folder: str, plain_too: bool = False
) -> DataFrame:
    """List the completed, compressed archives under a folder, plus uncompressed ones if `plain_too` is set.

    Returns the columns of `list_files` with `file_name` and `batch_id` added.
    """
    suffixes = (
        (COMPRESSED_SUFFIX, UNCOMPRESSED_SUFFIX) if plain_too else (COMPRESSED_SUFFIX,)
    )
    is_archive = " OR ".join(f"endswith(name, '{suffix}')" for suffix in suffixes)
    return list_files(spark, folder).where(is_archive).withColumns(parse_path_columns())


def write_archive_files(archive_files_df: DataFrame, folder: str) -> str:
    """Write each row's `file_bytes` to `batch_id=<n>/<file_name>` under a folder and return the qualified folder."""
    folder = qualify_location(archive_files_df.sparkSession, folder)
    create_folder(folder)
    files_df = archive_files_df.selectExpr(
        "concat('batch_id=', batch_id, '/', file_name) AS file_name",
        "file_bytes AS content",
    )
    force_evaluation(write_files(files_df, folder))
    return folder


def _read_file_records(file: dict, strict: bool) -> Iterator[dict]:
    lineage = {
        "batch_id": file["batch_id"],
        "source_file": file["file_name"],
        "record_index": 0,
        "path": file["path"],
    }
    with open_file(file["path"]) as stream:
        try:
            for headers, length, block, *location in read_records(
                stream, file["path"].endswith(".gz")
            ):
                yield lineage | {
                    "warc_type": headers.get(b"warc-type"),
                    "mime": headers.get(b"content-type"),
                    "url": headers.get(b"warc-target-uri"),
                    "warc_date": headers.get(b"warc-date"),
                    "declared_length": length,
                    "block": block,
                    "truncated": len(block) < length,
                    **dict(zip(RECORD_LOCATION_COLUMNS, location)),
                }
                lineage["record_index"] += 1
        except DamagedRecordError as error:
            if strict:
                raise ValueError(
                    f"Record {lineage['record_index']} of {file['path']} is damaged: {error}"
                ) from None
            yield lineage | {"damage": str(error)}


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, largest_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, limited by row count and by the bytes in `largest_column`."""
    batch, batch_bytes = [], 0
    for row in rows:
        row_bytes = len(row.get(largest_column) or b"")
        if batch and (
            batch_bytes + row_bytes > _MAX_BATCH_BYTES or len(batch) == _MAX_BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += row_bytes
    yield pa.RecordBatch.from_pylist(batch, schema)


def _read_files(
    files: Iterable[dict], mime: str | None, strict: bool, blocks: bool = True
) -> Iterator[pa.RecordBatch]:
    rows = (
        row if blocks else row | {"block": None}
        for file in files
        for row in _read_file_records(file, strict)
    )
    filtered_rows = (
        row for row in rows if mime is None or "damage" in row or row["mime"] == mime
    )
    return to_record_batches(filtered_rows, _RECORD_ARROW_SCHEMA, "block")


def scan_archives(
    files_df: DataFrame,
    mime: str | None = None,
    strict: bool = False,
    blocks: bool = True,
) -> DataFrame:
    """Read one row per WARC record from a batch or streaming file listing, preserving its partitioning.

    Files are streamed, so they may be of any size. Reading a file stops at its first corrupt record, which yields a
    row with the reason in `damage`, or raises if `strict` is set. With `mime`, valid records of other types are
    filtered out before they reach the JVM. With `blocks=False`, `block` is set to null at the same point. A payload is
    only truncated if it exceeds the maximum JVM array size, and its record is then flagged as `truncated`.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_files(
            (file for batch in batches for file in batch.to_pylist()),
            mime,
            strict,
            blocks,
        )

    return files_df.select("path", "file_name", "batch_id").mapInArrow(
        scan_partition, RECORD_SCHEMA
    )


class Workload(NamedTuple):
    """Size statistics for a set of archive files, used to choose their partitioning."""

    file_count: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files_df: DataFrame) -> "Workload":
        stats_df = files_df.selectExpr(
            "count(*)", "coalesce(sum(byte_count), 0)", "coalesce(max(byte_count), 0)"
        )
        return cls(*stats_df.first())


def read_archives(
    files_df: DataFrame, workload: Workload | None = None, **scan_options: Any
) -> DataFrame:
    """Repartition a file listing across the cluster and read it with `scan_archives`.

    Gzip files are not splittable. If file sizes are skewed, the records are repartitioned too, so the largest file's
    task only splits it into records and the far more expensive downstream processing runs on the whole cluster.
    """
    num_cores = parallelism(files_df.sparkSession)
    file_count, total_bytes, largest_bytes = workload or Workload.of(files_df)
    num_partitions = max(
        1,
        min(num_cores, total_bytes // _MIN_TASK_BYTES),
        total_bytes // _FULL_TASK_BYTES,
    )
    records_df = scan_archives(
        files_df.repartition(min(num_partitions, max(file_count, 1))), **scan_options
    )
    if largest_bytes > max(2 * total_bytes / num_cores, _SMALL_FILE_BYTES):
        return records_df.repartition(num_partitions, "source_file", "record_index")
    return records_df


class _WarcReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        folder = options["path"]
        self._mime = options.get("mime")
        self._folder = (
            folder.rstrip("/")
            if urlsplit(folder).scheme
            else f"file:{os.path.abspath(folder)}"
        )
        self._strict = options.get("mode", "").upper() == "FAILFAST"

    def partitions(self) -> list[InputPartition]:
        if not exists(self._folder):
            raise FileNotFoundError(self._folder)
        names = [
            name
            for name, entry in entries(self._folder, recursive=True)
            if entry.is_file
        ]
        return [
            InputPartition(name)
            for name in names
            if name.endswith((COMPRESSED_SUFFIX, UNCOMPRESSED_SUFFIX))
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            path = f"{self._folder}/{partition.value}"
            match = re.match(_BATCH_ID_PATTERN, path)
            file = {
                "path": path,
                "file_name": path.rpartition("/")[2],
                "batch_id": int(match[1]) if match else 0,
            }
            yield from _read_files([file], self._mime, self._strict)


class WarcSource(DataSource):
    """Data source for `spark.read.format("warc").load(folder)`, with one partition per file.

    Returns the same rows as `scan_archives`. Register it with `spark.dataSource.register`. Supported options are
    `mime` and `mode=FAILFAST`. Paths outside the local file system must include a URI scheme.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WarcReader(self.options)
