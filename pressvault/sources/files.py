"""Distributed file operations: list, write, copy and move files as Spark jobs."""

import hashlib
import shutil
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from pressvault.session import parallelism
from pressvault.sources.filesystem import (
    supports_atomic_rename,
    create_file,
    entries,
    exists,
    move,
    open_file,
    qualify_location,
    resolve_location,
)

_LISTING_SCHEMA = pa.schema({"name": pa.string(), "byte_count": pa.int64()})
_COPY_BUFFER_BYTES = 8 << 20


def _build_listing_table(
    dir_entries: list[tuple[str, fs.FileInfo]], prefix: str = ""
) -> pa.Table:
    files = [
        {"name": prefix + name, "byte_count": entry.size}
        for name, entry in dir_entries
        if entry.is_file
    ]
    return pa.Table.from_pylist(files, _LISTING_SCHEMA)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under a folder, with `path`, `name` (relative to the folder) and `byte_count`.

    Subfolders are listed on the executors. Spark's `binaryFile` source is not used because it skips empty files.
    """
    folder = qualify_location(spark, folder)
    if not exists(folder):
        raise FileNotFoundError(folder)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from _build_listing_table(
                    entries(f"{folder}/{name}", recursive=True), f"{name}/"
                ).to_batches()

    top_level_entries = entries(folder)
    files_df = spark.createDataFrame(_build_listing_table(top_level_entries))
    subfolders = [name for name, entry in top_level_entries if not entry.is_file]
    if subfolders:
        files_df = files_df.union(
            spark.createDataFrame(pa.table({"name": subfolders})).mapInArrow(
                list_subfolders, files_df.schema
            )
        )
    return files_df.withColumn("path", concat(lit(f"{folder}/"), "name"))


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's `content` to its `file_name` under a folder.

    The result replaces `content` with the `byte_count` and `sha256` of the file as read back. Files are written when
    the result is evaluated, and rewritten each time it is recomputed.
    """
    folder = qualify_location(files_df.sparkSession, folder)

    def write_file(name: str, content: pa.Buffer) -> tuple[int, str]:
        if ".." in name.split("/"):
            raise ValueError(f"The file name {name!r} leads out of the folder.")
        with create_file(f"{folder}/{name}") as target:
            target.write(content)
        with open_file(f"{folder}/{name}") as written_file:
            stored_bytes = written_file.read()
        return len(stored_bytes), hashlib.sha256(stored_bytes).hexdigest()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_name"].to_pylist(), batch["content"])
            file_stats = [
                write_file(name, content.as_buffer()) for name, content in files
            ]
            yield (
                batch.drop_columns(["content"])
                .append_column(
                    "byte_count", pa.array([size for size, _ in file_stats], pa.int64())
                )
                .append_column(
                    "sha256",
                    pa.array([digest for _, digest in file_stats], pa.string()),
                )
            )

    output_schema_df = files_df.drop("content").selectExpr(
        "*", "bigint(NULL) AS byte_count", "string(NULL) AS sha256"
    )
    return files_df.mapInArrow(write_partition, output_schema_df.schema)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects and discard the output."""
    df.write.save(format="noop", mode="append")


def _for_each_file(
    files_df: DataFrame, folder: str, action: Callable[[str, str], None]
) -> None:
    """Call `action(source, target)` for every listed file, where the target is its relative name under `folder`."""
    spark = files_df.sparkSession
    folder = qualify_location(spark, folder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                action(file["path"], f"{folder}/{file['name']}")
            yield batch

    # Partition by name so each file maps to the same task even if the listing is recomputed after executor loss.
    partitioned_df = files_df.select("path", "name").repartition(
        parallelism(spark), "name"
    )
    force_evaluation(
        partitioned_df.mapInArrow(process_partition, partitioned_df.schema)
    )


def _copy(source: str, target: str) -> None:
    with open_file(source) as source_file, create_file(target) as target_file:
        shutil.copyfileobj(source_file, target_file, _COPY_BUFFER_BYTES)


def _move_if_exists(source: str, target: str) -> None:
    """Move a file if it still exists, since an earlier attempt of a retried task may have moved it already."""
    if exists(source):
        move(source, target)


def copy_files(files_df: DataFrame, folder: str) -> None:
    """Copy the listed files into a folder, preserving their relative paths."""
    _for_each_file(files_df, folder, _copy)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder's files with a single atomic rename if possible, otherwise file by file on the executors."""
    source = qualify_location(spark, source)
    target = qualify_location(spark, target)
    if supports_atomic_rename(resolve_location(source)[0]) and not exists(target):
        move(source, target)
    else:
        _for_each_file(list_files(spark, source), target, _move_if_exists)
