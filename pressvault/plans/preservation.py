"""Export a store's full version history as WARC files, for preservation or transfer to another archive."""

import gzip
from collections.abc import Iterator
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, translate
from pyspark.sql.pandas.types import from_arrow_schema

from pressvault.functions.times import format_utc_timestamp
from pressvault.scratch import write_table
from pressvault.sources.archives import COMPRESSED_SUFFIX, to_record_batches
from pressvault.sources.filesystem import (
    create_file,
    create_folder,
    entries,
    qualify_location,
)
from pressvault.store.pages import PageStore, with_bodies

_MANIFEST_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "version_no": pa.int64(),
        "source_file": pa.string(),
        "record_index": pa.int64(),
    }
)
_LINE_END_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


def export_archives(
    store: PageStore, folder: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write every version as a `resource` record to `<folder>/files`, and return the new `<folder>/manifest` table.

    The manifest lists each version's `source_file` and `record_index`. A version whose own payload was empty gets an
    empty block. Files roll over once they reach `file_bytes`. Task retries are idempotent: they rewrite the same files.
    """
    folder = qualify_location(store.spark, folder)
    if entries(folder):
        raise FileExistsError(f"{folder} is not empty.")
    create_folder(f"{folder}/files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (version for batch in batches for version in batch.to_pylist())
        return to_record_batches(
            _write_warc_files(rows, f"{folder}/files", file_bytes),
            _MANIFEST_SCHEMA,
            "url",
        )

    # Exclude versions without a payload from the join to avoid skew: within a page, they would all share a join key.
    versions = store.versions()
    has_payload = expr("body_version IS NOT NULL AND size_bytes != 0")
    history = with_bodies(versions.where(has_payload), store.bodies())
    history = history.unionByName(
        versions.where(~has_payload), allowMissingColumns=True
    )
    date = concat(
        translate(format_utc_timestamp("capture_ts"), " ", "T"), lit("Z")
    ).alias("date")
    records = history.select(
        "url", "version_no", date, "content_type", "body"
    ).sortWithinPartitions("url", "version_no")
    return write_table(
        records.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        f"{folder}/manifest",
    )


def _serialize_warc_record(version: dict) -> bytes:
    block, record_id = version["body"] or b"", uuid5(
        NAMESPACE_URL, f"{version['url']}#{version['version_no']}"
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": version["date"],
        "WARC-Target-URI": version["url"],
        "Content-Type": version["content_type"],
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {value.translate(_LINE_END_ESCAPES)}"
        for name, value in headers.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _write_warc_files(
    versions: Iterator[dict], folder: str, file_bytes: int
) -> Iterator[dict]:
    for file_index, first_version in enumerate(versions):
        name = f"versions-{TaskContext.get().partitionId():06d}-{file_index:04d}{COMPRESSED_SUFFIX}"
        bytes_written = 0
        with create_file(f"{folder}/{name}") as file:
            for record_index, version in enumerate(chain([first_version], versions)):
                bytes_written += file.write(
                    gzip.compress(_serialize_warc_record(version), 6, mtime=0)
                )
                yield dict(
                    zip(
                        _MANIFEST_SCHEMA.names,
                        (version["url"], version["version_no"], name, record_index),
                    )
                )
                if bytes_written >= file_bytes:
                    break
