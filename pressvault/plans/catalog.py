"""A catalog of response offsets in the raw archives, used to fetch any capture without a full scan."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pressvault.operators.responses import RESPONSE_MIME
from pressvault.operators.selection import semi_join_keys
from pressvault.parsing.warc import read_chunks, open_decompressed
from pressvault.schemas import ARRIVAL_COLUMNS
from pressvault.scratch import write_table
from pressvault.sources.archives import (
    RECORD_LOCATION_COLUMNS,
    to_record_batches,
    read_archives,
)
from pressvault.sources.filesystem import open_file_at


def write_catalog(files: DataFrame, output_dir: str) -> DataFrame:
    """Write a catalog table of the undamaged responses in the given archives, with each output file sorted by url.

    `file_offset` is the offset in `path` of the record itself or, for a gzipped file, of its gzip member.
    `inner_offset` is the number of decompressed bytes from there to the record, and `record_length` is the record's
    decompressed size.
    """
    records = read_archives(files, mime=RESPONSE_MIME, blocks=False).where(
        "damage IS NULL"
    )
    entries = records.select(
        *ARRIVAL_COLUMNS, "url", "warc_date", "path", *RECORD_LOCATION_COLUMNS
    )
    return write_table(entries.sortWithinPartitions("url"), output_dir)


def fetch_records(entries: DataFrame) -> DataFrame:
    """Add a `record` column with each catalog entry's full WARC record. No bytes before its `file_offset` are read."""
    schema = entries.selectExpr("*", "binary(NULL) AS record").schema
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _read_entry_records(
                entry for batch in batches for entry in batch.to_pylist()
            ),
            arrow_schema,
            "record",
        )

    return entries.sortWithinPartitions("path", *RECORD_LOCATION_COLUMNS).mapInArrow(
        fetch_partition, schema
    )


def fetch_captures(catalog: DataFrame, urls: DataFrame) -> DataFrame:
    """Fetch the records of all captures of the given `urls`, including captures that never became a version."""
    return fetch_records(semi_join_keys(catalog, urls, ["url"]))


def _read_entry_records(entries: Iterable[dict]) -> Iterator[dict]:
    """Yield each entry with its `record` bytes. Records in the same gzip member are read in a single pass."""
    for (path, offset), member_entries in groupby(
        entries, itemgetter("path", "file_offset")
    ):
        with open_file_at(path, offset) as file:
            stream, position = open_decompressed(file, path.endswith(".gz")), 0
            for (start, length), record_entries in groupby(
                member_entries, itemgetter("inner_offset", "record_length")
            ):
                position += sum(map(len, read_chunks(stream, start - position)))
                record = b"".join(read_chunks(stream, length))
                position += len(record)
                if position != start + length or not record.startswith(b"WARC/"):
                    raise ValueError(f"{path} has changed since it was catalogued.")
                yield from (entry | {"record": record} for entry in record_entries)
