"""Export archived payloads as regular files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    sha2,
    substring,
)

from pressvault.functions.fields import media_type
from pressvault.operators.skew import ensure_parallelism
from pressvault.operators.versions import versions_as_of
from pressvault.scratch import Materializer, materialize, write_table
from pressvault.sources.files import write_files
from pressvault.store.pages import PageStore, with_bodies


def _write_bodies(records: DataFrame, folder: str) -> DataFrame:
    """Write each non-null body to a file named after the SHA-256 of its URL, which is a safe name for any URL.

    The media subtype is used as the extension if it is short and alphanumeric. Files are sharded into subfolders by
    the first three hex digits of the hash, since file systems limit the number of entries per folder.
    """
    subtype = regexp_extract(media_type("content_type"), r"[/+]([a-z0-9]{1,12})\z", 1)
    url_hash = sha2("url", 256)
    file_name = concat_ws(
        "/",
        substring(url_hash, 1, 3),
        concat_ws(".", url_hash, nullif(subtype, lit(""))),
    )
    files = (
        records.where("body IS NOT NULL")
        .withColumn("file_name", file_name)
        .withColumnRenamed("body", "content")
    )
    return write_files(ensure_parallelism(files), folder).withColumnRenamed(
        "sha256", "body_sha256"
    )


def export_bodies(
    records: DataFrame, folder: str, materializer: Materializer = materialize
) -> DataFrame:
    """Write each record's `body` to a file. Return the other columns, `file_name`, `byte_count` and `body_sha256`."""
    return materializer(_write_bodies(records, folder))


def export_collection(records: DataFrame, folder: str) -> DataFrame:
    """Write the bodies to `<folder>/files` and a manifest (see `export_bodies`) to a new `<folder>/manifest` table."""
    return write_table(_write_bodies(records, f"{folder}/files"), f"{folder}/manifest")


def fetch_with_bodies(
    store: PageStore, urls: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the current record and body of each given `url`, ready for export."""
    return store.pages(urls, materializer).drop("body_version", "body_sha256")


def fetch_as_of(
    store: PageStore,
    urls: DataFrame,
    as_of: datetime,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the latest version of each given `url` captured up to `as_of`, with its body, ready for export.

    All other payloads are filtered out at the scan.
    """
    metadata_cols = ["url", "version_no", "capture_ts", "content_type"]
    versions = materializer(
        versions_as_of(
            store.versions(urls).select(*metadata_cols, "body_version"), as_of
        )
    )
    return with_bodies(versions, store.bodies(versions, materializer)).select(
        *metadata_cols, "body"
    )
