"""Queries that read archives and validate their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pressvault.operators import reports, responses
from pressvault.operators.responses import (
    RECORD_KEY,
    deduplicate_records,
    filter_valid_responses,
)
from pressvault.operators.scraping import scrape_payloads
from pressvault.operators.skew import ensure_parallelism
from pressvault.plans import catalog
from pressvault.queries.inputs import create_archive_folder
from pressvault.schemas import ARRIVAL_COLUMNS
from pressvault.scratch import new_folder, write_table
from pressvault.session import run_concurrently
from pressvault.sources import archives
from pressvault.sources.tables import read_table


def list_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the completed, compressed archive files of every crawl in a folder, with their size on disk."""
    return archives.list_archives(spark, create_archive_folder(spark, data_dir)).select(
        "file_name", "batch_id", "byte_count"
    )


def read_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record of the compressed and uncompressed archives. A damaged record is the last row of its file."""
    files = archives.list_archives(
        spark, create_archive_folder(spark, data_dir), plain_too=True
    )
    return archives.read_archives(files).selectExpr(
        *RECORD_KEY,
        "warc_type",
        "mime",
        "url",
        "warc_date",
        "declared_length AS block_length",
        "sha2(block, 256) AS block_sha256",
        "damage IS NOT NULL AS damaged",
    )


def catalog_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue each response's location in the raw archives, with a checksum of the fetched record to verify it."""
    files = archives.list_archives(
        spark, create_archive_folder(spark, data_dir), plain_too=True
    )
    fetched = catalog.fetch_records(
        catalog.write_catalog(files, new_folder(spark, "catalog"))
    )
    metadata_cols = [*RECORD_KEY, "url", "warc_date", *archives.RECORD_LOCATION_COLUMNS]
    return fetched.selectExpr(*metadata_cols, "sha2(record, 256) AS record_sha256")


def parse_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, capture time, content type, size and payload digest of every valid HTTP response."""
    captures = filter_valid_responses(
        read_table(spark, data_dir, "warc_records")
    ).selectExpr(
        *RECORD_KEY,
        "batch_id",
        "url",
        "capture_ts",
        "content_type",
        "size_bytes",
        "sha2(payload, 256) AS body_sha256",
    )
    return captures.distinct()


def reject_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses with their raw block, and return the first validation error of each."""
    rejected = responses.filter_rejected_responses(
        read_table(spark, data_dir, "warc_records")
    )
    quarantine = deduplicate_records(
        rejected.select(*ARRIVAL_COLUMNS, "url", "problem", "block")
    )
    return write_table(quarantine, new_folder(spark, "quarantine")).select(
        *RECORD_KEY, "url", "problem"
    )


def _read_html_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid responses that contain `text/html` anywhere in their header."""
    html_df = filter_valid_responses(read_table(spark, data_dir, "warc_records")).where(
        "header ILIKE '%text/html%'"
    )
    return deduplicate_records(
        html_df.select(*RECORD_KEY, "url", "header", "content_type", "payload")
    )


def decode_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every response that declares HTML with a charset. The text is null if the charset is unknown."""
    return responses.decode_pages(_read_html_responses(spark, data_dir)).select(
        *RECORD_KEY, "url", "charset", "html"
    )


def recover_unscraped_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML responses that ingest stores without scraping, with the cause and the article read as UTF-8."""
    unscraped = ensure_parallelism(
        responses.find_unscraped_html(_read_html_responses(spark, data_dir))
    )
    recovered = scrape_payloads(unscraped, col("payload"), lit("utf-8"))
    return recovered.select(*RECORD_KEY, "url", "cause", "headline", "article_body")


def crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crawl's fetches by host, HTTP status and media type."""
    return reports.summarize_fetches(
        filter_valid_responses(read_table(spark, data_dir, "warc_records"))
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate captures, write the complete ones to a table, quarantine the rest, and report on all of them."""
    captures = read_table(spark, data_dir, "captures")
    validated = responses.with_missing_fields(
        captures.groupBy(*captures.columns).agg(count("*").alias("copies"))
    )
    valid, quarantined = run_concurrently(
        spark,
        lambda: write_table(
            responses.filter_complete_captures(validated), new_folder(spark, "captures")
        ),
        lambda: write_table(
            responses.filter_incomplete_captures(validated),
            new_folder(spark, "quarantine"),
        ),
    )
    return valid.union(quarantined).selectExpr(
        *ARRIVAL_COLUMNS, "missing = '' AS is_valid", "missing", "copies"
    )
