"""Shared helpers that build query inputs from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from pressvault.operators.index import Analyzer, Index, ScannedIndex
from pressvault.operators.versions import get_latest_versions
from pressvault.plans.ingest import import_store
from pressvault.scratch import materialize, new_folder
from pressvault.sources.archives import write_archive_files
from pressvault.sources.tables import read_table, read_word_lists
from pressvault.store.pages import PageStore


def load_german_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Return an analyzer configured with the `stop_de` stop word list."""
    return Analyzer(
        *read_word_lists(read_table(spark, data_dir, "word_lists"), "stop_de")
    )


def read_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored version of each page."""
    return get_latest_versions(read_table(spark, data_dir, "stored_versions"))


def read_requested_pages(
    spark: SparkSession, data_dir: str, urls: DataFrame, *fields: str
) -> DataFrame:
    """Return `fields` and the body of the latest version of each URL in `urls`. Other bodies are dropped in the scan stage."""
    versions = read_table(spark, data_dir, "stored_versions").select(
        "url", "version_no", *fields, "body"
    )
    return get_latest_versions(versions, urls, materialize)


def build_scanned_index(spark: SparkSession, data_dir: str) -> ScannedIndex:
    """Return a searchable view of the current records without persisting an index."""
    return ScannedIndex(
        read_current_records(spark, data_dir), load_german_analyzer(spark, data_dir)
    )


def create_imported_store(
    spark: SparkSession, data_dir: str, indexed: bool = True
) -> PageStore:
    """Create a page store and import the stored versions into it."""
    analyzer = load_german_analyzer(spark, data_dir) if indexed else None
    return import_store(
        spark,
        new_folder(spark, "store"),
        read_table(spark, data_dir, "stored_versions"),
        analyzer,
    )


def build_spelling_index(spark: SparkSession, data_dir: str) -> Index:
    """Build a persisted index of the stored versions, with term trigrams and no stop word filtering."""
    history = read_table(spark, data_dir, "stored_versions")
    return import_store(
        spark, new_folder(spark, "store"), history, Analyzer(spelling=True)
    ).index()


def create_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the archive files to a new folder, with one subfolder per crawl, and return its path."""
    return write_archive_files(
        read_table(spark, data_dir, "archive_files"), new_folder(spark, "archives")
    )
