"""Change detection and version history queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from pressvault.operators import reports, versions
from pressvault.operators.index import Analyzer
from pressvault.operators.responses import (
    RECORD_KEY,
    deduplicate_records,
    filter_http_responses,
)
from pressvault.operators.skew import input_bytes, ensure_parallelism
from pressvault.operators.versions import Timeline
from pressvault.plans.ingest import scrape_responses
from pressvault.queries.inputs import read_current_records, load_german_analyzer
from pressvault.schemas import ARRIVAL_COLUMNS, VERSIONED_FIELDS
from pressvault.scratch import materialize, new_folder, write_table
from pressvault.session import run_concurrently
from pressvault.sources.tables import read_table
from pressvault.store.buckets import buckets_for
from pressvault.store.pages import COUNTS
from pressvault.store.rewrites import upsert
from pressvault.store.table_set import TableSet


def _build_timeline(spark: SparkSession, data_dir: str, *fields: str) -> Timeline:
    return Timeline.of(
        read_table(spark, data_dir, "captures"),
        read_current_records(spark, data_dir),
        fields,
    )


def attach_stored_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each capture to its stored record and flag whether the page and its article appear unchanged."""
    return versions.compare_with_stored(
        read_table(spark, data_dir, "captures"), read_current_records(spark, data_dir)
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each capture is accepted as a new page version, with the reason."""
    return (
        _build_timeline(spark, data_dir)
        .decisions()
        .select(*ARRIVAL_COLUMNS, "url", "reason", "accepted")
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted captures to a history table as numbered versions, forward-filling unset fields."""
    new_versions = _build_timeline(spark, data_dir, *VERSIONED_FIELDS).new_versions()
    new_versions = new_versions.select(
        "url", "version_no", *VERSIONED_FIELDS, *ARRIVAL_COLUMNS
    )
    return write_table(new_versions, new_folder(spark, "history"), mode="append")


def refresh_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert comment count updates from captures into a table of stored counts and return the affected pages."""
    tables = TableSet(spark, new_folder(spark, "counts"))
    current_records = read_current_records(spark, data_dir)
    expected_bytes = input_bytes(current_records) + input_bytes(
        read_table(spark, data_dir, "captures")
    )
    bucket_count = buckets_for(spark, expected_bytes, indexable=False)

    def upsert_counts(counts: DataFrame) -> None:
        run = tables.begin()
        run.bucket_count = bucket_count
        upsert(run, COUNTS, counts)
        run.commit()

    count_updates, _ = run_concurrently(
        spark,
        lambda: materialize(
            _build_timeline(spark, data_dir, "postings").saved_counts()
        ),
        lambda: upsert_counts(current_records.where("postings IS NOT NULL")),
    )
    upsert_counts(count_updates)
    return (
        count_updates.drop("postings")
        .join(tables.read(COUNTS), "url")
        .select(*count_updates.columns)
    )


def change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page change rates and bytes saved by versioning, per crawl and host."""
    return reports.change_rates(
        _build_timeline(spark, data_dir, "size_bytes").decisions()
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures that change detection rejects even though their payload differs from the stored version."""
    records = ensure_parallelism(
        deduplicate_records(
            filter_http_responses(read_table(spark, data_dir, "warc_records"))
        )
    )
    captures = (
        scrape_responses(records)
        .where("problem IS NULL")
        .selectExpr(
            "url",
            *ARRIVAL_COLUMNS,
            "capture_ts",
            "size_bytes",
            "article_body",
            "sha2(payload, 256) AS payload_sha256"
        )
    )
    missed = Timeline.of(
        materialize(captures), None, ["size_bytes", "payload_sha256"]
    ).missed_changes()
    return missed.select(*RECORD_KEY, "url", "reason", "head_version", "size_change")


def archive_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2014, 2, 4, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the archive."""
    stored_versions = read_table(spark, data_dir, "stored_versions")
    return versions.versions_as_of(
        stored_versions.select(
            "url", "version_no", "capture_ts", "size_bytes", "headline"
        ),
        as_of,
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article and headline edits between consecutive stored versions."""
    return versions.compute_revisions(read_table(spark, data_dir, "stored_versions"))


def search_history(
    spark: SparkSession, data_dir: str, word: str = "Stadt"
) -> DataFrame:
    """Report when a word was added to and removed from each article, across all stored versions."""
    # Analyze the word without stop word filtering. A stop word then simply matches no articles.
    (term,) = Analyzer().analyze(spark, "article_body", word)
    has_word = array_contains(
        load_german_analyzer(spark, data_dir).terms("article_body", "article_body"),
        term,
    )
    return versions.summarize_match_history(
        read_table(spark, data_dir, "stored_versions"), has_word
    )
