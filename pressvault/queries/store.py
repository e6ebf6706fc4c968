"""Page store jobs. Each job runs against a new store and reads its result back from the written output."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pressvault.operators.boolean import Query, Term
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.index import Index
from pressvault.operators.responses import RECORD_KEY
from pressvault.operators.site_rules import SiteRules
from pressvault.operators.skew import HotKeys, skew_aware_join
from pressvault.operators.versions import resolve_requests
from pressvault.plans import export, indexing, ingest, preservation, records, requests
from pressvault.plans.monthly import run_monthly
from pressvault.queries.inputs import (
    create_archive_folder,
    load_german_analyzer,
    create_imported_store,
    read_requested_pages,
)
from pressvault.schemas import RECORD_COLUMNS
from pressvault.scratch import new_folder
from pressvault.session import run_concurrently
from pressvault.sources.archives import get_crawl_folder, list_archives, read_archives
from pressvault.sources.tables import collect_crawl_ids, read_table
from pressvault.store.pages import COUNTS, DEFAULT_INDEX, HEADS, RUNS, PageStore

_log = logging.getLogger(__name__)

_IMAGES_OR_WEATHER_QUERY = Query(
    should=[Term("content_type", "image"), Term("body", "wetter")]
)
_SNAPSHOT_TIMESTAMP = datetime(2014, 2, 4, tzinfo=UTC)


def _read_requests(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    return read_table(spark, data_dir, "record_requests").where(f"verb = '{verb}'")


def _summarize_tables_by_url(store: PageStore) -> DataFrame:
    """Summarize the store's tables, with one row per URL that appears in any of them."""
    index = store.index()
    table_dfs = [
        store.versions().select("url", "version_no", "capture_ts", "body_version"),
        store.bodies().selectExpr("url", "version_no AS body_no", "byte_count"),
        store.read(COUNTS),
        index.documents.selectExpr("url", "version_no AS indexed_version"),
        index.entries().selectExpr("url", "1 AS entry"),
    ]
    return aggregate(
        union_all(table_dfs).groupBy("url"),
        version_count="count(version_no)",
        newest_version="max(version_no)",
        capture_ts="max_by(capture_ts, version_no)",
        body_count="count(body_no)",
        body_bytes="if(max_by(body_version, version_no) = max(body_no), max_by(byte_count, body_no), 0)",
        postings="max(postings)",
        indexed_version="max(indexed_version)",
        in_index="count(indexed_version) > 0",
        index_entries="count(entry)",
    )


def _compute_index_digests(index: Index) -> DataFrame:
    """Return each URL's index entry count and the SHA-256 of its entries, serialized as sorted lines like `body haus 3,17`."""
    line_expr = "concat_ws(' ', field_name, term, array_join(CAST(positions AS array<string>), ','))"
    digest_expr = (
        f"sha2(array_join(sort_array(collect_list({line_expr})), chr(10)), 256)"
    )
    return aggregate(
        index.entries().groupBy("url"),
        entry_count="count(*)",
        entries_sha256=digest_expr,
    )


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a folder of crawl archives into a new indexed store and return all stored versions."""
    folder = create_archive_folder(spark, data_dir)
    analyzer = load_german_analyzer(spark, data_dir)
    store = ingest.ingest_folder(spark, folder, new_folder(spark, "store"), analyzer)
    return store.history().select(*RECORD_COLUMNS, "body_sha256")


def ingest_with_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as in `ingest_archives` using user-supplied site rules, and add each article's indexed term count."""
    folder = create_archive_folder(spark, data_dir)
    analyzer = load_german_analyzer(spark, data_dir)
    options = ingest.IngestOptions(
        site_rules=SiteRules(read_table(spark, data_dir, "site_rules"))
    )
    store = ingest.ingest_folder(
        spark, folder, new_folder(spark, "store"), analyzer, options
    )
    term_counts = aggregate(
        store.index().entries(["article_body"]).groupBy("url"), terms="sum(tf)"
    )
    versions = skew_aware_join(
        store.history(),
        term_counts,
        HotKeys.of(store.versions(), "url"),
        ["version_no"],
    )
    return versions.selectExpr(
        *RECORD_COLUMNS, "body_sha256", "nvl(terms, 0) AS article_terms"
    )


def monthly_crawl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pipeline on the imported store for each crawl in order and return per-run metrics."""
    store, archive_folder = run_concurrently(
        spark,
        lambda: create_imported_store(spark, data_dir),
        lambda: create_archive_folder(spark, data_dir),
    )
    staging_folder = new_folder(spark, "staging")
    for batch_id in collect_crawl_ids(read_table(spark, data_dir, "archive_files")):
        run_monthly(
            store, get_crawl_folder(archive_folder, batch_id), staging_folder, batch_id
        )
    return store.read(RUNS)


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: abort the last crawl's ingest partway through, retry it, then resubmit all files.

    The result shows that each page's versions, bodies, comment count and index entry were written exactly once.
    """
    folder = create_archive_folder(spark, data_dir)
    root = new_folder(spark, "store")
    crawl_folders = [
        get_crawl_folder(folder, batch_id)
        for batch_id in collect_crawl_ids(read_table(spark, data_dir, "archive_files"))
    ]
    store = ingest.open_store(spark, root, load_german_analyzer(spark, data_dir))
    for crawl_folder in crawl_folders:
        if crawl_folder == crawl_folders[-1]:
            with ingest.ingest_run(store) as aborted_run:
                aborted_run.take_files(
                    list_archives(spark, crawl_folder, plain_too=True)
                )
        ingest.ingest_folder(spark, crawl_folder, root)
    return _summarize_tables_by_url(ingest.ingest_folder(spark, folder, root)).select(
        "url",
        "version_count",
        "newest_version",
        "body_count",
        "capture_ts",
        "postings",
        "indexed_version",
    )


def merge_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scraped captures into the imported store and return each page's resulting current record."""
    store = create_imported_store(spark, data_dir, indexed=False)
    ingest.merge_captures(store, read_table(spark, data_dir, "captures"))
    new_version_counts = aggregate(
        store.versions().groupBy("url"), versions_added="count(batch_id)"
    )
    return (
        store.records()
        .join(new_version_counts, "url")
        .select(*RECORD_COLUMNS, "versions_added")
    )


def write_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archive records into an empty store and list the stored payloads. Only non-empty versions have one."""
    store = PageStore(spark, new_folder(spark, "store"))
    ingest.ingest_records(store, read_table(spark, data_dir, "warc_records"))
    metadata_cols = ["url", "version_no", "content_type", "byte_count"]
    return store.bodies().selectExpr(*metadata_cols, "sha2(body, 256) AS body_sha256")


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a named index over the latest version of each stored page and return its term entries."""
    store = create_imported_store(spark, data_dir, indexed=False)
    indexing.build_index(store, DEFAULT_INDEX, load_german_analyzer(spark, data_dir))
    return store.index(DEFAULT_INDEX).entries()


def update_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new records into the indexed store and return term counts and a digest for each indexed field."""
    store = create_imported_store(spark, data_dir)
    ingest.ingest_records(store, read_table(spark, data_dir, "warc_records"))
    index = store.index()
    field_stats = aggregate(
        index.entries().groupBy("url", "field_name"),
        distinct_terms="count(*)",
        field_length="sum(tf)",
        terms_sha256="sha2(array_join(sort_array(collect_list(term)), ' '), 256)",
    )
    return field_stats.join(index.documents, "url").select(
        "url",
        "field_name",
        "version_no",
        "postings",
        "distinct_terms",
        "field_length",
        "terms_sha256",
    )


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each page's current record, body length and body digest from a persisted store without a shuffle."""
    pages = create_imported_store(spark, data_dir, indexed=False).pages()
    return pages.selectExpr(
        *RECORD_COLUMNS,
        "bigint(length(body)) AS byte_count",
        "sha2(body, 256) AS body_sha256",
    )


def get_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each `get` request in its bucket of a persisted store and return the full record or the requested fields."""
    get_requests = _read_requests(spark, data_dir, "get")
    return resolve_requests(
        get_requests,
        create_imported_store(spark, data_dir, indexed=False).records(get_requests),
    )


def export_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived body of each page with a `body` request to a folder and list the files."""
    pages = read_requested_pages(
        spark, data_dir, _read_requests(spark, data_dir, "body"), "content_type"
    )
    files = export.export_bodies(pages, new_folder(spark, "export"))
    return files.select(
        "url", "version_no", "content_type", "byte_count", "body_sha256", "file_name"
    )


def export_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = _SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Export bodies as in `export_bodies` from a persisted store, using each page's latest version captured up to `as_of`."""
    store = create_imported_store(spark, data_dir, indexed=False)
    pages = export.fetch_as_of(store, _read_requests(spark, data_dir, "body"), as_of)
    files = export.export_bodies(pages, new_folder(spark, "export"))
    return files.select(
        "url",
        "version_no",
        "capture_ts",
        "content_type",
        "byte_count",
        "body_sha256",
        "file_name",
    )


def apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests in time order and return each response, flagging whether its page ends up stored and indexed."""
    store = create_imported_store(spark, data_dir)
    record_requests = read_table(spark, data_dir, "record_requests")
    responses = requests.apply_requests(
        store, record_requests, new_folder(spark, "answers")
    )
    buckets = store.buckets_of(responses)
    stored_urls, indexed_urls = (
        store.of_urls(store.read(table, buckets), responses).selectExpr(
            "url", f"true AS {flag_col}"
        )
        for table, flag_col in (
            (HEADS, "is_stored"),
            (store.index_tables().documents, "is_indexed"),
        )
    )
    joined = skew_aware_join(
        responses,
        stored_urls.join(indexed_urls, "url", "full"),
        HotKeys.of(responses, "url"),
        ["request_id"],
    )
    status_exprs = [
        "is_stored IS NOT NULL AS stored_after",
        "is_indexed IS NOT NULL AS indexed_after",
    ]
    return joined.selectExpr(*responses.columns, *status_exprs)


def delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete each page with a `delete` request from both the store and the index, and return the remaining pages."""
    store = create_imported_store(spark, data_dir)
    records.delete_records(store, _read_requests(spark, data_dir, "delete"))
    return _summarize_tables_by_url(store).select(
        "url", "version_count", "newest_version", "body_bytes", "in_index"
    )


def delete_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete images and weather pages from the index but not the store, and return each page's state."""
    store = create_imported_store(spark, data_dir)
    records.delete_by_query(store, _IMAGES_OR_WEATHER_QUERY)
    return _summarize_tables_by_url(store).select(
        "url", "version_count", "in_index", "index_entries"
    )


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate every kind of drift between the store and the index, then repair the index using only their contents.

    Return each page's findings joined with its state in the repaired index.
    """
    store = create_imported_store(spark, data_dir)
    records.delete_by_query(store, _IMAGES_OR_WEATHER_QUERY)
    ingest.ingest_records(
        store,
        read_table(spark, data_dir, "warc_records"),
        ingest.IngestOptions(indexes=False),
    )
    records.delete_records(
        store, _read_requests(spark, data_dir, "delete"), indexes=False
    )

    reopened_store = PageStore(spark, store.root)
    findings = indexing.repair_index(reopened_store, new_folder(spark, "findings"))
    index = reopened_store.index()
    repaired = findings.join(index.documents, "url", "left").join(
        _compute_index_digests(index), "url", "left"
    )
    index_exprs = [
        "version_no",
        "postings",
        "nvl(entry_count, 0) AS index_entries",
        "entries_sha256",
    ]
    return repaired.selectExpr(*findings.columns, *index_exprs)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records one crawl at a time, delete the requested pages and compact the store.

    Return each remaining version with the count and digest of its entries in the compacted index.
    """
    store = create_imported_store(spark, data_dir)
    warc_records = read_table(spark, data_dir, "warc_records")
    for batch_id in collect_crawl_ids(warc_records):
        ingest.ingest_records(store, warc_records.where(f"batch_id = {batch_id}"))
    records.delete_records(store, _read_requests(spark, data_dir, "delete"))
    _log.info("Compacted %s: %s", store.root, records.compact(store))

    index = store.index()
    indexed_docs = index.documents.selectExpr("url", "version_no", "true AS is_indexed")
    indexed_docs = indexed_docs.join(_compute_index_digests(index), "url", "left")
    index_exprs = [
        "is_indexed IS NOT NULL AS in_index",
        "nvl(entry_count, 0) AS index_entries",
        "entries_sha256",
    ]
    return (
        store.history()
        .join(indexed_docs, ["url", "version_no"], "left")
        .selectExpr(*RECORD_COLUMNS, "body_sha256", *index_exprs)
    )


def export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored versions to WARC files and join the manifest to the records read back from those files."""
    folder = new_folder(spark, "preserved")
    manifest = preservation.export_archives(
        create_imported_store(spark, data_dir, indexed=False), folder
    )
    metadata_exprs = [
        "warc_type",
        "mime",
        "warc_date",
        "declared_length AS block_length",
    ]
    exported_records = read_archives(list_archives(spark, f"{folder}/files"))
    record_metadata = exported_records.selectExpr(
        *RECORD_KEY, *metadata_exprs, "sha2(block, 256) AS block_sha256"
    )
    return manifest.join(record_metadata, RECORD_KEY, "left").select(
        "url", "version_no", *record_metadata.columns
    )
