"""Build, update, repair and drop a store's search indexes.

An index uses the same bucketing as its store, so pages can be analysed without a shuffle and an update rewrites only
the buckets that contain changed pages.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from pressvault.functions.markup import detect_text_format
from pressvault.operators.index import Analyzer, build_page_entries, with_url_terms
from pressvault.operators.skew import ensure_parallelism
from pressvault.scratch import temporary_tables, write_table
from pressvault.session import run_concurrently, parallelism
from pressvault.store.pages import (
    BODIES,
    DEFAULT_INDEX,
    HEADS,
    PageStore,
    filter_current_bodies,
    build_index_settings,
    index_tables,
)
from pressvault.store.rewrites import upsert
from pressvault.store.table_set import Run

WriteTasks = list[Callable[[], object]]

_DRIFT_FINDING_SQL = """CASE
    WHEN version_no IS NULL THEN 'orphaned'
    WHEN old_version IS NULL THEN 'missing'
    WHEN old_version != version_no THEN 'stale'
    WHEN old_postings IS DISTINCT FROM postings THEN 'old_count'
    ELSE 'ok'
END AS finding"""


def _entries(run: Run, pages: DataFrame, analyzer: Analyzer) -> tuple[DataFrame, bool]:
    """Return the term entries of bucket-partitioned pages, and whether the entries preserve that partitioning.

    If there are fewer buckets than cores, the pages may be repartitioned to increase parallelism.
    """
    input_df = (
        pages
        if run.bucket_count >= parallelism(pages.sparkSession)
        else ensure_parallelism(pages)
    )
    return (
        build_page_entries(
            input_df, analyzer, run.bucket_count if input_df is pages else None
        ),
        input_df is pages,
    )


def plan_index_writes(
    run: Run, name: str, analyzer: Analyzer, records: DataFrame, pages: DataFrame
) -> WriteTasks:
    """Register an index in a run and return the tasks that populate it. `pages` are the records with their bodies."""
    documents_table, terms_table = index_tables(name, analyzer)
    run.properties.setdefault("indexes", {})[name] = build_index_settings(analyzer)

    def write_entries() -> None:
        entries, in_place = _entries(run, pages, analyzer)
        run.replace(terms_table, entries, in_place=in_place)

    return [
        write_entries,
        lambda: run.replace(
            documents_table, with_url_terms(records, analyzer), in_place=True
        ),
    ]


def _replace_entries(
    run: Run, store: PageStore, name: str, urls: DataFrame, pages: DataFrame
) -> None:
    """Delete the term entries for `urls` and insert those of `pages`, a bucket-partitioned subset of these URLs."""
    terms_table = store.index_tables(name).terms
    buckets = store.buckets_of(urls)
    entries, in_place = _entries(
        run, run.layout(terms_table).gathered(pages, buckets), store.analyzers()[name]
    )
    upsert(run, terms_table, entries, urls, buckets, in_place)


def plan_index_updates(
    run: Run, store: PageStore, name: str, changed: DataFrame, pages: DataFrame
) -> WriteTasks:
    """Return the tasks that update an index from `Timeline.changed_records` and the `pages` with new versions.

    A new version replaces its page's document and term entries. A new comment count replaces only the document, and
    does not restore a document that was deleted from the index.
    """
    documents_table = store.index_tables(name).documents
    new_versions = changed.where("versions_added > 0")

    def replace_documents() -> None:
        buckets = store.buckets_of(changed)
        count_updates = changed.where("versions_added = 0").join(
            store.read(documents_table, buckets), "url", "left_semi"
        )
        updates = new_versions.unionByName(
            run.layout(documents_table).gathered(count_updates, buckets)
        )
        upsert(
            run,
            documents_table,
            with_url_terms(updates, store.analyzers()[name]),
            changed,
            buckets,
        )

    return [
        partial(_replace_entries, run, store, name, new_versions, pages),
        replace_documents,
    ]


def build_index(
    store: PageStore, name: str = DEFAULT_INDEX, analyzer: Analyzer = Analyzer()
) -> None:
    """Index the latest version of every page, replacing any index of the same name. Later ingests keep it current."""
    run = store.begin()
    heads = store.read(HEADS)
    parsable_heads = (
        heads
        if analyzer.binary_documents
        else heads.where(detect_text_format("content_type").isNotNull())
    )
    pages = heads.join(
        filter_current_bodies(store.read(BODIES), parsable_heads).select("url", "body"),
        "url",
        "left",
    )
    write_tasks = plan_index_writes(run, name, analyzer, store.records(), pages)
    if store.is_empty():
        write_tasks = [
            partial(run.clear, table) for table in index_tables(name, analyzer)
        ]
    run_concurrently(store.spark, *write_tasks)
    run.commit()


def drop_index(store: PageStore, name: str = DEFAULT_INDEX) -> None:
    """Drop an index. The stored pages are not affected."""
    run = store.begin()
    for table in store.index_tables(name):
        run.clear(table)
    del run.properties["indexes"][name]
    run.commit()


def find_drift(store: PageStore, name: str = DEFAULT_INDEX) -> DataFrame:
    """Compare a store with its index, bucket by bucket. Return each `url` with its `finding` and indexed values.

    A page is `orphaned` if it is only in the index, `missing` if it is only in the store, `stale` if the indexed
    `old_version` is not its latest, `old_count` if the indexed `old_postings` is not its comment count, or else `ok`.
    """
    documents = store.read(store.index_tables(name).documents)
    indexed = documents.selectExpr(
        "url", "version_no AS old_version", "postings AS old_postings"
    )
    joined = store.records().join(indexed, "url", "full")
    return joined.selectExpr("url", _DRIFT_FINDING_SQL, "old_version", "old_postings")


def repair_index(store: PageStore, folder: str, name: str = DEFAULT_INDEX) -> DataFrame:
    """Fix the drift reported by `find_drift`, so that the index matches a full rebuild.

    Only missing and stale pages are analysed, and only the affected buckets are rewritten. The stored pages are not
    modified. The findings are written to a new `folder` and returned.
    """
    run = store.begin()
    documents_table = store.index_tables(name).documents
    findings = write_table(find_drift(store, name), folder)
    drift_types = {
        finding for (finding,) in findings.select("finding").distinct().collect()
    } - {"ok"}
    if not drift_types:
        return findings
    drifted = findings.where("finding != 'ok'")

    def repair_documents() -> None:
        updates = with_url_terms(
            store.records(drifted, by_bucket=True), store.analyzers()[name]
        )
        upsert(run, documents_table, updates, drifted, in_place=True)

    def repair_entries() -> None:
        outdated = drifted.where("finding != 'old_count'")
        with temporary_tables(store.spark) as materializer:
            _replace_entries(
                run,
                store,
                name,
                outdated,
                store.pages(outdated, materializer, by_bucket=True),
            )

    run_concurrently(
        store.spark,
        repair_documents,
        *([repair_entries] if drift_types != {"old_count"} else [])
    )
    run.commit()
    return findings
