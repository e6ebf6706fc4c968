"""Ingest crawls into a page store atomically: read, validate, scrape, detect new versions, write and index."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from pressvault.functions.fields import (
    extract_charset_parameter,
    extract_html_charset,
    media_type,
)
from pressvault.operators.addresses import filter_by_keys
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.index import Analyzer
from pressvault.operators.responses import (
    RESPONSE_MIME,
    validate_responses,
    filter_complete_captures,
    deduplicate_records,
    filter_http_responses,
    filter_incomplete_captures,
    with_missing_fields,
)
from pressvault.operators.scraping import NewspaperLayouts, scrape_payloads
from pressvault.operators.site_rules import SiteRules
from pressvault.operators.skew import is_large, ensure_parallelism, ensure_size_estimate
from pressvault.operators.versions import Timeline, get_latest_versions
from pressvault.plans.indexing import (
    WriteTasks,
    build_index,
    plan_index_updates,
    plan_index_writes,
)
from pressvault.plans.records import ensure_bucket_capacity
from pressvault.schemas import ARRIVAL_COLUMNS, CAPTURE_COLUMNS, RECORD_FIELDS
from pressvault.scratch import Materializer, materialize, temporary_tables
from pressvault.session import run_concurrently
from pressvault.sources.archives import Workload, list_archives, read_archives
from pressvault.sources.tables import create_literal_df
from pressvault.store.buckets import buckets_for, estimate_storage_bytes
from pressvault.store.pages import (
    BODIES,
    COUNTS,
    DEFAULT_INDEX,
    EARLIER_BODIES,
    FILES,
    HEADS,
    QUARANTINE,
    RUN_METRICS,
    RUNS,
    VERSIONS,
    PageStore,
    with_current_bodies,
)
from pressvault.store.rewrites import upsert
from pressvault.store.table_set import Run


@dataclass(frozen=True)
class IngestOptions:
    """Options that control how crawls are ingested.

    `strict` fails on a damaged record or rejected response instead of quarantining it. `lenient` also scrapes HTML
    with a misspelt content type or no known charset, decoding it as UTF-8. If `site_rules` is set, only those rules
    are used for scraping, and `newspapers` only supplies the time zone. If `indexes` is false, the indexes remain
    stale until they are repaired, which is cheaper when backfilling many crawls.
    """

    newspapers: NewspaperLayouts = NewspaperLayouts()
    strict: bool = False
    lenient: bool = False
    site_rules: SiteRules | None = None
    indexes: bool = True


def scrape_responses(
    records: DataFrame,
    options: IngestOptions = IngestOptions(),
    keep: Materializer = materialize,
) -> DataFrame:
    """Parse distinct archive records into captures with a `payload`, or rejects with a `problem` and raw `block`."""
    responses = validate_responses(
        records, options.strict, options.lenient
    ).withColumns(
        {
            "payload": expr("nvl2(problem, NULL, payload)"),
            "block": expr("nvl2(problem, block, NULL)"),
        }
    )
    if options.lenient:
        charset = extract_charset_parameter("content_type")
        fallback_charset = "utf-8"
        html = when(media_type("content_type") == "text/html", col("payload"))
    else:
        charset = extract_html_charset("content_type")
        fallback_charset = None
        html = when(charset.isNotNull(), col("payload"))
    if options.site_rules is None:
        scraped = scrape_payloads(
            responses, html, charset, options.newspapers, fallback_charset
        )
    else:
        scraped = options.site_rules.scrape(
            responses,
            html,
            charset,
            options.newspapers.time_zone,
            fallback_charset,
            keep,
        )
    digest_expr = "if(size_bytes > 0, sha2(payload, 256), NULL) AS body_sha256"
    return scraped.selectExpr(
        *CAPTURE_COLUMNS, "payload", "truncated", digest_expr, "problem", "block"
    )


class IngestRun:
    """A single ingest transaction. Call one of the `take_*` methods, then `finish` to make the changes visible.

    It reads and writes only the buckets of the incoming URLs, and never reads the version history.
    """

    def __init__(self, store: PageStore, keep: Materializer):
        self._store = store
        self._keep = keep
        self._run = store.begin()
        self._last_writes: WriteTasks = []
        self._figures = [create_literal_df(store.spark, RUNS.columns)]

    def take_files(
        self, files: DataFrame, options: IngestOptions = IngestOptions()
    ) -> int:
        """Ingest the listed archives, skipping file names already ingested. Return the number of new files."""
        unique_files = aggregate(
            files.groupBy("file_name"), file="min(struct(batch_id, path, byte_count))"
        )
        # Materialize the listing first, so that the files recorded as ingested are exactly the files read.
        new_files = self._keep(
            self._store.unseen_files(unique_files).select("file_name", "file.*")
        )
        self._figures.append(new_files.selectExpr("batch_id", "1 AS staged_files"))
        workload = Workload.of(new_files)
        if workload.file_count:
            self._last_writes.append(lambda: self._run.append(FILES, new_files))
            self.take_records(
                read_archives(
                    new_files, workload, mime=RESPONSE_MIME, strict=options.strict
                ),
                options,
            )
        return workload.file_count

    def take_records(
        self, records: DataFrame, options: IngestOptions = IngestOptions()
    ) -> None:
        """Ingest distinct archive records. The scraped pages are materialized, so retries do not scrape them again."""
        self.take_scraped(
            self._keep(scrape_responses(records, options, self._keep)), options.indexes
        )

    def take_scraped(self, scraped: DataFrame, indexes: bool = True) -> None:
        """Write the versions, bodies and rejects from `scrape_responses`. Change detection does not read payloads."""
        store, keep, scraped = (
            self._store,
            self._keep,
            ensure_size_estimate(scraped, self._keep),
        )
        run = self._run = ensure_bucket_capacity(
            store, self._run, estimate_storage_bytes(scraped)
        )
        captures = scraped.where("problem IS NULL")
        run.reach = store.buckets_of(captures)
        timeline = Timeline.of(
            captures, store.records(captures), [*RECORD_FIELDS, "body_sha256"], keep
        ).settled(keep)
        changed, *_ = run_concurrently(
            store.spark,
            lambda: keep(timeline.changed_records()),
            lambda: run.append(VERSIONS, timeline.new_versions()),
            lambda: self._write_bodies(captures, timeline),
            lambda: run.append(QUARANTINE, scraped.where("problem IS NOT NULL")),
        )
        new_heads = changed.where("versions_added > 0")
        if indexes and store.analyzers():
            pages = self._with_bodies(new_heads)
            for index_name in store.analyzers():
                self._last_writes += plan_index_updates(
                    run, store, index_name, changed, pages
                )
        self._last_writes += [
            partial(upsert, run, HEADS, new_heads),
            partial(upsert, run, COUNTS, changed.where("postings IS NOT NULL")),
        ]
        metric_exprs = [
            "int(problem IS NULL) AS capture_count",
            "int(problem IS NOT NULL) AS rejects",
        ]
        self._figures.append(scraped.selectExpr(*metric_exprs))

    def _write_bodies(self, captures: DataFrame, timeline: Timeline) -> None:
        """Write the payloads of accepted captures. For large inputs, the others are filtered out at the scan."""
        run = self._run
        arrival_cols = list(ARRIVAL_COLUMNS)
        if "payload" not in captures.columns:
            return
        accepted = timeline.rows.where("accepted AND body_sha256 IS NOT NULL").select(
            "url", *arrival_cols, "version_no"
        )
        latest = aggregate(
            accepted.groupBy("url"),
            last=f"max(struct(version_no, {', '.join(arrival_cols)}))",
        )
        latest = latest.select("url", "last.*")
        earlier = accepted.drop("url").join(latest, arrival_cols, "left_anti")
        payloads = captures.selectExpr(
            "*", "size_bytes AS byte_count", "payload AS body"
        )

        def write_latest_bodies() -> None:
            if is_large(payloads):
                bucket_rows = run.layout(BODIES).arranged
                filtered = bucket_rows(
                    filter_by_keys(payloads, latest, arrival_cols, self._keep)
                )
                run.append(
                    BODIES,
                    filtered.join(
                        bucket_rows(latest.select("url", "version_no")), "url"
                    ),
                    in_place=True,
                )
            else:
                run.append(BODIES, payloads.join(latest.drop("url"), arrival_cols))

        def write_earlier_bodies() -> None:
            filtered = (
                filter_by_keys(payloads, earlier, arrival_cols, self._keep)
                if is_large(payloads)
                else payloads
            )
            run.append(EARLIER_BODIES, filtered.join(earlier, arrival_cols))

        run_concurrently(self._store.spark, write_latest_bodies, write_earlier_bodies)

    def _with_bodies(self, new_heads: DataFrame) -> DataFrame:
        """Join bodies to the records with new versions, partitioned by bucket. Fall back to the stored body if any."""
        new_bodies = self._run.added(BODIES).select("url", "body")
        pages = (
            self._run.layout(HEADS).arranged(new_heads).join(new_bodies, "url", "left")
        )
        needs_stored_body = new_heads.where(
            "body_version <= version_no - versions_added"
        )
        if self._store.is_empty() or needs_stored_body.isEmpty():
            return pages
        stored = self._store.pages(
            needs_stored_body, self._keep, by_bucket=True
        ).selectExpr("url", "body AS stored_body")
        return pages.join(stored, "url", "left").selectExpr(
            *new_heads.columns, "nvl(body, stored_body) AS body"
        )

    def _count_urls(self, logged: bool, batch_id: int | None) -> None:
        versions = self._run.added(VERSIONS)
        url_count = self._store.url_count + versions.where("reason = 'first'").count()
        self._run.properties["url_count"] = url_count
        if logged:
            url_metrics = create_literal_df(
                self._store.spark, RUNS.columns, [{"urls_after": url_count}]
            )
            has_own_body = "int(body_version <=> version_no) AS bodies_written"
            version_metrics = versions.selectExpr(
                "int(reason = 'first') AS new_urls", "1 AS new_versions", has_own_body
            )
            totals = union_all(
                [*self._figures, version_metrics, url_metrics]
            ).selectExpr(
                f"{'max(batch_id)' if batch_id is None else batch_id} AS batch_id",
                *(f"coalesce(sum({name}), 0) AS {name}" for name in RUN_METRICS),
            )
            self._run.append(RUNS, totals)

    def finish(self, logged: bool = False, batch_id: int | None = None) -> None:
        """Update the records and indexes, then commit. If `logged`, append the run's metrics to the `runs` table."""
        run_concurrently(
            self._store.spark,
            *self._last_writes,
            partial(self._count_urls, logged, batch_id),
        )
        self._run.commit()


@contextmanager
def ingest_run(store: PageStore) -> Iterator[IngestRun]:
    with temporary_tables(store.spark) as keep:
        yield IngestRun(store, keep)


def ingest_files(
    store: PageStore,
    files: DataFrame,
    options: IngestOptions = IngestOptions(),
    batch_id: int | None = None,
) -> None:
    """Ingest the listed archives in order of crawl and file name, skipping file names already ingested.

    The run is logged under `batch_id`, which defaults to the highest among the new files. If there are no new files
    and no `batch_id` is given, nothing is committed.
    """
    with ingest_run(store) as run:
        if run.take_files(files, options) or batch_id is not None:
            run.finish(logged=True, batch_id=batch_id)


def ingest_folder(
    spark: SparkSession,
    archives: str,
    store_root: str,
    analyzer: Analyzer = Analyzer(),
    options: IngestOptions = IngestOptions(),
) -> PageStore:
    """Ingest the compressed and uncompressed archives under a folder. A new store is indexed with `analyzer`."""
    if not archives or not store_root:
        raise ValueError(
            "Both the folder of archives and the location of the store are required."
        )
    files = list_archives(spark, archives, plain_too=True)
    store = open_store(spark, store_root, analyzer)
    ingest_files(store, files, options)
    return store


def open_store(
    spark: SparkSession, root: str, analyzer: Analyzer = Analyzer()
) -> PageStore:
    """Open a store, or create one with an empty default index."""
    store = PageStore(spark, root)
    if store.is_new():
        build_index(store, DEFAULT_INDEX, analyzer)
    return store


def ingest_records(
    store: PageStore, records: DataFrame, options: IngestOptions = IngestOptions()
) -> None:
    """Deduplicate and ingest archive records that have already been extracted from their files."""
    with ingest_run(store) as run:
        run.take_records(
            ensure_parallelism(deduplicate_records(filter_http_responses(records))),
            options,
        )
        run.finish()


def merge_captures(store: PageStore, captures: DataFrame) -> None:
    """Merge captures that are already scraped and have no payloads. Incomplete captures are quarantined."""
    rejects = with_missing_fields(
        filter_incomplete_captures(captures).dropDuplicates(list(ARRIVAL_COLUMNS))
    )
    validated = union_all(
        [
            filter_complete_captures(captures),
            rejects.selectExpr(*CAPTURE_COLUMNS, "'missing ' || missing AS problem"),
        ]
    )
    with ingest_run(store) as run:
        run.take_scraped(
            validated.selectExpr(
                "*", "string(NULL) AS body_sha256", "binary(NULL) AS block"
            )
        )
        run.finish()


def import_store(
    spark: SparkSession, root: str, history: DataFrame, analyzer: Analyzer | None = None
) -> PageStore:
    """Create a store from a flat table of versions with `postings` and `body`. Index it if `analyzer` is given."""
    store = PageStore(spark, root)
    if not store.is_new():
        raise ValueError(f"{store.root} already holds a store.")
    run = store.begin()
    with temporary_tables(spark) as keep:
        history = ensure_size_estimate(history, keep)
        run.properties["taken_bytes"] = estimate_storage_bytes(history)
        run.bucket_count = buckets_for(spark, run.properties["taken_bytes"])
        _write_history(run, history, analyzer, keep)
    run.commit()
    return store


def _write_history(
    run: Run, history: DataFrame, analyzer: Analyzer | None, keep: Materializer
) -> None:
    spark = history.sparkSession
    key_cols = ["url", "version_no"]
    versions = history.selectExpr(
        "*",
        "nvl2(body, version_no, NULL) AS body_version",
        "sha2(body, 256) AS body_sha256",
        "length(body) AS byte_count",
        "false AS truncated",
        "'imported' AS reason",
        *(f"NULL AS {name}" for name in ARRIVAL_COLUMNS),
    )
    latest = get_latest_versions(versions, keep=keep)

    def count_urls() -> None:
        run.properties["url_count"] = history.select("url").distinct().count()

    def write_earlier_bodies() -> None:
        earlier = filter_by_keys(
            versions, latest.select(*key_cols), key_cols, keep, "left_anti"
        )
        run.append(EARLIER_BODIES, earlier.where("body IS NOT NULL"))

    # With a single bucket the pages need no repartitioning, so indexing does not have to wait for the other tables.
    index_concurrently = analyzer is not None and run.bucket_count == 1
    run_concurrently(
        spark,
        *(
            plan_index_writes(run, DEFAULT_INDEX, analyzer, latest, latest)
            if index_concurrently
            else []
        ),
        lambda: run.append(VERSIONS, versions),
        write_earlier_bodies,
        count_urls,
        lambda: run.append(HEADS, latest),
        lambda: run.append(COUNTS, latest.where("postings IS NOT NULL")),
        lambda: run.append(BODIES, latest.where("body IS NOT NULL")),
    )
    if analyzer is not None and not index_concurrently:
        heads = run.added(HEADS)
        records = heads.join(run.added(COUNTS), "url", "left")
        pages = with_current_bodies(heads, run.added(BODIES))
        run_concurrently(
            spark, *plan_index_writes(run, DEFAULT_INDEX, analyzer, records, pages)
        )
