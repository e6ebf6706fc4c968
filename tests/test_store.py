import hashlib
from pathlib import Path

import pytest

from pressvault.operators.boolean import Query, Term
from pressvault.operators.index import Analyzer
from pressvault.operators.site_rules import SiteRules
from pressvault.operators.skew import HOT_KEY_ROWS_SETTING
from pressvault.plans import catalog, export, indexing, ingest, preservation, records
from pressvault.plans.monthly import run_monthly
from pressvault.schemas import INPUT_TABLES, RECORD_COLUMNS
from pressvault.session import settings
from pressvault.sources.archives import list_archives, read_archives
from pressvault.sources.tables import create_literal_df
from pressvault.store.pages import COUNTS, QUARANTINE, RUNS, VERSIONS, PageStore
from pressvault.store.table_set import Run, TableSet
from tests.samples import (
    HTML,
    EdgeCaseCrawl,
    article_page,
    capture,
    crawl,
    http_block,
    gzip_records,
    pdf,
    warc_record,
)
from tests.support import (
    assert_same_tables,
    body_terms,
    read_parquet_rows,
    collect_sorted_tuples,
    create_url_df,
    utc,
)


@pytest.fixture
def store(spark, tmp_path):
    pages = {"a": b"<p>Haus", "b": b"<p>Wetter", "../c": b"<p>Stadt"}
    defaults = {
        "version_no": 3,
        "capture_ts": utc(2014, 1, 1),
        "size_bytes": 9,
        "content_type": HTML,
        "postings": 1,
    }
    rows = [defaults | {"url": url, "body": body} for url, body in pages.items()]
    history_df = create_literal_df(spark, INPUT_TABLES["stored_versions"], rows)
    return ingest.import_store(
        spark, str(tmp_path / "a store+1"), history_df, Analyzer()
    )


def test_incremental_index_update_matches_full_rebuild(spark, store, tmp_path):
    responses = [
        ("a", http_block("", "text/plain")),
        ("b", http_block("<p>Sonne")),
        ("d", http_block("neu")),
    ]
    ingest.ingest_files(
        store, list_archives(spark, crawl(tmp_path / "in", "one", *responses))
    )
    assert body_terms(store) == [
        ("../c", "stadt"),
        ("a", "haus"),
        ("a", "p"),
        ("b", "sonne"),
        ("d", "neu"),
    ]
    updated_index = store.index()
    indexing.build_index(store)
    assert_same_tables(updated_index.entries(), store.index().entries())
    assert_same_tables(updated_index.documents, store.index().documents)


def test_skipping_non_text_payloads_preserves_index_terms(spark, tmp_path):
    responses = [
        ("image", http_block("Bild", "image/png")),
        ("relabelled", http_block("Bild", "image/png")),
        ("relabelled", http_block("", "text/plain")),
        ("untyped", http_block("alt", "text/plain")),
        ("untyped", http_block("neuer", None)),
        ("document", http_block(pdf(b"BT (Beilage) Tj ET"), "application/pdf")),
    ]
    expected = [("document", "beilage"), ("relabelled", "bild"), ("untyped", "neuer")]
    input_dir = crawl(tmp_path / "in", "one", *responses)
    analyzer = Analyzer(binary_documents=True)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        store = ingest.ingest_folder(
            spark, input_dir, str(tmp_path / "store"), analyzer
        )
        assert body_terms(store) == expected
        indexing.build_index(store, analyzer=analyzer)
        assert body_terms(store) == expected


def test_invalid_records_abort_strict_ingest_and_are_quarantined_by_default(
    spark, store, tmp_path
):
    input_dir = crawl(
        tmp_path / "in", "one", ("d", http_block("neu")), ("e", b"HTTP/1.1 200")
    )
    (tmp_path / "in" / "junk.warc.gz").write_bytes(b"junk")
    with pytest.raises(Exception, match="is rejected|is damaged"):
        ingest.ingest_folder(
            spark, input_dir, store.root, options=ingest.IngestOptions(strict=True)
        )
    assert PageStore(spark, store.root).state == store.state
    quarantine_df = ingest.ingest_folder(spark, input_dir, store.root).read(QUARANTINE)
    assert collect_sorted_tuples(
        quarantine_df, "source_file", "record_index", "problem", "block"
    ) == [
        ("junk.warc.gz", 0, "bad_gzip", None),
        ("one.warc.gz", 1, "bad_http", b"HTTP/1.1 200"),
    ]


def test_uncommitted_run_is_not_visible_and_its_folders_are_listed_as_unused(
    spark, store, tmp_path
):
    (tmp_path / "a store+1" / "notes" / "not of any run").mkdir(parents=True)
    assert store.unused_folders() == []
    with ingest.ingest_run(store) as run:
        run.take_files(
            list_archives(
                spark, crawl(tmp_path / "in", "one", ("d", http_block("neu")))
            )
        )
    reopened_store = PageStore(spark, store.root)
    assert reopened_store.versions().count() == 3
    assert any("/versions/" in folder for folder in reopened_store.unused_folders())


def test_lenient_ingest_extracts_article_despite_nonstandard_content_type_header(
    spark, tmp_path
):
    block = http_block(
        article_page("Text"), content_type=None, headers=["content-type:TEXT/html"]
    )
    input_dir = crawl(tmp_path / "in", "one", ("a", block))
    store = ingest.ingest_folder(
        spark,
        input_dir,
        str(tmp_path / "store"),
        options=ingest.IngestOptions(lenient=True),
    )
    assert collect_sorted_tuples(store.records(), "content_type", "article_body") == [
        ("TEXT/html", "Text")
    ]


def test_monthly_job_moves_only_ingested_batches_to_processed(store, tmp_path):
    def run_batch(batch_id, **options):
        input_dir = crawl(
            tmp_path / f"crawl{batch_id}", f"f{batch_id}", ("d", b"no header end")
        )
        run_monthly(
            store,
            input_dir,
            str(tmp_path / "staging"),
            batch_id,
            ingest.IngestOptions(**options),
        )

    with pytest.raises(Exception, match="is rejected"):
        run_batch(1, strict=True)
    with pytest.raises(RuntimeError, match="staged but not ingested"):
        run_batch(2)
    run_batch(1)
    run_batch(2)
    staged_paths = {
        str(path.relative_to(tmp_path / "staging"))
        for path in (tmp_path / "staging").rglob("*.gz")
    }
    assert staged_paths == {
        "processed/batch_id=1/f1.warc.gz",
        "incoming/batch_id=2/f2.warc.gz",
    }
    run_metrics = collect_sorted_tuples(
        store.read(RUNS), "batch_id", "staged_files", "rejects", "urls_after"
    )
    assert run_metrics == [(1, 1, 1, 3), (2, 1, 1, 3)]


def test_incremental_merge_matches_single_batch_merge(spark, tmp_path):
    captures_df = create_literal_df(
        spark, INPUT_TABLES["captures"], EdgeCaseCrawl().captures()
    )
    batch_store = PageStore(spark, str(tmp_path / "once"))
    incremental_store = PageStore(spark, str(tmp_path / "steps"))
    ingest.merge_captures(batch_store, captures_df)
    for predicate in ("batch_id < 3", "batch_id >= 3"):
        ingest.merge_captures(incremental_store, captures_df.where(predicate))
    assert_same_tables(
        incremental_store.history(), batch_store.history().select(*RECORD_COLUMNS)
    )
    assert ("missing url,size_bytes",) in collect_sorted_tuples(
        batch_store.read(QUARANTINE), "problem"
    )


def test_deleted_page_is_removed_from_all_page_tables_and_can_be_reingested(
    spark, store, tmp_path
):
    records.delete_records(store, create_url_df(spark, "a", "a", "b", "unknown"))
    assert {
        url
        for table in store.page_tables()
        for (url,) in collect_sorted_tuples(store.read(table), "url")
    } == {"../c"}
    ingest.ingest_files(
        store,
        list_archives(
            spark, crawl(tmp_path / "in", "one", ("a", http_block("wieder")))
        ),
    )
    records.compact(store)
    assert collect_sorted_tuples(store.history(), "url", "version_no", "postings") == [
        ("../c", 3, 1),
        ("a", 1, None),
    ]
    assert body_terms(store) == [("../c", "stadt"), ("a", "wieder")]
    parquet_rows = [
        row
        for file in (tmp_path / "a store+1").rglob("*.parquet")
        for row in read_parquet_rows(file)
    ]
    assert {row.get("url") for row in parquet_rows} == {"a", "../c", None}
    assert "wetter" not in {row.get("term") for row in parquet_rows}


def test_delete_by_query_affects_only_target_index(store):
    indexing.build_index(store, "other")
    for _ in range(2):
        records.delete_by_query(store, Query(must=[Term("body", "Wetter")]))
        assert body_terms(store) == [("../c", "stadt"), ("a", "haus")]
    records.delete_by_query(store, Query())
    assert store.index().documents.isEmpty() and store.index().entries().isEmpty()
    assert len(body_terms(store, "other")) == store.records().count() == 3
    indexing.drop_index(store, "other")
    with pytest.raises(ValueError, match="has no index 'other'"):
        store.index("other")


def test_postings_update_does_not_restore_page_deleted_from_index(spark, tmp_path):
    store = ingest.open_store(spark, str(tmp_path))
    for batch_index, postings in enumerate([1, 2]):
        rows = [
            capture(2 * batch_index + n, batch_index, 1, url, postings, url)
            for n, url in enumerate(["haus", "wetter"])
        ]
        ingest.merge_captures(
            store, create_literal_df(spark, INPUT_TABLES["captures"], rows)
        )
        if not batch_index:
            records.delete_by_query(store, Query(must=[Term("article_body", "Wetter")]))
    assert collect_sorted_tuples(store.index().documents, "url", "postings") == [
        ("haus", 2)
    ]
    assert collect_sorted_tuples(store.records(), "url", "version_no", "postings") == [
        ("haus", 1, 2),
        ("wetter", 1, 2),
    ]


def test_body_export_is_idempotent(spark, store, tmp_path):
    selected_df = export.fetch_with_bodies(
        store, create_url_df(spark, "../c", "unknown")
    )
    for _ in range(2):
        ((name, digest),) = collect_sorted_tuples(
            export.export_bodies(selected_df, str(tmp_path / "out")),
            "file_name",
            "body_sha256",
        )
        files = [path for path in (tmp_path / "out").rglob("*") if path.is_file()]
        assert {
            f"{path.parent.name}/{path.name}": path.read_bytes() for path in files
        } == {name: b"<p>Stadt"}
        assert (Path(name).suffix, digest) == (
            ".html",
            hashlib.sha256(b"<p>Stadt").hexdigest(),
        )


def test_ingest_and_lookup_do_not_read_version_history(spark, store, tmp_path):
    # Deliberately corrupt the version files so that any attempt to read them fails.
    for file in Path(store.folders(VERSIONS)[0].removeprefix("file:")).rglob(
        "*.parquet"
    ):
        file.write_bytes(b"unreadable")
    input_dir = crawl(
        tmp_path / "in", "one", ("a", http_block("<p>Sonne")), ("d", http_block("neu"))
    )
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        ingest.ingest_files(store, list_archives(spark, input_dir))
        assert collect_sorted_tuples(
            store.records(create_url_df(spark, "a", "d")), "url", "version_no"
        ) == [("a", 4), ("d", 1)]
    assert collect_sorted_tuples(store.read(RUNS), "new_urls", "urls_after") == [(1, 4)]


def test_url_count_and_index_size_reflect_updates_and_deletes(spark, store, tmp_path):
    input_dir = crawl(
        tmp_path / "in", "one", ("a", http_block("<p>Sonne")), ("d", http_block("neu"))
    )
    ingest.ingest_files(store, list_archives(spark, input_dir))
    records.delete_by_query(store, Query(must=[Term("body", "Wetter")]))
    assert (store.url_count, store.index().size) == (4, 3)
    for _ in range(2):
        records.delete_records(store, create_url_df(spark, "a", "b", "unknown"))
        assert (
            store.url_count
            == store.index().size
            == store.index().documents.count()
            == 2
        )


def test_ingest_supports_new_site_via_custom_rules(spark, tmp_path):
    rule = dict(
        zip(
            INPUT_TABLES["site_rules"],
            (1, "blog.test", "article_body", ".post", "text"),
        )
    )
    options = ingest.IngestOptions(
        site_rules=SiteRules(
            create_literal_df(spark, INPUT_TABLES["site_rules"], [rule])
        )
    )
    pages = [
        "<p class=post>Haus</p>",
        "<p class=post>Haus</p>Werbung",
        "<p class=post>Maus</p>",
    ]
    input_dir = crawl(
        tmp_path / "in",
        "one",
        *(("http://blog.test/1", http_block(page)) for page in pages),
    )
    store = ingest.ingest_folder(
        spark, input_dir, str(tmp_path / "store"), options=options
    )
    assert collect_sorted_tuples(store.versions(), "record_index", "reason") == [
        (0, "first"),
        (2, "article_new"),
    ]
    assert collect_sorted_tuples(store.index().entries(["article_body"]), "term") == [
        ("maus",)
    ]


def test_compaction_removes_only_folders_written_by_same_job(spark, store, tmp_path):
    original_folders = {
        folder for table in store.all_tables() for folder in store.folders(table)
    }
    reopened_store = PageStore(spark, store.root)
    records.delete_records(reopened_store, create_url_df(spark, "a"))
    first_report = records.compact(reopened_store)
    assert set(first_report.unused_folders) == original_folders
    assert (
        first_report.bytes_in_use
        < first_report.bytes_after
        == sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    )
    second_report = records.compact(store)
    assert (
        second_report.unused_folders == []
        and second_report.bytes_after
        == second_report.bytes_in_use
        == first_report.bytes_in_use
    )
    assert collect_sorted_tuples(store.records(), "url") == [("../c",), ("b",)]


def test_compaction_aborts_on_row_loss(spark, store, monkeypatch):
    records.delete_records(store, create_url_df(spark, "a"))
    original_replace = Run.replace
    monkeypatch.setattr(
        Run,
        "replace",
        lambda run, table, rows, **_: original_replace(run, table, rows.limit(1)),
    )
    with pytest.raises(RuntimeError, match="differs"):
        records.compact(store)
    assert PageStore(spark, store.root).records().count() == 2


def test_archive_export_rolls_over_files_and_escapes_newlines(spark, tmp_path):
    version = {
        "url": "a\r\nWARC-Type: b",
        "capture_ts": utc(2014, 1, 1),
        "size_bytes": 1,
        "body": b"x",
    }
    history_df = create_literal_df(
        spark,
        INPUT_TABLES["stored_versions"],
        [version | {"version_no": n} for n in range(20)],
    )
    store = ingest.import_store(spark, str(tmp_path / "store"), history_df)
    output_dir = str(tmp_path / "out")
    manifest_df = preservation.export_archives(store, output_dir, file_bytes=1)
    exported_df = read_archives(list_archives(spark, output_dir))
    assert collect_sorted_tuples(
        exported_df, "source_file", "record_index"
    ) == collect_sorted_tuples(manifest_df, "source_file", "record_index")
    assert (
        collect_sorted_tuples(exported_df, "record_index", "url", "block")
        == [(0, "a%0D%0AWARC-Type: b", b"x")] * 20
    )
    with pytest.raises(FileExistsError):
        preservation.export_archives(store, output_dir)


def test_fetch_captures_skips_preceding_gzip_members(spark, tmp_path):
    first, second, third = (warc_record(url, http_block(url)) for url in "abc")
    (tmp_path / "in").mkdir()
    archive_path = tmp_path / "in" / "a.warc.gz"
    archive_path.write_bytes(gzip_records(first, second + third[:9], third[9:]))
    catalog_df = catalog.write_catalog(
        list_archives(spark, str(tmp_path / "in")), str(tmp_path / "catalog")
    )
    archive_path.write_bytes(
        bytes(len(gzip_records(first))) + gzip_records(second + third[:9], third[9:])
    )
    fetched_df = catalog.fetch_captures(catalog_df, create_url_df(spark, "c"))
    assert collect_sorted_tuples(fetched_df, "inner_offset", "record") == [
        (len(second), third)
    ]


def test_only_first_concurrent_run_commits(spark, tmp_path):
    first_run, second_run = (TableSet(spark, str(tmp_path)).begin() for _ in range(2))
    first_run.append(
        COUNTS, create_literal_df(spark, COUNTS.columns, [{"url": "a", "postings": 1}])
    )
    first_run.commit()
    with pytest.raises(RuntimeError, match="Another job"):
        second_run.commit()
    assert TableSet(spark, str(tmp_path)).read(COUNTS).count() == 1


def test_rejects_invalid_arguments(spark, store):
    with pytest.raises(ValueError, match="required"):
        ingest.ingest_folder(spark, "", store.root)
    with pytest.raises(ValueError, match="already holds a store"):
        ingest.import_store(spark, store.root, store.versions())
    with pytest.raises(ValueError, match="index name"):
        indexing.build_index(store, "../elsewhere")
