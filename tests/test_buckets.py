"""Tests for reads, writes and shuffles in a multi-bucket store. Automatic broadcast joins are disabled."""

import re
import shutil
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pytest

from pressvault.functions.text import term_set_filter
from pressvault.operators.boolean import Query, Term
from pressvault.operators.forms import match_forms, build_single_form
from pressvault.operators.index import Analyzer, ScannedIndex, build_page_entries
from pressvault.operators.inexact import fuzzy_matches, wildcard_matches
from pressvault.operators.results import build_result_pages
from pressvault.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    input_bytes,
)
from pressvault.plans import export, indexing, ingest, records
from pressvault.plans.requests import apply_requests
from pressvault.schemas import INPUT_TABLES, to_ddl
from pressvault.scratch import materialize
from pressvault.session import settings
from pressvault.sources.archives import list_archives
from pressvault.sources.tables import create_literal_df
from pressvault.store.buckets import BUCKET_BYTES_SETTING, BucketLayout
from pressvault.store.pages import BODIES, EARLIER_BODIES, HEADS, VERSIONS, PageStore
from tests.samples import HTML, capture, crawl, http_block, office_file, pdf
from tests.support import (
    assert_same_tables,
    get_executed_plan,
    read_parquet_rows,
    get_shuffled_columns,
    stages_run,
    collect_sorted_tuples,
    create_url_df,
    utc,
)

BUCKETS, MANY_BUCKETS, PAGES = 8, 256, 5000
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "9",
}
LARGE_SCALE_CONF = {HOT_KEY_ROWS_SETTING: "20", BROADCAST_ROWS_SETTING: "0"}


def body(page, version_no):
    return f"<p>Haus wort{page}x{version_no}".encode()


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    """Import a store with two versions per page, except for the hot key p0, which has a third of all versions."""
    common_fields = {
        "size_bytes": 9,
        "content_type": HTML,
        "postings": 1,
        "article_body": "Text",
    }
    keys = [
        (page, version_no)
        for page in range(PAGES)
        for version_no in range(1 if page else -PAGES, 3)
    ]
    rows = (
        common_fields
        | {
            "url": f"p{page}",
            "version_no": n,
            "capture_ts": utc(2014, max(n, 1), 1),
            "body": body(page, n),
        }
        for page, n in keys
    )
    history_df = materialize(
        create_literal_df(spark, INPUT_TABLES["stored_versions"], rows).repartition(4)
    )
    size_conf = {
        BUCKET_BYTES_SETTING: str(input_bytes(history_df) // 6),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    }
    with settings(
        spark, NO_BROADCAST_CONF | size_conf
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("pressvault.store.pages._ENTRIES_PER_FILE", 2000)
        store = ingest.import_store(
            spark,
            str(tmp_path_factory.mktemp("store")),
            history_df,
            Analyzer(spelling=True),
        )
    assert store.bucket_count == BUCKETS
    return store


@pytest.fixture(scope="module")
def bucket_of(imported):
    return dict(
        collect_sorted_tuples(
            imported.records().selectExpr("url", f"pmod(hash(url), {BUCKETS}) AS n"),
            "url",
            "n",
        )
    )


@pytest.fixture
def store(spark, imported, tmp_path):
    with settings(spark, NO_BROADCAST_CONF):
        yield PageStore(
            spark,
            str(
                shutil.copytree(imported.root.removeprefix("file:"), tmp_path / "store")
            ),
        )


@pytest.fixture
def written(monkeypatch):
    """Record the latest DataFrame passed to BucketLayout.write for each table, keyed by table name."""
    dfs_by_table = {}
    original_write = BucketLayout.write

    def write_spy(layout, df, folder):
        dfs_by_table[layout.table.name] = df
        return original_write(layout, df, folder)

    monkeypatch.setattr(BucketLayout, "write", write_spy)
    return dfs_by_table


def get_file_buckets(store, table="*"):
    """Map each bucketed Parquet file to its bucket ID."""
    files = Path(store.root.removeprefix("file:")).glob(f"{table}/**/*.parquet")
    matches = {
        file: re.search(r"bucket=(\d+)|_(\d+)\.c\d+", str(file)) for file in files
    }
    return {file: int(match[1] or match[2]) for file, match in matches.items() if match}


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with zeros so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@contextmanager
def touching_only(store, buckets):
    existing_files = get_file_buckets(store)
    with unreadable(
        file for file, bucket in existing_files.items() if bucket not in buckets
    ):
        yield
    new_files = {
        file: bucket
        for file, bucket in get_file_buckets(store).items()
        if file not in existing_files
    }
    assert {
        bucket
        for file, bucket in new_files.items()
        if {"files", "runs"}.isdisjoint(file.parts)
    } <= set(buckets)


def assert_index_is_current(store):
    index = store.index()
    scanned_index = ScannedIndex(store.pages())
    assert_same_tables(index.entries(), scanned_index.entries())
    assert_same_tables(index.vocabulary(), scanned_index.vocabulary())
    assert_same_tables(store.records(), index.documents.drop("url_terms"))


def test_reads_latest_pages_without_exchange(store):
    assert "Exchange" not in get_executed_plan(store.pages())
    assert collect_sorted_tuples(store.pages(), "url", "postings", "body") == sorted(
        (f"p{n}", 1, body(n, 2)) for n in range(PAGES)
    )


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF])
def test_bulk_lookup_prunes_buckets_and_shuffles_only_keys(
    spark, store, bucket_of, scale
):
    urls = [url for url, bucket in bucket_of.items() if bucket in (2, 5)][:1000]
    assert len(urls) == 1000
    with touching_only(store, (2, 5)), settings(spark, scale):
        pages_df = store.pages(create_url_df(spark, *urls, *urls[:9]))
        assert collect_sorted_tuples(pages_df, "url", "body") == [
            (url, body(url[1:], 2)) for url in urls
        ]
        assert get_shuffled_columns(pages_df) == {"url"}


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    """Import a store with far more buckets than the cluster has cores."""
    common_fields = {
        "version_no": 1,
        "capture_ts": utc(2014, 1, 1),
        "size_bytes": 9,
        "content_type": HTML,
        "postings": 1,
    }
    rows = (
        common_fields | {"url": f"p{page}", "body": body(page, 1)} for page in range(12)
    )
    history_df = materialize(
        create_literal_df(spark, INPUT_TABLES["stored_versions"], rows)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "buckets_for", lambda *_: MANY_BUCKETS)
        return ingest.import_store(
            spark, str(tmp_path_factory.mktemp("wide")), history_df, Analyzer()
        )


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF | {HOT_KEY_ROWS_SETTING: "1"}])
def test_lookup_does_not_launch_one_task_per_bucket(spark, wide, tmp_path, scale):
    urls_df = create_url_df(spark, "p1", "p2", "unknown")
    verbs = ["get", "body"]
    now = utc(2015, 1, 1)
    request_rows = [
        {"request_id": n, "requested_at": now, "verb": verb, "url": "p1"}
        for n, verb in enumerate(verbs)
    ]
    with settings(spark, NO_BROADCAST_CONF | scale), stages_run(spark) as task_counts:
        assert collect_sorted_tuples(wide.records(urls_df), "url", "postings") == [
            ("p1", 1),
            ("p2", 1),
        ]
        assert collect_sorted_tuples(wide.pages(urls_df), "url", "body") == [
            ("p1", body(1, 1)),
            ("p2", body(2, 1)),
        ]
        assert collect_sorted_tuples(
            export.fetch_as_of(wide, urls_df, now), "body"
        ) == [(body(1, 1),), (body(2, 1),)]
        responses_df = apply_requests(
            wide,
            create_literal_df(spark, INPUT_TABLES["record_requests"], request_rows),
            str(tmp_path),
        )
        assert collect_sorted_tuples(responses_df, "outcome") == [("ok",), ("ok",)]
    assert max(task_counts) < MANY_BUCKETS


def test_rare_term_search_does_not_launch_one_task_per_bucket(spark, wide):
    with settings(spark, NO_BROADCAST_CONF), stages_run(spark) as task_counts:
        index = wide.index()
        results_df = build_result_pages(index, build_single_form(index, word="wort3x1"))
        assert collect_sorted_tuples(results_df, "url") == [("p3",)]
    assert max(task_counts) < MANY_BUCKETS


def test_small_updates_do_not_launch_one_task_per_bucket(spark, wide, tmp_path):
    store = PageStore(
        spark, str(shutil.copytree(wide.root.removeprefix("file:"), tmp_path / "store"))
    )
    responses = [
        ("p1", http_block("<p>Sonne")),
        ("p2", http_block("", "text/plain")),
        ("new", http_block("Mond")),
    ]
    with settings(spark, NO_BROADCAST_CONF), stages_run(spark) as task_counts:
        ingest.ingest_files(
            store, list_archives(spark, crawl(tmp_path / "in", "one", *responses))
        )
        records.delete_records(store, create_url_df(spark, "p3"))
    assert max(task_counts) < MANY_BUCKETS
    assert store.url_count == 12
    assert_index_is_current(store)


def test_builds_index_per_bucket_without_shuffle(store, written, monkeypatch):
    monkeypatch.setattr("pressvault.operators.skew._FULL_TASK_BYTES", 1)
    indexing.build_index(store, "other")
    assert [get_shuffled_columns(df) for df in written.values()] == [set(), set()]
    assert sorted(get_file_buckets(store, "index.other.terms").values()) == list(
        range(BUCKETS)
    )


def test_hot_key_does_not_skew_tasks_or_bucketed_tables(store, bucket_of):
    for table in (VERSIONS, EARLIER_BODIES):
        assert (
            list(get_file_buckets(store, table.name).values()).count(bucket_of["p0"])
            > 1
        )
    assert store.read(BODIES).where("url = 'p0'").count() == 1


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF | {HOT_KEY_ROWS_SETTING: "5"}])
def test_small_ingest_touches_only_affected_buckets_and_needs_no_merge_on_read(
    spark, store, bucket_of, written, tmp_path, monkeypatch, scale
):
    monkeypatch.setattr("pressvault.operators.skew._FULL_TASK_BYTES", 1)
    responses = [
        ("p1", http_block("alt")),
        ("p1", http_block("<p>Sonne Haus")),
        ("p2", http_block("", "text/plain")),
    ]
    with touching_only(store, {bucket_of["p1"], bucket_of["p2"]}), settings(
        spark, scale
    ):
        ingest.ingest_files(
            store, list_archives(spark, crawl(tmp_path / "in", "one", *responses))
        )
        assert get_shuffled_columns(written["index.web.terms"]).isdisjoint(
            {"term", "body", "stored_body"}
        )
    hits_df = match_forms(
        store.index(), build_single_form(store.index(), word="Sonne"), scored=True
    )
    assert collect_sorted_tuples(hits_df, "url", "version_no") == [
        ("p1", 4)
    ] and "Anti" not in get_executed_plan(hits_df)
    assert collect_sorted_tuples(store.bodies().where("url = 'p1'"), "version_no") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert_index_is_current(store)


def test_postings_count_update_does_not_rewrite_heads_or_terms(spark, store):
    existing_files = get_file_buckets(store)
    ingest.merge_captures(
        store,
        create_literal_df(
            spark, INPUT_TABLES["captures"], [capture(0, 0, 1, "Text", 9, "p1")]
        ),
    )
    assert sorted(
        file.parts[-3] for file in get_file_buckets(store).keys() - existing_files
    ) == ["counts", "index.web.documents"]
    assert collect_sorted_tuples(
        store.index().documents.where("postings > 1"), "url", "version_no"
    ) == [("p1", 2)]


def test_index_entries_are_sorted_across_files_and_common_term_spans_all_buckets(store):
    files = get_file_buckets(store, "index.web.terms")
    common_term_buckets = set()
    for bucket in range(BUCKETS):
        bucket_files = sorted(file for file in files if files[file] == bucket)
        keys = [
            (row["field_name"], row["term"], row["url"])
            for file in bucket_files
            for row in read_parquet_rows(file)
        ]
        assert len(bucket_files) > 1 and all(
            prev_key < next_key for prev_key, next_key in pairwise(keys)
        )
        common_term_buckets |= {bucket for _, term, _ in keys if term == "haus"}
    assert len(common_term_buckets) == BUCKETS


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF])
def test_rare_term_search_reads_one_terms_file_and_one_documents_file(
    spark, store, bucket_of, scale
):
    index = store.index()
    files = get_file_buckets(store, "index.web.terms")
    unrelated_files = [
        file
        for file in files
        if all(row["term"] != "wort4321x2" for row in read_parquet_rows(file))
    ]
    assert len(unrelated_files) == len(files) - 1
    unrelated_files += [
        file
        for file, bucket in get_file_buckets(store, "index.web.documents").items()
        if bucket != bucket_of["p4321"]
    ]
    with unreadable(unrelated_files), settings(spark, scale):
        exact_hits_df = match_forms(
            index, build_single_form(index, word="wort4321x2"), scored=True
        )
        for hits_df in (
            exact_hits_df,
            wildcard_matches(index, ["*rt4321?2"]),
            fuzzy_matches(index, {"wart4321x2": 1}),
        ):
            assert collect_sorted_tuples(hits_df, "url") == [("p4321",)]


def test_document_frequencies_are_precomputed(store):
    with unreadable(get_file_buckets(store, "index.web.terms")):
        terms_df = store.index().dictionary(
            ["body"], term_set_filter({"haus", "wort7x2", "wort7x1"})
        )
        assert collect_sorted_tuples(terms_df, "term", "doc_count") == [
            ("haus", PAGES),
            ("wort7x2", 1),
        ]


def test_requests_touch_only_affected_buckets_and_can_be_split_into_batches(
    spark, store, bucket_of, tmp_path
):
    calls = [
        ("get", "p1"),
        ("body", "p1"),
        ("delete", "p1"),
        ("body", "p1"),
        ("delete", "p1"),
        ("body", "p2"),
    ]
    rows = [
        dict(zip(INPUT_TABLES["record_requests"], (-n, utc(2015, 1, n), *call)))
        for n, call in enumerate(calls, 1)
    ]
    requests_df = create_literal_df(spark, INPUT_TABLES["record_requests"], rows)
    store_copy = PageStore(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "twin"))
    )
    with touching_only(store, {bucket_of["p1"], bucket_of["p2"]}):
        responses_df = apply_requests(store, requests_df, str(tmp_path / "whole"))
    outcomes = [
        outcome
        for _, outcome in reversed(
            collect_sorted_tuples(responses_df, "request_id", "outcome")
        )
    ]
    assert outcomes == ["ok", "ok", "ok", "not_found", "not_found", "ok"]
    bodies_df = spark.read.parquet(str(tmp_path / "whole" / "bodies"))
    assert collect_sorted_tuples(bodies_df, "url", "body") == [
        ("p1", body(1, 2)),
        ("p2", body(2, 2)),
    ]
    assert [list(bucket_sizes) for bucket_sizes in store.parts(HEADS).values()][-1] == [
        str(bucket_of["p1"])
    ]

    first_batch_df = apply_requests(
        store_copy, requests_df.where("request_id >= -3"), str(tmp_path / "first")
    )
    second_batch_df = apply_requests(
        store_copy, requests_df.where("request_id < -3"), str(tmp_path / "second")
    )
    assert_same_tables(first_batch_df.union(second_batch_df), responses_df)
    assert store_copy.url_count == store.url_count == store.index().size == PAGES - 1


def test_repair_reindexes_only_drifted_pages_and_leaves_page_tables_unchanged(
    spark, store, bucket_of, tmp_path
):
    records.delete_by_query(store, Query(must=[Term("body", "wort1x2")]))
    no_index_options = ingest.IngestOptions(indexes=False)
    ingest.ingest_files(
        store,
        list_archives(spark, crawl(tmp_path / "in", "one", ("p2", http_block("neu")))),
        no_index_options,
    )
    records.delete_records(store, create_url_df(spark, "p3"), indexes=False)
    parts_before = [store.parts(table) for table in store.page_tables(indexes=False)]

    drifted_buckets = {bucket_of[url] for url in ("p1", "p2", "p3")}
    body_and_term_files = get_file_buckets(store, "*bodies") | get_file_buckets(
        store, "index.web.terms"
    )
    with unreadable(
        file
        for file, bucket in body_and_term_files.items()
        if bucket not in drifted_buckets
    ):
        findings_df = indexing.repair_index(store, str(tmp_path / "findings")).where(
            "finding != 'ok'"
        )
    assert collect_sorted_tuples(findings_df, "url", "finding") == [
        ("p1", "missing"),
        ("p2", "stale"),
        ("p3", "orphaned"),
    ]
    assert [
        store.parts(table) for table in store.page_tables(indexes=False)
    ] == parts_before
    assert_index_is_current(store)
    assert "Exchange" not in get_executed_plan(indexing.find_drift(store))
    assert (
        indexing.repair_index(store, str(tmp_path / "again"))
        .where("finding != 'ok'")
        .isEmpty()
    )


def test_fetch_as_of_prunes_buckets(spark, store, bucket_of):
    with touching_only(store, {bucket_of["p0"], bucket_of["p9"]}):
        pages_df = export.fetch_as_of(
            store, create_url_df(spark, "p0", "p9"), utc(2014, 1, 15)
        )
        assert collect_sorted_tuples(pages_df, "url", "body") == [
            ("p0", body(0, 1)),
            ("p9", body(9, 1)),
        ]


def test_input_without_size_stats_is_measured_before_choosing_bucket_count(
    spark, tmp_path
):
    def create_df_without_stats(columns, day):
        row = capture(day, day, day) | {"version_no": 1}
        return spark.createDataFrame([tuple(map(row.get, columns))], to_ddl(columns))

    store = ingest.import_store(
        spark,
        str(tmp_path),
        create_df_without_stats(INPUT_TABLES["stored_versions"], 1),
    )
    ingest.merge_captures(store, create_df_without_stats(INPUT_TABLES["captures"], 2))
    assert store.bucket_count == 1 and collect_sorted_tuples(
        store.records(), "version_no"
    ) == [(2,)]


def test_bucket_count_increases_as_store_grows(spark, tmp_path):
    def ingest_batch(name, text):
        responses = [(f"p{n}", http_block(text)) for n in reversed(range(len(text)))]
        return ingest.ingest_folder(
            spark, crawl(tmp_path / "in", name, *responses), str(tmp_path / "store")
        )

    initial_store = ingest_batch("one", "Haus")
    with settings(
        spark,
        {BUCKET_BYTES_SETTING: str(initial_store.properties["taken_bytes"] * 2 // 3)},
    ):
        rebucketed_store = ingest_batch("two", "Brücke")
    assert (initial_store.bucket_count, rebucketed_store.bucket_count) == (1, 4)
    assert collect_sorted_tuples(
        rebucketed_store.records(create_url_df(spark, "p0", "p5")), "url", "version_no"
    ) == [("p0", 2), ("p5", 1)]
    records.compact(rebucketed_store)
    assert (
        rebucketed_store.read(BODIES).count(),
        rebucketed_store.read(EARLIER_BODIES).count(),
    ) == (6, 4)
    for table in rebucketed_store.page_tables():
        buckets = [
            bucket
            for file, bucket in get_file_buckets(rebucketed_store, table.name).items()
            if rebucketed_store.parts(table).keys() & file.parts
        ]
        assert len(buckets) == len(set(buckets))
    assert_index_is_current(rebucketed_store)


def test_indexes_binary_documents_without_shuffling_bodies_or_terms(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexing, "parallelism", lambda _: BUCKETS)
    files = [
        ("p1", pdf(b"(Beilage) Tj")),
        ("p2", office_file("<p>Beilage</p>")),
        ("new", pdf(b"(Beilage) Tj")),
    ]
    responses = [(url, http_block(payload, "text/plain")) for url, payload in files]
    analyzer = Analyzer(binary_documents=True)
    indexing.build_index(store, analyzer=analyzer)
    store = ingest.ingest_folder(
        spark, crawl(tmp_path / "in", "one", *responses), store.root, analyzer
    )
    assert collect_sorted_tuples(
        store.index().entries(["body"]).where("term = 'beilage'"), "url"
    ) == [("new",), ("p1",), ("p2",)]
    assert get_shuffled_columns(
        build_page_entries(store.pages(), analyzer, BUCKETS)
    ).isdisjoint({"body", "term"})
