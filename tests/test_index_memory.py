"""Test that per-task memory stays bounded when reading or writing an index."""

from itertools import pairwise

import pytest

from pressvault.queries import inputs
from pressvault.session import parallelism, settings
from pressvault.store import terms
from pressvault.store.buckets import BUCKET_BYTES_SETTING, buckets_for
from tests.brute_force.expected import ExpectedResults
from tests.samples import (
    HTML,
    RESPONSE_MIME_TYPE,
    http_block,
    gzip_records,
    warc_record,
    write_tables,
)
from tests.support import (
    all_queries,
    assert_same_rows,
    read_parquet_rows,
    collect_rows,
    get_shuffled_columns,
    utc,
)

PAGE_COUNT = 256
INDEXING_QUERIES = [
    "search_fuzzy",
    "search_wildcard",
    "suggest_spellings",
    "answer_searches",
    "rank_with_synonyms",
    "search_archive",
    "build_index",
    "delete_by_query",
    "repair_index",
    "apply_requests",
    "delete_records",
    "update_index",
    "monthly_crawl_ingest",
    "stream_ingest",
    "compact_store",
]


@pytest.fixture
def copied_pages(spark, tmp_path, monkeypatch):
    """Pages made up for the test. They share one text, so their file fits a bucket although their entries do not."""
    body = ("<p>Haus Stadt " + " ".join(f"wort{n % 40}" for n in range(350))).encode()
    page = {
        "version_no": 1,
        "capture_ts": utc(2014, 1, 1),
        "content_type": HTML,
        "size_bytes": len(body),
        "body": body,
    }
    block = http_block("<p>Haus am Wasser")
    update_ts = utc(2015, 1, 1)
    record = {
        "batch_id": 1,
        "source_file": "f",
        "record_index": 0,
        "warc_type": "response",
        "mime": RESPONSE_MIME_TYPE,
    }
    record |= {
        "url": "p1",
        "warc_date": "2014-07-02T15:24:00Z",
        "declared_length": len(block),
        "block": block,
    }
    archive = {"file_name": "a.warc.gz", "batch_id": 1, "modified_at": update_ts}
    tables = {
        "stored_versions": [page | {"url": f"p{n}"} for n in range(PAGE_COUNT)],
        "warc_records": [record],
        "archive_files": [
            archive | {"file_bytes": gzip_records(warc_record("p1", block))}
        ],
        "record_requests": [
            {"request_id": 1, "requested_at": update_ts, "verb": "delete", "url": "p2"}
        ],
        "search_forms": [{"form_id": 1, "word": "Haus", "first_hit": 0}],
    }
    monkeypatch.setattr(
        inputs, "new_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    with settings(spark, {BUCKET_BYTES_SETTING: str(32 << 10)}):
        yield write_tables(tmp_path, tables)


@pytest.mark.parametrize("byte_count", [24 << 20, 240 << 20, 100 << 30])
def test_bucket_size_leaves_memory_headroom_for_sorting(spark, byte_count):
    assert 32 * byte_count / buckets_for(spark, byte_count) <= 256 << 20


@pytest.mark.parametrize("name", INDEXING_QUERIES)
def test_each_task_sorts_entries_for_under_half_of_pages(
    spark, copied_pages, tmp_path, name
):
    result = all_queries()[name](spark, copied_pages)
    assert_same_rows(
        collect_rows(result),
        getattr(ExpectedResults(copied_pages), name)(),
        result.columns,
    )
    files = tmp_path.glob("store/index.web.terms/*/*.parquet")
    assert (
        max(len({row["url"] for row in read_parquet_rows(file)}) for file in files)
        < PAGE_COUNT / 2
    )


@pytest.mark.parametrize("summary, column", [("dictionary", "term"), ("grams", "gram")])
def test_large_index_summaries_are_range_partitioned_and_sorted(
    spark, copied_pages, tmp_path, monkeypatch, summary, column
):
    monkeypatch.setattr(terms, "input_bytes", lambda _: parallelism(spark) * (64 << 20))
    inputs.build_spelling_index(spark, copied_pages)
    files = sorted(
        tmp_path.glob(f"store/index.web.terms/*/_summary/{summary}/*.parquet")
    )
    keys = [
        (row["field_name"], row[column])
        for file in files
        for row in read_parquet_rows(file)
    ]
    assert len(files) > parallelism(spark) and all(
        prev_key <= next_key for prev_key, next_key in pairwise(keys)
    )


def test_grouping_entries_by_url_avoids_shuffle(spark, copied_pages):
    tf_by_url = (
        inputs.create_imported_store(spark, copied_pages)
        .index()
        .entries(["body"])
        .groupBy("url")
        .sum("tf")
    )
    assert get_shuffled_columns(tf_by_url) == set()
    assert sorted(map(tuple, tf_by_url.collect())) == sorted(
        (f"p{n}", 352) for n in range(PAGE_COUNT)
    )


def test_terms_are_counted_without_shuffling_file_names(
    spark, copied_pages, tmp_path, monkeypatch
):
    store = inputs.create_imported_store(spark, copied_pages)
    entries = store.read(store.index_tables().terms, by_bucket=False)
    sorted_dfs = []
    original_sort = type(entries).sortWithinPartitions

    def spy_sort(df, *sort_cols):
        sorted_dfs.append(df)
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(type(entries), "sortWithinPartitions", spy_sort)
    terms.write_dictionary(entries, str(tmp_path / "again"), with_grams=False)
    (dictionary,) = sorted_dfs
    assert "file_name" not in get_shuffled_columns(dictionary)
    assert sum(row["doc_count"] for row in collect_rows(dictionary)) == entries.count()
