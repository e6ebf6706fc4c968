"""Test that Python workers hold only a few parsed pages in memory at a time, regardless of input batch size."""

import pyarrow as pa
import pytest

from pressvault.functions import markup
from tests.brute_force.expected import ExpectedResults
from tests.samples import http_block, gzip_records, warc_record, write_tables
from tests.support import all_queries, assert_same_rows, collect_rows, utc

PAGES, PAGE_BYTES = 1000, 10_000
PARSING_QUERIES = [
    "ingest_with_site_rules",
    "extract_text_fields",
    "search_web_pages",
]


@pytest.fixture(scope="module")
def large_pages(tmp_path_factory):
    """Pages made up for the test, which pack so well that one task gets them all."""
    html = f'<article title="{"x" * PAGE_BYTES}"><h1>the headline</h1></article>'
    pages = [
        {"page_id": n, "url": f"http://example.com/{n}", "html": html}
        for n in range(PAGES)
    ]
    content = gzip_records(
        b"".join(warc_record(page["url"], http_block(html)) for page in pages)
    )
    archive = {
        "file_name": "a.warc.gz",
        "batch_id": 1,
        "modified_at": utc(2015, 1, 1),
        "file_bytes": content,
    }
    rule = {
        "rule_id": 1,
        "host_text": "",
        "field_name": "headline",
        "selector": "h1",
        "rule_mode": "text",
    }
    tables = {"pages": pages, "archive_files": [archive], "site_rules": [rule]}
    return write_tables(tmp_path_factory.mktemp("large"), tables)


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_parsed_pages_do_not_accumulate_in_worker_memory(
    spark, large_pages, monkeypatch, name
):
    original_per_row = markup._per_row

    def per_row_with_memory_check(func, *args):
        allocated_bytes = []

        def check_memory_and_call(*values):
            allocated_bytes.append(pa.total_allocated_bytes())
            if allocated_bytes[-1] - allocated_bytes[0] > PAGES * PAGE_BYTES / 2:
                raise MemoryError("Half of all parsed pages are held at once.")
            return func(*values)

        return original_per_row(check_memory_and_call, *args)

    monkeypatch.setattr(markup, "_per_row", per_row_with_memory_check)
    result = all_queries()[name](spark, large_pages)
    assert_same_rows(
        collect_rows(result),
        getattr(ExpectedResults(large_pages), name)(),
        result.columns,
    )
