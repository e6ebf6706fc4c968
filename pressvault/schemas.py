"""Schemas for archived page records and the input tables."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Lineage columns of a capture. Sorting by them in this order gives the arrival order.
ARRIVAL_COLUMNS = {
    "batch_id": "bigint",
    "source_file": "string",
    "record_index": "bigint",
}

ARTICLE_FIELDS = {
    "category": "string",
    "headline": "string",
    "author": "string",
    "date_published": "timestamp",
    "article_body": "string",
}

# Fields stored with every version of a page.
VERSIONED_FIELDS = {
    "capture_ts": "timestamp",
    "content_type": "string",
    "size_bytes": "bigint",
    **ARTICLE_FIELDS,
}

# `postings` is the number of reader comments. It is overwritten in place and has no history.
RECORD_FIELDS = {**VERSIONED_FIELDS, "postings": "int"}

MANDATORY_FIELDS = ("url", "capture_ts", "size_bytes")

RECORD_COLUMNS = {"url": "string", "version_no": "bigint", **RECORD_FIELDS}
CAPTURE_COLUMNS = {"url": "string", **ARRIVAL_COLUMNS, **RECORD_FIELDS}

SEARCH_FORM_COLUMNS = {
    "form_id": "bigint",
    "word": "string",
    "headline": "string",
    "sites": "array<string>",
    "date_from": "string",
    "date_to": "string",
    "sort_by": "string",
    "first_hit": "int",
}

INPUT_TABLES = {
    "archive_files": {
        "file_name": "string",
        "batch_id": "bigint",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
    "warc_records": {
        **ARRIVAL_COLUMNS,
        "warc_type": "string",
        "mime": "string",
        "url": "string",
        "warc_date": "string",
        "declared_length": "bigint",
        "block": "binary",
    },
    "captures": CAPTURE_COLUMNS,
    "stored_versions": {**RECORD_COLUMNS, "body": "binary"},
    "stored_documents": {
        "url": "string",
        "version_no": "bigint",
        "capture_ts": "timestamp",
        "content_type": "string",
        "size_bytes": "bigint",
        "body": "binary",
    },
    "news_pages": {"fetch_id": "bigint", "url": "string", "html": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "record_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "verb": "string",
        "url": "string",
        "field_names": "array<string>",
    },
    "search_forms": SEARCH_FORM_COLUMNS,
    "site_rules": {
        "rule_id": "bigint",
        "host_text": "string",
        "field_name": "string",
        "selector": "string",
        "rule_mode": "string",
        "attr_name": "string",
    },
    "word_lists": {"list_name": "string", "word": "string"},
    "synonym_groups": {"group_id": "bigint", "word": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format a column mapping as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
