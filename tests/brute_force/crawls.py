"""Reference implementations of in-memory WARC parsing and a store that ingests captures sequentially."""

import hashlib
import re
import zlib
from operator import itemgetter

from tests.brute_force import pages

RESPONSE_MIME_TYPE = "application/http; msgtype=response"
CARRY_FORWARD_FIELDS = (
    "content_type",
    "category",
    "headline",
    "author",
    "date_published",
    "article_body",
    "body",
)
FIELDS = (
    "capture_ts",
    "content_type",
    "size_bytes",
    *CARRY_FORWARD_FIELDS[1:-1],
    "postings",
)

arrival = itemgetter("batch_id", "source_file", "record_index")


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def deduplicate_and_sort_by_arrival(rows):
    return sorted({arrival(row): row for row in rows}.values(), key=arrival)


def decompress(compressed):
    """Return the bytes recoverable from a gzip stream and whether it was fully decompressed."""
    content = b""
    while compressed:
        decompressor = zlib.decompressobj(31)
        member_start = len(content)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return content, False
        if not decompressor.eof:
            return content[: max(member_start, len(content) - 1)], False
        compressed = decompressor.unused_data
    return content, True


def find_gzip_member_offsets(compressed):
    """Map each gzip member's uncompressed start offset to its compressed start offset."""
    offsets = {}
    uncompressed_offset = 0
    remaining = compressed
    while remaining:
        offsets[uncompressed_offset], decompressor = len(compressed) - len(
            remaining
        ), zlib.decompressobj(31)
        try:
            uncompressed_offset += len(decompressor.decompress(remaining))
        except zlib.error:
            break
        remaining = decompressor.unused_data
    return offsets


def parse_archive_records(file):
    remaining, is_intact = (
        decompress(file["file_bytes"])
        if file["file_name"].endswith(".gz")
        else (file["file_bytes"], True)
    )
    column_to_header = {
        "warc_type": "warc-type",
        "mime": "content-type",
        "url": "warc-target-uri",
        "warc_date": "warc-date",
    }
    records = []
    while remaining or not is_intact:
        record_key = {
            "batch_id": file["batch_id"],
            "source_file": file["file_name"],
            "record_index": len(records),
        }
        raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
        header_parts = [
            line.partition(":")
            for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
        ]
        headers = {name.lower(): value.strip() for name, _, value in header_parts}
        length = (
            int(headers["content-length"])
            if headers.get("content-length", "").isdigit()
            else None
        )
        if (
            not raw_headers.startswith(b"WARC/")
            or length is None
            or remaining[length : length + 4] != b"\r\n\r\n"
        ):
            return [
                *records,
                record_key
                | dict.fromkeys([*column_to_header, "declared_length", "block"])
                | {"damaged": True},
            ]
        fields = {
            column: headers.get(name) for column, name in column_to_header.items()
        }
        fields["whole"] = raw_headers + b"\r\n\r\n" + remaining[: length + 4]
        records.append(
            record_key
            | fields
            | {"declared_length": length, "block": remaining[:length], "damaged": False}
        )
        remaining = remaining[length + 4 :]
    return records


def validate_response(record):
    """Return the record with its parsed response fields, or with an error code in `problem` if it is invalid."""
    date_match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,3}))?Z",
        record["warc_date"] or "",
    )
    capture_ts = date_match and pages.try_build_datetime(
        *date_match.groups()[:6], (date_match[7] or "").ljust(6, "0")
    )
    if not record["url"]:
        return record | {"problem": "no_url"}
    if not capture_ts:
        return record | {"problem": "bad_date"}
    if record["block"] is None or len(record["block"]) != record["declared_length"]:
        return record | {"problem": "bad_length"}
    lines, remaining = [], record["block"]
    while not lines or lines[-1]:
        line, line_end, remaining = remaining.partition(b"\n")
        if not line_end:
            return record | {"problem": "bad_http"}
        lines.append(line.removesuffix(b"\r").decode(errors="replace"))
    content_types = [
        None,
        *(
            line.removeprefix("Content-Type: ")
            for line in lines
            if line.startswith("Content-Type: ")
        ),
    ]
    parsed_fields = {
        "capture_ts": capture_ts,
        "lines": lines,
        "content_type": content_types[-1],
        "payload": remaining,
    }
    return record | parsed_fields | {"size_bytes": len(remaining), "problem": None}


def responses(records):
    return [
        validate_response(record)
        for record in deduplicate_and_sort_by_arrival(records)
        if record["mime"] == RESPONSE_MIME_TYPE
    ]


def scrape_captures(records, scrape=pages.scrape):
    valid_responses = [row for row in responses(records) if not row["problem"]]
    html_documents = [
        pages.decode_strict(row["payload"], row["content_type"])
        for row in valid_responses
    ]
    return [
        row | scrape(row["url"], html)
        for row, html in zip(valid_responses, html_documents)
    ]


def is_complete(capture):
    return all(
        capture[name] is not None for name in ("url", "capture_ts", "size_bytes")
    )


def get_version_reason(capture, current_version):
    if current_version is None:
        return "first"
    if capture["article_body"] is not None:
        return (
            "article_same"
            if capture["article_body"] == current_version["article_body"]
            else "article_new"
        )
    if capture["capture_ts"] == current_version["capture_ts"]:
        return "same_date"
    return (
        "same_size"
        if capture["size_bytes"] == current_version["size_bytes"]
        else "size_changed"
    )


class ReferenceStore:
    """Track each URL's latest record in `current`, new versions in `added` and capture outcomes in `decisions`."""

    def __init__(self, stored_versions=(), captures=()):
        self.current = {
            row["url"]: dict(row)
            for row in sorted(stored_versions, key=itemgetter("version_no"))
        }
        self.added, self.decisions = [], []
        for capture in filter(is_complete, deduplicate_and_sort_by_arrival(captures)):
            self.take(capture)

    def take(self, capture):
        url = capture["url"]
        current_version = self.current.get(url)
        reason = get_version_reason(capture, current_version)
        accepted = reason in ("first", "article_new", "size_changed")
        should_save_postings = capture["postings"] is not None and (
            accepted or reason == "article_same"
        )
        self.decisions.append(
            capture
            | {
                "reason": reason,
                "accepted": accepted,
                "saves": should_save_postings,
                "head": current_version,
            }
        )
        if accepted:
            new_version = capture | {
                "body": capture.get("payload") or None,
                "reason": reason,
                "version_no": 1,
            }
            if current_version:
                new_version |= {
                    name: current_version[name]
                    for name in (*CARRY_FORWARD_FIELDS, "postings")
                    if new_version[name] is None
                }
                new_version["version_no"] = current_version["version_no"] + 1
            self.added.append(new_version)
            self.current[url] = dict(new_version)
        if should_save_postings:
            self.current[url]["postings"] = capture["postings"]
