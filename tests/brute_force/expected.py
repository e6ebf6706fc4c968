"""Expected results, with one method named after each query. Rows are dicts containing at least the query's columns."""

import copy
import math
import re
import statistics
from collections import Counter
from datetime import UTC, datetime
from functools import cached_property
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from tests.brute_force import crawls, pages, search, words
from tests.brute_force.crawls import ReferenceStore, sha256


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row) if callable(key) else row[key], []).append(row)
    return groups


def total(rows, column):
    return sum(row[column] or 0 for row in rows)


def site(row):
    return pages.get_host(row["url"]).lower()


def section(row):
    return (row["category"] or "").split(" > ")[0]


def month(row):
    return row["date_published"].isoformat()[:7] if row["date_published"] else ""


def to_absolute_url(base_url, path):
    return "/".join(base_url.split("/")[:3]) + path


class ReferenceInputs:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def word_list(self, name):
        return {
            row["word"].lower()
            for row in self.table("word_lists")
            if row["list_name"] == name
        }

    def requested(self, verb):
        return [row for row in self.table("record_requests") if row["verb"] == verb]

    def files(self, *suffixes):
        return [
            file
            for file in self.table("archive_files")
            if file["file_name"].endswith((".warc.gz", *suffixes))
        ]

    def file_records(self, *suffixes):
        return [
            record
            for file in self.files(*suffixes)
            for record in crawls.parse_archive_records(file)
        ]

    def rule_values(self, url, html):
        matching_hosts = sorted(
            host_text
            for host_text in self.rules_by_site
            if host_text in pages.get_host(url)
        )
        for rule in (
            self.rules_by_site[max(matching_hosts, key=len)] if matching_hosts else []
        ):
            valid_modes = (
                "text",
                "own_text",
                "trail",
                "trail_rest",
                *["attr"] * bool(rule["attr_name"]),
            )
            page = (
                html
                if rule["rule_mode"] in valid_modes and ">" not in rule["selector"]
                else None
            )
            yield rule | {
                "field_value": pages.extract(
                    page, rule["selector"], rule["rule_mode"], rule["attr_name"]
                )
            }

    @cached_property
    def rules_by_site(self):
        return group_rows(self.table("site_rules"), "host_text")

    @cached_property
    def synonyms(self):
        groups = group_rows(self.table("synonym_groups"), "group_id").values()
        return [{row["word"].lower() for row in rows} for rows in groups]

    @cached_property
    def stop_words(self):
        return self.word_list("stop_de")

    @cached_property
    def stored(self):
        return sorted(self.table("stored_versions"), key=itemgetter("version_no"))

    @cached_property
    def histories(self):
        return group_rows(self.stored, "url")

    @cached_property
    def current(self):
        return {url: versions[-1] for url, versions in self.histories.items()}

    @cached_property
    def index(self):
        return search.Index(self.current.values(), self.stop_words)

    @cached_property
    def documents(self):
        records = [
            record
            for record in self.current.values()
            if (record["body"] or b"")[:4] in (b"%PDF", b"PK\3\4")
        ]
        return [record | pages.document_text(record["body"]) for record in records]

    @cached_property
    def captures(self):
        return crawls.deduplicate_and_sort_by_arrival(self.table("captures"))

    @cached_property
    def merged(self):
        return ReferenceStore(self.stored, self.captures)

    @cached_property
    def responses(self):
        return crawls.scrape_captures(self.table("warc_records"))


class ExpectedArchives(ReferenceInputs):
    def list_archives(self):
        return [file | {"byte_count": len(file["file_bytes"])} for file in self.files()]

    def read_warc(self):
        for record in self.file_records(".warc"):
            yield record | {
                "block_length": record["declared_length"],
                "block_sha256": sha256(record["block"]),
            }

    def catalog_archives(self):
        for file in self.files(".warc"):
            position, is_gzipped = 0, file["file_name"].endswith(".gz")
            member_offsets = (
                crawls.find_gzip_member_offsets(file["file_bytes"])
                if is_gzipped
                else {}
            )
            for record in filter(
                lambda record: not record["damaged"], crawls.parse_archive_records(file)
            ):
                start = (
                    max(start for start in member_offsets if start <= position)
                    if is_gzipped
                    else position
                )
                location = {
                    "file_offset": member_offsets.get(start, position),
                    "inner_offset": position - start,
                }
                if record["mime"] == crawls.RESPONSE_MIME_TYPE:
                    content = {
                        "record_length": len(record["whole"]),
                        "record_sha256": sha256(record["whole"]),
                    }
                    yield record | location | content
                position += len(record["whole"])

    def stream_archives(self):
        for file_name, records in group_rows(
            self.file_records(), "source_file"
        ).items():
            yield {
                "file_name": file_name,
                "record_count": len(records) - records[-1]["damaged"],
                "response_count": sum(
                    record["mime"] == crawls.RESPONSE_MIME_TYPE for record in records
                ),
                "block_bytes": total(records, "declared_length"),
                "damaged": records[-1]["damaged"],
            }

    def parse_captures(self):
        return [row | {"body_sha256": sha256(row["payload"])} for row in self.responses]

    def reject_responses(self):
        return [
            row
            for row in crawls.responses(self.table("warc_records"))
            if row["problem"]
        ]

    def decode_html(self):
        for row in self.responses:
            if (charset := pages.get_declared_charset(row["content_type"])) is not None:
                yield row | {
                    "charset": charset,
                    "html": pages.decode_strict(row["payload"], row["content_type"]),
                }

    def recover_unscraped_html(self):
        for row in self.responses:
            header = [
                "",
                *(
                    line
                    for line in row["lines"]
                    if line.lower().startswith("content-type:")
                ),
            ][-1]
            is_html = header.partition(":")[2].strip().lower().startswith("text/html")
            if (
                not is_html
                or pages.decode_strict(row["payload"], row["content_type"]) is not None
            ):
                continue
            if not header.startswith("Content-Type: "):
                cause = "header_name"
            elif not row["content_type"].startswith("text/html"):
                cause = "type_spelling"
            else:
                cause = "bad_charset" if "=" in row["content_type"] else "no_charset"
            yield row | {"cause": cause} | pages.scrape(
                row["url"], row["payload"].decode(errors="replace")
            )

    def crawl_report(self):
        def group_key(row):
            status = "".join(row["lines"][0].split(" ")[1:2])
            status_code = int(status) if re.fullmatch("[0-9]{3}", status) else 0
            return (
                row["batch_id"],
                site(row),
                status_code,
                pages.media_type(row["content_type"]),
            )

        for key, rows in group_rows(self.responses, group_key).items():
            yield dict(zip(("batch_id", "host", "http_status", "media_type"), key)) | {
                "capture_count": len(rows),
                "url_count": len({row["url"] for row in rows}),
                "total_bytes": total(rows, "size_bytes"),
                "first_ts": min(row["capture_ts"] for row in rows),
                "last_ts": max(row["capture_ts"] for row in rows),
            }

    def validate_records(self):
        for row, *duplicates in group_rows(
            self.table("captures"), crawls.arrival
        ).values():
            missing = ",".join(
                name
                for name in ("url", "capture_ts", "size_bytes")
                if row[name] is None
            )
            yield row | {
                "is_valid": not missing,
                "missing": missing,
                "copies": 1 + len(duplicates),
            }


class ExpectedExtraction(ReferenceInputs):
    def news(self, extract_fields):
        return [
            page | extract_fields(page["html"]) for page in self.table("news_pages")
        ]

    def scrape_articles(self):
        return [
            page | pages.scrape(page["url"], page["html"])
            for page in self.table("news_pages")
        ]

    def extraction_coverage(self):
        for host, rows in group_rows(
            self.scrape_articles(), lambda row: pages.get_host(row["url"])
        ).items():
            complete = [
                row
                for row in rows
                if row["headline"] and row["date_published"] and row["article_body"]
            ]
            yield {
                "host": host,
                "page_count": len(rows),
                "complete_share": len(complete) / len(rows),
            } | {
                f"with_{name.split('_')[0]}": sum(
                    row[name] not in (None, "") for row in rows
                )
                for name in (
                    "category",
                    "headline",
                    "author",
                    "article_body",
                    "date_published",
                    "postings",
                )
            }

    def extract_text_fields(self):
        rules = {
            "headline": "article h1",
            "article_text": "article",
            "first_link": "nav a",
            "footer_text": "footer",
        }
        for page in self.table("pages"):
            yield page | {
                name: pages.extract(page["html"], selector)
                for name, selector in rules.items()
            }

    def extract_own_text_and_attrs(self):
        return self.news(
            lambda html: {
                "headline_own": pages.extract(html, "[itemprop=headline]", "own_text"),
                "byline_own": pages.extract(html, "[itemprop=author]", "own_text"),
                "date_attr": pages.extract(
                    html, "[itemprop=datePublished]", "attr", "content"
                ),
                "canonical_url": pages.extract(
                    html, "link[rel=canonical]", "attr", "href"
                ),
            }
        )

    def extract_breadcrumbs(self):
        return self.news(
            lambda html: {
                "daily_path": pages.extract(
                    html, pages.DAILY_BREADCRUMB_SELECTOR, "trail"
                ),
                "gazette_path": pages.extract(
                    html, pages.GAZETTE_BREADCRUMB_SELECTOR, "trail_rest"
                ),
            }
        )

    def dates(self, parse):
        return self.news(
            lambda html: {
                "date_text": (text := pages.date_text(html)),
                "date_published": parse(text),
            }
        )

    def publication_times(self):
        return self.dates(pages.written_time)

    def publication_dates(self):
        return self.dates(pages.written_day)

    def comment_counts(self):
        return self.news(
            lambda html: dict(zip(("layout", "postings"), pages.comments(html)))
        )

    def extract_with_profiles(self):
        for page in self.table("news_pages"):
            yield from (
                page | rule for rule in self.rule_values(page["url"], page["html"])
            )

    def index_documents(self):
        return [
            record | {"body_text": pages.body_text(record)}
            for record in self.current.values()
        ]

    def extract_body_text(self):
        return [
            row | {"media_type": pages.media_type(row["content_type"])}
            for row in self.index_documents()
        ]

    def extract_document_text(self):
        return [
            row | {"problem": None, "media_type": pages.media_type(row["content_type"])}
            for row in self.documents
        ]

    def rescrape_store(self):
        def to_text(value):
            return value.isoformat(" ")[:19] if isinstance(value, datetime) else value

        for url, old in self.current.items():
            new = pages.scrape(
                url, pages.decode_strict(old["body"], old["content_type"])
            )
            for name in (
                "category",
                "headline",
                "author",
                "date_published",
                "article_body",
            ):
                if new[name] not in (None, old[name]):
                    yield {
                        "url": url,
                        "field_name": name,
                        "old_value": to_text(old[name]),
                        "new_value": to_text(new[name]),
                    }


class ExpectedHistory(ReferenceInputs):
    def attach_stored_state(self):
        for row in filter(crawls.is_complete, self.captures):
            latest, article = self.current.get(row["url"], {}), row["article_body"]
            yield row | {
                "stored_version": latest.get("version_no"),
                "stored_ts": latest.get("capture_ts"),
                "stored_size": latest.get("size_bytes"),
                "unchanged": any(
                    row[name] == latest.get(name)
                    for name in ("capture_ts", "size_bytes")
                ),
                "article_status": (
                    0
                    if article is None
                    else 2 if article == latest.get("article_body") else 1
                ),
            }

    def detect_changes(self):
        return self.merged.decisions

    def version_history(self):
        return self.merged.added

    stream_versions = version_history

    def refresh_comment_counts(self):
        for url, rows in group_rows(
            filter(itemgetter("saves"), self.merged.decisions), "url"
        ).items():
            yield rows[-1] | {
                "old_postings": self.current.get(url, {}).get("postings"),
                "saves": len(rows),
                "saves_without_version": len(rows) - total(rows, "accepted"),
            }

    def change_rates(self):
        for rows in group_rows(
            self.merged.decisions, lambda row: (row["batch_id"], site(row))
        ).values():
            new_count = sum(row["reason"] == "first" for row in rows)
            rejected = [row for row in rows if not row["accepted"]]
            changed_count = len(rows) - new_count - len(rejected)
            yield rows[0] | {
                "host": site(rows[0]),
                "capture_count": len(rows),
                "new_urls": new_count,
                "changed": changed_count,
                "unchanged": len(rejected),
                "bytes_stored": total(rows, "size_bytes")
                - total(rejected, "size_bytes"),
                "bytes_skipped": total(rejected, "size_bytes"),
                "change_rate": (
                    changed_count / (len(rows) - new_count)
                    if len(rows) > new_count
                    else None
                ),
            }

    def missed_changes(self):
        for row in ReferenceStore(captures=self.responses).decisions:
            if (
                not row["accepted"]
                and row["payload"] != (head := row["head"])["payload"]
            ):
                yield row | {
                    "head_version": head["version_no"],
                    "size_change": row["size_bytes"] - head["size_bytes"],
                }

    def archive_as_of(self):
        as_of_ts = datetime(2014, 2, 4, tzinfo=UTC)
        for versions in self.histories.values():
            if candidates := [row for row in versions if row["capture_ts"] <= as_of_ts]:
                snapshot = max(candidates, key=itemgetter("capture_ts", "version_no"))
                later_ts = [
                    row["capture_ts"]
                    for row in versions
                    if row["capture_ts"] > as_of_ts
                ]
                yield snapshot | {
                    "replaced_at": min(later_ts, default=None),
                    "is_current": snapshot is versions[-1],
                }

    def article_revisions(self):
        get_text = itemgetter("article_body", "headline")
        for old, new in (
            pair for versions in self.histories.values() for pair in pairwise(versions)
        ):
            if None not in (old["article_body"], new["article_body"]) and get_text(
                old
            ) != get_text(new):
                before, after = (
                    Counter(term for _, term in words.general(row["article_body"]))
                    for row in (old, new)
                )
                yield new | {
                    "old_headline": old["headline"],
                    "new_headline": new["headline"],
                    "words_added": (after - before).total(),
                    "words_removed": (before - after).total(),
                    "seconds_between": int(
                        (new["capture_ts"] - old["capture_ts"]).total_seconds()
                    ),
                }

    def search_history(self):
        def has_search_term(row):
            return any(
                term == "stadt"
                for _, term in words.german(row["article_body"], self.stop_words)
            )

        for url, matches in group_rows(
            filter(has_search_term, self.stored), "url"
        ).items():
            later = [
                row["version_no"]
                for row in self.histories[url]
                if row["version_no"] > matches[-1]["version_no"]
            ]
            yield {
                "url": url,
                "versions_with": len(matches),
                "first_version": matches[0]["version_no"],
                "last_version": matches[-1]["version_no"],
                "first_seen": min(row["capture_ts"] for row in matches),
                "removed_in": min(later, default=None),
            }


class ExpectedStoreJobs(ReferenceInputs):
    @cached_property
    def ingested(self):
        return ReferenceStore(
            captures=crawls.scrape_captures(self.file_records(".warc"))
        )

    @cached_property
    def after_all_months(self):
        return ReferenceStore(self.stored, crawls.scrape_captures(self.file_records()))

    def ingest_archives(self):
        for row in self.ingested.added:
            yield row | {
                "postings": self.ingested.current[row["url"]]["postings"],
                "body_sha256": sha256(row["body"]),
            }

    def ingest_with_site_rules(self):
        def scrape(url, html):
            rules = sorted(
                self.rule_values(url, html), key=itemgetter("rule_id"), reverse=True
            )
            get_field = {rule["field_name"]: rule["field_value"] for rule in rules}.get
            return {
                name: get_field(name)
                for name in ("category", "headline", "author", "article_body")
            } | {
                "date_published": pages.written_time(get_field("date_text"))
                or pages.written_day(get_field("date_text")),
                "postings": pages.parse_posting_count(
                    get_field("old_count"), get_field("new_count")
                )[1],
            }

        store = ReferenceStore(
            captures=crawls.scrape_captures(self.file_records(".warc"), scrape)
        )
        for row in store.added:
            current = store.current[row["url"]]
            term_count = len(words.german(current["article_body"], self.stop_words))
            yield row | {
                "postings": current["postings"],
                "body_sha256": sha256(row["body"]),
                "article_terms": term_count,
            }

    def compact_store(self):
        store = ReferenceStore(self.stored, self.responses)
        deleted_urls = {request["url"] for request in self.requested("delete")}
        entries_by_url = group_rows(
            search.Index(store.current.values(), self.stop_words).entries(), "url"
        )
        for row in (
            row
            for row in [*self.stored, *store.added]
            if row["url"] not in deleted_urls
        ):
            current = store.current[row["url"]]
            entries = (
                entries_by_url.get(row["url"], [])
                if row["version_no"] == current["version_no"]
                else []
            )
            lines = sorted(
                f"{e['field_name']} {e['term']} {','.join(map(str, e['positions']))}"
                for e in entries
            )
            yield row | {
                "postings": current["postings"],
                "body_sha256": sha256(row["body"]),
                "in_index": row["version_no"] == current["version_no"],
                "index_entries": len(lines),
                "entries_sha256": sha256("\n".join(lines).encode() or None),
            }

    def export_archives(self):
        for row in self.stored:
            block = row["body"] if row["body"] and row["size_bytes"] else b""
            yield row | {
                "warc_type": "resource",
                "mime": row["content_type"]
                and row["content_type"]
                .replace("\r", "%0D")
                .replace("\n", "%0A")
                .strip(),
                "warc_date": row["capture_ts"].isoformat()[:19] + "Z",
                "block_length": len(block),
                "block_sha256": sha256(block),
            }

    def resume_ingest(self):
        for url, versions in group_rows(self.ingested.added, "url").items():
            stats = dict.fromkeys(
                ("version_count", "newest_version", "indexed_version"), len(versions)
            )
            yield self.ingested.current[url] | stats | {
                "body_count": sum(bool(row["payload"]) for row in versions)
            }

    def monthly_crawl_ingest(self):
        records_by_batch = group_rows(self.file_records(), "batch_id")
        urls = set(self.current)
        for batch_id in sorted(
            {file["batch_id"] for file in self.table("archive_files")}
        ):
            rows = [
                row
                for row in self.after_all_months.decisions
                if row["batch_id"] == batch_id
            ]
            candidates = [
                r
                for r in records_by_batch.get(batch_id, [])
                if r["damaged"] or r["mime"] == crawls.RESPONSE_MIME_TYPE
            ]
            urls |= {row["url"] for row in rows}
            yield {
                "batch_id": batch_id,
                "staged_files": sum(
                    file["batch_id"] == batch_id for file in self.files()
                ),
                "capture_count": len(rows),
                "rejects": len(candidates) - len(rows),
                "new_urls": sum(row["reason"] == "first" for row in rows),
                "new_versions": total(rows, "accepted"),
                "bodies_written": sum(
                    row["accepted"] and row["size_bytes"] > 0 for row in rows
                ),
                "urls_after": len(urls),
            }

    def stream_ingest(self):
        for document in search.Index(
            self.after_all_months.current.values(), self.stop_words
        ).documents:
            yield document | {
                "body_terms": search.field_length(document["terms"]["body"])
            }

    def merge_captures(self):
        added_counts = Counter(row["url"] for row in self.merged.added)
        return [
            record | {"versions_added": added_counts[url]}
            for url, record in self.merged.current.items()
        ]

    def write_bodies(self):
        for row in ReferenceStore(captures=self.responses).decisions:
            if row["accepted"] and row["payload"]:
                version_no = row["head"]["version_no"] + 1 if row["head"] else 1
                yield from self.exported(
                    [row | {"version_no": version_no, "body": row["payload"]}]
                )

    def build_index(self):
        return self.index.entries()

    def update_index(self):
        for document in search.Index(
            ReferenceStore(self.stored, self.responses).current.values(),
            self.stop_words,
        ).documents:
            for field_name, terms in filter(itemgetter(1), document["terms"].items()):
                yield document | {
                    "field_name": field_name,
                    "distinct_terms": len(terms),
                    "field_length": search.field_length(terms),
                    "terms_sha256": sha256(" ".join(sorted(terms)).encode()),
                }

    def get_records(self):
        for request in self.requested("get"):
            record, requested_fields = (
                self.current.get(request["url"], {}),
                request["field_names"] or crawls.FIELDS,
            )
            fields = {
                name: record.get(name) if name in requested_fields else None
                for name in crawls.FIELDS
            }
            yield request | fields | {
                "found": bool(record),
                "version_no": record.get("version_no"),
            }

    @staticmethod
    def exported(records):
        with_body = [record for record in records if record["body"] is not None]
        return [
            row | {"byte_count": len(row["body"]), "body_sha256": sha256(row["body"])}
            for row in with_body
        ]

    def export_bodies(self):
        urls = {request["url"] for request in self.requested("body")}
        return self.exported(
            record for url, record in self.current.items() if url in urls
        )

    def export_snapshot(self):
        urls = {request["url"] for request in self.requested("body")}
        return self.exported(
            record for record in self.archive_as_of() if record["url"] in urls
        )

    def latest_versions(self):
        return [*self.exported(self.current.values())] + [
            row | {"byte_count": None, "body_sha256": None}
            for row in self.current.values()
            if row["body"] is None
        ]

    def apply_requests(self):
        records, results = dict(self.current), []
        for request in sorted(
            self.table("record_requests"), key=itemgetter("requested_at", "request_id")
        ):
            verb, record = request["verb"], records.get(request["url"])
            result = request | dict.fromkeys(
                ["version_no", *crawls.FIELDS, "byte_count", "body_sha256"]
            )
            results.append(result)
            if verb not in ("get", "body", "delete") or not record:
                result["outcome"] = (
                    "not_found" if verb in ("get", "body", "delete") else "bad_verb"
                )
                continue
            result |= {"outcome": "ok", "version_no": record["version_no"]}
            if verb == "get":
                result |= {
                    name: record[name]
                    for name in set(request["field_names"] or record)
                    & set(crawls.FIELDS)
                }
            elif verb == "delete":
                del records[request["url"]]
            elif record["body"] is None:
                result["outcome"] = "no_body"
            else:
                result |= {
                    "byte_count": len(record["body"]),
                    "body_sha256": sha256(record["body"]),
                }
        return [
            result
            | dict.fromkeys(["stored_after", "indexed_after"], result["url"] in records)
            for result in results
        ]

    def repair_index(self):
        indexed = {row["url"]: row for row in self.delete_by_query() if row["in_index"]}
        stored = {row["url"]: row for row in self.compact_store() if row["in_index"]}
        default_row = {
            "version_no": None,
            "postings": None,
            "index_entries": 0,
            "entries_sha256": None,
        }
        for url in indexed.keys() | stored.keys():
            old = indexed.get(url, default_row)
            new = stored.get(url, default_row)
            findings = {
                "orphaned": url not in stored,
                "missing": url not in indexed,
                "stale": old["version_no"] != new["version_no"],
                "old_count": old["postings"] != new["postings"],
                "ok": True,
            }
            old_values = {
                "old_version": old["version_no"],
                "old_postings": old["postings"],
            }
            yield new | old_values | {
                "url": url,
                "finding": next(filter(findings.get, findings)),
            }

    def export_search_hits(self):
        sites = ["*morlinblatt.example.org", "*vantrapost.example.net"]
        form = search.SearchForm(
            {"word": "Wasser", "sites": sites, "date_from": "2013-09-01"},
            self.stop_words,
        )
        return self.exported(self.index.hits(form))

    def delete_records(self):
        for url in self.current.keys() - {
            request["url"] for request in self.requested("delete")
        }:
            yield {
                "url": url,
                "version_count": len(self.histories[url]),
                "newest_version": self.current[url]["version_no"],
                "body_bytes": len(self.current[url]["body"] or b""),
                "in_index": True,
            }

    def delete_by_query(self):
        for document in self.index.documents:
            in_index = (
                "image" not in document["terms"]["content_type"]
                and "wetter" not in document["terms"]["body"]
            )
            yield document | {
                "version_count": len(self.histories[document["url"]]),
                "in_index": in_index,
                "index_entries": in_index * sum(map(len, document["terms"].values())),
            }


class ExpectedAnalysis(ReferenceInputs):
    def tokens(self, *fields):
        entries = [
            entry for entry in self.index.entries() if entry["field_name"] in fields
        ]
        return [entry | {"pos": pos} for entry in entries for pos in entry["positions"]]

    def analyze_general(self):
        return self.tokens("author", "content_type", "body")

    def analyze_german(self):
        return self.tokens("article_body")

    def analyze_english(self):
        word_lists = self.word_list("stop_en"), self.word_list("protected_en")
        for row in self.table("documents"):
            tokens = (
                words.english(row["text"], *word_lists) if row["lang"] == "en" else []
            )
            for term, positions in words.positions_by_term(tokens).items():
                yield {
                    "doc_id": row["doc_id"],
                    "term": term,
                    "tf": len(positions),
                    "positions": positions,
                }

    def remove_stop_words(self):
        stop_words_by_lang = {"de": self.stop_words, "en": self.word_list("stop_en")}
        for row in self.table("documents"):
            tokens = words.general(row["text"])
            filtered = {
                pos: term
                for pos, term in tokens
                if term not in stop_words_by_lang.get(row["lang"], ())
            }
            yield row | {
                "terms": list(filtered.values()),
                "positions": list(filtered),
                "dropped": len(tokens) - len(filtered),
            }

    def expand_synonyms(self):
        for form in self.table("search_forms"):
            for pos, term in words.general(form["word"]):
                for word in {term}.union(
                    *(group for group in self.synonyms if term in group)
                ):
                    yield form | {
                        "pos": pos,
                        "alternative": word,
                        "term": term,
                        "is_original": word == term,
                    }

    def search_synonyms(self):
        for form_id, rows in group_rows(self.expand_synonyms(), "form_id").items():
            query_terms = {row["term"] for row in rows}
            for document in self.index.documents:
                matches = [
                    row
                    for row in rows
                    if row["alternative"] in document["terms"]["body"]
                ]
                matched_terms = {row["alternative"] for row in matches}
                if {row["term"] for row in matches} == query_terms:
                    match_info = {
                        "found_terms": sorted(matched_terms),
                        "needs_synonyms": not query_terms <= matched_terms,
                    }
                    yield document | {"form_id": form_id} | match_info

    def term_statistics(self):
        for entries in group_rows(
            self.index.entries(), itemgetter("field_name", "term")
        ).values():
            yield entries[0] | {
                "doc_count": len(entries),
                "total_count": total(entries, "tf"),
                "max_tf": max(entry["tf"] for entry in entries),
                "idf": 1 + math.log(len(self.current) / (len(entries) + 1)),
            }

    def term_trends(self):
        def count_doc_freqs(documents):
            return Counter(
                term
                for document in documents
                for term in document["terms"]["article_body"]
            )

        articles = [
            row
            for row in self.index.documents
            if row["article_body"] is not None and row["date_published"]
        ]
        doc_freqs = count_doc_freqs(articles)
        for pub_month, rows in group_rows(articles, month).items():
            trending = [
                {
                    "term": term,
                    "article_count": n,
                    "score": n
                    * math.log(n / len(rows) / doc_freqs[term] * len(articles)),
                }
                for term, n in count_doc_freqs(rows).items()
                if n >= 2 and n * len(articles) > doc_freqs[term] * len(rows)
            ]
            top_terms = sorted(
                trending, key=lambda row: (-round(row["score"], 6), row["term"])
            )[:10]
            yield from (
                row | {"pub_month": pub_month, "place": rank}
                for rank, row in enumerate(top_terms, 1)
            )

    def approx_frequent_terms(self):
        counts = Counter(
            term
            for row in self.captures
            for _, term in words.general(row["article_body"])
        )
        token_count = counts.total()
        frequent = [
            term for term, count in counts.items() if count * 1000 >= token_count
        ]
        return [
            {
                "term": term,
                "occurrences": counts[term],
                "is_stop_word": term in self.stop_words,
            }
            for term in frequent
        ]


class ExpectedSearches(ReferenceInputs):
    @cached_property
    def answers(self):
        forms = self.table("search_forms")
        return [
            (form, list(self.index.hits(search.SearchForm(form, self.stop_words))))
            for form in forms
        ]

    def hits_by(self, *fields, index=None):
        for values in self.table("search_forms"):
            form = search.SearchForm(
                {name: values[name] for name in ("form_id", *fields)}, self.stop_words
            )
            yield from (index or self.index).hits(form) if form.has_conditions else []

    def search_word(self):
        return self.hits_by("word")

    def search_documents(self):
        return self.hits_by("word", index=search.Index(self.documents, self.stop_words))

    def search_headline_phrase(self):
        return self.hits_by("headline")

    def search_sites(self):
        return self.hits_by("sites")

    def search_date_range(self):
        return self.hits_by("date_from", "date_to")

    def search_combined(self):
        return [hit for _, hits in self.answers for hit in hits]

    score_relevance = search_combined

    @cached_property
    def widened(self):
        """Return a copy of this object whose search results use synonym expansion."""
        expanded = copy.copy(self)
        forms = [
            (form, search.SearchForm(form, self.stop_words, self.synonyms))
            for form in self.table("search_forms")
        ]
        expanded.answers = [
            (values, list(self.index.hits(form))) for values, form in forms
        ]
        return expanded

    def rank_with_synonyms(self):
        return self.widened.sort_hits()

    def answer_searches(self):
        links_by_form = group_rows(self.widened.page_offsets(), "form_id")
        hits_by_form = group_rows(self.widened.search_archive(), "form_id")
        hit_columns = ("hit_no", "url", "title", "section", "author", "size_label")
        for form in self.widened.count_hits():
            page_links = links_by_form.get(form["form_id"], [])
            yield form | {
                "page_starts": [link["page_start"] for link in page_links],
                "current_page": next(
                    (link["page_no"] for link in page_links if link["is_current"]), None
                ),
                "hits": [
                    {name: hit[name] for name in hit_columns}
                    for hit in hits_by_form.get(form["form_id"], [])
                ],
            }

    def sort_hits(self):
        for form, hits in self.answers:
            for hit_no, hit in enumerate(search.in_order(hits, form["sort_by"])):
                yield hit | {
                    "hit_no": hit_no,
                    "on_page": 0 <= hit_no - max(form["first_hit"], 0) < 10,
                }

    def search_archive(self):
        for hit in filter(itemgetter("on_page"), self.sort_hits()):
            size = hit["size_bytes"]
            divisor, unit = (
                (1, "B")
                if size < 1024
                else (1024, "kB") if size < 1024**2 else (1024**2, "MB")
            )
            yield hit | {
                "title": hit["headline"] or hit["url"],
                "section": (hit["category"] or "").rpartition(" > ")[2],
                "author": hit["author"] or "",
                "size_label": f"{size // divisor} {unit}",
            }

    def count_hits(self):
        for form, hits in self.answers:
            yield form | {
                "hit_count": len(hits),
                "message": f"{len(hits)} result{'s' * (len(hits) != 1)} found",
            }

    def page_offsets(self):
        for form, hits in self.answers:
            for page_no, start in enumerate(
                range(0, min(len(hits), 200), 10) if len(hits) > 10 else [], 1
            ):
                yield form | {
                    "page_no": page_no,
                    "page_start": start,
                    "is_current": start == max(form["first_hit"], 0),
                }

    def hit_facets(self):
        for form, hits in self.answers:
            for facet, get_value in (
                ("host", site),
                ("section", section),
                ("month", month),
            ):
                for value, count in Counter(map(get_value, hits)).items():
                    yield form | {
                        "facet": facet,
                        "facet_value": value,
                        "hit_count": count,
                    }

    def search_all(self):
        rows = [dict(record) for record in self.current.values()]
        sort_orders = {
            "by_size_asc": "size asc",
            "by_size_desc": "size desc",
            "by_postings": "postings desc",
        }
        for column, sort_order in sort_orders.items():
            for rank, row in enumerate(search.in_order(rows, sort_order)):
                row[column] = rank
        return rows

    def search_fields(self):
        start_ts = datetime(2014, 1, 1, tzinfo=UTC)
        end_ts = datetime(2014, 3, 3, 12, tzinfo=UTC)
        for row in self.index.documents:
            searches = {
                "author": "redaktion" in row["terms"]["author"],
                "type": "html" in row["terms"]["content_type"],
                "category": "reis" in row["terms"]["category"],
                "article": "haus" in row["terms"]["article_body"],
                "size": 1024 <= row["size_bytes"] <= 2048,
                "postings": (row["postings"] or 0) >= 20,
                "captured": start_ts <= row["capture_ts"] <= end_ts,
            }
            yield from (
                row | {"search_name": name}
                for name, is_hit in searches.items()
                if is_hit
            )

    def search_boolean(self):
        boosts = {("body", "haus"): 2, ("body", "brücke"): 1, ("headline", "wass"): 1}
        idf = {clause: self.index.idf(*clause) for clause in boosts if self.current}
        for row in self.index.documents:
            scores = [
                math.sqrt(len(terms[term]))
                * idf[field_name, term] ** 2
                * boost
                * search.norm(terms)
                for (field_name, term), boost in boosts.items()
                if term in (terms := row["terms"][field_name])
            ]
            if scores and "wetter" not in row["terms"]["body"]:
                query_norm = math.hypot(
                    *(idf[clause] * boost for clause, boost in boosts.items())
                )
                yield row | {
                    "clauses_matched": len(scores),
                    "score": sum(scores) * len(scores) / 3 / query_norm,
                }

    def bodies(self):
        return [
            (document["url"], document["terms"]["body"])
            for document in self.index.documents
        ]

    def search_wildcard(self):
        for pattern in ("stadt*", "*haus", "ha?s", "m*rkt?"):
            for url, body in self.bodies():
                if terms := sorted(
                    filter(
                        re.compile(
                            pattern.replace("?", ".").replace("*", ".*")
                        ).fullmatch,
                        body,
                    )
                ):
                    occurrences = sum(len(body[term]) for term in terms)
                    yield {
                        "pattern": pattern,
                        "url": url,
                        "terms": terms,
                        "occurrences": occurrences,
                    }

    def search_fuzzy(self):
        for word, max_edits in {
            "haus": 1,
            "stadt": 1,
            "strasse": 2,
            "brucke": 2,
        }.items():
            for url, body in self.bodies():
                if matches := sorted(
                    (edits, t)
                    for t in body
                    if (edits := words.edit_distance(word, t)) <= max_edits
                ):
                    best = dict(zip(("edits", "best_term"), matches[0]))
                    yield best | {
                        "word": word,
                        "url": url,
                        "occurrences": sum(len(body[term]) for _, term in matches),
                    }

    def suggest_spellings(self):
        doc_freqs = Counter(term for _, body in self.bodies() for term in body)
        forms = self.table("search_forms")
        query_terms = {
            (form["form_id"], term)
            for form in forms
            for _, term in words.general(form["word"])
        }
        for word, form_terms in group_rows(query_terms, itemgetter(1)).items():
            max_edits = 0 if len(word) < 3 else 1 if len(word) < 6 else 2
            candidates = [
                term
                for term, n in doc_freqs.items()
                if n > doc_freqs[word] and abs(len(term) - len(word)) <= max_edits
            ]
            matches = [
                (n, -doc_freqs[term], term)
                for term in candidates
                if (n := words.edit_distance(word, term)) <= max_edits
            ]
            edits, _, best_term = min(matches, default=(None, None, None))
            suggestion = {
                "suggestion": best_term,
                "edits": edits,
                "suggestion_doc_count": doc_freqs.get(best_term),
            }
            for form_id, _ in form_terms:
                yield suggestion | {
                    "form_id": form_id,
                    "term": word,
                    "doc_count": doc_freqs[word],
                }

    def search_proximity(self):
        for phrase in ("streit wasser", "neue brücke", "wahl wahl"):
            for url, body in self.bodies():
                first_positions, second_positions = (
                    body.get(word, []) for word in phrase.split()
                )
                if gaps := [
                    b - a - 1
                    for a in first_positions
                    for b in second_positions
                    if 0 < b - a <= 4
                ]:
                    yield {
                        "phrase": phrase,
                        "url": url,
                        "pair_count": len(gaps),
                        "min_gap": min(gaps),
                    }

    def search_web_pages(self):
        rows = sorted(self.table("pages"), key=itemgetter("page_id"))
        documents = [
            row | {"body_text": pages.parse(row["html"] or "").text()} for row in rows
        ]
        index = search.Index(documents, self.stop_words)
        form = search.SearchForm(
            {"word": "the", "sites": ["*example.com", "*example.net"]}, self.stop_words
        )
        for hit_no, hit in enumerate(search.in_order(index.hits(form), "")[:10]):
            yield hit | {
                "hit_no": hit_no,
                "title": pages.extract(hit["html"], "article h1") or hit["url"],
            }

    def stream_search_alerts(self):
        valid_rows = [
            row
            for row in self.captures
            if None not in (row["url"], row["capture_ts"], row["article_body"])
        ]
        index = search.Index(
            [row | {"body_text": row["article_body"]} for row in valid_rows],
            self.stop_words,
        )
        for values in self.table("search_forms"):
            form = search.SearchForm(values, self.stop_words)
            if form.words or form.phrase:
                yield from (
                    hits[0] for hits in group_rows(index.hits(form), "url").values()
                )


class ExpectedReports(ReferenceInputs):
    def most_discussed_articles(self):
        get_required_fields = itemgetter(
            "url", "capture_ts", "article_body", "postings"
        )
        valid_rows = [
            row for row in self.captures if None not in get_required_fields(row)
        ]
        gains = []
        for rows in group_rows(valid_rows, "url").values():
            batches = group_rows(rows, "batch_id").values()
            latest_per_batch = [
                max(batch, key=itemgetter("capture_ts", "source_file", "record_index"))
                for batch in batches
            ]
            gains += [
                new | {"gain": new["postings"] - old["postings"]}
                for old, new in pairwise(latest_per_batch)
            ]
        for rows in group_rows(
            (row for row in gains if row["gain"] > 0), "batch_id"
        ).values():
            top_articles = sorted(rows, key=lambda row: (-row["gain"], row["url"]))[:20]
            yield from (
                row | {"place": rank} for rank, row in enumerate(top_articles, 1)
            )

    def crawl_churn(self):
        seen_urls, prev_urls = set(self.current), set()
        for batch_id, rows in group_rows(self.captures, "batch_id").items():
            urls = {row["url"] for row in rows} - {None}
            urls_by_state = {
                "kept": urls & prev_urls,
                "gone": prev_urls - urls,
                "returned": (urls - prev_urls) & seen_urls,
            }
            urls_by_state["new"] = urls - seen_urls
            for host, host_urls in group_rows(
                urls | prev_urls, lambda url: site({"url": url})
            ).items():
                counts = {
                    f"{state}_urls": len(state_urls.intersection(host_urls))
                    for state, state_urls in urls_by_state.items()
                }
                yield {"batch_id": batch_id, "host": host} | counts
            seen_urls, prev_urls = seen_urls | urls, urls

    def storage_report(self):
        groups = {}
        for versions in self.histories.values():
            host = site(versions[-1])
            media_type = pages.media_type(versions[-1]["content_type"])
            for key in (
                ("type", host, media_type),
                ("host", host, "*"),
                ("all", "*", "*"),
            ):
                groups.setdefault(key, []).append(versions)
        for key, histories in groups.items():
            yield dict(zip(("grain", "host", "media_type"), key)) | {
                "url_count": len(histories),
                "version_count": sum(map(len, histories)),
                "total_bytes": sum(
                    total(versions, "size_bytes") for versions in histories
                ),
                "current_bytes": sum(
                    versions[-1]["size_bytes"] for versions in histories
                ),
                "max_versions": max(map(len, histories)),
            }

    def section_report(self):
        articles = [
            row for row in self.current.values() if row["article_body"] is not None
        ]
        for key, rows in group_rows(
            articles, lambda row: (site(row), section(row), month(row))
        ).items():
            counts = [row["postings"] for row in rows if row["postings"] is not None]
            yield dict(zip(("host", "section", "pub_month"), key)) | {
                "article_count": len(rows),
                "author_count": len({row["author"] for row in rows} - {None, ""}),
                "total_postings": sum(counts),
                "median_postings": float(statistics.median(counts)) if counts else None,
            }

    def stream_crawl_activity(self):
        def host_hour_key(row):
            return site(row), row["capture_ts"].replace(
                minute=0, second=0, microsecond=0
            )

        valid_rows = [
            row for row in self.captures if None not in (row["url"], row["capture_ts"])
        ]
        for key, rows in group_rows(valid_rows, host_hour_key).items():
            yield dict(zip(("host", "hour_start"), key)) | {
                "capture_count": len(rows),
                "total_bytes": total(rows, "size_bytes"),
                "article_count": sum(row["article_body"] is not None for row in rows),
            }


class ExpectedLinks(ReferenceInputs):
    def extract_links(self):
        for url, record in self.current.items():
            if (
                record["body"] is None
                or pages.media_type(record["content_type"]) != "text/html"
            ):
                continue
            anchors = {}
            for node in pages.select(pages.decode_lenient(record), "a"):
                href = node.attributes.get("href", "").strip().split("#")[0]
                if href.startswith(
                    ("http://", "https://", "/")
                ) and not href.startswith("//"):
                    anchors.setdefault(
                        to_absolute_url(url, href) if href[0] == "/" else href, []
                    ).append(node)
            for target, nodes in anchors.items():
                link = {
                    "url": url,
                    "target": target,
                    "archived": target in self.current,
                }
                yield link | {"link_count": len(nodes), "anchor_text": nodes[0].text()}

    def edges(self):
        links = [
            (link["url"], link["target"])
            for link in self.extract_links()
            if link["archived"]
        ]
        return [(url, target) for url, target in links if url != target]

    def crawl_depth(self):
        edges, changed = self.edges(), True
        shortest = {
            url: (0, url)
            for url in self.current
            if re.fullmatch("https?://[^/]+/", url)
        }
        while changed:
            changed = False
            for url, target in edges:
                if url in shortest and (
                    path := (shortest[url][0] + 1, shortest[url][1])
                ) < shortest.get(target, (math.inf,)):
                    shortest[target], changed = path, True
        for url in self.current:
            yield dict(
                zip(
                    ("url", "link_depth", "front_page"),
                    (url, *shortest.get(url, (None, None))),
                )
            )

    def resolve_redirects(self):
        latest_headers = {row["url"]: row["lines"] for row in self.responses}
        redirects = {}
        for url, lines in latest_headers.items():
            locations = [
                line.partition(":")[2].strip()
                for line in lines
                if line.lower().startswith("location:")
            ]
            if locations and "".join(lines[0].split(" ")[1:2]) in (
                "301",
                "302",
                "303",
                "307",
                "308",
            ):
                redirects[url] = (
                    to_absolute_url(url, locations[-1])
                    if locations[-1].startswith("/")
                    else locations[-1]
                )
        for url in redirects:
            chain = [url]
            while chain[-1] in redirects and chain[-1] not in chain[:-1]:
                chain.append(redirects[chain[-1]])
            if chain[-1] in redirects:
                yield {"url": url, "final_url": None, "hops": None, "outcome": "loop"}
            else:
                outcome = "captured" if chain[-1] in latest_headers else "missing"
                yield {
                    "url": url,
                    "final_url": chain[-1],
                    "hops": len(chain) - 1,
                    "outcome": outcome,
                }


class ExpectedResults(
    ExpectedArchives,
    ExpectedExtraction,
    ExpectedHistory,
    ExpectedStoreJobs,
    ExpectedAnalysis,
    ExpectedSearches,
    ExpectedReports,
    ExpectedLinks,
):
    """Expected results of all queries for one directory of input tables."""
