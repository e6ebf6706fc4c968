"""The page store: page version history, payloads, comment counts and search indexes.

All page tables are hash-partitioned by URL, so a page has the same bucket in each. Current-state tables are bucketed
and join without a shuffle. History tables tolerate skew and can hold any number of rows per page.
"""

import re
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pressvault.operators.addresses import (
    with_row_address,
    supports_row_addresses,
    select_by_address,
)
from pressvault.operators.index import Analyzer
from pressvault.operators.selection import try_pushdown_keys
from pressvault.operators.skew import HotKeys, is_large, skew_aware_join
from pressvault.schemas import ARRIVAL_COLUMNS, RECORD_COLUMNS, VERSIONED_FIELDS
from pressvault.scratch import Materializer, materialize
from pressvault.store.buckets import Table
from pressvault.store.table_set import TableSet
from pressvault.store.terms import WrittenIndex, write_dictionary, write_sizes

DEFAULT_INDEX = "web"

_VERSION_KEY_COLUMNS = {"url": "string", "version_no": "bigint"}

# Reference to the latest non-empty payload as of a version.
_BODY_REF_COLUMNS = {"body_version": "bigint", "body_sha256": "string"}

VERSIONS = Table(
    "versions",
    {
        **_VERSION_KEY_COLUMNS,
        **VERSIONED_FIELDS,
        **_BODY_REF_COLUMNS,
        "reason": "string",
        **ARRIVAL_COLUMNS,
    },
)
# The latest version of each page. Ingestion and lookups read this table, never the full history.
HEADS = Table(
    "heads",
    {**_VERSION_KEY_COLUMNS, **VERSIONED_FIELDS, **_BODY_REF_COLUMNS},
    bucketed=True,
)
COUNTS = Table("counts", {"url": "string", "postings": "int"}, bucketed=True)

# Each run appends a page's latest payload to BODIES and the rest to EARLIER_BODIES. BODIES therefore contains all
# current payloads, and no single page can skew its buckets.
_PAYLOAD_COLUMNS = {
    **_VERSION_KEY_COLUMNS,
    "content_type": "string",
    "byte_count": "bigint",
    "truncated": "boolean",
    "body": "binary",
}
BODIES = Table("bodies", _PAYLOAD_COLUMNS, bucketed=True, file_rows=4096)
EARLIER_BODIES = Table("earlier_bodies", _PAYLOAD_COLUMNS, file_rows=4096)

QUARANTINE = Table(
    "quarantine",
    {**ARRIVAL_COLUMNS, "url": "string", "problem": "string", "block": "binary"},
)
_FILE_COLUMNS = {
    "file_name": "string",
    "batch_id": "bigint",
    "byte_count": "bigint",
    "path": "string",
}
FILES = Table("files", _FILE_COLUMNS, ("file_name",), buckets=1)

RUN_METRICS = (
    "staged_files",
    "capture_count",
    "rejects",
    "new_urls",
    "new_versions",
    "bodies_written",
    "urls_after",
)
RUNS = Table(
    "runs",
    {"batch_id": "bigint", **dict.fromkeys(RUN_METRICS, "bigint")},
    ("batch_id",),
    buckets=1,
)

_DOCUMENT_COLUMNS = {**RECORD_COLUMNS, "url_terms": "array<string>"}
_TERM_ENTRY_COLUMNS = {
    "field_name": "string",
    "term": "string",
    "url": "string",
    "tf": "int",
    "positions": "array<int>",
    "field_length": "int",
}
_ENTRIES_PER_FILE = 8 << 20


class IndexTables(NamedTuple):
    documents: Table
    terms: Table


def index_tables(name: str, analyzer: Analyzer) -> IndexTables:
    """Return the document and term table definitions for a named index.

    Term entries are bucketed by URL, then split into files by ranges of field, term and URL. An update therefore only
    touches the buckets of its pages, and the entries of a frequent term are spread across all buckets.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(
            f"An index name consists of letters, digits, '_' and '-', unlike {name!r}."
        )
    documents_table = Table(
        f"index.{name}.documents",
        _DOCUMENT_COLUMNS,
        bucketed=True,
        summarize=write_sizes,
    )
    terms_table = Table(
        f"index.{name}.terms",
        _TERM_ENTRY_COLUMNS,
        bucketed=True,
        sorted_by=("field_name", "term", "url"),
        file_rows=_ENTRIES_PER_FILE,
        summarize=partial(write_dictionary, with_grams=analyzer.spelling),
    )
    return IndexTables(documents_table, terms_table)


def build_index_settings(analyzer: Analyzer) -> dict[str, Any]:
    """Serialize the analyzer settings stored with an index, so that updates and queries use the same analyzer."""
    return vars(analyzer) | {"stop_words": sorted(analyzer.stop_words)}


def with_bodies(versions_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    """Left join each version to the `body` referenced by its `body_version`."""
    body_lookup_df = bodies_df.selectExpr("url", "version_no AS body_version", "body")
    return versions_df.join(body_lookup_df, ["url", "body_version"], "left")


def filter_current_bodies(
    bodies_df: DataFrame, records_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the `BODIES` rows referenced by current records, or the unreferenced rows with `left_anti`.

    Both inputs are expected to be bucketed by URL.
    """
    body_refs_df = records_df.selectExpr("url AS page", "body_version").hint(
        "shuffle_hash"
    )
    # No payload is newer than the current one, so >= is equivalent to =, which would add a join key and force a shuffle.
    return bodies_df.join(
        body_refs_df, expr("url = page AND version_no >= body_version"), how
    )


def with_current_bodies(records_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    """Like `with_bodies`, but joins bucketed current records to bucketed `BODIES` rows without a shuffle."""
    return records_df.join(
        filter_current_bodies(bodies_df, records_df).select("url", "body"),
        "url",
        "left",
    )


class PageStore(TableSet):
    """The tables of one web archive. A location with no data is treated as an empty store."""

    @property
    def url_count(self) -> int:
        return self.properties.get("url_count", 0)

    def is_empty(self) -> bool:
        return not self.parts(VERSIONS)

    def byte_count(self) -> int:
        """Return the total size in bytes of the live data in all page tables."""
        return sum(
            sum(bucket_sizes.values())
            for table in self.page_tables()
            for bucket_sizes in self.parts(table).values()
        )

    def buckets_of(self, urls_df: DataFrame) -> set[int]:
        return self.layout(HEADS).buckets_of(urls_df)

    def of_urls(self, df: DataFrame, urls_df: DataFrame) -> DataFrame:
        """Filter a bucketed table to the given URLs. At most the URL side is shuffled."""
        urls_df = urls_df.select("url").distinct()
        return try_pushdown_keys(df, urls_df) or df.join(
            self.layout(HEADS).arranged(urls_df), "url", "left_semi"
        )

    def versions(self, urls_df: DataFrame | None = None) -> DataFrame:
        """Return all page versions, optionally filtered to the given URLs."""
        if urls_df is None:
            return self.read(VERSIONS)
        versions_df = self.read(VERSIONS, self.buckets_of(urls_df))
        return skew_aware_join(
            versions_df,
            urls_df.select("url").distinct(),
            HotKeys.of(versions_df, "url"),
            ["version_no"],
            "inner",
        )

    def history(self) -> DataFrame:
        """Return all versions, each joined to its page's current comment count."""
        versions_df = self.versions()
        return skew_aware_join(
            versions_df,
            self.read(COUNTS),
            HotKeys.of(versions_df, "url"),
            ["version_no"],
        )

    def records(
        self, urls_df: DataFrame | None = None, by_bucket: bool = False
    ) -> DataFrame:
        """Return the latest version of each page with its comment count, optionally filtered to the given URLs.

        Only the buckets of those URLs are read. If there are few, the result is coalesced, unless `by_bucket` is set
        to preserve the bucketing for a shuffle-free join.
        """
        buckets = urls_df and self.buckets_of(urls_df)
        return self.layout(HEADS).gathered(
            self._records(urls_df, buckets), None if by_bucket else buckets
        )

    def _records(
        self, urls_df: DataFrame | None, buckets: set[int] | None
    ) -> DataFrame:
        heads_df = self.read(HEADS, buckets)
        return (heads_df if urls_df is None else self.of_urls(heads_df, urls_df)).join(
            self.read(COUNTS, buckets), "url", "left"
        )

    def pages(
        self,
        urls_df: DataFrame | None = None,
        materializer: Materializer = materialize,
        by_bucket: bool = False,
    ) -> DataFrame:
        """Return `records` with their `body`. Payloads are never shuffled, however many pages are requested.

        When filtering a large table by URL, a key-only scan of the matching buckets first prunes the files to read.
        """
        buckets = urls_df and self.buckets_of(urls_df)
        coalesce_buckets = self.layout(BODIES).gathered
        records_df = self._records(urls_df, buckets)
        bodies_df = self.read(BODIES, buckets)
        if urls_df is not None and is_large(bodies_df):
            addresses_df = coalesce_buckets(
                filter_current_bodies(with_row_address(bodies_df), records_df), buckets
            )
            bodies_df = select_by_address(
                bodies_df, addresses_df, materializer, otherwise=bodies_df
            )
        return coalesce_buckets(
            with_current_bodies(records_df, bodies_df), None if by_bucket else buckets
        )

    def bodies(
        self,
        versions_df: DataFrame | None = None,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Return all payloads, or select by row address those referenced by the versions' `url` and `body_version`."""
        buckets = versions_df and self.buckets_of(versions_df)

        def read_payloads(table: Table) -> DataFrame:
            df = self.read(table, buckets, by_bucket=False)
            if versions_df is None or not supports_row_addresses(df):
                return df
            keys_df = versions_df.selectExpr("url", "body_version AS version_no")
            return select_by_address(
                df,
                with_row_address(df).join(
                    keys_df, list(_VERSION_KEY_COLUMNS), "left_semi"
                ),
                materializer,
            )

        return read_payloads(BODIES).union(read_payloads(EARLIER_BODIES))

    def unseen_files(self, files_df: DataFrame) -> DataFrame:
        """Return the rows whose `file_name` has not been ingested by a completed run."""
        return files_df.join(self.read(FILES), "file_name", "left_anti")

    def analyzers(self) -> dict[str, Analyzer]:
        """Return the analyzer of each index, keyed by index name."""
        return {
            name: Analyzer(
                **settings | {"stop_words": frozenset(settings["stop_words"])}
            )
            for name, settings in self.properties.get("indexes", {}).items()
        }

    def index_tables(self, name: str = DEFAULT_INDEX) -> IndexTables:
        analyzers = self.analyzers()
        if name not in analyzers:
            raise ValueError(
                f"{self.root} has no index {name!r}; it has {sorted(analyzers)}."
            )
        return index_tables(name, analyzers[name])

    def index(self, name: str = DEFAULT_INDEX) -> WrittenIndex:
        return WrittenIndex(self, *self.index_tables(name), self.analyzers()[name])

    def page_tables(self, indexes: bool = True) -> list[Table]:
        """Return all tables that hold page data, including the index tables if `indexes` is set."""
        search_tables = (
            [table for name in self.analyzers() for table in self.index_tables(name)]
            if indexes
            else []
        )
        return [
            VERSIONS,
            HEADS,
            COUNTS,
            BODIES,
            EARLIER_BODIES,
            QUARANTINE,
            *search_tables,
        ]

    def all_tables(self) -> list[Table]:
        return [*self.page_tables(), FILES, RUNS]
