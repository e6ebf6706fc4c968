"""Delete pages from a store or its index, and maintain the store through rebucketing and compaction.

Deletes are copy-on-write: the affected buckets are rewritten without the deleted pages. The old files stay on disk
until the store is compacted and the resulting unused folders are removed.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from pressvault.operators.boolean import Query, run_queries
from pressvault.scratch import temporary_tables
from pressvault.session import run_concurrently
from pressvault.sources.filesystem import entries
from pressvault.store.buckets import Table, buckets_for
from pressvault.store.pages import (
    BODIES,
    DEFAULT_INDEX,
    EARLIER_BODIES,
    HEADS,
    PageStore,
    filter_current_bodies,
)
from pressvault.store.rewrites import delete, rewrite_tables
from pressvault.store.table_set import Run

# Rebucket once a store needs this multiple of its bucket count, so the amortized cost per ingested byte is constant.
_BUCKET_GROWTH_FACTOR = 4


def _delete_urls(
    store: PageStore, run: Run, tables: Sequence[Table], urls: DataFrame
) -> dict[Table, int]:
    with temporary_tables(store.spark) as materializer:
        urls = materializer(urls.select("url").distinct())
        buckets = store.buckets_of(urls)
        counts = run_concurrently(
            store.spark,
            *(
                partial(delete, run, table, urls, buckets, materializer)
                for table in tables
            )
        )
    return dict(zip(tables, counts))


def delete_records(store: PageStore, urls: DataFrame, indexes: bool = True) -> None:
    """Atomically delete pages by `url` from versions, bodies, counts, quarantine and, if `indexes`, every index.

    A deleted page that is crawled again restarts at version 1.
    """
    run = store.begin()
    run.properties["url_count"] = (
        store.url_count
        - _delete_urls(store, run, store.page_tables(indexes), urls)[HEADS]
    )
    run.commit()


def delete_by_query(store: PageStore, query: Query, name: str = DEFAULT_INDEX) -> None:
    """Delete the matching documents from all fields of an index. `Query()` clears it. Stored pages are not affected."""
    run = store.begin()
    tables = store.index_tables(name)
    if query.matches_all:
        for table in tables:
            run.clear(table)
    else:
        _delete_urls(store, run, tables, run_queries(store.index(name), {name: query}))
    run.commit()


def ensure_bucket_capacity(store: PageStore, run: Run, incoming_bytes: int) -> Run:
    """Rebucket the store if `incoming_bytes` would outgrow its buckets, and return the run to write the new data in.

    `run` must not have written anything yet. It is either returned as is, or used to commit the new layout and
    replaced by a new run. The store's size is capped at the total bytes ingested, so neither its indexes nor the
    overhead of additional files can trigger another rebucketing.
    """
    ingested_bytes = (
        min(store.properties.get("taken_bytes", 0), store.byte_count()) + incoming_bytes
    )
    required_buckets = buckets_for(store.spark, ingested_bytes)
    if required_buckets >= store.bucket_count * (
        2 if store.is_empty() else _BUCKET_GROWTH_FACTOR
    ):
        run.bucket_count = required_buckets
        rewrite_tables(
            run,
            {
                table: store.read(table, by_bucket=False)
                for table in store.page_tables()
                if store.parts(table)
            },
        )
        run.commit()
        run = store.begin()
    run.properties["taken_bytes"] = ingested_bytes
    return run


class CompactionStats(NamedTuple):
    """A store's total disk usage before and after compaction. `bytes_in_use` excludes the `unused_folders`."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    bytes_in_use: int
    unused_folders: list[str]


def _measure_disk_usage(
    store: PageStore, unused_folders: Sequence[str] = ()
) -> tuple[int, int]:
    folders = [
        *unused_folders,
        *(folder for table in store.all_tables() for folder in store.folders(table)),
    ]
    listing = (item for folder in folders for item in entries(folder, recursive=True))
    sizes = [entry.size for name, entry in listing if name.endswith(".parquet")]
    return len(sizes), sum(sizes)


def compact(store: PageStore) -> CompactionStats:
    """Rewrite tables changed since the last compaction into full-size files; move old payloads to `EARLIER_BODIES`.

    Each rewritten table is verified against the original before the commit. Superseded folders that were written
    through this `store` instance are then removed, so DataFrames previously read from it must not be reused. Folders
    from earlier jobs are only reported, since other readers may still be using them.
    """
    run = store.begin()
    usage_before = _measure_disk_usage(store, store.unused_folders())

    def is_compacted(table: Table) -> bool:
        compacted_folders = store.properties.get("compacted", [])
        return all(
            folder in compacted_folders and all(sizes.values())
            for folder, sizes in store.parts(table).items()
        )

    table_dfs = {
        table: store.read(table)
        for table in store.all_tables()
        if not is_compacted(table)
    }
    if BODIES in table_dfs:
        superseded = filter_current_bodies(
            table_dfs[BODIES], store.read(HEADS), "left_anti"
        )
        table_dfs[EARLIER_BODIES] = store.read(EARLIER_BODIES).union(superseded)
        table_dfs[BODIES] = filter_current_bodies(table_dfs[BODIES], store.read(HEADS))
    rewrite_tables(run, table_dfs, verified=True)
    run.properties["compacted"] = [
        folder for table in store.all_tables() for folder in run.parts(table)
    ]
    run.commit()
    store.remove_own(store.unused_folders())
    unused = store.unused_folders()
    return CompactionStats(
        *usage_before,
        *_measure_disk_usage(store, unused),
        _measure_disk_usage(store)[1],
        unused
    )
