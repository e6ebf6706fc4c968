"""Parquet tables that are committed together atomically, one run at a time.

A run writes new folders, followed by a commit file listing the folders and buckets that make up each table. Readers use
the latest commit, so they see either all of a run or none of it. Updates rewrite whole buckets (copy-on-write), so
there is no merge on read. A job only deletes folders that it wrote itself. Concurrent writers are not supported.

    <root>/_commits/0000000007.json
    <root>/<table>/run=0000000007-<random>/
"""

import copy
import json
import re
from collections.abc import Collection
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pressvault.sources.filesystem import (
    create_file,
    entries,
    exists,
    get_hadoop_path,
    open_file,
    qualify_location,
)
from pressvault.store.buckets import BucketLayout, Table

_RUN_FOLDER_PATTERN = re.compile(r"run=\d{10}-[0-9a-f]{32}")
_LAYOUT_VERSION = 3

# Maps folder -> bucket -> size in bytes. A size of 0 marks a bucket that a later run has replaced.
Parts = dict[str, dict[str, int]]


class TableSet:
    """A snapshot of the tables under `root` as of the latest committed run."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("The location of the tables is required.")
        self.spark = spark
        self.root = qualify_location(spark, root)
        self.own_folders: set[str] = set()
        self.refresh()

    def refresh(self) -> None:
        """Reload the table state from the latest commit."""
        commits = [
            name
            for name, _ in entries(f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        self.state = {
            "layout": _LAYOUT_VERSION,
            "run": 0,
            "buckets": 1,
            "tables": {},
            "properties": {},
        }
        if commits:
            with open_file(f"{self.root}/_commits/{max(commits)}") as commit_file:
                self.state = json.loads(commit_file.read())
        if self.state.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.root} was written in another layout; import its versions into a new store."
            )

    def is_new(self) -> bool:
        """Return True if no run has been committed yet."""
        return self.state["run"] == 0

    @property
    def properties(self) -> dict[str, Any]:
        return self.state["properties"]

    @property
    def bucket_count(self) -> int:
        return self.state["buckets"]

    def layout(self, table: Table, bucket_count: int | None = None) -> BucketLayout:
        count = table.buckets or bucket_count or self.bucket_count
        return BucketLayout(self.spark, table, f"{self.root}/{table.name}", count)

    def parts(self, table: Table) -> Parts:
        return self.state["tables"].get(table.name, {})

    def folders(self, table: Table) -> list[str]:
        return [f"{self.root}/{table.name}/{folder}" for folder in self.parts(table)]

    def read(
        self,
        table: Table,
        buckets: Collection[int] | None = None,
        parts: Parts | None = None,
        by_bucket: bool = True,
    ) -> DataFrame:
        """Read a table, optionally restricted to the given `buckets` or `parts`. See `BucketLayout.scan`."""
        buckets_by_folder = {}
        for folder, sizes in (self.parts(table) if parts is None else parts).items():
            live_buckets = {int(bucket) for bucket, size in sizes.items() if size}
            if selected_buckets := (
                live_buckets if buckets is None else live_buckets.intersection(buckets)
            ):
                buckets_by_folder[folder] = (
                    selected_buckets if len(selected_buckets) < len(sizes) else None
                )
        return self.layout(table).scan(buckets_by_folder, by_bucket)

    def begin(self) -> "Run":
        self.refresh()
        return Run(self)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted runs. They are safe to delete once no job is running."""
        tables = [name for name, entry in entries(self.root) if not entry.is_file]
        return sorted(
            f"{self.root}/{table}/{folder}"
            for table in tables
            for folder, _ in entries(f"{self.root}/{table}")
            if _RUN_FOLDER_PATTERN.fullmatch(folder)
            and folder not in self.state["tables"].get(table, {})
        )

    def remove_own(self, folders: Collection[str]) -> None:
        """Delete the given folders if this instance wrote them. Folders from earlier jobs are skipped."""
        for folder in self.own_folders.intersection(folders):
            filesystem, path = get_hadoop_path(self.spark, folder)
            filesystem.delete(path, True)


class Run:
    """A transaction on `tables`, invisible until `commit`. Different tables may be written from different threads.

    A run that changes `bucket_count` must replace every table that inherits that count. A run that touches only a few
    buckets can list them in `reach`, so that its writes launch no tasks for the other buckets.
    """

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.number = tables.state["run"] + 1
        self.bucket_count = tables.bucket_count
        self.properties: dict[str, Any] = copy.deepcopy(tables.properties)
        self.reach: Collection[int] | None = None
        self._parts: dict[str, Parts] = copy.deepcopy(tables.state["tables"])

    def layout(self, table: Table) -> BucketLayout:
        return self.tables.layout(table, self.bucket_count)

    def parts(self, table: Table) -> Parts:
        return self._parts.setdefault(table.name, {})

    def added(self, table: Table) -> DataFrame:
        """Return the rows that this run has written to a table."""
        return self.layout(table).scan(
            dict.fromkeys(self.parts(table).keys() - self.tables.parts(table))
        )

    def append(self, table: Table, rows: DataFrame, in_place: bool = False) -> None:
        """Append rows to a table, repartitioning them by bucket unless `in_place` is set."""
        layout = self.layout(table)
        rows = table.typed(rows)
        folder = f"run={self.number:010d}-{uuid4().hex}"
        location = f"{layout.location}/{folder}"
        self.tables.own_folders.add(location)
        partitioned_df = (
            rows if in_place or layout.count == 1 else layout.arranged(rows)
        )
        sizes = layout.write(layout.gathered(partitioned_df, self.reach), folder)
        if not sizes:
            self.tables.remove_own([location])
            return
        self.parts(table)[folder] = {
            str(bucket): size for bucket, size in sizes.items()
        }
        if table.summarize:
            table.summarize(layout.scan({folder: None}, by_bucket=False), location)

    def clear(self, table: Table, buckets: Collection[int] | None = None) -> None:
        """Logically delete all of a table's rows, or only those in the given `buckets`."""
        parts = self.parts(table)
        for folder, sizes in list(parts.items()):
            sizes.update(
                dict.fromkeys(
                    sizes if buckets is None else sizes.keys() & map(str, buckets), 0
                )
            )
            if not any(sizes.values()):
                del parts[folder]

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        buckets: Collection[int] | None = None,
        in_place: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given `buckets`, with `rows`."""
        self.clear(table, buckets)
        self.append(table, rows, in_place)

    def commit(self) -> None:
        location = f"{self.tables.root}/_commits/{self.number:010d}.json"
        if exists(location):
            raise RuntimeError(
                f"Another job finished run {self.number} of {self.tables.root} first; run this again."
            )
        state = {
            "run": self.number,
            "buckets": self.bucket_count,
            "tables": self._parts,
            "properties": self.properties,
        }
        with create_file(location) as file:
            file.write(
                json.dumps(state | {"layout": _LAYOUT_VERSION}, sort_keys=True).encode()
            )
        self.tables.refresh()
