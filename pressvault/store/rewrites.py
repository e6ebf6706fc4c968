"""Spark jobs that modify a table by rewriting only the affected buckets (copy-on-write)."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from pressvault.operators.addresses import filter_by_keys
from pressvault.scratch import Materializer
from pressvault.session import run_concurrently, settings
from pressvault.store.buckets import BucketLayout, Table
from pressvault.store.table_set import Run

# By default Spark skips the bucketed scan when no join needs it, which would leave small files uncompacted.
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


def _anti_join_keys(
    layout: BucketLayout, rows: DataFrame, keys: DataFrame
) -> DataFrame:
    """Drop the rows that match `keys`. Bucketed tables use a per-bucket hash join, so `rows` is not shuffled."""
    keys = keys.select(*layout.table.key).distinct()
    if layout.table.bucketed:
        keys = layout.arranged(keys).hint("shuffle_hash")
    return rows.join(keys, list(layout.table.key), "left_anti")


def upsert(
    run: Run,
    table: Table,
    rows: DataFrame,
    keys: DataFrame | None = None,
    buckets: Collection[int] | None = None,
    in_place: bool = False,
) -> None:
    """Replace all existing rows that match `keys` with `rows`. `keys` defaults to the keys of `rows`.

    Passing the keys' `buckets` saves a Spark job. Only the new rows are shuffled, and `in_place` skips that shuffle.
    """
    layout = run.layout(table)
    keys = rows if keys is None else keys
    rows = table.typed(rows)
    if not run.parts(table):
        run.append(table, rows, in_place)
    elif buckets := layout.buckets_of(keys) if buckets is None else buckets:
        retained_df = _anti_join_keys(layout, run.tables.read(table, buckets), keys)
        new_df = (
            layout.arranged(rows)
            if table.bucketed and layout.count > 1 and not in_place
            else rows
        )
        run.replace(
            table,
            layout.gathered(retained_df.unionByName(new_df), buckets),
            buckets,
            in_place=table.bucketed,
        )


def delete(
    run: Run,
    table: Table,
    keys: DataFrame,
    buckets: Collection[int],
    keep: Materializer,
) -> int:
    """Delete the rows that match `keys` and return the number deleted.

    The keys must be distinct and belong to `buckets`. Buckets with no matching rows are not rewritten.
    """
    layout = run.layout(table)
    key_columns = list(table.key)
    if not run.parts(table):
        return 0
    matched_df = (
        run.tables.read(table, buckets)
        .groupBy(*key_columns)
        .count()
        .join(keys, key_columns, "left_semi")
    )
    by_bucket = (
        layout.gathered(matched_df, buckets)
        .select(layout.bucket, "count")
        .groupBy("bucket")
    )
    counts = dict(by_bucket.sum("count").collect())
    if counts:
        rows = run.tables.read(table, counts)
        matched_keys = matched_df.select(*key_columns)
        retained_df = (
            _anti_join_keys(layout, rows, keys)
            if table.bucketed
            else filter_by_keys(rows, matched_keys, key_columns, keep, "left_anti")
        )
        run.replace(table, layout.gathered(retained_df, counts), counts, in_place=True)
    return sum(counts.values())


def rewrite_tables(
    run: Run, contents: Mapping[Table, DataFrame], verified: bool = False
) -> None:
    """Overwrite each table with new contents, using as few files as its bucketing allows.

    If `verified` is set, read each table back and raise if its row count or checksum differs from the input's.
    """

    def compute_checksum(rows: DataFrame) -> tuple:
        return rows.selectExpr(
            "count(*)", "sum(CAST(xxhash64(*) AS decimal(20)))"
        ).first()

    def rewrite_table(table: Table, rows: DataFrame) -> None:
        run.replace(table, run.layout(table).arranged(rows), in_place=True)
        if verified and compute_checksum(run.added(table)) != compute_checksum(
            table.typed(rows)
        ):
            raise RuntimeError(
                f"The rewritten table {table.name} differs from the old one."
            )

    with settings(run.tables.spark, _FORCE_BUCKETED_SCAN_CONF):
        run_concurrently(
            run.tables.spark,
            *(partial(rewrite_table, *item) for item in contents.items()),
        )


def merge_folders(run: Run, table: Table, folders: Collection[str]) -> None:
    """Compact the live rows of the given table folders into a single folder."""
    parts = {folder: run.parts(table).pop(folder) for folder in folders}
    run.append(
        table,
        run.layout(table).arranged(
            run.tables.read(table, parts=parts, by_bucket=False)
        ),
        in_place=True,
    )
