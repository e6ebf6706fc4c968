"""Late materialisation: filter a Parquet table on its narrow columns, then fetch only the matching rows in full.

A row address is a file path and a row index within that file. Selected addresses are packed into per-file bitmaps.
The second scan reads only files that have a bitmap, and drops unselected rows before any sort or shuffle.
"""

from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.skew import is_large
from pressvault.scratch import Materializer, materialize

# Number of rows covered by one Spark bitmap.
_BITMAP_ROWS = 32_768
_BROADCAST_BYTES = 32 << 20
_BROADCAST_ROW_OVERHEAD = 64

_BITMAP_INDEX_SQL = f"row_address.row_index DIV {_BITMAP_ROWS}"
_BIT_OFFSET_SQL = f"row_address.row_index % {_BITMAP_ROWS}"


def supports_row_addresses(df: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with only filters and projections on top."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def with_row_address(df: DataFrame) -> DataFrame:
    """Add a `row_address` column. The DataFrame must support row addresses."""
    return df.selectExpr(
        "*", "struct(_metadata.file_path, _metadata.row_index) AS row_address"
    )


def select_by_address(
    table: DataFrame,
    addresses: DataFrame,
    materializer: Materializer = materialize,
    otherwise: DataFrame | None = None,
) -> DataFrame:
    """Return exactly the rows at the given `row_address` values, without shuffling the table.

    The bitmaps use at most one bit per table row. If they are too large for a single broadcast, return `otherwise`.
    If no fallback is given, process the files in batches, materialising each batch before starting the next.
    """
    bits = addresses.selectExpr(
        "row_address.file_path AS bitmap_file",
        f"{_BITMAP_INDEX_SQL} AS bitmap_no",
        f"{_BIT_OFFSET_SQL} AS bit",
    )
    trimmed_bitmap_sql = (
        "substring(bitmap_construct_agg(bit), 1, int(max(bit) DIV 8 + 1))"
    )
    bitmaps = materializer(
        aggregate(bits.groupBy("bitmap_file", "bitmap_no"), bitmap=trimmed_bitmap_sql)
    )
    size_sql = (
        f"sum(length(bitmap) + octet_length(bitmap_file) + {_BROADCAST_ROW_OVERHEAD})"
    )
    # Safe to collect: there is at most one row per file, and the driver already holds the file listing.
    files = sorted(
        aggregate(
            bitmaps.groupBy("bitmap_file"), hash="xxhash64(bitmap_file)", size=size_sql
        ).collect()
    )
    cumulative_sizes = zip(files, accumulate(file.size for file in files))
    batches = [
        [file for file, _ in batch]
        for _, batch in groupby(
            cumulative_sizes, lambda pair: pair[1] // _BROADCAST_BYTES
        )
    ]
    if len(batches) <= 1:
        return _filter_by_bitmaps(table, bitmaps, files) if files else table.limit(0)
    return (
        union_all(
            [
                materializer(_filter_by_bitmaps(table, bitmaps, batch))
                for batch in batches
            ]
        )
        if otherwise is None
        else otherwise
    )


def _filter_by_bitmaps(
    table: DataFrame, bitmaps: DataFrame, files: Sequence[Row]
) -> DataFrame:
    pruned_df = table.where(
        f"xxhash64(_metadata.file_path) IN ({', '.join(f'{file.hash}L' for file in files)})"
    )
    batch_bitmaps = bitmaps.where(
        col("bitmap_file").between(files[0].bitmap_file, files[-1].bitmap_file)
    )
    byte_sql = f"int(conv(hex(substring(bitmap, int({_BIT_OFFSET_SQL} DIV 8 + 1), 1)), 16, 10))"
    join_condition = f"row_address.file_path = bitmap_file AND {_BITMAP_INDEX_SQL} = bitmap_no AND getbit({byte_sql}, {_BIT_OFFSET_SQL} % 8) = 1"
    return (
        with_row_address(pruned_df)
        .join(broadcast(batch_bitmaps), expr(join_condition), "left_semi")
        .drop("row_address")
    )


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    materializer: Materializer,
    how: str = "left_semi",
) -> DataFrame:
    """Run a semi or anti join. For a large Parquet table, shuffle only the join keys and row addresses."""
    if is_large(df) and supports_row_addresses(df):
        return select_by_address(
            df, with_row_address(df).join(keys, list(on), how), materializer
        )
    return df.join(keys, list(on), how)
