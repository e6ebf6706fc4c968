"""Row numbering and top-N selection for groups that may each be as large as the whole archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressvault.operators.frames import aggregate
from pressvault.scratch import Materializer, materialize

# Up to this many rows per group, Spark applies the window group limit to each partition before the shuffle.
MAX_TOP_ROWS = 1000


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`."""
    if n > MAX_TOP_ROWS:
        return with_row_numbers(df, group_col, order_by).where(f"place <= {n:d}")
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n:d}")


def with_row_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, without moving a whole group into a single task.

    Rows are range-partitioned and numbered per partition, then offset by the group's row count in earlier partitions.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    numbered = materializer(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_sizes = aggregate(
        numbered.groupBy(group_col, "range_no"),
        size="count(*)",
        first_serial="min(serial)",
    )
    preceding_rows_sql = (
        f"sum(size) OVER (PARTITION BY {group_col} ORDER BY range_no) - size"
    )
    offsets = partition_sizes.selectExpr(
        group_col, "range_no", f"{preceding_rows_sql} - first_serial + 1 AS shift"
    )
    return numbered.join(offsets, [group_col, "range_no"]).selectExpr(
        *df.columns, "serial + shift AS place"
    )
