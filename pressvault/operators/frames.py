"""Shared DataFrame helpers for aggregations and unions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.group import GroupedData


def aggregate(groups: GroupedData, **aggregates: str) -> DataFrame:
    """Aggregate using SQL expressions, each aliased to its keyword name."""
    return groups.agg(
        *(expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )
