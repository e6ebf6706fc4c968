"""Helpers for reading input tables and small configuration tables."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pressvault.schemas import INPUT_TABLES, Columns, to_ddl

MAX_SETTING_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small DataFrame with nulls for missing fields. It is a local relation, so it needs no Spark job."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_settings(settings_df: DataFrame, description: str) -> list[Row]:
    """Collect a configuration table to the driver, raising ValueError if it exceeds `MAX_SETTING_ROWS`."""
    rows = settings_df.take(MAX_SETTING_ROWS + 1)
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(f"There are more than {MAX_SETTING_ROWS} {description}.")
    return rows


def read_word_lists(word_lists_df: DataFrame, *list_names: str) -> list[frozenset[str]]:
    """Return the lowercased words of each named list."""
    rows = collect_settings(word_lists_df, "listed words")
    return [
        frozenset(row.word.lower() for row in rows if row.list_name == name)
        for name in list_names
    ]


def collect_crawl_ids(df: DataFrame) -> list[int]:
    """Return the distinct crawl IDs (`batch_id`) in a DataFrame, oldest first."""
    return sorted(
        row.batch_id
        for row in collect_settings(df.select("batch_id").distinct(), "crawls")
    )
