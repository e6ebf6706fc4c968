"""Hash-partitioned Parquet tables, which let a job read and write only the buckets that contain its keys.

Tables with few rows per key use Spark bucketing, so those with the same bucket count join without a shuffle. Skewed
tables, where one key may hold a third of all rows, are partitioned into directories by the same hash instead, so any
number of tasks can share a bucket.

    <folder>/part-*_00003.c000.snappy.parquet     bucket 3 of a bucketed table
    <folder>/bucket=3/part-*.parquet              bucket 3 of a partitioned table
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from pressvault.operators.skew import input_bytes
from pressvault.schemas import Columns, to_ddl
from pressvault.session import parallelism, settings
from pressvault.sources.filesystem import entries
from pressvault.sources.tables import create_literal_df

# One task sorts all term entries of a bucket, which take about 32 times their pages' on-disk size in memory.
_SORT_MEMORY_BYTES = 256 << 20
_INDEX_EXPANSION_FACTOR = 32
# Rows that compress better than this, such as duplicates, are no cheaper to process.
_TYPICAL_COMPRESSION_RATIO = 8

# Target bytes per bucket, summed across the tables.
BUCKET_BYTES_SETTING = "spark.pressvault.bucketBytes"
_INDEXABLE_BUCKET_BYTES = _SORT_MEMORY_BYTES // _INDEX_EXPANSION_FACTOR
_UNINDEXED_BUCKET_BYTES = 128 << 20
_MAX_BUCKETS = 1 << 16
_SPARSE_FRACTION = 1 / 3
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Matches the bucket ID in the names of Spark's bucket files.
BUCKET_FILE_NAME_PATTERN = r"_([0-9]+)[.]c[0-9]+"
_BUCKET_PATH_PATTERN = re.compile(
    rf"(?:bucket=([0-9]+)/part-|part-[^/]*{BUCKET_FILE_NAME_PATTERN})[^/]*"
)


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, upsert key and physical layout.

    Rows are assigned to buckets by the hash of `hashed_by`, which must be a column name if the table is `bucketed`.
    `buckets` overrides the bucket count shared by the table set. If given, `sorted_by` sets the sort order of the
    files and `file_rows` splits them into consecutive ranges of that many rows. `summarize` is a callback that
    receives the DataFrame and output folder of each write.
    """

    name: str
    columns: Columns = field(compare=False)
    key: tuple[str, ...] = ("url",)
    hashed_by: str = "url"
    bucketed: bool = False
    buckets: int | None = None
    sorted_by: tuple[str, ...] = ()
    file_rows: int = 0
    summarize: Callable[[DataFrame, str], None] | None = field(
        default=None, compare=False
    )

    def typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


def estimate_storage_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size for bucket sizing: its input size, adjusted upward if it is highly compressed."""
    length_aggs = [
        F.sum(octet_length(f"`{name}`"))
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    return max(
        input_bytes(df),
        sum(filter(None, df.select(*length_aggs).first()))
        // _TYPICAL_COMPRESSION_RATIO,
    )


def buckets_for(spark: SparkSession, byte_count: int, indexable: bool = True) -> int:
    """Return the power-of-two bucket count for `byte_count`. If `indexable`, leave headroom for term entries."""
    default_bucket_bytes = (
        _INDEXABLE_BUCKET_BYTES if indexable else _UNINDEXED_BUCKET_BYTES
    )
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(default_bucket_bytes)))
    return min(1 << (byte_count // bucket_bytes).bit_length(), _MAX_BUCKETS)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"pressvault_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketLayout:
    """The physical layout of a table with `count` buckets, stored in folders under `location`."""

    spark: SparkSession
    table: Table
    location: str
    count: int

    @property
    def bucket(self) -> Column:
        return expr(
            f"pmod(hash({self.table.hashed_by}), {self.count})"
            if self.count > 1
            else "0"
        ).alias("bucket")

    def buckets_of(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys hash to. Only distinct bucket IDs are collected to the driver."""
        return (
            {bucket for (bucket,) in keys_df.select(self.bucket).distinct().collect()}
            if self.count > 1
            else {0}
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket. For non-bucketed tables, a rebalance hint lets Spark split skewed partitions."""
        if self.table.bucketed:
            return df.repartition(self.count, self.table.hashed_by)
        return (
            df.select("*", self.bucket)
            .hint("rebalance", self.count, "bucket")
            .drop("bucket")
        )

    def gathered(self, df: DataFrame, buckets: Collection[int] | None) -> DataFrame:
        """Coalesce a bucketed DataFrame that uses only a few buckets, avoiding empty tasks without a shuffle."""
        is_sparse = (
            self.table.bucketed
            and buckets is not None
            and len(buckets) < _SPARSE_FRACTION * self.count
        )
        return (
            df.coalesce(max(len(buckets), parallelism(self.spark))) if is_sparse else df
        )

    def write(self, df: DataFrame, folder: str) -> dict[int, int]:
        """Write a DataFrame to a new folder without repartitioning, and return the bytes written per bucket."""
        table = self.table
        path = f"{self.location}/{folder}"
        if table.bucketed:
            writer = df.write.bucketBy(self.count, table.hashed_by).sortBy(
                *table.sorted_by or table.key
            )
            with _temp_catalog_table(self.spark) as name:
                writer.saveAsTable(
                    name, "parquet", path=path, maxRecordsPerFile=table.file_rows
                )
        else:
            sorted_df = df.select("*", self.bucket).sortWithinPartitions(
                "bucket", *table.sorted_by
            )
            sorted_df.write.option("maxRecordsPerFile", table.file_rows).parquet(
                path, partitionBy="bucket"
            )
        bucket_sizes = Counter()
        for name, entry in entries(path, recursive=True):
            if match := _BUCKET_PATH_PATTERN.fullmatch(name):
                bucket_sizes[int(match[1] or match[2])] += entry.size
        return bucket_sizes

    def scan(
        self,
        buckets_by_folder: Mapping[str, Collection[int] | None],
        by_bucket: bool = True,
    ) -> DataFrame:
        """Read the given buckets of each folder, where None selects all buckets. No other files are opened.

        With `by_bucket`, Spark may use a bucketed scan, with one task per bucket, if that avoids a shuffle.
        """
        if not buckets_by_folder:
            return create_literal_df(self.spark, self.table.columns)
        path_glob = f"{self.location}/{{{','.join(self._pattern(*item) for item in buckets_by_folder.items())}}}"
        if not any(buckets_by_folder.values()):
            return self._read(path_glob, by_bucket)
        # Cap the listing parallelism. By default, Spark launches one task per file that the glob matches.
        with settings(
            self.spark, {_LISTING_PARALLELISM_SETTING: str(parallelism(self.spark))}
        ):
            return self._read(path_glob, by_bucket)

    def _read(self, path_glob: str, by_bucket: bool) -> DataFrame:
        table = self.table
        if not (table.bucketed and by_bucket):
            return self.spark.read.schema(to_ddl(table.columns)).parquet(
                path_glob, recursiveFileLookup=True
            )
        escaped_glob = re.sub(r"['\\]", r"\\\g<0>", path_glob)
        with _temp_catalog_table(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(table.columns)}) USING parquet"
                f" CLUSTERED BY ({table.hashed_by}) INTO {self.count} BUCKETS LOCATION '{escaped_glob}'"
            )
            return self.spark.table(name)

    def _pattern(self, folder: str, buckets: Collection[int] | None) -> str:
        if buckets is None:
            return folder
        if self.table.bucketed:
            return f"{folder}/part-*_{{{','.join(f'{bucket:05d}' for bucket in sorted(buckets))}}}.*"
        return f"{folder}/bucket={{{','.join(map(str, sorted(buckets)))}}}"
