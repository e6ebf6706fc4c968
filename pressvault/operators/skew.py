"""Mitigate data skew when one key, such as a front page URL, accounts for a large share of all rows.

These utilities only affect how work is partitioned, never the results.
"""

import copy
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from pressvault.scratch import Materializer, materialize
from pressvault.session import parallelism

# Keys with more rows than this threshold are split across several tasks.
HOT_KEY_ROWS_SETTING = "spark.pressvault.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum rows per slice and target rows per join salt, as multiples of the hot key threshold.
_SLICE_SHARE = 10
_SALT_SHARE = 0.1

# Track this many of the largest keys per shuffle partition. Any others are too small a share of a task to cause skew.
_HOT_KEYS_PER_PARTITION = 4
_MIN_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 200
_MIN_ROW_BYTES = 32
_TYPICAL_ROW_BYTES = 256

# A query table is broadcast if it is within both the configured row limit and the byte limit.
BROADCAST_ROWS_SETTING = "spark.pressvault.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 2000
_BROADCAST_BYTES = 1 << 20

# Minimum input size that justifies a separate task, and the input size of a fully loaded task.
_MIN_TASK_BYTES = 64 << 10
_FULL_TASK_BYTES = 64 << 20

_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files and tables from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def ensure_size_estimate(rows: DataFrame, materializer: Materializer) -> DataFrame:
    """Materialize `rows` if Spark cannot estimate their `input_bytes`, as with an RDD or a database table."""
    return rows if input_bytes(rows) < _UNKNOWN_BYTES else materializer(rows)


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether the input fits in one task, in which case an extra job to optimize the plan is not worthwhile."""
    return (
        input_bytes(rows) <= get_hot_key_threshold(rows.sparkSession) * _MIN_ROW_BYTES
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra job that prefilters it before a shuffle."""
    return (
        input_bytes(rows)
        > get_hot_key_threshold(rows.sparkSession) * _TYPICAL_ROW_BYTES
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across cores before expensive per-row work, unless the input is already large enough to use them all.

    Spark sizes tasks by bytes, but a megabyte of compressed pages takes seconds to parse.
    """
    num_cores = parallelism(rows.sparkSession)
    size_bytes = input_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _FULL_TASK_BYTES
        else rows
    )


def _key_hash_sql(key: str) -> str:
    return f"xxhash64(string({key}))"


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of the keys too large for one task, and the total number of slices to split them into.

    Keys are identified by hash, so the query plan stays small even with tens of thousands of long URLs.
    """

    key: str
    sizes: Mapping[int, float]
    pieces: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys and estimate their row counts from a sample of the key column."""
        if fits_single_task(rows):
            return cls(key, {}, 1)
        spark = rows.sparkSession
        threshold = get_hot_key_threshold(spark)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        sampled_hashes = (
            rows.where(f"{key} IS NOT NULL")
            .selectExpr(f"{_key_hash_sql(key)} AS hash")
            .sample(fraction, seed=0)
        )
        hot_key_counts = (
            sampled_hashes.groupBy("hash")
            .count()
            .where(f"count > {threshold * fraction}")
            .orderBy(desc("count"))
        )
        max_hot_keys = max(
            _MIN_HOT_KEYS,
            _HOT_KEYS_PER_PARTITION
            * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        sizes = {
            key_hash: count / fraction
            for key_hash, count in hot_key_counts.take(max_hot_keys)
        }
        return cls(
            key,
            sizes,
            max(
                parallelism(spark),
                math.ceil(sum(sizes.values()) / (_SLICE_SHARE * threshold)),
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def is_hot(self) -> Column:
        return self.is_among(self.sizes)

    def is_among(self, hashes: Collection[int]) -> Column:
        return expr(
            f"{_key_hash_sql(self.key)} IN ({', '.join(f'{n}L' for n in hashes)})"
            if hashes
            else "false"
        )

    def slices(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Range-partition the hot keys' rows by key and `order_by`, adding the 1-based partition number as `slice`.

        The result is materialized because range boundaries can change on recomputation.
        """
        partitioned_df = rows.where(self.is_hot).repartitionByRange(
            self.pieces, self.key, *order_by
        )
        return materializer(
            partitioned_df.withColumn("slice", spark_partition_id() + 1)
        )

    def split(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return all rows with a `slice` column, which is null for keys that are not hot."""
        unsliced_df = rows.selectExpr("*", "int(NULL) AS slice")
        return (
            unsliced_df.where(~self.is_hot).unionByName(self.slices(rows, order_by))
            if self
            else unsliced_df
        )


def forward_fill(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    columns: Mapping[str, str],
    own_row: bool = True,
) -> DataFrame:
    """Forward-fill per key. `columns` maps each output column to the source whose last non-null value it receives.

    `rows` must have a `slice` column. Each window covers one slice, seeded with a carry-over row from earlier slices.
    """

    def last_non_null(
        window: WindowSpec, frame_end: int, sources: Mapping[str, str]
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: last(source, ignorenulls=True).over(frame)
            for name, source in sources.items()
        }

    rows = rows.withColumn("is_data", lit(True))
    if hot_keys:
        sources = {source: source for source in columns.values()}
        last_value_aggs = [
            max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
            for name in sources
        ]
        slice_last_values = (
            rows.where("slice IS NOT NULL")
            .groupBy(hot_keys.key, "slice")
            .agg(*last_value_aggs)
        )
        carry_over_df = slice_last_values.withColumns(
            last_non_null(
                Window.partitionBy(hot_keys.key).orderBy("slice"), -1, sources
            )
        )
        rows = rows.unionByName(
            carry_over_df.withColumn("is_data", lit(False)), allowMissingColumns=True
        )
    slice_window = Window.partitionBy(hot_keys.key, "slice").orderBy(
        "is_data", *order_by
    )
    return (
        rows.withColumns(last_non_null(slice_window, 0 if own_row else -1, columns))
        .where("is_data")
        .drop("is_data")
    )


def _salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_columns: Sequence[str],
    num_salts: Column,
) -> DataFrame:
    salted_df = large_df.withColumn("salt", pmod(F.hash(*salt_columns), num_salts))
    replicated_df = other_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key.

    Hot keys are salted by hashing `salt_columns`, with the number of salts proportional to each key's row count.
    """
    if not hot_keys:
        return rows.join(lookup_df, hot_keys.key, how)
    rows_per_salt = _SALT_SHARE * get_hot_key_threshold(rows.sparkSession)
    salt_exponents = {
        key: math.ceil(math.log2(min(size / rows_per_salt, 4 * hot_keys.pieces)))
        for key, size in hot_keys.sizes.items()
    }
    num_salts = lit(1)
    for exponent in set(salt_exponents.values()):
        num_salts = when(
            hot_keys.is_among(
                [key for key in salt_exponents if salt_exponents[key] == exponent]
            ),
            2**exponent,
        ).otherwise(num_salts)
    return _salted_join(rows, lookup_df, [hot_keys.key], how, salt_columns, num_salts)


class QueryTable:
    """A table of queries to join against a much larger table.

    If it is small, its rows are collected into `listed` for use as pushdown filters, and joins broadcast it.
    Otherwise `listed` is None and salted shuffle joins are used.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        threshold = get_broadcast_threshold(spark)
        first_rows = rows.limit(threshold + 1).toArrow()
        is_small = (
            first_rows.num_rows <= threshold and first_rows.nbytes <= _BROADCAST_BYTES
        )
        self.listed: list[dict[str, Any]] | None = (
            first_rows.to_pylist() if is_small else None
        )
        self.rows = (
            spark.createDataFrame(first_rows, rows.schema)
            if is_small
            else materialize(rows)
        )

    def where(self, condition: str) -> Self:
        """Return a copy filtered by a SQL condition."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        if self.listed is not None:
            filtered.listed = [
                row.asDict(recursive=True) for row in filtered.rows.collect()
            ]
        return filtered

    def join(
        self,
        large_df: DataFrame,
        derived_df: DataFrame,
        on: Sequence[str],
        salt_column: str,
    ) -> DataFrame:
        """Inner-join a large DataFrame to one derived from `self.rows`."""
        if self.listed is not None:
            return large_df.join(broadcast(derived_df), list(on))
        num_salts = math.ceil(math.sqrt(parallelism(large_df.sparkSession)))
        return _salted_join(
            large_df, derived_df, on, "inner", [salt_column], lit(num_salts)
        )
