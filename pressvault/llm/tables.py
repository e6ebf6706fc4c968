"""Shared helpers for the corpus operators: row keys, temporary tables and a skew-aware lookup join."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pressvault.operators.skew import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    ensure_parallelism,
)
from pressvault.scratch import Materializer, materialize, temporary_tables
from pressvault.session import parallelism, settings

KEY = ["owner", "tag"]
KEY_SCHEMA = "owner long, tag int"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BROADCAST_BYTES = 4 << 20

# Only keys with more than this fraction of the rows are salted, which bounds the number of salted keys.
_MIN_HOT_KEY_FRACTION = 1e-6


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def row_key_columns() -> list[Column]:
    """Return the `KEY` columns, which are never null and distinguish documents with duplicate or null IDs."""
    id_or_hash = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return [id_or_hash.alias("owner"), F.hash("text", isnull("doc_id")).alias("tag")]


def pack_row_struct(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_row_struct(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo `pack_row_struct`. Each new column replaces an existing one of the same name or is appended."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files, which would leave most cores idle. Other inputs are unchanged."""
    return (
        ensure_parallelism(df)
        if 0 < len(df.inputFiles()) < parallelism(df.sparkSession)
        else df
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted as soon as their job ends, not at garbage collection."""
    return settings(spark, _SHUFFLE_CLEANUP_CONF)


def _with_shuffle_cleanup(materializer: Materializer) -> Materializer:
    def wrapper(df: DataFrame) -> DataFrame:
        with eager_shuffle_cleanup(df.sparkSession):
            return materializer(df)

    return wrapper


# Materializes a table that must outlive the call because the returned DataFrame reads from it.
materialize_with_cleanup = _with_shuffle_cleanup(materialize)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `materialize_with_cleanup` whose tables are deleted when the context exits."""
    with temporary_tables(spark) as materializer:
        yield _with_shuffle_cleanup(materializer)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialized lookup table, salting hot keys to handle skew.

    `lookup_df` must have one row per key, with `n_rows` holding that key's row count in `df`. A small lookup table is
    broadcast. Otherwise, the rows of each hot key are hashed by `salt_columns` into a number of salts proportional to
    the key's row count. Wrap nullable join keys in a struct.
    """
    spark = df.sparkSession
    right_df = lookup_df.drop("n_rows")
    num_keys, total_rows, max_key_rows = lookup_df.selectExpr(
        "count(*)", "nvl(sum(n_rows), 0)", "nvl(max(n_rows), 0)"
    ).first()
    if num_keys <= get_broadcast_threshold(spark):
        estimated_bytes = right_df.selectExpr(
            "nvl(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        if estimated_bytes <= _BROADCAST_BYTES:
            return df.join(broadcast(right_df), list(join_keys), how)

    rows_per_salt = max(
        get_hot_key_threshold(spark), total_rows * _MIN_HOT_KEY_FRACTION
    )
    if max_key_rows <= rows_per_salt:
        return df.join(right_df, list(join_keys), how)

    hot_keys = lookup_df.where(col("n_rows") > rows_per_salt).groupBy(
        xxhash64(*join_keys).alias("hot_key")
    )
    hot_keys = broadcast(
        hot_keys.agg(ceil(F.max("n_rows") / rows_per_salt).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("hot_key", xxhash64(*join_keys)).join(
            hot_keys, "hot_key", "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("salt"))

    salted_df = add_salt(df, pmod(xxhash64(*salt_columns), num_salts))
    replicated_df = add_salt(right_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
