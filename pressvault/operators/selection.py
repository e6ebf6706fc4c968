"""Filter a large table by a set of keys in the scan stage, before any sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from pressvault.operators.frames import aggregate
from pressvault.operators.skew import get_broadcast_threshold, is_large

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 22
_MAX_PUSHDOWN_KEYS = 200


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return all rows matching `keys`, plus some false positives. `left_anti` returns the exact complement.

    Each key sets three bits in one word of a broadcast Bloom filter. Key column types must match on both sides.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index_sql = f"pmod({hash_sql}, {_BLOOM_FILTER_WORDS})"
    bitmask_sql = "({})".format(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (40, 48, 56)
        )
    )
    bloom_filter = aggregate(
        keys.groupBy(expr(word_index_sql).alias("filter_word")),
        filter_bits=f"bit_or({bitmask_sql})",
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index_sql} = filter_word AND {bitmask_sql} & ~filter_bits = 0"),
        how,
    )


def try_pushdown_keys(df: DataFrame, keys: DataFrame) -> DataFrame | None:
    """Push `keys` down as an IN filter if `df` is large and they are a few values of one string column, else return None."""
    if is_large(df) and [dtype for _, dtype in keys.dtypes] == ["string"]:
        limit = min(_MAX_PUSHDOWN_KEYS, get_broadcast_threshold(df.sparkSession))
        if len(key_rows := keys.take(limit + 1)) <= limit:
            return df.where(col(keys.columns[0]).isin(*(key for (key,) in key_rows)))
    return None


def semi_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows matching `keys`, with no false positives."""
    keys = keys.select(*on).distinct()
    return try_pushdown_keys(df, keys) or (
        apply_bloom_filter(df, keys, on) if is_large(df) else df
    ).join(keys, list(on), "left_semi")
