"""Approximate statistics from fixed-size sketches that can be merged across partitions and crawls."""

from pyspark.sql import DataFrame

from pressvault.functions.fields import media_type, site
from pressvault.operators.frames import aggregate
from pressvault.schemas import ARRIVAL_COLUMNS

# 2^15 registers take at most 32 kB and have a standard error of 0.6%.
_HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def build_url_sketches(captures: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and a HyperLogLog `sketch` of the URLs for each host and crawl."""
    by_host = captures.where("url IS NOT NULL").groupBy(
        site("url").alias("host"), "batch_id"
    )
    return aggregate(
        by_host,
        row_count="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(url), {_HLL_BITS})",
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate each host's per-crawl and cumulative distinct URL counts from the output of `build_url_sketches`."""
    return sketches.selectExpr(
        "host",
        "batch_id",
        "row_count",
        "hll_sketch_estimate(sketch) AS urls_in_crawl",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY host ORDER BY batch_id)) AS urls_so_far",
    )


def estimate_size_quantiles(captures: DataFrame) -> DataFrame:
    """Summarize distinct captures' sizes per media type: exact count, min and max, and approximate p50, p90 and p99."""
    sizes = (
        captures.where("size_bytes IS NOT NULL")
        .select(*ARRIVAL_COLUMNS, "content_type", "size_bytes")
        .distinct()
    )
    return aggregate(
        sizes.groupBy(media_type("content_type").alias("media_type")),
        capture_count="count(*)",
        min_bytes="min(size_bytes)",
        p=f"percentile_approx(size_bytes, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        max_bytes="max(size_bytes)",
    ).selectExpr(
        "media_type",
        "capture_count",
        "min_bytes",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
        "max_bytes",
    )
