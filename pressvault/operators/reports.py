"""Reports on crawls, scraper coverage and storage. Each report reduces its data before shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode, expr

from pressvault.functions import http
from pressvault.functions.fields import (
    first_breadcrumb,
    host,
    media_type,
    null_to_empty,
    site,
)
from pressvault.functions.times import format_utc_month
from pressvault.operators.frames import aggregate
from pressvault.operators.ranking import top_n_per_group
from pressvault.operators.responses import RECORD_KEY
from pressvault.sources.tables import collect_crawl_ids, create_literal_df


def summarize_fetches(responses: DataFrame) -> DataFrame:
    """Summarize each crawl's deduplicated responses by host, HTTP status and media type."""
    dimensions = {
        "host": site("url"),
        "http_status": http.parse_status_code("header"),
        "media_type": media_type("content_type"),
    }
    fetches = responses.withColumns(dimensions).select(
        *RECORD_KEY, "batch_id", *dimensions, "url", "size_bytes", "capture_ts"
    )
    return aggregate(
        fetches.distinct().groupBy("batch_id", *dimensions),
        capture_count="count(*)",
        url_count="count(DISTINCT url)",
        total_bytes="sum(size_bytes)",
        first_ts="min(capture_ts)",
        last_ts="max(capture_ts)",
    )


def field_coverage(articles: DataFrame) -> DataFrame:
    """Count the pages with each field populated per host, and the share that have a headline, date and body."""
    return aggregate(
        articles.groupBy(host("url").alias("host")),
        page_count="count(*)",
        with_category="count_if(category != '')",
        with_headline="count_if(headline != '')",
        with_author="count_if(author != '')",
        with_article="count_if(article_body != '')",
        with_date="count(date_published)",
        with_postings="count(postings)",
        complete_share="count_if(headline != '' AND article_body != '' AND date_published IS NOT NULL) / count(*)",
    )


def change_rates(decisions: DataFrame) -> DataFrame:
    """Count new, changed and unchanged captures per crawl and host, along with the bytes stored and skipped."""
    return aggregate(
        decisions.groupBy("batch_id", site("url").alias("host")),
        capture_count="count(*)",
        new_urls="count_if(reason = 'first')",
        changed="count_if(accepted AND reason != 'first')",
        unchanged="count_if(NOT accepted)",
        bytes_stored="sum(if(accepted, size_bytes, 0))",
        bytes_skipped="sum(if(accepted, 0, size_bytes))",
    ).withColumn("change_rate", expr("try_divide(changed, changed + unchanged)"))


def most_discussed(captures: DataFrame, limit: int = 20) -> DataFrame:
    """Return each crawl's top articles by comment count growth since the last crawl that captured them."""
    valid_captures = captures.dropna(
        subset=["url", "capture_ts", "article_body", "postings"]
    )
    latest_per_crawl = aggregate(
        valid_captures.groupBy("url", "batch_id"),
        last="max_by(struct(headline, postings), struct(capture_ts, source_file, record_index))",
    )
    # Window partitions stay small, with one row per crawl.
    gain_sql = "bigint(last.postings) - lag(last.postings) OVER (PARTITION BY url ORDER BY batch_id) AS gain"
    gains = latest_per_crawl.selectExpr("batch_id", "url", "last.*", gain_sql).where(
        "gain > 0"
    )
    ranked = top_n_per_group(gains, "batch_id", [desc("gain"), "url"], limit)
    return ranked.select("batch_id", "place", "url", "headline", "postings", "gain")


def crawl_churn(captures: DataFrame, stored: DataFrame) -> DataFrame:
    """Count retained, dropped, returning and new URLs per crawl and host, relative to the previous crawl."""
    crawl_ids = collect_crawl_ids(captures)
    schema = {"earlier": "bigint", "batch_id": "bigint", "later": "bigint"}
    rows = zip([None, *crawl_ids], crawl_ids, [*crawl_ids[1:], None])
    adjacent_crawls = create_literal_df(
        captures.sparkSession, schema, (dict(zip(schema, row)) for row in rows)
    )
    url_batches = (
        captures.select("url", "batch_id")
        .union(stored.selectExpr("url", "NULL"))
        .where("url IS NOT NULL")
    )
    pages = aggregate(
        url_batches.groupBy("url"),
        seen="collect_set(batch_id)",
        is_stored="bool_or(batch_id IS NULL)",
    )
    visits = pages.select(
        site("url").alias("host"),
        "seen",
        "is_stored",
        explode("seen").alias("batch_id"),
    )
    states_sql = """stack(2,
        batch_id, CASE
            WHEN array_contains(seen, earlier) THEN 'kept'
            WHEN is_stored OR array_min(seen) < batch_id THEN 'returned'
            ELSE 'new'
        END,
        if(array_contains(seen, later), NULL, later), 'gone'
    ) AS (batch_id, state)"""
    # Safe to broadcast: `collect_crawl_ids` has already checked the number of crawls.
    events = (
        visits.join(broadcast(adjacent_crawls), "batch_id")
        .selectExpr("host", states_sql)
        .where("batch_id IS NOT NULL")
    )
    count_aggs = {
        f"{state}_urls": f"count_if(state = '{state}')"
        for state in ("kept", "gone", "returned", "new")
    }
    return aggregate(events.groupBy("batch_id", "host"), **count_aggs)


def storage_usage(versions: DataFrame) -> DataFrame:
    """Roll up URL, version and byte counts by host and current media type. `*` marks subtotal and total rows."""
    pages = aggregate(
        versions.groupBy("url"),
        content_type="max_by(content_type, version_no)",
        versions="count(*)",
        all_bytes="sum(size_bytes)",
        newest_bytes="max_by(size_bytes, version_no)",
    ).withColumns({"host": site("url"), "media_type": media_type("content_type")})
    metrics = {
        "url_count": "count(*)",
        "version_count": "sum(versions)",
        "total_bytes": "sum(all_bytes)",
        "current_bytes": "sum(newest_bytes)",
        "max_versions": "max(versions)",
    }
    grain_sql = (
        "CASE grouping_id() WHEN 0 THEN 'type' WHEN 1 THEN 'host' ELSE 'all' END"
    )
    report = aggregate(pages.rollup("host", "media_type"), grain=grain_sql, **metrics)
    return report.fillna("*", ["host", "media_type"]).select(
        "grain", "host", "media_type", *metrics
    )


def section_summary(records: DataFrame) -> DataFrame:
    """Summarize article, author and comment counts by host, section and publication month.

    The exact median is computed from a histogram, so a task processes only a group's distinct comment counts rather
    than all of its articles.
    """
    dimensions = {
        "host": site("url"),
        "section": null_to_empty(first_breadcrumb("category")),
        "pub_month": null_to_empty(format_utc_month("date_published")),
    }
    articles = records.where("article_body IS NOT NULL").withColumns(dimensions)
    grouped = articles.groupingSets(
        [[*dimensions, "author"], [*dimensions, "postings"]],
        *dimensions,
        "author",
        "postings",
    )
    counts = aggregate(grouped, n="if(grouping(author) = 1, count(*), 0)")
    histogram = aggregate(
        counts.groupBy(*dimensions, "postings"),
        articles="sum(n)",
        authors="count_if(author != '')",
    )
    sum_prefix = (
        f"sum(nvl2(postings, articles, 0)) OVER (PARTITION BY {', '.join(dimensions)}"
    )
    cumulative = histogram.selectExpr(
        "*", f"{sum_prefix} ORDER BY postings) AS so_far", f"{sum_prefix}) AS counted"
    )
    lower_median_sql = "min(double(postings)) FILTER (WHERE 2 * so_far >= counted)"
    upper_median_sql = "min(double(postings)) FILTER (WHERE 2 * so_far > counted)"
    return aggregate(
        cumulative.groupBy(*dimensions),
        article_count="sum(articles)",
        author_count="sum(authors)",
        total_postings="coalesce(sum(postings * articles), 0)",
        median_postings=f"({lower_median_sql} + {upper_median_sql}) / 2",
    )
