"""Queries that extract fields and text from pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from pressvault.functions import markup
from pressvault.functions.fields import parse_comment_count, media_type
from pressvault.functions.selectors import ExtractionRule
from pressvault.functions.times import austrian_time, numeric_date
from pressvault.operators.documents import with_document_text
from pressvault.operators.index import with_body_text
from pressvault.operators.reports import field_coverage
from pressvault.operators.scraping import (
    NewspaperLayouts,
    extract_fields,
    rescrape,
    scrape_pages,
)
from pressvault.operators.site_rules import SiteRules
from pressvault.operators.skew import ensure_parallelism
from pressvault.operators.versions import get_latest_versions
from pressvault.queries.inputs import read_current_records
from pressvault.schemas import ARTICLE_FIELDS
from pressvault.scratch import new_folder, write_table
from pressvault.sources.tables import read_table

_DAILY = NewspaperLayouts().daily
_GAZETTE = NewspaperLayouts().gazette


def _read_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "news_pages"))


def _extract_news_fields(
    spark: SparkSession, data_dir: str, **rules: ExtractionRule
) -> DataFrame:
    return extract_fields(_read_news_pages(spark, data_dir), rules).select(
        "fetch_id", *rules
    )


def scrape_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed article fields from newspaper pages, choosing the layout by host."""
    return scrape_pages(_read_news_pages(spark, data_dir)).select(
        "fetch_id", "url", "profile", *ARTICLE_FIELDS, "postings"
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article field coverage per host to identify layouts that the extraction rules miss."""
    return field_coverage(scrape_articles(spark, data_dir))


def extract_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headline, article, first navigation link and footer text from raw web pages."""
    selectors = {
        "headline": "article h1",
        "article_text": "article",
        "first_link": "nav a",
        "footer_text": "footer",
    }
    rules = {name: ExtractionRule(selector) for name, selector in selectors.items()}
    return extract_fields(
        ensure_parallelism(read_table(spark, data_dir, "pages")), rules
    ).select("page_id", *rules)


def extract_own_text_and_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the direct text of each page's headline and byline, its machine-readable date and its canonical URL."""
    return _extract_news_fields(
        spark,
        data_dir,
        headline_own=ExtractionRule("[itemprop=headline]", "own_text"),
        byline_own=ExtractionRule("[itemprop=author]", "own_text"),
        date_attr=ExtractionRule("[itemprop=datePublished]", "attr", "content"),
        canonical_url=ExtractionRule("link[rel=canonical]", "attr", "href"),
    )


def extract_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's breadcrumbs as a category path, once with each of the two layouts."""
    return _extract_news_fields(
        spark,
        data_dir,
        daily_path=_DAILY["category"],
        gazette_path=_GAZETTE["category"],
    )


def publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse publication timestamps that use Austrian month names."""
    dates = _extract_news_fields(spark, data_dir, date_text=_DAILY["date_text"])
    return dates.withColumn("date_published", austrian_time("date_text"))


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse publication dates in day.month.year format."""
    dates = _extract_news_fields(spark, data_dir, date_text=_GAZETTE["date_text"])
    return dates.withColumn("date_published", numeric_date("date_text"))


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's comment count and the layout (old or new) it was found in."""
    return _extract_news_fields(
        spark, data_dir, old=_DAILY["old_count"], new=_DAILY["new_count"]
    ).select(
        "fetch_id",
        expr(
            "CASE WHEN old IS NOT NULL THEN 'old' WHEN new IS NOT NULL THEN 'new' END AS layout"
        ),
        parse_comment_count(col("old"), col("new")).alias("postings"),
    )


def extract_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from each page using user-supplied site rules. Invalid rules are logged and yield null."""
    return SiteRules(read_table(spark, data_dir, "site_rules")).apply(
        _read_news_pages(spark, data_dir), "fetch_id"
    )


def extract_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full searchable text of each stored HTML, XML or plain-text page."""
    texts = with_body_text(read_current_records(spark, data_dir))
    return texts.select(
        "url", media_type("content_type").alias("media_type"), "body_text"
    )


def _extract_document_texts(records: DataFrame) -> DataFrame:
    format_cols = [
        media_type("content_type").alias("media_type"),
        markup.detect_binary_format("body").alias("format"),
    ]
    return with_document_text(
        ensure_parallelism(records.select("url", "version_no", *format_cols, "body"))
    )


def extract_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract searchable text from stored PDF and office documents. On failure, the text is null and `problem` says why."""
    return _extract_document_texts(
        read_current_records(spark, data_dir).where(
            markup.detect_binary_format("body").isNotNull()
        )
    )


def extract_download_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text as in `extract_document_text` from the latest version of every stored download, regardless of format."""
    return _extract_document_texts(
        get_latest_versions(read_table(spark, data_dir, "stored_documents"))
    )


def rescrape_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescrape stored pages with the current rules, write the corrected records and return the corrections."""
    corrected = rescrape(
        ensure_parallelism(read_current_records(spark, data_dir))
    ).drop("body")
    return write_table(corrected, new_folder(spark, "records")).select(
        "url", inline("corrections")
    )
