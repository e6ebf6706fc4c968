"""Machine learning queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from pressvault.operators import learning
from pressvault.queries.inputs import read_current_records, load_german_analyzer
from pressvault.sources.tables import read_table


def _load_article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.article_terms(
        read_current_records(spark, data_dir), load_german_analyzer(spark, data_dir)
    )


def learn_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn eight topics from article text alone and return each article's topic and publisher-assigned section."""
    return learning.learn_topics(_load_article_terms(spark, data_dir)).select(
        "url", "topic_no", "top_terms", "section"
    )


def classify_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's section with a classifier trained on articles that have breadcrumbs."""
    return learning.predict_sections(_load_article_terms(spark, data_dir)).select(
        "url", "subset", "section", "predicted_section"
    )


def predict_page_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known page's predicted probability of a new version in the latest crawl, and the actual outcome."""
    captures = read_table(spark, data_dir, "captures")
    stored_versions = read_table(spark, data_dir, "stored_versions")
    return learning.forecast_changes(captures, stored_versions)
