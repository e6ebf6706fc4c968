"""Queries for text analysis and term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from pressvault.functions import text
from pressvault.operators import vocabulary
from pressvault.operators.index import (
    GENERAL_FIELDS,
    Analyzer,
    analyze_fields,
    with_body_text,
)
from pressvault.operators.inexact import synonym_alternatives
from pressvault.operators.skew import ensure_parallelism
from pressvault.queries.inputs import (
    read_current_records,
    load_german_analyzer,
    build_scanned_index,
)
from pressvault.schemas import RECORD_COLUMNS
from pressvault.sources.tables import read_table, read_word_lists


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each page as a flat search document, including its body text."""
    return with_body_text(read_current_records(spark, data_dir)).select(
        *RECORD_COLUMNS, "body_text"
    )


def analyze_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase, unstemmed terms of each page's text, author and content type, with their positions."""
    analyzed = analyze_fields(
        with_body_text(read_current_records(spark, data_dir)),
        Analyzer(),
        GENERAL_FIELDS,
    )
    tokens = analyzed.select(
        "url", "field_name", inline(text.terms_with_positions("terms"))
    )
    return tokens.select("url", "field_name", "pos", "term")


def analyze_german(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised, lightly stemmed terms of each article, with their positions."""
    articles = ensure_parallelism(
        read_current_records(spark, data_dir).where("article_body IS NOT NULL")
    )
    analyzed = articles.withColumn(
        "terms",
        load_german_analyzer(spark, data_dir).terms("article_body", "article_body"),
    )
    return analyzed.select("url", inline(text.terms_with_positions("terms"))).select(
        "url", "pos", "term"
    )


def analyze_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English document's stems with term frequency and positions, honouring stop and protected words."""
    stop_words, protected_words = read_word_lists(
        read_table(spark, data_dir, "word_lists"), "stop_en", "protected_en"
    )
    return (
        ensure_parallelism(
            read_table(spark, data_dir, "documents").where("lang = 'en'")
        )
        .withColumn(
            "terms",
            text.to_english(text.general_terms("text"), stop_words, protected_words),
        )
        .select("doc_id", inline(text.group_positions_by_term("terms")))
        .selectExpr("doc_id", "term", "array_size(positions) AS tf", "positions")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's terms without the stop words of its language, preserving the original positions."""
    stop_words_de, stop_words_en = read_word_lists(
        read_table(spark, data_dir, "word_lists"), "stop_de", "stop_en"
    )
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return vocabulary.remove_stop_words(
        documents, {"de": stop_words_de, "en": stop_words_en}
    ).drop("text", "lang")


def expand_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each word of each search form with the synonyms from its groups."""
    forms = read_table(spark, data_dir, "search_forms")
    groups = read_table(spark, data_dir, "synonym_groups")
    return synonym_alternatives(forms, groups).select(
        "form_id", "pos", "alternative", "term", "is_original"
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full index vocabulary, with the frequencies used for ranking."""
    return build_scanned_index(spark, data_dir).vocabulary()


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms in each month's articles, relative to the whole archive."""
    return vocabulary.trending_terms(
        read_current_records(spark, data_dir), load_german_analyzer(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words across all captured articles, as stop-word candidates."""
    stop_words = load_german_analyzer(spark, data_dir).stop_words
    return vocabulary.frequent_terms(
        read_table(spark, data_dir, "captures"), stop_words
    )
