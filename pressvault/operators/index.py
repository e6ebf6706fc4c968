"""Inverted index construction and the interface used to search an index."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col, expr, inline, when

from pressvault.functions import markup, text
from pressvault.functions.fields import ColumnOrName
from pressvault.functions.grams import grams_of_term
from pressvault.functions.scoring import idf
from pressvault.functions.text import TermFilter
from pressvault.operators.documents import with_document_text
from pressvault.operators.frames import aggregate
from pressvault.operators.skew import ensure_parallelism
from pressvault.scratch import materialize
from pressvault.session import run_concurrently
from pressvault.sources.tables import create_literal_df

# Searchable text fields, grouped by how they are analyzed. `body` is the full page text.
GERMAN_FIELDS = ("url", "category", "headline", "article_body")
GENERAL_FIELDS = ("content_type", "author", "body")
TEXT_FIELDS = GERMAN_FIELDS + GENERAL_FIELDS

# Selects the rows for a query's terms from the given source, either `Index.entries` or `Index.dictionary`.
TermSelector = Callable[[Callable[..., DataFrame]], DataFrame]


@dataclass(frozen=True)
class Analyzer:
    """Text analysis settings for an index's documents and queries.

    `stop_words` apply to the German fields. `binary_documents` enables text extraction from PDF and office files.
    `spelling` stores term trigrams in a persisted index, so wildcard and fuzzy searches need not recompute them.
    """

    stop_words: frozenset[str] = frozenset()
    binary_documents: bool = False
    spelling: bool = False

    def terms(self, field_name: str, value: ColumnOrName) -> Column:
        if field_name not in TEXT_FIELDS:
            raise ValueError(
                f"{field_name!r} is not one of the text fields {TEXT_FIELDS}."
            )
        tokens = text.general_terms(value)
        return (
            text.analyze_german(tokens, self.stop_words)
            if field_name in GERMAN_FIELDS
            else tokens
        )

    def distinct_terms(self, field_name: str, value: ColumnOrName) -> Column:
        return text.remove_gaps(array_distinct(self.terms(field_name, value)))

    def analyze(self, spark: SparkSession, field_name: str, value: str) -> list[str]:
        """Tokenize a string using the given field's analysis rules and return its terms."""
        df = create_literal_df(spark, {"value": "string"}, [{"value": value}])
        return df.select(text.remove_gaps(self.terms(field_name, "value"))).first()[0]


def _extract_body_texts(
    records: DataFrame, analyzer: Analyzer, num_buckets: int | None = None
) -> DataFrame:
    """Extract `body_text`. Text pages stay in their partitions; `num_buckets` repartitions binary documents by URL."""
    page_text = markup.body_text(col("body"), "content_type")
    if not analyzer.binary_documents:
        return records.withColumn("body_text", page_text).drop("body")
    # Detect binary documents by their magic bytes, so they are never parsed as text even if the server says they are.
    is_binary = markup.detect_binary_format("body").isNotNull()
    documents = with_document_text(records.where(is_binary)).drop("problem")
    pages = records.where(~is_binary).withColumn("body_text", page_text).drop("body")
    return pages.unionByName(
        documents.repartition(num_buckets, "url") if num_buckets else documents
    )


def with_body_text(records: DataFrame, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Replace each record's `body` with the extracted `body_text`."""
    return _extract_body_texts(ensure_parallelism(records), analyzer)


def with_url_terms(records: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add `url_terms` so that site restrictions become a simple filter. A persisted index already has the column."""
    if "url_terms" in records.columns:
        return records
    return records.withColumn("url_terms", analyzer.distinct_terms("url", "url"))


def analyze_fields(
    records: DataFrame, analyzer: Analyzer, fields: Sequence[str], key: str = "url"
) -> DataFrame:
    """Return one row per document and non-null field, with `key`, `field_name` and a `terms` array."""
    map_args = ", ".join(
        f"'{name}', {'body_text' if name == 'body' else name}" for name in fields
    )
    analyzed = (
        records.selectExpr(
            key,
            f"explode(CAST(map({map_args}) AS map<string, string>)) AS (field_name, value)",
        )
        .where("value IS NOT NULL")
        .select(key, "field_name", text.general_terms("value").alias("terms"))
    )
    if set(fields).isdisjoint(GERMAN_FIELDS):
        return analyzed
    german_terms = when(
        expr(f"field_name IN {GERMAN_FIELDS}"),
        text.analyze_german("terms", analyzer.stop_words),
    )
    return analyzed.withColumn("terms", german_terms.otherwise(col("terms")))


def build_term_entries(
    analyzed: DataFrame, key: str = "url", term_filter: TermFilter | None = None
) -> DataFrame:
    """Return one row per field, term and document, with `tf`, `positions` and `field_length`. Requires no shuffle."""
    terms = (
        col("terms") if term_filter is None else text.filter_terms("terms", term_filter)
    )
    return (
        analyzed.withColumns(
            {"field_length": array_size(text.remove_gaps("terms")), "terms": terms}
        )
        .select(
            key,
            "field_name",
            "field_length",
            inline(text.group_positions_by_term("terms")),
        )
        .selectExpr(
            "field_name",
            "term",
            key,
            "array_size(positions) AS tf",
            "positions",
            "field_length",
        )
    )


def build_page_entries(
    pages: DataFrame, analyzer: Analyzer, num_buckets: int | None = None
) -> DataFrame:
    """Build all term entries for records with a `body`, preserving any existing URL bucketing into `num_buckets`."""
    return build_term_entries(
        analyze_fields(
            _extract_body_texts(pages, analyzer, num_buckets), analyzer, TEXT_FIELDS
        )
    )


def build_term_ngrams(terms: DataFrame) -> DataFrame:
    """Return one row per `field_name`, `term` and n-gram (`gram`), with the n-gram's position in `place`."""
    return terms.select("field_name", "term", inline(grams_of_term("term")))


class Index(ABC):
    """Base class for a searchable index, with one row of stored fields per `key` and the documents' term entries."""

    def __init__(self, documents: DataFrame, analyzer: Analyzer, key: str):
        self.documents = documents
        self.analyzer = analyzer
        self.key = key
        self.spark = documents.sparkSession

    @abstractmethod
    def entries(
        self, fields: Sequence[str] = TEXT_FIELDS, term_filter: TermFilter | None = None
    ) -> DataFrame:
        """Return the term entries for `fields`, optionally filtered by term. See `build_term_entries`."""

    @cached_property
    def size(self) -> int:
        return self.documents.count()

    def with_columns(self, columns: dict[str, Column]) -> "Index":
        """Return a copy of the index with extra document columns, computed once per document rather than per hit."""
        index_copy = copy.copy(self)
        index_copy.documents = self.documents.withColumns(columns)
        return index_copy

    def narrowed(self, term_selector: TermSelector) -> "Index":
        """Return an index pruned to the selected terms, retaining at least their entries and matching documents."""
        return self

    def gathered(self, hits: DataFrame) -> DataFrame:
        """Limit rows joined to `documents` to the number of partitions that a `narrowed` index needs."""
        return hits

    def dictionary(
        self, fields: Sequence[str] = TEXT_FIELDS, term_filter: TermFilter | None = None
    ) -> DataFrame:
        """Aggregate `entries` into one row per field and term, with `doc_count`, `total_count` and `max_tf`."""
        by_term = self.entries(fields, term_filter).groupBy("field_name", "term")
        return aggregate(
            by_term, doc_count="count(*)", total_count="sum(tf)", max_tf="max(tf)"
        )

    def grams(
        self, field_name: str, gram_filter: TermFilter | None = None
    ) -> DataFrame:
        """Return the n-grams of a field's terms, optionally filtered. See `build_term_ngrams`."""
        ngrams = build_term_ngrams(self.dictionary([field_name]))
        return ngrams if gram_filter is None else ngrams.where(gram_filter(col("gram")))

    def with_frequencies(
        self, term_selector: TermSelector
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize all entries for the selected terms and return them with the `idf` of each field and term."""
        entries, _ = run_concurrently(
            self.spark,
            lambda: materialize(term_selector(self.entries)),
            lambda: self.size,
        )
        return entries, self._weights(
            aggregate(entries.groupBy("field_name", "term"), doc_count="count(*)")
        )

    def _weights(self, term_stats: DataFrame) -> DataFrame:
        return term_stats.select(
            "field_name", "term", idf("doc_count", self.size).alias("idf")
        )

    def analyze(self, field_name: str, value: str) -> list[str]:
        """Tokenize a query string using the given field's analysis rules and return its terms."""
        return self.analyzer.analyze(self.spark, field_name, value)

    def vocabulary(self) -> DataFrame:
        """Return every field and term with the frequency statistics used for ranking."""
        return self.dictionary().withColumn("idf", idf("doc_count", self.size))


class ScannedIndex(Index):
    """An index that analyzes records at query time, intended for a single batch of queries.

    Only the requested fields and terms are computed, which is much cheaper than building a full index first. The
    records must have either a `body` or a `body_text` column.
    """

    def __init__(
        self, records: DataFrame, analyzer: Analyzer = Analyzer(), key: str = "url"
    ):
        super().__init__(records.drop("body", "body_text"), analyzer, key)
        self._records = records

    def entries(
        self, fields: Sequence[str] = TEXT_FIELDS, term_filter: TermFilter | None = None
    ) -> DataFrame:
        needs_text = "body" in fields and "body_text" not in self._records.columns
        records = (
            with_body_text(self._records, self.analyzer)
            if needs_text
            else ensure_parallelism(self._records)
        )
        return build_term_entries(
            analyze_fields(records, self.analyzer, fields, self.key),
            self.key,
            term_filter,
        )
