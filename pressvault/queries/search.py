"""Search queries over the archive."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from pressvault.functions.markup import detect_binary_format
from pressvault.functions.selectors import ExtractionRule
from pressvault.operators import inexact, results, spelling
from pressvault.operators.boolean import Query, Range, Term, run_queries
from pressvault.operators.forms import Forms, match_forms, build_single_form
from pressvault.operators.index import Analyzer, Index, ScannedIndex
from pressvault.operators.scraping import extract_fields
from pressvault.operators.skew import ensure_parallelism
from pressvault.operators.vocabulary import label_hits
from pressvault.plans.export import export_collection
from pressvault.queries.inputs import (
    read_current_records,
    load_german_analyzer,
    create_imported_store,
    read_requested_pages,
    build_scanned_index,
    build_spelling_index,
)
from pressvault.scratch import materialize, new_folder
from pressvault.sources.tables import read_table


def _load_saved_forms(index: Index, data_dir: str, *fields: str) -> Forms:
    forms = read_table(index.spark, data_dir, "search_forms")
    return Forms(forms.select("form_id", *fields) if fields else forms, index.analyzer)


def _search_by_fields(index: Index, data_dir: str, *fields: str) -> DataFrame:
    """Match saved forms on `fields` only, skipping forms that have no condition on those fields."""
    return match_forms(
        index, _load_saved_forms(index, data_dir, *fields).with_conditions()
    )


def _build_unstemmed_index(spark: SparkSession, data_dir: str) -> ScannedIndex:
    """Build a scanned index without stop words, for searches that do not use the German-analyzed fields."""
    return ScannedIndex(read_current_records(spark, data_dir))


def search_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each search form against a persisted index and return its result page of ten formatted hits."""
    index = create_imported_store(spark, data_dir).index()
    return results.build_result_pages(index, _load_saved_forms(index, data_dir))


def _load_index_and_synonym_forms(
    spark: SparkSession, data_dir: str
) -> tuple[Index, Forms]:
    forms = read_table(spark, data_dir, "search_forms")
    synonyms = read_table(spark, data_dir, "synonym_groups")
    index = create_imported_store(spark, data_dir).index()
    return index, Forms(forms, index.analyzer, synonyms)


def rank_with_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored hits in each form's sort order, using a persisted index and synonym expansion."""
    hits = match_forms(*_load_index_and_synonym_forms(spark, data_dir), scored=True)
    sorted_hits = results.sort_hits(
        hits.select("form_id", "sort_by", "url", "size_bytes", "postings", "score")
    )
    return sorted_hits.select("form_id", "url", "hit_no", "score")


def answer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per form with its hit count, pagination links and displayed hits, using synonym expansion."""
    return results.answers(*_load_index_and_synonym_forms(spark, data_dir))


def search_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose full text contains all of a form's words, with occurrence counts."""
    return _search_by_fields(
        _build_unstemmed_index(spark, data_dir), data_dir, "word"
    ).select("form_id", "url", "occurrences")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search stored PDF and office documents as in `search_word`. Their text is not indexed by default."""
    documents = read_current_records(spark, data_dir).where(
        detect_binary_format("body").isNotNull()
    )
    index = ScannedIndex(documents, Analyzer(binary_documents=True))
    return _search_by_fields(index, data_dir, "word").select(
        "form_id", "url", "occurrences"
    )


def search_headline_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose headline contains a form's phrase after German text analysis, with match counts."""
    return _search_by_fields(
        build_scanned_index(spark, data_dir), data_dir, "headline"
    ).select("form_id", "url", "match_count")


def search_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with a URL term that suffix-matches one of a form's sites."""
    return _search_by_fields(
        build_scanned_index(spark, data_dir), data_dir, "sites"
    ).select("form_id", "url", "sites_matched")


def search_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages published within a form's date range."""
    hits = _search_by_fields(
        _build_unstemmed_index(spark, data_dir), data_dir, "date_from", "date_to"
    )
    return hits.select("form_id", "url", "date_published")


def search_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that match all of a form's conditions."""
    index = build_scanned_index(spark, data_dir)
    return match_forms(index, _load_saved_forms(index, data_dir)).select(
        "form_id", "url", "version_no"
    )


def score_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classic TF-IDF score of each form's hits."""
    index = build_scanned_index(spark, data_dir)
    return match_forms(index, _load_saved_forms(index, data_dir), scored=True).select(
        "form_id", "url", "score"
    )


def sort_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each form without pagination, numbered from 0 in the form's sort order."""
    index = build_scanned_index(spark, data_dir)
    hits = match_forms(index, _load_saved_forms(index, data_dir), scored=True)
    sorted_hits = results.sort_hits(
        hits.select("form_id", "sort_by", "url", "size_bytes", "postings", "score")
    )
    return sorted_hits.select("form_id", "hit_no", "url")


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's hit count as a number and as display text."""
    index = build_scanned_index(spark, data_dir)
    return results.hit_counts(index, _load_saved_forms(index, data_dir)).drop(
        "first_hit"
    )


def page_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's pagination links, with the current page flagged."""
    index = build_scanned_index(spark, data_dir)
    return results.build_page_links(
        results.hit_counts(index, _load_saved_forms(index, data_dir))
    )


def hit_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's facet counts by host, section and publication month."""
    index = build_scanned_index(spark, data_dir)
    return results.facet_counts(index, _load_saved_forms(index, data_dir))


def search_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's zero-based position in each of the three sort orders for browsing the full archive."""
    return results.compute_sort_positions(read_current_records(spark, data_dir))


def search_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven term and range queries on fields that the search form does not expose."""
    clauses = {
        "author": Term("author", "Redaktion"),
        "type": Term("content_type", "HTML"),
        "category": Term("category", "Reisen"),
        "article": Term("article_body", "Häuser"),
        "size": Range("size_bytes", 1024, 2048),
        "postings": Range("postings", 20),
        "captured": Range(
            "capture_ts",
            datetime(2014, 1, 1, tzinfo=UTC),
            datetime(2014, 3, 3, 12, tzinfo=UTC),
        ),
    }
    hits = run_queries(
        build_scanned_index(spark, data_dir),
        {name: Query(must=[clause]) for name, clause in clauses.items()},
    )
    return hits.join(read_current_records(spark, data_dir), "url").select(
        "search_name", "url", "version_no"
    )


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored hits for a boolean query with three `should` clauses (one boosted) and a `must_not` clause."""
    query = Query(
        should=[
            Term("body", "Haus", boost=2),
            Term("body", "Brücke"),
            Term("headline", "Wasser"),
        ],
        must_not=[Term("body", "Wetter")],
    )
    return run_queries(
        build_scanned_index(spark, data_dir), {"boolean": query}, scored=True
    ).drop("search_name")


def search_wildcard(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("stadt*", "*haus", "ha?s", "m*rkt?"),
) -> DataFrame:
    """Find pages containing terms that match a wildcard pattern."""
    return inexact.wildcard_matches(build_spelling_index(spark, data_dir), patterns)


def search_fuzzy(
    spark: SparkSession,
    data_dir: str,
    max_edits: Mapping[str, int] = MappingProxyType(
        {"haus": 1, "stadt": 1, "strasse": 2, "brucke": 2}
    ),
) -> DataFrame:
    """Find pages containing terms within each word's maximum edit distance."""
    return inexact.fuzzy_matches(build_spelling_index(spark, data_dir), max_edits)


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency of each word in each form and suggest a similar spelling with a higher frequency."""
    return spelling.suggest_spellings(
        build_spelling_index(spark, data_dir),
        read_table(spark, data_dir, "search_forms"),
    )


def search_proximity(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = ("streit wasser", "neue brücke", "wahl wahl"),
    max_gap: int = 3,
) -> DataFrame:
    """Find pages where a phrase's two words occur in order, separated by a gap of at most `max_gap`."""
    return inexact.proximity_matches(
        _build_unstemmed_index(spark, data_dir), phrases, max_gap
    )


def search_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that match every word in a form, either directly or through a synonym."""
    forms = read_table(spark, data_dir, "search_forms")
    synonyms = read_table(spark, data_dir, "synonym_groups")
    return inexact.synonym_matches(
        _build_unstemmed_index(spark, data_dir), forms, synonyms
    )


def search_web_pages(
    spark: SparkSession,
    data_dir: str,
    word: str = "the",
    sites: Sequence[str] = ("*example.com", "*example.net"),
) -> DataFrame:
    """Search raw web pages on the given sites for a word and return the top ten hits by relevance."""
    rules = {
        "headline": ExtractionRule("article h1"),
        "body_text": ExtractionRule("html"),
    }
    pages = materialize(
        extract_fields(
            ensure_parallelism(read_table(spark, data_dir, "pages")), rules
        ).drop("html")
    )
    undated_pages = pages.selectExpr("*", "timestamp(NULL) AS date_published")
    index = ScannedIndex(
        undated_pages, load_german_analyzer(spark, data_dir), key="page_id"
    )
    hits = match_forms(
        index, build_single_form(index, word=word, sites=list(sites)), scored=True
    )
    top_hits = results.get_top_hits(hits, index.key)
    return top_hits.select(
        "hit_no", "page_id", "url", results.title().alias("title"), "score"
    )


def export_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hits of a search as a collection of original files and return its manifest."""
    index = build_scanned_index(spark, data_dir)
    sites = ["*morlinblatt.example.org", "*vantrapost.example.net"]
    hits = match_forms(
        index,
        build_single_form(index, word="Wasser", sites=sites, date_from="2013-09-01"),
    )
    metadata_cols = ["capture_ts", "headline", "date_published"]
    matched_pages = read_requested_pages(
        spark, data_dir, hits, *metadata_cols, "content_type"
    )
    manifest = export_collection(matched_pages, new_folder(spark, "collection"))
    return manifest.select(
        "url", "version_no", *metadata_cols, "byte_count", "body_sha256", "file_name"
    )


def cluster_hits(spark: SparkSession, data_dir: str, word: str = "stadt") -> DataFrame:
    """Cluster the hits for a word into at most 20 labeled topics."""
    index = build_scanned_index(spark, data_dir)
    hits = run_queries(index, {word: Query(must=[Term("body", word)])})
    return label_hits(
        index, hits, excluded=[word.lower(), *index.analyze("article_body", word)]
    )
