"""Wildcard and fuzzy matching of index terms for a batch of queries.

Queries are equi-joined to the term dictionary on trigrams. Terms that share enough trigrams become candidates, and only
candidates are verified with `LIKE` or `levenshtein`. The filters have no false negatives (Gravano et al., 2001). No
postings are read from the index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    explode,
    inline,
    like,
    lower,
    regexp_replace,
    translate,
    when,
)

from pressvault.functions.grams import wildcard_grams, fuzzy_grams, min_shared_grams_sql
from pressvault.functions.text import TermFilter, term_set_filter
from pressvault.operators.frames import aggregate
from pressvault.operators.index import Index
from pressvault.operators.skew import QueryTable

# Minimum word lengths at which one and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (3, 6)


def build_term_filter(table: QueryTable, column: str) -> TermFilter | None:
    """Build a pushdown filter from a column's values, or return None if the table was too large to collect."""
    return (
        None
        if table.listed is None
        else term_set_filter({row[column] for row in table.listed})
    )


def _join_on_ngrams(
    index: Index, field_name: str, queries: DataFrame, ngrams: Column
) -> DataFrame:
    """Return one row per query, `term` and shared n-gram, with its position in each (`place` and `term_place`)."""
    query_ngrams = QueryTable(queries.select("*", inline(ngrams)))
    term_ngrams = index.grams(
        field_name, build_term_filter(query_ngrams, "gram")
    ).selectExpr("gram", "term", "place AS term_place")
    return query_ngrams.join(term_ngrams, query_ngrams.rows, ["gram"], "term")


def pattern_candidates(
    index: Index, patterns: DataFrame, field_name: str = "body"
) -> DataFrame:
    """Return `pattern` and `term` pairs that share an n-gram. `is_candidate` marks terms with all required n-grams."""
    patterns = (
        patterns.select("pattern")
        .distinct()
        .selectExpr("*", "lower(pattern) AS lowered")
    )
    patterns = patterns.withColumn(
        "needed", array_size(array_compact(wildcard_grams("lowered")["place"]))
    )
    ngram_matches = _join_on_ngrams(
        index, field_name, patterns, wildcard_grams("lowered")
    )
    return aggregate(
        ngram_matches.groupBy("pattern", "term"), is_candidate="count(*) >= max(needed)"
    )


def expand_wildcard_terms(
    index: Index, patterns: DataFrame, field_name: str = "body"
) -> DataFrame:
    """Expand each distinct `pattern` to every matching `term`, ignoring case. `*` matches any characters, `?` just one.

    Like `expand_fuzzy_terms`, this may return terms whose last document was removed since the index was last compacted.
    """
    like_pattern = translate(
        regexp_replace(lower("pattern"), r"[\\%_]", r"\\$0"), "*?", "%_"
    )
    candidates = pattern_candidates(index, patterns, field_name)
    return candidates.where(
        like(when(col("is_candidate"), col("term")), like_pattern)
    ).drop("is_candidate")


def spelling_candidates(
    index: Index, words: DataFrame, field_name: str = "body"
) -> DataFrame:
    """Return `word` and `term` pairs that share an n-gram at a similar position, with an `is_candidate` flag."""
    words = (
        words.select("word", "max_edits")
        .distinct()
        .selectExpr("*", "lower(word) AS lowered")
    )
    ngram_matches = _join_on_ngrams(
        index, field_name, words, fuzzy_grams("lowered", "max_edits")
    )
    ngram_matches = ngram_matches.where(
        "abs(length(term) - length(lowered)) <= max_edits AND nvl(abs(place - term_place), 0) <= max_edits"
    )
    count_filter_sql = f"count(*) >= {min_shared_grams_sql('length(lowered)', 'length(term)', 'max_edits')}"
    return aggregate(
        ngram_matches.groupBy(*words.columns, "term"), is_candidate=count_filter_sql
    )


def expand_fuzzy_terms(
    index: Index, words: DataFrame, field_name: str = "body"
) -> DataFrame:
    """Expand each distinct `word` and `max_edits` to every `term` within that Levenshtein distance, with its `edits`."""
    edits_sql = "if(is_candidate, levenshtein(term, lowered), NULL) AS edits"
    with_edits = spelling_candidates(index, words, field_name).selectExpr(
        "word", "max_edits", "term", edits_sql
    )
    return with_edits.where("edits <= max_edits")


def suggest_spellings(index: Index, forms: DataFrame) -> DataFrame:
    """Return the `doc_count` and a spelling `suggestion` for each `term` in each form's `word`.

    The suggestion is the closest body term with a higher document frequency, with its `edits` and `suggestion_doc_count`.
    Ties are broken by frequency, then alphabetically. All three are null if no such term is within the edit limit.
    """
    query_terms = forms.select(
        "form_id", explode(index.analyzer.distinct_terms("body", "word")).alias("word")
    )
    max_edits_sql = " + ".join(
        f"int(length(word) >= {length})" for length in _EDIT_LENGTH_THRESHOLDS
    )
    fuzzy_matches = QueryTable(
        expand_fuzzy_terms(
            index, query_terms.selectExpr("word", f"{max_edits_sql} AS max_edits")
        )
    )
    with_doc_counts = fuzzy_matches.join(
        index.dictionary(["body"], build_term_filter(fuzzy_matches, "term")),
        fuzzy_matches.rows,
        ["term"],
        "term",
    )
    word_doc_count_sql = "nvl(max(if(edits = 0, doc_count, NULL)) OVER (PARTITION BY word), 0) AS own_count"
    suggestions = aggregate(
        with_doc_counts.selectExpr("*", word_doc_count_sql).groupBy(
            "word", "own_count"
        ),
        best="min(struct(edits, -doc_count AS rarity, term)) FILTER (WHERE doc_count > own_count)",
    )
    return query_terms.join(suggestions, "word", "left").selectExpr(
        "form_id",
        "word AS term",
        "nvl(own_count, 0) AS doc_count",
        "best.term AS suggestion",
        "best.edits",
        "-best.rarity AS suggestion_doc_count",
    )
