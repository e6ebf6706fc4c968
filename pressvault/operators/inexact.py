"""Wildcard, fuzzy, proximity and synonym search."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    broadcast,
    expr,
    inline,
)

from pressvault.functions.text import (
    general_terms,
    term_set_filter,
    terms_with_positions,
    remove_gaps,
)
from pressvault.operators.frames import aggregate
from pressvault.operators.index import Index
from pressvault.operators.skew import QueryTable
from pressvault.operators.spelling import (
    expand_wildcard_terms,
    build_term_filter,
    expand_fuzzy_terms,
)
from pressvault.sources.tables import create_literal_df


def _join_term_entries(index: Index, field_name: str, terms: DataFrame) -> DataFrame:
    """Join rows to the index entries on `term`, pruning the parts of the index that cannot contain those terms."""
    lookup = QueryTable(terms)
    if lookup.listed is None:
        index = index.narrowed(
            lambda source: source([field_name]).join(lookup.rows, "term", "left_semi")
        )
    return lookup.join(
        index.entries([field_name], build_term_filter(lookup, "term")),
        lookup.rows,
        ["term"],
        index.key,
    )


def wildcard_matches(
    index: Index, patterns: Sequence[str] | DataFrame, field_name: str = "body"
) -> DataFrame:
    """Return the matching `terms` for each wildcard `pattern` and document. See `expand_wildcard_terms`."""
    if not isinstance(patterns, DataFrame):
        patterns = create_literal_df(
            index.spark,
            {"pattern": "string"},
            ({"pattern": pattern} for pattern in patterns),
        )
    entries = _join_term_entries(
        index, field_name, expand_wildcard_terms(index, patterns, field_name)
    )
    by_document = entries.groupBy("pattern", index.key)
    return aggregate(
        by_document, terms="sort_array(collect_list(term))", occurrences="sum(tf)"
    )


def fuzzy_matches(
    index: Index, max_edits: Mapping[str, int] | DataFrame, field_name: str = "body"
) -> DataFrame:
    """Return the closest match (`best_term`) and the total occurrences of all matches for each word and document.

    `max_edits` gives each word's maximum Levenshtein distance, either as a mapping or as a DataFrame of `word` and
    `max_edits`. If a word appears in several rows, its largest distance is used.
    """
    if isinstance(max_edits, DataFrame):
        words = aggregate(max_edits.groupBy("word"), max_edits="int(max(max_edits))")
    else:
        rows = ({"word": word, "max_edits": edits} for word, edits in max_edits.items())
        words = create_literal_df(
            index.spark, {"word": "string", "max_edits": "int"}, rows
        )
    entries = _join_term_entries(
        index, field_name, expand_fuzzy_terms(index, words, field_name)
    )
    return aggregate(
        entries.withColumnRenamed("edits", "distance").groupBy("word", index.key),
        best_term="min_by(term, struct(distance, term))",
        edits="min(distance)",
        occurrences="sum(tf)",
    )


def proximity_matches(
    index: Index, phrases: Sequence[str], max_gap: int, field_name: str = "body"
) -> DataFrame:
    """Count in-order matches of each two-word phrase per document, allowing up to `max_gap` words in between.

    For each gap, the first word's positions are shifted and intersected with the second's, so the cost is linear
    even for a page that repeats one word.
    """
    rows = []
    for phrase in dict.fromkeys(phrases):
        terms = index.analyze(field_name, phrase)
        if len(terms) != 2:
            raise ValueError(f"{phrase!r} must have two terms, not {terms}.")
        rows += [
            {"phrase": phrase, "term": term, "is_first": i == 0}
            for i, term in enumerate(terms)
        ]
    lookup = create_literal_df(
        index.spark, {"phrase": "string", "term": "string", "is_first": "boolean"}, rows
    )
    pairs_by_gap_sql = f"""transform(sequence(0, {max_gap:d}), gap ->
        array_size(array_intersect(transform(firsts, pos -> pos + gap + 1), seconds)))"""
    # Safe to broadcast: the lookup table has only two rows per input phrase.
    entries = index.entries(
        [field_name], term_set_filter({row["term"] for row in rows})
    ).join(broadcast(lookup), "term")
    term_positions = aggregate(
        entries.groupBy("phrase", index.key),
        firsts="max(positions) FILTER (WHERE is_first)",
        seconds="max(positions) FILTER (WHERE NOT is_first)",
    )
    pair_counts = term_positions.withColumn("pairs", expr(pairs_by_gap_sql)).selectExpr(
        "phrase",
        index.key,
        "aggregate(pairs, 0L, (total, n) -> total + n) AS pair_count",
        "int(array_position(transform(pairs, n -> n > 0), true) - 1) AS min_gap",
    )
    return pair_counts.where("pair_count > 0")


def synonym_alternatives(forms: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand each term in a form's `word` into one row per `alternative`: the term itself and each of its synonyms.

    Synonyms must share a group; expansion is not transitive. `term_count` is the number of distinct terms in the form.
    """
    synonyms = groups.selectExpr("group_id", "lower(word) AS word").distinct()
    terms = forms.select("form_id", general_terms("word").alias("terms")).select(
        "form_id",
        array_size(array_distinct(remove_gaps("terms"))).alias("term_count"),
        inline(terms_with_positions("terms")),
    )
    return (
        terms.join(synonyms.withColumnRenamed("word", "term"), "term", "left")
        .join(synonyms, "group_id", "left")
        .selectExpr(
            "form_id",
            "term_count",
            "pos",
            "coalesce(word, term) AS alternative",
            "term",
        )
        .distinct()
        .withColumn("is_original", expr("alternative = term"))
    )


def synonym_matches(index: Index, forms: DataFrame, groups: DataFrame) -> DataFrame:
    """Find documents containing each of a form's terms or a synonym. `needs_synonyms` flags reliance on a synonym."""
    alternatives = synonym_alternatives(forms, groups)
    query_terms = alternatives.selectExpr(
        "form_id", "term_count", "term AS original", "alternative AS term"
    )
    matches = _join_term_entries(index, "body", query_terms)
    by_document = matches.groupBy("form_id", index.key, "term_count")
    return (
        aggregate(
            by_document,
            originals="collect_set(original)",
            found_terms="sort_array(collect_set(term))",
        )
        .where("array_size(originals) = term_count")
        .withColumn(
            "needs_synonyms", array_size(array_except("originals", "found_terms")) > 0
        )
        .select("form_id", index.key, "found_terms", "needs_synonyms")
    )
