"""Match a table of search forms against an index in a single job.

A form has up to four conditions: words in the page text, a headline phrase, a list of sites and a publication date
range. The most selective condition generates candidates through an equi-join, and the others are applied as filters.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, expr

from pressvault.functions.fields import null_to_empty
from pressvault.functions.scoring import idf, length_norm
from pressvault.functions.text import (
    MAX_TOKEN_LENGTH,
    term_set_filter,
    terms_with_positions,
)
from pressvault.functions.times import combine_date_and_time
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.index import Analyzer, Index, TermSelector, with_url_terms
from pressvault.operators.inexact import synonym_alternatives
from pressvault.operators.skew import QueryTable, ensure_parallelism
from pressvault.schemas import SEARCH_FORM_COLUMNS
from pressvault.sources.tables import create_literal_df

_HAS_TEXT_SQL = "array_size(words) + array_size(phrase) > 0"
_CLAUSES_SCHEMA = (
    "array<struct<field_name: string, term: string, pos: int, word: string>>"
)
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_TERM_LENGTH_UPPER_BOUND = 4 * MAX_TOKEN_LENGTH
_FILTER_COLUMNS = [
    "form_id",
    "sort_by",
    "first_hit",
    "suffixes",
    "is_dated",
    "from_micros",
    "to_micros",
]

# Bucket documents by publication date into 365-day years since 1970, clamping outliers to the first and last buckets.
_YEAR_BUCKET_SQL = "least(greatest({micros} DIV 31536000000000, 20), 70)"


class Forms(QueryTable):
    """Search forms with analysed text fields. Text is treated literally, never parsed as query syntax.

    Missing form columns are treated as empty, so selecting a subset of columns searches on those alone. Given
    `synonyms`, a table of `group_id` and `word`, each word also matches any single-word synonym in the same group.
    """

    def __init__(
        self, forms: DataFrame, analyzer: Analyzer, synonyms: DataFrame | None = None
    ):
        missing_cols = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in SEARCH_FORM_COLUMNS.items()
            if name not in forms.columns
        ]
        analyzed = forms.selectExpr("*", *missing_cols).withColumns(
            {
                "words": analyzer.distinct_terms("body", null_to_empty("word")),
                "phrase": analyzer.terms("headline", null_to_empty("headline")),
                "from_ts": combine_date_and_time("date_from", "00:00:00"),
                "to_ts": combine_date_and_time("date_to", "23:59:59"),
            }
        )
        self.has_synonyms = synonyms is not None
        alternatives_sql = (
            "transform(words, word -> struct(word AS word, word AS term))"
        )
        if self.has_synonyms:
            single_word_synonyms = (
                synonym_alternatives(analyzed, synonyms)
                .where("NOT contains(alternative, ' ')")
                .groupBy("form_id")
            )
            expansions = aggregate(
                single_word_synonyms,
                widened="sort_array(collect_set(struct(term AS word, alternative AS term)))",
            )
            analyzed = analyzed.join(expansions, "form_id", "left")
            alternatives_sql = f"nvl(widened, {alternatives_sql})"
        suffixes_sql = "transform(coalesce(sites, array()), site -> trim(LEADING '*' FROM lower(site)))"
        conditions = analyzed.withColumn(
            "phrase", terms_with_positions("phrase")
        ).selectExpr(
            "form_id",
            "sort_by",
            "bigint(greatest(first_hit, 0)) AS first_hit",
            "words",
            f"{alternatives_sql} AS alternatives",
            "phrase",
            f"array_distinct(filter({suffixes_sql}, suffix -> suffix != '')) AS suffixes",
            "concat_ws('', date_from, date_to) != '' AS is_dated",
            # An unparseable date yields null, which matches no document.
            f"if(date_from != '', unix_micros(from_ts), -{_MAX_TIMESTAMP_MICROS}) AS from_micros",
            f"if(date_to != '', unix_micros(to_ts), {_MAX_TIMESTAMP_MICROS}) AS to_micros",
        )
        super().__init__(conditions)

    def with_text(self) -> "Forms":
        """Return the forms that have words or a phrase."""
        return self.where(_HAS_TEXT_SQL)

    def with_conditions(self) -> "Forms":
        """Return the forms that have at least one condition."""
        return self.where(f"{_HAS_TEXT_SQL} OR array_size(suffixes) > 0 OR is_dated")

    def sought_terms(self) -> dict[str, set[str]] | None:
        """Return the query terms of all forms by field, or None if the forms were not collected to the driver."""
        if self.listed is None:
            return None
        body_terms = {
            alternative["term"]
            for form in self.listed
            for alternative in form["alternatives"]
        }
        headline_terms = {
            token["term"] for form in self.listed for token in form["phrase"]
        }
        return {
            name: terms
            for name, terms in (("body", body_terms), ("headline", headline_terms))
            if terms
        }

    def may_lack_text(self) -> bool:
        if self.listed is None:
            return not self.rows.where(f"NOT {_HAS_TEXT_SQL}").isEmpty()
        return not self.listed or any(
            not (form["words"] or form["phrase"]) for form in self.listed
        )

    def suffix_lengths(self) -> list[int]:
        """Return the distinct site suffix lengths. Lengths beyond any term's are capped to bound the collected result."""
        if self.listed is not None:
            return sorted(
                {len(suffix) for form in self.listed for suffix in form["suffixes"]}
            )
        lengths_sql = f"explode(transform(suffixes, suffix -> least(length(suffix), {_TERM_LENGTH_UPPER_BOUND})))"
        return sorted(
            length
            for (length,) in self.rows.selectExpr(lengths_sql).distinct().collect()
        )

    def last_first_hit(self) -> int:
        if self.listed is None:
            return self.rows.selectExpr("max(first_hit)").first()[0]
        return max((form["first_hit"] for form in self.listed), default=0)


def build_single_form(
    index: Index, synonyms: DataFrame | None = None, **values: Any
) -> Forms:
    """Build a single form from `word`, `headline`, `sites`, `date_from`, `date_to`, `sort_by` and `first_hit`."""
    if not values.keys() <= SEARCH_FORM_COLUMNS.keys():
        raise ValueError(
            f"A search form has no field {sorted(values.keys() - SEARCH_FORM_COLUMNS.keys())}."
        )
    return Forms(
        create_literal_df(index.spark, SEARCH_FORM_COLUMNS, [{"form_id": 1, **values}]),
        index.analyzer,
        synonyms,
    )


def _explode_clauses(forms: Forms) -> DataFrame:
    """Explode each form into one row per `word` alternative and one row per phrase term, with its `pos`."""
    return forms.rows.selectExpr(
        "form_id",
        "array_size(words) + array_size(phrase) AS clause_count",
        f"""inline(concat(
            transform(alternatives, way -> struct('body', way.term, int(NULL), way.word))::{_CLAUSES_SCHEMA},
            transform(phrase, token -> struct('headline', token.term, token.pos, string(NULL)))::{_CLAUSES_SCHEMA}
        ))""",
    )


def _build_term_selector(index: Index, forms: Forms) -> TermSelector:
    """Build a selector that filters index rows to the query terms of all forms."""
    terms_by_field = forms.sought_terms()
    if terms_by_field is not None:
        return lambda source: source(
            list(terms_by_field), term_set_filter(set().union(*terms_by_field.values()))
        )
    terms = _explode_clauses(forms).select("field_name", "term").distinct()

    def select_terms(source: Callable[..., DataFrame]) -> DataFrame:
        df = source(["body", "headline"])
        return forms.join(
            df,
            terms,
            ["field_name", "term"],
            index.key if index.key in df.columns else "term",
        )

    return select_terms


def _find_text_matches(index: Index, forms: Forms, scored: bool) -> DataFrame:
    """Find documents that contain all of a form's words and its phrase, reading only the postings for those terms."""
    clauses = _explode_clauses(forms)
    term_selector = _build_term_selector(index, forms)
    postings, frequencies = (
        index.with_frequencies(term_selector)
        if scored
        else (term_selector(index.entries), None)
    )
    aggregates = {
        "has_all": "array_size(collect_set(word)) + count(pos) = max(clause_count)",
        "occurrences": "sum(tf) FILTER (WHERE pos IS NULL)",
        "phrase_starts": "collect_list(nvl2(pos, transform(positions, found -> found - pos), NULL))",
    }
    output_exprs = ["form_id", index.key, "occurrences", "match_count"]
    if scored:
        postings = postings.withColumn("norm", length_norm("field_length"))
        word_weights_sql = "sum(nvl2(pos, 0, idf * idf))"
        if forms.has_synonyms:
            # Every alternative contributes to the form's weight, even if absent from the page or the whole index.
            clauses = clauses.join(frequencies, ["field_name", "term"], "left")
            clauses = clauses.withColumn("idf", coalesce("idf", idf("0", index.size)))
            clauses = clauses.withColumn(
                "word_weights", expr(f"{word_weights_sql} OVER (PARTITION BY form_id)")
            )
            word_weights_sql = "max(word_weights)"
        else:
            clauses = clauses.join(frequencies, ["field_name", "term"])
        aggregates |= {
            "word_score": "sum(nvl2(pos, 0, sqrt(tf) * idf * idf * norm))",
            "word_weights": word_weights_sql,
            "phrase_weight": "power(sum(nvl2(pos, idf, 0)), 2)",
            "phrase_norm": "max(nvl2(pos, norm, 0))",
        }
        output_exprs += [
            "word_score + sqrt(coalesce(match_count, 0)) * phrase_weight * phrase_norm AS text_score",
            "word_weights + phrase_weight AS text_weights",
        ]
    # Phrase start positions are the intersection of each term's positions minus its offset within the phrase.
    match_count_sql = "array_size(aggregate(phrase_starts, get(phrase_starts, 0), (a, b) -> array_intersect(a, b)))"
    # Repartition by document key so the aggregation and the later join to documents share one shuffle.
    matches = forms.join(
        postings, clauses, ["field_name", "term"], index.key
    ).repartition(index.key)
    return (
        aggregate(matches.groupBy(index.key, "form_id"), **aggregates)
        .withColumn("match_count", expr(match_count_sql))
        .where("has_all AND match_count IS DISTINCT FROM 0")
        .selectExpr(*output_exprs)
    )


def _with_matched_suffixes(candidates: DataFrame) -> DataFrame:
    matched_suffixes_sql = (
        "filter(suffixes, suffix -> exists(url_terms, term -> endswith(term, suffix)))"
    )
    return candidates.withColumn("matched_suffixes", expr(matched_suffixes_sql))


def _documents(index: Index, forms: Forms) -> DataFrame:
    """Return the documents with `url_terms`, ensuring parallelism first since each may fan out to every form."""
    documents = ensure_parallelism(index.documents)
    if forms.suffix_lengths():
        return with_url_terms(documents, index.analyzer)
    return documents.withColumn("url_terms", expr("CAST(array() AS array<string>)"))


def _candidates_by_text(index: Index, forms: Forms, scored: bool) -> DataFrame:
    index = index.narrowed(_build_term_selector(index, forms))
    documents = index.gathered(
        _find_text_matches(index, forms, scored).join(
            _documents(index, forms), index.key
        )
    )
    return _with_matched_suffixes(
        forms.join(
            documents, forms.rows.select(*_FILTER_COLUMNS), ["form_id"], index.key
        )
    )


def _candidates_by_filter_key(index: Index, forms: Forms) -> DataFrame:
    """Find candidates for forms without text. A document's join keys are `*`, `*<year bucket>` and its url suffixes."""
    year_buckets_sql = f"sequence({_YEAR_BUCKET_SQL.format(micros='from_micros')}, {_YEAR_BUCKET_SQL.format(micros='to_micros')})"
    keyed_forms = forms.rows.where(
        f"NOT {_HAS_TEXT_SQL} AND from_micros <= to_micros"
    ).selectExpr(
        *_FILTER_COLUMNS,
        f"""explode(CASE
            WHEN array_size(suffixes) > 0 THEN suffixes
            WHEN is_dated THEN transform({year_buckets_sql}, period -> concat('*', period))
            ELSE array('*')
        END) AS shelf""",
    )
    published_bucket_sql = _YEAR_BUCKET_SQL.format(micros="unix_micros(date_published)")
    lengths_sql = (
        f"CAST(array({', '.join(map(str, forms.suffix_lengths()))}) AS array<int>)"
    )
    suffixes_sql = f"flatten(transform(url_terms, term -> transform({lengths_sql}, n -> right(term, n))))"
    join_keys_sql = f"array_union(array('*', concat('*', {published_bucket_sql})), coalesce({suffixes_sql}, array()))"
    keyed_documents = _documents(index, forms).selectExpr(
        "*", f"explode({join_keys_sql}) AS shelf"
    )
    return (
        _with_matched_suffixes(
            forms.join(keyed_documents, keyed_forms, ["shelf"], index.key)
        )
        # Deduplicate documents that match several of a form's suffixes by keeping only the first match.
        .where("startswith(shelf, '*') OR shelf = get(matched_suffixes, 0)").drop(
            "shelf"
        )
    )


def match_forms(index: Index, forms: Forms, scored: bool = False) -> DataFrame:
    """Return one row per form and document matching all its conditions. An empty form matches every document.

    The output has `form_id`, `sort_by`, `first_hit`, the document columns, word `occurrences`, the phrase's
    `match_count` and `sites_matched`. If `scored`, it also includes the classic TF-IDF `score`.
    """
    candidates = []
    if forms.sought_terms() != {}:
        candidates.append(_candidates_by_text(index, forms, scored))
    if forms.may_lack_text():
        text_defaults = ["bigint(NULL) AS occurrences", "int(NULL) AS match_count"]
        score_defaults = ["0D AS text_score", "0D AS text_weights"] if scored else []
        candidates.append(
            _candidates_by_filter_key(index, forms).selectExpr(
                "*", *text_defaults, *score_defaults
            )
        )
    hits = (
        union_all(candidates)
        .withColumn("sites_matched", array_size("matched_suffixes"))
        .where(
            "NOT is_dated OR unix_micros(date_published) BETWEEN from_micros AND to_micros"
        )
        .where("array_size(suffixes) = 0 OR sites_matched > 0")
    )
    columns = ["form_id", "sort_by", "first_hit", *index.documents.columns]
    columns += ["occurrences", "match_count", "sites_matched"]
    if scored:
        raw_score_sql = "text_score + sites_matched * sites_matched / greatest(array_size(suffixes), 1) + int(is_dated)"
        weights_sql = "text_weights + array_size(suffixes) + int(is_dated)"
        columns.append(
            f"coalesce(try_divide({raw_score_sql}, sqrt({weights_sql})), 1) AS score"
        )
    return hits.selectExpr(*columns)
