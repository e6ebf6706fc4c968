"""Boolean queries built from clauses on any field, with AND, OR, NOT and boosts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    when,
)

from pressvault.functions.scoring import idf, length_norm
from pressvault.functions.text import term_set_filter
from pressvault.operators.frames import aggregate
from pressvault.operators.index import Index
from pressvault.sources.tables import create_literal_df


@dataclass(frozen=True)
class Term:
    """Match a word in a text field, using that field's analyser. A stop word matches nothing."""

    field_name: str
    word: str
    boost: float = 1.0


@dataclass(frozen=True)
class Range:
    """Match non-null values of a stored field within an inclusive range. None leaves that side unbounded."""

    field_name: str
    low: int | str | datetime | None = None
    high: int | str | datetime | None = None
    boost: float = 1.0

    def is_met(self) -> Column:
        value = col(self.field_name)
        condition = value.isNotNull()
        if self.low is not None:
            condition &= value >= self.low
        if self.high is not None:
            condition &= value <= self.high
        return condition


Clause = Term | Range


@dataclass(frozen=True)
class Query:
    """Match documents that satisfy every `must` clause and no `must_not` clause.

    `should` clauses raise the score; if `must` is empty, at least one of them has to match. If both are empty, every
    document not excluded by `must_not` matches.
    """

    must: Sequence[Clause] = ()
    should: Sequence[Clause] = ()
    must_not: Sequence[Clause] = ()

    @property
    def matches_all(self) -> bool:
        return not (self.must or self.should or self.must_not)


_CLAUSE_COLUMN_TYPES = {
    "clause_no": "int",
    "search_name": "string",
    "role": "string",
    "boost": "double",
    "field_name": "string",
    "term": "string",
    "must_count": "int",
    "scoring_count": "int",
}


def _analyze_single_term(index: Index, clause: Term) -> str:
    terms = index.analyze(clause.field_name, clause.word)
    if len(terms) > 1:
        raise ValueError(
            f"{clause.word!r} has the terms {terms}; give each its own clause."
        )
    return "".join(terms)


def _build_clause_rows(
    index: Index, queries: Mapping[str, Query]
) -> list[tuple[Clause, dict]]:
    rows = []
    for name, query in queries.items():
        must = query.must or ([] if query.should else [Range(index.key)])
        counts = {
            "must_count": len(must),
            "scoring_count": len(must) + len(query.should),
        }
        for role, clauses in (
            ("must", must),
            ("should", query.should),
            ("must_not", query.must_not),
        ):
            for clause in clauses:
                row = {
                    "clause_no": len(rows),
                    "search_name": name,
                    "role": role,
                    "boost": clause.boost,
                    **counts,
                }
                if isinstance(clause, Term):
                    row |= {
                        "field_name": clause.field_name,
                        "term": _analyze_single_term(index, clause),
                    }
                rows.append((clause, row))
    return rows


def _with_clause_weights(
    clauses: DataFrame, frequencies: DataFrame, document_count: int
) -> DataFrame:
    """Add each clause's normalised `weight`. Terms missing from the index still contribute to the query norm."""
    default_idf = when(isnull("term"), 1.0).otherwise(idf("0", document_count))
    query_norm_sql = "sqrt(sum(if(role = 'must_not', 0, power(idf * boost, 2))) OVER (PARTITION BY search_name))"
    return (
        clauses.join(frequencies, ["field_name", "term"], "left")
        .withColumn("idf", coalesce("idf", default_idf))
        .withColumn(
            "weight",
            expr(f"try_divide(idf * idf * boost / scoring_count, {query_norm_sql})"),
        )
    )


def run_queries(
    index: Index, queries: Mapping[str, Query], scored: bool = False
) -> DataFrame:
    """Run named queries in one pass, returning `search_name`, the document key and `clauses_matched`.

    If `scored`, also return a `score`: classic TF-IDF times the fraction of `must` and `should` clauses matched.
    Range clauses have a base weight of 1.
    """
    if not queries:
        raise ValueError("There is no query to run.")
    clause_rows = _build_clause_rows(index, queries)
    # One row per caller-supplied clause, so this is small enough to broadcast.
    clauses = create_literal_df(
        index.spark, _CLAUSE_COLUMN_TYPES, (row for _, row in clause_rows)
    )
    term_rows = [row for clause, row in clause_rows if isinstance(clause, Term)]
    lookup_args = sorted({row["field_name"] for row in term_rows}), term_set_filter(
        {row["term"] for row in term_rows}
    )
    if scored:
        postings, frequencies = index.with_frequencies(
            lambda source: source(*lookup_args)
        )
        clause_metadata = _with_clause_weights(clauses, frequencies, index.size)
    else:
        postings = index.entries(*lookup_args)
        clause_metadata = clauses
    normalized_tf = (sqrt("tf") * length_norm("field_length")).alias("fit")
    matches = postings.join(broadcast(clauses), ["field_name", "term"]).select(
        index.key, "clause_no", normalized_tf
    )
    if ranges := [
        when(clause.is_met(), row["clause_no"])
        for clause, row in clause_rows
        if isinstance(clause, Range)
    ]:
        matches = matches.union(
            index.documents.select(index.key, explode(array(*ranges)), lit(1.0))
        )
    documents = aggregate(
        matches.join(broadcast(clause_metadata), "clause_no").groupBy(
            "search_name", index.key
        ),
        is_hit="count_if(role = 'must') = max(must_count) AND count_if(role = 'must_not') = 0",
        clauses_matched="int(count(*))",
        **({"score": "sum(fit * weight) * count(*)"} if scored else {}),
    )
    return documents.where("is_hit").drop("is_hit")
