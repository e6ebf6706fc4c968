"""Text analysis: tokenisation, stop word removal and stemming.

Analysed text is an array of terms indexed by token position. A removed token is replaced with a `GAP` placeholder,
which preserves the positions that phrase search relies on.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from pressvault.functions.fields import ColumnOrName
from pressvault.parsing.arrays import to_python_list
from pressvault.parsing.porter import stem

TermFilter = Callable[[Column], Column]

GAP = ""
MAX_TOKEN_LENGTH = 255

# Matches letters, digits and underscores, allowing single punctuation marks inside, as in `www.example.org` and `3,5`.
# The quantifiers are possessive, because backtracking ones overflow the JVM stack on very long tokens.
_TOKEN_PATTERN = r"(?:\p{L}++(?:[.:'’]\p{L}++)*+|\p{N}++(?:[.,;'’]\p{N}++)*+|_)++"

# German normalisation: drop the e in ae, oe and ue, and fold accented vowels to ASCII.
_UMLAUT_E_PATTERN = "e(?<=[ao]e|(?<![aeiouyqäöü])ue)"
_ACCENTED = "äàáâöòóôïìíîüùúû"
_PLAIN = "aaaaooooiiiiuuuu"

# The two suffix-stripping steps of J. Savoy's light German stemmer (2006). Each leaves at least three characters.
_OUTER_SUFFIXES = "ern|em|en|er|es|e|(?<=[bdfghklmnt])s"
_INNER_SUFFIXES = "est|er|en|(?<=[bdfghklmnt])st"
_GERMAN_STEM_PATTERN = f"(?<![^ ])([^ ]{{3,}}?)(?=[es])(?:{_INNER_SUFFIXES})?(?:{_OUTER_SUFFIXES})?(?![^ ])"

_STEM_CACHE_SIZE = 1 << 18


def _transform_joined_terms(
    terms: Column, transform: Callable[[Column], Column]
) -> Column:
    """Apply `transform` once to the space-joined terms, which costs about half as much as applying it per term."""
    return split(transform(array_join(terms, " ")), " ")


def filter_terms(terms: ColumnOrName, predicate: TermFilter) -> Column:
    """Replace terms that do not satisfy `predicate` with `GAP`."""
    return F.transform(terms, lambda term: when(predicate(term), term).otherwise(GAP))


@lru_cache(maxsize=16)
def _cached_literals(words: frozenset[str]) -> tuple[Column, ...]:
    """Return literal columns for `words`. Cached, as each takes several JVM calls and plans often reuse stop words."""
    return tuple(map(lit, sorted(words)))


@dataclass(frozen=True)
class TermSet:
    """A `TermFilter` for a fixed set of terms, which an index can look up directly instead of scanning all terms."""

    terms: frozenset[str]

    def __call__(self, term: Column) -> Column:
        return term.isin(*_cached_literals(self.terms))


def term_set_filter(terms: Collection[str]) -> TermSet:
    return TermSet(frozenset(terms))


def mask_words(terms: ColumnOrName, words: Collection[str]) -> Column:
    """Replace the given lowercase words with `GAP`."""
    return filter_terms(terms, lambda term: ~term_set_filter(words)(term))


def remove_gaps(terms: ColumnOrName) -> Column:
    return array_remove(terms, GAP)


def general_terms(text: ColumnOrName) -> Column:
    """Split text into lowercase, language-neutral tokens. Tokens longer than `MAX_TOKEN_LENGTH` become `GAP`."""
    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return _transform_joined_terms(
        filter_terms(tokens, lambda token: length(token) <= MAX_TOKEN_LENGTH), lower
    )


def _stem_german(words: Column) -> Column:
    normalized = replace(
        regexp_replace(words, _UMLAUT_E_PATTERN, ""), lit("ß"), lit("ss")
    )
    return regexp_replace(
        translate(normalized, _ACCENTED, _PLAIN), _GERMAN_STEM_PATTERN, "$1"
    )


def analyze_german(terms: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Mask stop words in `general_terms` output, then normalise and lightly stem: `häuser` becomes `haus`."""
    return _transform_joined_terms(mask_words(terms, stop_words), _stem_german)


def to_english(
    terms: ColumnOrName,
    stop_words: Collection[str],
    protected_words: Collection[str] = (),
) -> Column:
    """Mask stop words in `general_terms` output, strip possessives, then Porter-stem all but `protected_words`."""
    protected_words = frozenset(protected_words)

    @arrow_udf("string")
    def porter_stem_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(_STEM_CACHE_SIZE)(
            lambda word: word if word in protected_words else stem(word)
        )
        for texts in batches:
            stemmed = [
                text and " ".join(map(cached_stem, text.split(" ")))
                for text in to_python_list(texts)
            ]
            yield pa.array(stemmed, pa.string())

    return _transform_joined_terms(
        mask_words(terms, stop_words),
        lambda words: porter_stem_udf(regexp_replace(words, "['’]s(?![^ ])", "")),
    )


def terms_with_positions(terms_col: str) -> Column:
    """Return the terms in `terms_col` as `(term, pos)` structs in position order, excluding gaps."""
    return expr(_terms_with_positions_sql(terms_col))


def _terms_with_positions_sql(terms_col: str) -> str:
    return f"filter(transform({terms_col}, (term, pos) -> struct(term, pos)), token -> token.term != '{GAP}')"


def group_positions_by_term(terms_col: str) -> Column:
    """Return a `(term, positions)` struct for each distinct term in `terms_col`, sorted by term.

    Sorting within the row and splitting at term boundaries avoids the shuffle that explode and groupBy would need.
    `transform(array(value), name -> ...)[0]` binds a value to a name so it is evaluated once, not once per element.
    """
    return expr(f"""
        transform(array(sort_array({_terms_with_positions_sql(terms_col)})), tokens ->
            transform(array(
                filter(sequence(0, array_size(tokens)), i -> NOT get(tokens, i - 1).term <=> get(tokens, i).term)
            ), edges ->
                transform(slice(edges, 2, array_size(edges)), (stop, n) -> struct(
                    tokens[stop - 1].term AS term,
                    transform(sequence(edges[n], stop - 1), i -> tokens[i].pos) AS positions
                ))
            )[0]
        )[0]""")
