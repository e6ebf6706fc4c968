"""Trigrams used as equi-join keys to find candidate terms for wildcard and fuzzy queries.

The gram functions take column names and return an array of `(gram, place)`. Words are padded on both sides with two
spaces, which never occur in a term. Each term also gets one gram that encodes its length, so that a query too broad
to require any trigram still has a join key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pressvault.functions.text import MAX_TOKEN_LENGTH


def _trigrams_sql(word: str) -> str:
    gram = f"substring(concat('  ', {word}, '  '), n, 3)"
    return f"transform(sequence(1, length({word}) + 2), n -> struct({gram} AS gram, n AS place))"


def _length_grams_sql(lengths: str) -> str:
    gram = f"concat('length ', least(n, {MAX_TOKEN_LENGTH}))"
    return f"array_distinct(transform({lengths}, n -> struct({gram} AS gram, int(NULL) AS place)))"


def grams_of_term(term: str) -> Column:
    return expr(
        f"concat({_trigrams_sql(term)}, {_length_grams_sql(f'array(length({term}))')})"
    )


def wildcard_grams(pattern: str) -> Column:
    """Return the trigrams required to match a `*`/`?` pattern, falling back to grams for the lengths it allows."""
    literal_trigrams = (
        f"filter({_trigrams_sql(pattern)}, piece -> piece.gram NOT RLIKE '[*?]')"
    )
    min_length = f"length(replace({pattern}, '*', ''))"
    lengths = f"sequence({min_length}, if(contains({pattern}, '*'), {MAX_TOKEN_LENGTH}, {min_length}))"
    return expr(
        f"if(array_size({literal_trigrams}) > 0, {literal_trigrams}, {_length_grams_sql(lengths)})"
    )


def min_shared_grams_sql(length: str, other_length: str, max_edits: str) -> str:
    """Build SQL for the minimum trigram overlap of two words within `max_edits`. One edit changes at most three."""
    return f"(greatest({length}, {other_length}) + 2 - 3 * {max_edits})"


def fuzzy_grams(word: str, max_edits: str) -> Column:
    """Return a word's trigrams, plus grams for the lengths at which a term within `max_edits` may share no trigram."""
    candidate_lengths = (
        f"sequence(length({word}) - {max_edits}, length({word}) + {max_edits})"
    )
    zero_overlap_lengths = f"filter({candidate_lengths}, n -> n > 0 AND {min_shared_grams_sql(f'length({word})', 'n', max_edits)} <= 0)"
    return expr(
        f"concat({_trigrams_sql(word)}, {_length_grams_sql(zero_overlap_lengths)})"
    )
