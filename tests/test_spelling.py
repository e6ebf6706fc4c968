"""Compare the trigram filters with brute-force matching of every search against every term."""

import random
from fnmatch import fnmatchcase
from itertools import product

from pressvault.operators import spelling
from pressvault.operators.index import ScannedIndex
from pressvault.operators.inexact import fuzzy_matches
from pressvault.queries.inputs import build_spelling_index
from pressvault.sources.tables import create_literal_df
from tests.brute_force.words import edit_distance
from tests.support import collect_sorted_tuples

WORDS = {"word": "string", "max_edits": "int"}
TERMS = [
    "".join(letters)
    for length in range(1, 6)
    for letters in product("abü", repeat=length)
] + ["a_b", "a" * 255]


def create_scanned_index(spark, *texts):
    rows = [
        {"url": str(doc_id), "body_text": text} for doc_id, text in enumerate(texts)
    ]
    return ScannedIndex(
        create_literal_df(spark, {"url": "string", "body_text": "string"}, rows)
    )


def table(spark, schema, rows):
    return create_literal_df(spark, schema, (dict(zip(schema, row)) for row in rows))


def test_wildcard_expansion_matches_brute_force(spark):
    rng = random.Random(0)
    patterns = {"".join(rng.choices("aAbü*?", k=rng.randint(1, 6))) for _ in range(200)}
    patterns |= {"", "*", "a_?", "a%", "a\\", "a b", "?" * 255, "?" * 300 + "*"}
    patterns_df = table(spark, {"pattern": "string"}, zip([*patterns, "*", None]))
    matches_df = spelling.expand_wildcard_terms(
        create_scanned_index(spark, " ".join(TERMS)), patterns_df
    )
    expected = [
        (pattern, term)
        for pattern, term in product(patterns, TERMS)
        if fnmatchcase(term, pattern.lower())
    ]
    assert collect_sorted_tuples(matches_df, "pattern", "term") == sorted(expected)


def test_fuzzy_expansion_matches_brute_force(spark):
    rng = random.Random(0)
    words = {
        ("".join(rng.choices("abÜx", k=rng.randint(0, 7))), rng.randint(0, 3))
        for _ in range(150)
    }
    matches_df = spelling.expand_fuzzy_terms(
        create_scanned_index(spark, " ".join(TERMS)),
        table(spark, WORDS, [*words, (None, 1), ("a", None)]),
    )
    distances = [
        (*search, term, edit_distance(search[0].lower(), term))
        for search, term in product(words, TERMS)
    ]
    assert collect_sorted_tuples(matches_df, *WORDS, "term", "edits") == sorted(
        row for row in distances if row[3] <= row[1]
    )


def test_trigram_filters_prune_most_dictionary_terms(spark, data_root):
    index = build_spelling_index(spark, f"{data_root}/sf0.01")
    wildcard_candidates = spelling.pattern_candidates(
        index, table(spark, {"pattern": "string"}, [("*haus",)])
    )
    fuzzy_candidates = spelling.spelling_candidates(
        index, table(spark, WORDS, [("brucke", 2)])
    )
    for candidates in (wildcard_candidates, fuzzy_candidates):
        assert (
            0
            < candidates.where("is_candidate").count()
            < index.dictionary(["body"]).count() / 20
        )


def test_fuzzy_matches_deduplicates_search_words(spark):
    hits_df = fuzzy_matches(
        create_scanned_index(spark, "Haus Maus Laut Haus"),
        table(spark, WORDS, [("haus", 0), ("haus", 1)]),
    )
    assert collect_sorted_tuples(
        hits_df, "word", "best_term", "edits", "occurrences"
    ) == [("haus", "haus", 0, 3)]


def test_suggestions_rank_by_edit_distance_then_frequency(spark):
    index = create_scanned_index(spark, "Haus Maus Laus ab", "Haus Maus an", "Maus an")
    forms = table(
        spark,
        {"form_id": "bigint", "word": "string"},
        [(1, "Raus Haus Maus ab"), (2, None)],
    )
    assert collect_sorted_tuples(
        spelling.suggest_spellings(index, forms), "term", "doc_count", "suggestion"
    ) == [
        ("ab", 1, None),
        ("haus", 2, "maus"),
        ("maus", 3, None),
        ("raus", 0, "maus"),
    ]
