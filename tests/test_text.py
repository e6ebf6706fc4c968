import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressvault.functions.text import general_terms, to_english, analyze_german
from pressvault.parsing.porter import stem
from tests.brute_force import words
from tests.support import evaluate_column_function


def positioned(terms):
    return [(pos, term) for pos, term in enumerate(terms or []) if term]


def test_general_terms(spark):
    cases = {
        "text/html; charset=UTF-8": ["text", "html", "charset", "utf", "8"],
        "www.Example.org 3,5 a,b 1:2 x..y a.1": [
            "www.example.org",
            "3,5",
            "a",
            "b",
            "1",
            "2",
            "x",
            "y",
            "a",
            "1",
        ],
        f"{'𝐚' * 255} {'a1' * 100_000} b": ["𝐚" * 255, "", "b"],
        None: None,
    }
    assert evaluate_column_function(spark, general_terms, cases) == list(cases.values())


def test_german_terms(spark):
    cases = {
        "Die wandernden Helme aus Aragonien": ["", "wandernd", "helm", "", "aragoni"],
        "Häuser Haeuser Straße Quelle neue": ["haus", "haus", "strass", "quell", "neu"],
    }
    assert evaluate_column_function(
        spark, lambda text: analyze_german(general_terms(text), {"die", "aus"}), cases
    ) == list(cases.values())


def test_english_terms(spark):
    texts = ["The archive's running ponies", "Thing’s things is", None]
    actual = evaluate_column_function(
        spark, lambda text: to_english(general_terms(text), {"the"}, {"things"}), texts
    )
    assert actual == [["", "archiv", "run", "poni"], ["thing", "things", "is"], None]


def test_tokenizer_matches_reference_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aZßİΣ𝐚山1²٣_ .:,;'’-́\xa0\n🙂", k=30)) for _ in range(2000)
    ]
    assert list(
        map(positioned, evaluate_column_function(spark, general_terms, texts))
    ) == list(map(words.general, texts))


def test_german_stemmer_matches_reference_on_short_words(spark):
    suffixes = [
        "".join(letters)
        for length in range(6)
        for letters in product("ernstu", repeat=length)
    ]
    texts = [
        " ".join(prefix + suffix for suffix in suffixes)
        for prefix in ("", "a", "q", "𝐚𝐛", "äß", "bad")
    ]
    actual = evaluate_column_function(
        spark, lambda text: analyze_german(general_terms(text), ()), texts
    )
    assert list(map(positioned, actual)) == [words.german(text, ()) for text in texts]


@pytest.mark.parametrize(
    "pair",
    "caresses:caress ties:ti feed:feed agreed:agre bled:bled motoring:motor sized:size hopping:hop falling:fall "
    "filing:file happy:happi sky:sky relational:relat generalizations:gener adoption:adopt controlling:control "
    "possibly:possibl archaeology:archaeolog".split(),
)
def test_porter_stemmer_matches_published_examples(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


@settings(max_examples=1000, deadline=None)
@given(
    st.text("abeylstw", min_size=1, max_size=5),
    st.lists(
        st.sampled_from(
            "s ies ed ing eed y ation al ion ement ful ness e l bli logi ize".split()
        ),
        max_size=3,
    ),
)
def test_porter_stemmer_matches_reference(prefix, suffixes):
    word = prefix + "".join(suffixes)
    assert stem(word) == (word if len(word) < 3 else words.porter(word))
