"""Reference tokenization, stemming and edit distance, implemented character by character."""

import unicodedata
from functools import cache


def kind(character):
    return unicodedata.category(character)[0]


@cache
def general(text):
    """Tokenize text into lowercase (position, term) pairs."""
    padded = f" {text or ''} "
    masked_chars = [
        (
            char
            if kind(char) in "LN"
            or char == "_"
            or (char in ".:'’" and kind(prev_char) == kind(next_char) == "L")
            or (char in ".,;'’" and kind(prev_char) == kind(next_char) == "N")
            else " "
        )
        for prev_char, char, next_char in zip(padded, padded[1:], padded[2:])
    ]
    return [
        (pos, token.lower())
        for pos, token in enumerate("".join(masked_chars).split())
        if len(token) <= 255
    ]


@cache
def german_stem(token):
    padded = f"  {token}"
    word = "".join(
        char
        for prev_prev_char, prev_char, char in zip(padded, padded[1:], token)
        if not (
            char == "e"
            and (
                prev_char in "ao"
                or (prev_char == "u" and prev_prev_char not in "aeiouyqäöü")
            )
        )
    )
    for letters, replacement in (
        ("ß", "ss"),
        ("äàáâ", "a"),
        ("öòóô", "o"),
        ("ïìíî", "i"),
        ("üùúû", "u"),
    ):
        word = "".join(replacement if letter in letters else letter for letter in word)
    step1_rules = [
        ("ern", 5),
        ("em", 4),
        ("en", 4),
        ("er", 4),
        ("es", 4),
        ("e", 3),
        ("s", 3),
    ]
    step2_rules = [("est", 5), ("er", 4), ("en", 4), ("st", 4)]
    for rules in (step1_rules, step2_rules):
        for suffix, length_threshold in rules:
            stem = word.removesuffix(suffix)
            if (
                stem != word
                and len(word) > length_threshold
                and (suffix[0] == "e" or stem[-1] in "bdfghklmnt")
            ):
                word = stem
                break
    return word


def german(text, stop_words):
    return [
        (pos, german_stem(term))
        for pos, term in general(text)
        if term not in stop_words
    ]


def is_consonant(word, i):
    return word[i] not in "aeiou" and (
        word[i] != "y" or i == 0 or not is_consonant(word, i - 1)
    )


def measure(word):
    return sum(
        is_consonant(word, i) and not is_consonant(word, i - 1)
        for i in range(1, len(word))
    )


def has_vowel(word):
    return not all(is_consonant(word, i) for i in range(len(word)))


def ends_cvc(word):
    return [is_consonant(word, i) for i in range(len(word))][-3:] == [
        True,
        False,
        True,
    ] and word[-1] not in "wxy"


def apply_longest_suffix_rule(word, rules, condition):
    pairs = [rule.partition(">")[::2] for rule in rules.split()]
    for suffix, replacement in sorted(pairs, key=lambda pair: -len(pair[0])):
        if word.endswith(suffix):
            stem = word.removesuffix(suffix)
            return (
                stem + replacement
                if condition(stem) and (suffix != "ion" or stem[-1:] in ("s", "t"))
                else word
            )
    return word


@cache
def porter(word):
    word = apply_longest_suffix_rule(word, "sses>ss ies>i ss>ss s", lambda stem: True)
    if word.endswith("eed"):
        word = apply_longest_suffix_rule(word, "eed>ee", measure)
    elif (stripped := apply_longest_suffix_rule(word, "ed ing", has_vowel)) != word:
        word = stripped
        ends_double_consonant = (
            len(word) > 1 and word[-1] == word[-2] and is_consonant(word, len(word) - 1)
        )
        if ends_double_consonant and word[-1] not in "lsz":
            word = word[:-1]
        elif word[-2:] in ("at", "bl", "iz") or (measure(word) == 1 and ends_cvc(word)):
            word += "e"
    word = apply_longest_suffix_rule(word, "y>i", has_vowel)
    word = apply_longest_suffix_rule(
        word,
        "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous ization>ize "
        "ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble logi>log",
        measure,
    )
    word = apply_longest_suffix_rule(
        word, "icate>ic ative alize>al iciti>ic ical>ic ful ness", measure
    )
    word = apply_longest_suffix_rule(
        word,
        "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize",
        lambda stem: measure(stem) > 1,
    )
    word = apply_longest_suffix_rule(
        word,
        "e",
        lambda stem: measure(stem) > 1 or (measure(stem) == 1 and not ends_cvc(stem)),
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def english(text, stop_words, protected_words):
    tokens = [(pos, term) for pos, term in general(text) if term not in stop_words]
    without_possessives = [
        (pos, term[:-2] if term.endswith(("'s", "’s")) else term)
        for pos, term in tokens
    ]
    return [
        (pos, term if term in protected_words or len(term) < 3 else porter(term))
        for pos, term in without_possessives
    ]


def positions_by_term(tokens):
    positions = {}
    for pos, term in tokens:
        positions.setdefault(term, []).append(pos)
    return positions


@cache
def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]
