"""Porter stemmer for English.

Follows M. F. Porter, "An algorithm for suffix stripping" (1980), with the amended `bli` and `logi` rules.
"""

import re

# Suffixes and their replacements for steps 2, 3 and 4 of the paper.
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"

# (suffix pattern, replacements, minimum measure of the stem). The leftmost match is the longest suffix.
_STEPS = [
    (re.compile(f"(?:{'|'.join(_STEP_2)})$"), _STEP_2, 1),
    (re.compile(f"(?:{'|'.join(_STEP_3)})$"), _STEP_3, 1),
    (re.compile(f"(?:{_STEP_4})$"), {}, 2),
]


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel in the word to `v` and each consonant to `c`."""
    pattern = ""
    for letter in word:
        pattern += (
            "v" if letter in "aeiou" or letter == "y" and pattern.endswith("c") else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = re.sub("(?:ed|ing)$", "", word)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def stem(word: str) -> str:
    """Stem a lowercase word. Words shorter than three characters are returned unchanged."""
    if len(word) < 3:
        return word
    word = _strip_participle_suffix(re.sub("(?<=ss)es$|(?<=i)es$|(?<!s)s$", "", word))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for suffix_pattern, replacements, min_measure in _STEPS:
        suffix = suffix_pattern.search(word)
        if suffix and _measure(word[: suffix.start()]) >= min_measure:
            word = word[: suffix.start()] + replacements.get(suffix[0], "")
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
