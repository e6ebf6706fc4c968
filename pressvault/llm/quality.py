"""Rule-based quality filtering, run as a cascade that short-circuits on the first rejection.

Each rule's cost and selectivity are profiled on a sample, and the rules are ordered by rejections per second.
The sample affects only the evaluation order: the result is the same as applying every rule to every document.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pressvault.llm.tables import (
    repartition_small_input,
    text_bytes,
    unpack_row_struct,
    pack_row_struct,
)
from pressvault.parsing.arrays import to_python_list

# `Text` metrics that `apply_rules` can return as columns.
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("•", "‣", "◦", "- ", "* "))
_ELLIPSES = (b"...", "…".encode())
_ASCII_NON_LETTERS = bytes(
    byte for byte in range(128) if not chr(byte).isalpha() and byte not in _WHITESPACE
)
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]+"
)


class Text:
    """A document's UTF-8 bytes with lazily computed text metrics."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        """Words, split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.translate(None, _WHITESPACE).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated trigram, including its first occurrence."""
        first_index_by_trigram: dict[tuple, int] = {}
        first_indices = list(
            map(
                first_index_by_trigram.setdefault,
                zip(self.words, self.words[1:], self.words[2:]),
                count(),
            )
        )
        if len(first_index_by_trigram) == len(first_indices):
            return 0
        first_indices = np.array(first_indices)
        return int(
            np.count_nonzero(
                np.convolve(np.bincount(first_indices)[first_indices] > 1, [1, 1, 1])
            )
        )

    @property
    def n_letter_words(self) -> int:
        """Number of words containing an ASCII letter or a non-ASCII character."""
        return len(self.data.translate(None, _ASCII_NON_LETTERS).split())

    @property
    def n_capital_words(self) -> int:
        return sum(map(str.isupper, self.data.decode(errors="replace").split()))

    @property
    def has_odd_word_length(self) -> bool:
        """Whether the mean word length is below 3 or above 10. Text mostly in unspaced scripts has no upper limit."""
        if self.word_chars <= 10 * self.n_words:
            return self.word_chars < 3 * self.n_words
        return (
            2
            * sum(
                map(
                    len,
                    _UNSPACED_SCRIPT_PATTERN.findall(
                        self.data.decode(errors="replace")
                    ),
                )
            )
            <= self.word_chars
        )

    def many_lines(self, num_matches: int, max_fraction: float) -> bool:
        """Return whether `num_matches` exceeds `max_fraction` of all lines. Up to two matches are always allowed."""
        return num_matches > max(2, max_fraction * len(self.lines))


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[Text], bool]


# Thresholds follow Rae et al. (2021), omitting the English stop word check and the maximum document length.
RULES = (
    QualityRule("few_words", lambda text: text.n_words < 50),
    QualityRule(
        "repeated_words", lambda text: 100 * text.n_repeat_words > 50 * text.n_words
    ),
    QualityRule("repeated_lines", lambda text: text.many_lines(text.n_dup_lines, 0.3)),
    QualityRule("word_length", lambda text: text.has_odd_word_length),
    QualityRule("symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    QualityRule("few_letters", lambda text: text.n_letter_words < 0.8 * text.n_words),
    QualityRule("capitals", lambda text: text.n_capital_words > 0.5 * text.n_words),
    QualityRule(
        "bullets",
        lambda text: text.many_lines(
            sum(line.lstrip().startswith(_BULLETS) for line in text.lines), 0.9
        ),
    ),
    QualityRule(
        "ellipses",
        lambda text: text.many_lines(
            sum(line.rstrip().endswith(_ELLIPSES) for line in text.lines), 0.3
        ),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its `cost` (mean seconds per text) and `selectivity` (rejection rate among texts that reach it)."""

    rule: QualityRule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Profile each rule on about `sample_size` random documents and order the rules by rejection rate per unit cost.

    Rules are chosen greedily on the texts that pass all earlier rules, so redundant rules run late. Ties are broken
    by lower cost, then by position in `rules`.
    """

    @arrow_udf("array<struct<rejects: boolean, seconds: double>>")
    def profile_rules(texts: pa.Array) -> pa.Array:
        profiles = [
            [_time_rule(rule, data) for rule in rules] for data in to_python_list(texts)
        ]
        return pa.array(
            profiles,
            pa.list_(pa.struct({"rejects": pa.bool_(), "seconds": pa.float64()})),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed
    )
    profiles = sample.select(profile_rules(text_bytes())).toArrow()[0].combine_chunks()
    shape = len(profiles), len(rules)
    rejections, seconds = (
        field.to_numpy(zero_copy_only=False).reshape(shape)
        for field in profiles.flatten().flatten()
    )
    costs = np.maximum(seconds.sum(axis=0) / max(len(profiles), 1), 1e-9)

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = rejections.sum(axis=0) / max(len(rejections), 1)
        best_index = max(
            remaining, key=lambda i: (rejection_rates[i] / costs[i], -costs[i])
        )
        steps.append(
            CascadeStep(
                rules[best_index],
                float(costs[best_index]),
                float(rejection_rates[best_index]),
            )
        )
        remaining.remove(best_index)
        rejections = rejections[~rejections[:, best_index]]
    return steps


def _time_rule(rule: QualityRule, data: bytes) -> tuple[bool, float]:
    start = time.thread_time()
    return bool(rule.rejects(Text(data))), time.thread_time() - start


def apply_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep], metrics: Sequence[str] = ()
) -> DataFrame:
    """Add a `kept` column that is true where no rule rejects the text, plus one column for each of `metrics`.

    Existing columns with these names are overwritten. Each row is evaluated independently on its full text, so IDs and
    duplicates have no effect. Null text is treated as empty, and `RULES` reject both. Empty input produces empty output.
    """
    predicates = [step.rule.rejects for step in cascade]

    def evaluate_text(text: Text) -> tuple:
        return *(getattr(text, name) for name in metrics), not any(
            rejects(text) for rejects in predicates
        )

    @arrow_udf(", ".join([*(f"{name} long" for name in metrics), "kept boolean"]))
    def run_cascade(texts: pa.Array) -> pa.Array:
        fields = {**dict.fromkeys(metrics, pa.int64()), "kept": pa.bool_()}
        return pa.array(
            [evaluate_text(Text(data)) for data in to_python_list(texts)],
            pa.struct(fields),
        )

    # Mark the UDF nondeterministic, or Spark inlines it into a downstream filter on `kept` and evaluates it twice.
    evaluated = pack_row_struct(
        repartition_small_input(docs),
        run_cascade.asNondeterministic()(text_bytes()).alias("verdict"),
    )
    return unpack_row_struct(
        evaluated, **{name: col("verdict")[name] for name in [*metrics, "kept"]}
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows that pass all rules, preserving the input schema. See `apply_rules` for edge cases."""
    evaluated = apply_rules(
        pack_row_struct(docs, col("text")), plan_cascade(docs, rules, sample_size)
    )
    return unpack_row_struct(evaluated.where("kept"))
