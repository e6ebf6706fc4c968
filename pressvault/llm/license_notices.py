"""Select candidate passages of a text for comparison with licence templates.

The cosine similarity of a passage and a template is at most the product of the norms of their unit vectors, restricted
to the terms they share. Passages are pruned by this upper bound, which holds for any templates and any threshold.

Spans of consecutive lines are limited to the template's word count divided by the squared threshold. At roughly that
length, the rest of the span would pull even a full copy of the template below the threshold.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import regex

WORD = r"\p{L}++|[0-9]++(?:\.[0-9]++)?"
# Stop words: these can appear in any licence statement, so they do not help identify the licence.
LICENSE_STATEMENT_WORDS = frozenset(
    "a an and are available code content distributed file is licenced licensed of project released terms the this "
    "under work".split()
)

_WORD_PATTERN = regex.compile(WORD)
_LINE_END_PATTERN = regex.compile(r"\n|(?<=[.!?])[ \t]")
_PARAGRAPH_END_PATTERN = regex.compile(r"\n[ \t\r]*+\n")
# Tolerance that prevents rounding errors from pruning a passage exactly at the threshold.
_EPSILON = 1e-6

Term = str | tuple[str, ...]
TemplateEntry = tuple[int, str, int, float, float]


def _words(text: str) -> list[str]:
    normalized = text.lower().replace("licence", "license")
    return [
        word
        for word in _WORD_PATTERN.findall(normalized)
        if word not in LICENSE_STATEMENT_WORDS
    ]


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return (counts > 0) + np.log(np.maximum(counts, 1))


class _LineSpans:
    """Index of spans of two or more lines. Unigrams and bigrams are interleaved so that each span is a slice."""

    def __init__(
        self, lines: list[list[str]], idfs: dict[Term, float], unknown_idf: float
    ) -> None:
        self._words = words = list(chain.from_iterable(lines))
        terms = chain(chain.from_iterable(zip(words, pairwise(words))), words[-1:])
        self._numbers: dict[Term, int] = {}
        self._terms = np.fromiter(
            (self._numbers.setdefault(term, len(self._numbers)) for term in terms),
            np.int64,
        )
        self._idfs = np.array([idfs.get(term, unknown_idf) for term in self._numbers])
        bounds = 2 * np.cumsum([0, *map(len, lines)])
        self._starts = bounds[:-1]
        self._stops = bounds[1:] - 1

        # For each position, record the number of prior occurrences of its term and the position of the latest one.
        order = np.argsort(self._terms, kind="stable")
        prior_counts = np.arange(len(order)) - np.searchsorted(
            self._terms[order], self._terms[order]
        )
        self._repeats = np.empty_like(order)
        self._previous = np.empty_like(order)
        self._repeats[order], self._previous[order] = prior_counts, np.where(
            prior_counts > 0, np.roll(order, 1), -1
        )

    def closest(
        self, template: dict[Term, float], max_words: int, min_cosine_sq: float
    ) -> list[str]:
        """Return the words of the span with the highest cosine similarity to the unit vector `template`.

        Return an empty list if no span's squared similarity exceeds `min_cosine_sq`.
        """
        weights = np.zeros(len(self._numbers))
        for term in template.keys() & self._numbers.keys():
            weights[self._numbers[term]] = template[term]
        prefix_counts = np.zeros(len(weights), np.int64)
        prefix_end = 0
        best_span, best_score = [], min_cosine_sq
        for line in self._first_lines(weights, 2 * max_words, min_cosine_sq):
            start = self._starts[line]
            stops = self._stops[
                line + 1 : np.searchsorted(self._stops, start + 2 * max_words)
            ]
            if not len(stops):
                continue
            np.add.at(prefix_counts, self._terms[prefix_end:start], 1)
            prefix_end = start
            terms = self._terms[start : stops[-1]]
            counts = self._repeats[start : stops[-1]] - prefix_counts[terms]
            old_tfidf = _sublinear_tf(counts) * self._idfs[terms]
            new_tfidf = _sublinear_tf(counts + 1) * self._idfs[terms]
            dot_products = np.cumsum((new_tfidf - old_tfidf) * weights[terms])
            sq_norms = np.cumsum(new_tfidf**2 - old_tfidf**2)
            scores = (dot_products**2 / sq_norms)[stops - start - 1]
            if scores.max() > best_score:
                best_span = self._words[start // 2 : stops[scores.argmax()] // 2 + 1]
                best_score = scores.max()
        return best_span

    def _first_lines(
        self, weights: np.ndarray, reach: int, min_cosine_sq: float
    ) -> np.ndarray:
        """Return the indices of the lines at which a matching span could start.

        Such a line contains a template term and has enough template weight within `reach` terms of its start.
        """
        positions = np.flatnonzero(weights[self._terms])
        sq_weights = weights[self._terms[positions]] ** 2
        n_bins = len(self._starts) + 1
        # A position contributes to a line only if it is the first occurrence of its term from the start of that line.
        first_line = np.searchsorted(
            self._starts,
            np.maximum(self._previous[positions], positions - reach),
            "right",
        )
        stop_line = np.searchsorted(self._starts, positions, "right")
        coverage = np.cumsum(
            np.bincount(first_line, sq_weights, n_bins)
            - np.bincount(stop_line, sq_weights, n_bins)
        )
        lines = np.unique(stop_line - 1)
        return lines[coverage[lines] >= min_cosine_sq]


class NoticeFinder:
    """Extracts candidate licence notices from texts.

    `entries` has one `(template_id, term, count, idf, weight)` tuple per component of the templates' unit vectors.
    """

    def __init__(
        self, entries: Iterable[TemplateEntry], min_cosine: float, unknown_idf: float
    ) -> None:
        self._least_share = min_cosine * abs(min_cosine) - _EPSILON
        self._units: dict[Term, dict[int, float]] = defaultdict(dict)
        self._templates: dict[int, dict[Term, float]] = defaultdict(dict)
        self._idfs = {}
        self._unknown_idf = unknown_idf
        self._word_counts = Counter()
        for template_id, raw_term, count, idf, weight in entries:
            term = tuple(raw_term.split(" ")) if " " in raw_term else raw_term
            self._units[term][template_id] = self._templates[template_id][term] = weight
            self._idfs[term] = idf
            self._word_counts[template_id] += count * isinstance(term, str)

    def notices(self, text: str, is_license_file: bool | None) -> list[str]:
        """Return each passage of `text` that may match a template, as a string of normalised words."""
        words = _words(text)
        template_ids = self._within_reach(words)
        if not template_ids:
            return []
        lines = _LINE_END_PATTERN.split(text)
        paragraphs = _PARAGRAPH_END_PATTERN.split(text)
        text_words = set(words)
        words_by_segment = {
            segment: words if segment == text else _words(segment)
            for segment in {*lines, *paragraphs}
        }
        candidates = [
            segment
            for segment, segment_words in words_by_segment.items()
            if self._is_close(segment_words)
        ]
        passages = [
            words_by_segment[segment]
            for segment in candidates
            if is_license_file or not self._is_stray_word(segment, text_words)
        ]
        if is_license_file and self._is_close(words):
            passages.append(words)
        spans = _LineSpans(
            list(filter(None, map(words_by_segment.get, lines))),
            self._idfs,
            self._unknown_idf,
        )
        for template_id in template_ids:
            max_words = int(
                self._word_counts[template_id] / max(self._least_share, _EPSILON)
            )
            passages.append(
                spans.closest(
                    self._templates[template_id], max_words, self._least_share
                )
            )
        return sorted({" ".join(passage) for passage in passages if passage})

    def _is_close(self, words: list[str]) -> bool:
        """Return whether the upper bound on a passage's cosine similarity reaches the threshold for any template."""
        templates = [
            self._templates[template_id] for template_id in self._within_reach(words)
        ]
        if not templates:
            return False
        counts = Counter(chain(words, pairwise(words))).items()
        sq_tfidf = {
            term: ((1 + math.log(n)) * self._idfs.get(term, self._unknown_idf)) ** 2
            for term, n in counts
        }
        threshold = self._least_share * sum(sq_tfidf.values())
        overlaps = (
            (weights, weights.keys() & sq_tfidf.keys()) for weights in templates
        )
        return any(
            sum(map(sq_tfidf.get, terms)) * sum(weights[t] ** 2 for t in terms)
            >= threshold
            for weights, terms in overlaps
        )

    def _is_stray_word(self, segment: str, text_words: set[str]) -> bool:
        """Return whether `segment` is a single word whose candidate templates all have words missing from the text.

        This filters out false positives such as the German sentence "Mit."
        """
        return len(_WORD_PATTERN.findall(segment)) == 1 and not any(
            all(
                term in text_words
                for term in self._templates[template_id]
                if isinstance(term, str)
            )
            for template_id in self._within_reach(_words(segment))
        )

    def _within_reach(self, words: list[str]) -> list[int]:
        """Return the ids of the templates that share enough term weight with `words` for a match to be possible."""
        coverage = Counter()
        for term in self._units.keys() & chain(words, pairwise(words)):
            for template_id, weight in self._units[term].items():
                coverage[template_id] += weight * weight
        return [
            template_id
            for template_id, sq_norm in coverage.items()
            if sq_norm >= self._least_share
        ]
