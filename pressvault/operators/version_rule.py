"""Change detection that decides whether a capture is a new version, for single captures and for ordered slices of them.

Each capture is compared with its page's head, the last accepted capture. For a given slice, incoming heads fall into a
small number of equivalence classes, so the slice's effect on any head can be summarized compactly.
"""

from collections.abc import Iterable, Sequence
from itertools import product
from typing import Any, NamedTuple

ACCEPTED_REASONS = ("first", "article_new", "size_changed")

_MERGE_INTERVAL = 256

# (time, size, article digest). The digest is None if the capture has no article.
Capture = tuple[int, int, bytes | None]


class HeadState(NamedTuple):
    """The state tracked for each page. The defaults represent a page with no previous captures."""

    version_no: int = 0
    time: int | None = None
    size: int | None = None
    article: bytes | None = None


# Maps each probe head to its state after the slice. The resulting `version_no` is the number of versions added.
SliceSummary = dict[HeadState, HeadState]


def classify_capture(head: HeadState, capture: Capture) -> tuple[str, HeadState]:
    """Return the reason for accepting or rejecting a capture, and the resulting head."""
    time, size, article = capture
    if article is not None:
        reason = "article_same" if article == head.article else "article_new"
    else:
        reason = (
            "same_date"
            if time == head.time
            else "same_size" if size == head.size else "size_changed"
        )
    if reason not in ACCEPTED_REASONS:
        return reason, head
    return "first" if head.time is None else reason, HeadState(
        head.version_no + 1, time, size, article or head.article
    )


def apply_captures(head: HeadState, captures: Iterable[Capture]) -> HeadState:
    for capture in captures:
        head = classify_capture(head, capture)[1]
    return head


def _build_probe_heads(captures: Sequence[Capture]) -> set[HeadState]:
    """Return a representative incoming head for each equivalence class of a slice. None stands for any other value.

    The head's article only affects the first capture with an article. Its time and size only matter until a capture is
    accepted. Among captures without an article, the first is accepted unless it matches the head's time or size; then
    the first that differs in that field is, unless it matches the head's other field. By then both values are known.
    """

    def first_or_none(values: Iterable[Any]) -> Any:
        return next(iter(values), None)

    non_article_captures = [capture for capture in captures if capture[2] is None]
    first_time, first_size, _ = first_or_none(non_article_captures) or (
        None,
        None,
        None,
    )
    times = {
        None,
        first_time,
        first_or_none(
            time for time, size, _ in non_article_captures if size != first_size
        ),
    }
    sizes = {
        None,
        first_size,
        first_or_none(
            size for time, size, _ in non_article_captures if time != first_time
        ),
    }
    articles = {
        None,
        first_or_none(article for _, _, article in captures if article is not None),
    }
    return {HeadState(0, *values) for values in product(times, sizes, articles)}


def _compose_heads(head: HeadState, delta: HeadState) -> HeadState:
    if not delta.version_no:
        return head
    return HeadState(
        head.version_no + delta.version_no,
        delta.time,
        delta.size,
        delta.article or head.article,
    )


def summarize(captures: Sequence[Capture]) -> SliceSummary:
    """Apply a slice to each of its probe heads (at most 18). Probes converge quickly, and equal states are computed once."""
    heads = {probe: probe for probe in _build_probe_heads(captures)}
    for start in range(0, len(captures), _MERGE_INTERVAL):
        chunk = captures[start : start + _MERGE_INTERVAL]
        transitions = {
            state: apply_captures(HeadState(0, *state), chunk)
            for state in {head[1:] for head in heads.values()}
        }
        heads = {
            probe: _compose_heads(head, transitions[head[1:]])
            for probe, head in heads.items()
        }
    return heads


def apply_summary(head: HeadState, summary: SliceSummary) -> HeadState:
    """Compute the result of `apply_captures` for a slice using only its summary."""
    probe_values = list(zip(*summary))[1:]
    probe = HeadState(
        0,
        *(
            value if value in candidates else None
            for value, candidates in zip(head[1:], probe_values)
        )
    )
    return _compose_heads(head, summary[probe])
