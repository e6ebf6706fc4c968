import hashlib
import random
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressvault.llm import queries
from pressvault.llm.suffix_dedup import remove_repeated_substrings
from pressvault.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    slice_outside_ranges,
    generate_text,
    find_repeated_ranges,
    runs_of,
)
from tests.support import collect_rows, collect_sorted_tuples


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 30, b"ab" * 9, b"\x00", b"\xff", b"c"]), max_size=30
    ),
    st.integers(8, 70),
)
def test_deep_shallow_sort_matches_naive_suffix_ranks(parts, depth):
    data = b"".join(parts) + bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 3, data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, starts % 3, depth)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    result = remove_repeated_substrings(
        documents(spark, texts), min_bytes, as_bytes=True, **options
    )
    rows = collect_rows(result.orderBy("doc_id"))
    expected_ranges = find_repeated_ranges(texts, min_bytes)
    assert list(map(runs_of, rows)) == expected_ranges
    assert [row["text"] or b"" for row in rows] == [
        b"".join(slice_outside_ranges(*pair)) for pair in zip(texts, expected_ranges)
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample):
    expected = []
    for row, ranges in zip(
        sample, find_repeated_ranges([row["text"] for row in sample], 200)
    ):
        n_bytes = len(row["text"].encode())
        remaining_bytes = b"".join(slice_outside_ranges(row["text"], ranges))
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(remaining_bytes),
                len(ranges),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    result = queries.suffix_dedup(spark, sample_dir)
    assert (
        collect_sorted_tuples(
            result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_boundary_edge_case_and_long_texts_match_brute_force(spark):
    ascii_text = generate_text(1, 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:200]
    below_threshold = ascii_text[200:399]
    split_text = ascii_text[400:700]
    long_text = generate_text(2, 40_000)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            long_text,
            long_text[55_000:140_000],
            generate_text(3, 60) * 2,
            *EDGE_CASE_TEXTS,
        ],
        200,
    )


def test_splitting_skewed_anchors_finds_all_repeats(spark, skewed):
    rng = random.Random(0)
    passage = generate_text(4, 16)
    parts = [passage[rng.randrange(30) : rng.randrange(50, 100)] for _ in range(60)]
    texts = [
        f"{generate_text(10 + n, 9)}{part}{generate_text(100 + n, 9)}"
        for n, part in enumerate(parts)
    ]
    assert_matches_brute_force(spark, texts + texts[:5], 60, bucket_segments=2)


def test_preserves_valid_utf8_and_all_rows_and_columns(spark):
    # In UTF-8, ä and Ĥ share their last byte, and é and è share their first.
    shared_text = generate_text(5, 50)
    duplicate_text = generate_text(6, 50)
    texts = [
        f"xä{shared_text}éx",
        f"yĤ{shared_text}èy",
        duplicate_text,
        duplicate_text,
        generate_text(7, 50),
        None,
    ]
    docs = documents(spark, texts, [None, None, 2, 2, 2, 3])
    result = remove_repeated_substrings(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    expected = [(None, "xx"), (None, "yy"), (2, ""), (2, ""), (2, texts[4]), (3, None)]
    assert collect_sorted_tuples(result, *docs.columns) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_empty_input(spark):
    assert collect_rows(remove_repeated_substrings(documents(spark, []))) == []


def test_rejects_min_bytes_too_small_for_anchoring(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(documents(spark, []), 7)
