import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pressvault.llm import jaccard, queries, sql
from pressvault.llm.jaccard import (
    JaccardConfig,
    find_jaccard_groups,
    find_jaccard_pairs,
)
from pressvault.llm.signature_tree import Nodes, iter_candidate_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import collect_rows, collect_sorted_tuples


def build_shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (m, n)
        for (m, a), (n, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def generate_near_duplicates():
    """Generate near-duplicate clusters by editing earlier texts, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(3), []
    for seed, length in enumerate([3, 11, 12, 40, 90, 300]):
        variants = [generate_text(seed, length).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 50)):
                pos = rng.choice([len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = generate_text(
                    rng.random(), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return (
        texts + EDGE_CASE_TEXTS + ["ONE", "Ünïcödé", "ünïcödé", "one\ttwo", "One two\n"]
    )


def random_tokens(rng, count):
    return rng.integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize(
    "method",
    [
        JaccardConfig(3, 90, tree_sets=4),
        JaccardConfig(2, 70, tree_sets=64, tree_shingles=2000),
    ],
)
def test_groups_and_pairs_match_brute_force_across_many_trees(spark, skewed, method):
    texts = generate_near_duplicates()
    docs_df = documents(spark, texts)
    sets = [build_shingles(text, method.shingle_words) for text in texts]
    edges = find_similar_pairs(sets, method.percent)
    roots = find_connected_components(range(len(sets)), edges)
    set_ids = [sets.index(shingles) for shingles in sets]
    expected_groups = [
        (n, len(shingles), roots[n], set_ids[n] if shingles else n)
        for n, shingles in enumerate(sets)
    ]
    assert (
        collect_sorted_tuples(
            find_jaccard_groups(docs_df, method),
            "doc_id",
            "n_shingles",
            "component_id",
            "set_id",
        )
        == expected_groups
    )
    expected_pairs = [
        (m, n, len(sets[m] & sets[n]), len(sets[m] | sets[n]))
        for m, n in edges
        if {m, n} <= set(set_ids)
    ]
    assert (
        collect_sorted_tuples(
            find_jaccard_pairs(docs_df, method),
            "set_id",
            "other_id",
            "n_common",
            "n_union",
        )
        == expected_pairs
    )


def test_query_matches_reference_sql(spark, sample_dir):
    groups_df = queries.similar_text_groups(spark, sample_dir)
    assert assert_matches_sql(
        groups_df, sql.SIMILAR_TEXT_GROUPS, sample_dir, "documents"
    )
    assert not groups_df.where("doc_id != component_id").isEmpty()


def test_handles_null_and_duplicate_ids_long_texts_and_pairs_at_threshold(spark):
    ten_shingles = generate_text(1, 12)
    long_text = generate_text(2, 60_000)
    nine_shingles, eight_shingles = (
        " ".join(ten_shingles.split()[:count]) for count in (11, 10)
    )
    rows = [
        (7, ten_shingles),
        (7, ten_shingles),
        (None, nine_shingles),
        (1, eight_shingles),
        (None, "alone"),
        (None, ""),
        (7, long_text),
        (3, f"{long_text} more"),
    ]
    groups_df = find_jaccard_groups(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        JaccardConfig(3, 90),
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id") == [
        *[(None, 0, None), (None, 1, None), (None, 9, 7), (1, 8, 1)],
        *[(3, 59_999, 3), (7, 10, 7), (7, 10, 7), (7, 59_998, 3)],
    ]


def test_empty_input(spark):
    assert collect_rows(find_jaccard_groups(documents(spark, []))) == []


def test_large_near_duplicate_cluster_is_not_replicated_across_trees(
    spark, monkeypatch
):
    row_counts = []
    original_traverse = jaccard._SignatureForest._traverse

    def traverse_spy(forest, rows, spanning):
        row_counts.append(rows.count())
        return original_traverse(forest, rows, spanning)

    monkeypatch.setattr(jaccard._SignatureForest, "_traverse", traverse_spy)
    base_text = generate_text(0, 150)
    texts = [f"{base_text} {n}" for n in range(3000)] + [
        f"{base_text} {generate_text(n, 22)}" for n in (1, 2)
    ]
    groups_df = find_jaccard_groups(
        documents(spark, texts), JaccardConfig(3, 90, tree_sets=64)
    )
    assert collect_sorted_tuples(
        groups_df.select("component_id").distinct(), "component_id"
    ) == [(0,), (3000,), (3001,)]
    assert sum(row_counts) < 4 * len(texts)


@given(st.integers(1, 400), st.integers(30, 100), st.floats(0, 1), st.integers(0, 1000))
def test_sets_with_max_allowed_differences_share_a_cell_and_are_not_pruned(
    common_count, percent, split_ratio, seed
):
    rng = np.random.default_rng(seed)
    max_differences = common_count * (100 - percent) // percent
    common_tokens = random_tokens(rng, common_count)
    differing_tokens = random_tokens(rng, max_differences)
    sets = [
        np.sort(np.append(common_tokens, unique_tokens))
        for unique_tokens in np.split(
            differing_tokens, [round(split_ratio * max_differences)]
        )
    ]
    assert len(np.intersect1d(*map(JaccardConfig(percent=percent).cells, sets)))
    assert list(iter_candidate_pairs(sets, percent)) == [(0, 1)]


def test_tree_prunes_most_pairs_at_internal_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_may_be_similar = Nodes.may_be_similar

    def may_be_similar_spy(nodes, left, right, percent):
        comparison_counts.append(len(left))
        return original_may_be_similar(nodes, left, right, percent)

    monkeypatch.setattr(Nodes, "may_be_similar", may_be_similar_spy)
    base_sets = [random_tokens(rng, 100) for _ in range(128)]
    sets = [
        np.append(base_set, random_tokens(rng, extra_count))
        for base_set in base_sets
        for extra_count in (0, 2, 4, 30)
    ]
    assert sorted(iter_candidate_pairs(sets, 90)) == find_similar_pairs(
        [set(tokens.tolist()) for tokens in sets], 90
    )
    assert sum(comparison_counts) < math.comb(len(sets), 2) / 10
