import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from pressvault.llm import queries
from pressvault.llm.mixing import SourceMixer
from pressvault.llm.recipe import plan_source_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    split_words,
)
from tests.support import get_executed_plan, collect_rows, collect_sorted_tuples

COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(report_rows, docs):
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    expected = Counter(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, source in docs
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source_size"]) for row in report_rows)
        == expected
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in report_rows)
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in report_rows if row["source"] == source]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows), rel=1e-12
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_sample_meets_targets_without_python_udfs_or_sorts(spark, sample_dir, sample):
    report_df = queries.mix_sources(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Sort", get_executed_plan(report_df))
    assert_meets_targets(
        collect_rows(report_df),
        [(row["doc_id"], row["text"], row["source"]) for row in sample],
    )


def test_handles_edge_case_rows_and_skewed_source(spark, skewed):
    docs = [(n, "w " * (1 + n % 3), "hot") for n in range(20_000)]
    docs += [
        (-n, generate_text(n, 300), ["B", "a", "￿", "🙂", None, ""][n % 6])
        for n in range(1, 400)
    ]
    docs += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, None, "wordless"),
        *[(-500, "same row", "B")] * 2,
    ]
    mix = plan_source_mix(table(spark, COLUMNS, docs))
    report_rows = collect_rows(mix.report())
    assert_meets_targets(report_rows, docs)

    expected_counts = Counter(
        (row["doc_id"], *CONFLICTING_COLUMN_NAMES)
        for row in report_rows
        for _ in range(row["repeats"])
    )
    reordered_mix_df = plan_source_mix(
        table(spark, COLUMNS, docs[::-1]).repartition(5)
    ).documents()
    assert reordered_mix_df.columns == [*COLUMNS, *CONFLICTING_COLUMN_NAMES]
    assert (
        Counter(
            collect_sorted_tuples(reordered_mix_df, "doc_id", *CONFLICTING_COLUMN_NAMES)
        )
        == expected_counts
    )


def test_smaller_budget_samples_are_subsets_of_larger_ones(spark):
    mixer = SourceMixer(
        table(spark, COLUMNS, [(n, "word", "abc"[n % 3]) for n in range(3000)])
    )
    weights_df = table(
        spark, {"source": "string", "weight": "int"}, [("a", 3), ("b", 1)]
    )
    mixes = mixer.plan(weights_df, [0, 0.1, 0.6, 9])
    samples = [
        Counter(collect_sorted_tuples(mix.documents(), "source", "doc_id"))
        for mix in mixes
    ]
    assert samples[0] < samples[1] < samples[2] < samples[3]
    counts_by_source = [
        Counter(source for source, _ in doc_counts.elements()) for doc_counts in samples
    ]
    assert counts_by_source == [
        {},
        {"a": 225, "b": 75},
        {"a": 1350, "b": 450},
        {"a": 2000, "b": 2000},
    ]


def test_sampling_threshold_splits_duplicate_rows(spark, skewed):
    docs = [(7, "three same words", "copied")] * 1000
    mix = plan_source_mix(table(spark, COLUMNS, docs))
    assert_meets_targets(collect_rows(mix.report()), docs)
    mixed_df = mix.documents()
    assert (
        collect_sorted_tuples(mixed_df, *COLUMNS, *CONFLICTING_COLUMN_NAMES)
        == [(*docs[0], *CONFLICTING_COLUMN_NAMES)] * 1500
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))


def test_samples_of_duplicates_are_nested_and_independent_of_input_order(spark):
    docs = [(None, "same text", [None, "b"][n % 2], n) for n in range(200)]
    weights_df = table(
        spark, {"source": "string", "weight": "int"}, [(None, 3), ("b", 1)]
    )

    def collect_samples(df):
        mixes = SourceMixer(df.selectExpr("*", "map('n', copy) AS notes")).plan(
            weights_df, [0.1, 0.4]
        )
        return [
            Counter(collect_sorted_tuples(mix.documents(), "source", "copy"))
            for mix in mixes
        ]

    small_sample, large_sample = collect_samples(
        table(spark, COLUMNS | {"copy": "int"}, docs)
    )
    assert small_sample < large_sample and Counter(
        source for source, _ in large_sample.elements()
    ) == {None: 60, "b": 20}
    assert collect_samples(
        table(spark, COLUMNS | {"copy": "int"}, docs[::-1]).repartition(5)
    ) == [small_sample, large_sample]


def test_very_long_text_is_counted_without_truncation(spark):
    docs = [
        (0, "word " * 1_000_000, "long"),
        *((n, generate_text(n, 20), "short") for n in range(1, 20)),
    ]
    assert_meets_targets(
        collect_rows(plan_source_mix(table(spark, COLUMNS, docs)).report()), docs
    )


def test_empty_input(spark):
    assert collect_rows(plan_source_mix(table(spark, COLUMNS, [])).report()) == []
