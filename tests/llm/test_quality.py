import random
import statistics

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pressvault.llm import queries
from pressvault.llm.quality import (
    RULES,
    QualityRule,
    CascadeStep,
    Text,
    apply_rules,
    drop_low_quality,
    plan_cascade,
)
from pressvault.llm.sql import QUALITY_COUNTS
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    collect_sorted_tuples,
)

CLEAN_TEXT = generate_text(0, 80)
LINES = [generate_text(n, 12) for n in range(1, 11)]

# Synthetic low-quality texts, each built to violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_words": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\nMenu\n".join(LINES),
    "word_length": CLEAN_TEXT.replace("a", "a" * 40),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join([CLEAN_TEXT, *map(str, range(1000, 1030))]),
    "capitals": CLEAN_TEXT.upper(),
    "bullets": "\n".join(f"• {line}" for line in LINES),
    "ellipses": "...\n".join(LINES),
}


def passes_quality_rules(text):
    """Reference implementation of all rules except the word count and repeated-word checks."""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    line_checks = [
        (len(lines) - len(set(lines)), 0.3),
        (
            sum(
                line.lstrip().startswith(("•", "‣", "◦", "- ", "* ")) for line in lines
            ),
            0.9,
        ),
        (sum(line.rstrip().endswith(("...", "…")) for line in lines), 0.3),
    ]
    return (
        3 <= statistics.mean(map(len, words)) <= 10
        and sum(character in "#*$%&|<>" for character in text) <= len(words) / 10
        and statistics.mean(
            any(c.isalpha() or not c.isascii() for c in word) for word in words
        )
        >= 0.8
        and statistics.mean(map(str.isupper, words)) <= 0.5
        and all(
            count <= 2 or count <= max_fraction * len(lines)
            for count, max_fraction in line_checks
        )
    )


@pytest.mark.parametrize("name", [rule.name for rule in RULES])
def test_each_low_quality_text_fails_only_its_target_rule(name):
    assert [
        rule.name
        for rule in RULES
        if rule.rejects(Text(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]


@pytest.mark.parametrize("first_letter", ["一", "あ", "ア", "ก", "ក", "က"])
def test_word_length_rule_skips_scripts_without_spaces(spark, first_letter):
    # Synthetic lines of random letters.
    rng = random.Random(0)
    letters = [chr(ord(first_letter) + n) for n in range(30)]
    lines = ["".join(rng.choices(letters, k=40)) + "。" for _ in range(60)]
    texts = [
        "\n".join(lines),
        "\n".join([CLEAN_TEXT, *lines]),
        f"{LOW_QUALITY_TEXTS['word_length']} {lines[0]}",
    ]
    result = apply_rules(
        documents(spark, texts), [CascadeStep(rule, 0, 0) for rule in RULES]
    )
    assert collect_sorted_tuples(result, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_counts_match_sql(spark, sample, tmp_path):
    boundary_texts = [
        "a b c a b c d",
        "x\n \n \nx\nx\r\n \n ",
        generate_text(1, 50),
        generate_text(2, 100_000),
    ]
    texts = [
        *(row["text"] for row in sample),
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *boundary_texts,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "n_words": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = duckdb.connect().register("documents", table).sql(QUALITY_COUNTS)
    rows = collect_rows(queries.quality_rules(spark, str(tmp_path)))
    assert_same_rows(
        rows,
        [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        expected.columns,
    )
    for row in rows:
        assert row["kept"] == (
            not row["base_failed"] and passes_quality_rules(texts[row["doc_id"]])
        )


def test_kept_flag_agrees_with_quality_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    labeled_df = (
        queries.quality_rules(spark, f"{data_root}/sf0.01")
        .where("n_words >= 50")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.25


def test_cascade_orders_rules_by_marginal_selectivity_per_cost(spark):
    def make_rule(name, cost, rejected_values):
        return QualityRule(
            name,
            lambda text: sum(range(cost)) > 0 and int(text.data) in rejected_values,
        )

    rules = [
        make_rule("dear", 300_000, range(50, 90)),
        make_rule("redundant", 20_000, range(40)),
        make_rule("idle", 1000, range(0)),
        make_rule("cheap", 5000, range(50)),
    ]
    steps = plan_cascade(documents(spark, [str(n) for n in range(100)]), rules)
    order = [(step.rule.name, step.selectivity) for step in steps]
    assert order == [("cheap", 0.5), ("dear", 0.8), ("idle", 0), ("redundant", 0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        CascadeStep(RULES[0], 0, 0),
        CascadeStep(
            QualityRule("fails_without_words", lambda text: 1 / text.n_words > 1), 0, 0
        ),
    ]
    assert collect_sorted_tuples(
        apply_rules(documents(spark, ["", CLEAN_TEXT]), cascade), "doc_id", "kept"
    ) == [(0, False), (1, True)]


def test_filter_preserves_rows_and_runs_udf_once_without_shuffle(spark):
    docs = documents(
        spark, [CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, None, ""], [None, 1, 1, 2, 3]
    ).selectExpr("*", "'mine' AS kept")
    filtered_df = drop_low_quality(docs)
    assert collect_sorted_tuples(filtered_df, *filtered_df.columns) == [
        (doc_id, CLEAN_TEXT, *CONFLICTING_COLUMN_NAMES, "mine")
        for doc_id in (None, 1, 1)
    ]
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_empty_input(spark):
    assert collect_rows(drop_low_quality(documents(spark, []))) == []
