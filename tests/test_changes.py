import random
from itertools import product

import pytest

from pressvault.operators.skew import HOT_KEY_ROWS_SETTING
from pressvault.operators.version_rule import (
    HeadState,
    apply_captures,
    apply_summary,
    summarize,
)
from pressvault.operators.versions import Timeline
from pressvault.schemas import (
    ARRIVAL_COLUMNS,
    CAPTURE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_FIELDS,
    VERSIONED_FIELDS,
)
from pressvault.session import settings
from pressvault.sources.tables import create_literal_df
from tests.brute_force.crawls import ReferenceStore
from tests.samples import capture
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


def test_timeline_assigns_each_decision_reason(spark):
    history = [
        ((1, 100), "first", 1),
        ((1, 120), "same_date", 1),
        ((2, 100, None, 3), "same_size", 1),
        ((3, 120), "size_changed", 2),
        ((4, 120, "A", 5), "article_new", 3),
        ((5, 300, "A", 9), "article_same", 3),
        ((6, 120, None, 11), "same_size", 3),
        ((7, 300), "size_changed", 4),
        ((8, 310, "A"), "article_same", 4),
        ((9, 300, "B", 12), "article_new", 5),
        ((9, 300, "A"), "article_new", 6),
        ((10, 0), "size_changed", 7),
    ]
    captures_df = create_literal_df(
        spark,
        CAPTURE_COLUMNS,
        (capture(n, *values) for n, (values, _, _) in enumerate(history)),
    )
    timeline = Timeline.of(captures_df, None, list(RECORD_FIELDS))
    decisions = collect_sorted_tuples(
        timeline.decisions(), "record_index", "reason", "version_no"
    )
    assert decisions == [
        (n, reason, version) for n, (_, reason, version) in enumerate(history)
    ]
    assert collect_sorted_tuples(
        timeline.changed_records(), "version_no", "article_body", "postings"
    ) == [(7, "A", 12)]
    assert collect_sorted_tuples(
        timeline.saved_counts(), "saves", "saves_without_version"
    ) == [(3, 1)]


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_apply_summary_matches_apply_captures_for_every_head_state(length):
    non_article_captures = list(product(range(3), range(3), [None]))
    heads = [
        HeadState(),
        *(
            HeadState(5, *values)
            for values in product(range(4), range(4), [None, b"a", b"b", b"c"])
        ),
    ]
    for captures in product(
        [*non_article_captures, (0, 1, b"a"), (1, 1, b"b")], repeat=length
    ):
        summary = summarize(captures)
        assert [apply_summary(head, summary) for head in heads] == [
            apply_captures(head, captures) for head in heads
        ]


def test_hot_key_is_split_into_balanced_slices_and_matches_reference(spark):
    rng = random.Random(7)
    rows = [
        capture(
            n,
            day=rng.randrange(3),
            size=rng.randrange(3),
            article=rng.choice([None] * 400 + ["A", "B"]),
            url=rng.choice(["hot", f"page{n % 500}", f"page{n % 900}"]),
            headline=rng.choice([None] * 1500 + [f"headline {n}"]),
        )
        for n in range(15_000)
    ]
    existing_records = [
        capture(
            0, 0, 0, "A", url="hot", version_no=41, body=None, author="kept throughout"
        )
    ]
    expected = ReferenceStore(existing_records, rows)
    with settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    ):
        captures_df = create_literal_df(spark, CAPTURE_COLUMNS, rows + rows[:1] * 5000)
        timeline = Timeline.of(
            captures_df,
            create_literal_df(spark, RECORD_COLUMNS, existing_records),
            list(RECORD_FIELDS),
        )
        assert_same_rows(
            collect_rows(timeline.decisions()),
            expected.decisions,
            [*ARRIVAL_COLUMNS, "reason"],
        )
        assert_same_rows(
            collect_rows(timeline.new_versions()),
            expected.added,
            ["url", "version_no", *VERSIONED_FIELDS],
        )
        assert max(
            collect_sorted_tuples(
                timeline.rows.groupBy("url", "slice").count(), "count"
            )
        ) < (1200,)
