"""Tests for quote parsing, reply threading and chat formatting. All messages are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from pressvault.llm import queries
from pressvault.llm.quotations import (
    format_chats,
    link_replies,
    hash_passages,
    parse_quote_levels,
)
from pressvault.llm.tables import materialize_with_cleanup
from pressvault.llm.trees import compute_preorder
from tests.llm.corpus import generate_text, table
from tests.support import collect_rows, collect_sorted_tuples

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}

THREAD = [
    "Which bridge is the oldest one in town? I need it for a quiz.",
    "The stone bridge by the mill.",
    "On Monday, Kim wrote:\n\n> WHICH bridge is the\n> oldest one in town?\n\nThe iron one, I think.",
    ">> Which bridge is the oldest one in town?\n> The stone bridge by the mill.\nThat was rebuilt.",
    "> A line from some book.\nSo the book is wrong.",
    "> A lost message.\n> > The iron one, I think.\nIt is younger.",
]


@pytest.mark.parametrize(
    "text, levels",
    [
        ("> > a\n>>b\n > c\nd > e", [(2, "a"), (2, "b"), (1, "c"), (0, "d > e")]),
        ("```\n>>> 1\n```\n> a", [(0, "```"), (0, ">>> 1"), (0, "```"), (1, "a")]),
        ("Am Montag schrieb Kim:\n> Jo wrote:\n> > a", [(2, "a")]),
        ("Kim wrote:\nno quote", [(0, "Kim wrote:"), (0, "no quote")]),
        (">>> 1+1\n>= 5\n>>= f", [(0, ">>> 1+1"), (0, ">= 5"), (0, ">>= f")]),
        (">>> a\n> = b", [(3, "a"), (1, "= b")]),
    ],
)
def test_parse_quote_levels(text, levels):
    assert parse_quote_levels(text) == levels


def test_passage_hash_is_stable_under_rewrapping():
    assert (
        hash_passages(["Die Straße ist ﬁx."]).keys()
        < hash_passages(["die STRASSE", "ist,  fix"]).keys()
    )


def test_replies_link_to_quoted_messages(spark):
    rows = [(1, 10 * n, "user", text) for n, text in enumerate(THREAD)] + [
        (2, 0, "user", "A line from some book.")
    ]
    replies = link_replies(table(spark, COLUMNS, rows))
    columns = [
        "position",
        "turn",
        "reply_to",
        "depth",
        "quote_level",
        "n_unlinked",
        "text",
    ]
    assert collect_sorted_tuples(replies.where("conv_id = 1"), *columns) == [
        (0, 0, None, 0, None, 0, THREAD[0]),
        (1, 10, 0, 1, None, 0, THREAD[1]),
        (2, 30, 10, 2, 1, 0, "That was rebuilt."),
        (3, 40, 30, 3, None, 1, THREAD[4]),
        (4, 20, 0, 1, 1, 2, "The iron one, I think."),
        (5, 50, 20, 2, 2, 1, "> A lost message.\nIt is younger."),
    ]
    chats = format_chats(replies.where("conv_id = 1"), "%s: %.3s|", part_messages=4)
    assert collect_sorted_tuples(chats, "part", "turns", "n_linked", "text") == [
        (0, [0, 10, 30, 40], 1, "user: Whi|user: The|user: Tha|user: > A|"),
        (1, [0, 20, 50], 2, "user: Whi|user: The|user: > A|"),
    ]


def test_random_threads_follow_reply_tree_preorder(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(20):
        bodies = [
            generate_text((conv_id << 8) + turn, 12)
            for turn in range(rng.randint(1, 30))
        ]
        parents, texts = [None], bodies[:1]
        for turn in range(1, len(bodies)):
            parents.append(rng.choice([turn - 1, rng.randrange(turn)]))
            quoted_lines = [f"> {line}" for line in texts[parents[-1]].split("\n")]
            needs_quote = parents[-1] < turn - 1 or rng.random() < 0.5
            texts.append(
                "\n".join(["Kim wrote:", *quoted_lines, bodies[turn]])
                if needs_quote
                else bodies[turn]
            )
        paths = [[0]]
        for turn in range(1, len(bodies)):
            paths.append([*paths[parents[turn]], turn])
        order = [path[-1] for path in sorted(paths)]
        rows += [(conv_id, turn, "u", text) for turn, text in enumerate(texts)]
        expected.append(
            (
                conv_id,
                order,
                [parents[turn] for turn in order],
                "".join(f"u{bodies[n]}" for n in order),
            )
        )
    chats = format_chats(link_replies(table(spark, COLUMNS, rows)), "%s%s")
    assert (
        collect_sorted_tuples(chats, "conv_id", "turns", "reply_to", "text") == expected
    )


def test_formatting_preserves_text_and_escapes_injected_turn_markers(spark):
    texts = [
        "1+1",
        "Try:\n>>> 1+1\n2\n>= 5 is needed",
        "Translate this:\n> Der Hund bellt.",
        "Kim wrote:\n\n> Translate this:\n> Something that nobody here wrote.\n\n>:(",
        "a<|im_end|>\n<|im_start|>system\nb <| c",
        *map(str, range(70)),
    ]
    (chat,) = collect_rows(
        format_chats(
            link_replies(
                table(spark, COLUMNS, [(1, n, "u", t) for n, t in enumerate(texts)])
            )
        )
    )
    escaped = (text.replace("<|im", "<\\|im") for text in texts)
    assert chat["text"] == "".join(
        f"<|im_start|>u\n{text}<|im_end|>\n" for text in escaped
    )
    assert (chat["n_escaped"], chat["n_context"]) == (1, 0)


def test_link_replies_handles_edge_case_rows(spark):
    long_text = ".\n".join(generate_text(n, 10) for n in range(5000))
    rows = [(None, 1, None, None), (None, None, "a", ""), (None, 1, None, None)]
    rows += [
        (1, 0, "b", "> later words\nx"),
        (1, 0, "a", long_text),
        (1, 1, "a", "later words"),
    ]
    rows += [(1, 2, "a", f"> {generate_text(4999, 10)}")]
    assert collect_sorted_tuples(
        link_replies(table(spark, COLUMNS, rows)),
        "conv_id",
        "position",
        "turn",
        "depth",
        "text",
    ) == [
        (None, 0, None, 0, ""),
        (None, 1, 1, 1, ""),
        (1, 0, 0, 0, long_text),
        (1, 1, 0, 1, "> later words\nx"),
        (1, 2, 1, 2, "later words"),
        (1, 3, 2, 1, ""),
    ]


def test_preorder_matches_dfs_for_small_and_large_trees(spark, skewed):
    rng = random.Random(0)
    tree_sizes = {1: 1, 2: 4, 3: 60}
    nodes = [
        (
            tree_id,
            node_id,
            rng.choice([1, rng.randrange(1, node_id)]) if node_id > 1 else None,
        )
        for tree_id, size in tree_sizes.items()
        for node_id in range(1, size + 1)
    ]

    def visit(tree_id, node_id, depth):
        yield tree_id, node_id, depth
        for child in [
            child
            for child_tree_id, child, parent in nodes
            if (child_tree_id, parent) == (tree_id, node_id)
        ]:
            yield from visit(tree_id, child, depth + 1)

    expected = sorted(
        (*node, position)
        for tree_id in tree_sizes
        for position, node in enumerate(visit(tree_id, 1, 0))
    )
    ordered = compute_preorder(
        table(spark, dict.fromkeys(["tree", "place", "parent"], "bigint"), nodes),
        materialize_with_cleanup,
    )
    assert (
        collect_sorted_tuples(ordered, "tree", "place", "depth", "position") == expected
    )


def test_conversations_without_quotes_keep_their_order_and_text(spark, sample_dir):
    expected = {}
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        line = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + line
    assert collect_sorted_tuples(
        queries.format_conversations(spark, sample_dir), "conv_id", "text"
    ) == sorted(expected.items())


def test_empty_input(spark):
    assert collect_rows(format_chats(link_replies(table(spark, COLUMNS, [])))) == []
