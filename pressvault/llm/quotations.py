"""Reconstruct reply trees from quoted text and format the threads as chats with the quotes removed.

A quote, prefixed with `>` as in email and Markdown, identifies the message being replied to. Quoted passages are
normalised, hashed and joined to the earliest message in the same conversation that contains them. This yields a reply
tree per conversation, which is traversed depth first so that every reply follows the exchange it belongs to.
"""

import re
import unicodedata
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pressvault.llm.tables import (
    repartition_small_input,
    materialize_with_cleanup,
    join_lookup_table,
    valid_text,
    working_tables,
)
from pressvault.llm.trees import compute_preorder
from pressvault.operators.frames import aggregate
from pressvault.operators.ranking import with_row_numbers
from pressvault.operators.selection import apply_bloom_filter
from pressvault.parsing.arrays import to_python_list
from pressvault.scratch import Materializer

# ChatML message template; the placeholders are the role and the text.
CHAT_ML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# Matches the opening `<` of anything that looks like a ChatML special token.
CHAT_ML_TOKEN_PATTERN = r"<(?=\|\w+\|>)"

_QUOTE_PREFIX_PATTERN = re.compile(r" {0,3}(?!>+=)(?:>[ \t]*)+|")
_REPL_PROMPT_PATTERN = re.compile(r" {0,3}>>> ")
_OUTER_QUOTE_PATTERN = re.compile(r"^ {0,3}>>?+(?![>=])", re.MULTILINE)
_CODE_FENCES = ("```", "~~~")
# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|[。！？]")
_WORD_PATTERN = re.compile(r"\w+")

_QUOTE_TYPE = pa.struct(
    {"passage": pa.int64(), "level": pa.int32(), "size": pa.int32()}
)
# For a quoted block, `readings` holds two lists of passage hashes: by line and by sentence. Otherwise it is empty.
_BLOCK_TYPE = pa.struct(
    {"text": pa.string(), "readings": pa.list_(pa.list_(pa.int64()))}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {
        "blocks": pa.list_(_BLOCK_TYPE),
        "written": pa.list_(pa.int64()),
        "quoted": pa.list_(_QUOTE_TYPE),
    }
)
_MESSAGE_KEY = ["tree", "place"]


class _Line(NamedTuple):
    level: int
    content: str
    as_written: str


def _parse_lines(text: str) -> list[_Line]:
    """Parse each line's quote level. An attribution and the blank lines after it become empty lines of its quote."""
    lines: list[_Line] = []
    in_code_block, last_nonblank_idx, has_outer_quote = (
        False,
        None,
        _OUTER_QUOTE_PATTERN.search(text),
    )
    for line in text.split("\n"):
        prefix = (
            ""
            if in_code_block or _REPL_PROMPT_PATTERN.match(line) and not has_outer_quote
            else _QUOTE_PREFIX_PATTERN.match(line)[0]
        )
        level, content = prefix.count(">"), line[len(prefix) :]
        in_code_block ^= line.lstrip().startswith(_CODE_FENCES)
        if content.strip():
            previous = None if last_nonblank_idx is None else lines[last_nonblank_idx]
            if (
                previous
                and previous.level < level
                and _ATTRIBUTION_PATTERN.search(previous.content)
            ):
                lines[last_nonblank_idx:] = [
                    _Line(level, "", parsed_line.as_written)
                    for parsed_line in lines[last_nonblank_idx:]
                ]
            last_nonblank_idx = len(lines)
        lines.append(_Line(level, content, line))
    return lines


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return `(quote level, content)` for each non-empty line, with quote prefixes stripped and attributions omitted.

    Code blocks and lines starting with `>=` are not quotes. `>>> ` is treated as a REPL prompt unless the text also
    contains outer quotes.
    """
    return [(line.level, line.content) for line in _parse_lines(text) if line.content]


def _hash_lines_and_sentences(lines: list[str]) -> list[dict[int, int]]:
    """Return two hash-to-length mappings for a block: one for its lines and one for its sentences."""
    block = unicodedata.normalize("NFKC", "\n".join(lines)).casefold()
    splits = (
        (" ".join(_WORD_PATTERN.findall(part)) for part in parts)
        for parts in (block.split("\n"), _SENTENCE_END_PATTERN.split(block))
    )
    return [
        {
            xxhash.xxh3_64_intdigest(part.encode()) - (1 << 63): len(part)
            for part in parts
            if part
        }
        for parts in splits
    ]


def hash_passages(lines: list[str]) -> dict[int, int]:
    """Map the hash of each line and sentence in a block to its length, ignoring case, punctuation and rewrapping."""
    by_line, by_sentence = _hash_lines_and_sentences(lines)
    return by_line | by_sentence


def _parse_message(
    text: str,
) -> tuple[list[tuple], list[int], list[tuple[int, int, int]]]:
    blocks, authored, quoted = [], set(), set()
    for level, lines in groupby(_parse_lines(text), key=lambda line: line.level):
        _, contents, raw_lines = zip(*lines)
        hash_maps = _hash_lines_and_sentences(contents) if level else []
        has_only_symbols = not any(hash_maps) and "".join(contents).strip()
        blocks.append(
            (
                "\n".join(raw_lines),
                [] if has_only_symbols else list(map(list, hash_maps)),
            )
        )
        quoted.update(
            (passage_hash, level, size)
            for hash_map in hash_maps
            for passage_hash, size in hash_map.items()
        )
        authored.update(() if level else hash_passages(contents))
    return blocks, list(authored), list(quoted)


def link_replies(
    messages: DataFrame, materialize: Materializer = materialize_with_cleanup
) -> DataFrame:
    """Link each message to its parent and compute the reply order, given `conv_id`, `turn`, `role` and `text`.

    Returns those four columns plus `position` (zero-based, in reply order), `depth`, `reply_to` and `parent_position`
    (the parent's turn and position), `quote_level` (of the quote that identifies the parent) and `n_unlinked` (quoted
    passages with no source). The parent is the earlier message quoted at the outermost level, with ties broken by the
    most quoted text and then by recency. Without such a quote, the parent is the preceding message. Texts are never
    truncated.

    A quote is removed from `text` only if all of its lines or all of its sentences appear in earlier messages. Other
    quotes are kept verbatim, so no content that is unique within the conversation is lost.

    Duplicate rows count once. Distinct messages with the same turn are ordered by role and text hash. Null text is
    treated as empty, a null turn sorts first, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse_quotes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_message(text) for text in to_python_list(texts)],
            _PARSED_MESSAGE_TYPE,
        )

    input_df = repartition_small_input(
        messages.select("conv_id", "turn", "role", valid_text())
    )
    message_id = struct("turn", "role", xxhash64("text").alias("digest")).alias("id")
    with working_tables(messages.sparkSession) as materialize_temp:
        parsed = materialize_temp(
            input_df.select(
                struct("conv_id").alias("tree"),
                message_id,
                parse_quotes("text").alias("parts"),
            )
        )
        row_numbers = with_row_numbers(
            parsed.select("tree", "id").distinct(), "tree", ["id"], materialize_temp
        )
        hashes = parsed.select(
            "tree", "id", "parts.written", "parts.quoted"
        ).dropDuplicates(["tree", "id"])
        numbered = materialize_temp(hashes.join(row_numbers, ["tree", "id"]))

        replies = numbered.selectExpr(*_MESSAGE_KEY, "size(quoted) AS n_quoted")
        replies = replies.join(
            _find_quoted_parents(numbered, materialize_temp), _MESSAGE_KEY, "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "nvl(parent, nullif(place - 1, 0)) AS parent",
            "quote_level",
            "linked",
            "n_quoted - nvl(n_linked, 0) AS n_unlinked",
        )
        replies = materialize_temp(replies)
        preorder = materialize_temp(
            compute_preorder(replies.drop("linked"), materialize_temp)
        )
        parents = numbered.join(preorder, _MESSAGE_KEY)
        parents = parents.selectExpr(
            "tree",
            "place AS parent",
            "id.turn AS reply_to",
            "position AS parent_position",
        )
        parent_lookup = aggregate(
            replies.groupBy("tree", "parent"), n_rows="count(*)"
        ).join(parents, ["tree", "parent"])
        links = join_lookup_table(
            replies,
            materialize_temp(parent_lookup),
            ["tree", "parent"],
            ["place"],
            "left",
        )

        has_source = "exists(block.readings, passages -> array_size(array_except(passages, linked)) <=> 0)"
        text = btrim(
            expr(
                f"array_join(filter(blocks, block -> NOT {has_source}).text, chr(10))"
            ),
            lit("\r\n"),
        )
        texts = parsed.select("tree", "id", "parts.blocks").dropDuplicates(
            ["tree", "id"]
        )
        ordered = texts.join(
            numbered.join(links, _MESSAGE_KEY).join(preorder, _MESSAGE_KEY),
            ["tree", "id"],
        )
        reply_columns = [
            "depth",
            "reply_to",
            "parent_position",
            "quote_level",
            "n_unlinked",
        ]
        return materialize(
            ordered.select(
                "tree.conv_id",
                "position",
                "id.turn",
                "id.role",
                text.alias("text"),
                *reply_columns,
            )
        )


def _find_quoted_parents(
    numbered: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Return the `parent`, `quote_level` and linked passages of each message that quotes an earlier one."""
    quotes = numbered.selectExpr(*_MESSAGE_KEY, "inline(quoted)")
    authored = numbered.selectExpr(
        "tree", "explode(written) AS passage", "place AS author"
    )
    occurrences = authored.union(
        quotes.selectExpr("tree", "passage", "bigint(NULL)")
    ).groupBy("tree", "passage")
    sources = aggregate(
        occurrences, parent="min(author)", n_rows="count_if(author IS NULL)"
    )
    sources = materialize_temp(sources.where("parent IS NOT NULL AND n_rows > 0"))
    matched_quotes = join_lookup_table(
        quotes, sources, ["tree", "passage"], ["place"]
    ).where("parent < place")
    candidates = aggregate(
        matched_quotes.groupBy(*_MESSAGE_KEY, "parent", "level"),
        size="sum(size)",
        passages="collect_list(passage)",
    )
    return aggregate(
        candidates.groupBy(_MESSAGE_KEY),
        parent="max_by(parent, struct(-level, size, parent))",
        quote_level="min(level)",
        n_linked="sum(size(passages))",
        linked="flatten(collect_list(passages))",
    )


def format_chats(
    replies: DataFrame,
    template: str = CHAT_ML_TEMPLATE,
    part_messages: int = 4096,
    escape_pattern: str = CHAT_ML_TOKEN_PATTERN,
) -> DataFrame:
    """Format the output of `link_replies` as chats with `conv_id`, `part`, arrays `turns` and `reply_to`, and `text`.

    Conversations longer than `part_messages` messages are split into parts to bound row size. Each later part starts
    with the `n_context` earlier messages that its messages reply to. `n_linked` counts the messages whose parent was
    identified by a quote. A backslash is inserted after each match of `escape_pattern` in a text or role, so that a
    message cannot inject message boundaries; `n_escaped` counts the affected messages. A null role becomes `unknown`.
    """
    part_rows = replies.withColumn("part", expr(f"position DIV {part_messages:d}"))
    context_keys = part_rows.where(f"parent_position DIV {part_messages:d} < part")
    context_keys = context_keys.selectExpr(
        "struct(conv_id, parent_position AS position) AS message", "part"
    ).distinct()
    context = apply_bloom_filter(
        replies.withColumn("message", struct("conv_id", "position")),
        context_keys,
        ["message"],
    )
    context = context.join(context_keys, "message").drop("message")

    template_args = [coalesce("role", lit("unknown")), col("text")]
    line = format_string(
        template,
        *(regexp_replace(value, escape_pattern, r"$0\\") for value in template_args),
    ).alias("line")
    is_in_part = expr(f"position DIV {part_messages:d} = part")
    parts = (
        part_rows.unionByName(context)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct("position", "turn", "reply_to", line))
            ).alias("lines"),
            count_if(is_in_part & isnotnull("quote_level")).alias("n_linked"),
            count_if(~is_in_part).alias("n_context"),
            count_if(
                is_in_part & concat_ws("\n", *template_args).rlike(escape_pattern)
            ).alias("n_escaped"),
        )
    )
    output_exprs = [
        "lines.turn AS turns",
        "lines.reply_to",
        "n_linked",
        "array_join(lines.line, '') AS text",
    ]
    return parts.selectExpr("conv_id", "part", *output_exprs, "n_context", "n_escaped")
