"""Test tokenization, token counting and sequence packing against the reference tokenizer libraries."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pressvault.llm import queries
from pressvault.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from pressvault.llm.recipe import TOKENIZER_FILE
from pressvault.llm.token_counts import count_tokens
from pressvault.llm.tokenizer import JsonTokenizer, SentencePieceTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import collect_rows, collect_sorted_tuples

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<s>",
    "'s",
    "'LL",
    "İ",
    "Σ",
    "́",
    "­",
    "½",
]
EDGE_CASE_STRINGS += [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    " ",
    "▁",
    "a",
    "Жé",
    "12",
    "…",
    "!",
]


@cache
def library(file):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def two_step(file):
    tokenizer_cls = SentencePieceTokenizer if file.endswith(".model") else JsonTokenizer
    return tokenizer_cls(Path(os.environ["TOKENIZER_DIR"], file).read_bytes())


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_two_step_tokenizer_matches_library_ids(file, texts):
    assert two_step(file).encode(pa.array(texts)).to_pylist() == list(
        map(library(file), texts)
    )


def test_code_points_match_library_in_each_word_context():
    texts = [f"{c} a{c}a 1{c}1 !{c}! '{c}" for c in map(chr, range(0x2100))]
    assert two_step(TOKENIZER_FILE).encode(pa.array(texts)).to_pylist() == list(
        map(library(TOKENIZER_FILE), texts)
    )


def test_sample_token_counts_match_library(spark, sample_dir, sample):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(library(TOKENIZER_FILE)(row["text"])),
        )
        for row in sample
    ]
    result = collect_sorted_tuples(
        queries.token_counts(spark, sample_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert result == [(*row, row[2] > 2048) for row in expected]


@pytest.mark.parametrize("file, common", list(zip(TOKENIZER_FILES, [0, 30, 1000])))
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, skewed, file, common
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_STRINGS),
        "a<|endoftext|>b",
        generate_text(0, 20_000),
        "same row",
        "same row",
    ]
    doc_ids = [None, None, *range(len(texts) - 3), len(texts) - 4]
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library(file)(text or "")))
        for doc_id, text in zip(doc_ids, texts)
    )
    counts = count_tokens(documents(spark, texts, doc_ids), file, common)
    assert (
        Counter(collect_sorted_tuples(counts, "doc_id", "n_bytes", "n_tokens"))
        == expected
    )


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_best_fit_selects_fullest_bin_with_enough_space(case):
    capacity, lengths = case
    bin_loads = Counter()
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + length <= capacity),
                default=0,
            )
        )
        bin_loads[bin_id] += length


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_pack_sequences_on_sample(spark, sample_dir, sample):
    expected = []
    for row in sample:
        token_ids = np.array([*library(TOKENIZER_FILE)(row["text"]), 0], "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    2048 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    packed = queries.pack_sequences(spark, sample_dir)
    assert (
        collect_sorted_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = sequence_lengths(collect_rows(packed))
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_edge_case_rows_round_trip_through_sharded_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        generate_text(1, 5000),
        "same row",
        "same row",
    ]
    doc_ids = [None, *range(len(texts) - 2), len(texts) - 3]
    pieces = tokenize_and_split(
        documents(spark, texts, doc_ids), TOKENIZER_FILE, 16, end_id=7
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'old' AS offset", "'mine' AS serial"),
        16,
        shard_pieces=300,
    )
    assert max(sequence_lengths(collect_rows(packed))) == 16

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for sequence in collect_rows(assemble_sequences(packed)):
        unpacked_pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        for doc_id, piece in zip(sequence["doc_ids"], unpacked_pieces):
            actual[doc_id][tuple(piece)] += 1
    for doc_id, text in zip(doc_ids, texts):
        tokens = (*library(TOKENIZER_FILE)(text or ""), 7)
        expected[doc_id].update(
            tokens[start : start + 16] for start in range(0, len(tokens), 16)
        )
    assert actual == expected


def test_sharding_does_not_increase_sequence_count(spark):
    packed = pack_pieces(
        table(spark, {"length": "int"}, [(3,)] * 1000), 12, shard_pieces=20
    )
    assert sequence_lengths(collect_rows(packed)) == [12] * 250


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, {"length": "int"}, [(4,), (5,), (None,)]), 4)


def test_empty_input(spark):
    assert collect_rows(count_tokens(documents(spark, []), TOKENIZER_FILE)) == []
    assert (
        collect_rows(
            pack_pieces(tokenize_and_split(documents(spark, []), TOKENIZER_FILE))
        )
        == []
    )
