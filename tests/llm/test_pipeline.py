import json
import os
from collections import Counter

import numpy as np

import corpus_pipeline
from pressvault.llm.quality import RULES, Text
from pressvault.llm.recipe import TOKENIZER_FILE
from pressvault.llm.tables import materialize_with_cleanup
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    slice_outside_ranges,
    generate_text,
    find_repeated_ranges,
    simhash,
    cluster_by_simhash,
    table,
)
from tests.llm.test_tokens import library, sequence_lengths
from tests.support import collect_rows

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def run_stages(spark, docs):
    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_with_cleanup(stage(spark, docs, ""))
        outputs.append(collect_rows(docs))
    return outputs


def test_run_packs_remaining_documents_and_keeps_only_final_checkpoint(
    spark, sample_dir, sample
):
    texts = {row["doc_id"]: row["text"] for row in sample}
    texts = {
        n: text
        for n, text in texts.items()
        if not any(rule.rejects(Text(text.encode())) for rule in RULES)
    }
    texts = {
        n: texts[n]
        for n in set(
            cluster_by_simhash({n: simhash(text) for n, text in texts.items()}).values()
        )
    }
    token_counts = {}
    for (doc_id, text), ranges in zip(
        texts.items(), find_repeated_ranges(texts.values(), 200)
    ):
        remaining_text = "".join(
            piece.decode(errors="ignore")
            for piece in slice_outside_ranges(text, ranges)
        )
        token_counts[doc_id] = len(library(TOKENIZER_FILE)(remaining_text)) + 1

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(os.listdir(checkpoint_dir))
    pieces = collect_rows(corpus_pipeline.run(spark, sample_dir))
    packed_counts = Counter()
    assert len(set(os.listdir(checkpoint_dir)) - existing_checkpoints) == 1
    for piece in pieces:
        packed_counts[piece["doc_id"]] += piece["length"]
    assert {
        count / token_counts[doc_id] for doc_id, count in packed_counts.items()
    } == {1, 2}
    assert 1.4 < sum(sequence_lengths(pieces)) / sum(token_counts.values()) < 1.6


def test_every_stage_handles_edge_case_rows(spark):
    shared_suffix = generate_text(0, 60)
    rows = [
        (None, f"{generate_text(1, 60)}1{shared_suffix}", None, None, None),
        *[(1, f"{generate_text(2, 60)}2{shared_suffix}", "en", "a", 5)] * 2,
    ]
    rows += [(n, text, "en", "a", 0) for n, text in enumerate(EDGE_CASE_TEXTS, 10)]
    filtered, deduplicated, trimmed, mixed, packed = run_stages(
        spark, table(spark, COLUMNS, rows)
    )
    assert Counter(row["doc_id"] for row in filtered) == {None: 1, 1: 2}
    assert Counter(row["doc_id"] for row in deduplicated) == {None: 1, 1: 1}
    expected_texts = [f"{generate_text(n, 60)}{n}" for n in (1, 2)]
    assert {(row["text"], row["n_chars"]) for row in trimmed} == {
        (text, len(text)) for text in expected_texts
    }
    assert all(row[name] == name for row in mixed for name in CONFLICTING_COLUMN_NAMES)
    assert (
        Counter(row["doc_id"] for row in mixed)
        == Counter(row["doc_id"] for row in packed)
        == {None: 1, 1: 2}
    )


def test_cli_writes_tokens_and_skips_completed_stages_on_rerun(spark, tmp_path, capsys):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        "too short",
    ]
    table(
        spark, COLUMNS, [(n, text, "en", "a", 0) for n, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/docs")

    def run_cli():
        corpus_pipeline.main(
            ["--documents", f"{tmp_path}/docs", "--output", f"{tmp_path}/out"]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    first_run = run_cli()
    assert [(stage["rows"], stage["resumed"]) for stage in first_run] == [
        (row_count, False) for row_count in (3, 2, 2, 3, 1)
    ]
    assert run_cli() == [stage | {"resumed": True} for stage in first_run]
    (sequence,) = collect_rows(spark.read.parquet(first_run[-1]["location"]))
    expected_tokens = [
        token
        for doc_id in sequence["doc_ids"]
        for token in [*library(TOKENIZER_FILE)(texts[doc_id]), 0]
    ]
    assert (
        set(sequence["doc_ids"]) == {0, 2}
        and np.frombuffer(sequence["ids"], "<u4").tolist() == expected_tokens
    )


def test_empty_input(spark):
    assert run_stages(spark, table(spark, COLUMNS, [])) == [[]] * 5
