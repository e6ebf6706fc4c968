"""Detect new page versions in a stream of captures, keeping each page's head in Spark's keyed state store.

A micro-batch only touches the state of the pages it contains. The data is heavily skewed (one page may account for a
third of all captures), so raw captures are never shuffled to the task that holds their page's state:

1. Captures are grouped by archive file chunk (the `stretch` column) and pre-aggregated into a short summary per page.
2. Each page's summaries are applied to its state in order, which yields the starting head for each chunk.
3. The captures are classified within their chunks, starting from those heads.

Transferring one key's state to Python takes far longer than updating a page. Large feeds therefore group pages under
shared state keys by URL hash, and a micro-batch only touches the groups that contain its pages.
"""

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pressvault.operators.frames import union_all
from pressvault.operators.responses import filter_complete_captures
from pressvault.operators.version_rule import (
    ACCEPTED_REASONS,
    Capture,
    HeadState,
    classify_capture,
    apply_summary,
    summarize,
)
from pressvault.schemas import ARRIVAL_COLUMNS, to_ddl
from pressvault.session import settings
from pressvault.sources.filesystem import create_folder
from pressvault.store.buckets import Table
from pressvault.store.table_set import TableSet
from pressvault.streaming.common import FILE_SOURCE_OPTIONS, start_table_stream

_VERSION_COLUMNS = {
    "url": "string",
    "version_no": "bigint",
    "capture_ts": "timestamp",
    "size_bytes": "bigint",
}
VERSION_FEED = Table(
    "version_feed",
    {
        **_VERSION_COLUMNS,
        "article_sha256": "string",
        **ARRIVAL_COLUMNS,
        "reason": "string",
    },
    buckets=1,
)
INITIAL_HEADS = Table("first_heads", {"url": "string", "head": "string"}, buckets=1)

_RECORDS_PER_CHUNK = 1 << 16
_CHUNK_KEY_FIELDS = {
    "batch_id": pa.int64(),
    "source_file": pa.string(),
    "stretch": pa.int64(),
}
_COMPARISON_EXPRS = [
    "unix_micros(capture_ts) AS time",
    "size_bytes AS size",
    "sha2(article_body, 256) AS article",
]
_HEAD_FIELDS = dict(
    zip(HeadState._fields, (pa.int64(), pa.int64(), pa.int64(), pa.string()))
)

# Heads and summaries are serialized as JSON between steps.
_SUMMARY_SCHEMA = pa.schema(
    {"url": pa.string(), **_CHUNK_KEY_FIELDS, "summary": pa.string()}
)
_START_HEAD_SCHEMA = pa.schema(
    {"url": pa.string(), **_CHUNK_KEY_FIELDS, "head": pa.string()}
)
_ACCEPTED_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        **_CHUNK_KEY_FIELDS,
        "record_index": pa.int64(),
        "reason": pa.string(),
        **_HEAD_FIELDS,
    }
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CHUNK_KEY_EXPRS = [
    f"{-(2**63)}L AS batch_id",
    "'' AS source_file",
    f"{-(2**63)}L AS stretch",
]


def start_version_feed(
    captures: DataFrame,
    tables: TableSet,
    heads: DataFrame | None = None,
    every: str | None = None,
    partitions: int | None = None,
    groups: int | None = None,
) -> StreamingQuery:
    """Append each capture that creates a new version to `VERSION_FEED`, exactly once.

    `heads`, `partitions` and `groups` only take effect on the first start. `heads` holds each page's initial record and
    is loaded into the state once. `partitions` is the number of state partitions and defaults to the session's shuffle
    partitions. The state has one key per page, or `groups` keys if set. When micro-batches are whole crawls, one group
    per hundred or so expected pages is much faster.
    """
    chunk_expr = f"record_index DIV {_RECORDS_PER_CHUNK} AS stretch"
    captures_df = filter_complete_captures(captures).selectExpr(
        "url", *ARRIVAL_COLUMNS, chunk_expr, *_COMPARISON_EXPRS
    )
    captures_df = captures_df.mapInArrow(_deduplicate_batches, captures_df.schema)
    summaries_df = captures_df.groupBy(*_CHUNK_KEY_FIELDS).applyInArrow(
        _summarize_chunk, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    initial_heads_df = _bootstrap_initial_heads(tables, heads, groups).selectExpr(
        "*", *_MIN_CHUNK_KEY_EXPRS
    )
    start_heads_df = _starts(
        union_all([summaries_df, initial_heads_df]),
        tables.properties.get("head_groups"),
    )
    accepted_df = (
        union_all([captures_df, start_heads_df])
        .groupBy(*_CHUNK_KEY_FIELDS)
        .applyInArrow(_detect_chunk_versions, from_arrow_schema(_ACCEPTED_SCHEMA))
    )
    output_exprs = [
        "timestamp_micros(time) AS capture_ts",
        "size AS size_bytes",
        "article AS article_sha256",
    ]
    versions_df = accepted_df.selectExpr("*", *output_exprs)
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    with settings(tables.spark, _ROCKSDB_STATE_CONF | partition_conf):
        return start_table_stream(
            versions_df,
            tables,
            [VERSION_FEED],
            lambda run, batch_df: run.append(VERSION_FEED, batch_df),
            every,
        )


def _starts(summaries_df: DataFrame, groups: int | None) -> DataFrame:
    """Apply the stateful step, which emits a page's starting head for each chunk that adds a version."""
    if groups:
        grouped = summaries_df.withColumn(
            "page_group", pmod(xxhash64("url"), lit(groups))
        ).groupBy("page_group")
        update_state = _update_group_state
        state_schema = "heads string"
    else:
        grouped = summaries_df.groupBy("url")
        update_state = _update_page_state
        state_schema = from_arrow_schema(pa.schema(_HEAD_FIELDS))
    output_schema = from_arrow_schema(_START_HEAD_SCHEMA)
    return grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _bootstrap_initial_heads(
    tables: TableSet, heads: DataFrame | None, groups: int | None
) -> DataFrame:
    """Persist `heads` and `groups` on the first start, and return a stream with the heads as its first micro-batch."""
    run = tables.begin()
    if not run.properties.get("has_first_heads"):
        if heads is not None:
            head_expr = (
                f"to_json(struct(version_no, {', '.join(_COMPARISON_EXPRS)})) AS head"
            )
            run.append(INITIAL_HEADS, heads.selectExpr("url", head_expr))
        run.properties |= {"has_first_heads": True, "head_groups": groups}
        run.commit()
    (folder,) = tables.folders(INITIAL_HEADS) or [
        f"{tables.root}/{INITIAL_HEADS.name}/none"
    ]
    create_folder(folder)
    return (
        tables.spark.readStream.schema(to_ddl(INITIAL_HEADS.columns))
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)), schema=schema) if rows else schema.empty_table()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, so that repeated rows cannot inflate a chunk."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _group_captures_by_url(stretch: pa.Table) -> dict[str, dict[int, Capture]]:
    """Return each page's distinct captures, keyed and sorted by record index."""
    captures_by_url = {}
    sorted_chunk = stretch.filter(stretch["record_index"].is_valid()).sort_by(
        "record_index"
    )
    columns = (
        sorted_chunk[name].to_pylist()
        for name in ("url", "record_index", "time", "size", "article")
    )
    for url, record_index, *capture in zip(*columns):
        captures_by_url.setdefault(url, {})[record_index] = tuple(capture)
    return captures_by_url


def _summarize_chunk(key: tuple[pa.Scalar, ...], stretch: pa.Table) -> pa.Table:
    chunk_key = [part.as_py() for part in key]
    page_captures = _group_captures_by_url(stretch).items()
    summaries = {
        url: summarize(list(captures.values())) for url, captures in page_captures
    }
    return _to_arrow_table(
        [
            (url, *chunk_key, json.dumps(list(summary.items())))
            for url, summary in summaries.items()
        ],
        _SUMMARY_SCHEMA,
    )


def _advance_heads(
    heads: dict[str, HeadState], frames: Iterator[pd.DataFrame]
) -> list[pd.DataFrame]:
    """Apply the summaries to `heads` in place, and return the starting head for each chunk that adds a version."""
    rows_by_url, start_heads = {}, []
    for pdf in frames:
        for url, *row in zip(
            *(
                pdf[name].tolist()
                for name in ("url", *_CHUNK_KEY_FIELDS, "summary", "head")
            )
        ):
            rows_by_url.setdefault(url, []).append(row)
    for url, rows in rows_by_url.items():
        head = heads.get(url, HeadState())
        for *chunk_key, summary, initial_head in sorted(rows):
            if isinstance(initial_head, str):
                head = heads[url] = HeadState(**json.loads(initial_head))
                continue
            new_head = apply_summary(
                head,
                {
                    HeadState(*input_head): HeadState(*output_head)
                    for input_head, output_head in json.loads(summary)
                },
            )
            if new_head != head:
                start_heads.append((url, *chunk_key, json.dumps(head._asdict())))
                head = heads[url] = new_head
    return (
        [pd.DataFrame(start_heads, columns=_START_HEAD_SCHEMA.names)]
        if start_heads
        else []
    )


def _update_page_state(
    key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_heads = {key[0]: HeadState(*state.get)} if state.exists else {}
    start_heads = _advance_heads(heads := dict(previous_heads), frames)
    if heads != previous_heads:
        state.update(tuple(heads[key[0]]))
    yield from start_heads


def _update_group_state(
    _: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_heads = (
        {url: HeadState(*head) for url, head in json.loads(state.get[0])}
        if state.exists
        else {}
    )
    start_heads = _advance_heads(heads := dict(previous_heads), frames)
    if heads != previous_heads:
        state.update((json.dumps(list(heads.items())),))
    yield from start_heads


def _detect_chunk_versions(key: tuple[pa.Scalar, ...], stretch: pa.Table) -> pa.Table:
    chunk_key = [part.as_py() for part in key]
    captures_by_url = _group_captures_by_url(stretch)
    accepted_rows = []
    for head_row in stretch.select(["url", "head"]).drop_null().to_pylist():
        head = HeadState(**json.loads(head_row["head"]))
        for record_index, capture in captures_by_url[head_row["url"]].items():
            reason, head = classify_capture(head, capture)
            if reason in ACCEPTED_REASONS:
                accepted_rows.append(
                    (head_row["url"], *chunk_key, record_index, reason, *head)
                )
    return _to_arrow_table(accepted_rows, _ACCEPTED_SCHEMA)
