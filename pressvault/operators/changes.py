"""Change detection: determine which captures become a new version of their page.

A rejected capture leaves the page's head (its latest version) unchanged, so each decision depends on all earlier ones
and cannot be expressed as a window function. Spark sorts each page's captures, and a single pass applies the
`version_rule`.

A page with too many captures for one task is split into slices, which are summarised in parallel. Folding over the
compact summaries gives each slice its exact incoming head, and the same single pass then classifies the slice.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pressvault.operators.frames import union_all
from pressvault.operators.skew import HotKeys
from pressvault.operators.version_rule import (
    HeadState,
    classify_capture,
    apply_summary,
    summarize,
)
from pressvault.parsing.arrays import to_python_list
from pressvault.schemas import ARRIVAL_COLUMNS
from pressvault.scratch import Materializer, materialize

ARTICLE_DIGEST = "unhex(sha2(article_body, 256))"

_COMPARED_COLUMNS = ("time", "size", "article")
_HEAD_SCHEMA = "version_no bigint, time bigint, size bigint, article binary"
_PROBE_SCHEMA = "probe_time bigint, probe_size bigint, probe_article binary"


def _iter_tuples(rows: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(to_python_list(rows[name]) for name in columns))


def _classify_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `reason` and populate `version_no`. Rows with a `version_no` are heads and must precede their captures."""
    head, prev_key = HeadState(), (None,)
    for batch in batches:
        reasons, version_numbers = [], []
        rows = zip(
            _iter_tuples(batch, "url", *ARRIVAL_COLUMNS),
            to_python_list(batch["version_no"]),
            _iter_tuples(batch, *_COMPARED_COLUMNS),
        )
        for key, version_no, capture in rows:
            if version_no is not None:
                reason = "stored"
                head = HeadState(version_no, *capture)
            elif key == prev_key:
                reason = "copy"
            else:
                reason, head = classify_capture(
                    head if key[0] == prev_key[0] else HeadState(), capture
                )
            prev_key = key
            reasons.append(reason)
            version_numbers.append(head.version_no)
        yield (
            batch.drop_columns(["version_no", *_COMPARED_COLUMNS])
            .append_column("version_no", pa.array(version_numbers, pa.int64()))
            .append_column("reason", pa.array(reasons, pa.string()))
        )


def _heads_to_columns(
    heads: Iterable[HeadState], prefix: str = ""
) -> dict[str, pa.Array]:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return {
        prefix + name: pa.array(values, dtype)
        for name, values, dtype in zip(HeadState._fields, zip(*heads), types)
    }


def _summarize_slice(rows: pa.Table) -> pa.Table:
    transitions = summarize(
        list(
            _iter_tuples(
                rows.sort_by([(name, "ascending") for name in ARRIVAL_COLUMNS]),
                *_COMPARED_COLUMNS,
            )
        )
    )
    key_columns = {
        name: rows[name].take([0] * len(transitions)) for name in ("url", "slice")
    }
    summary = (
        key_columns
        | _heads_to_columns(transitions.values())
        | _heads_to_columns(transitions, "probe_")
    )
    return pa.table(summary).drop_columns(["probe_version_no"])


def _propagate_slice_heads(summaries: pa.Table) -> pa.Table:
    """Compute the incoming head for each slice of a page. The stored head, if any, is passed as slice 0."""
    head, incoming_heads = HeadState(), {}
    rows = _iter_tuples(
        summaries.sort_by("slice"),
        "slice",
        *(f"probe_{name}" for name in _COMPARED_COLUMNS),
        *HeadState._fields,
    )
    for slice_id, summary in groupby(rows, itemgetter(0)):
        transitions = {HeadState(0, *row[1:4]): HeadState(*row[4:]) for row in summary}
        if slice_id == 0:
            head = transitions[HeadState()]
        else:
            incoming_heads[slice_id], head = head, apply_summary(head, transitions)
    key_columns = {
        "url": summaries["url"].take([0] * len(incoming_heads)),
        "slice": pa.array(list(incoming_heads), pa.int32()),
    }
    return pa.table(key_columns | _heads_to_columns(incoming_heads.values()))


def _compute_slice_heads(slices: DataFrame, stored_heads: DataFrame) -> DataFrame:
    summaries = (
        slices.select("url", "slice", *ARRIVAL_COLUMNS, *_COMPARED_COLUMNS)
        .groupBy("url", "slice")
        .applyInArrow(
            _summarize_slice, f"url string, slice int, {_HEAD_SCHEMA}, {_PROBE_SCHEMA}"
        )
    )
    return (
        union_all([summaries, stored_heads.select("url", "slice", *HeadState._fields)])
        .groupBy("url")
        .applyInArrow(_propagate_slice_heads, f"url string, slice int, {_HEAD_SCHEMA}")
    )


def _classify_partitioned(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Classify heads and captures that are already partitioned by `partition_cols`."""
    output_template = rows.drop("version_no", *_COMPARED_COLUMNS).selectExpr(
        "*", "0L AS version_no", "'' AS reason"
    )
    sorted_df = rows.sortWithinPartitions(*partition_cols, *ARRIVAL_COLUMNS)
    return sorted_df.mapInArrow(_classify_sorted_batches, output_template.schema).where(
        "reason != 'copy'"
    )


def _classify_unsliced(captures: DataFrame, heads: DataFrame) -> DataFrame:
    return _classify_partitioned(
        union_all([captures, heads]).repartition("url"), "url"
    ).selectExpr("*", "int(NULL) AS slice")


def _classify_sliced(
    captures: DataFrame, heads: DataFrame, hot_keys: HotKeys, materializer: Materializer
) -> DataFrame:
    # Deduplicate first, since range partitioning cannot split rows with identical keys.
    slices = hot_keys.slices(
        captures.dropDuplicates(["url", *ARRIVAL_COLUMNS]),
        list(ARRIVAL_COLUMNS),
        materializer,
    )
    stored_heads = heads.where(hot_keys.is_hot).withColumn("slice", lit(0))
    rows = union_all(
        [slices, stored_heads, _compute_slice_heads(slices, stored_heads)]
    ).repartitionById(hot_keys.pieces, "slice")
    return _classify_partitioned(rows, "url", "slice").where(
        "reason != 'stored' OR slice = 0"
    )


def classify_captures(
    captures: DataFrame,
    heads: DataFrame,
    hot_keys: HotKeys,
    passthrough_cols: Sequence[str] = (),
    materializer: Materializer = materialize,
) -> DataFrame:
    """Assign each distinct capture a `reason` and the resulting `version_no` of its page.

    `captures` must be complete, `heads` holds the latest stored version of each page, and `hot_keys` identifies skewed
    urls in `captures`. The output also includes the heads, with reason `stored`. Besides `url`, `slice` and the arrival
    columns, only `passthrough_cols` are retained. Articles are shuffled as SHA-256 digests unless listed there.
    """
    comparison_exprs = [
        "url",
        "unix_micros(capture_ts) AS time",
        "size_bytes AS size",
        f"{ARTICLE_DIGEST} AS article",
    ]
    captures = captures.selectExpr(
        *comparison_exprs, *ARRIVAL_COLUMNS, *passthrough_cols
    )
    heads = heads.selectExpr(
        *comparison_exprs,
        "version_no",
        *(name for name in passthrough_cols if name in heads.columns),
    )
    if not hot_keys:
        return _classify_unsliced(captures, heads)
    unskewed_df = _classify_unsliced(
        captures.where(~hot_keys.is_hot), heads.where(~hot_keys.is_hot)
    )
    return unskewed_df.unionByName(
        _classify_sliced(captures, heads, hot_keys, materializer)
    )
