import random
import time
from pathlib import Path

import pytest

from pressvault.plans.ingest import open_store
from pressvault.schemas import CAPTURE_COLUMNS, RECORD_COLUMNS, SEARCH_FORM_COLUMNS
from pressvault.sources.tables import create_literal_df
from pressvault.store.pages import COUNTS, EARLIER_BODIES, FILES, QUARANTINE
from pressvault.store.table_set import TableSet
from pressvault.streaming import captures
from pressvault.streaming.archives import (
    read_streamed_records,
    start_ingest_stream,
    start_record_stream,
)
from pressvault.streaming.common import read_capture_stream, start_table_stream
from pressvault.streaming.versions import (
    INITIAL_HEADS,
    VERSION_FEED,
    start_version_feed,
)
from tests.brute_force.crawls import ReferenceStore
from tests.samples import capture, http_block, gzip_records, warc_record
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends captures to the source directory and runs a new streaming query to completion."""

    def append_and_process(start_stream, *rows, **kwargs):
        if rows:
            create_literal_df(spark, CAPTURE_COLUMNS, rows).write.mode(
                "append"
            ).parquet(str(tmp_path / "watched"))
        tables = TableSet(spark, str(tmp_path / "tables"))
        start_stream(
            read_capture_stream(spark, str(tmp_path / "watched")), tables, **kwargs
        ).awaitTermination()
        return tables

    return append_and_process


def test_micro_batch_replay_is_idempotent(deliver, tmp_path):
    deliver(start_version_feed, capture(0, 0, 1), capture(1, 1, 2))
    # Simulate a crash after the tables are written but before the batch is committed to the checkpoint.
    for commit_file in (tmp_path / "tables/_streams/version_feed/commits").iterdir():
        commit_file.unlink()
    tables = deliver(start_version_feed, capture(2, 2, 2), capture(3, 3, 1))
    assert collect_sorted_tuples(
        tables.read(VERSION_FEED), "version_no", "record_index"
    ) == [(1, 0), (2, 1), (3, 3)]


def test_version_feed_keeps_heads_in_state_store_and_processes_hot_key_in_chunks(
    spark, deliver, tmp_path
):
    rng = random.Random(0)
    stored_rows = [
        capture(0, 0, 1, url=url) | {"version_no": 7} for url in ("hot", "idle")
    ]
    values = (
        (rng.randrange(3), rng.randrange(3), rng.choice([None, None, "a", "b"]))
        for _ in range(3000)
    )
    rows = [
        capture(100 * n, *value, url="hot" if n % 10 else f"page {n % 70}")
        for n, value in enumerate(values)
    ]
    heads_df = create_literal_df(spark, RECORD_COLUMNS, stored_rows)
    tables = deliver(
        start_version_feed, *rows[:2000], *rows[:50], heads=heads_df, partitions=2
    )
    # Deliberately corrupt the initial heads so that any attempt to reread them fails.
    for file in Path(tables.folders(INITIAL_HEADS)[0].removeprefix("file:")).rglob(
        "*.parquet"
    ):
        file.write_bytes(b"unreadable")
    deliver(start_version_feed, *reversed(rows[2000:]), heads=heads_df)
    feed_df = deliver(start_version_feed).read(VERSION_FEED)
    reference = ReferenceStore([row | {"body": None} for row in stored_rows], rows)
    assert_same_rows(
        collect_rows(feed_df),
        reference.added,
        ["url", "version_no", "record_index", "reason"],
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "tables/_streams/version_feed")
    )
    latest_df = state_df.selectExpr("key.url", "value.groupState.version_no")
    assert_same_rows(
        collect_rows(latest_df), reference.current.values(), ["url", "version_no"]
    )


@pytest.mark.parametrize("groups, later_groups, keys", [(3, 50, 3), (None, 3, 201)])
def test_state_key_grouping_is_fixed_at_first_start(
    spark, deliver, tmp_path, groups, later_groups, keys
):
    rng = random.Random(1)
    stored_rows = [
        capture(0, 0, 1, url=url) | {"version_no": 7} for url in ("page 0", "idle")
    ]
    values = (
        (rng.randrange(3), rng.randrange(3), rng.choice([None, None, "a", "b"]))
        for _ in range(2000)
    )
    rows = [
        capture(100 * n, *value, url=f"page {n % 200}")
        for n, value in enumerate(values)
    ]
    heads_df = create_literal_df(spark, RECORD_COLUMNS, stored_rows)
    deliver(
        start_version_feed,
        *rows[:1000],
        *rows[:50],
        heads=heads_df,
        partitions=2,
        groups=groups,
    )
    feed_df = deliver(
        start_version_feed, *reversed(rows[1000:]), groups=later_groups
    ).read(VERSION_FEED)
    reference = ReferenceStore([row | {"body": None} for row in stored_rows], rows)
    assert_same_rows(
        collect_rows(feed_df),
        reference.added,
        ["url", "version_no", "record_index", "reason"],
    )
    assert (
        spark.read.format("statestore")
        .load(str(tmp_path / "tables/_streams/version_feed"))
        .count()
        == keys
    )


def test_partially_failed_micro_batch_is_applied_exactly_once(deliver):
    def start_stream(stream_df, tables, should_fail):
        def process_batch(run, batch_df):
            run.append(captures.ALERTS, batch_df.selectExpr("*", "1 AS form_id"))
            if should_fail:
                raise OSError("made up for the test")

        return start_table_stream(
            stream_df, tables, [captures.ALERTS], process_batch, None
        )

    with pytest.raises(Exception, match="made up for the test"):
        deliver(start_stream, capture(0, 0, 1), should_fail=True)
    assert deliver(start_stream, should_fail=False).read(captures.ALERTS).count() == 1


def test_activity_monitor_counts_late_rows_and_deduplicates_across_micro_batches(
    deliver,
):
    deliver(captures.start_activity_monitor, capture(0, 0, 5), capture(1, 900, 7))
    tables = deliver(
        captures.start_activity_monitor, capture(0, 0, 5), capture(2, 0, None, "text")
    )
    totals = collect_sorted_tuples(
        tables.read(captures.HOURLY_ACTIVITY),
        "capture_count",
        "total_bytes",
        "article_count",
    )
    assert totals == [(1, 7, 0), (2, 5, 1)]


def test_stream_compacts_table_when_folder_limit_is_exceeded(deliver, monkeypatch):
    monkeypatch.setattr("pressvault.streaming.common.MAX_FOLDERS", 1)
    for batch_index in range(2):
        tables = deliver(captures.start_activity_monitor, capture(batch_index, 0, 5))
    assert len(tables.folders(captures.HOURLY_ACTIVITY)) == 1
    assert collect_sorted_tuples(
        tables.read(captures.HOURLY_ACTIVITY), "total_bytes"
    ) == [(10,)]


def test_search_alert_fires_once_per_page(spark, deliver):
    forms_df = create_literal_df(
        spark, SEARCH_FORM_COLUMNS, [{"form_id": 1, "word": "Haus"}, {"form_id": 2}]
    )
    deliver(
        captures.start_search_alerts,
        capture(0, 0, 1, "Stadt"),
        capture(1, 1, 1, "Haus"),
        forms=forms_df,
    )
    tables = deliver(
        captures.start_search_alerts, capture(2, 2, 1, "neues Haus"), forms=forms_df
    )
    assert collect_sorted_tuples(
        tables.read(captures.ALERTS), "form_id", "record_index"
    ) == [(1, 1)]


def write_archive_atomically(folder, name, text="text"):
    """Write a single-page archive to a temporary file, then atomically rename it to `name`."""
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / "draft").write_bytes(
        gzip_records(
            warc_record("u", http_block(text), f"2014-07-{len(text):02d}T00:00:00Z")
        )
    )
    (folder / "draft").rename(folder / name)


def test_record_stream_reads_hidden_files_exactly_once_across_restarts_and_while_running(
    spark, tmp_path
):
    input_dir = tmp_path / "_watched"
    table_path = str(tmp_path / "records")
    names = [".c.warc.gz", "_b.warc.gz", "_d/e.warc.gz", "_f=1.warc.gz", "a.warc.gz"]
    for batch_names in (names[:2], names[2:]):
        for name in batch_names:
            write_archive_atomically(input_dir, name)
        start_record_stream(spark, str(input_dir), table_path).awaitTermination()
    query = start_record_stream(spark, str(input_dir), table_path, every="1 second")
    try:
        query.processAllAvailable()
        write_archive_atomically(input_dir, "_late.warc.gz")
        deadline = time.monotonic() + 60
        while (
            read_streamed_records(spark, table_path).count() <= len(names)
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    expected = sorted((name.rpartition("/")[2],) for name in [*names, "_late.warc.gz"])
    assert (
        collect_sorted_tuples(read_streamed_records(spark, table_path), "source_file")
        == expected
    )


def test_ingest_stream_reads_hidden_files_and_compacts_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pressvault.streaming.common.MAX_FOLDERS", 1)
    store = open_store(spark, str(tmp_path / "store"))
    for name, text in (("_b.warc.gz", "alt"), (".c.warc.gz", "neuer")):
        write_archive_atomically(tmp_path / "watched", name, text)
        start_ingest_stream(store, str(tmp_path / "watched")).awaitTermination()
    for table in store.all_tables():
        assert len(store.folders(table)) == (
            0 if table in (COUNTS, QUARANTINE, EARLIER_BODIES) else 1
        )
    assert store.read(FILES).count() == store.versions().count() == 2
    assert collect_sorted_tuples(store.records(), "version_no") == [(2,)]
    assert collect_sorted_tuples(store.index().entries(["body"]), "term") == [
        ("neuer",)
    ]
