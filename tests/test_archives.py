import gzip
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressvault.operators.responses import filter_valid_responses
from pressvault.parsing.warc import DamagedRecordError, read_records
from pressvault.plans.ingest import ingest_folder
from pressvault.sources.archives import WarcSource, list_archives, read_archives
from pressvault.sources.files import move_folder, write_files
from pressvault.sources.tables import create_literal_df
from tests.samples import RESPONSE_MIME_TYPE, http_block, gzip_records, warc_record
from tests.support import (
    assert_same_tables,
    count_rows_per_partition,
    collect_sorted_tuples,
)

VALID_RECORD = warc_record("http://a.test/", b"block")


def blocks(content, is_gzipped):
    """Return the record blocks of a WARC file, followed by the error code if a corrupt record stops parsing."""
    results = []
    try:
        for record in read_records(io.BytesIO(content), is_gzipped):
            results.append(record.block)
    except DamagedRecordError as error:
        results.append(str(error))
    return results


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=50) | st.just(VALID_RECORD), max_size=5),
    st.integers(1, 400),
)
def test_blocks_round_trip_with_any_gzip_member_size(contents, member_bytes):
    uncompressed = b"".join(
        warc_record("http://a.test/", content) for content in contents
    )
    compressed = gzip_records(
        *(
            uncompressed[start : start + member_bytes]
            for start in range(0, len(uncompressed), member_bytes)
        ),
        b"",
    )
    assert blocks(uncompressed, False) == blocks(compressed, True) == contents


def test_large_blocks_and_headers_do_not_affect_following_records():
    large_block = os.urandom(300_000) + bytes(20 << 20)
    large_header_record = VALID_RECORD.replace(
        b"WARC-Type", b"Note: " + b"x" * (17 << 20) + b"\r\nWARC-Type"
    )
    assert blocks(
        gzip_records(warc_record(None, large_block), large_header_record, VALID_RECORD),
        True,
    ) == [large_block, b"block", b"block"]


def test_detects_corrupt_or_truncated_gzip_trailer_across_read_boundaries():
    member = gzip.compress(VALID_RECORD, 0)
    for boundary_offset in range(-2, 12):
        overhead = len(gzip.compress(warc_record("u", bytes(60_000)), 0)) - 60_000
        padding = bytes((1 << 16) + boundary_offset - len(member) - overhead)
        content = gzip.compress(warc_record("u", padding), 0) + member
        assert len(content) == (1 << 16) + boundary_offset
        assert blocks(content, True) == [padding, b"block"]
        for tail_bytes in range(1, 9):
            assert blocks(content[:-tail_bytes], True) == [padding, "cut_short"]
            assert blocks(content[:-tail_bytes] + b"\xaa" * tail_bytes, True) == [
                padding,
                "bad_gzip",
            ]


# The corruption in these cases is synthetic.
@pytest.mark.parametrize(
    ("rest", "damage"),
    [
        (b"junk\r\n" + VALID_RECORD, "no_first_line"),
        (VALID_RECORD[:30], "cut_short"),
        (VALID_RECORD[:-1], "cut_short"),
        (VALID_RECORD.replace(b"\r\n", b"\n"), "cut_short"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4") + VALID_RECORD, "cut_short"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: " + b"9" * 30), "cut_short"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -5"), "no_length"),
    ],
)
def test_parsing_stops_at_corrupt_record(rest, damage):
    assert (
        blocks(VALID_RECORD + rest, False)
        == blocks(gzip_records(VALID_RECORD, rest), True)
        == [b"block", damage]
    )


def test_keeps_records_before_corrupt_gzip_member():
    member = gzip.compress(VALID_RECORD)
    assert blocks(member + member[:-8] + bytes(8), True) == [b"block", "bad_gzip"]
    assert blocks(member + b"junk" + member, True) == [b"block", "bad_gzip"]
    assert blocks(member + member[:20], True) == [b"block", "cut_short"]
    assert blocks(gzip.compress(VALID_RECORD * 3)[:-8] + bytes(8), True) == [
        b"block",
        b"block",
        "bad_gzip",
    ]


def test_warc_data_source_matches_read_archives(spark, tmp_path):
    (tmp_path / "batch_id=7").mkdir()
    (tmp_path / "batch_id=7" / "a.warc.gz").write_bytes(
        gzip_records(VALID_RECORD, warc_record("u", b"", mime="text/dns"))
    )
    (tmp_path / "b.warc").write_bytes(VALID_RECORD + b"junk")
    (tmp_path / "crawl.log").write_text("done")
    spark.dataSource.register(WarcSource)
    records_df = (
        spark.read.format("warc").option("mime", RESPONSE_MIME_TYPE).load(str(tmp_path))
    )
    assert records_df.count() == 3
    assert_same_tables(
        records_df,
        read_archives(
            list_archives(spark, str(tmp_path), plain_too=True), mime=RESPONSE_MIME_TYPE
        ),
    )


def test_strict_mode_raises_on_invalid_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(VALID_RECORD + VALID_RECORD[:9])
    files = list_archives(spark, str(tmp_path), plain_too=True)
    with pytest.raises(Exception, match="Record 1 of .*cut.warc is damaged"):
        read_archives(files, strict=True).count()
    with pytest.raises(Exception, match="Record 0 of cut.warc is rejected: bad_http"):
        filter_valid_responses(read_archives(files), strict=True).count()


def test_size_limit_applies_only_to_payload_and_truncation_is_flagged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pressvault.parsing.warc.MAX_PAYLOAD_BYTES", 4)
    (tmp_path / "in").mkdir()
    content = gzip_records(
        warc_record("cut", http_block("01234")),
        warc_record("whole", http_block("0123")),
    )
    (tmp_path / "in" / "a.warc.gz").write_bytes(content)
    bodies_df = ingest_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "store")
    ).bodies()
    assert collect_sorted_tuples(bodies_df, "url", "body", "truncated") == [
        ("cut", b"0123", True),
        ("whole", b"0123", False),
    ]


def test_records_of_large_file_are_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "huge.warc").write_bytes(VALID_RECORD * 5000)
    records_df = read_archives(list_archives(spark, str(tmp_path), plain_too=True))
    partition_sizes = count_rows_per_partition(records_df)
    assert sum(partition_sizes) == 5000
    assert max(partition_sizes) <= 2 * 5000 / spark.sparkContext.defaultParallelism


def test_list_archives_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_archives(spark, str(tmp_path / "absent"))


def test_move_folder_preserves_existing_target_files(spark, tmp_path):
    for name in ("source/sub/a", "target/b"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(name)
    move_folder(spark, str(tmp_path / "source"), str(tmp_path / "target"))
    files = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert files == {"target/sub/a", "target/b"}


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_literal_df(
        spark,
        {"file_name": "string", "content": "binary"},
        [{"file_name": "../x", "content": b""}],
    )
    with pytest.raises(Exception, match="leads out of the folder"):
        write_files(files_df, str(tmp_path / "inner")).count()
