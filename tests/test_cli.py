import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pressvault.cli import main
from tests.samples import (
    DAILY,
    article_page,
    http_block,
    gzip_records,
    pdf,
    warc_record,
)


@pytest.mark.parametrize(
    "command",
    [
        "",
        "ingest --store s",
        "ingest --archives a",
        "monthly --store s --archives a",
        "delete --store s",
        "unindex --store s",
    ],
)
def test_missing_arguments_fail(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


@pytest.mark.usefixtures("spark")
def test_missing_store_is_not_treated_as_empty(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["status", "--store", str(tmp_path)])
    assert "there is no store" in capsys.readouterr().err


def test_ingest_search_and_export_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, "--store", str(tmp_path / "store"), *map(str, args)])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    page_url, pdf_url = f"{DAILY}/a", f"{DAILY}/b.pdf"
    blocks = {
        page_url: http_block(
            article_page("Eine neue Brücke", "Streit über die Brücken")
        ),
        pdf_url: http_block(pdf(rb"BT (Br\374cke) Tj ET"), "application/pdf"),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        gzip_records(*(warc_record(*item) for item in blocks.items()))
    )
    run_cli("watch", "--archives", tmp_path / "in", "--binary-documents")
    run_cli("ingest", "--archives", tmp_path / "in")
    status, metrics = run_cli("status")
    assert (status["indexes"], metrics["new_versions"]) == (["web"], 2)

    checkpoints_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    summary, *hits = run_cli(
        "search", "--word", "Brücke", "--site", "morlinblatt.example.org"
    )
    assert summary["message"] == "2 results found"
    assert [hit["title"] for hit in hits] == [pdf_url, "Streit über die Brücken"]
    run_cli(
        "search",
        "--headline",
        "Streit um eine Brücke",
        "--export-to",
        tmp_path / "hits",
    )
    assert [path.suffix for path in (tmp_path / "hits" / "files").glob("*/*")] == [
        ".html"
    ]
    pq.write_table(
        pa.table({"group_id": [1, 1], "word": ["Steg", "Brücke"]}),
        tmp_path / "synonyms",
    )
    assert run_cli("search", "--word", "Steg") == [
        {"hit_count": 0, "message": "0 results found", "page_starts": []}
    ]
    assert (
        run_cli("search", "--word", "Steg", "--synonyms", tmp_path / "synonyms")[1:]
        == hits
    )
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == checkpoints_before

    (suggestion,) = run_cli("suggest", "--word", "Bruecke")
    assert (suggestion["suggestion"], suggestion["suggestion_doc_count"]) == (
        "brücke",
        2,
    )
    assert run_cli("repair-index", "--findings", tmp_path / "findings") == [
        {"finding": "ok", "count": 2}
    ]
    assert (
        run_cli(
            "export",
            "--url",
            page_url,
            "--as-of",
            "2001-01-01",
            "--to",
            tmp_path / "then",
        )
        == []
    )
    pq.write_table(
        pa.table({"request_id": [1], "verb": ["body"], "url": [page_url]}),
        tmp_path / "log",
    )
    outcomes = run_cli(
        "requests", "--requests", tmp_path / "log", "--to", tmp_path / "answered"
    )
    assert outcomes == [{"outcome": "ok", "count": 1}]

    run_cli("delete", "--url", page_url)
    records = run_cli(
        "get", "--url", page_url, "--url", pdf_url, "--field", "content_type"
    )
    assert records == [
        {"url": pdf_url, "version_no": 1, "content_type": "application/pdf"}
    ]
    (exported_file,) = run_cli("export", "--url", pdf_url, "--to", tmp_path / "out")
    assert blocks[pdf_url].endswith(
        (tmp_path / "out" / exported_file["file_name"]).read_bytes()
    )

    (report,) = run_cli("compact")
    assert (
        report["bytes_in_use"] < report["bytes_before"] < report["bytes_after"]
        and report["unused_folders"]
    )
    run_cli("export-archives", "--to", tmp_path / "preserved")
    assert pq.read_table(tmp_path / "preserved" / "manifest")["url"].to_pylist() == [
        pdf_url
    ]

    main(
        [
            "catalog",
            "--archives",
            str(tmp_path / "in"),
            "--catalog",
            str(tmp_path / "catalog"),
        ]
    )
    main(
        [
            "fetch",
            "--catalog",
            str(tmp_path / "catalog"),
            "--url",
            page_url,
            "--to",
            str(tmp_path / "fetched"),
        ]
    )
    assert pq.read_table(tmp_path / "fetched")["record"].to_pylist() == [
        warc_record(page_url, blocks[page_url])
    ]
