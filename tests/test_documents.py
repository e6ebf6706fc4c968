import base64
import random
import zlib

import pytest

from pressvault.operators.documents import with_document_text
from pressvault.sources.tables import create_literal_df
from tests.samples import office_file, office_package, pdf
from tests.support import get_executed_plan, get_shuffled_columns, collect_sorted_tuples


def create_files_df(spark, *bodies):
    return create_literal_df(
        spark,
        {"n": "int", "body": "binary"},
        ({"n": n, "body": b} for n, b in enumerate(bodies)),
    )


def read(spark, *bodies, **options):
    """Run text extraction and return a (body_text, problem) tuple for each file."""
    texts_df = with_document_text(
        create_files_df(spark, *bodies).coalesce(1), **options
    )
    return [
        row[1:] for row in collect_sorted_tuples(texts_df, "n", "body_text", "problem")
    ]


def build_pdf_with_filters(filters, content):
    return pdf(content).replace(b"<<>>", b"<</Filter[%s]>>" % filters)


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_extracts_pdf_text_across_stream_filters_and_chunk_sizes(spark, piece_bytes):
    content = rb"BT /F1 9 Tf (Br\374cke \(neu\)) Tj T* [(Wa) 20 (sser) -300.5 <48 61 75 73>] TJ (a ((b)) /Encrypt) ' ET"
    deflated = zlib.compress(content)
    ascii85_pdf = build_pdf_with_filters(
        b"/ASCII85Decode /FlateDecode", base64.a85encode(deflated) + b"~>"
    )
    actual = read(
        spark,
        pdf(content),
        build_pdf_with_filters(b"/FlateDecode", deflated),
        ascii85_pdf,
        piece_bytes=piece_bytes,
    )
    assert actual == [("Brücke (neu) Wasser Haus a ((b)) /Encrypt", None)] * 3


def test_random_text_round_trips_through_pdf_string_encodings(spark):
    rng = random.Random(0)

    def encode_word(word):
        data = word.encode("cp1252")
        escaped = (
            data.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)")
        )
        octal = b"".join(b"\\%03o" % byte for byte in data)
        pdf_string = rng.choice(
            [b"(%s\\\r\n)" % escaped, b"(%s)" % octal, b"<%s>" % data.hex(" ").encode()]
        )
        return (
            rng.choice([b"%s Tj T*", b"[%s -250] TJ", b"%% (no) Tj\n/F1 9 Tf %s ' ET"])
            % pdf_string
        )

    texts = [
        ["".join(rng.choices("Tjß€„()\\%<>/'7", k=5)) for _ in range(30)]
        for _ in range(40)
    ]
    actual = read(
        spark,
        *(pdf(b" ".join(map(encode_word, words))) for words in texts),
        piece_bytes=50,
    )
    assert actual == [(" ".join(words), None) for words in texts]


def test_office_text_joins_runs_separates_paragraphs_and_skips_deletions(spark):
    xml = "<w:body><w:p><w:t>Ha</w:t><w:delText>x</w:delText><w:t>us</w:t></w:p><w:p>Stadt</w:p></w:body>"
    assert read(spark, office_file(xml)) == [("Haus Stadt", None)]


def test_extracts_all_workbook_cells_in_order(spark):
    inline_cell = '<c t="inlineStr"><is><r><t>Feu</t></r><r><t>er</t></r></is></c>'
    cells = f'<c t="s"><v>1</v></c>{inline_cell}<c/><c><v>28</v></c><c><f>D1+0.5</f><v>28.5</v></c><c t="s"><v>0</v></c>'
    footer = "<headerFooter><oddFooter>&amp;LRand&amp;R&amp;12Seite &amp;P</oddFooter></headerFooter>"
    parts = {
        "xl/sharedStrings.xml": "<sst><si><t>Haus</t></si><si><r><t>Sta</t></r><r><t>dt</t></r></si></sst>",
        "xl/worksheets/sheet10.xml": f'<worksheet><row><c t="s"><v>0</v></c></row>{footer}</worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="urn:sheet"><row>{cells}</row></worksheet>',
    }
    actual = read(
        spark,
        office_package(parts),
        office_file(f"<row>{inline_cell}</row>", "xl/worksheets/sheet1.xml"),
    )
    assert actual == [
        ("Stadt Feuer 28 28.5 Haus Haus Rand Seite", None),
        ("Feuer", None),
    ]


def test_empty_shared_strings_keep_their_index_and_invalid_index_is_reported_as_damaged(
    spark,
):
    shared_strings = {
        "xl/sharedStrings.xml": "<sst><si/><si><t/></si><si><t>Haus</t><rPh><t>x</t></rPh></si></sst>"
    }
    sheets = [
        {"xl/worksheets/sheet1.xml": f'<c t="s"><v>{index}</v></c>'}
        for index in (2, 1, 3, "x")
    ]
    actual = read(spark, *(office_package(shared_strings | sheet) for sheet in sheets))
    assert actual == [
        ("Haus", None),
        (None, "no_text"),
        (None, "damaged"),
        (None, "damaged"),
    ]


@pytest.mark.parametrize(
    "names",
    [
        [
            f"word/{name}"
            for name in (
                "document",
                "header1",
                "footer1",
                "footnotes",
                "endnotes",
                "comments",
            )
        ],
        [
            f"ppt/{name}"
            for name in (
                "slides/slide1",
                "notesSlides/notesSlide1",
                "comments/comment1",
                "diagrams/data1",
            )
        ],
        [f"xl/{name}" for name in ("comments1", "drawings/drawing1", "charts/chart1")],
        ["content", "styles", "Object 1/content"],
    ],
)
def test_office_text_includes_headers_footers_notes_and_drawings(spark, names):
    parts = {
        f"{name}.xml": f"<p><posOffset>7</posOffset><t>{name}</t></p>"
        for name in reversed(names)
    }
    assert read(spark, office_package(parts)) == [(" ".join(names), None)]


def test_extracts_text_regardless_of_decompressed_size(spark):
    assert read(spark, office_file(b"<p>Haus" + b" " * (257 << 20) + b"Stadt</p>")) == [
        ("Haus Stadt", None)
    ]


def test_oversized_text_is_rejected_not_truncated(spark):
    cells = '<c t="s"><v>0</v></c>' * 9
    parts = {
        "xl/sharedStrings.xml": f"<si><t>{'a' * 50}</t></si>",
        "xl/worksheets/sheet1.xml": f"<row>{cells}</row>",
    }
    files = [office_package(parts), pdf(b"(%s) Tj" % (b"a" * 101)), pdf(b"(a) Tj")]
    assert read(spark, *files, max_text_bytes=100) == [
        (None, "too_large"),
        (None, "too_large"),
        ("a", None),
    ]


def test_files_are_decompressed_once_and_only_text_is_shuffled(spark):
    texts_df = with_document_text(
        create_files_df(spark, pdf(b"(a) Tj"), office_file("<p>b</p>"))
    )
    assert (
        get_executed_plan(texts_df).count("MapInArrow")
        == get_executed_plan(texts_df).count("Exchange")
        == 1
    )
    assert get_shuffled_columns(texts_df).isdisjoint(
        {"body", "content", "inside", "passed"}
    )


def test_empty_input_returns_no_rows(spark):
    assert read(spark) == []


def test_unreadable_document_returns_error_code_and_null_text(spark):
    # The corruption in these cases is synthetic.
    cases = [
        (None, "no_document"),
        (b"<html>", "no_document"),
        (pdf(b"(a) Tj (b Tj (c) Tj"), "damaged"),
        (
            build_pdf_with_filters(b"/FlateDecode", b"junk")
            + b"trailer <</Encrypt 9 0 R>>",
            "encrypted",
        ),
        (office_file("<worksheet/>", "xl/worksheets/sheet1.xml"), "no_text"),
        (pdf(b"BT (a) Tj ET") + b"trailer <</Encrypt 9 0 R>>", "encrypted"),
        (pdf(b"BT <002B0044> Tj ET"), "font_encoding"),
        (pdf(b"BT (a) Tj ET") + b"<</Type/Font/ToUnicode 3 0 R>>", "font_encoding"),
        (pdf(b"BT (a) Tj ET")[:-20], "damaged"),
        (build_pdf_with_filters(b"/FlateDecode", b"junk"), "damaged"),
        (build_pdf_with_filters(b"/LZWDecode", b"junk"), "unknown_filter"),
        (pdf(b"/Im1 Do"), "no_text"),
        (office_file("<p>a</p>")[:40], "damaged"),
        (office_file("<p>a</b>"), "damaged"),
        (office_file("a", part="notes.txt"), "no_document"),
    ]
    assert read(spark, *(document for document, _ in cases)) == [
        (None, error_code) for _, error_code in cases
    ]
