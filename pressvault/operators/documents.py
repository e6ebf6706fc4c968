"""Text extraction from PDF and office files.

Tasks unpack each file into rows: chunks of a PDF's streams, or the text nodes of an office file's parts. Spark extracts
the text of each row, drops rows without text, and groups the rest by file to restore reading order, resolve shared
strings and classify errors in unreadable files. Only text is shuffled, never raw files or markup.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pressvault.functions import office, pdf
from pressvault.functions.fields import EXTRA_WHITESPACE_PATTERN
from pressvault.functions.markup import detect_binary_format
from pressvault.operators.frames import aggregate
from pressvault.parsing.documents import ERRORS, pdf_rows, zip_rows

_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 8192
# Larger texts may exceed Spark's size limit for a single value.
_MAX_TEXT_BYTES = 1 << 29

_STRING_COLUMNS = ["part", "kind", "tag", "inside", "passed", "content", "error"]
_UNPACKED_SCHEMA = pa.schema(
    {"place": pa.int64(), **dict.fromkeys(_STRING_COLUMNS, pa.string())}
)


def _parse_file_rows(
    body: bytes | None, file_format: str | None, piece_bytes: int
) -> Iterator[dict]:
    yield {}
    try:
        if file_format == "pdf":
            yield from pdf_rows(
                body,
                pdf.NON_TEXT_STREAM_PATTERN,
                f"(?a:{pdf.INSTRUCTION_PATTERN})",
                piece_bytes,
            )
        elif file_format == "office":
            yield from zip_rows(body, office.TEXT_PARTS_PATTERN, _CHUNK_BYTES)
    except ERRORS as error:
        yield {"kind": "file", "error": type(error).__name__}


def _unpack(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(files: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
        file_metadata = files.select(["file", "format"]).take(
            [row["owner"] for row in rows]
        )
        records = files["record"].take(
            pa.array(
                [None if row["place"] else row["owner"] for row in rows], pa.int32()
            )
        )
        columns = [
            *file_metadata.columns,
            records,
            *pa.RecordBatch.from_pylist(rows, _UNPACKED_SCHEMA).columns,
        ]
        return pa.record_batch(
            columns, ["file", "format", "record", *_UNPACKED_SCHEMA.names]
        )

    for files in batches:
        rows, buffered_size = [], 0
        for file_idx, (body, file_format) in enumerate(
            zip(files["body"], files["format"])
        ):
            for position, row in enumerate(
                _parse_file_rows(body.as_py(), file_format.as_py(), piece_bytes)
            ):
                rows.append(row | {"owner": file_idx, "place": position})
                buffered_size += sum(map(len, filter(None, row.values())))
                if len(rows) >= _BATCH_ROWS or buffered_size >= 8 * _CHUNK_BYTES:
                    yield build_output_batch(files, rows)
                    rows, buffered_size = [], 0
        if rows:
            yield build_output_batch(files, rows)


def unpack_files(records: DataFrame, piece_bytes: int = _CHUNK_BYTES) -> DataFrame:
    """Unpack each record's `body` into rows with its `format`, a 128-bit `file` key and their position as `place`.

    The row at `place` 0 holds only the other input columns, as `record`. Parts that cannot contain text are skipped.
    """
    body = col("body")
    record = struct(records.colRegex("`(?!body$).*`"))
    files = records.select(
        record.alias("record"), "body", detect_binary_format(body).alias("format")
    )
    key_hashes = [
        xxhash64(lit(salt), to_json("record"), body).alias(salt)
        for salt in ("high", "low")
    ]
    supported_body = when(isnotnull("format"), body).alias("body")
    files = files.select(
        struct(*key_hashes).alias("file"), "format", "record", supported_body
    )
    schema = StructType(
        [*files.drop("body").schema.toNullable(), *from_arrow_schema(_UNPACKED_SCHEMA)]
    )
    return files.mapInArrow(partial(_unpack, piece_bytes=piece_bytes), schema)


def _ranked_problem(is_page: Column) -> Column:
    """Return a row's problem as (rank, name), or null. Root causes like encryption outrank the errors they trigger."""
    content, error = col("content"), col("error")
    is_structure = (col("format") == "pdf") & ~is_page
    structure = pdf.strip_string_literals(content)
    checks = [
        ("damaged", expr("kind = 'file' AND error IS NOT NULL")),
        (
            "damaged",
            is_structure & (col("kind") == "trailer") & ~content.contains("%%EOF"),
        ),
        ("encrypted", is_structure & structure.contains("/Encrypt")),
        ("font_encoding", is_structure & pdf.has_unsupported_font(structure)),
        ("unknown_filter", error == NotImplementedError.__name__),
        ("too_large", error == OverflowError.__name__),
        (
            "damaged",
            error.isNotNull() | (is_page & pdf.has_unterminated_string(content)),
        ),
    ]
    ranked = (
        when(condition, expr(f"({rank} AS rank, '{name}' AS name)"))
        for rank, (name, condition) in enumerate(checks)
    )
    return coalesce(*ranked)


def _extract_text_and_problems(unpacked_df: DataFrame) -> DataFrame:
    """Extract each unpacked row's text and problem. Drop text nodes with no text or shared string reference."""
    is_page = expr(
        "format = 'pdf' AND kind = 'stream' AND NOT contains(part, '/ObjStm')"
    )
    is_node = expr("format = 'office' AND part IS NOT NULL")
    text = when(is_page, pdf.extract_content_text(col("content"))).when(
        is_node, office.extract_node_text()
    )
    extracted_fields = struct(
        regexp_replace(text, EXTRA_WHITESPACE_PATTERN, " ").alias("text"),
        when(is_node, office.string_number()).alias("string_number"),
        _ranked_problem(is_page).alias("fault"),
    )
    # Use a generator: a projection would be re-evaluated when the filter below is pushed down.
    extracted_df = unpacked_df.select(
        "file",
        "format",
        "record",
        "part",
        "place",
        "tag",
        inline(array(extracted_fields)),
    )
    extracted_df = extracted_df.where(
        "tag IS NULL OR text != '' OR string_number IS NOT NULL"
    )
    part_flags = {
        "is_main": is_node & office.is_main_part(),
        "is_shared": col("part").eqNullSafe(office.SHARED_STRINGS_PATH),
    }
    return extracted_df.withColumns(
        {**part_flags, "part": when(is_node, office.part_sort_key())}
    )


def with_document_text(
    records: DataFrame,
    piece_bytes: int = _CHUNK_BYTES,
    max_text_bytes: int = _MAX_TEXT_BYTES,
) -> DataFrame:
    """Replace each record's PDF or office `body` with its full `body_text`, or with null and a `problem` code.

    The codes are `damaged`, `encrypted`, `unknown_filter`, `font_encoding` (PDF fonts other than single-byte Western
    ones), `no_document` (null or unsupported payload), `no_text` (e.g. a scanned document) and `too_large`. PDF streams
    are read in chunks of about `piece_bytes`. Input rows are deduplicated.
    """
    extracted_df = _extract_text_and_problems(unpack_files(records, piece_bytes))
    # Windows can spill to disk, so use one to check each file's text size before collecting the text in memory.
    within_size_limit = (
        coalesce(F.sum(octet_length("text")).over(Window.partitionBy("file")), lit(0))
        <= max_text_bytes
    )
    collect_sorted_sql = "sort_array(collect_set(struct(part, place, text, string_number)) FILTER (WHERE fits AND {}))"
    files = aggregate(
        extracted_df.withColumn("fits", within_size_limit).groupBy(
            "file", "format", "fits"
        ),
        record="first(record, true)",
        fault="min(fault).name",
        has_main="max(is_main)",
        strings=f"split(array_join({collect_sorted_sql.format('is_shared')}.text, ''), '{office.STRING_TERMINATOR}')",
        pieces=collect_sorted_sql.format("NOT is_shared"),
    )
    running_size_sql = "total + nvl(octet_length(p.text), 0) + nvl(octet_length(get(strings, p.string_number)), 0)"
    problem_sql = f"""CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN NOT fits OR reduce(pieces, 0L, (total, p) -> {running_size_sql}) > {max_text_bytes:d} THEN 'too_large'
        WHEN format IS NULL OR format = 'office' AND NOT has_main THEN if(size(strings) > 1, 'damaged', 'no_document')
        WHEN exists(pieces, p -> p.string_number NOT BETWEEN 0 AND size(strings) - 2) THEN 'damaged'
        WHEN exists(pieces, p -> contains(p.text, char(0))) THEN 'font_encoding'
        WHEN forall(pieces, p -> btrim(concat_ws('', p.text, get(strings, p.string_number))) = '') THEN 'no_text'
    END"""
    text = expr(
        "array_join(transform(pieces, p -> concat_ws('', p.text, get(strings, p.string_number))), '')"
    )
    body_text = when(
        isnull("problem"), btrim(regexp_replace(text, EXTRA_WHITESPACE_PATTERN, " "))
    )
    return files.withColumn("problem", expr(problem_sql)).select(
        "record.*", body_text.alias("body_text"), "problem"
    )
