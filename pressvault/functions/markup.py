"""Arrow UDFs over payloads. Each decodes and parses a payload once and returns only its raw parts to the JVM."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pressvault.functions.fields import (
    EXTRA_WHITESPACE_PATTERN,
    ColumnOrName,
    extract_charset_parameter,
    media_type,
)
from pressvault.parsing.arrays import to_python_list
from pressvault.parsing.charsets import decode, find_codec
from pressvault.parsing.documents import xml_text
from pressvault.parsing.html import Page

_ELEMENT_FIELDS = {"tag": pa.string(), "attributes": pa.map_(pa.string(), pa.string())}
_ELEMENT_FIELDS |= dict.fromkeys(["stop", "first_piece", "stop_piece"], pa.int32())
_TEXT_FRAGMENTS_TYPE = pa.list_(pa.string())
_OUTLINE_TYPE = pa.struct(
    {"pieces": _TEXT_FRAGMENTS_TYPE, "elements": pa.list_(pa.struct(_ELEMENT_FIELDS))}
)

# Results are many times larger than their payloads, so only those of so many rows are held at once.
_BATCH_ROWS = 64


def _per_row(
    function: Callable[..., Any], result_type: pa.DataType, *columns: ColumnOrName
) -> Column:
    """Apply a function to the values of each row, and hand the results back a few rows at a time.

    It is declared non-deterministic only so that Catalyst does not run it again for a filter on its result.
    """

    def in_parts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes a single column without a tuple.
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(arrays[0]), _BATCH_ROWS):
                values = [
                    to_python_list(array.slice(start, _BATCH_ROWS)) for array in arrays
                ]
                yield pa.array(list(map(function, *values)), result_type)

    in_parts.__name__ = function.__name__
    return arrow_udf(in_parts, from_arrow_type(result_type)).asNondeterministic()(
        *columns
    )


def is_known_charset(charset: ColumnOrName) -> Column:
    return _per_row(find_codec, pa.string(), charset).isNotNull()


def decoded(payload: ColumnOrName, charset: ColumnOrName) -> Column:
    """The payload as text, with U+FFFD for invalid bytes; null if the charset is unknown."""
    return _per_row(decode, pa.string(), payload, charset)


def outline(
    payload: Column, charset: Column, fallback_charset: str | None = None
) -> Column:
    """An HTML payload's text `pieces` and its `elements` in document order, for `functions.selectors` to work on.

    An element has its `tag` and `attributes`. Its descendants follow it up to element number `stop`, and its text runs
    from `first_piece` up to `stop_piece`. The outline is null for an unknown charset, unless there is a fallback.
    """

    def read_outline(content: bytes | None, charset_name: str | None) -> tuple | None:
        html = decode(content, charset_name, fallback_charset)
        page = None if html is None else Page(html)
        return page and (page.pieces, [element.row() for element in page.elements])

    return _per_row(read_outline, _OUTLINE_TYPE, payload, charset)


def parse_html_outline(html: str) -> Column:
    """The `outline` of the named column of decoded HTML."""
    return outline(col(html).cast("binary"), lit("utf-8"))


def detect_text_format(content_type: ColumnOrName) -> Column:
    """`html`, `plain` or `xml` for the types whose payload is text, else null."""
    pattern = r"^(?:text/(?=html|plain|xml)|application/(?=xml)|(?s:.*)\+(?=xml))(html|plain|xml)\z"
    return get(regexp_extract_all(media_type(content_type), lit(pattern), 1), 0)


def _read_pieces(
    body: bytes | None, kind: str | None, charset: str | None
) -> list[str] | None:
    text = decode(body, charset, "utf-8")
    if text is not None and kind == "xml":
        text = xml_text(text)
    return None if text is None else Page(text).pieces if kind == "html" else [text]


def body_text(body: Column, content_type: ColumnOrName) -> Column:
    """The whole text of an HTML, XML or plain-text payload, navigation included. Other payloads stay in the JVM."""
    kind = detect_text_format(content_type)
    pieces = _per_row(
        _read_pieces,
        _TEXT_FRAGMENTS_TYPE,
        when(kind.isNotNull(), body),
        kind,
        extract_charset_parameter(content_type),
    )
    return btrim(regexp_replace(array_join(pieces, ""), EXTRA_WHITESPACE_PATTERN, " "))


def detect_binary_format(body: ColumnOrName) -> Column:
    """`pdf` or `office` by a payload's first bytes, which servers cannot get wrong, else null."""
    signature = substring(body, 1, 4)
    return when(signature == lit(b"%PDF"), "pdf").when(
        signature == lit(b"PK\x03\x04"), "office"
    )
