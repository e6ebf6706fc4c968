"""Column expressions over the text nodes of office files, using the schema of `parsing.documents.zip_rows`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    repeat,
    split,
    struct,
    transform,
    when,
)

SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
# Safe as a delimiter because this character cannot occur in XML text.
STRING_TERMINATOR = "\x01"

_SHEET_PATH_PATTERN = r"xl/worksheets/[^/]+\.xml"
# Parts that contain text, in reading order, each mapped to the tags that hold only layout or metadata.
_PART_PATTERNS = {
    r"content\.xml|word/document\d*\.xml|ppt/slides/[^/]+\.xml": "",
    _SHEET_PATH_PATTERN: "",
    r"word/header\d*\.xml": "",
    r"word/footer\d*\.xml": "",
    r"styles\.xml": "styles",
    r"word/footnotes\.xml|ppt/notesSlides/[^/]+\.xml": "",
    r"word/endnotes\.xml": "",
    r"(?:word|xl|ppt)/comments(?:\d*|/[^/]+)\.xml": "authors rPh",
    r"(?:word|xl|ppt)/(?:diagrams/data|drawings/drawing)\d*\.xml|.+/content\.xml": "from to",
    r"(?:word|xl|ppt)/charts/chart\d*\.xml": "f formatCode",
}
TEXT_PARTS_PATTERN = "|".join(
    [*_PART_PATTERNS, SHARED_STRINGS_PATH.replace(".", r"\.")]
)

_BREAK_TAGS = "br cr h line-break note p s tab text v"
# Elements for deleted text, field codes and layout, whose content is not displayed.
_HIDDEN_TAGS = (
    "align attrName automatic-styles delInstrText delText instrText pctHeight pctWidth posOffset tableStyleId "
    "tracked-changes"
)
_HEADER_FOOTER_TAG_PATTERN = "(?:odd|even|first)(?:Header|Footer)"
_HEADER_FOOTER_CODE_PATTERN = r'&(?:"[^"]*"|K[0-9A-Fa-f+-]{6}|\d+|[A-Z])'


def _has_any_tag(column: str, tags: str) -> Column:
    return col(column).rlike(f"(?<![^ /])(?:{tags.replace(' ', '|')})(?![^ ])")


def _part_matches(pattern: str) -> Column:
    return col("part").rlike(rf"\A(?:{pattern})\z")


def _is_string_text() -> Column:
    return (col("tag") == "t") & ~_has_any_tag("inside", "rPh")


def part_sort_key() -> Column:
    """Return a sort key that orders parts by role and then by part number."""
    role = coalesce(
        *(
            when(_part_matches(pattern), rank)
            for rank, pattern in enumerate(_PART_PATTERNS)
        )
    )
    return struct(role.alias("role"), length("part").alias("length"), "part")


def is_main_part() -> Column:
    """Return whether the part identifies the archive as an office file rather than a generic ZIP file."""
    return col("part").rlike(r"\A(?:content\.xml|(?:word|xl|ppt)/)") & (
        col("part") != SHARED_STRINGS_PATH
    )


def string_number() -> Column:
    """Return the index of the shared string that a cell references, or -1 if the reference is not an integer."""
    is_reference = expr("tag = 'v' AND kind = 's' AND content != ''") & _part_matches(
        _SHEET_PATH_PATTERN
    )
    return when(is_reference, expr("nvl(try_cast(content AS int), -1)"))


def _shared_string_text() -> Column:
    terminators = repeat(
        lit(STRING_TERMINATOR), regexp_count("passed", lit("/si(?![^ ])"))
    )
    return concat_ws("", terminators, when(_is_string_text(), col("content")))


def _sheet_text() -> Column:
    """Extract the stored value of a number or formula, or the text of a header or footer without format codes."""
    cleaned_segments = transform(
        split("content", "&&"),
        lambda segment: regexp_replace(segment, _HEADER_FOOTER_CODE_PATTERN, " "),
    )
    is_value = expr("tag = 'v' AND kind IS DISTINCT FROM 's'")
    is_cell = when(col("kind") == "inlineStr", _is_string_text()).otherwise(is_value)
    text = when(is_cell, col("content")).when(
        _has_any_tag("tag", _HEADER_FOOTER_TAG_PATTERN),
        array_join(cleaned_segments, "&"),
    )
    return concat_ws(
        "", when(_has_any_tag("passed", f"c {_HEADER_FOOTER_TAG_PATTERN}"), " "), text
    )


def _body_text() -> Column:
    is_hidden = _has_any_tag("inside", _HIDDEN_TAGS)
    for pattern, tags in _PART_PATTERNS.items():
        if tags:
            is_hidden |= _part_matches(pattern) & _has_any_tag("inside", tags)
    # The last node of a part has no enclosing element, so its tag is null.
    is_break = _has_any_tag("passed", _BREAK_TAGS) | isnull("tag")
    return concat_ws("", when(is_break, " "), when(~is_hidden, col("content")))


def extract_node_text() -> Column:
    """Return the text that a node contributes to its part. Each shared string is followed by `STRING_TERMINATOR`."""
    shared_string_case = when(col("part") == SHARED_STRINGS_PATH, _shared_string_text())
    return shared_string_case.when(
        _part_matches(_SHEET_PATH_PATTERN), _sheet_text()
    ).otherwise(_body_text())
