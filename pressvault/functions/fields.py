"""Column expressions for parsing URLs, content types, categories and fields extracted from page text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    btrim,
    coalesce,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    shiftright,
    split,
    split_part,
    startswith,
    substring_index,
    transform,
    when,
)

ColumnOrName = Column | str

BREADCRUMB_SEPARATOR = " > "
WHITESPACE = " \t\n\x0b\f\r"
# Matches any run of whitespace in page text that is not already a single space.
EXTRA_WHITESPACE_PATTERN = r"[ \t\n\f\r](?:[ \t\n\f\r]++|(?<! ))"


def host(url: ColumnOrName) -> Column:
    """Return the third `/`-separated segment of a URL verbatim, including any port, or '' if it is missing."""
    return split_part(url, lit("/"), lit(3))


def site(url: ColumnOrName) -> Column:
    """Return the lowercase host, which reports use as their grouping key."""
    return lower(host(url))


def origin(url: ColumnOrName) -> Column:
    """Return the scheme and host, to which an absolute path can be appended."""
    return substring_index(url, "/", 3)


def trim_whitespace(text: ColumnOrName, also: str = "") -> Column:
    return btrim(text, lit(WHITESPACE + also))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def media_type(content_type: ColumnOrName) -> Column:
    """Return the lowercase content type without its parameters, or '' for null input."""
    return null_to_empty(lower(trim_whitespace(substring_index(content_type, ";", 1))))


def extract_html_charset(content_type: ColumnOrName) -> Column:
    """Return everything after the first `=` if the content type starts with exactly `text/html`, otherwise null.

    This strict parsing determines which pages are scraped during ingestion.
    """
    return when(
        startswith(content_type, lit("text/html")), get(split(content_type, "=", 2), 1)
    )


def extract_charset_parameter(content_type: ColumnOrName) -> Column:
    """Return the unquoted value of the `charset` parameter, matched case-insensitively, or '' if it is missing."""
    return trim_whitespace(
        regexp_extract(content_type, r"(?i);\s*charset\s*=([^;]*)", 1), also="\"'"
    )


def first_breadcrumb(category: ColumnOrName) -> Column:
    return split_part(category, lit(BREADCRUMB_SEPARATOR), lit(1))


def last_breadcrumb(category: ColumnOrName) -> Column:
    return substring_index(category, BREADCRUMB_SEPARATOR, -1)


def category_path(crumbs: Column) -> Column:
    """Join breadcrumbs into a path, skipping leading empty ones. Return null if there are no breadcrumbs."""
    count = array_size(crumbs)
    first_non_empty_pos = array_position(
        transform(crumbs, lambda crumb: crumb != ""), True
    ).cast("int")
    path = array_join(F.slice(crumbs, first_non_empty_pos, count), BREADCRUMB_SEPARATOR)
    return when(first_non_empty_pos > 0, path).when(count > 0, "")


def _parse_int(text: Column) -> Column:
    return regexp_extract(text, r"^[+-]?[0-9]+\z", 0).try_cast("int")


def parse_comment_count(old_layout: Column, new_layout: Column) -> Column:
    """Return the number of reader comments, or null if it cannot be parsed.

    The old layout uses `312 Postings` or `Posting 1 bis 25 von 312`, and any other format counts as 0. The new
    layout uses `[312]` and serves as a fallback only when the old layout is absent.
    """
    return _parse_int(
        when(old_layout.isNull(), regexp_extract(new_layout, r"(?s)^.(.*).\z", 1))
        .when(old_layout.contains(" Postings"), substring_index(old_layout, " ", 1))
        .otherwise(coalesce(get(split(old_layout, "von ", 2), 1), lit("0")))
    )


def size_label(size_bytes: Column) -> Column:
    """Format a byte count as whole `B`, `kB` or `MB`, using base 1024."""
    return (
        when(size_bytes < 1 << 10, format_string("%d B", size_bytes))
        .when(size_bytes < 1 << 20, format_string("%d kB", shiftright(size_bytes, 10)))
        .otherwise(format_string("%d MB", shiftright(size_bytes, 20)))
    )
