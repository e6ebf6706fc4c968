"""Column expressions for parsing HTTP responses. Both LF and CRLF line endings are supported."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    substr,
    substring,
    try_element_at,
    when,
)

from pressvault.functions.fields import ColumnOrName

# The rest of a block is decoded only if its header is longer than this.
_TYPICAL_HEADER_BYTES = 1024


def header_length(block: ColumnOrName) -> Column:
    """Return the number of bytes up to and including the first empty line, or 0 if there is none."""

    def find_header_end(content: ColumnOrName) -> Column:
        latin1_text = decode(content, "ISO-8859-1")
        return regexp_instr(latin1_text, lit(r"\n(?<=(?:^|\n)\r?\n)"))

    end_in_prefix = find_header_end(substring(block, 1, _TYPICAL_HEADER_BYTES))
    return when(end_in_prefix > 0, end_in_prefix).otherwise(find_header_end(block))


def find_header_line(
    header: ColumnOrName, prefix: str, any_case: bool = False
) -> Column:
    """Return the last line that starts with `prefix`, or null if there is none."""
    pattern = rf"{'(?i)' if any_case else ''}(?<![^\n])\Q{prefix}\E[^\n]*?(?=\r?\n)"
    return try_element_at(regexp_extract_all(header, lit(pattern), 0), lit(-1))


def extract_header_value(
    header: ColumnOrName, prefix: str, any_case: bool = False
) -> Column:
    """Return the untrimmed text after `prefix` in the line found by `find_header_line`."""
    return substr(find_header_line(header, prefix, any_case), lit(len(prefix) + 1))


def parse_status_code(header: ColumnOrName) -> Column:
    """Return the second space-separated token of the status line if it is three digits, otherwise 0."""
    return coalesce(
        regexp_extract(header, r"^[^ \n]* (\d{3})(?: |\r?\n)", 1).try_cast("int"),
        lit(0),
    )
