"""Column expressions over PDF objects and content streams, represented as Latin-1 strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    char,
    concat,
    concat_ws,
    conv,
    decode,
    exists,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
)

# Matches the stream dictionaries of fonts, images, cross-references, attachments and color profiles.
NON_TEXT_STREAM_PATTERN = r"(?s)\A(?!.*/ObjStm).*?(?:/Length1|/Subtype\s*/(?!Form)|/Type\s*/(?:XRef|EmbeddedFile)|/N\s+\d)"

# String literals may contain balanced parentheses. Nesting deeper than this makes the stream unparseable.
_MAX_NESTING_DEPTH = 32
_LITERAL_STRING_PATTERN = (
    r"\((?:[^\\()]++|\\.|" * _MAX_NESTING_DEPTH + "(?!)" + r")*+\)" * _MAX_NESTING_DEPTH
)
_HEX_STRING_PATTERN = r"<[0-9A-Fa-f\s]*+"
_NAME_OR_COMMENT_PATTERN = r"/[^\s/<(\[]*+|%[^\r\n]*+"
_OPERATOR_PATTERN = "[A-Za-z*'\"]"
_OPERANDS_PATTERN = f"(?:[^A-Za-z*'\"(</%]++|{_LITERAL_STRING_PATTERN}|{_HEX_STRING_PATTERN}|{_NAME_OR_COMMENT_PATTERN})*+"
INSTRUCTION_PATTERN = f"{_OPERANDS_PATTERN}{_OPERATOR_PATTERN}++"

_SHOWING = "Tj|TJ|'|\""
_MOVING = "T[dDm*]|ET|'|\""
# Minimum rightward offset, in thousandths of the font size, that is treated as a space between words.
_WORD_GAP_THRESHOLD = 200
# Character codes where WinAnsiEncoding differs from Latin-1.
_WIN_ANSI_CODES = bytes(range(0x80, 0xA0))


def _find_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(f"(?s){pattern}"), 0)


def _unescape(piece: Column) -> Column:
    escape_code = substr(piece, lit(2))
    return (
        when(~piece.startswith("\\"), piece)
        .when(escape_code.rlike("^[0-7]"), char(conv(escape_code, 8, 10).cast("int")))
        .otherwise(translate(escape_code, "nrtbf\r\n", "\n\r\t\b\f"))
    )


def _decode_operand(operand: Column) -> Column:
    tokens = _find_all(
        substr(operand, lit(2), length(operand) - 2), r"[^\\]++|\\(?:[0-7]{1,3}|\r\n|.)"
    )
    hex_digits = regexp_replace(operand, r"[<\s]", "")
    padded_hex = concat(hex_digits, repeat(lit("0"), length(hex_digits) % 2))
    return (
        when(operand.startswith("("), array_join(transform(tokens, _unescape), ""))
        .when(operand.startswith("<"), decode(unhex(padded_hex), "ISO-8859-1"))
        .when(operand.try_cast("double") <= -_WORD_GAP_THRESHOLD, " ")
    )


def _extract_instruction_text(instruction: Column) -> Column:
    def ends_with_operator(operators: str) -> Column:
        return right(instruction, lit(3)).rlike(
            rf"(?<!{_OPERATOR_PATTERN})(?:{operators})\z"
        )

    operands = _find_all(
        instruction,
        rf"{_LITERAL_STRING_PATTERN}|{_HEX_STRING_PATTERN}|{_NAME_OR_COMMENT_PATTERN}|-[\d.]++",
    )
    decoded_operands = when(
        ends_with_operator(_SHOWING), transform(operands, _decode_operand)
    )
    return concat_ws("", when(ends_with_operator(_MOVING), " "), decoded_operands)


def extract_content_text(content: Column) -> Column:
    """Extract WinAnsi-encoded text from complete instructions, inserting a space wherever the text position moves."""
    text = array_join(
        transform(
            _find_all(content, rf"\G{INSTRUCTION_PATTERN}"), _extract_instruction_text
        ),
        "",
    )
    return translate(
        text,
        _WIN_ANSI_CODES.decode("latin-1"),
        _WIN_ANSI_CODES.decode("cp1252", "replace"),
    )


def has_unterminated_string(content: Column) -> Column:
    """Return whether an unterminated string would make `extract_content_text` stop early."""
    return ~content.rlike(rf"(?s)\A(?:{INSTRUCTION_PATTERN})*+{_OPERANDS_PATTERN}\z")


def strip_string_literals(objects: Column) -> Column:
    """Remove string literals so that text such as a title cannot be mistaken for a dictionary key."""
    return regexp_replace(objects, r"(?s)\((?:[^\\()]++|\\.)*+\)", "")


def has_unsupported_font(structure: Column) -> Column:
    """Return whether any declared font uses something other than a single-byte Western encoding."""
    return exists(
        split(structure, "<<"),
        lambda pdf_dict: pdf_dict.rlike(r"/Type[03]\b|/ToUnicode")
        & ~pdf_dict.rlike("/WinAnsi"),
    )
