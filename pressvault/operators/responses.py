"""Convert archive records to captures by filtering HTTP responses, validating them and extracting their payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pressvault.functions import http
from pressvault.functions.fields import extract_html_charset, trim_whitespace
from pressvault.functions.markup import decoded, is_known_charset
from pressvault.functions.times import warc_time
from pressvault.operators.selection import apply_bloom_filter
from pressvault.operators.skew import is_large
from pressvault.parsing.warc import MAX_PAYLOAD_BYTES
from pressvault.schemas import MANDATORY_FIELDS

# The exact MIME type of a record that holds an HTTP response.
RESPONSE_MIME = "application/http; msgtype=response"

RECORD_KEY = ["source_file", "record_index"]

_PROBLEM_SQL = """
    CASE
        WHEN damage IS NOT NULL THEN damage
        WHEN url IS NULL OR url = '' THEN 'no_url'
        WHEN capture_ts IS NULL THEN 'bad_date'
        WHEN NOT coalesce(truncated OR length(block) = declared_length, false) THEN 'bad_length'
        WHEN header_length = 0 THEN 'bad_http'
    END"""
_FAIL_ON_PROBLEM_SQL = """
    CASE
        WHEN problem IS NULL THEN problem
        ELSE raise_error(printf('Record %d of %s is rejected: %s', record_index, source_file, problem))
    END"""


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on `RECORD_KEY`. For large inputs, only rows whose key may be duplicated are shuffled."""
    if not is_large(records):
        return records.dropDuplicates(RECORD_KEY)
    duplicate_keys = records.groupBy(RECORD_KEY).count().where("count > 1")
    unique_rows = apply_bloom_filter(records, duplicate_keys, RECORD_KEY, "left_anti")
    return unique_rows.unionByName(
        apply_bloom_filter(records, duplicate_keys, RECORD_KEY).dropDuplicates(
            RECORD_KEY
        )
    )


def filter_http_responses(records: DataFrame) -> DataFrame:
    """Return HTTP response records of any type and status, plus corrupt records that cannot be classified."""
    if "damage" not in records.columns:
        records = records.selectExpr(
            "*", "false AS truncated", "string(NULL) AS damage"
        )
    return records.where(f"mime = '{RESPONSE_MIME}' OR damage IS NOT NULL")


def validate_responses(
    records: DataFrame, strict: bool = False, lenient: bool = False
) -> DataFrame:
    """Return HTTP responses with `capture_ts`, `header`, `content_type`, `payload`, `size_bytes` and `problem`.

    `problem` is null for valid responses. If `strict` is set, an invalid response raises an error. The payload is
    neither de-chunked nor decompressed. The header name must match `Content-Type: ` exactly unless `lenient` is set.
    """
    if lenient:
        content_type = trim_whitespace(
            http.extract_header_value("header", "Content-Type:", any_case=True)
        )
    else:
        content_type = http.extract_header_value("header", "Content-Type: ")
    responses = (
        filter_http_responses(records)
        .withColumns(
            {
                "capture_ts": warc_time("warc_date"),
                "header_length": http.header_length("block"),
            }
        )
        .selectExpr(
            "*",
            f"{_PROBLEM_SQL} AS problem",
            "make_valid_utf8(string(substring(block, 1, header_length))) AS header",
            f"substring(block, header_length + 1, {MAX_PAYLOAD_BYTES}) AS payload",
        )
        .withColumns(
            {
                "content_type": content_type,
                "size_bytes": expr("bigint(length(payload))"),
            }
        )
    )
    return (
        responses.withColumn("problem", expr(_FAIL_ON_PROBLEM_SQL))
        if strict
        else responses
    )


def filter_valid_responses(records: DataFrame, strict: bool = False) -> DataFrame:
    return validate_responses(records, strict).where("problem IS NULL")


def filter_rejected_responses(records: DataFrame, strict: bool = False) -> DataFrame:
    return validate_responses(records, strict).where("problem IS NOT NULL")


def decode_pages(responses: DataFrame) -> DataFrame:
    """Return HTML responses that declare a `charset`, with the decoded `html` (null if the charset is unknown)."""
    html_pages = responses.withColumn(
        "charset", extract_html_charset("content_type")
    ).where("charset IS NOT NULL")
    return html_pages.withColumn("html", decoded("payload", "charset"))


def find_unscraped_html(responses: DataFrame) -> DataFrame:
    """Return responses recognized as HTML by lenient parsing but not by strict parsing, with the `cause`."""
    cause_sql = """
        CASE
            WHEN NOT startswith(type_line, 'Content-Type: ') THEN 'header_name'
            WHEN NOT startswith(content_type, 'text/html') THEN 'type_spelling'
            WHEN NOT contains(content_type, '=') THEN 'no_charset'
            ELSE 'bad_charset'
        END"""
    return (
        responses.withColumn(
            "type_line", http.find_header_line("header", "Content-Type:", any_case=True)
        )
        .where(col("type_line").rlike(r"(?i)^Content-Type:\s*text/html"))
        .withColumn(
            "is_decoded", is_known_charset(extract_html_charset("content_type"))
        )
        .where("NOT is_decoded")
        .withColumn("cause", expr(cause_sql))
        .drop("type_line", "is_decoded")
    )


def with_missing_fields(captures: DataFrame) -> DataFrame:
    """Add `missing`, a comma-separated list of the mandatory fields that are null."""
    missing_names_sql = ", ".join(
        f"nvl2({name}, NULL, '{name}')" for name in MANDATORY_FIELDS
    )
    return captures.withColumn("missing", expr(f"concat_ws(',', {missing_names_sql})"))


def filter_complete_captures(captures: DataFrame) -> DataFrame:
    return captures.where(
        " AND ".join(f"{name} IS NOT NULL" for name in MANDATORY_FIELDS)
    )


def filter_incomplete_captures(captures: DataFrame) -> DataFrame:
    return captures.where(" OR ".join(f"{name} IS NULL" for name in MANDATORY_FIELDS))
