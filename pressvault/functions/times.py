"""Timestamp parsing and formatting, independent of the session time zone. Unparseable input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
)

from pressvault.functions.fields import ColumnOrName

# Month names in Austrian German.
AUSTRIAN_MONTHS = (
    "jänner februar märz april mai juni juli august september oktober november dezember"
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MICROS_PER_HOUR = 3_600_000_000


def warc_time(text: ColumnOrName) -> Column:
    """A time like `2014-07-02T15:24:00Z`, with up to three decimals."""
    return regexp_extract(
        text, rf"^{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,3}})?Z\z", 0
    ).try_cast("timestamp")


def combine_date_and_time(date: ColumnOrName, time_of_day: str) -> Column:
    """Build a timestamp from a date in strict `yyyy-MM-dd` format and a UTC time of day such as `23:59:59`."""
    return warc_time(concat(date, lit(f"T{time_of_day}Z")))


def _reformat_match(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Substitute the capture groups into `replacement` if `pattern` matches the whole text, otherwise return ''."""
    return regexp_replace(
        regexp_extract(text, rf"^{pattern}\z", 0), pattern, replacement
    )


def austrian_time(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse an Austrian German timestamp such as `5. Jänner 2014, 08:03`."""
    month = array_position(
        split(lit(AUSTRIAN_MONTHS), " "), lower(regexp_extract(text, r"\p{L}+", 0))
    )
    iso = _reformat_match(
        text,
        rf"(\d\d?)\. \p{{L}}+ ({_YEAR_PATTERN}), (\d\d?:\d\d?)",
        f"$2-#-$1 $3:00 {zone}",
    )
    return replace(iso, lit("#"), month.cast("string")).try_cast("timestamp")


def numeric_date(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse a day-first date such as `11.07.2014` to a timestamp at midnight in `zone`. Commas are ignored."""
    iso = _reformat_match(
        translate(text, ",", ""),
        rf"(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN})",
        f"$3-$2-$1 00:00:00 {zone}",
    )
    return iso.try_cast("timestamp")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC, e.g. `2014-03-05 08:03:00`."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return utc_ntz.cast("string")


def format_utc_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as its UTC year and month, e.g. `2014-03`."""
    return regexp_replace(format_utc_timestamp(timestamp), r"-\d\d .*", "")


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))
