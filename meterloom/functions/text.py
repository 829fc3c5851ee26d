"""Strict parsers for text fields. Malformed input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"-?[0-9]{1,9}"
NUMBER = rf"{INTEGER}(?:\.[0-9]+)?"

_YEAR = r"(?!0000)[0-9]{4}"
_SLASH_MINUTE = rf"{_YEAR}/[0-9][0-9]?/[0-9][0-9]? [0-9][0-9]?:[0-9][0-9]?"
_SLASH_SECOND = rf"{_SLASH_MINUTE}:[0-5]?[0-9]"
_ISO_TIME = rf"{_YEAR}-[0-9][0-9]-[0-9][0-9][ T][0-9][0-9]:[0-9][0-9]:[0-9][0-9](?:\.[0-9]{{1,6}})?"
_ISO_DATE = rf"{_YEAR}-[0-9][0-9]?-[0-9][0-9]?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?s:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and one to nine digits as an int. The most common values skip the costly regex."""
    return (
        F.when(text == "0", 0)
        .when(text == "1", 1)
        .when(matches(text, INTEGER), text.try_cast("int"))
    )


def parse_number(text: Column) -> Column:
    """Parse an integer or decimal as a double. Adding zero normalizes ``-0`` to ``0`` so they match as keys."""
    return (
        F.when(text == "0", 0.0)
        .when(text == "1", 1.0)
        .when(matches(text, NUMBER), text.try_cast("double") + 0.0)
    )


def format_number(value: Column) -> Column:
    """Format a double so it round-trips exactly through ``parse_number``, or return null if it cannot."""
    text = value.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    zeros = F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).try_cast("int") - 1)
    return (
        F.when(
            text.contains("E-"),
            F.concat(F.when(value < 0, "-0.").otherwise("0."), zeros, digits),
        )
        .when(F.abs(value) < 1e7, text)
        .when(F.abs(value) < 1e9, text.try_cast("decimal(22,13)").cast("string"))
    )


def is_bad_number(text: Column, parsed_value: Column) -> Column:
    """Check whether a non-null, non-empty ``text`` failed to parse, leaving ``parsed_value`` null."""
    return parsed_value.isNull() & text.isNotNull() & (text != "")


def parse_slash_time(text: Column, has_seconds: Column | bool = False) -> Column:
    """Parse ``yyyy/MM/dd HH:mm:ss`` if ``has_seconds``, else ``yyyy/MM/dd HH:mm``, truncating to the minute.

    Uses a cast because format-based parsing applies the session time zone, which would shift timestamps
    that fall in a DST gap.
    """
    is_valid = F.when(F.lit(has_seconds), matches(text, _SLASH_SECOND)).otherwise(
        matches(text, _SLASH_MINUTE)
    )
    minute_text = F.replace(F.substring_index(text, ":", 2), F.lit("/"), F.lit("-"))
    return F.when(is_valid, minute_text.try_cast("timestamp_ntz"))


def format_slash_time(dt: Column) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm``, the inverse of ``parse_slash_time`` without seconds."""
    return F.replace(F.substring(dt.cast("string"), 1, 16), F.lit("-"), F.lit("/"))


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing a ``T`` separator and up to six fractional digits."""
    return F.when(matches(text, _ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_mixed_date(text: Column) -> Column:
    """Parse a day/month/year or year-month-day date with a four-digit year."""
    iso_text = F.regexp_replace(text, r"\A([0-9]+)/([0-9]+)/([0-9]+)\z", "$3-$2-$1")
    return F.when(matches(iso_text, _ISO_DATE), iso_text.try_cast("date"))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def na_to_null(text: Column) -> Column:
    """Replace empty strings and the exact string ``NA`` with null."""
    return F.when(~text.isin("", "NA"), text)


def id_from_file_name(name: Column) -> Column:
    """Extract the meter id from a per-meter file path: the basename up to its first dot."""
    return F.substring_index(F.substring_index(name, "/", -1), ".", 1)
