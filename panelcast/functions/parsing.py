"""Parse raw strings into typed values. Invalid input returns null and never fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring, trim, when

# Spark's casts accept padding, signs and missing digits, so validate the format before casting.
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_YEAR_PATTERN = r"^[1-9]\d{3}(?:\.0)?\z"
_INTEGER_PATTERN = r"^-?\d{1,18}\z"
_DECIMAL_PATTERN = r"^-?\d{1,18}(?:\.\d+)?\z"

# Date formats used by the reporting offices, each mapped to a regex and a replacement that yields yyyy-MM-dd.
DATE_FORMATS = {
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})\z", "$1-$2-$3"),
    "dd.MM.yyyy": (r"^(\d{2})\.(\d{2})\.(\d{4})\z", "$3-$2-$1"),
    "yyyy/MM/dd": (r"^(\d{4})/(\d{2})/(\d{2})\z", "$1-$2-$3"),
    "yyyy-MM": (r"^(\d{4})-(\d{2})\z", "$1-$2-01"),
    "yyyy-MM-dd HH:mm:ss": (
        r"^(\d{4})-(\d{2})-(\d{2}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z",
        "$1-$2-$3",
    ),
}


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date in year 1 or later."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_lenient(text: Column) -> Column:
    """Parse a date in any of `DATE_FORMATS`, ignoring leading and trailing spaces."""
    trimmed = trim(text)
    iso_candidates = [
        when(trimmed.rlike(pattern), regexp_replace(trimmed, pattern, replacement))
        for pattern, replacement in DATE_FORMATS.values()
    ]
    return parse_iso_date(coalesce(*iso_candidates))


def detect_date_format(text: Column) -> Column:
    """Return the `DATE_FORMATS` key that matches the text, without checking that the date is valid."""
    trimmed = trim(text)
    return coalesce(
        *[
            when(trimmed.rlike(pattern), fmt)
            for fmt, (pattern, _) in DATE_FORMATS.items()
        ]
    )


def parse_year(text: Column) -> Column:
    """Parse a year from 1000 to 9999. Also accepts the `1999.0` format found in spreadsheet exports."""
    return when(text.rlike(_YEAR_PATTERN), substring(text, 1, 4).try_cast("int"))


def parse_integer(text: Column) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a bigint."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Check whether the text is an integer, optionally followed by a decimal point and digits."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse text that satisfies `is_decimal` as a double."""
    return when(is_decimal(text), text.try_cast("double"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
