"""Parse delimited text whose schema varies between files.

Spark's CSV reader applies one schema to all files and silently repairs stray quotes. Ingestion instead needs
to parse each file with its own header and report malformed lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping any leading byte-order mark."""
    content = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return split(content, "\r?\n")


def first_line(text: Column) -> Column:
    """Return the first element of `split_lines` without splitting the whole file."""
    return split_lines(substring_index(text, "\n", 2))[0]


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if it is malformed.

    A field may be wrapped in double quotes, with inner quotes doubled. Any other quote is an error.
    """
    sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field_pattern = f'(?:"((?:[^"]++|"")*+)"|([^"{sep}]*+))'
    is_well_formed = line.rlike(rf"^{field_pattern}(?:{sep}{field_pattern})*+\z")
    # A line cannot contain a newline, so it is a safe placeholder for separators outside quotes.
    newline_delimited = regexp_replace(
        concat(lit(separator), line), sep + field_pattern, "\n$1$2"
    )
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, sep)).when(
        is_well_formed, split(unquoted, "\n")
    )


def parse_header(line: Column, separator: str) -> Column:
    """Return the column names in a header line, or null if it is empty or malformed."""
    return when(line != "", split_fields(line, separator))


def first_matching_name(header: Column, candidates: Sequence[str]) -> Column:
    """Return the first of `candidates` present in `header`, or null if none is."""
    return coalesce(*[when(array_contains(header, name), name) for name in candidates])


def normalize_column_name(name: Column) -> Column:
    """Trim and lowercase a column name and replace spaces with underscores, preserving accents and punctuation."""
    trimmed = regexp_replace(name, r"(?U)^\s+|\s+\z", "")
    return replace(lower(trimmed), lit(" "), lit("_"))
