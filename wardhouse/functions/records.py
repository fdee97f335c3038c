"""Strict parsing of CSV records into fields and typed values.

Spark's built-in CSV functions tolerate malformed quoting and trim or round values when casting.
These functions return null for invalid input instead, so it can be quarantined.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column

# Accepted formats for integers, decimals, amounts, dates and timestamps in source files.
INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?"


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def split_raw_fields(
    record: ColumnOrName, delimiter: str = ",", quote: str = '"'
) -> Column:
    """Split a record into fields, preserving quotes. Return null if the record is malformed.

    A field must either contain no delimiters or quotes, or be fully quoted with inner quotes
    doubled. The patterns never backtrack, so long or unterminated fields are processed in linear
    time without growing the stack.
    """
    d, q = re.escape(delimiter), re.escape(quote)
    field_pattern = f"(?:{q}[^{q}]*+{q})++|[^{d}{q}]*+"
    text = F.concat(F.lit(delimiter), as_column(record))
    fields = F.regexp_extract_all(text, F.lit(f"{d}({field_pattern})"), 1)
    return F.when(matches_fully(text, f"(?:{d}(?>{field_pattern}))++"), fields)


def unquote(field: Column, quote: str = '"') -> Column:
    """Strip enclosing quotes and unescape inner quotes in a field from ``split_raw_fields``."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit(quote * 2), F.lit(quote))
    return F.when(field.startswith(quote), unescaped).otherwise(field)


def split_record(
    record: ColumnOrName, delimiter: str = ",", quote: str = '"'
) -> Column:
    """Split a record into unquoted fields. Return null if the record is malformed."""
    unquoted_fields = F.transform(
        split_raw_fields(record, delimiter, quote), lambda field: unquote(field, quote)
    )
    plain_fields = F.split(record, re.escape(delimiter))
    return F.when(as_column(record).contains(quote), unquoted_fields).otherwise(
        plain_fields
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(matches_fully(text, DATE_PATTERN), as_column(text).try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """A real ``yyyy-MM-dd HH:mm:ss``, else null. ``T`` may replace the space; ``Z`` is ignored."""
    timestamp = F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")
    return F.when(matches_fully(text, TIME_PATTERN), timestamp)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with up to two decimal places and no thousands separators, or return null."""
    return F.when(
        matches_fully(text, AMOUNT_PATTERN), as_column(text).try_cast("decimal(18,2)")
    )
