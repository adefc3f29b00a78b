"""Helpers for parsing raw text into typed values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType

# Numeric formats accepted in text files. The digit limits prevent overflow of the target type.
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = "-?[0-9]{1,9}([.][0-9]+)?"


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def escape_regex(text: str) -> str:
    """Escape `text` for literal matching in a regex, including inside a character class.

    Only metacharacters are escaped, to keep Java's regex-free fast path for single-character splits.
    """
    return re.sub(r"[\\^$.|?*+()\[\]{}&-]", r"\\\g<0>", text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as a number or boolean, returning null if invalid. Whitespace is not trimmed."""
    match data_type:
        case LongType():
            return F.when(
                is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type)
            )
        case DoubleType():
            return F.when(
                is_full_match(text, DECIMAL_PATTERN), text.try_cast(data_type)
            )
        case BooleanType():
            return F.when(text.isin("True", "False"), text == "True")
    raise TypeError(f"text fields cannot be parsed as {data_type.simpleString()}")


def fill_missing(text: Column, placeholder: str) -> Column:
    """Replace null and empty strings with the placeholder."""
    return F.coalesce(empty_as_null(text), F.lit(placeholder))


def split_tokens(text: Column, separator: str) -> Column:
    """Split on a literal separator, preserving whitespace and empty tokens."""
    return F.split(text, escape_regex(separator), -1)
