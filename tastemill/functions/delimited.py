"""Column expressions for parsing TSV and CSV lines.

Spark's `from_csv` requires a fixed schema and does not expose a line's field count. These
expressions return the fields as an array instead, so they can be mapped using each file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.text import escape_regex, split_tokens

_QUOTE = '"'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return ~line.rlike("[^ \t]")


def split_raw_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and strip enclosing quotes. Embedded quotes remain escaped."""
    escaped_sep = escape_regex(separator)
    # Possessive quantifiers prevent a regex stack overflow on very long fields.
    quoted_pattern = f'(?<=")[^"]*+(?:""[^"]*+)*+(?="{escaped_sep})'
    field_pattern = f'"?+({quoted_pattern}|[^{escaped_sep}]*+)"?+{escaped_sep}'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern)
    )
    return F.when(line.contains(_QUOTE), fields).otherwise(
        split_tokens(line, separator)
    )


def unescape(raw_field: Column) -> Column:
    """Unescape doubled quotes in a field."""
    return F.replace(raw_field, F.lit(_QUOTE * 2), F.lit(_QUOTE))


def field_value(raw_field: Column) -> Column:
    """Return the unescaped field, or null if it is empty."""
    return F.when(raw_field != "", unescape(raw_field))


def pad_fields(fields: Column, width: Column) -> Column:
    """Right-pad the field array with nulls to length `width`."""
    return F.concat(
        fields, F.array_repeat(F.lit(None).cast("string"), width - F.size(fields))
    )
