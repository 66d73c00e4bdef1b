"""Strict CSV line parsing for files with varying schemas.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. These functions detect malformed
lines so they can be quarantined. Possessive quantifiers keep matching linear for fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from creditloom.functions.numbers import anchor_pattern

# Matches a quoted field with quotes escaped by doubling, or an unquoted field without quotes or commas.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed or misplaced."""
    terminated_line = concat(line, lit(","))
    has_valid_quoting = terminated_line.rlike(
        anchor_pattern(f"(?:(?:{FIELD_PATTERN}),)++")
    )
    quoted_fields = regexp_extract_all(terminated_line, lit(f"({FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def unquote_field(field: Column) -> Column:
    """Unquote a raw field, returning null for an empty value."""
    return when(~field.isin("", '""'), unquoted(field))


def fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if a quote is unclosed or misplaced."""
    return transform(split_raw_fields(line), unquoted)
