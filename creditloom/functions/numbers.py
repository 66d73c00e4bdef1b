"""Parse numbers from dirty columns. Missing, unparseable and non-finite values always become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, nanvl, regexp_substr, trim, when

# An optional sign, ASCII digits with an optional decimal point, and an optional exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to match the entire string; ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def finite(number: Column | str) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    if isinstance(number, str):
        return when(F.abs(number) < math.inf, col(number)).cast("double")
    # A conditional would evaluate an expensive expression twice. Modulo infinity references it only once, leaving
    # finite values unchanged and mapping non-finite values to NaN.
    return nanvl(number % math.inf, lit(None))


def decimal_number(text: Column | str) -> Column:
    """Parse a double if the entire string is a finite decimal number, otherwise return null."""
    return _extract_number(text, anchor_pattern(DECIMAL_PATTERN))


def percent_number(text: Column | str) -> Column:
    """Parse a percentage such as ``' 13.5%'`` as 13.5."""
    return _extract_number(trim(text), rf"\A{DECIMAL_PATTERN}(?=%*+\z)")


def first_digits(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as a double: ``'< 1 year'`` is 1 and ``'10+ years'`` is 10."""
    return _extract_number(text, "[0-9]+")


def _extract_number(text: Column | str, pattern: str) -> Column:
    return finite(regexp_substr(text, lit(pattern)).cast("double"))


def parse_id(text: Column | str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, otherwise return null."""
    return regexp_substr(text, lit(anchor_pattern("[0-9]{1,18}"))).cast("bigint")


def clip_upper(number: Column, upper_bound: Column) -> Column:
    """Clip ``number`` to ``upper_bound``. Unlike ``least``, this returns null when ``number`` is null."""
    return when(number > upper_bound, upper_bound).otherwise(number)


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``. Non-matching rows contribute 0."""
    return F.sum(
        when(condition, col(amount) if isinstance(amount, str) else amount).otherwise(0)
    )
