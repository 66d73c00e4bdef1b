"""Rules for deriving the default label from a loan's status."""

from __future__ import annotations

from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

PAID_PHRASE = "Fully Paid"


class LabelRule(Enum):
    """The status phrases that count as a default."""

    WIDE = ("Charged Off", "Default", "Does not meet the credit policy")
    NARROW = ("Charged Off",)


def default_label(
    status_col: str = "loan_status", rule: LabelRule = LabelRule.WIDE
) -> Column:
    """Return 0 for a repaid loan, 1 for a default, or null for an unresolved loan. Matching is case-sensitive.

    Repayment is checked first because a loan outside the credit policy may still have been paid in full.
    """
    status = col(status_col)
    label = when(status.contains(PAID_PHRASE), 0)
    for phrase in rule.value:
        label = label.when(status.contains(phrase), 1)
    return label


def has_outcome(
    status_col: str = "loan_status", rule: LabelRule = LabelRule.WIDE
) -> Column:
    """Check whether ``default_label`` is non-null, using an expression that supports predicate pushdown."""
    return reduce(
        or_, (col(status_col).contains(phrase) for phrase in (PAID_PHRASE, *rule.value))
    )
