"""Outcome-based reward functions for loan approvals. ``target`` is 1 for a default, and rates are in percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

MONTHLY_DISCOUNT = 0.99


def rate_reward(target: Column, amount: Column, rate: Column) -> Column:
    """Return ``rate`` for a repaid loan or ``-amount`` for a default. Also used on standardised features."""
    return when(target == 0, rate).when(target == 1, -amount)


def money_gain(target: Column, amount: Column, rate: Column) -> Column:
    """Return one year of interest for a repaid loan, or the negative principal for a default."""
    return rate_reward(target, amount, amount * rate / 100)


def unit_reward(target: Column) -> Column:
    """Return 1 for a repaid loan and 0 for a default. Used for datasets without loan amounts."""
    return 1 - target


def realised_reward(action: Column, gain: Column) -> Column:
    """Return ``gain`` for an approved loan. A denied loan returns 0, even if its gain is null."""
    return when(action == 1, gain).otherwise(0)


def present_value(
    total: Column, months: Column, discount: float = MONTHLY_DISCOUNT
) -> Column:
    """Discount ``total``, paid in equal instalments in months 1 to ``months``, by ``discount ** k`` for month k."""
    annuity_factor = (
        months
        if discount == 1
        else discount * (1 - F.pow(lit(discount), months)) / (1 - discount)
    )
    return total / months * annuity_factor
