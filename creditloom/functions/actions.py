"""Approval rules. An action is 1 to approve and 0 to deny."""

from __future__ import annotations

from pyspark.sql import Column

from creditloom.functions.draws import SEED, uniform

APPROVAL_THRESHOLD = 0.26  # Deny loans at or above this probability of default. Can be overridden per job.
SMOOTHING = 0.02  # Fraction of simulated decisions made uniformly at random.


def threshold_action(
    p_default: Column, threshold: float = APPROVAL_THRESHOLD
) -> Column:
    """Approve when the probability of default is below ``threshold``."""
    return (p_default < threshold).cast("int")


def profit_action(p_default: Column, rate: Column) -> Column:
    """Approve when the expected interest exceeds the expected loss; ``rate`` is in percent."""
    return ((1 - p_default) * rate / 100 > p_default).cast("int")


def greedy_action(q_deny: Column, q_approve: Column) -> Column:
    """Select the action with the higher Q-value, denying on ties."""
    return (q_approve > q_deny).cast("int")


def approval_propensity(p_default: Column, smoothing: float = SMOOTHING) -> Column:
    """Return the repayment probability, smoothed towards 0.5 so both actions always have nonzero probability."""
    return (1 - p_default) * (1 - smoothing) + smoothing / 2


def sample_action(p_approve: Column, *keys: str, seed: int = SEED) -> Column:
    """Approve with probability ``p_approve``. Deterministic for the same keys and seed."""
    return (uniform("action", *keys, seed=seed) < p_approve).cast("int")


def action_probability(action: Column, p_approve: Column) -> Column:
    """Return the propensity of the action taken."""
    return action * p_approve + (1 - action) * (1 - p_approve)
