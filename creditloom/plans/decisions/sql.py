"""DuckDB SQL equivalents of the decision and reward queries."""

from creditloom.plans.book_sql import BOOK_CTES, RATE, finite
from creditloom.plans.features.sql import SELECT_AND_CLEAN


def _parse_month(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[A-Z][a-z]{{2}}-[0-9]{{4}}') THEN try_strptime({expr}, '%b-%Y') END"


LOGGED_DECISION_REWARDS = f"""
    WITH {BOOK_CTES}
    SELECT decision_id, loan_id, action, target,
           CASE WHEN action = 0 THEN 0 WHEN target = 0 THEN rate ELSE -amount END AS reward_rate,
           CASE WHEN action = 0 THEN 0 WHEN target = 0 THEN amount * rate / 100 ELSE -amount END AS reward_money,
           (action * (1 - target))::DOUBLE AS reward_unit,
           CASE WHEN action = 0 THEN 0 ELSE reward_money / nullif(amount, 0) END AS reward_normalised
    FROM decisions JOIN (SELECT *, {RATE} AS rate, {finite("loan_amnt")} AS amount FROM labelled) USING (loan_id)
"""

DISCOUNTED_CASHFLOW_REWARD = f"""
    WITH {BOOK_CTES},
    dated AS (
        SELECT *, date_diff('month', {_parse_month("issue_d")}, {_parse_month("last_pymnt_d")}) AS elapsed,
               (CASE WHEN last_pymnt_d IS NULL OR elapsed < 1 THEN 1 ELSE elapsed END)::INT AS months
        FROM labelled
    )
    SELECT loan_id, target, months,
           list_sum([pow(0.99, k) FOR k IN range(1, months + 1)]) * {finite("total_pymnt")} / months
               - {finite("loan_amnt")} AS reward,
           reward / nullif(loan_amnt, 0) AS reward_normalised
    FROM dated
"""

PROPENSITY_CHECK = f"""
    WITH {BOOK_CTES}
    SELECT coalesce(desk, 'missing') AS desk, coalesce(floor(10 * p), -1)::INT AS band, count(*) AS n,
           avg(action) AS approval_rate, avg(p) AS mean_propensity, max(1 / if(action = 1, p, 1 - p)) AS max_weight
    FROM (SELECT *, CASE WHEN p_approve > 0 AND p_approve < 1 THEN p_approve END AS p FROM decisions) GROUP BY ALL
"""

BUILD_APPROVE_ALL_TRANSITIONS = f"""
    SELECT loan_id, target,
           [loan_amnt, term, int_rate, annual_inc, dti, emp_length, delinq_2yrs, inq_last_6mths] AS state_numbers,
           [home_ownership, purpose, addr_state] AS state_categories, 1 AS action,
           CASE WHEN target = 0 THEN loan_amnt * int_rate / 100 ELSE -loan_amnt END AS reward
    FROM ({SELECT_AND_CLEAN})
"""
